"""Near-real-time loads with Structured Streaming.

Late data is never dropped, so there are no watermarks. Each load starts a query that processes the available
data and stops, and the next run resumes from its checkpoint; pass a trigger interval as `every` to keep it running.
"""
