"""Jobs and batches. A job updates one table through a given period; a batch runs jobs for successive periods.

A job is an immutable configuration object with a `run(warehouse, period)` method. The method returns the
resulting rows as a lazily evaluated DataFrame and is idempotent for a given period.
"""
