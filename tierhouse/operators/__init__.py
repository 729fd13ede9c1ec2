"""Generic DataFrame transforms, parameterised by keys and columns.

All of them assume that keys may be heavily skewed. They pre-aggregate before shuffling, use window functions
only over groups whose size is bounded by the calendar, and structure joins so that Spark can split skewed
partitions. None forces a broadcast join: Spark chooses one once it has confirmed that a side is small.
"""
