"""Streaming jobs that incrementally update tables as downloads arrive.

An export can restate a sale of any age, so no row is treated as late data and there are no watermarks. State
is therefore stored in partitioned tables rather than in Spark's state store, where it could never be
evicted. Each micro-batch rewrites only the affected partitions.
"""
