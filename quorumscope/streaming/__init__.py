"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Arbitrarily late data is accepted, so no watermark could evict rows from Spark's state store. State
is kept in month-partitioned tables instead, and each batch rewrites only the affected partitions.
"""
