"""Structured Streaming jobs over the request log and the slot data.

State is kept in date-partitioned Parquet tables instead of Spark's state store. A micro-batch
touches only the days it has rows for, old partitions add no processing cost, and no watermark has
to drop late requests. Results are therefore independent of batch boundaries and arrival order.

Each `stream_*` function processes the available data and returns the stored result. Called again
with the same `out_dir`, it resumes from its checkpoint. Given a trigger interval `every`, such as
"10 minutes", it keeps running instead.
"""
