"""Batch jobs: each reads tables, applies operators, writes its outputs and returns its result.

Every job is called as `job(spark, data_dir)`. Jobs that write output also accept `out_dir`, which
defaults to a new directory under the shared directory. Jobs that accept `days` read and overwrite
only those date partitions.
"""
