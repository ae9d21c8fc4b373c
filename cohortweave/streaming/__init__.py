"""Structured Streaming queries that incrementally update tables as files arrive in an input directory.

Each ``start_`` function stores its table and checkpoint under ``out_dir`` and resumes after any shutdown or failure
with exactly-once semantics. By default a query stops once it has processed all available data; with a
``trigger_interval`` it keeps running and polls for new files at that interval.
"""
