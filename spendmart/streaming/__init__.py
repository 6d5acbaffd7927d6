"""Structured Streaming jobs that incrementally update stored tables as new data arrives.

Each job takes streaming DataFrames and returns a ``DataStreamWriter`` with its checkpoint location set;
choose a trigger and call ``start``. Rows can arrive over a year late and must still be processed, so there
are no watermarks. Processed ids are instead stored in Parquet and committed together with the results,
which keeps them out of executor state and makes replaying a micro-batch after a crash idempotent.
"""
