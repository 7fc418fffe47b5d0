"""Structured Streaming jobs over the log tables.

Each job is a streaming DataFrame definition plus a sink with a checkpoint:
offsets and operator state live in the checkpoint folder, so a restarted
query resumes where it stopped, loading nothing twice and losing nothing.
Event time is naive local time; it is cast to Spark's zoned timestamp (the
session zone is UTC, so the wall clock does not move) because watermarks
need that type.
"""
