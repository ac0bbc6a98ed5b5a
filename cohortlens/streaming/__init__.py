"""Incremental jobs on Structured Streaming.

Each job reads an input table as a file stream with its declared schema, keeps a
checkpoint below the shared folder so a restart resumes without repeats, and writes
its result either to a file sink (append) or to a table kept current in place.
"""
