"""Jobs: each reads the input tables from a folder and composes the operators.

Every job takes ``(spark, data_dir)`` plus keyword parameters with defaults, and
returns a DataFrame (sinks also write their outputs).
"""
