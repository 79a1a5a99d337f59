"""Jobs: each reads the tables of a data folder and composes operators.

Every job function takes ``(spark, data_dir)`` plus keyword parameters with
the documented defaults, and returns a lazy DataFrame (stream jobs return the
final result read back from their output folder).
"""
