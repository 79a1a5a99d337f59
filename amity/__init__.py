"""Spark-native analytics for friendship graphs, business reviews, text,
model training and message streams.

Every operator takes and returns DataFrames; jobs in ``amity.plans`` read
the Parquet tables of a data folder and compose the operators.
"""

__version__ = "0.1.0"
