"""Operators that prepare text for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame with
its own parameters, and a job ``(spark, data_dir)`` that applies it to a whole
table. ``words`` and ``tokens`` are the text helpers that they share.
"""
