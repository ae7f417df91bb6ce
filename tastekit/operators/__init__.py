"""Relational and learning operators over typed tables.

Each operator is a function from DataFrames to a DataFrame (or a fitted
model). Nothing is collected to the driver except model-sized values such as
cluster centres and trial metrics.
"""
