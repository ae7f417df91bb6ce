"""Readers for the raw feeds, each returning typed rows and quarantined rows.

Every reader takes a DataFrame of raw lines (or raw records) and returns a
``Parsed`` pair: ``valid`` with the declared schema and ``rejected`` with the
untouched input and a reason. Nothing is inferred and nothing raises on a bad
line, so one malformed line never stops a job over billions of good ones.
"""

from tastekit.sources.parsed import Parsed

__all__ = ["Parsed"]
