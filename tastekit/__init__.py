"""tastekit: ratings, purchases, points and messages as Spark DataFrame jobs.

The library loads raw delimited feeds into typed tables, summarises
purchases, builds reproducible rating splits, tunes and evaluates
collaborative-filtering recommenders, clusters points and trains text and
tree classifiers. Every operator is a function from DataFrames to a
DataFrame; the caller owns the SparkSession.

Subpackages:

* ``sources``   - readers and validators for each raw feed, and text sinks.
* ``functions`` - reusable column expressions (trimming, number checks, hashing, vectors).
* ``operators`` - relational and learning operators over typed tables.
* ``plans``     - whole jobs that read a data folder and run the operators.
* ``streaming`` - Structured Streaming versions of the feed jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
