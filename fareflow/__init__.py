"""fareflow: taxi-trip analytics on Spark.

The package turns raw monthly trip record files and a zone lookup into clean,
typed tables and answers questions about revenue, routes, payments, peak hours,
daily trends and cohorts. Every query is a function from DataFrames to a
DataFrame, planned by Catalyst and executed by Spark, so the same code runs on a
laptop session and on a large cluster.

Layout:

* ``sources``   -- reading the raw tables, the load (ingest) jobs and data checks
* ``functions`` -- column expressions: the cleaning rule, exact money, wall-clock
  time parts, text helpers
* ``operators`` -- reusable distributed building blocks: size-checked zone joins,
  whole-table numbering and running sums, framed windows, copy expansion
* ``plans``     -- the analyses and reports, one function per question
* ``streaming`` -- Structured Streaming versions of the load and daily rollups
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
