"""aerotrail: distributed travel-log analytics on Apache Spark.

Every analysis is a lazy function from Spark DataFrames to a DataFrame, built
from Spark's own relational operators so Catalyst can prune, push down and
plan it. Modules:

* ``functions``  column expressions (date rule, country forms, CSV fields)
* ``sources``    readers for the parquet tables, CSV files and export lines
* ``operators``  reusable skew-aware operators (pair joins, ordered scans,
                 connected components)
* ``plans``      the analyses and reports themselves
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
