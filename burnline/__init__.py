"""burnline: compare personal daily energy burn with national food supply, on Spark.

The package is a set of plain functions over Spark DataFrames:

* ``sources``   read and write the raw tables, landed CSV chunks and landed JSON responses
* ``functions`` column expressions (classification, local-day arithmetic, payload parsing)
* ``operators`` reusable relational operators (pivot, nearest-value join, upsert, data tests)
* ``plans``     the jobs a data team runs: staging, country-years, baseline, facts, loads
* ``streaming`` the incremental loads as Structured Streaming queries
"""

__version__ = "0.1.0"
