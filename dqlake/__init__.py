"""dqlake: data-quality checks, schema reconciliation and code profiling on Spark.

Every public function takes and returns Spark DataFrames (or writes them), so the
same code runs on a laptop session or on a cluster. The sub-packages are:

* ``functions``  - reusable Column expressions (text predicates, type mapping, hashing)
* ``sources``    - readers and writers (Parquet tables, CSV trees, schema files, JDBC)
* ``operators``  - DataFrame-to-DataFrame building blocks (rule checks, drift, profiling)
* ``plans``      - ready-made jobs that read a folder of tables and return a report
* ``streaming``  - Structured Streaming jobs over the order-update feed
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
