"""Session analytics and activity forecasting on Spark.

The package turns raw play logs into listening sessions, daily session
series and quantile forecasts. Every stage is a DataFrame transformation, so
Catalyst plans it and the cluster runs it; no series or table passes through
the driver.

Layout:

* ``functions`` - column expressions (time parsing, log line splitting, number parsing).
* ``sources``   - readers and writers for the log, snapshots and forecast files.
* ``operators`` - table operators: sessionization, series shaping, quality checks,
  forecasting models, sketches.
* ``plans``     - one function per named job, taking ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming versions of ingest and sessionization.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
