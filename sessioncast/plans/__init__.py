"""Named jobs. Each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the input tables as ``<name>.parquet``. Jobs that write
files put them under the session's shared checkpoint folder.

Modules:

* ``play_sessions`` - sessions, totals, rankings and daily counts from the play log;
* ``top_user`` - the most active listener(s)' validated, exported daily series;
* ``play_log`` - log-line ingest, audits, quarantine, repeats, late lines, repairs, upserts;
* ``stored_series`` / ``snapshots`` / ``orders`` - stored and exported daily series;
* ``forecasting`` / ``raw_forecasts`` / ``reporting`` - backtests, model choice,
  stored models, forecasts, forecast checks and the report;
* ``audience`` - weekly charts, retention and peak load;
* ``forecast_accuracy`` - stored forecasts against what happened since;
* ``sketches`` - estimates with stated error bounds.

The ``*_sql`` modules hold DuckDB statements of the same results, used by the tests.
"""
