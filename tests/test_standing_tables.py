"""Tables that jobs keep up to date: deduplicated plays of a stream and the stored daily series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sessioncast.sources.series_table import merge_daily_counts, write_months


def test_merging_rewrites_only_changed_months(spark, tmp_path):
    schema, table = "series_id string, date date, number_of_sessions long", str(tmp_path / "series")
    stored = [("a", dt.date(2020, 1, 5), 1), ("a", dt.date(2020, 2, 5), 2), ("b", dt.date(2020, 2, 6), 3), ("b", dt.date(2020, 3, 1), 4)]
    write_months(spark.createDataFrame(stored, schema), table)

    def files() -> dict[str, set[str]]:
        found: dict[str, set[str]] = {}
        for row in spark.read.parquet(table).select("month", F.input_file_name().alias("file")).collect():
            found.setdefault(str(row["month"]), set()).add(row["file"])
        return found

    before = files()
    fresh = spark.createDataFrame([("a", dt.date(2020, 2, 5), 9), ("c", dt.date(2020, 2, 7), 1), ("b", dt.date(2020, 3, 1), 4)], schema)
    merge_daily_counts(fresh, table, "series_id", "number_of_sessions")
    merged = files()
    assert {month for month in merged if merged[month] != before[month]} == {"2020-02-01"}
    rows = sorted(tuple(row) for row in spark.read.parquet(table).drop("month").collect())
    assert rows == [stored[0], ("a", dt.date(2020, 2, 5), 9), ("b", dt.date(2020, 2, 6), 3), stored[3], ("c", dt.date(2020, 2, 7), 1)]
    merge_daily_counts(fresh, table, "series_id", "number_of_sessions")
    assert files() == merged
