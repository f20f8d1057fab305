"""The whole job from raw tab-separated log files to the report."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sessioncast import pipeline
from sessioncast.functions.lines import PLAY_FIELDS
from tests.conftest import data_dir


def test_run_pipeline_from_log_files(spark, tmp_path):
    plays = spark.read.parquet(data_dir("odd") + "/plays.parquet")
    # Rows a plain tab-separated file holds unchanged become the log files of this run.
    plain = F.lit(True)
    for f in PLAY_FIELDS:
        plain = plain & (F.col(f).isNull() | (~F.col(f).rlike('[\\t\\r\\n"]') & (F.col(f) != "")))
    src = str(tmp_path / "logs")
    plays.where(plain).write.options(
        sep="\t", quote="\u0000", header=False, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(src)
    out = str(tmp_path / "out")
    report = pipeline.run_pipeline(spark, src, out).collect()
    listeners = {r.item_id for r in report}
    assert listeners and len(report) == 90 * len(listeners)
    assert all(r.p_30 <= r["forecast(p_50)"] <= r.p_90 for r in report)
    for name in ("plays", "processed_data", "models", "forecast_output.csv", "postprocessed_forecast_output.csv"):
        assert os.path.isdir(os.path.join(out, name))
    series = spark.read.csv(os.path.join(out, "processed_data"), sep="\t", header=True)
    assert series.columns == ["date", "number_of_sessions"]
    assert pipeline.preview(plays, 5, ("user_id", "timestamp")).count() == 5


def test_only_the_newest_export_is_read(spark, tmp_path):
    import datetime as dt
    import os

    import pytest

    from sessioncast.pipeline import forecast_from_exports, train_from_exports
    from sessioncast.sources.exports import read_newest_series

    folder = tmp_path / "exports {1}"
    folder.mkdir()

    def export(name: str, days: int, age: int) -> None:
        rows = [f"{dt.date(2024, 1, 1) + dt.timedelta(days=i)}\t{i % 7}" for i in range(days)]
        (folder / name).write_text("\n".join(["date\tnumber_of_sessions", *rows]) + "\n")
        os.utime(folder / name, (1_700_000_000 - age, 1_700_000_000 - age))

    with pytest.raises(FileNotFoundError):
        read_newest_series(spark, str(folder))
    export("part-b.csv", 130, age=50)
    export("part-c.csv", 3, age=100)
    export("notes.tsv", 5, age=0)
    assert read_newest_series(spark, str(folder)).count() == 130
    models = str(tmp_path / "models")
    assert [row.item_id for row in train_from_exports(spark, str(folder), models).collect()] == ["series_1"]
    export("part-a.csv", 140, age=10)
    ahead = {row.timestamp: row["mean"] for row in forecast_from_exports(spark, str(folder), models).collect()}
    assert min(ahead) == dt.date(2024, 1, 1) + dt.timedelta(days=140) and len(ahead) == 90
    assert all(abs(mean - (day - dt.date(2024, 1, 1)).days % 7) < 1e-6 for day, mean in ahead.items())
