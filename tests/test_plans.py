"""Plan shape and agreement with Spark's built-in session windows."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from sessioncast.operators import sessions as SS
from sessioncast.plans import play_sessions as P
from sessioncast.sources.plays import valid_plays
from tests.conftest import data_dir


def _executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_shuffle_of_the_log_and_no_python(spark):
    plan = _executed(P.daily_sessions_all_users(spark, data_dir("sf0.01")))
    assert len(re.findall(r"Exchange hashpartitioning\(user_id#\d+, _bucket", plan)) == 1
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    # Only the two needed columns of the six are read from the log.
    assert "ReadSchema: struct<user_id:string,timestamp:string>" in _formatted(P.session_totals_per_user(spark, data_dir("sf0.01")))


def _formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_totals_match_session_window(spark):
    plays = valid_plays(spark.read.parquet(data_dir("sf0.01") + "/plays.parquet"))
    ours = SS.session_totals(SS.session_fragments(plays, "user_id", "sec"), "user_id")
    # Spark's session windows on whole seconds: a play within 1200 s of the previous one extends it.
    whole = plays.select("user_id", F.timestamp_seconds("sec").alias("t"))
    builtin = whole.groupBy("user_id", F.session_window("t", "1200 seconds")).count().groupBy("user_id").agg(
        F.count("*").cast("long").alias("total_sessions")
    )
    assert ours.exceptAll(builtin).count() == 0 and builtin.exceptAll(ours).count() == 0
