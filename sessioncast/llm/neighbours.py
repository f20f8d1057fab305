"""Shows each document its successor by doc_id, with one shuffle of the texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_next(docs: DataFrame, apply: Callable[[pd.DataFrame], pd.DataFrame], schema: str, partitions: int) -> DataFrame:
    """``apply`` gets doc_id (as text, so that none becomes an inexact float), text and next_text (after the last row, the first row's), 200 rows at a time.

    Rows are in order of doc_id (nulls first), equal ids in order of their texts; null texts are empty.
    The table is cut into ranges at ids that it holds. The row at a cut also goes to the range before,
    and the first row of all to the last range, so that every row finds its successor in its own task.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    shares = [i / partitions for i in range(1, partitions)]
    found = docs.agg(F.min("doc_id").alias("first"), F.max(F.col("doc_id").isNull()).alias("nulls"), F.percentile_approx("doc_id", shares or [0.5], 10_000).alias("cuts")).first()
    first = None if found["nulls"] else found["first"]
    cuts = sorted(set(found["cuts"] or []) - {first}) if partitions > 1 else []
    if found["nulls"] and found["first"] is not None:
        cuts = sorted({*cuts, found["first"]})
    starts = F.array(*map(F.lit, cuts)).cast("array<long>")
    own = F.when(F.col("doc_id").isNull(), 0).otherwise(F.size(F.filter(starts, lambda start: start <= F.col("doc_id"))))
    copies = F.array_compact(F.array(
        F.struct(own.alias("part"), F.lit(0).alias("ahead")),
        F.when(F.array_contains(starts, F.coalesce("doc_id", F.lit(0))) & F.col("doc_id").isNotNull(), F.struct((own - 1).alias("part"), F.lit(1).alias("ahead"))),
        F.when(F.col("doc_id").eqNullSafe(F.lit(first)), F.struct(F.lit(len(cuts)).alias("part"), F.lit(2).alias("ahead"))),
    ))
    dealt = docs.select("doc_id", "text", F.explode(copies).alias("to")).select("to.part", "to.ahead", "doc_id", "text")

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the last row so far, until its successor is seen
        for batch in batches:
            for at in range(0, len(batch), 200):
                rows = batch[at : at + 200]
                if held is not None:
                    rows = pd.concat([held, rows])
                held = rows[-1:]
                shown = rows[:-1].assign(next_text=rows["text"].array[1:])
                shown = shown[(shown["ahead"] == 0) & (shown["part"].array == rows["part"].array[1:])]
                if len(shown):
                    yield apply(shown[["doc_id", "text", "next_text"]])

    dealt = dealt.repartition(len(cuts) + 1, "part").sortWithinPartitions("part", "ahead", "doc_id", "text")
    return dealt.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(pairs, schema)
