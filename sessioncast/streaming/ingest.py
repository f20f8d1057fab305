"""Streaming ingest of log lines into the play table, exactly once across restarts.

The file sink writes each micro-batch's files and then commits them in its own
log under the checkpoint; files of an uncommitted batch are ignored by readers
of the table and rewritten when the batch is retried. With the source's offset
log this gives every delivered line exactly one row, whatever the stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sessioncast.sources.play_lines import parse_play_lines


def start_ingest(lines: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True,
                 interval: str | None = None) -> StreamingQuery:
    """Start appending parsed plays of a line stream to a Parquet table.

    ``available_now`` processes everything delivered so far and stops;
    otherwise batches run every ``interval`` until stopped.
    """
    writer = (
        parse_play_lines(lines)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", table_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "1 second")
    return writer.start()
