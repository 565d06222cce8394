"""Run streaming queries that write to stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wristwise.sources.store import JobOutput


def run_stream(
    stream: DataFrame,
    merge_batch: Callable[[DataFrame], None],
    out: JobOutput,
    table_name: str,
    interval: str | None,
) -> DataFrame:
    """Pass each micro-batch to ``merge_batch``, which maintains the table ``table_name``, then return that table.

    Without an ``interval`` the stream stops once it has caught up. The checkpoint is stored with the tables.
    After a restart Spark replays the unfinished batch, and since every merge is idempotent,
    nothing is lost or counted twice.
    """
    run_query(
        stream.writeStream.foreachBatch(lambda batch, _: merge_batch(batch)),
        f"{out.path}/_progress",
        interval,
    )
    if not out.table(table_name).exists():
        merge_batch(stream.sparkSession.createDataFrame([], stream.schema))
    return out.table(table_name).read()


def run_query(
    writer: DataStreamWriter, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Run a query from its ``checkpoint`` until it has caught up, or until it is stopped if ``interval`` is set."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query
