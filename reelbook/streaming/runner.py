"""Shared streaming helpers for reading the inbox, deduplication and exactly-once micro-batch writes."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelbook.schemas import TABLES, to_ddl
from reelbook.sources.scratch import scratch_scope
from reelbook.sources.table import Watermarks

MAX_BATCH_BYTES = 64 << 30


def read_inbox(
    spark: SparkSession, inbox: str, table_name: str, *, in_order: bool = False
) -> DataFrame:
    """Read a directory of Parquet files as a stream with the table's declared schema.

    A backlog is processed in size-limited micro-batches, which can split a delivery's files across batches in any
    order. Set ``in_order`` to read all pending files in a single batch instead.
    """
    reader = spark.readStream.schema(to_ddl(TABLES[table_name]))
    return (
        reader if in_order else reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    ).parquet(inbox)


def deduplicate_stream(stream_df: DataFrame, id_col: str) -> DataFrame:
    """Keep only the first row for each id. Seen ids are retained in the state store indefinitely.

    Streaming ``dropDuplicates`` has no map-side combine, so each Arrow batch is deduplicated first to avoid shuffling
    large numbers of duplicates.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            yield batch.take(np.unique(batch[id_col], return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [id_col]
    )


def start(
    stream_df: DataFrame,
    checkpoint: str,
    apply_batch: Callable[[DataFrame, Watermarks], None],
    *,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query with trigger interval ``every``, such as "1 minute". If unset, process available data and stop.

    Spark replays a batch if the query stopped before checkpointing its completion. ``apply_batch`` therefore receives
    batch-id watermarks to commit with its writes, and must skip tables that have already reached them.
    """

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            apply_batch(batch_df, {f"stream:{query_id}": batch_id})

    writer = (
        stream_df.writeStream.foreachBatch(handle)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
