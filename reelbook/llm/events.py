"""Distributed counting and scoring for language models that are too large for one machine.

A model splits text into *events*, such as words or bytes in context, and assigns each distinct event a log probability.
To sum these per document, documents are hash-partitioned into blocks. Each block's distinct events are joined to the
model once to build a small lookup table. Nothing is broadcast, and even the most frequent event has one row per block.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.llm.texts import Texts, segment_sums
from reelbook.operators.staging import materialize

# A task holds one block in memory at a time. Each block gets a task, up to MAX_TASKS; more are distributed evenly.
BLOCK_BYTES = 24 << 20
MAX_TASKS = 65_536

# A reader returns the events of all texts in order, dictionary-encoded as bytes, and the offsets of each text's events.
EventReader = Callable[[Texts], tuple[pa.DictionaryArray, np.ndarray]]

_ROW_BYTES = 64


def count_events(
    documents: DataFrame, readers: Mapping[str, EventReader], condition: Column
) -> dict[str, DataFrame]:
    """For each reader, return every distinct ``event`` with its ``count`` in the documents matching ``condition``."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = Texts.of(batch["text"])
            mask = batch["counted"].to_numpy(zero_copy_only=False)
            for model_id, reader in enumerate(readers.values()):
                yield from _add_tag_columns(
                    _count_block_events(texts, mask, reader), model=model_id
                ).to_batches()

    df = documents.select("text", F.coalesce(condition, F.lit(False)).alias("counted"))
    partial_counts = df.mapInArrow(
        count_batches, "event binary, count bigint, model int"
    )
    counts = materialize(
        partial_counts.groupBy("model", "event").agg(F.sum("count").alias("count"))
    )
    return {
        name: counts.filter(f"model = {model_id}").drop("model")
        for model_id, name in enumerate(readers)
    }


def sum_log_probs(
    documents: DataFrame,
    readers: Mapping[str, EventReader],
    scores: Mapping[str, DataFrame],
) -> DataFrame:
    """Return each row's ``doc_id`` and, per reader name, a struct of ``n_events``, ``n_known`` and total ``log10p``.

    ``scores`` must have one row of ``event, known, log10p`` for every event in the documents.
    """

    def extract_keys(block: pa.Table) -> pa.Table:
        texts = Texts.of(block["text"])
        block_id = block["block"][0].as_py()
        keys = (
            pa.table({"event": _distinct_events(texts, reader)})
            for reader in readers.values()
        )
        return pa.concat_tables(
            _add_tag_columns(events, model=model_id, block=block_id)
            for model_id, events in enumerate(keys)
        )

    def score_block(block: pa.Table, lookup: pa.Table) -> pa.Table:
        texts = Texts.of(block["text"])
        columns = {"doc_id": block["doc_id"]}
        for model_id, (name, reader) in enumerate(readers.items()):
            model_lookup = lookup.filter(
                pc.equal(lookup["model"], model_id)
            ).combine_chunks()
            columns[name] = pa.concat_arrays(
                [
                    _sum_event_scores(*reader(chunk), model_lookup)
                    for _, chunk in texts.slices()
                ]
            )
        return pa.table(columns)

    df = documents.select(F.col("doc_id").cast("bigint"), "text")
    total_bytes = df.selectExpr(
        f"coalesce(sum(octet_length(text)), 0) + {_ROW_BYTES} * count(*)"
    ).first()[0]
    num_blocks = max(
        total_bytes // BLOCK_BYTES + 1,
        documents.sparkSession.sparkContext.defaultParallelism,
    )
    num_tasks = min(num_blocks, MAX_TASKS)
    # Both consumers of the blocks reuse the same shuffle.
    blocks = df.withColumn(
        "block", F.pmod(F.hash("doc_id", "text"), num_blocks)
    ).repartitionById(num_tasks, "block")
    keys = blocks.groupBy("block").applyInArrow(
        extract_keys, "event binary, model int, block int"
    )
    tagged = [
        scores[name].withColumn("model", F.lit(model_id))
        for model_id, name in enumerate(readers)
    ]
    lookups = keys.join(
        reduce(DataFrame.unionByName, tagged), ["model", "event"]
    ).repartitionById(num_tasks, "block")
    fields = ", ".join(
        f"{name} struct<n_events bigint, n_known bigint, log10p double>"
        for name in readers
    )
    return (
        blocks.groupBy("block")
        .cogroup(lookups.groupBy("block"))
        .applyInArrow(score_block, f"doc_id long, {fields}")
    )


def _count_block_events(
    texts: Texts, mask: np.ndarray, reader: EventReader
) -> pa.Table:
    dictionaries, counts = [], []
    for rows, chunk in texts.slices():
        events, offsets = reader(chunk)
        occurrences = events.indices.to_numpy()[np.repeat(mask[rows], np.diff(offsets))]
        dictionaries.append(events.dictionary)
        counts.append(np.bincount(occurrences, minlength=len(events.dictionary)))
    merged = pa.concat_arrays(dictionaries).dictionary_encode()
    totals = np.bincount(merged.indices, np.concatenate(counts)).astype(np.int64)
    return pa.table({"event": merged.dictionary, "count": totals})


def _distinct_events(texts: Texts, reader: EventReader) -> pa.Array:
    return pa.chunked_array(
        [reader(chunk)[0].dictionary for _, chunk in texts.slices()]
    ).unique()


def _sum_event_scores(
    events: pa.DictionaryArray, offsets: np.ndarray, lookup: pa.Table
) -> pa.StructArray:
    scores = lookup.select(["known", "log10p"]).take(
        pc.index_in(events.dictionary, lookup["event"])
    )
    if scores["log10p"].null_count:
        raise LookupError("the documents have an event without a price")
    known, log10p = (
        column.to_numpy().take(events.indices.to_numpy()) for column in scores.columns
    )
    totals = [
        np.diff(offsets),
        segment_sums(known, offsets),
        segment_sums(log10p, offsets, np.float64),
    ]
    return pa.StructArray.from_arrays(totals, ["n_events", "n_known", "log10p"])


def _add_tag_columns(table: pa.Table, **tags: int) -> pa.Table:
    for name, value in tags.items():
        table = table.append_column(
            name, pa.array(np.full(len(table), value, np.int32))
        )
    return table
