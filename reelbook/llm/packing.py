"""Pack documents, in id order, into fixed-length token sequences.

Dynamic programming chooses where each sequence ends, trading off padding against the penalty for splitting a document.
The corpus is range-partitioned by id, one range per task, and each range is split into blocks of a few hundred
sequences, within which the packing is optimal. Range and block boundaries depend only on the input rows, so the result
is deterministic across runs and clusters.
"""

from collections import deque
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.functions.sql import named_columns
from reelbook.llm.bpe import ENCODING_BYTES, Vocabulary
from reelbook.llm.columns import array_literal, let
from reelbook.llm.texts import Texts, segment_ids

# Once MAX_RANGES is reached, ranges grow in size rather than number. This caps the sample used to set their bounds.
DOCUMENTS_PER_RANGE = 8_192
MAX_RANGES = 65_536
_SAMPLES_PER_RANGE = 16
_MIN_INT64 = -(1 << 63)

_SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, token_ids binary, "
    "pieces array<struct<doc_id bigint, start bigint, length bigint, doc_tokens bigint, offset bigint>>"
)


class PackingConfig(NamedTuple):
    """Sequence packing options.

    Penalties are measured in padding tokens. Only a sentence longer than ``long_sentence`` tokens, or than the window,
    may be split.
    """

    window: int = 2_048
    end_id: int = 1
    padding_id: int = 0
    sentence_penalty: int = 16
    mid_sentence_penalty: int = 64
    long_sentence: int = 128


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize and pack the documents, returning one row per sequence with:

    - ``sequence_id``, which increases in packing order but is not consecutive;
    - ``n_tokens``, and the ``token_ids`` as little-endian unsigned 32-bit integers, padded to the window;
    - ``pieces``: for each part of a document, its ``doc_id``, its ``start`` and ``length`` among the ``doc_tokens``
      tokens of that document, and its ``offset`` in the sequence.

    Each document ends with ``end_id``, so a null or empty text is one token. A long text spans multiple sequences. Null
    ids sort first. Rows with duplicate ids are all packed, ordered by the hash of their text.
    """
    if config.window < 1:
        raise ValueError("the window must hold at least one token")
    input_df = documents.select(F.col("doc_id").cast("bigint"), "text")
    doc_id = F.coalesce("doc_id", F.lit(_MIN_INT64))
    row_hash = F.xxhash64("doc_id", "text")
    range_bounds = _sample_range_bounds(input_df.select(doc_id.alias("id")))
    block_bytes = ENCODING_BYTES

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_sequences = 0
        detector = _SentenceBoundaryDetector(vocabulary)
        for block in _blocks(batches, block_bytes):
            encoded = vocabulary.encode(Texts.of(block["text"]))
            tokens = np.insert(
                encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], config.end_id
            )
            doc_bounds = encoded.offsets.to_numpy() + np.arange(len(encoded) + 1)
            cuts = choose_cuts(
                *_find_candidate_cuts(
                    doc_bounds, detector.sentence_starts(tokens), config
                ),
                config.window,
            )
            first_id = (block["range"][0].as_py() << 40) + n_sequences
            yield _build_sequences(
                block["doc_id"].combine_chunks(),
                tokens,
                doc_bounds,
                cuts,
                first_id,
                config,
            )
            n_sequences += len(cuts) - 1

    with_range_df = input_df.withColumn(
        "range",
        _find_range_index(
            F.struct(doc_id.alias("id"), row_hash.alias("hash")), range_bounds
        ),
    )
    sorted_df = with_range_df.repartitionById(
        len(range_bounds) + 1, "range"
    ).sortWithinPartitions(doc_id, row_hash)
    return sorted_df.mapInArrow(pack_partition, _SEQUENCE_SCHEMA)


def choose_cuts(
    positions: np.ndarray, penalties: np.ndarray, window: int
) -> np.ndarray:
    """Return the minimum-cost path from the first position to the last, in steps of at most ``window``.

    A step costs its padding plus the penalty at its end position. Adding each position to its own cost makes the cost
    of a step independent of where it starts. The best predecessor is then a sliding window minimum, which is tracked
    with a monotonic queue.
    """
    queue, predecessors = deque([(0, 0, 0)]), [0]
    for position, penalty in zip(
        positions[1:].tolist(), penalties[1:].tolist(), strict=True
    ):
        while queue[0][1] < position - window:
            queue.popleft()
        cost, _, best = queue[0]
        cost += window + penalty
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, len(predecessors)))
        predecessors.append(best)
    path = [len(predecessors) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return positions[path[::-1]]


class _SentenceBoundaryDetector:
    def __init__(self, vocabulary: Vocabulary):
        self._ends_line, self._ends_sentence, self._begins_blank = (
            pc.match_substring_regex(vocabulary.tokens, pattern)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
            for pattern in (r"\n$", r"""[.!?]["')\]]*$""", r"^\s")
        )

    def sentence_starts(self, tokens: np.ndarray) -> np.ndarray:
        """Return the positions after a newline, or between sentence-ending punctuation and whitespace."""
        clipped_ids = np.minimum(tokens, len(self._ends_line) - 1)
        before, after = clipped_ids[:-1], clipped_ids[1:]
        return 1 + np.flatnonzero(
            self._ends_line[before]
            | self._ends_sentence[before] & self._begins_blank[after]
        )


def _find_candidate_cuts(
    doc_bounds: np.ndarray, sentence_starts: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions at which a sequence may end, and the penalty for each."""
    starts = np.sort(np.concatenate([doc_bounds, sentence_starts]))
    lengths = np.diff(starts)
    is_candidate = np.append(
        np.repeat(lengths > min(config.long_sentence, config.window), lengths), True
    )
    is_candidate[starts] = True
    positions = np.flatnonzero(is_candidate)
    penalties = np.full(len(positions), config.mid_sentence_penalty)
    penalties[np.searchsorted(positions, sentence_starts)] = config.sentence_penalty
    penalties[np.searchsorted(positions, doc_bounds)] = 0
    return positions, penalties


def _build_sequences(
    doc_ids: pa.Array,
    tokens: np.ndarray,
    doc_bounds: np.ndarray,
    cuts: np.ndarray,
    first_id: int,
    config: PackingConfig,
) -> pa.RecordBatch:
    padded = np.full((len(cuts) - 1, config.window), config.padding_id, "<u4")
    padded[np.arange(config.window) < np.diff(cuts)[:, None]] = tokens
    edges = np.union1d(doc_bounds, cuts)
    piece_bounds = np.searchsorted(edges, cuts)
    doc_indices = segment_ids(np.searchsorted(edges, doc_bounds))
    pieces = {
        "doc_id": doc_ids.take(doc_indices),
        "start": edges[:-1] - doc_bounds[doc_indices],
        "length": np.diff(edges),
        "doc_tokens": np.diff(doc_bounds)[doc_indices],
        "offset": edges[:-1] - cuts[segment_ids(piece_bounds)],
    }
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(padded)),
            "n_tokens": np.diff(cuts),
            "token_ids": [row.tobytes() for row in padded],
            "pieces": pa.ListArray.from_arrays(
                piece_bounds, pa.record_batch(pieces).to_struct_array()
            ),
        }
    )


def _sample_range_bounds(ids: DataFrame) -> list[dict[str, int]]:
    """Return the upper bound (``id`` and ``hash``) of every range but the last, without reading the text column.

    Unlike ``repartitionByRange``, this samples deterministically by hash. Each id is sampled in proportion to its row
    count, and its samples divide the hash space evenly, so a heavily skewed id is spread across multiple ranges.
    """
    n_rows = ids.count()
    n_ranges = min(n_rows // DOCUMENTS_PER_RANGE + 1, MAX_RANGES)
    if n_ranges == 1:
        return []
    sample_size = n_ranges * _SAMPLES_PER_RANGE
    stride = n_rows // sample_size + 1
    draw_counts = ids.groupBy("id").agg(
        *named_columns(draws=f"(count(*) + pmod(xxhash64(id), {stride})) DIV {stride}")
    )
    sample = (
        draw_counts.filter("draws > 0")
        .orderBy(F.desc("draws"), F.xxhash64("id"))
        .limit(2 * sample_size)
        .toArrow()
        .sort_by("id")
    )
    candidate_bounds = (
        {"id": doc_id, "hash": _MIN_INT64 + (draw << 64) // draws}
        for doc_id, draws in zip(*sample.to_pydict().values())
        for draw in range(draws)
    )
    return list(
        islice(candidate_bounds, _SAMPLES_PER_RANGE, sample_size, _SAMPLES_PER_RANGE)
    )


def _find_range_index(key: Column, range_bounds: list[dict[str, int]]) -> Column:
    """Return the number of range bounds less than ``key``, using binary search."""
    bounds_array = array_literal(range_bounds, "array<struct<id bigint, hash bigint>>")
    steps = array_literal(
        [1 << bit for bit in reversed(range(len(range_bounds).bit_length()))],
        "array<int>",
    )

    def binary_search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(bounds_array, index + step - 1) < target, index + step
            ).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance)

    return let(key, binary_search)


def _blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.Table]:
    """Regroup rows into blocks by cumulative text size, independently of Spark's batch boundaries."""

    def iter_block_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        base_offset = 0
        for batch in batches:
            offsets = (
                base_offset + Texts.of(batch["text"]).bounds + np.arange(len(batch) + 1)
            )
            base_offset = offsets[-1]
            for block_id, start, n_rows in zip(
                *np.unique(offsets[:-1] // block_bytes, True, return_counts=True)
            ):
                yield block_id, batch.slice(start, n_rows)

    for _, parts in groupby(iter_block_slices(), itemgetter(0)):
        yield pa.Table.from_batches([part for _, part in parts])
