"""Prediction by partial matching: a pretrained byte-level language model whose context trie is stored in two tables.

A byte is predicted from the longest context that it followed in training. The model backs off from each longer known
context with an *escape*, whose count is that context's number of distinct successors (method C). Successors of an
escaped context cannot be the byte, so they are *excluded* from the counts of the shorter context. After the empty
context, all unseen bytes are equally likely. See Moffat, "Implementing the PPM data compression scheme" (1990).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.functions.sql import named_columns
from reelbook.llm.events import EventReader
from reelbook.llm.texts import Texts
from reelbook.operators.joins import lookup_join
from reelbook.operators.staging import materialize

# Neither byte occurs in UTF-8. START pads the context before a text, and END is predicted as the end-of-text marker.
START, END = b"\xfe", b"\xff"


def gram_reader(order: int) -> EventReader:
    """Return an n-gram reader that lowercases A-Z and emits each byte and the end marker with ``order`` prior bytes."""
    if not 0 <= order <= 7:
        raise ValueError("the order must be from 0 to 7")

    def read_ngrams(texts: Texts) -> tuple[pa.DictionaryArray, np.ndarray]:
        padded = texts.lowered().wrapped(START * order, END)
        windows = np.ndarray(
            len(padded.data), "<u8", padded.data.tobytes() + bytes(7), strides=[1]
        )
        is_complete = np.ones(len(windows), bool)
        is_complete[padded.bounds[1:, None] - np.arange(1, order + 1)] = False
        ngrams = pa.array(
            windows[is_complete] & np.uint64(256 ** (order + 1) - 1)
        ).dictionary_encode()
        ngram_bytes = (
            ngrams.dictionary.to_numpy().view(np.uint8).reshape(-1, 8)[:, : order + 1]
        )
        dictionary = (
            Texts(ngram_bytes.flatten(), np.arange(len(ngram_bytes) + 1) * (order + 1))
            .arrow()
            .cast(pa.binary())
        )
        events = pa.DictionaryArray.from_arrays(ngrams.indices, dictionary, safe=False)
        return events, texts.bounds + np.arange(len(texts) + 1)

    return read_ngrams


class ContextTrie(NamedTuple):
    """A trie in which each node is a ``context``, and its parent is that context without the oldest byte.

    ``successors`` holds the ``count`` of each ``gram``, which is a context plus the next byte. ``nodes`` holds the
    ``total`` count of a context's successors, the number of distinct successors (``kinds``), and their count in the
    parent context (``excludes``), which is excluded after an escape.
    """

    order: int
    nodes: DataFrame
    successors: DataFrame

    @classmethod
    def grow(cls, counts: DataFrame, order: int) -> "ContextTrie":
        """Build all trie levels from the highest-order n-gram counts. No join key has more than 256 rows."""
        suffixes = counts.filter("count > 0").selectExpr(
            _explode_suffixes(order), "count"
        )
        successors = materialize(
            suffixes.groupBy("gram").agg(*named_columns(count="sum(count)"))
        )
        parent_counts = successors.filter(f"length(gram) <= {order}").selectExpr(
            "gram AS shorter", "count AS count_above"
        )
        joined_df = successors.withColumn("shorter", F.expr("substring(gram, 2)")).join(
            parent_counts, "shorter", "left"
        )
        aggregations = named_columns(
            total="sum(count)",
            kinds="count(*)",
            excludes="coalesce(sum(count_above), count(*))",
        )
        return cls(
            order,
            materialize(_with_context(joined_df).groupBy("context").agg(*aggregations)),
            successors,
        )

    def prices(self, events: DataFrame) -> DataFrame:
        """Return the log probability (``log10p``) of each distinct ``event``, with ``known`` set if it needs no escape."""
        event_counts = events.selectExpr("event AS gram").join(
            self.successors, "gram", "left"
        )
        matched_df = _with_context(event_counts.filter("count IS NOT NULL")).join(
            self.nodes, "context"
        )
        known_df = matched_df.selectExpr(
            "gram AS event", "true AS known", "log10(count / (total + kinds)) AS log10p"
        )
        unseen_df = materialize(
            event_counts.filter("count IS NULL").selectExpr("gram AS event")
        )
        return materialize(known_df.unionByName(self._prices_after_escapes(unseen_df)))

    def _prices_after_escapes(self, events: DataFrame) -> DataFrame:
        """Score unseen events by backing off along each one's path to the root. Nodes near the root are hot keys."""
        suffixes = _with_context(
            events.selectExpr("event", _explode_suffixes(self.order))
        )
        path_nodes = lookup_join(
            suffixes, self.nodes, ["context"], "left", spread_by=["event"]
        )
        path_nodes = lookup_join(
            path_nodes,
            self.successors,
            ["gram"],
            "left",
            spread_by=["event"],
            probe=suffixes,
        )
        node_expr = "IF(total IS NULL, NULL, struct(length(context), total, kinds, excludes, count))"
        paths = path_nodes.groupBy("event").agg(
            *named_columns(path=f"sort_array(collect_list({node_expr}), false)")
        )
        backoff_expr = """
            aggregate(
                path,
                named_struct('log10p', 0D, 'excluded', 0L, 'found', false),
                (state, node) -> IF(state.found, state, named_struct(
                    'log10p',
                    state.log10p + log10(coalesce(node.count, node.kinds) / (node.total - state.excluded + node.kinds)),
                    'excluded', node.excludes,
                    'found', node.count IS NOT NULL)),
                state -> state.log10p - IF(state.found, 0D, log10(256 - state.excluded)))
        """
        return paths.select("event", *named_columns(known="false", log10p=backoff_expr))


def _explode_suffixes(order: int) -> str:
    return f"explode(array({', '.join(f'substring(event, {start})' for start in range(1, order + 2))})) AS gram"


def _with_context(ngrams: DataFrame) -> DataFrame:
    return ngrams.withColumn("context", F.expr("substring(gram, 1, length(gram) - 1)"))
