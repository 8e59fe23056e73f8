"""Filter documents using keep/drop decisions computed separately from the document text.

Decisions are keyed by ``doc_id`` and ``text_hash``. The hash distinguishes rows with null or duplicate ids.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.functions.sql import named_columns
from reelbook.operators.staging import materialize

# Broadcast up to this many decisions (16 bytes each). Above this limit, both sides of the join are shuffled.
MAX_BROADCAST_DECISIONS = 1_000_000


def text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def filter_by_decisions(
    documents: DataFrame, decisions: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return documents that match a decision, or the rest with ``left_anti``. ``decisions`` must be cheap to count."""
    keys = decisions.select("doc_id", "text_hash")
    if keys.count() <= MAX_BROADCAST_DECISIONS:
        keys = F.broadcast(keys)
    join_condition = "document.doc_id <=> verdict.doc_id AND xxhash64(document.text) = verdict.text_hash"
    return documents.alias("document").join(
        keys.alias("verdict"), F.expr(join_condition), how
    )


def deduplicate_by_group(
    documents: DataFrame, decisions: DataFrame, group_column: str
) -> DataFrame:
    """Return the one document marked ``kept`` in each group, with all its columns.

    Several rows with the same id can be marked ``kept``. In that case, keep a single row with the largest text hash.
    """
    decisions = materialize(
        decisions.select(group_column, "doc_id", "text_hash", "kept")
    )
    aggregations = named_columns(
        doc_id="max(doc_id)", text_hash="max(text_hash)", rows="count(*)"
    )
    tied_groups = materialize(
        decisions.filter("kept")
        .groupBy(group_column)
        .agg(*aggregations)
        .filter("rows > 1")
    )
    dropped = decisions.filter("NOT kept")
    if tied_groups.isEmpty():
        return filter_by_decisions(documents, dropped, "left_anti")
    tied_decisions = decisions.filter("kept").join(
        tied_groups, group_column, "left_semi"
    )
    resolved_ties = filter_by_decisions(documents, tied_groups).dropDuplicates(
        ["doc_id", "text"]
    )
    return filter_by_decisions(
        documents, dropped.unionByName(tied_decisions), "left_anti"
    ).union(resolved_ties)
