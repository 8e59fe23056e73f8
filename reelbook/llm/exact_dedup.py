"""Incremental exact deduplication for a corpus ingested in batches.

Each batch is stored as an immutable snapshot of its digests, with one binary fuse filter per bucket. Digests from later
batches are prefiltered with those filters, and only the positives are joined to the snapshot. Duplicates within a batch
are grouped separately. Texts are shuffled only when their digests match, and a byte comparison confirms each match.

Texts are duplicates if they are identical after ASCII lowercasing.
"""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions.sql import named_columns
from reelbook.llm.columns import ascii_lower
from reelbook.llm.fuse_filter import FuseFilter
from reelbook.llm.selection import filter_by_decisions, deduplicate_by_group, text_hash
from reelbook.operators.joins import lookup_join
from reelbook.operators.staging import materialize
from reelbook.sources.scratch import allocate_scratch_folder

DIGESTS_PER_BUCKET = 500_000

_DIGEST_EXPR = "unhex(sha2(normalised, 256))"
_FILTER_SCHEMA = (
    "bucket bigint, buckets bigint, seed bigint, segment_length bigint, slots binary"
)

# Full-table joins use this digest prefix as the join key. Collisions are resolved by the full digest and text bytes.
_PREFIX_EXPR = "substring(digest, 1, 8)"


class Snapshot:
    """The persisted index of one batch: its distinct digests, their row counts, and their membership filters."""

    def __init__(self, spark: SparkSession, location: str):
        self.digests = spark.read.schema(
            "key bigint, digest binary, count bigint"
        ).parquet(f"{location}/digests")
        self.filters = spark.read.schema(_FILTER_SCHEMA).parquet(f"{location}/filters")
        first_filter = self.filters.select("buckets").first()
        self.buckets: int = first_filter.buckets if first_filter else 1

    @classmethod
    def take(cls, batch: DataFrame, location: str) -> "Snapshot":
        """Index the output of ``digest_documents`` in a new directory."""
        spark = batch.sparkSession
        batch.groupBy("digest").count().withColumn(
            "key", F.xxhash64("digest")
        ).write.parquet(f"{location}/digests")
        keys = spark.read.schema("key bigint").parquet(f"{location}/digests")
        num_buckets = 1 << (keys.count() // DIGESTS_PER_BUCKET).bit_length()

        def build_filter(bucket: pa.Table) -> pa.Table:
            fuse_filter = FuseFilter.build(bucket["key"].to_numpy())
            return pa.Table.from_pylist(
                [
                    {"bucket": bucket["bucket"][0].as_py(), "buckets": num_buckets}
                    | fuse_filter._asdict()
                ]
            )

        filters = (
            keys.withColumn("bucket", F.pmod("key", num_buckets))
            .groupBy("bucket")
            .applyInArrow(build_filter, _FILTER_SCHEMA)
        )
        filters.write.parquet(f"{location}/filters")
        return cls(spark, location)

    def screen(self, incoming: "Snapshot") -> DataFrame:
        """Return incoming digests that may be in this snapshot, with no false negatives and a 1/256 false positive rate.

        Bucket counts are powers of two, so each finer bucket maps to one filter and both cogroup sides stay bounded.
        """

        def apply_filter(digests: pa.Table, filters: pa.Table) -> pa.Table:
            if not filters.num_rows:
                return digests.select(["digest"]).slice(0, 0)
            fuse_filter = FuseFilter(
                **filters.select(FuseFilter._fields).to_pylist()[0]
            )
            return digests.select(["digest"]).filter(
                fuse_filter.admits(digests["key"].to_numpy())
            )

        num_buckets = max(self.buckets, incoming.buckets)
        digests = incoming.digests.select(
            "key", "digest", F.pmod("key", num_buckets).alias("bucket")
        )
        filters = self.filters.withColumn(
            "bucket",
            F.expr(f"explode(sequence(bucket, {num_buckets - 1}, {self.buckets}))"),
        )
        return (
            digests.groupBy("bucket")
            .cogroup(filters.groupBy("bucket"))
            .applyInArrow(apply_filter, "digest binary")
        )


def digest_documents(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the SHA-256 ``digest`` of each normalised text, computed in one pass."""
    return materialize(_normalise_and_digest(documents).drop("normalised"))


def find_duplicates(
    corpus: DataFrame,
    digests: DataFrame,
    incoming: Sequence[Snapshot],
    earlier: Sequence[Snapshot] = (),
) -> DataFrame:
    """Check the rows in ``digests``, indexed by ``incoming``, against each other and the ``earlier`` snapshots.

    ``corpus`` contains the documents of all these snapshots. See ``find_exact_duplicates`` for the output.
    """
    matches, seen = [], list(earlier)
    for batch in incoming:
        matches.append(batch.digests.filter("count > 1").select("digest"))
        matches += [
            snapshot.digests.select("digest").join(snapshot.screen(batch), "digest")
            for snapshot in seen
        ]
        seen.append(batch)
    candidates = materialize(
        _with_prefix(reduce(DataFrame.union, matches)).select("prefix").distinct()
    )
    digests = _with_prefix(digests)
    if earlier:
        # Earlier snapshots identify rows only by digest, so all texts must be rehashed.
        texts = _join_by_digest(
            _with_prefix(_normalise_and_digest(corpus)),
            candidates,
            "left_semi",
            probe=digests,
        ).drop("prefix")
    else:
        candidate_keys = materialize(
            _join_by_digest(digests.drop("digest"), candidates, "left_semi")
        )
        texts = _normalise_and_digest(filter_by_decisions(corpus, candidate_keys))
    compared = _compare_bytes(digests, texts)
    keep_id = "IF(group_size IS NULL, doc_id, keep_id)"
    return compared.select(
        "doc_id",
        *named_columns(
            keep_id=keep_id,
            group_size="coalesce(group_size, 1L)",
            kept=f"doc_id <=> {keep_id}",
        ),
        *named_columns(text_sha256="lower(hex(digest))"),
        "text_hash",
    )


def find_exact_duplicates(documents: DataFrame, num_batches: int = 2) -> DataFrame:
    """Group exact duplicates across a whole corpus. The result does not depend on ``num_batches``.

    Each row gets ``doc_id``, ``keep_id`` (the largest id among equal texts), ``group_size``, ``kept``, ``text_sha256``
    of the normalised text, and ``text_hash``. Null and empty texts are equal. Null ids rank lowest. Duplicate rows all
    count towards the group size, and every row with the largest id is marked as kept.
    """
    digests = digest_documents(documents)
    snapshot_dir = allocate_scratch_folder(documents.sparkSession, "snapshots")
    batch_id = F.pmod(F.xxhash64("doc_id", "text_hash"), num_batches)
    snapshots = [
        Snapshot.take(digests.filter(batch_id == i), f"{snapshot_dir}/{i}")
        for i in range(num_batches)
    ]
    return find_duplicates(documents, digests, snapshots)


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate documents, keeping exactly one row per distinct text: the one with the largest id."""
    return deduplicate_by_group(
        documents, find_exact_duplicates(documents), "text_sha256"
    )


def _normalise_and_digest(documents: DataFrame) -> DataFrame:
    texts = documents.select(
        "doc_id", text_hash(), ascii_lower("text").cast("binary").alias("normalised")
    )
    return texts.withColumn("digest", F.expr(_DIGEST_EXPR))


def _with_prefix(rows: DataFrame) -> DataFrame:
    return rows.withColumn("prefix", F.expr(_PREFIX_EXPR))


def _join_by_digest(
    rows: DataFrame,
    lookup: DataFrame,
    how: str,
    probe: DataFrame | None = None,
    on: str = "prefix",
) -> DataFrame:
    return lookup_join(rows, lookup, [on], how, spread_by=["doc_id"], probe=probe)


def _compare_bytes(digests: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add ``keep_id`` and ``group_size`` to the candidate duplicate rows.

    Equal texts are aggregated map-side, so even a huge group shuffles one row per task. If there are no digest
    collisions, the text is then dropped. Otherwise it is retained to resolve each row's group.
    """
    groups = candidates.groupBy("digest", "normalised").agg(
        *named_columns(keep_id="max(doc_id)", group_size="count(*)")
    )
    digest_lookup = materialize(groups.drop("normalised"))
    prefix_lookup = materialize(_with_prefix(digest_lookup).drop("digest"))
    for join_key, lookup in (("prefix", prefix_lookup), ("digest", digest_lookup)):
        if lookup.groupBy(join_key).count().filter("count > 1").isEmpty():
            return _join_by_digest(digests, lookup, "left", on=join_key)
    text_hash_lookup = (
        candidates.drop("doc_id")
        .distinct()
        .join(groups, ["digest", "normalised"])
        .drop("normalised")
    )
    return lookup_join(
        digests,
        materialize(text_hash_lookup),
        ["digest", "text_hash"],
        "left",
        spread_by=["doc_id"],
    )
