"""Skew-aware joins that distribute hot keys across many tasks.

Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle. Here one input is nearly
always an aggregate on the join key, so hot keys are detected and salted explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.operators.staging import is_broadcastable, materialize

# A key is hot if it has roughly HOT_KEY_ROWS rows or more. Only the top MAX_HOT_KEYS are salted; each remaining key then
# has less than a thousandth of the rows and is joined without salting.
HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 1_000
PROBE_FRACTION = 0.001
SALT_BUCKETS = 2_048

# Approximate number of range predicates used to cover a batch's keys.
KEY_RANGES = 16

# Cache of recently detected hot keys, keyed by the probed plan's semantic hash and the hot-key threshold.
_PROBE_CACHE_SIZE = 256
_hot_key_cache: dict[tuple[int, float], list[int]] = {}


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = (),
    probe: DataFrame | None = None,
) -> DataFrame:
    """Perform a skew-aware ``rows.join(lookup, on, how)``, for a lookup with one or a few rows per key.

    ``how`` is inner, left, left_semi or left_anti. If neither side can be broadcast, the hot keys of ``rows`` are
    salted by the ``spread_by`` columns, which should distinguish rows with the same key. Omit them only if
    ``rows`` also has just a few rows per key. If ``rows`` is expensive to compute, pass a cheaper DataFrame with the
    same keys as ``probe``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined as {how}")
    on = list(on)
    if is_broadcastable(lookup):
        return rows.join(lookup, on, how)
    if is_broadcastable(rows):
        # Spark cannot broadcast the preserved side of a join, but it can broadcast its keys to prefilter the lookup.
        filtered_lookup = (
            lookup if how == "inner" else lookup.join(rows.select(*on), on, "left_semi")
        )
        return rows.join(filtered_lookup, on, how)
    if not spread_by:
        return rows.join(lookup, on, how)
    salting = Salting(rows if probe is None else probe, on)
    return (
        salting.spread(rows, spread_by)
        .join(salting.replicate(lookup), salting.join_keys, how)
        .drop("_salt")
    )


def filter_by_batch_keys(
    table: DataFrame, batch: DataFrame, key: str, *, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of a large table whose integer key appears in the batch.

    Range predicates covering those keys are pushed down to the scan, so files sorted by the key are mostly skipped.
    """
    keys = materialize(batch.filter(f"{key} IS NOT NULL").select(key).distinct())
    min_key, max_key = keys.selectExpr(
        f"coalesce(min({key}), 0)", f"coalesce(max({key}), 0)"
    ).first()
    bucket = F.expr(f"{key} DIV {(max_key - min_key) // KEY_RANGES + 1}")
    ranges = keys.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    range_predicate = " OR ".join(
        f"{key} BETWEEN {first}L AND {last}L" for _, first, last in ranges
    )
    return lookup_join(
        table.filter(range_predicate or "false"),
        keys,
        [key],
        "left_semi",
        spread_by=spread_by,
    )


class Salting:
    """Detects the hot keys of a DataFrame, including null, and salts both sides of a join on them.

    Hot keys are detected from a sample, which affects how work is distributed but never the result. If there are none,
    both sides are left unchanged. Joins that probe the same rows share one sampling pass.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        types = dict(rows.dtypes)
        key_hash = (
            "xxhash64("
            + ", ".join(f"try_cast({key} AS {types[key]})" for key in keys)
            + ")"
        )
        hashes = [
            f"{value}L" for value in _find_hot_key_hashes(rows.select(*keys), key_hash)
        ]
        self._is_hot = f"{key_hash} IN ({', '.join(hashes)})" if hashes else None
        self.join_keys = [*keys, "_salt"] if hashes else list(keys)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split into the rows with a hot key (at most ``MAX_HOT_KEYS`` keys) and all other rows."""
        is_hot = self._is_hot or "false"
        return rows.filter(is_hot), rows.filter(f"NOT ({is_hot})")

    def spread(self, rows: DataFrame, salt_columns: Sequence[str]) -> DataFrame:
        """Salt the rows of hot keys. The salt is a hash rather than a random value, so task retries are deterministic."""
        if not self._is_hot:
            return rows
        return rows.withColumn(
            "_salt",
            F.expr(
                f"IF({self._is_hot}, pmod(hash({', '.join(salt_columns)}), {SALT_BUCKETS}), 0)"
            ),
        )

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate the rows of hot keys across all salt buckets."""
        if not self._is_hot:
            return lookup
        return lookup.withColumn(
            "_salt",
            F.expr(
                f"explode(IF({self._is_hot}, sequence(0, {SALT_BUCKETS - 1}), array(0)))"
            ),
        )

    def spread_largest(
        self, rows: DataFrame, group_column: str, salt_columns: Sequence[str]
    ) -> DataFrame:
        """Salt each hot key's largest group and replicate the others, for joining a key's groups with each other.

        The largest group has more rows than there are salt buckets, so the replicas are fewer than the join's output rows.
        """
        if not self._is_hot:
            return rows
        keys = self.join_keys[:-1]
        group_sizes = rows.filter(self._is_hot).groupBy(*keys, group_column).count()
        largest_groups = group_sizes.groupBy(*keys).agg(
            F.max(F.struct("count", group_column))[group_column].alias("_largest")
        )
        salts = f"""CASE WHEN _largest IS NULL THEN array(0)
                         WHEN _largest = {group_column} THEN array(pmod(hash({", ".join(salt_columns)}), {SALT_BUCKETS}))
                         ELSE sequence(0, {SALT_BUCKETS - 1}) END"""
        with_largest = rows.join(F.broadcast(materialize(largest_groups)), keys, "left")
        return with_largest.withColumn("_salt", F.expr(f"explode({salts})")).drop(
            "_largest"
        )


def _find_hot_key_hashes(keys: DataFrame, key_hash: str) -> list[int]:
    min_count = HOT_KEY_ROWS * PROBE_FRACTION
    cache_key = keys._jdf.queryExecution().optimizedPlan().semanticHash(), min_count
    if (hashes := _hot_key_cache.get(cache_key)) is None:
        if len(_hot_key_cache) >= _PROBE_CACHE_SIZE:
            _hot_key_cache.clear()
        counts = (
            keys.selectExpr(f"{key_hash} AS key_hash")
            .sample(PROBE_FRACTION, seed=0)
            .groupBy("key_hash")
            .count()
        )
        hot_keys = (
            counts.filter(f"count >= {min_count}")
            .orderBy(F.desc("count"))
            .take(MAX_HOT_KEYS)
        )
        hashes = _hot_key_cache[cache_key] = [row.key_hash for row in hot_keys]
    return hashes
