"""Find similar movies by the Jaccard similarity of their genres and keywords (together called traits).

Each distinct trait set is searched once, using two strategies that together give exact results.

A small set is indexed by every subset that a match could share with it, and is compared only with the few smallest
sets containing each subset, since those differ from it least. The similarity follows from the sizes of the two sets and
the subset, so candidate pairs do not need to carry the traits. The cost is linear in the number of sets.

Pairs involving a large set use prefix filtering: they are joined on their rarest shared trait, which must be among the
rarer traits of both. See Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection" (2008). If
even the prefix traits are common, the comparisons are quadratic in the number of similarly sized sets containing them,
and are distributed evenly across tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelbook.functions.lists import item_set
from reelbook.functions.sql import named_columns
from reelbook.operators.joins import Salting, lookup_join
from reelbook.operators.staging import materialize

# Maximum set size for which all subsets are enumerated.
SMALL_SET_THRESHOLD = 9

# Target block size when comparing the sets indexed by the same trait.
SETS_PER_BLOCK = 1_000

# A set is replicated once per block it is compared with. Beyond this limit, blocks grow in size instead of in number.
MAX_BLOCKS = 16

# A subset is keyed by its size and a 96-bit hash. For a billion subsets, the collision probability is below 1e-11.
_SUBSET_KEY = ["long_hash", "short_hash", "shared"]
_SKETCH_COLUMNS = [f"sketch_{word}" for word in range(4)]


def similar_movies(
    movies: DataFrame, *, limit: int = 5, min_similarity: float = 0.5
) -> DataFrame:
    """For each movie with a keyword, return up to ``limit`` others ranked by Jaccard similarity of genres and keywords.

    The result is identical to an all-pairs comparison. Ties are broken by ascending id.
    """
    threshold = f"{float(min_similarity)}D"
    # Items never contain a comma, so a comma prefix distinguishes genres from keywords.
    traits = f"sort_array(concat({item_set('keywords')}, transform({item_set('genres')}, genre -> ',' || genre)))"
    movie_traits = movies.filter(f"size({item_set('keywords')}) > 0").select(
        "id", *named_columns(traits=traits)
    )
    movie_traits = materialize(movie_traits.hint("rebalance"))

    # Movies with identical traits share one match list. Keep one extra entry, since each movie excludes itself.
    k = limit + 1
    by_traits = _top_k_per_group(movie_traits, k, ["traits"], "id").groupBy("traits")
    sets = materialize(
        by_traits.agg(
            *named_columns(
                set_id="min(id)", ids="collect_list(id)", size="size(traits)"
            )
        )
    )

    order_by = F.desc("similarity"), "similar_id"
    exact_matches = sets.selectExpr(
        "set_id", "explode(ids) AS similar_id", "1D AS similarity"
    )
    large_set_matches = _top_k_per_group(
        _match_large_sets(sets, threshold), k, ["set_id"], *order_by
    ).drop("place")
    matches = exact_matches.unionByName(
        _match_small_sets(sets, k, threshold)
    ).unionByName(large_set_matches)
    if min_similarity <= 0:
        matches = matches.unionByName(_zero_similarity_matches(sets, movie_traits, k))
    # The matches per set are bounded at this point, so one shuffle is enough to deduplicate, rank and collect them.
    pairs = (
        matches.filter(f"similarity >= {threshold}")
        .repartition("set_id")
        .groupBy("set_id", "similar_id")
    )
    top_matches = _top_k_per_group(
        pairs.agg(*named_columns(similarity="max(similarity)")),
        k,
        ["set_id"],
        *order_by,
    )
    match_lists = top_matches.groupBy("set_id").agg(
        *named_columns(
            best="sort_array(collect_list(struct(place, similar_id, similarity)))"
        )
    )
    match_lists = materialize(match_lists.join(sets, "set_id").select("traits", "best"))

    neighbors_expr = f"posexplode(slice(filter(best, other -> other.similar_id != id), 1, {limit:d})) AS (ahead, other)"
    neighbors = lookup_join(
        movie_traits, match_lists, ["traits"], spread_by=["id"]
    ).selectExpr("id", neighbors_expr)
    return neighbors.selectExpr(
        "id", "other.similar_id", "ahead + 1 AS place", "other.similarity"
    )


def _top_k_per_group(
    df: DataFrame, k: int, keys: list[str], *order_by: Column | str
) -> DataFrame:
    """Return the top ``k`` rows per group. Spark applies the limit map-side, so a hot key shuffles few rows per task."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {k:d}")


def _jaccard_similarity(overlap: str) -> str:
    return f"({overlap}) / (size + other_size - ({overlap}))"


def _match_small_sets(sets: DataFrame, k: int, threshold: str) -> DataFrame:
    """Return the top-``k`` candidates for each small set among the overlapping movies that also have small sets.

    A pair is emitted once per subset it is joined on, and scored as if that subset were the whole intersection. A true
    top-``k`` match is among the smallest sets containing the full intersection, so its highest score is its similarity.
    """
    small_sets = sets.filter(f"size <= {SMALL_SET_THRESHOLD}").selectExpr(
        "*", "explode(ids) AS id"
    )
    subset_masks = small_sets.selectExpr(
        "*",
        "id = set_id AS leads",
        "explode(sequence(1, shiftleft(1, size) - 1)) AS chosen",
    )
    subset = ", ".join(
        f"IF(bit_get(chosen, {i}) = 1, get(traits, {i}), NULL)"
        for i in range(SMALL_SET_THRESHOLD)
    )
    signature = named_columns(
        long_hash=f"xxhash64({subset})",
        short_hash=f"hash({subset})",
        shared="bit_count(chosen)",
    )
    subset_index = subset_masks.select("id", "leads", "size", *signature).filter(
        f"shared / size >= {threshold}"
    )
    hot_rows, cold_rows = Salting(subset_index, _SUBSET_KEY).split(subset_index)

    # Broadcast the smallest sets for the few hot subsets to avoid shuffling the rest of their rows.
    candidate_columns = "size AS other_size", "id AS similar_id"
    smallest_sets = _top_k_per_group(hot_rows, k, _SUBSET_KEY, "size", "id").selectExpr(
        *_SUBSET_KEY, *candidate_columns
    )
    hot_pairs = hot_rows.join(F.broadcast(smallest_sets), _SUBSET_KEY)

    subset_window = Window.partitionBy(*_SUBSET_KEY)
    ranked = cold_rows.withColumn(
        "place", F.row_number().over(subset_window.orderBy("size", "id"))
    )
    candidates = F.collect_list(
        F.expr(f"IF(place <= {k:d}, struct({', '.join(candidate_columns)}), NULL)")
    ).over(subset_window)
    cold_pairs = ranked.withColumn("others", candidates).selectExpr(
        *subset_index.columns, "inline(others)"
    )

    pairs = hot_pairs.unionByName(cold_pairs).filter("leads AND similar_id != id")
    return pairs.select(
        *named_columns(set_id="id"),
        "similar_id",
        *named_columns(similarity=_jaccard_similarity("shared")),
    )


def _match_large_sets(sets: DataFrame, threshold: str) -> DataFrame:
    """Return overlapping, non-identical (set, movie) pairs that meet the threshold and include at least one large set."""
    sorted_sets = _sort_traits_by_frequency(
        sets.filter(f"size / {SMALL_SET_THRESHOLD + 1} >= {threshold}")
    )
    # Prefix filter: if a trait is the rarest that two sets share, none of the ``skipped`` traits before it are shared.
    trait_index = sorted_sets.selectExpr("*", "posexplode(traits) AS (skipped, trait)")
    larger = trait_index.filter(
        f"size > {SMALL_SET_THRESHOLD} AND (size - skipped) / size >= {threshold}"
    )
    smaller = trait_index.filter(f"(size - skipped) / (size + skipped) >= {threshold}")

    # Length filter: bucket sizes into log2 bands, and probe only the bands whose sets can be large enough to match.
    bands = (
        f"sequence(int(log2(greatest(floor(size * {threshold}), 1))), int(log2(size)))"
    )
    larger = larger.selectExpr("*", f"explode({bands}) AS band")
    smaller = smaller.selectExpr("*", "int(log2(size)) AS band")

    # The Hamming distance between two sketches is a lower bound on the number of unshared traits.
    hamming_distance = " + ".join(
        f"bit_count({column} ^ other_{column})" for column in _SKETCH_COLUMNS
    )
    max_overlap = f"least(size - skipped, other_size - other_skipped, shiftright(size + other_size - ({hamming_distance}), 1))"
    is_larger = "size > other_size OR (size = other_size AND set_id > other_set_id)"
    pairs = _block_join_by_trait(larger, smaller).filter(
        f"({is_larger}) AND {_jaccard_similarity(max_overlap)} >= {threshold}"
    )

    similarity = _jaccard_similarity("size(shared)")
    both_directions = f"""array(named_struct('set_id', set_id, 'ids', other_ids),
                          named_struct('set_id', other_set_id, 'ids', ids))"""
    unique_matches_expr = f"inline(IF(shared[0] = trait AND {similarity} >= {threshold}, {both_directions}, NULL))"
    intersections = pairs.withColumn(
        "shared", F.array_intersect("traits", "other_traits")
    )
    matches = intersections.selectExpr(
        unique_matches_expr, f"{similarity} AS similarity"
    )
    return matches.selectExpr("set_id", "explode(ids) AS similar_id", "similarity")


def _sort_traits_by_frequency(sets: DataFrame) -> DataFrame:
    """Sort each set's traits by ascending frequency, and add a bitmap sketch in which each trait sets one bit."""
    exploded = sets.selectExpr("set_id", "ids", "size", "explode(traits) AS trait")
    with_counts = lookup_join(
        exploded,
        materialize(exploded.groupBy("trait").count()),
        ["trait"],
        spread_by=["set_id"],
    )
    traits = "sort_array(collect_list(struct(count, trait))).trait"
    sorted_sets = with_counts.groupBy("set_id", "ids", "size").agg(
        *named_columns(traits=traits)
    )
    sketch = {
        name: f"""aggregate(filter(traits, trait -> pmod(xxhash64(trait), {len(_SKETCH_COLUMNS)}) = {word}),
                            0L, (bits, trait) -> bits | shiftleft(1L, pmod(hash(trait), 64)))"""
        for word, name in enumerate(_SKETCH_COLUMNS)
    }
    return materialize(sorted_sets.select("*", *named_columns(**sketch)))


def _block_join_by_trait(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on ``trait`` and ``band``, splitting frequent keys into blocks and joining each pair of blocks separately."""
    keys = ["trait", "band"]
    num_blocks = f"int(least(ceil(count(*) / {SETS_PER_BLOCK}), {MAX_BLOCKS}))"
    right = right.withColumnsRenamed(
        {name: f"other_{name}" for name in right.columns if name not in keys}
    )
    block_counts = left.groupBy(*keys).agg(*named_columns(blocks=num_blocks))
    block_counts = materialize(
        block_counts.join(
            right.groupBy(*keys).agg(*named_columns(other_blocks=num_blocks)), keys
        )
    )

    def assign_blocks(df: DataFrame, prefix: str, opposite_prefix: str) -> DataFrame:
        return lookup_join(
            df, block_counts, keys, spread_by=[f"{prefix}set_id"]
        ).selectExpr(
            *df.columns,
            f"pmod(hash({prefix}set_id), {prefix}blocks) AS {prefix}block",
            f"explode(sequence(0, {opposite_prefix}blocks - 1)) AS {opposite_prefix}block",
        )

    # Force a sort-merge join: Spark's size estimates ignore the replicated rows and would trigger a broadcast.
    return assign_blocks(left, "", "other_").join(
        assign_blocks(right, "other_", "").hint("merge"),
        [*keys, "block", "other_block"],
    )


def _zero_similarity_matches(
    sets: DataFrame, movie_traits: DataFrame, k: int
) -> DataFrame:
    """Match each set to movies that share no traits with it. These all tie, so only the ``k`` lowest ids can qualify."""
    lowest_ids = (
        movie_traits.orderBy("id")
        .limit(k)
        .selectExpr("id AS similar_id", "traits AS other_traits")
    )
    disjoint_pairs = sets.join(
        F.broadcast(lowest_ids), ~F.arrays_overlap("traits", "other_traits")
    )
    return disjoint_pairs.selectExpr("set_id", "similar_id", "0D AS similarity")
