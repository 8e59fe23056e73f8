"""Constraint checks. Parquet does not enforce keys, so each check returns its violations; an empty result is a pass."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from reelbook.attributes.labels import IS_LABEL
from reelbook.functions.sql import named_columns
from reelbook.operators.joins import lookup_join


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the key values that occur more than once, with their ``occurrences``. Keys containing a null are ignored."""
    non_null_rows = df.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in key_columns)
    )
    return (
        non_null_rows.groupBy(*key_columns)
        .agg(*named_columns(occurrences="count(*)"))
        .filter("occurrences > 1")
    )


def check_unique_keys(
    movies: DataFrame, attributes: DataFrame, arrivals: DataFrame | None = None
) -> DataFrame:
    """Return duplicate ids, movie keys and labels in the warehouse, and duplicate movie keys in ``arrivals`` if given."""

    def build_check(
        name: str, df: DataFrame, key_id: str, key_name: str | None = None
    ) -> DataFrame:
        return find_duplicate_keys(
            df, [key_id, key_name] if key_name else [key_id]
        ).select(
            *named_columns(
                check_name=f"'{name}'",
                key_id=key_id,
                key_name=key_name or "string(NULL)",
            ),
            "occurrences",
        )

    checks = [
        build_check("movies.id", movies, "id"),
        build_check("movies.movie_id", movies, "movie_id"),
        build_check("movie_keyvalue.id", attributes, "id"),
        build_check(
            "movie_keyvalue.label", attributes.filter(IS_LABEL), "movie_id", "key_name"
        ),
    ]
    if arrivals is not None:
        checks.append(build_check("movie_arrivals.movie_id", arrivals, "movie_id"))
    return reduce(DataFrame.unionByName, checks)


def check_required_values(
    feed: DataFrame, *, required: Sequence[str] = ("key_name", "movie_id")
) -> DataFrame:
    """Return one row for each null required column of each feed entry. Duplicate entries are reported once."""
    null_column_exprs = ", ".join(
        f"IF({column} IS NULL, '{column}', NULL)" for column in required
    )
    incomplete = feed.filter(" OR ".join(f"{column} IS NULL" for column in required))
    violations = incomplete.selectExpr(
        "entry_id",
        f"explode(array({null_column_exprs})) AS column_name",
        "key_value",
        "edited_at",
    )
    return violations.filter("column_name IS NOT NULL").distinct()


def check_attribute_references(
    movies: DataFrame, attributes: DataFrame, feed: DataFrame | None = None
) -> DataFrame:
    """Return the attribute rows and, if given, feed entries whose non-null ``movie_id`` has no matching movie."""
    references = attributes.selectExpr(
        "'movie_keyvalue' AS table_name", "id AS row_id", "movie_id", "key_name"
    )
    if feed is not None:
        references = references.union(
            feed.selectExpr(
                "'attribute_feed'", "entry_id", "movie_id", "key_name"
            ).distinct()
        )
    movie_ids = movies.select("movie_id").distinct()
    orphans = lookup_join(
        references.filter("movie_id IS NOT NULL"),
        movie_ids,
        ["movie_id"],
        "left_anti",
        spread_by=["row_id"],
    )
    return orphans.select(*references.columns)
