"""Views over the attribute table: a per-movie pivot, attribute filtering and statistics by declared type.

Attributes are aggregated to one row per ``movie_id`` before any join to the movies, which avoids join fan-out.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.functions import cells
from reelbook.functions.labels import LABEL_KEYS
from reelbook.functions.sql import full_match, literal, named_columns
from reelbook.operators.joins import lookup_join
from reelbook.schemas import DEFAULT_KEY_TYPE

SINGLE_VALUED_KEYS = (*LABEL_KEYS, "age_band")
TAG_KEY = "viewer_tag"


def attributes_wide(
    movies: DataFrame,
    attributes: DataFrame,
    *,
    keys: Sequence[str] = SINGLE_VALUED_KEYS,
) -> DataFrame:
    """Return every movie with its latest value per key, sorted distinct tags and attribute row count.

    The latest value is chosen by ``created_at``, with nulls treated as oldest. Ties are broken by the highest id.
    """
    version_expr = "struct(created_at, id, key_value)"
    latest_exprs = {
        key: f"max(IF(key_name = {literal(key)}, {version_expr}, NULL)).key_value"
        for key in keys
    }
    tags_expr = f"sort_array(collect_set(IF(key_name = '{TAG_KEY}', key_value, NULL)))"
    pivoted = (
        attributes.filter("movie_id IS NOT NULL")
        .groupBy("movie_id")
        .agg(
            *named_columns(
                **latest_exprs, viewer_tags=tags_expr, attribute_rows="count(*)"
            )
        )
    )
    wide = lookup_join(
        movies.select("id", "movie_id", "title"),
        pivoted,
        ["movie_id"],
        "left",
        spread_by=["id"],
    )
    defaults = named_columns(
        viewer_tags="coalesce(viewer_tags, array())",
        attribute_rows="coalesce(attribute_rows, 0)",
    )
    return wide.select("id", "movie_id", "title", *keys, *defaults)


def movies_matching_attributes(
    movies: DataFrame,
    attributes: DataFrame,
    *,
    conditions: Mapping[str, Sequence[str] | None],
) -> DataFrame:
    """Return the movies that have a matching attribute for every key in ``conditions``.

    Each key maps to its accepted values, or to None to accept any non-null value. ``matching_rows`` counts the movie's
    attribute rows that satisfy a condition.
    """
    if not conditions:
        raise ValueError("give at least one condition")
    matches = attributes.filter(
        reduce(
            or_, (_matches_attribute(key, values) for key, values in conditions.items())
        )
    )
    has_all_keys = " AND ".join(
        f"bool_or(key_name = {literal(key)})" for key in conditions
    )
    match_stats = matches.groupBy("movie_id").agg(
        *named_columns(matching_rows="count(*)", meets_all=has_all_keys)
    )
    movie_details = movies.select("id", "movie_id", "title", "release_year")
    matched_movies = lookup_join(
        movie_details, match_stats.filter("meets_all"), ["movie_id"], spread_by=["id"]
    )
    return matched_movies.select(*movie_details.columns, "matching_rows")


def _matches_attribute(key: str, values: Sequence[str] | None) -> Column:
    value = F.col("key_value")
    return (F.col("key_name") == key) & (
        value.isNotNull() if values is None else value.isin(list(values))
    )


def typed_attribute_stats(attributes: DataFrame) -> DataFrame:
    """Count null and invalid values and summarize the valid ones, per key and declared type.

    Types other than ``number``, ``boolean`` and ``date`` accept any string. Values are not trimmed.
    """
    is_number = full_match("key_value", r"-?[0-9]++(?:\.[0-9]++)?")
    is_boolean = full_match("key_value", "(?i)true|false")
    parsed_attributes = attributes.select(
        "key_name",
        "key_value",
        *named_columns(
            key_type=f"coalesce(key_type, '{DEFAULT_KEY_TYPE}')",
            number=f"IF(key_type = 'number' AND {is_number}, try_cast(key_value AS DOUBLE), NULL)",
            truth=f"IF(key_type = 'boolean' AND {is_boolean}, {cells.flag('key_value')}, NULL)",
            day=f"IF(key_type = 'date', {cells.day('key_value')}, NULL)",
        ),
    )
    invalid_count_expr = "count(key_value) - count(number) - count(truth) - count(day)"
    return parsed_attributes.groupBy("key_name", "key_type").agg(
        *named_columns(
            row_count="count(*)",
            null_values="count(*) - count(key_value)",
            invalid_values=f"IF(key_type IN ('number', 'boolean', 'date'), {invalid_count_expr}, 0)",
            mean_number="avg(number)",
            true_share="avg(int(truth))",
            first_date="min(day)",
            last_date="max(day)",
        )
    )
