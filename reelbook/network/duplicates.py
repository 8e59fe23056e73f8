"""Find and merge duplicate movies. Rows without a ``movie_id`` never conflict, so imports do not deduplicate them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.functions.sql import named_columns
from reelbook.operators.graph import connected_components
from reelbook.operators.joins import lookup_join
from reelbook.operators.staging import materialize, prepare_aggregate_for_join
from reelbook.schemas import CATALOGUE
from reelbook.sources.warehouse import DELIVERY_METADATA_SCHEMA, Warehouse

IDENTIFIERS = ("movie_id", "tmdb_id", "imdb_id")


def duplicate_movie_groups(
    movies: DataFrame, *, identifiers: Sequence[str] = IDENTIFIERS
) -> DataFrame:
    """Return rows transitively linked to another by shared identifiers; ``group_id`` is the group's lowest id.

    Identifiers match only within the same column. Null and empty values are ignored.
    """
    identifiers_sql = ", ".join(f"string({column})" for column in identifiers)
    identifier_rows = movies.selectExpr(
        "id", f"posexplode(array({identifiers_sql})) AS (kind, value)"
    ).filter("value != ''")
    shared_identifiers = (
        identifier_rows.groupBy("kind", "value")
        .agg(*named_columns(first_id="min(id)", holders="count(*)"))
        .filter("holders > 1")
    )
    # Linking each row to the lowest id with the same identifier gives the same components as linking every pair.
    edges = lookup_join(
        identifier_rows,
        prepare_aggregate_for_join(shared_identifiers),
        ["kind", "value"],
        spread_by=["id"],
    ).filter("id != first_id")

    members = connected_components(
        materialize(edges.selectExpr("id AS a", "first_id AS b"))
    )
    groups = members.groupBy("component").agg(
        *named_columns(group_id="min(node)", group_size="count(*)")
    )
    labelled = lookup_join(
        members, prepare_aggregate_for_join(groups), ["component"], spread_by=["node"]
    )
    groups_by_id = labelled.selectExpr("node AS id", "group_id", "group_size")
    return movies.select("id", "movie_id", "title").join(groups_by_id, "id")


def merge_duplicate_movies(warehouse: Warehouse) -> DataFrame:
    """Merge each duplicate group into one movie and reassign the group's attributes to it.

    The merged movie takes the lowest id and each column's first non-null value in id order. Returns all movies as
    stored, with counts of ``merged_rows``, ``attribute_rows`` and the ``moved_attributes`` among those attribute rows.
    Attributes are committed first, so a rerun after an interruption finds the same groups and completes the merge.
    """
    movies = warehouse.movies.read(**DELIVERY_METADATA_SCHEMA)
    attributes = warehouse.attributes.read()
    groups = materialize(
        duplicate_movie_groups(movies).select("id", "movie_id", "group_id")
    )
    first_non_null = {
        name: f"min_by({name}, IF({name} IS NULL, NULL, id))" for name in CATALOGUE
    }
    aggregations = named_columns(
        id="min(id)", **first_non_null, delivery="max(delivery)", merged_rows="count(*)"
    )
    merged = materialize(
        movies.join(groups.drop("movie_id"), "id")
        .groupBy("group_id")
        .agg(*aggregations)
    )

    old_keys = groups.select("group_id", "movie_id").distinct()
    new_keys = merged.selectExpr("group_id", "movie_id AS to")
    key_mapping = lookup_join(
        old_keys, new_keys, ["group_id"], spread_by=["movie_id"]
    ).filter("movie_id != to")
    with_new_keys = lookup_join(
        attributes,
        materialize(key_mapping.drop("group_id")),
        ["movie_id"],
        "left",
        spread_by=["id"],
    )
    remapped_attributes = with_new_keys.withColumns(
        {"movie_id": F.coalesce("to", "movie_id"), "moved": F.isnotnull("to")}
    ).drop("to")
    count_columns = named_columns(
        attribute_rows="count(*)", moved_attributes="count_if(moved)"
    )
    attribute_counts = (
        warehouse.attributes.replace(remapped_attributes)
        .groupBy("movie_id")
        .agg(*count_columns)
    )

    non_duplicates = movies.join(groups, "id", "left_anti").withColumn(
        "merged_rows", F.lit(1)
    )
    stored_movies = warehouse.movies.replace(
        non_duplicates.unionByName(merged.drop("group_id"))
    )
    with_counts = lookup_join(
        stored_movies, attribute_counts, ["movie_id"], "left", spread_by=["id"]
    )
    return with_counts.fillna(0, ["attribute_rows", "moved_attributes"])
