"""Attribute table maintenance: validated appends and compaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.functions.sql import named_columns
from reelbook.operators.joins import lookup_join
from reelbook.operators.staging import materialize
from reelbook.schemas import DEFAULT_KEY_TYPE
from reelbook.sources.warehouse import Warehouse

APPENDED_ENTRIES = "appended_attribute_entries"
REJECTED_ENTRIES = "refused_attribute_entries"


def append_attributes(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Append an attribute feed and return the inserted rows with their ``entry_id``.

    Entries are deduplicated within and across calls. Those with a null key name or an unknown movie are written to the
    side table ``refused_attribute_entries`` with a rejection reason. A null ``movie_id`` is allowed.
    """
    # The append log survives table rewrites. The audit column covers a call interrupted just before updating the log.
    append_log = warehouse.side_table(APPENDED_ENTRIES)
    stored_ids = (
        warehouse.attributes.read(entry_id="bigint")
        .select("entry_id")
        .filter("entry_id IS NOT NULL")
    )
    new_entries = append_log.absent(feed.distinct(), ["entry_id"]).join(
        stored_ids, "entry_id", "left_anti"
    )
    movie_ids = (
        warehouse.movies.read()
        .select("movie_id")
        .distinct()
        .withColumn("known", F.lit(True))
    )
    entries = lookup_join(
        new_entries, movie_ids, ["movie_id"], "left", spread_by=["entry_id"], probe=feed
    )
    reason = """CASE WHEN key_name IS NULL THEN 'missing_key_name'
                     WHEN movie_id IS NOT NULL AND known IS NULL THEN 'unknown_movie' END"""
    checked_entries = materialize(
        entries.select(*feed.columns, *named_columns(reason=reason))
    )

    warehouse.side_table(REJECTED_ENTRIES).append_absent(
        checked_entries.filter("reason IS NOT NULL"), ["entry_id"]
    )
    valid_entries = checked_entries.filter("reason IS NULL").select(
        "entry_id",
        "movie_id",
        "key_name",
        "key_value",
        *named_columns(
            key_type=f"coalesce(key_type, '{DEFAULT_KEY_TYPE}')",
            created_at="localtimestamp()",
        ),
    )
    appended_entries = warehouse.attributes.append(valid_entries)
    append_log.append_absent(
        stored_ids.union(appended_entries.select("entry_id")), ["entry_id"]
    )
    return appended_entries


def compact_attributes(warehouse: Warehouse) -> DataFrame:
    """Rewrite and return the attribute table, dropping null movie ids and deduplicating by movie, key and value.

    The row with the lowest id in each group is kept, and ``copies`` holds the group's original row count.
    """
    deduplicated = (
        warehouse.attributes.read()
        .filter("movie_id IS NOT NULL")
        .groupBy("movie_id", "key_name", "key_value")
        .agg(
            *named_columns(
                kept="min(struct(id, key_type, created_at))", copies="count(*)"
            )
        )
    )
    return warehouse.attributes.replace(
        deduplicated.select("movie_id", "key_name", "key_value", "kept.*", "copies")
    )
