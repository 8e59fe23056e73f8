"""Slowly changing dimension (SCD Type 2) history of movies across deliveries, with a validity interval per version.

A late-arriving record can turn a previously unchanged record into a change, so all delivered *states* are stored
alongside the versions. Each delivery recomputes the versions of the affected movies from those states. Adjacent states
are compared with a self-join on their ordinals rather than a window, so skewed movies are spread across tasks.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelbook.functions.sql import named_columns
from reelbook.operators.dedup import first_per_key, last_per_key
from reelbook.operators.joins import lookup_join
from reelbook.operators.ordinals import with_ordinal
from reelbook.operators.staging import materialize
from reelbook.schemas import DELIVERED_COLUMNS, TABLES, conform_to_schema
from reelbook.sources.table import Table

_VALUE_COLUMNS = [name for name in DELIVERED_COLUMNS if name != "movie_id"]
_STATE_SCHEMA = {
    name: data_type
    for name, data_type in TABLES["movie_arrivals"].items()
    if name != "batch_no"
}


class MovieHistory:
    """Movie version history stored at a location. Rows with a null ``movie_id`` are ignored."""

    def __init__(self, spark: SparkSession, location: str):
        self._states = Table(spark, f"{location}/states")
        self._versions = Table(spark, f"{location}/versions")

    def start(self, movies: DataFrame, arrivals: DataFrame | None = None) -> None:
        """Seed each movie's initial state from its lowest-id row, and optionally apply a first delivery."""
        unique_movies = first_per_key(
            movies.select("id", *DELIVERED_COLUMNS), ["movie_id"], ["id"]
        )
        states = conform_to_schema(unique_movies, _STATE_SCHEMA).select(*_STATE_SCHEMA)
        self.add_delivery(
            states
            if arrivals is None
            else states.union(arrivals.select(*_STATE_SCHEMA))
        )

    def add_delivery(self, arrivals: DataFrame) -> None:
        """Apply a delivery. This is idempotent and order-independent, so an interrupted delivery can be retried."""
        new_states = self._states.append(
            arrivals.filter("movie_id IS NOT NULL").select(*_STATE_SCHEMA)
        )
        if not self._versions.exists:
            self._versions.replace(_versions(self._states.read()))
            return
        affected_ids = materialize(new_states.select("movie_id").distinct())
        states = lookup_join(
            self._states.read(),
            affected_ids,
            ["movie_id"],
            "left_semi",
            spread_by=["arrival_no"],
        )
        unchanged_versions = lookup_join(
            self.read(),
            affected_ids,
            ["movie_id"],
            "left_anti",
            spread_by=["version_no"],
        )
        self._versions.replace(unchanged_versions.unionByName(_versions(states)))

    def read(self) -> DataFrame:
        """Return all versions. ``valid_from`` is null for seeded versions and ``valid_to`` is null for current ones."""
        return self._versions.read()

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the version of each movie valid at ``timestamp``, which is timezone-naive like ``exported_at``."""
        as_of_ts = f"TIMESTAMP_NTZ '{timestamp.isoformat()}'"
        return self.read().filter(
            f"coalesce(valid_from <= {as_of_ts}, true) AND coalesce(valid_to > {as_of_ts}, true)"
        )


def _versions(states: DataFrame) -> DataFrame:
    """Keep the last arrival per movie and timestamp, and create a version whenever a state differs from the last."""
    deduplicated = materialize(
        last_per_key(states, ["movie_id", "exported_at"], ["arrival_no"])
    )
    numbered = with_ordinal(deduplicated, ["movie_id"], ["exported_at"], "state_no")
    values = f"struct({', '.join(_VALUE_COLUMNS)})"
    previous = numbered.select(
        "movie_id", *named_columns(state_no="state_no + 1", earlier=values)
    )
    changes = numbered.join(previous, ["movie_id", "state_no"], "left").filter(
        f"{values} IS DISTINCT FROM earlier"
    )

    versions = with_ordinal(
        materialize(changes.drop("earlier")), ["movie_id"], ["state_no"]
    )
    next_versions = versions.select(
        "movie_id", *named_columns(ordinal="ordinal - 1", valid_to="exported_at")
    )
    return versions.join(next_versions, ["movie_id", "ordinal"], "left").selectExpr(
        "movie_id",
        "ordinal + 1 AS version_no",
        "arrival_no",
        "exported_at AS valid_from",
        "valid_to",
        *_VALUE_COLUMNS,
    )
