"""Normalize the catalogue's comma-separated list columns into entity and link tables that reports can join."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions.lists import item_set
from reelbook.operators.joins import lookup_join
from reelbook.schemas import STAR_COLUMNS
from reelbook.sources.table import Table, publish

_PERSON_COLUMNS = (
    "cast_members",
    "crew_members",
    "producers",
    "writer",
    "director_of_photography",
    "music_composer",
)

# Entity kind for each list column. A person maps to the same entity regardless of role.
ENTITY_KINDS = {
    "genres": "genre",
    "keywords": "keyword",
    "production_companies": "company",
    "production_countries": "country",
    "spoken_languages": "language",
    **dict.fromkeys([*_PERSON_COLUMNS, *STAR_COLUMNS], "person"),
}

_ENTITY_KEY = ["entity_kind", "entity_name"]
_LINK_COLUMNS = ["id", "source_column", "item_no", "entity_id"]


def normalize_catalogue(movies: DataFrame, base_path: str) -> DataFrame:
    """Write ``<base_path>/entities`` and ``<base_path>/links``, and return the stored links joined to their entities.

    Each distinct, non-empty list item becomes a link, numbered from 1. A rerun overwrites the links but only appends
    entities, so ids stay valid for downstream consumers, and for the previous links if the job fails partway.
    """
    stack_args = ", ".join(
        f"'{column}', '{kind}', {column}" for column, kind in ENTITY_KINDS.items()
    )
    cells = movies.selectExpr(
        "id",
        f"stack({len(ENTITY_KINDS)}, {stack_args}) AS (source_column, entity_kind, cell)",
    )
    items = cells.selectExpr(
        "* EXCEPT (cell)", f"posexplode({item_set('cell')}) AS (position, entity_name)"
    )

    entities = Table(movies.sparkSession, f"{base_path}/entities")
    max_id = (
        entities.read().selectExpr("coalesce(max(entity_id), 0)").first()[0]
        if entities.exists
        else 0
    )
    new_keys = entities.absent(items.select(*_ENTITY_KEY).distinct(), _ENTITY_KEY)
    entities.append(
        new_keys.select(
            (F.monotonically_increasing_id() + max_id + 1).alias("entity_id"),
            *_ENTITY_KEY,
        )
    )

    links = lookup_join(
        items, entities.read(), _ENTITY_KEY, spread_by=["id"]
    ).withColumn("item_no", F.expr("position + 1"))
    publish(links.select(*_LINK_COLUMNS), f"{base_path}/links")
    return read_linked_entities(movies.sparkSession, base_path)


def read_linked_entities(spark: SparkSession, base_path: str) -> DataFrame:
    """Return each published link with its entity's kind and name."""
    links, entities = (
        Table(spark, f"{base_path}/{name}").read() for name in ("links", "entities")
    )
    return lookup_join(links, entities, ["entity_id"], spread_by=["id"]).select(
        *_LINK_COLUMNS, *_ENTITY_KEY
    )
