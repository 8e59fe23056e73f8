"""Explicit schemas for the warehouse tables and their source feeds.

A schema is an ordered mapping from column name to Spark SQL type. Schemas are never inferred from data.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

# Movie columns available in a catalogue export. movie_id is the business key and is nullable.
CATALOGUE: Schema = {
    "movie_id": "bigint",
    "title": "string",
    "vote_average": "decimal(3,1)",
    "vote_count": "int",
    "status": "string",
    "release_date": "date",
    "revenue": "bigint",
    "runtime": "int",
    "adult": "boolean",
    "genres": "string",
    "overview_sentiment": "string",
    "cast_members": "string",
    "crew_members": "string",
    "genres_list": "string",
    "keywords": "string",
    "director_of_photography": "string",
    "producers": "string",
    "music_composer": "string",
    "star1": "string",
    "star2": "string",
    "star3": "string",
    "star4": "string",
    "writer": "string",
    "original_language": "string",
    "original_title": "string",
    "popularity": "decimal(10,3)",
    "budget": "bigint",
    "tagline": "string",
    "production_companies": "string",
    "production_countries": "string",
    "spoken_languages": "string",
    "homepage": "string",
    "imdb_id": "string",
    "tmdb_id": "string",
    "video": "boolean",
    "poster_path": "string",
    "backdrop_path": "string",
    "release_year": "int",
    "collection_name": "string",
    "collection_id": "string",
    "genres_id": "string",
    "original_language_code": "string",
    "overview": "string",
    "all_combined_keywords": "string",
}

NUMERIC_COLUMNS = tuple(
    name
    for name, dtype in CATALOGUE.items()
    if dtype not in ("string", "date", "boolean")
)
STAR_COLUMNS = ("star1", "star2", "star3", "star4")

# Catalogue columns included in incremental batches.
DELIVERED_COLUMNS = (
    "movie_id",
    "title",
    "vote_average",
    "vote_count",
    "status",
    "release_date",
    "revenue",
    "runtime",
    "genres",
    "popularity",
    "budget",
    "production_companies",
    "release_year",
)

MOVIES: Schema = {"id": "bigint", **CATALOGUE}

ATTRIBUTE: Schema = {
    "movie_id": "bigint",
    "key_name": "string",
    "key_value": "string",
    "key_type": "string",
}
MOVIE_KEYVALUE: Schema = {"id": "bigint", **ATTRIBUTE, "created_at": "timestamp_ntz"}
DEFAULT_KEY_TYPE = "string"

TABLES: Mapping[str, Schema] = {
    "movies": MOVIES,
    "movie_keyvalue": MOVIE_KEYVALUE,
    "catalogue_csv": {
        "record_id": "bigint",
        "file_name": "string",
        "record_text": "string",
    },
    "raw_movies": {"row_no": "bigint", **dict.fromkeys(CATALOGUE, "string")},
    "movie_arrivals": {
        "arrival_no": "bigint",
        "batch_no": "int",
        "exported_at": "timestamp_ntz",
        **{name: CATALOGUE[name] for name in DELIVERED_COLUMNS},
    },
    "attribute_feed": {"entry_id": "bigint", **ATTRIBUTE, "edited_at": "timestamp_ntz"},
    "query_runs": {
        "seq": "bigint",
        "suite_id": "bigint",
        "category": "string",
        "test_name": "string",
        "execution_time": "double",
        "row_count": "bigint",
        "finished_at": "timestamp_ntz",
    },
    "paired_runs": {
        "pair_id": "bigint",
        "suite_id": "bigint",
        "test_name": "string",
        "kv_time": "double",
        "traditional_time": "double",
        "kv_rows": "bigint",
        "traditional_rows": "bigint",
    },
    "result_files": {"file_id": "bigint", "file_name": "string", "file_text": "string"},
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {dtype}" for name, dtype in schema.items()
    )


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Cast and order columns to match the schema, filling missing columns with null and keeping extra columns last."""
    input_cols = df.columns
    cast_exprs = [
        f"CAST({name if name in input_cols else 'NULL'} AS {dtype}) AS {name}"
        for name, dtype in schema.items()
    ]
    return df.selectExpr(
        *cast_exprs, *(name for name in input_cols if name not in schema)
    )
