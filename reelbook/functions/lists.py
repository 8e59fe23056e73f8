"""Helpers for parsing comma-separated list fields, such as genres, companies and cast.

Every comma is a delimiter, even the one in "Acme, Inc.". Items are trimmed of spaces, but not of other whitespace.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_items(df: DataFrame, list_expr: str, output_col: str) -> DataFrame:
    """Explode a comma-separated list into one row per item, stored in ``output_col``.

    Empty and duplicate items are kept, so "A," yields two rows. A null or empty string yields none.
    """
    exploded = df.withColumn(
        output_col, F.expr(f"explode(split(nullif({list_expr}, ''), ','))")
    )
    return exploded.withColumn(output_col, F.trim(output_col))


def name_set(array_expr: str) -> str:
    """Return the distinct trimmed names in a string array, excluding nulls and empty strings."""
    return (
        f"array_except(transform({array_expr}, piece -> trim(piece)), array('', NULL))"
    )


def item_set(list_expr: str) -> str:
    """Return the distinct non-empty items of a comma-separated list, or an empty array for null."""
    return name_set(f"split(coalesce({list_expr}, ''), ',')")
