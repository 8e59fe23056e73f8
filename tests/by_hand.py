"""Row-by-row Python reference implementation of the CSV import rules, used to verify the Spark jobs."""

import csv
import io
import re
from decimal import Decimal
from reelbook.schemas import CATALOGUE

NUMERIC_TYPE_LIMITS = {
    "int": ("1", -(2**31), 2**31 - 1),
    "bigint": ("1", -(2**63), 2**63 - 1),
    "decimal(3,1)": ("0.1", Decimal("-99.9"), Decimal("99.9")),
    "decimal(10,3)": ("0.001", Decimal("-9999999.999"), Decimal("9999999.999")),
}


def map_cells_to_columns(columns, cells):
    values_by_column = {}
    for column, cell in zip(columns, cells + [""] * len(columns)):
        values_by_column.setdefault(column, cell or None)
    return {column: values_by_column.get(column) for column in CATALOGUE}


def insert_if_absent(incoming, existing):
    seen_ids = {movie["movie_id"] for movie in existing}
    inserted = []
    for movie in incoming:
        if movie["movie_id"] is None or movie["movie_id"] not in seen_ids:
            seen_ids.add(movie["movie_id"])
            inserted.append(movie)
    return inserted


def compute_labels(movie):
    def bucketize(value, thresholds, labels):
        if value is not None and movie["movie_id"] is not None:
            return labels.split()[sum(value >= threshold for threshold in thresholds)]

    return {
        "rating_category": bucketize(
            movie["vote_average"],
            [5, 6, 7, 8],
            "poor below_average average good excellent",
        ),
        "runtime_category": bucketize(
            movie["runtime"],
            [60, 90, 120, 180],
            "very_short short standard long very_long",
        ),
        "budget_category": bucketize(
            max(movie["budget"] or 0, 0) or None,
            [1e6, 1e7, 5e7, 1e8],
            "micro_budget low_budget medium_budget big_budget blockbuster",
        ),
    }


def parse_distinct_items(text):
    """Return the distinct, non-empty items of a comma-separated list, preserving order."""
    return list(
        dict.fromkeys(
            filter(None, (item.strip(" ") for item in (text or "").split(",")))
        )
    )
