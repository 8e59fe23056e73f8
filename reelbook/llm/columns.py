"""Column expressions shared by several operators."""

import json
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z and leave all other characters unchanged. Null becomes an empty string."""
    text = null_to_empty(text)
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def fold(id_column: str = "doc_id", num_folds: int = 5) -> Column:
    """Assign a deterministic holdout fold: the CRC-32 of the id string, modulo ``num_folds``. Null ids get fold 0."""
    return (
        F.crc32(null_to_empty(F.col(id_column).cast("string")).cast("binary"))
        % num_folds
    )


def array_literal(values: list, data_type: str) -> Column:
    """Build an array column of any length from a single JSON literal."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark's higher-order functions lack subexpression elimination."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array in O(n log n) by doubling the stride on each pass."""

    def scan(initial: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.length(F.bin(F.size(initial))) - 1)
        return F.aggregate(
            F.transform(exponents, lambda k: F.pow(F.lit(2), k).cast("int")),
            initial,
            step,
        )

    def step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    return let(values, scan)
