"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. Clamping the values to a bracket
(a lower and upper bound) around a quantile leaves it unchanged, and few distinct values remain if the bracket is narrow.
Large inputs therefore first get a bracket per group and quantile, which mergeable sketches narrow iteratively until it
contains a bounded number of rows. A trillion rows take four passes, none of which shuffles the input rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.functions.sql import named_columns
from reelbook.operators.joins import lookup_join
from reelbook.operators.staging import materialize

# Maximum number of distinct values passed to the exact percentile, per group and quantile.
MAX_EXACT_VALUES = 100_000

# Each pass splits a bracket into _CELLS equal-frequency cells, with edges accurate to half a cell, and keeps the cell
# containing the quantile plus _MARGIN cells on each side. This leaves less than 1 / _SHRINK_FACTOR of the rows.
_CELLS = 1_000
_MARGIN = 3
_SHRINK_FACTOR = 100


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    **other_aggregates: str,
) -> DataFrame:
    """Return one row per group with the named, linearly interpolated quantiles of a double column.

    Keys must not be null. ``other_aggregates`` are computed in the same aggregation. Without keys, the result has
    exactly one row.
    """
    probabilities = list(quantiles.values())
    initial_bounds = {}
    for index in range(len(probabilities)):
        initial_bounds |= {
            f"_low{index}": "double('-inf')",
            f"_high{index}": "double('inf')",
        }
    bracketed = rows.select("*", *named_columns(**initial_bounds))

    rows_in_bracket = rows.count()
    while rows_in_bracket > MAX_EXACT_VALUES:
        bracketed = _attach_brackets(
            rows,
            materialize(_narrow_brackets(bracketed, keys, column, probabilities)),
            keys,
        )
        rows_in_bracket //= _SHRINK_FACTOR

    quantile_exprs = {
        name: f"percentile(IF({column} < _low{index}, _low{index}, IF({column} > _high{index}, _high{index}, {column})), "
        f"{probability}D)"
        for index, (name, probability) in enumerate(quantiles.items())
    }
    return bracketed.groupBy(*keys).agg(
        *named_columns(**other_aggregates, **quantile_exprs)
    )


def _narrow_brackets(
    bracketed: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Sequence[float],
) -> DataFrame:
    """Compute tighter brackets within the current ones for each group."""
    grid = "array(" + ", ".join(f"{cell / _CELLS}D" for cell in range(_CELLS + 1)) + ")"
    sketches, brackets = {}, {}
    for index, probability in enumerate(probabilities):
        low, high, edges, size, rank = (
            f"_{name}{index}" for name in ("low", "high", "edges", "size", "rank")
        )
        value_in_bracket = f"IF({column} > {low} AND {column} < {high}, {column}, NULL)"
        sketches |= {
            low: f"min({low})",
            high: f"min({high})",
            edges: f"percentile_approx({value_in_bracket}, {grid}, {2 * _CELLS})",
            size: f"nullif(count({value_in_bracket}), 0)",
            rank: f"{probability}D * (count({column}) - 1) + 1 - count_if({column} <= {low})",
        }
        low_cell = f"floor({_CELLS} * (floor({rank}) - 1) / {size}) - {_MARGIN}"
        high_cell = f"ceil({_CELLS} * (ceil({rank}) + 1) / {size}) + {_MARGIN}"
        brackets |= {
            low: f"IF({low_cell} >= 0, {edges}[int(least({low_cell}, {_CELLS}))], {low})",
            high: f"IF({high_cell} <= {_CELLS}, {edges}[int(greatest({high_cell}, 0))], {high})",
        }
    return (
        bracketed.groupBy(*keys)
        .agg(*named_columns(**sketches))
        .select(*keys, *named_columns(**brackets))
    )


def _attach_brackets(
    rows: DataFrame, brackets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    if keys:
        return lookup_join(rows, brackets, keys, spread_by=rows.columns)
    return rows.withColumns(
        {name: F.lit(bound) for name, bound in brackets.first().asDict().items()}
    )
