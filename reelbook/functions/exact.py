"""Exact sums and means, so that reports do not depend on partitioning or row order.

``avg`` would use doubles for monetary values and round twice for ratings. Here values are summed exactly and quotients
are rounded once, at the end. High-precision decimals are several times slower to add than integers, so catalogue
metrics are split into 21-bit *limbs*, whose 64-bit sums can cover four trillion rows without overflow. Only those sums
are converted to decimal.
"""

from reelbook.functions.money import PROFIT

MILLION = 1_000_000

_LIMB_BITS = 21

# Metric -> (decimal scale, number of limbs needed for its unscaled integer value).
_METRIC_SPECS = {
    "vote_average": (1, 1),
    "popularity": (3, 2),
    "runtime": (0, 2),
    **dict.fromkeys(["budget", "revenue", "profit", PROFIT, "whole_roi"], (0, 3)),
}


def total(value: str, weight: str | None = None) -> str:
    """Return the exact, optionally weighted sum of a value with up to three decimal places. It may exceed 64 bits."""
    if value in _METRIC_SPECS and not weight:
        return _combine_limb_sums(value, list(limb_sum_exprs(value).values()))
    decimal_expr = f"CAST({value} AS DECIMAL(35,3))"
    return f"sum({decimal_expr} * {weight})" if weight else f"sum({decimal_expr})"


def limb_sum_exprs(metric: str) -> dict[str, str]:
    """Return one integer sum expression per limb of a metric, as partial aggregates for ``sum_subtotals``."""
    scale, num_limbs = _METRIC_SPECS[metric]
    unscaled = f"bigint(rint({metric} * 1e{scale}))" if scale else metric
    shifted = [
        unscaled,
        *(
            f"shiftright({unscaled}, {_LIMB_BITS * index})"
            for index in range(1, num_limbs)
        ),
    ]
    limbs = [*(f"{expr} & {2**_LIMB_BITS - 1}" for expr in shifted[:-1]), shifted[-1]]
    return {f"{metric}_{index}": f"sum({limb})" for index, limb in enumerate(limbs)}


def sum_subtotals(metric: str) -> str:
    return _combine_limb_sums(
        metric, [f"sum({column})" for column in limb_sum_exprs(metric)]
    )


def _combine_limb_sums(metric: str, limb_sums: list[str]) -> str:
    scale = _METRIC_SPECS[metric][0]
    return (
        "("
        + " + ".join(
            f"{expr} * {2 ** (_LIMB_BITS * i)}e-{scale}BD"
            for i, expr in enumerate(limb_sums)
        )
        + ")"
    )


def integer_sum(value: str, weight: str | None = None) -> str:
    """Return the sum of an integer value as ``decimal(38,0)``."""
    return f"CAST({total(value, weight)} AS DECIMAL(38,0))"


def non_null_weight(value: str, weight: str) -> str:
    """Return the total weight of the rows where the value is not null."""
    return f"sum(IF(({value}) IS NULL, 0, {weight}))"


def ratio(numerator: str, denominator: str) -> str:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return f"try_divide(CAST({numerator} AS DOUBLE), {denominator})"


def rounded_ratio(numerator: str, denominator: str, unit: int = 1) -> str:
    """Return the quotient in multiples of ``unit`` as a double, rounded half away from zero to two decimal places.

    Decimal division rounds implicitly, so to avoid double rounding the numerator is first truncated to a multiple of
    one thousandth of the divisor. The division is then exact and its third decimal place determines the rounding.
    """
    divisor = f"(CAST({denominator} AS DECIMAL(19,0)) * {unit})"
    dividend = f"CAST({numerator} AS DECIMAL(38,3))"
    truncated = f"{dividend} - try_mod({dividend}, {divisor} * 0.001)"
    return f"CAST(round(try_divide({truncated}, {divisor}), 2) AS DOUBLE)"


def mean(value: str) -> str:
    """Return the unrounded mean, ignoring nulls."""
    return ratio(total(value), f"count({value})")


def rounded_mean(value: str, unit: int = 1) -> str:
    """Return the mean, ignoring nulls, rounded as in ``rounded_ratio``."""
    return rounded_ratio(total(value), f"count({value})", unit)


def rounded_total(value: str, unit: int = 1) -> str:
    """Return the sum, rounded as in ``rounded_ratio``."""
    return rounded_ratio(total(value), "1", unit)
