"""Shared SQL definitions of known financials, profit and success categories for the reports."""

from collections.abc import Mapping

# The catalogue stores unknown amounts as 0.
FINANCES_KNOWN = "budget > 0 AND revenue > 0"

PROFIT = "try_subtract(revenue, budget)"


def _classify_by_return(thresholds: Mapping[int, str], default_label: str) -> str:
    """Classify by the first budget multiple that the revenue exceeds. A multiple that overflows never matches."""
    branches = " ".join(
        f"WHEN revenue > try_multiply(budget, {multiple}) THEN '{label}'"
        for multiple, label in thresholds.items()
    )
    return f"CASE {branches} ELSE '{default_label}' END"


PROFITABILITY = _classify_by_return(
    {2: "highly_profitable", 1: "profitable"}, "not_profitable"
)
SUCCESS_CATEGORY = _classify_by_return(
    {3: "blockbuster", 2: "very_successful", 1: "successful"}, "unsuccessful"
)
