"""Threshold-based bucketing of a movie's rating, runtime and budget into labels."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class ThresholdBucketizer:
    """Labels a metric by the first threshold that it meets or exceeds."""

    figure: str
    steps: Mapping[int, str]
    lowest: str
    positive_only: bool = False

    @property
    def label(self) -> str:
        """SQL expression for the label. Missing values fall into the lowest bucket."""
        branches = " ".join(
            f"WHEN {self.figure} >= {bound} THEN '{label}'"
            for bound, label in self.steps.items()
        )
        return f"CASE {branches} ELSE '{self.lowest}' END"

    @property
    def label_if_known(self) -> str:
        """SQL expression for the label, evaluating to null where the metric is missing."""
        is_known = (
            f"{self.figure} > 0" if self.positive_only else f"{self.figure} IS NOT NULL"
        )
        return f"IF({is_known}, {self.label}, NULL)"


# Inclusive lower bounds for each label: ratings out of 10, runtimes in minutes, budgets in currency units.
RATING = ThresholdBucketizer(
    "vote_average",
    {8: "excellent", 7: "good", 6: "average", 5: "below_average"},
    "poor",
)
RUNTIME = ThresholdBucketizer(
    "runtime",
    {180: "very_long", 120: "long", 90: "standard", 60: "short"},
    "very_short",
)
BUDGET = ThresholdBucketizer(
    "budget",
    {
        100_000_000: "blockbuster",
        50_000_000: "big_budget",
        10_000_000: "medium_budget",
        1_000_000: "low_budget",
    },
    "micro_budget",
    positive_only=True,
)
COARSE_RATING = ThresholdBucketizer(
    "vote_average", {8: "excellent", 7: "good"}, "average"
)
COARSE_BUDGET = ThresholdBucketizer(
    "budget", {100_000_000: "blockbuster", 50_000_000: "big_budget"}, "low_budget"
)

RATING_KEY = "rating_category"
RUNTIME_KEY = "runtime_category"
BUDGET_KEY = "budget_category"

# Bucketizers whose labels are stored in the attribute table, by key name.
STORED_BUCKETIZERS = {RATING_KEY: RATING, RUNTIME_KEY: RUNTIME, BUDGET_KEY: BUDGET}
LABEL_KEYS = tuple(STORED_BUCKETIZERS)
