"""Test that sketch estimates are within their documented error bounds of the exact counts."""

from collections import Counter

from reelbook.reports import cast
from reelbook.reports.queries import approx_cast_per_year, frequent_cast_members
from reelbook.runlog.queries import approx_time_quantiles
from tests.support import rows


def assert_frequency_estimates(estimates, exact_counts):
    total = exact_counts.total()
    assert {
        person for person, count in exact_counts.items() if count >= 0.002 * total
    } <= {row[0] for row in estimates}
    for person, estimate, total_credits in estimates:
        assert total_credits == total
        assert exact_counts[person] >= 0.001 * total
        assert abs(estimate - exact_counts[person]) <= 0.00025 * total


def test_frequent_cast_members_when_cardinality_exceeds_sketch_capacity(spark):
    movies_df = spark.range(300_000, numPartitions=6).selectExpr(
        "concat('Extra ', id, IF(id < 40000, ', Lead ' || int(sqrt(id) / 4), '')) AS cast_members"
    )
    exact_counts = Counter(f"Extra {n}" for n in range(300_000)) + Counter(
        f"Lead {int(n**0.5 / 4)}" for n in range(40_000)
    )
    estimates = rows(cast.frequent_cast_members(movies_df))

    assert 20 < len(estimates) < 50
    assert_frequency_estimates(estimates, exact_counts)
