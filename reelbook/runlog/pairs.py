"""Compare paired runs of the same query using stored labels ("Key-Value") and inline labels ("Traditional")."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.functions.sql import named_columns

# A traditional_time of zero is below the timer resolution, so the pair cannot be compared.
IS_COMPARABLE = "traditional_time > 0"
KV_WON = f"{IS_COMPARABLE} AND kv_time < traditional_time"


def compare_pairs(pairs: DataFrame) -> DataFrame:
    """Add each pair's ``winner`` and ``improvement`` (percentage of the slower time saved). Traditional wins ties."""
    winner = f"CASE WHEN {KV_WON} THEN 'Key-Value' WHEN {IS_COMPARABLE} THEN 'Traditional' END"
    improvement = (
        "abs(kv_time - traditional_time) / greatest(kv_time, traditional_time) * 100"
    )
    return pairs.withColumns(
        {
            "winner": F.expr(winner),
            "improvement": F.expr(f"IF({IS_COMPARABLE}, {improvement}, NULL)"),
        }
    )


def win_tally(pairs: DataFrame) -> DataFrame:
    """Return win counts, win percentages and the overall winner.

    Undecided pairs count as Traditional wins but are excluded from the percentages.
    """
    kv_percent = "try_divide(kv_wins, total_pairs - undecided) * 100"
    verdict = """CASE WHEN kv_wins > traditional_wins THEN 'Key-Value'
                      WHEN kv_wins < traditional_wins THEN 'Traditional' ELSE 'Draw' END"""
    agg_exprs = named_columns(
        total_pairs="count(*)",
        kv_wins=f"count_if({KV_WON})",
        traditional_wins=f"count(*) - count_if({KV_WON})",
        undecided=f"count_if(NOT {IS_COMPARABLE})",
    )
    outcome_cols = named_columns(
        kv_percent=kv_percent,
        traditional_percent=f"100 - {kv_percent}",
        verdict=verdict,
    )
    return pairs.agg(*agg_exprs).select("*", *outcome_cols)


def fair_win_tally(pairs: DataFrame) -> DataFrame:
    """Count wins per query, using only pairs where both runs have a positive time and a non-empty result.

    A lookup with no matches can be fast or slow for unrelated reasons, but ``win_tally`` still counts it.
    ``kv_time_ratio`` is the geometric mean of ``kv_time / traditional_time``.
    """
    is_fair_pair = (
        f"{IS_COMPARABLE} AND kv_time > 0 AND kv_rows > 0 AND traditional_rows > 0"
    )
    return pairs.groupBy("test_name").agg(
        *named_columns(
            total_pairs="count(*)",
            empty_kv_results="count_if(kv_rows = 0)",
            fair_pairs=f"count_if({is_fair_pair})",
            kv_wins=f"count_if({is_fair_pair} AND {KV_WON})",
            kv_time_ratio=f"exp(avg(IF({is_fair_pair}, ln(kv_time) - ln(traditional_time), NULL)))",
        )
    )
