"""Recurring co-productions between production companies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.functions.exact import MILLION, rounded_ratio, rounded_total, total
from reelbook.functions.lists import item_set
from reelbook.functions.money import FINANCES_KNOWN, PROFIT
from reelbook.functions.sql import named_columns
from reelbook.operators.joins import lookup_join
from reelbook.operators.staging import prepare_aggregate_for_join

# Teams of up to this many companies are expanded into pairs directly, producing at most 120 pairs each.
MAX_SMALL_TEAM_SIZE = 16

_METRIC_COLUMNS = ["movies", "rated", "ratings", "profits"]


def company_partnerships(movies: DataFrame, *, min_shared: int = 3) -> DataFrame:
    """Return metrics for company pairs that share at least ``min_shared`` movies with known finances.

    Pairs are generated from each movie's company list, avoiding a self-join. Movies are pre-aggregated by team (their
    set of companies), so each team is expanded into pairs only once, regardless of its movie count.
    """
    teams = prepare_aggregate_for_join(
        movies.filter(FINANCES_KNOWN)
        .withColumn("team", F.expr(f"sort_array({item_set('production_companies')})"))
        .filter("contains(production_companies, ',')")
        .groupBy("team")
        .agg(
            *named_columns(
                team_id="min(id)",
                movies="count(*)",
                rated="count(vote_average)",
                ratings=total("vote_average"),
                profits=total(PROFIT),
            )
        )
    )
    small_teams = teams.filter(f"size(team) <= {MAX_SMALL_TEAM_SIZE}").selectExpr(
        "team AS leads", "team", *_METRIC_COLUMNS
    )
    pairs = (
        small_teams.unionByName(_split_large_teams(teams, min_shared))
        .selectExpr("explode(leads) AS company_a", "team", *_METRIC_COLUMNS)
        .selectExpr("company_a", "explode(team) AS company_b", *_METRIC_COLUMNS)
        .filter("company_a < company_b")
    )
    metrics = named_columns(
        movie_count="sum(movies)",
        avg_rating=rounded_ratio("sum(ratings)", "sum(rated)"),
        total_profit_millions=rounded_total("profits", unit=MILLION),
    )
    return (
        pairs.groupBy("company_a", "company_b")
        .agg(*metrics)
        .filter(f"movie_count >= {min_shared:d}")
    )


def _split_large_teams(teams: DataFrame, min_shared: int) -> DataFrame:
    """Prune companies with fewer than ``min_shared`` movies from large teams, then split those teams across tasks."""
    members = teams.selectExpr(
        "explode(team) AS company",
        f"size(team) > {MAX_SMALL_TEAM_SIZE} AS large",
        "team_id",
        *_METRIC_COLUMNS,
    )
    eligible_companies = (
        members.groupBy("company")
        .agg(*named_columns(output="sum(movies)"))
        .filter(f"output >= {min_shared:d}")
    )
    pruned_teams = (
        lookup_join(
            members.filter("large"),
            eligible_companies,
            ["company"],
            "left_semi",
            spread_by=["team_id"],
        )
        .groupBy("team_id", *_METRIC_COLUMNS)
        .agg(*named_columns(team="sort_array(collect_list(company))"))
    )
    return (
        pruned_teams.withColumn(
            "start", F.expr(f"explode(sequence(1, size(team), {MAX_SMALL_TEAM_SIZE}))")
        )
        .repartition("team_id", "start")
        .selectExpr(
            f"slice(team, start, {MAX_SMALL_TEAM_SIZE}) AS leads",
            "slice(team, start, size(team)) AS team",
            *_METRIC_COLUMNS,
        )
    )
