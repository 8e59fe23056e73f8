"""Queries that train and apply each model on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from reelbook.models import finance, genre
from reelbook.sources.dataset import read_table


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict log revenue for recent movies with a budget, using budget, runtime, genres and companies."""
    return finance.revenue_forecast(read_table(spark, data_dir, "movies"))


def profitability_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a recent movie with a budget is profitable, given reception, runtime and genres."""
    return finance.profitability_classifier(read_table(spark, data_dir, "movies"))


def genre_from_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the main genre (the first in ``genres``) of every movie with an overview outside the training set."""
    return genre.genre_from_overview(read_table(spark, data_dir, "movies"))
