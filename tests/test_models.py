"""Model tests. Models are evaluated on recent movies, which are held out from training."""

import os
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelbook.models import finance, genre, queries
from reelbook.sources.dataset import read_table
from tests.support import measure_io_bytes, make_df, rows, settings


@pytest.fixture(params=["sf0.01", "sf0.1"])
def catalogue_dir(request):
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


def is_released_before_2020(movie):
    return movie["release_year"] is not None and movie["release_year"] < 2020


def main_genre(movie):
    return (movie["genres"] or "").split(",")[0].strip(" ") or None


def test_profitability_classifier_meets_auc_and_calibration_thresholds(
    spark, catalogue_dir
):
    labeled_df = queries.profitability_classifier(spark, catalogue_dir).filter(
        "profitable IS NOT NULL"
    )
    labels, probabilities = np.array(
        rows(labeled_df, "profitable", "probability"), dtype=float
    ).T

    area_under_curve = np.mean(
        probabilities[labels == 1][:, None] > probabilities[labels == 0]
    )
    assert area_under_curve >= 0.65
    assert abs(probabilities.mean() - labels.mean()) <= 0.1


@pytest.mark.parametrize(
    "model", [finance.revenue_forecast, finance.profitability_classifier]
)
def test_scores_are_independent_of_partitioning_and_holdout_revenue(
    spark, sample_dir, model
):
    movies = read_table(spark, sample_dir, "movies")
    modified_df = movies.repartition(5).withColumn(
        "revenue", F.expr("IF(release_year >= 2020, 1, revenue)")
    )
    scores = [
        sorted((row[0], row[-1]) for row in rows(model(df)))
        for df in (movies, modified_df)
    ]
    assert scores[0] == scores[1]


def test_models_require_only_one_training_row(spark):
    movie = {"budget": 100, "revenue": 500, "genres": "Drama", "overview": "A tale"}
    movies = make_df(
        spark,
        "movies",
        {**movie, "id": 1, "release_year": 2001},
        {**movie, "id": 2, "release_year": 2021},
    )

    assert rows(finance.revenue_forecast(movies), "predicted_log_revenue") == [
        (pytest.approx(np.log(500)),)
    ]
    assert finance.profitability_classifier(movies).first().probability > 0.5
    assert rows(genre.genre_from_overview(movies)) == [(2, "Drama", "Drama")]
    with pytest.raises(ValueError, match="to learn from"):
        genre.genre_from_overview(movies, first_scored_year=1990)


def test_genre_model_learns_rare_genres_and_words(spark):
    text_exprs = "'Genre ' || id % 100 AS genres", "'word' || id % 60000 AS overview"
    movies = spark.range(120_000).selectExpr(
        "id", "2019 + id DIV 60000 AS release_year", *text_exprs
    )
    assert (
        genre.genre_from_overview(movies).filter("predicted_genre = main_genre").count()
        == 60_000
    )


def test_words_shared_by_all_genres_do_not_inflate_io(spark, tmp_path):
    text_exprs = (
        "'Genre ' || id % 100 AS genres",
        "'The tale of a word' || id % 100 AS overview",
    )
    movies = spark.range(6_000).selectExpr(
        "id", "2019 + id DIV 1000 AS release_year", *text_exprs
    )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        io_bytes = measure_io_bytes(
            spark, tmp_path, lambda: genre.genre_from_overview(movies).collect()
        )
    assert 0 < io_bytes < 200 * 6_000


@pytest.mark.parametrize("bytes_per_block", [10, 1_000, 1_000_000])
def test_genre_predictions_match_reference_model_for_any_block_size(
    spark, monkeypatch, bytes_per_block
):
    monkeypatch.setattr(genre, "BYTES_PER_BLOCK", bytes_per_block)
    rng = Random(5)
    texts = [
        " ".join(f"w{rng.randrange(90)}" for _ in range(rng.randint(1, 7)))
        for _ in range(200)
    ]
    training = [(f"Genre {n % 7}", text) for n, text in enumerate(texts[:50])] + [
        ("Épopée", "tie"),
        ("Zoo", "tie"),
    ]
    holdout_texts = [*texts[50:], "tie", "unheard", " "]

    word_counts = defaultdict(Counter)
    for label, text in training:
        word_counts[label].update(text.split())
    smoothed = Counter(
        {word: n + 1 for word, n in sum(word_counts.values(), Counter()).items()}
    )

    def predict(words):
        def score(label):
            genre_counts = word_counts[label]
            log_ratios = (
                np.log(smoothed[word] / (smoothed[word] - genre_counts[word]))
                for word in words
                if word in genre_counts
            )
            return sum(log_ratios) + len(words) * np.log(
                1 - genre_counts.total() / smoothed.total()
            )

        return max(
            sorted(label for label in word_counts if word_counts[label].keys() & words),
            key=score,
            default="Genre 0",
        )

    records = [(-1 - n, 2000, *movie) for n, movie in enumerate(training)]
    records += [(n, 2021, None, text) for n, text in enumerate(holdout_texts)]
    movies = spark.createDataFrame(
        records, "id bigint, release_year int, genres string, overview string"
    )
    actual = rows(genre.genre_from_overview(movies), "id", "predicted_genre")
    assert sorted(actual) == [
        (n, predict(text.split())) for n, text in enumerate(holdout_texts)
    ]


def test_fit_raises_when_not_converged(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(finance, "MAX_ITERATIONS", 2)
    with pytest.raises(ArithmeticError, match="not converged"):
        queries.profitability_classifier(spark, sample_dir)
