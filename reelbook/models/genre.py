"""Predict a movie's main genre from its plot summary.

The model is complement naive Bayes over word counts, which unlike standard naive Bayes does not favour common genres.
See Rennie et al., "Tackling the poor assumptions of naive Bayes text classifiers" (2003). It is stored as a table with
one weight per observed (word, genre) pair and applied with a join, so it scales to any number of words and genres.

A common word has a weight for every genre. To limit join fan-out, weights are joined to blocks of movies, once per
distinct word in a block, and scores are summed locally within each block.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.functions.sql import literal, named_columns
from reelbook.operators.joins import lookup_join
from reelbook.operators.staging import materialize, prepare_aggregate_for_join

# Approximate size of the overview text in each block of movies scored together.
BYTES_PER_BLOCK = 4 << 20

_WORDS = f"regexp_extract_all(lower(overview), {literal(r'[\p{L}\p{M}\p{N}]+|\S')}, 0)"

# Logarithms are summed as fixed-point integers in this unit, so predictions do not depend on summation order.
_UNIT = 1e-9


def genre_from_overview(
    movies: DataFrame, *, first_scored_year: int = 2020
) -> DataFrame:
    """Predict the main genre (the first in ``genres``) of every movie with an overview outside the training set.

    The model trains on movies before ``first_scored_year`` that have a main genre. Only genres that share a word with a
    movie are candidates; if there are none, the most frequent genre is used. Raises ``ValueError`` if there are movies
    to score but no training data.
    """
    main_genre = "nullif(trim(substring_index(genres, ',', 1)), '')"
    with_overview = movies.filter("overview != ''").select(
        "id", "release_year", "overview", *named_columns(main_genre=main_genre)
    )
    is_training = f"coalesce(main_genre IS NOT NULL AND release_year < {first_scored_year:d}, false)"
    training = with_overview.filter(is_training)
    to_score = with_overview.filter(f"NOT {is_training}")

    most_frequent = (
        training.groupBy("main_genre")
        .count()
        .orderBy(F.desc("count"), "main_genre")
        .first()
    )
    if not most_frequent:
        if not to_score.isEmpty():
            raise ValueError(
                f"no movie before {first_scored_year} has both an overview and a genre to learn from"
            )
        return to_score.selectExpr("id", "main_genre", "main_genre AS predicted_genre")

    predictions = _predict_genres(to_score, _compute_word_weights(training))
    predicted_genre = F.coalesce("genre", F.lit(most_frequent.main_genre)).alias(
        "predicted_genre"
    )
    return to_score.join(predictions, "id", "left").select(
        "id", "main_genre", predicted_genre
    )


def _predict_genres(movies: DataFrame, weights: DataFrame) -> DataFrame:
    """Return ``(id, genre)`` for movies that share a word with any genre. Ties are broken by ascending genre name."""

    def predict_block(texts: pa.Table, model: pa.Table) -> pa.Table:
        if not model.num_rows:
            return pa.table({"id": texts["id"][:0], "genre": model["genre"]})
        texts = texts.filter(
            pc.greater(pc.list_value_length(texts["words"]), 0)
        ).sort_by("id")
        words = pc.list_flatten(texts["words"]).combine_chunks().dictionary_encode()
        word_ids = words.indices.to_numpy().astype(np.intp)
        lengths = pc.list_value_length(texts["words"]).to_numpy().astype(np.int64)
        text_starts = np.cumsum(lengths) - lengths
        # Rows with the same id are scored together.
        _, first_rows = np.unique(texts["id"].to_numpy(), return_index=True)

        model = model.sort_by("genre")
        model_word_ids = pc.index_in(model["word"], words.dictionary).to_numpy()
        model_weights = model["weight"].to_numpy()
        base_weights = model["base"].to_numpy()
        genre_ends = pc.run_end_encode(
            model["genre"].combine_chunks()
        ).run_ends.to_pylist()

        no_match_score = np.iinfo(np.int64).min
        best_scores = np.full(len(first_rows), no_match_score)
        best_genre_rows = np.zeros(len(first_rows), np.int64)
        for start, end in zip([0, *genre_ends], genre_ends):
            in_genre = np.zeros(len(words.dictionary), bool)
            word_weights = np.zeros(len(words.dictionary), np.int64)
            (
                in_genre[model_word_ids[start:end]],
                word_weights[model_word_ids[start:end]],
            ) = (True, model_weights[start:end])
            base_scores = np.where(
                np.logical_or.reduceat(in_genre[word_ids], text_starts),
                lengths * base_weights[start],
                no_match_score,
            )
            scores = np.maximum.reduceat(base_scores, first_rows) + np.add.reduceat(
                word_weights[word_ids], text_starts[first_rows]
            )
            best_genre_rows[scores > best_scores] = start
            best_scores = np.maximum(best_scores, scores)
        return pa.table(
            {
                "id": texts["id"].take(first_rows),
                "genre": model["genre"].take(best_genre_rows),
            }
        ).filter(best_scores > no_match_score)

    movies = movies.filter("id IS NOT NULL")
    text_bytes = movies.selectExpr("coalesce(sum(octet_length(overview)), 0)").first()[
        0
    ]
    block_sql = f"pmod(xxhash64(id), {text_bytes // BYTES_PER_BLOCK + 1}) AS block"
    texts_by_block = movies.selectExpr(block_sql, "id", f"{_WORDS} AS words").groupBy(
        "block"
    )
    block_vocabulary = movies.selectExpr(
        block_sql, f"explode({_WORDS}) AS word"
    ).distinct()
    weights_by_block = (
        block_vocabulary.join(weights, "word")
        .select("block", *weights.columns)
        .groupBy("block")
    )
    return texts_by_block.cogroup(weights_by_block).applyInArrow(
        predict_block, f"id {dict(movies.dtypes)['id']}, genre string"
    )


def _compute_word_weights(training: DataFrame) -> DataFrame:
    """Score each (word, genre) pair by the negative log of the word's smoothed relative frequency in all other genres.

    Up to a term shared by all genres, the score is the genre's ``base`` plus a ``weight`` that is zero unless the word
    occurs in the genre.
    """
    occurrences = training.selectExpr(
        "main_genre AS genre", f"explode({_WORDS}) AS word"
    )
    counts = materialize(occurrences.groupBy("genre", "word").count())
    word_totals = prepare_aggregate_for_join(
        counts.groupBy("word").agg(*named_columns(of_word="sum(count)"))
    )
    genre_totals = prepare_aggregate_for_join(
        counts.groupBy("genre").agg(*named_columns(of_genre="sum(count)"))
    )
    smoothed_total = word_totals.selectExpr("coalesce(sum(of_word + 1), 0)").first()[0]
    counts_with_totals = lookup_join(
        counts, genre_totals, ["genre"], spread_by=["word"]
    ).join(word_totals, "word")
    weight_columns = named_columns(
        weight=f"bigint(ln((of_word + 1) / (of_word + 1 - count)) / {_UNIT})",
        base=f"bigint(ln(1 - of_genre / {smoothed_total}) / {_UNIT})",
    )
    return materialize(counts_with_totals.select("word", "genre", *weight_columns))
