"""Classify document quality with boosted trees over text statistics. A document's score depends only on its text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.llm.boosting import BoostedTrees, fit_trees
from reelbook.llm.statistics import text_statistics
from reelbook.llm.texts import Texts, map_texts

THRESHOLD = 0.3

# The features are the word count plus these ratios. Each key is the denominator for the counts listed under it.
_RATIO_FEATURES = {
    "word_chars": (
        *("n_lower", "n_upper", "n_digits", "n_non_ascii", "n_other"),
        *("n_symbols", "n_stops", "n_pauses", "n_exclamations"),
    ),
    "n_words": (
        *(
            "word_chars",
            "n_short_words",
            "n_letterless_words",
            "n_lines",
            "n_distinct_words",
            "n_top_word",
        ),
        *("n_stutters", "n_repeat_pair_words", "n_repeat_words"),
    ),
    "n_lines": ("n_dup_lines",),
}
_NUM_FEATURES = 1 + sum(map(len, _RATIO_FEATURES.values()))


def train_classifier(
    documents: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> BoostedTrees:
    """Train a classifier on the documents that have a ``quality`` of 0 or 1 in ``labels``.

    The trees are fitted on the driver, to the statistics of at most ``max_examples`` documents sampled by id hash.
    Null ids and other label values are ignored, duplicate labels count once, and conflicting labels both count. With
    no training examples, every document will score 0.5.
    """
    valid_labels = (
        labels.select("doc_id", "quality")
        .filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .distinct()
    )
    sort_keys = [F.xxhash64("doc_id"), "quality"]
    sampled_labels = F.broadcast(valid_labels.orderBy(*sort_keys).limit(max_examples))

    def build_feature_vectors(texts: Texts) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * _NUM_FEATURES, _extract_features(texts).ravel()
        )

    labelled_df = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    features_df = labelled_df.select(
        "doc_id",
        "quality",
        map_texts("text", build_feature_vectors, "array<double>").alias("sample"),
    )
    examples = features_df.orderBy(*sort_keys, "sample").limit(max_examples).toArrow()
    feature_matrix = (
        pc.list_flatten(examples["sample"]).to_numpy().reshape(-1, _NUM_FEATURES)
    )
    return fit_trees(feature_matrix, examples["quality"].to_numpy())


def quality_score(text: Column | str, model: BoostedTrees) -> Column:
    """Return the probability that a text is high quality. Null and empty texts are scored with all counts at zero."""
    return map_texts(
        text,
        lambda texts: pa.array(model.probability(_extract_features(texts))),
        "double",
    )


def classify(
    documents: DataFrame, model: BoostedTrees, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted``, which is 1 at or above the threshold. Requires no shuffle."""
    scored_df = documents.select("doc_id", quality_score("text", model).alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    documents: DataFrame, model: BoostedTrees, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score at or above the threshold, unchanged."""
    return documents.filter(quality_score("text", model) >= threshold)


def _extract_features(texts: Texts) -> np.ndarray:
    counts = text_statistics(texts)
    ratios = [
        counts[name] / np.maximum(counts[denominator], 1)
        for denominator, names in _RATIO_FEATURES.items()
        for name in names
    ]
    return np.column_stack([counts["n_words"], *ratios])
