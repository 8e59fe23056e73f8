"""Score document likelihood under a PPM model of the corpus, with a word unigram model as a baseline."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.functions.sql import named_columns
from reelbook.llm.events import EventReader, count_events, sum_log_probs
from reelbook.llm.ppm import END, ContextTrie, gram_reader
from reelbook.llm.texts import Texts

ORDER = 4


class LanguageModel(NamedTuple):
    """The PPM trie, and the ``count`` of each word ``event``. Neither is pruned, so both grow with the corpus."""

    trie: ContextTrie
    words: DataFrame


def train_model(documents: DataFrame, order: int = ORDER) -> LanguageModel:
    """Train a model on all documents, with ``order`` bytes of context."""
    return _build_model(
        count_events(documents, _build_readers(order), F.lit(True)), order
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row with a pretrained model, after lowercasing A-Z. The columns after ``doc_id`` are:

    - ``n_tokens``: the word count plus one end marker, of which ``n_known`` occur among the ``train_tokens``;
    - ``base_score``: the log10 probability of those tokens under the unigram model, with additive smoothing of 0.5;
    - ``score``: the log10 probability of the bytes and end marker under PPM, also expressed as ``bits_per_byte``.

    A null or empty text consists of only the end marker. A model trained on no documents is uniform over all bytes.
    """
    events = count_events(documents, _build_readers(model.trie.order), F.lit(False))
    word_counts = (
        events["words"]
        .select("event")
        .join(model.words, "event", "left")
        .fillna(0, ["count"])
    )
    return _score_with_model(documents, model, events["grams"], word_counts)


def train_and_score(
    documents: DataFrame, training: Column, order: int = ORDER
) -> DataFrame:
    """Train on the rows where ``training`` is true and score all rows, saving one pass over separate calls."""
    counts = count_events(documents, _build_readers(order), training)
    return _score_with_model(
        documents, _build_model(counts, order), counts["grams"], counts["words"]
    )


def _build_model(counts: dict[str, DataFrame], order: int) -> LanguageModel:
    return LanguageModel(
        ContextTrie.grow(counts["grams"], order), counts["words"].filter("count > 0")
    )


def _score_with_model(
    documents: DataFrame,
    model: LanguageModel,
    ngrams: DataFrame,
    word_counts: DataFrame,
) -> DataFrame:
    train_tokens, vocab_size = model.words.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    word_log_probs = named_columns(
        known="count > 0",
        log10p=f"log10((count + 0.5D) / ({train_tokens} + 0.5D * {vocab_size + 1}))",
    )
    log_probs = {
        "words": word_counts.select("event", *word_log_probs),
        "grams": model.trie.prices(ngrams),
    }
    return sum_log_probs(documents, _build_readers(model.trie.order), log_probs).select(
        "doc_id",
        *named_columns(
            n_tokens="words.n_events",
            n_known="words.n_known",
            train_tokens=f"{train_tokens}L",
        ),
        *named_columns(base_score="words.log10p", score="grams.log10p"),
        *named_columns(bits_per_byte="-grams.log10p / log10(2) / grams.n_events"),
    )


def _build_readers(order: int) -> dict[str, EventReader]:
    return {"words": _read_words, "grams": gram_reader(order)}


def _read_words(texts: Texts) -> tuple[pa.DictionaryArray, np.ndarray]:
    words, bounds = texts.lowered().wrapped(b"", b" " + END).split()
    return words.arrow().cast(pa.binary()).dictionary_encode(), bounds
