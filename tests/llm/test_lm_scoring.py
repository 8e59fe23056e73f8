from collections import Counter, defaultdict
from functools import cache
from math import log10
from random import Random
from zlib import crc32

import pytest

from reelbook.llm import queries
from reelbook.llm.lm_scoring import score_documents, train_model
from reelbook.llm.ppm import END, START
from tests.llm.corpus import ascii_lower, make_documents_df, prose
from tests.support import get_physical_plan, rows


def build_reference_ppm(training_texts, order):
    """Return a log10 probability scorer that uses textbook PPM backoff with an explicit byte exclusion set."""

    def extract_ngrams(text):
        padded = START * order + ascii_lower(text).encode() + END
        return [
            padded[start : start + order + 1] for start in range(len(padded) - order)
        ]

    context_counts = defaultdict(Counter)
    for ngram, count in Counter(
        ngram for text in training_texts for ngram in extract_ngrams(text)
    ).items():
        for start in range(order + 1):
            context_counts[ngram[start:-1]][ngram[-1]] += count

    @cache
    def compute_probability(ngram):
        escape_prob, excluded = 1.0, set()
        for counts in filter(
            None, (context_counts.get(ngram[start:-1]) for start in range(order + 1))
        ):
            total = len(counts) + sum(
                count for byte, count in counts.items() if byte not in excluded
            )
            if ngram[-1] in counts:
                return escape_prob * counts[ngram[-1]] / total
            escape_prob, excluded = escape_prob * len(counts) / total, excluded | set(
                counts
            )
        return escape_prob / (256 - len(excluded))

    return lambda text: sum(
        log10(compute_probability(ngram)) for ngram in extract_ngrams(text)
    )


def test_probabilities_sum_to_one_for_each_context(spark):
    trie = train_model(
        make_documents_df(spark, "abracadabra", "Cadabra é"), order=3
    ).trie
    contexts = [b"abr", b"dab", b"zra", b"zza", b"zzz", START * 3]
    events = [(context + bytes([byte]),) for context in contexts for byte in range(256)]
    totals = Counter()
    for event, _, log10p in rows(trie.prices(spark.createDataFrame(events, ["event"]))):
        totals[bytes(event[:-1])] += 10**log10p
    assert totals == pytest.approx(dict.fromkeys(contexts, 1))


@pytest.mark.parametrize("order", [0, 7])
def test_pretrained_model_scores_unseen_documents(spark, order):
    training_texts = [prose(Random(seed), 20) for seed in range(10)]
    texts = [prose(Random(99), 5), "Zzyzx, qwf! 0x1F " * 10, None]
    scored_df = score_documents(
        make_documents_df(spark, *texts),
        train_model(make_documents_df(spark, *training_texts), order),
    )
    in_domain, out_of_domain, _ = actual = sorted(scored_df.collect())

    assert [row.score for row in actual] == pytest.approx(
        list(map(build_reference_ppm(training_texts, order), texts))
    )
    assert in_domain.bits_per_byte < 8 < out_of_domain.bits_per_byte
    assert (out_of_domain.n_tokens, out_of_domain.n_known) == (31, 1)


def test_texts_are_shuffled_once(spark, awkward_corpus):
    scores_df = queries.language_model_scores(spark, awkward_corpus)
    scores_df.collect()
    plan = get_physical_plan(scores_df).split("== Initial Plan ==")[0]
    assert "ReusedExchange [doc_id" in plan and "hashpartitioning(block" not in plan
