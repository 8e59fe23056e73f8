from random import Random
from zlib import crc32

import numpy as np
import pytest

from reelbook.llm import queries
from reelbook.llm.boosting import fit_trees
from reelbook.llm.dataset import read_corpus_table
from reelbook.llm.quality_classifier import classify, train_classifier
from reelbook.llm.quality_rules import QualityRules, apply_rules, clean_documents
from tests.llm.corpus import (
    make_edge_case_tables,
    make_documents_df,
    prose,
    write_corpus,
)
from tests.support import get_physical_plan, rows

# Synthetic lines, each mapped to the quality rule it violates.
BAD_LINES = {
    "Home | News | Sport | About us.": "navigation",
    "« Back to top!": "navigation",
    "We use cookies to improve this site.": "boilerplate",
    "© 2001 Nobody.": "boilerplate",
    "best cheap shoes buy now": "punctuation",
    "WIN!!! BIG!!! $$$ NOW!!!": "punctuation",
}


def test_trees_learn_feature_interaction_and_match_reference_traversal():
    samples = np.random.default_rng(0).normal(size=(4_000, 5))
    labels = ((samples[:, 0] > 0.3) ^ (samples[:, 1] > -0.2)).astype(int)
    model = fit_trees(samples[:3_000], labels[:3_000])

    def traverse_tree(sample, features, thresholds, leaves, node=0):
        while node < len(features):
            node = 2 * node + (2 if sample[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    assert np.mean((model.probability(samples[3_000:]) > 0.5) == labels[3_000:]) > 0.97
    margins = np.array(
        [
            model.prior + sum(traverse_tree(sample, *tree) for tree in zip(*model[1:]))
            for sample in samples[:50]
        ]
    )
    assert model.probability(samples[:50]) == pytest.approx(1 / (1 + np.exp(-margins)))


@pytest.mark.parametrize(
    ("labels", "low", "high"),
    [([], 0.5, 0.5), ([1], 0.6, 1), ([0, 0], 0, 0.3), ([0, 1], 0.5, 0.5)],
)
def test_trees_handle_empty_input_and_constant_features(labels, low, high):
    model = fit_trees(np.zeros((len(labels), 2)), np.array(labels))
    assert low <= model.probability(np.ones((1, 2)))[0] <= high


def test_held_out_labels_do_not_leak_into_training(spark, awkward_corpus, tmp_path):
    tables = make_edge_case_tables()
    tables["labels"] = [
        (doc_id, quality if crc32(str(doc_id).encode()) % 5 else 0)
        for doc_id, quality in tables["labels"]
    ][::-1]
    models = [
        queries.dataset_classifier(spark, corpus_dir)
        for corpus_dir in (awkward_corpus, write_corpus(tmp_path, tables))
    ]
    assert all(map(np.array_equal, *models))


def test_training_respects_max_examples_and_handles_empty_labels(spark, awkward_corpus):
    documents_df, labels_df = (
        read_corpus_table(spark, awkward_corpus, name)
        for name in ("documents", "labels")
    )
    assert train_classifier(
        documents_df, labels_df.filter("quality = 1"), max_examples=9
    ).prior == pytest.approx(np.log(10))
    assert set(
        rows(
            classify(documents_df, train_classifier(documents_df, labels_df.limit(0))),
            "score",
        )
    ) == {(0.5,)}


def test_removes_failing_lines_and_preserves_prose(spark):
    text = (
        prose(Random(1), 30)
        + "\n\n \nWow!\nIt costs $5, or 10% > R&D.\nShe baked cookies at home.\r"
    )
    documents_df = make_documents_df(
        spark, text, *(f"{line}\n{text}" for line in BAD_LINES)
    )
    assert rows(
        apply_rules(documents_df), "kept", "cleaned_text", "lost_chars", "broken_rules"
    ) == [
        (True, text, 0, []),
        *((True, text, len(line), [rule]) for line, rule in BAD_LINES.items()),
    ]


def test_rejects_documents_exceeding_max_lost_percent(spark):
    documents_df = make_documents_df(
        spark, "Hello.\nabc", "Hello.\nabcd", None
    ).selectExpr("*", "length(text) AS n_chars")
    cleaned_df = clean_documents(
        documents_df, QualityRules(min_words=1, max_lost_percent=30)
    )
    assert rows(cleaned_df) == [(0, "Hello.", 6)]
    assert get_physical_plan(cleaned_df).count("apply(") == 1


def test_applies_only_document_rules_when_line_rules_are_empty(spark):
    documents_df = make_documents_df(spark, "no full stop", "short")
    assert rows(
        clean_documents(documents_df, QualityRules(line_rules={}, min_words=2))
    ) == [(0, "no full stop")]
