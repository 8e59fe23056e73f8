from collections import Counter
from itertools import combinations, pairwise
from random import Random
from zlib import crc32

import numpy as np
import pytest

from reelbook.llm import queries
from reelbook.llm.packing import PackingConfig, choose_cuts, pack_documents
from tests.llm.corpus import make_documents_df
from tests.llm.test_bpe import library_encoding
from tests.support import assert_same_rows, get_physical_plan, rows


def assert_valid_packing(pieces, texts):
    """Assert that pieces are contiguous within each sequence and reconstruct each document once, in ``doc_id`` order."""
    documents, sequence_lengths = [], {}
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        if piece.start == 0:
            documents.append((piece.doc_id, piece.doc_tokens, []))
        doc_id, doc_tokens, token_ids = documents[-1]
        assert (piece.doc_id, piece.doc_tokens, piece.start) == (
            doc_id,
            doc_tokens,
            len(token_ids),
        )
        assert (
            piece.offset == sequence_lengths.get(piece.sequence_id, 0)
            and piece.offset + piece.length <= 2_048
        )
        assert (
            piece.ids_crc32 == crc32(piece.token_ids)
            and len(piece.token_ids) == 4 * piece.length > 0
        )
        token_ids += np.frombuffer(piece.token_ids, "<u4").tolist()
        sequence_lengths[piece.sequence_id] = piece.offset + piece.length

    expected = [
        (doc_id, [*library_encoding().encode_ordinary(text or ""), 1])
        for doc_id, text in texts
    ]
    assert_same_rows(
        documents,
        [(doc_id, len(token_ids), token_ids) for doc_id, token_ids in expected],
    )
    sort_keys = [-np.inf if doc_id is None else doc_id for doc_id, _, _ in documents]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize("seed", range(40))
def test_choose_cuts_minimizes_cost(seed):
    rng, window = Random(seed), 10
    positions = np.cumsum([0, *(rng.randint(1, 7) for _ in range(11))])
    penalties = {position: rng.choice([0, 1, 3, 20]) for position in positions}

    def compute_cost(cuts):
        return sum(
            window - (end - start) + penalties[end] if end - start <= window else np.inf
            for start, end in pairwise(cuts)
        )

    cuts = choose_cuts(positions, np.array(list(penalties.values())), window)
    candidates = (
        [0, *inner, positions[-1]]
        for size in range(11)
        for inner in combinations(positions[1:-1], size)
    )
    assert (cuts[0], cuts[-1], compute_cost(cuts)) == (
        0,
        positions[-1],
        min(map(compute_cost, candidates)),
    )


def test_padding_is_below_two_percent(spark, sample_dir):
    pieces_df = queries.packed_pieces(spark, sample_dir)
    assert (
        pieces_df.selectExpr(
            "sum(length) / 2048 / count(DISTINCT sequence_id)"
        ).first()[0]
        > 0.98
    )


def test_cuts_prefer_document_then_sentence_boundaries(spark, vocabulary):
    documents_df = make_documents_df(
        spark, "a b c.", "d e. f.", "g h i j. k l m n.", "o p q r s t u v w x"
    )
    packed_df = pack_documents(
        documents_df, vocabulary, PackingConfig(window=8, end_id=91, padding_id=62)
    ).orderBy("sequence_id")
    decoded = [
        library_encoding().decode(np.frombuffer(row.token_ids, "<u4").tolist())
        for row in packed_df.collect()
    ]
    assert decoded == [
        "a b c.|___",
        "d e. f.|__",
        "g h i j.___",
        " k l m n.|__",
        "o p q r s t u v",
        " w x|_____",
    ]


@pytest.mark.parametrize("hot_id", ["1500", "NULL"])
def test_skewed_doc_id_is_split_across_ranges(spark, vocabulary, monkeypatch, hot_id):
    monkeypatch.setattr("reelbook.llm.packing.DOCUMENTS_PER_RANGE", 250)
    documents_df = spark.range(3_000).selectExpr(
        f"IF(id % 3 = 0, {hot_id}, id) AS doc_id", "concat('No ', id) AS text"
    )
    packed_df = pack_documents(documents_df, vocabulary)
    pieces = sorted(
        rows(
            packed_df.selectExpr("sequence_id", "inline(pieces)"),
            "sequence_id",
            "offset",
            "doc_id",
        )
    )

    doc_ids = [doc_id or 0 for _, _, doc_id in pieces]
    assert len(doc_ids) == 3_000 and doc_ids == sorted(doc_ids)
    assert (
        max(Counter(sequence_id >> 40 for sequence_id, _, _ in pieces).values()) < 500
    )
    assert "EvalPython" not in get_physical_plan(
        packed_df
    ) and "from_json" not in get_physical_plan(packed_df)
