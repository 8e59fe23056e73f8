"""Test the BPE encoder against the tiktoken and tokenizers reference implementations."""

import base64
from functools import cache
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelbook.llm import bpe
from reelbook.llm.bpe import Vocabulary
from reelbook.llm.dataset import tokenizer_file
from reelbook.llm.pieces import SPLIT_PATTERN, character_classes, split_pieces
from reelbook.llm.texts import Texts
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from tests.support import rows

FRAGMENTS = [
    *"  \n\t\r\x1c\u0085  '''stmdaSé漢1٣½.!\0́\U0001f3ac\U00010400",
    "re",
    "ve",
    "ll",
    "the",
]
ASSIGNED_CHARACTERS = st.characters(exclude_categories=["Cn", "Cs"])
CHARACTER_CLASSES = character_classes()


@cache
def library_encoding(name="byte_bpe_50k.tiktoken"):
    entries = map(bytes.split, Path(tokenizer_file(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def make_edge_case_texts():
    rng = Random(1)
    mixed_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(2_000)
    ]
    repeated_texts = [
        unit * length
        for unit in ("a", "ab", " ", "-", "\n", "0", "é")
        for length in [*range(70), 255, 256, 5_000]
    ]
    return [
        *filter(None, EDGE_CASE_TEXTS),
        *mixed_texts,
        *repeated_texts,
        "".join(rng.choices("etaoinsh", k=20_000)),
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(ASSIGNED_CHARACTERS)
    )
)
def test_pretokenization_matches_split_regex(texts):
    pieces, offsets = split_pieces(
        Texts.of(pa.array(texts, pa.string())), CHARACTER_CLASSES
    )
    actual = pa.LargeListArray.from_arrays(
        offsets, pieces.arrow().cast(pa.string())
    ).to_pylist()
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_rank_vocabulary_matches_tiktoken_and_round_trips(name):
    vocabulary = Vocabulary.from_ranks(tokenizer_file(name))
    texts = make_edge_case_texts()
    token_ids = vocabulary.encode(Texts.of(pa.array(texts)))

    assert token_ids.to_pylist() == [
        library_encoding(name).encode_ordinary(text) for text in texts
    ]
    assert vocabulary.decode(token_ids[5:]).to_pylist() == [
        text.encode() for text in texts[5:]
    ]


def test_encoding_matches_tiktoken_at_character_class_boundaries(vocabulary):
    boundaries = np.flatnonzero(np.diff(CHARACTER_CLASSES))
    texts = [
        f"a{chr(code)}'s {chr(code)}  1"
        for code in [*boundaries, *(boundaries + 1)]
        if not 0xD800 <= code < 0xE000
    ]
    assert vocabulary.encode(Texts.of(pa.array(texts))).to_pylist() == list(
        map(library_encoding().encode, texts)
    )


def test_json_vocabulary_matches_tokenizers():
    path = tokenizer_file("byte_bpe_50k.json")
    texts = make_edge_case_texts()
    reference_tokenizer = Tokenizer.from_file(path)
    reference_tokenizer.encode_special_tokens = True
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert (
        Vocabulary.from_json(path).encode(Texts.of(pa.array(texts))).to_pylist()
        == expected
    )


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        Vocabulary.from_json(tokenizer_file("word_bpe_49k.json"))


def test_encodes_and_decodes_columns_independently(spark, vocabulary):
    encoded_df = make_documents_df(spark, None, "Hello world").select(
        bpe.encode("text", vocabulary).alias("ids")
    )
    assert rows(encoded_df) == [([],), ([15496, 995],)]

    ids_df = spark.createDataFrame(
        [([15496, 995],), (None,), ([127],)], "ids array<int>"
    )
    assert rows(ids_df.select(bpe.decode("ids", vocabulary))) == [
        (b"Hello world",),
        (b"",),
        (b"\xc3",),
    ]
    for invalid_id in (10**6, None):
        with pytest.raises(IndexError):
            vocabulary.decode(pa.array([[1, invalid_id]]))
