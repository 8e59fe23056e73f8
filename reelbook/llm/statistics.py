"""Character, word and line counts that measure text composition and repetition."""

import string

import numpy as np
import pandas as pd

from reelbook.llm.texts import WHITE_SPACE, Texts, segment_ids, segment_sums

# Character classes, identified by the leading UTF-8 byte. All of them count as word characters.
_BYTE_CLASSES = {
    "n_lower": string.ascii_lowercase.encode(),
    "n_upper": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_symbols": b"#*$%&|<>",
    "n_stops": b".",
    "n_pauses": b",;:",
    "n_exclamations": b"!?",
    "n_non_ascii": bytes(range(0xC0, 0x100)),
}
_BYTE_CLASSES["n_other"] = bytes(
    set(range(0x80)).difference(WHITE_SPACE, *_BYTE_CLASSES.values())
)
_LETTERS = (
    _BYTE_CLASSES["n_lower"] + _BYTE_CLASSES["n_upper"] + _BYTE_CLASSES["n_non_ascii"]
)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values())
            if byte in members
        ),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)

Counts = dict[str, np.ndarray]


def text_statistics(texts: Texts) -> Counts:
    """Return all counts keyed by name, with one value per text. Words are split on ASCII whitespace."""
    return _count_characters(texts) | _count_words(texts) | _count_lines(texts)


def _count_characters(texts: Texts) -> Counts:
    num_classes = len(_BYTE_CLASSES) + 1
    bin_indices = np.repeat(
        np.arange(len(texts)) * num_classes, np.diff(texts.bounds)
    ) + texts.mapped(_BYTE_TO_CLASS)
    counts = (
        np.bincount(bin_indices, minlength=len(texts) * num_classes)
        .reshape(-1, num_classes)
        .T[:-1]
    )
    return dict(zip(_BYTE_CLASSES, counts, strict=True), word_chars=counts.sum(axis=0))


def _count_words(texts: Texts) -> Counts:
    words, bounds = texts.split()
    unigram_ids = _factorize_per_text(words, bounds)
    # Word ids are never shared between texts, so an n-gram that crosses a text boundary cannot count as a repeat.
    bigram_ids = pd.factorize(unigram_ids[:-1] * len(words) + unigram_ids[1:])[0]
    trigram_ids = pd.factorize(bigram_ids[:-1] * len(words) + unigram_ids[2:])[0]
    occurrences = np.bincount(unigram_ids)[unigram_ids]
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, segment_ids(bounds), occurrences)
    return {
        "n_words": np.diff(bounds),
        "n_short_words": segment_sums(np.diff(words.bounds) <= 3, bounds),
        "n_letterless_words": segment_sums(
            ~_contains_any_byte(words, _LETTERS), bounds
        ),
        "n_distinct_words": segment_sums(_is_first_occurrence(unigram_ids), bounds),
        "n_top_word": top_word_counts,
        "n_stutters": segment_sums(np.diff(unigram_ids, prepend=-1) == 0, bounds),
        "n_repeat_pair_words": segment_sums(
            _in_repeated_window(bigram_ids, 2, len(words)), bounds
        ),
        "n_repeat_words": segment_sums(
            _in_repeated_window(trigram_ids, 3, len(words)), bounds
        ),
    }


def _count_lines(texts: Texts) -> Counts:
    lines, bounds = texts.split(b"\n")
    has_word = _contains_any_byte(lines, b"".join(_BYTE_CLASSES.values()))
    is_duplicate = ~_is_first_occurrence(_factorize_per_text(lines, bounds))
    return {
        "n_lines": segment_sums(has_word, bounds),
        "n_dup_lines": segment_sums(has_word & is_duplicate, bounds),
    }


def _contains_any_byte(parts: Texts, target_bytes: bytes) -> np.ndarray:
    return (
        np.maximum.reduceat(
            parts.mapped(bytes(byte in target_bytes for byte in range(256))),
            parts.bounds[:-1],
        )
        > 0
    )


def _factorize_per_text(parts: Texts, bounds: np.ndarray) -> np.ndarray:
    """Assign integer ids in order of first appearance. Only equal parts of the same text share an id."""
    return pd.factorize(
        segment_ids(bounds) * len(parts)
        + parts.arrow().dictionary_encode().indices.to_numpy()
    )[0]


def _is_first_occurrence(ids: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0


def _in_repeated_window(
    ngram_ids: np.ndarray, ngram_size: int, num_words: int
) -> np.ndarray:
    is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
    is_covered = np.zeros(num_words, bool)
    for offset in range(ngram_size):
        is_covered[offset : offset + len(is_repeated)] |= is_repeated
    return is_covered
