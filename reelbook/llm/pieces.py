r"""Pre-tokenize texts into the pieces that byte-level BPE encodes separately.

The pieces are the matches of ``SPLIT_PATTERN``. Whether a piece starts at a character depends only on the classes of
the surrounding characters, so all start positions can be found with vectorized operations.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelbook.llm.texts import Texts

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# The code points with the Unicode property White_Space.
_WHITE_SPACE = np.r_[
    0x9:0xE,
    0x20,
    0x85,
    0xA0,
    0x1680,
    0x2000:0x200B,
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    class_table = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    code_points = np.r_[:0xD800, 0xE000 : len(class_table)]
    utf8_bytes = np.frombuffer(
        code_points.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8
    )
    characters = (
        Texts(
            utf8_bytes,
            np.append(np.flatnonzero(utf8_bytes >> 6 != 0b10), len(utf8_bytes)),
        )
        .arrow()
        .cast(pa.string())
    )
    for char_class, predicate in (
        (_LETTER, pc.utf8_is_alpha),
        (_NUMBER, pc.utf8_is_numeric),
    ):
        class_table[
            code_points[predicate(characters).to_numpy(zero_copy_only=False)]
        ] = char_class
    class_table[_WHITE_SPACE] = _SPACE
    return class_table


def split_pieces(texts: Texts, class_table: np.ndarray) -> tuple[Texts, np.ndarray]:
    """Return all pieces, and the offsets that delimit each text's pieces."""
    data = np.append(texts.data, np.zeros(3, np.uint8))
    byte_classes = _byte_classes(texts, data, class_table)
    is_start, is_text_boundary = np.zeros((2, len(byte_classes) + 1), bool)
    is_start[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_start[texts.bounds] = is_text_boundary[texts.bounds] = True

    # Split the last character off non-trailing whitespace: a space joins the next piece, any other is its own piece.
    last_space = np.flatnonzero(
        (byte_classes == _SPACE) & is_start[1:] & ~is_text_boundary[1:]
    )
    is_start[last_space + 1] = data[last_space] != ord(" ")
    for _ in range(2):
        last_space -= data[last_space] >> 6 == 0b10
    is_start[last_space] = True

    apostrophes = np.flatnonzero((texts.data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (data[matches + offset] == letter) & ~is_text_boundary[matches + offset]
            ]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

    bounds = np.flatnonzero(is_start)
    return Texts(texts.data, bounds), np.searchsorted(bounds, texts.bounds)


def _byte_classes(
    texts: Texts, padded: np.ndarray, class_table: np.ndarray
) -> np.ndarray:
    """Return, for each byte, the class of the UTF-8 character it belongs to."""
    byte_classes = np.append(
        texts.mapped(class_table[:128].tobytes().ljust(256, bytes([_OTHER]))),
        np.zeros(3, np.uint8),
    )
    lead_positions = np.flatnonzero(texts.data >= 0xC0)
    widths = 2 + (padded[lead_positions] >= 0xE0) + (padded[lead_positions] >= 0xF0)
    for width in (2, 3, 4):
        starts = lead_positions[widths == width]
        code_points = (padded[starts] & 0x7F >> width).astype(np.int64)
        for offset in range(1, width):
            code_points = code_points << 6 | padded[starts + offset] & 0x3F
        byte_classes[starts + np.arange(width)[:, None]] = class_table.take(
            code_points, mode="clip"
        )
    return byte_classes[:-3]
