"""Byte-level BPE encoding and decoding as column functions. The vocabulary ships with tasks; no shuffle is needed."""

import base64
import json
from collections.abc import Iterator, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelbook.llm.merges import MergeTable
from reelbook.llm.pieces import character_classes, split_pieces
from reelbook.llm.texts import Texts, map_texts

# Encoding batch size. Merges run once per distinct piece in each batch.
ENCODING_BYTES = 4 << 20


class Vocabulary:
    """BPE tokens and merge rules. Special token strings in the input are encoded as ordinary text."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merged_ids: dict[tuple[int, int], int],
        whole_pieces: bool,
    ):
        """With ``whole_pieces``, a piece in the vocabulary is encoded as one token even if no merges produce it."""
        id_to_token = {token_id: token for token, token_id in ids.items()}
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        self._merges = MergeTable(
            [ids[bytes([byte])] for byte in range(256)], merged_ids
        )
        self._classes = character_classes()
        self._alone = pa.array(
            ([token_id] for token_id in range(len(self.tokens))),
            pa.large_list(pa.int32()),
        )
        self._whole_pieces = whole_pieces

    @classmethod
    def from_ranks(cls, path: str) -> "Vocabulary":
        """Load a ``.tiktoken`` file. Two tokens can merge if their concatenation is also a token."""
        entries = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        ids = {base64.b64decode(token): int(rank) for token, rank in entries}
        pairs = ((token[:i], token[i:]) for token in ids for i in range(1, len(token)))
        return cls(
            ids,
            {(ids[a], ids[b]): ids[a + b] for a, b in pairs if a in ids and b in ids},
            whole_pieces=True,
        )

    @classmethod
    def from_json(cls, path: str) -> "Vocabulary":
        """Read a plain byte-level BPE in the format of the ``tokenizers`` library. Only the listed pairs merge."""
        tokenizer = json.loads(Path(path).read_bytes())
        model = tokenizer["model"]
        pre_tokenizer = tokenizer["pre_tokenizer"] or {}
        expected_config = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        if (
            model["type"] != "BPE"
            or tokenizer["normalizer"]
            or not expected_config.items() <= pre_tokenizer.items()
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE")
        vocabulary = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merged_ids = {
            (vocabulary[a], vocabulary[b]): vocabulary[a + b] for a, b in pairs
        }
        if list(merged_ids.values()) != sorted(set(merged_ids.values())):
            raise ValueError(f"the ids in {path} do not follow the order of its merges")
        # The format maps non-printable Latin-1 bytes to code points starting at U+0100.
        byte_decoder = dict(enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD], 0x100))
        ids = {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in vocabulary.items()
        }
        return cls(ids, merged_ids, whole_pieces=model.get("ignore_merges", False))

    def encode(self, texts: Texts) -> pa.ListArray:
        pieces, offsets = split_pieces(texts, self._classes)
        distinct = pieces.arrow().dictionary_encode()
        ids = self._merges.apply(Texts.of(distinct.dictionary))
        if self._whole_pieces:
            ids = pc.coalesce(
                self._alone.take(pc.index_in(distinct.dictionary, self.tokens)), ids
            )
        ids = ids.take(distinct.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(offsets).cast(pa.int32()), ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        token_bytes = self.tokens.take(ids.flatten())
        if token_bytes.null_count:
            raise IndexError("an id is not in the vocabulary")
        parts = Texts.of(token_bytes)
        offsets = ids.offsets.to_numpy()
        return (
            Texts(parts.data, parts.bounds[offsets - offsets[0]])
            .arrow()
            .cast(pa.binary())
        )


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as token ids. Null or empty text produces an empty array."""
    return map_texts(text, vocabulary.encode, "array<int>", ENCODING_BYTES)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes, which may end mid-character. Null decodes to empty; unknown ids raise an error."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(vocabulary.decode, batches)

    return F.arrow_udf(decode_batches, "binary")(ids)


def encode_and_decode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a struct of token ``ids`` and their ``decoded`` bytes, for checking the round trip in a single pass."""

    def round_trip(texts: Texts) -> pa.Array:
        ids = vocabulary.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.decode(ids)], ["ids", "decoded"]
        )

    return map_texts(text, round_trip, "ids array<int>, decoded binary", ENCODING_BYTES)
