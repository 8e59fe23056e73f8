"""Batches of texts stored in a single byte buffer for vectorized processing within a task."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = b" \t\n\v\f\r"

# Intermediate arrays can be up to 50 times the size of the text, so tasks process about this many bytes at a time.
SLICE_BYTES = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class Texts:
    """A batch of texts, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds

    @classmethod
    def of(cls, strings: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from an Arrow string or binary array. Nulls become empty texts."""
        array = pc.fill_null(strings.cast(pa.large_binary()), b"")
        if len(array) == 0:
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(array) + 1, array.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def slices(self, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[slice, "Texts"]]:
        """Yield consecutive row ranges of about ``slice_bytes`` bytes, with their texts. A text is never split."""
        starts = np.unique(self.bounds[:-1] // slice_bytes, return_index=True)[1]
        for start, end in pairwise([*starts, len(self)]):
            bounds = self.bounds[start : end + 1]
            yield slice(start, end), Texts(
                self.data[bounds[0] : bounds[-1]], bounds - bounds[0]
            )

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds)

    def wrapped(self, prefix: bytes, suffix: bytes) -> "Texts":
        prefix, suffix, separator = (
            pa.scalar(part, pa.large_binary()) for part in (prefix, suffix, b"")
        )
        return Texts.of(
            pc.binary_join_element_wise(prefix, self.arrow(), suffix, separator)
        )

    def mapped(self, table: bytes) -> np.ndarray:
        """Translate each byte through a 256-entry lookup table."""
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def split(self, separators: bytes = WHITE_SPACE) -> tuple["Texts", np.ndarray]:
        """Split on the separator bytes, returning the non-empty parts and each text's bounds within them."""
        is_content = self.mapped(
            bytes(byte not in separators for byte in range(256))
        ).view(bool)
        continues_part = np.zeros(len(is_content) + 1, bool)
        continues_part[1:-1] = is_content[:-1] & is_content[1:]
        continues_part[self.bounds] = False
        starts = np.flatnonzero(is_content & ~continues_part[:-1])
        inclusive_ends = np.flatnonzero(is_content & ~continues_part[1:])
        return Texts(
            self.data[is_content], lengths_to_bounds(inclusive_ends - starts + 1)
        ), np.searchsorted(starts, self.bounds)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the values in each segment."""
    is_nonempty = np.diff(bounds) > 0
    totals = np.zeros(len(is_nonempty), dtype)
    totals[is_nonempty] = np.add.reduceat(values, bounds[:-1][is_nonempty], dtype=dtype)
    return totals


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    Spark's default suits short rows. With documents, each task would hold several copies of up to 64 MB.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def map_texts(
    text: Column | str,
    function: Callable[[Texts], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``function`` to slices of a text column in an Arrow UDF. It must return one value per text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in Texts.of(batch).slices(slice_bytes):
                yield function(texts)

    return F.arrow_udf(apply, result_type)(text)
