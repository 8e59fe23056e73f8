"""A merge-on-read table for frequent small upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelbook.operators.dedup import last_per_key
from reelbook.sources.table import Watermarks, Table


class UpsertTable:
    """A table holding the latest row per key, as ranked by the ``order`` columns.

    Upserts append only the incoming rows, and reads deduplicate by key. Compaction merges accumulated segments and
    drops superseded rows. All segments are sorted by key, so selective lookups skip most of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        order: Sequence[str],
    ):
        self.storage = Table(spark, location)
        self._keys = keys
        self._order = order

    def read(self) -> DataFrame:
        return self._winners(self.storage.read())

    def upsert(self, df: DataFrame, watermarks: Watermarks | None = None) -> None:
        """Upsert the rows into the table. This operation is idempotent."""
        self.storage.append(df.sortWithinPartitions(*self._keys), watermarks)
        self.storage.fold(lambda versions: self._winners(versions).orderBy(*self._keys))

    def _winners(self, versions: DataFrame) -> DataFrame:
        return last_per_key(versions, self._keys, self._order).select(*versions.columns)
