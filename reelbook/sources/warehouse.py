"""Warehouse tables: movies, attributes and the auxiliary tables used by the jobs that populate them."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelbook.functions.sql import full_match
from reelbook.operators.staging import estimated_bytes
from reelbook.schemas import MOVIE_KEYVALUE, MOVIES, Schema, conform_to_schema, to_ddl
from reelbook.sources.dataset import table_path
from reelbook.sources.files import Folder
from reelbook.sources.scratch import allocate_scratch_folder
from reelbook.sources.table import Segment, Watermarks, Table

# Appends below this size are sorted but not partitioned, as partitioning by year would create many small files.
PARTITIONED_APPEND_BYTES = 1 << 30

# Audit column identifying the delivered row that a movie's values came from. Rewrites must preserve it.
DELIVERY_METADATA_SCHEMA = {
    "delivery": "struct<exported_at timestamp_ntz, arrival_no bigint>"
}

_LAST_ID_KEY = "last_id"


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning scheme that enables data skipping for filters on ``column``.

    Values matching the ``own_folder`` predicate each get a partition. The rest share one sorted partition, where
    skipping relies on Parquet statistics. Dirty values therefore create no extra partitions and need not be valid
    directory names.
    """

    column: str
    own_folder: str

    @property
    def folder_column(self) -> str:
        return f"{self.column}_folder"


YEAR_LAYOUT = PartitionLayout("release_year", "release_year BETWEEN 1850 AND 2150")
KEY_LAYOUT = PartitionLayout("key_name", full_match("key_name", "[a-z][a-z0-9_]{0,63}"))


@dataclass(frozen=True)
class StagedRows:
    """A written but uncommitted segment and the highest id assigned so far."""

    load: Segment
    last_id: int


class WarehouseTable:
    """A table with a declared schema, a partition layout and surrogate ids.

    Columns outside the schema, such as a row's arrival number, are stored as *audit columns* until the table is next
    rewritten. They are read only on request.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: Schema,
        layout: PartitionLayout,
    ):
        self.storage = Table(spark, location)
        self.schema = schema
        self._layout = layout

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.storage.exists:
            self.storage.commit([], to_ddl(self.schema))

    def create_as_copy(self, parquet_location: str) -> None:
        """Create the table as a shallow clone of Parquet files. Segments are immutable, so sharing files is safe."""
        if self.storage.exists:
            raise FileExistsError(self.storage.location)
        self.storage.commit(
            [Segment(Folder(self.storage.spark, parquet_location).location)],
            to_ddl(self.schema),
        )

    def read(self, **audit_columns: str) -> DataFrame:
        """Read committed rows. Request audit columns as ``name=type``; they are null in segments that lack them."""
        self.storage.require()
        return self._scan(self.storage.loads, audit_columns)

    def append(self, df: DataFrame, watermarks: Watermarks | None = None) -> DataFrame:
        """Append the rows in one commit and return them as stored, with their new ids."""
        staged = self.stage(df)
        self.commit(staged, watermarks)
        return self._scan([staged.load], self._audit_columns(df))

    def replace(self, df: DataFrame, *, rebalance: bool = True) -> DataFrame:
        """Overwrite the table in one commit and return it as stored. Only rows without an id are assigned one.

        Disable ``rebalance`` if the input partitions are already balanced and each covers few output partitions.
        """
        staged = self._write(df, partitioned=True, rebalance=rebalance)
        self.storage.commit(
            [staged.load], to_ddl(self.schema), {_LAST_ID_KEY: staged.last_id}
        )
        return self.read(**self._audit_columns(df))

    def stage(self, df: DataFrame) -> StagedRows:
        """Write the rows without committing them (the first phase of ``append``)."""
        return self._write(
            df, partitioned=estimated_bytes(df) >= PARTITIONED_APPEND_BYTES
        )

    def commit(self, staged: StagedRows, watermarks: Watermarks | None = None) -> None:
        """Commit staged rows to the table (the second phase of ``append``)."""
        segments = [*self.storage.loads, staged.load]
        self.storage.commit(
            segments,
            to_ddl(self.schema),
            {**(watermarks or {}), _LAST_ID_KEY: staged.last_id},
        )

    def fold(self) -> None:
        """Compact segments from frequent small appends, sorting by ``movie_id`` so lookups can skip most data."""
        self.storage.fold(lambda df: df.orderBy("movie_id", "id"))

    def _write(
        self, df: DataFrame, partitioned: bool, rebalance: bool = True
    ) -> StagedRows:
        column = self._layout.column
        partition_col = self._layout.folder_column
        output_df = conform_to_schema(df, self.schema)
        if rebalance:
            # Unlike repartitioning, rebalancing splits a skewed year or key across tasks and coalesces small ones.
            output_df = output_df.hint("rebalance", column)
        sort_cols = [column, "movie_id"]
        if partitioned:
            output_df = output_df.withColumn(
                partition_col, F.expr(f"IF({self._layout.own_folder}, {column}, NULL)")
            )
            sort_cols.insert(0, partition_col)
        # Each write task generates ids from its own range, so task retries cannot cause collisions.
        last_id = self._last_id()
        id_expr = F.expr(f"coalesce(id, {last_id} + 1 + monotonically_increasing_id())")
        observation = Observation()
        max_id = F.expr(f"greatest(max(id), {last_id}) AS {_LAST_ID_KEY}")
        sorted_df = (
            output_df.withColumn("id", id_expr)
            .observe(observation, max_id)
            .sortWithinPartitions(*sort_cols)
        )
        segment = self.storage.stage(
            sorted_df, partition_by=partition_col if partitioned else None
        )
        return StagedRows(segment, observation.get[_LAST_ID_KEY])

    def _last_id(self) -> int:
        self.storage.require()
        if _LAST_ID_KEY in self.storage.marks or not self.storage.loads:
            return self.storage.marks.get(_LAST_ID_KEY, 0)
        return self.read().agg(F.expr("greatest(max(id), 0)")).first()[0]

    def _audit_columns(self, df: DataFrame) -> Schema:
        return {name: dtype for name, dtype in df.dtypes if name not in self.schema}

    def _scan(self, segments: Sequence[Segment], audit_columns: Schema) -> DataFrame:
        spark = self.storage.spark
        schema = {**self.schema, **audit_columns}
        column = self._layout.column
        partition_col = self._layout.folder_column
        scans = []
        if unpartitioned := [
            segment for segment in segments if not segment.partitioned
        ]:
            scans.append(
                spark.read.schema(to_ddl(schema)).parquet(
                    *self.storage.folders(unpartitioned)
                )
            )
        if partitioned := [segment for segment in segments if segment.partitioned]:
            reader = spark.read.schema(
                to_ddl({**schema, partition_col: schema[column]})
            )
            df = reader.option("basePath", self.storage.location).parquet(
                *self.storage.folders(partitioned)
            )
            # Take the value from the partition column so that filters on it trigger partition pruning.
            prunable_df = df.filter(f"{partition_col} IS NOT NULL").withColumn(
                column, F.col(partition_col)
            )
            scans += [
                scan.drop(partition_col, "load")
                for scan in (prunable_df, df.filter(f"{partition_col} IS NULL"))
            ]
        return (
            reduce(DataFrame.unionByName, scans)
            if scans
            else conform_to_schema(spark.range(0), schema)
        )


class Warehouse:
    """All tables under one location. Create a new instance per job to see commits from other jobs."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location)

    @classmethod
    def sandbox(cls, spark: SparkSession, data_dir: str) -> "Warehouse":
        """Clone a dataset's movie and attribute tables into scratch space so jobs can run without modifying it."""
        warehouse = cls(spark, allocate_scratch_folder(spark, "warehouse"))
        for name, table in warehouse.tables.items():
            table.create_as_copy(table_path(data_dir, name))
        return warehouse

    @cached_property
    def movies(self) -> WarehouseTable:
        return WarehouseTable(
            self.spark, f"{self.location}/movies", MOVIES, YEAR_LAYOUT
        )

    @cached_property
    def attributes(self) -> WarehouseTable:
        return WarehouseTable(
            self.spark, f"{self.location}/movie_keyvalue", MOVIE_KEYVALUE, KEY_LAYOUT
        )

    @property
    def tables(self) -> dict[str, WarehouseTable]:
        return {"movies": self.movies, "movie_keyvalue": self.attributes}

    def create(self) -> "Warehouse":
        """Create the movie and attribute tables if they do not exist."""
        for table in self.tables.values():
            table.create()
        return self

    def read(self) -> tuple[DataFrame, DataFrame]:
        """Read the movie and attribute tables."""
        return self.movies.read(), self.attributes.read()

    def expose(self) -> None:
        """Register the current snapshots of both tables as temporary views."""
        for name, table in self.tables.items():
            table.read().createOrReplaceTempView(name)

    def side_table(self, name: str) -> Table:
        """Return an auxiliary table for a job's log or rejected rows."""
        return Table(self.spark, f"{self.location}/{name}")
