"""Atomic table writes on plain files.

Spark's ``append`` can leave partial output and its ``overwrite`` deletes before it writes. Each write therefore goes
to its own folder, a *segment* (or *load*), and becomes visible only once a small commit file references it::

    <table>/load-<random>/part-*.parquet
    <table>/_commits/0000000007.json

Data is never deleted: superseded segments are omitted from later commits, so active readers are unaffected. Reading the
table root directly does not recurse into segments, so it cannot mix versions. External readers should use the paths
from ``Table.folders()``.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from reelbook.sources.files import Folder

Watermarks = Mapping[str, int]

_ISO_MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": "false", "timestampNTZFormat": _ISO_MICROSECONDS},
}

# Number of segments that triggers compaction.
LOADS_PER_FOLD = 8


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has committed to the table since it was opened."""


@dataclass(frozen=True)
class Segment:
    """The files from one write. ``folder`` is relative to the table, or a full path for external (borrowed) files."""

    folder: str
    partitioned: bool = False

    @property
    def borrowed(self) -> bool:
        return "/" in self.folder


class Table:
    """A snapshot of a table at the time it was opened, plus any commits made through this instance.

    ``marks`` are watermarks committed atomically with the data, such as the last batch a job has loaded.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._commits = Folder(spark, f"{location}/_commits")
        self.location = self._commits.location.removesuffix("/_commits")
        self.version = _find_latest_version(self._commits)
        self._state = (
            self._state_at(self.version) if self.version else {"loads": [], "marks": {}}
        )

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def loads(self) -> list[Segment]:
        return _parse_segments(self._state)

    @property
    def marks(self) -> Watermarks:
        return self._state["marks"]

    def has_reached(self, watermarks: Watermarks) -> bool:
        """Return whether the committed watermarks have reached all the given values."""
        return all(
            name in self.marks and self.marks[name] >= value
            for name, value in watermarks.items()
        )

    def folders(self, loads: Sequence[Segment] | None = None) -> list[str]:
        """Return the paths of the given segments, defaulting to those in the current snapshot."""
        segments = self.loads if loads is None else loads
        return [
            segment.folder if segment.borrowed else f"{self.location}/{segment.folder}"
            for segment in segments
        ]

    def superseded_folders(self) -> list[str]:
        """Return the paths of table-owned segments superseded by later commits, for cleanup by a retention policy."""
        states = map(self._state_at, range(1, self.version))
        past_segments = {
            segment for state in states for segment in _parse_segments(state)
        }
        return sorted(
            self.folders(
                [
                    segment
                    for segment in past_segments - set(self.loads)
                    if not segment.borrowed
                ]
            )
        )

    def require(self) -> None:
        if not self.exists:
            raise FileNotFoundError(f"no table at {self.location}")

    def read(self, loads: Sequence[Segment] | None = None) -> DataFrame:
        """Read the current snapshot, or only the given segments, using the committed schema and file format."""
        self.require()
        file_format = self._state["format"]
        reader = self.spark.read.schema(self._state["schema"]).options(
            **FORMAT_OPTIONS[file_format]
        )
        return reader.format(file_format).load(
            self.folders(loads), recursiveFileLookup=True
        )

    def absent(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose keys are not yet in the table. Keys must not be null."""
        return (
            df.join(self.read().select(*keys).distinct(), list(keys), "left_anti")
            if self.exists
            else df
        )

    def append_absent(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append and return only the rows with new keys, making the write idempotent."""
        return self.append(self.absent(df, keys).select(*df.columns))

    def append(
        self,
        df: DataFrame,
        watermarks: Watermarks | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Append the rows, creating the table if needed, and return them as stored."""
        segment = self.stage(df, file_format)
        self.commit([*self.loads, segment], df.schema.toDDL(), watermarks, file_format)
        return self.read([segment])

    def replace(
        self,
        df: DataFrame,
        watermarks: Watermarks | None = None,
        file_format: str = "parquet",
    ) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self.commit(
            [self.stage(df, file_format)], df.schema.toDDL(), watermarks, file_format
        )

    def fold(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Compact accumulated Parquet segments. ``transform`` may sort or aggregate rows but must not change types.

        A single job rewrites all table-owned, unpartitioned segments. Calling this after every append keeps their
        count below ``LOADS_PER_FOLD``.
        """
        candidates = [
            segment
            for segment in self.loads
            if not (segment.partitioned or segment.borrowed)
        ]
        if len(candidates) >= LOADS_PER_FOLD:
            compacted = self.stage(
                transform(
                    self.spark.read.parquet(*self.folders(candidates), mergeSchema=True)
                )
            )
            self.commit(
                [
                    *(segment for segment in self.loads if segment not in candidates),
                    compacted,
                ],
                self._state["schema"],
            )

    def stage(
        self,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: str | None = None,
        **options: str,
    ) -> Segment:
        """Write a segment that is not visible to readers until it is committed."""
        # Spark can read partitioned segments together only if their folder names also use the key=value format.
        prefix = "load=" if partition_by else "load-"
        segment = Segment(
            f"{prefix}{self.version + 1}_{uuid.uuid4().hex}",
            partitioned=partition_by is not None,
        )
        writer = df.write.format(file_format).options(
            **FORMAT_OPTIONS.get(file_format, {}), **options
        )
        writer.save(f"{self.location}/{segment.folder}", partitionBy=partition_by)
        return segment

    def commit(
        self,
        loads: Sequence[Segment],
        schema: str,
        watermarks: Watermarks | None = None,
        file_format: str = "parquet",
    ) -> None:
        """Atomically set the table's segments to ``loads`` and update its watermarks."""
        state = {
            "schema": schema,
            "format": file_format,
            "loads": [asdict(segment) for segment in loads],
            "marks": {**self.marks, **(watermarks or {})},
        }
        try:
            self._commits.create_text(
                _format_commit_filename(self.version + 1), json.dumps(state, indent=2)
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.location} has changed; run the job again"
            ) from exc
        self.version += 1
        self._state = state

    def _state_at(self, version: int) -> dict:
        return json.loads(self._commits.read_text(_format_commit_filename(version)))


def _parse_segments(state: dict) -> list[Segment]:
    """Parse the segments in a commit, ignoring extra fields found in older commits."""
    return [Segment(entry["folder"], entry["partitioned"]) for entry in state["loads"]]


def _find_latest_version(commits_folder: Folder) -> int:
    """Find the latest version by binary search. Versions are contiguous, so no directory listing is needed."""

    def is_missing(version: int) -> bool:
        return not commits_folder.exists(_format_commit_filename(version))

    upper_bound = next(filter(is_missing, (1 << power for power in count())))
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )


def _format_commit_filename(version: int) -> str:
    return f"{version:010d}.json"


def publish(df: DataFrame, location: str, file_format: str = "parquet") -> Table:
    """Atomically overwrite the table at ``location``. The previous version stays current if the write fails."""
    table = Table(df.sparkSession, location)
    table.replace(df, file_format=file_format)
    return table
