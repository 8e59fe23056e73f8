"""File utilities built on the Hadoop FileSystem API, so they work with any location Spark can write to."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, on HDFS or in an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(str(location))
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._fs.makeQualified(path)
        self.location: str = self._path.toString()

    def exists(self, name: str | None = None) -> bool:
        """Return whether the folder, or the named entry in it, exists."""
        return self._fs.exists(self._new_path(self._path, name) if name else self._path)

    def depth(self) -> int:
        """Return the number of components in the folder's path."""
        return self._path.depth()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._new_path(self._path, f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._new_path(self._path, name)
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.location}/{name}")


class UniqueFolder(Folder):
    """A folder with a unique random name. Only this type supports deletion, as it cannot contain pre-existing data."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)
