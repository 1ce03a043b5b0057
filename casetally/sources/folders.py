"""Read and write small metadata files on any file system that Spark supports."""

import json
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_class(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def absolute(self) -> str:
        """The fully qualified path, needed because catalogs resolve relative paths differently."""
        return self._files.makeQualified(self._root).toString()

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._files.isDirectory(self._root)

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._files.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        matches = self._files.globStatus(self._child(pattern)) or []
        return sorted(entry.getPath().getName() for entry in matches)

    def read_json(self, name: str) -> dict:
        """Read and parse a file written by `write_json`."""
        stream = self._files.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: dict) -> None:
        """Create a JSON file atomically."""
        self.write_bytes(name, json.dumps(content).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another run")

    def _child(self, name: str):
        return self._path_class(self._root, name)


class StagingFolder(Folder):
    """A uniquely named folder. Only these are ever deleted, since the current run owns them."""

    def __init__(self, spark: SparkSession, parent: Folder, prefix: str = "staged"):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.path}/{self.name}")

    def discard(self) -> None:
        """Delete the folder and its contents."""
        self._files.delete(self._root, True)
