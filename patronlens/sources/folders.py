"""Folder operations for Hadoop-compatible file systems."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """Wrapper around a Hadoop path with the file system operations needed to publish a table."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._hadoop_path(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def children(self) -> list[str]:
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )

    def holds_no_data(self) -> bool:
        return all(name.startswith(("_", ".")) for name in self.children())

    def uri_path(self) -> str:
        """Return the absolute path without scheme or host, URI-encoded to match Spark's input file paths."""
        return (
            self._files.makeQualified(self._location).toUri().getRawPath().rstrip("/")
        )

    def read(self, name: str) -> str | None:
        """Read a small text file in the folder, or return None if it does not exist."""
        file_path = self._hadoop_path(self._location, name)
        if not self._files.exists(file_path):
            return None
        with closing(self._files.open(file_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_once(self, name: str, text: str) -> str:
        """Atomically write a small text file unless it already exists, and return the file's contents."""
        if (existing_text := self.read(name)) is not None:
            return existing_text
        temp_path = self._hadoop_path(self._location, f"_draft-{uuid4().hex}")
        with closing(self._files.create(temp_path)) as stream:
            stream.write(text.encode())
        if not self._files.rename(temp_path, self._hadoop_path(self._location, name)):
            raise OSError(f"could not write {name} in {self.path}")
        return text

    def rename_to(self, target: "Folder") -> None:
        # Hadoop moves a folder into an existing target rather than failing.
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")


class TemporaryFolder(Folder):
    """A new, randomly named folder under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/patronlens-{uuid4().hex}")
        if self.exists() or not self._files.mkdirs(self._location):
            raise OSError(f"could not create {self.path} as a new folder")
        self._files.deleteOnExit(self._location)

    def remove(self) -> None:
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)
