"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def is_file(self, name: str) -> bool:
        return self._fs.isFile(self._at(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match ``pattern``."""
        depth = pattern.count("/") + 1
        paths = (
            status.getPath().toString()
            for status in self._fs.globStatus(self._at(pattern)) or ()
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Fails if it already exists."""
        staging_path = f"_drafts/{uuid4().hex}"
        stream = self._fs.create(self._at(staging_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(staging_path, name)

    def publish(self, source: str, name: str) -> None:
        """Rename the fully written file or folder ``source`` to ``name``. Fails if the target already exists."""
        target = self._at(name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._at(source), target):
            raise FileExistsError(f"{self.path}/{name} was written by another run")


class TemporaryFolder(Folder):
    """A folder created by this run and deleted by application exit. Runs delete no other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid4().hex}")
        self._fs.mkdirs(self._at(""))
        self._fs.deleteOnExit(self._at(""))

    def remove(self) -> None:
        self._fs.delete(self._at(""), True)
        self._fs.cancelDeleteOnExit(self._at(""))
