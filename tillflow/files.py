"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

FILE_COLUMNS = {
    "file_path": "string",
    "file_size": "bigint",
    "file_modification_time": "timestamp",
}


def list_files(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """List the files a scan of ``path`` would read, without opening them. Paths are URLs."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=recursive)
    return files.select(*(f"_metadata.{name}" for name in FILE_COLUMNS))


def readable_path(url: str) -> str:
    """Decode a file URL and escape its glob characters so Spark reads it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(url))


class Location:
    """A file or folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def children(self) -> list[str]:
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def matching(self, pattern: str) -> list[str]:
        """Return the paths under this folder that match a glob; empty if the folder is missing."""
        statuses = self._fs.globStatus(self._new_path(self._path, pattern))
        return [status.getPath().toString() for status in statuses or ()]

    def modified(self) -> int:
        """Return the modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._path).getModificationTime()

    def set_modified(self, epoch_millis: int) -> None:
        """Set the modification time. This is a no-op on object stores."""
        self._fs.setTimes(self._path, epoch_millis, -1)

    def read_text(self) -> str:
        """Return the contents of a small file, or an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create a folder that is deleted on application exit. It must not already exist."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def remove_temporary_folder(self) -> None:
        """Delete a folder created by :meth:`make_temporary_folder` now. Other paths raise."""
        if not self._fs.cancelDeleteOnExit(self._path):
            raise ValueError(
                f"{self._path.toString()} is not a temporary folder of this run"
            )
        self._fs.delete(self._path, True)

    def rename(self, target: "Location") -> None:
        if not self._fs.rename(self._path, target._path):
            raise OSError(
                f"cannot rename {self._path.toString()} to {target._path.toString()}"
            )
