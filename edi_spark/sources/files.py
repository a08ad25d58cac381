"""Small files and folders of the cluster's file system, through Hadoop's API."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class Files:
    """Access to every file system that the session can read, by path."""

    spark: SparkSession

    def _at(self, path: str) -> tuple:
        """A path and its file system, as Java objects."""
        at = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return at, at.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        at, fs = self._at(path)
        return bool(fs.exists(at))

    def names(self, folder: str) -> list[str]:
        """Names in a folder, none if it does not exist."""
        at, fs = self._at(folder)
        return [s.getPath().getName() for s in fs.listStatus(at)] if fs.exists(at) else []

    def write_new(self, path: str, text: str) -> None:
        """Create a file; fails when it exists."""
        at, fs = self._at(path)
        out = fs.create(at, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        at, fs = self._at(path)
        stream = fs.open(at)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def remove(self, path: str) -> None:
        """Remove a file or folder. Callers name only what they made themselves in this run."""
        at, fs = self._at(path)
        fs.delete(at, True)
