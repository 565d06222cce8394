"""File operations missing from Spark's Python API, for any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def list_input_files(df: DataFrame) -> list[str]:
    """Return ``df.inputFiles()`` without a JVM call per file. URIs contain no newlines, so joining on them is safe."""
    joined = getattr(df.sparkSession._jvm, "org.apache.hadoop.util.StringUtils").join(
        "\n", df._jdf.inputFiles()
    )
    return joined.split("\n") if joined else []


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``path``. Supports listing and moving files, but not deleting them."""

    def __init__(self, spark: SparkSession, path: str):
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._as_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._as_path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path. A catalog would resolve a relative path against its warehouse directory."""
        return self._system.makeQualified(self._as_path(path)).toString()

    def glob(self, directory: str, pattern: str) -> list[str]:
        """Return the paths matching ``pattern``, relative to ``directory``."""
        matches = self._system.globStatus(self._as_path(f"{directory}/{pattern}")) or []
        return [
            "/".join(match.getPath().toString().split("/")[-1 - pattern.count("/") :])
            for match in matches
        ]

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files under ``directory``."""
        return self._system.getContentSummary(self._as_path(directory)).getLength()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._as_path(path))

    def move(self, path: str, target: str) -> None:
        self._system.mkdirs(self._as_path(target).getParent())
        if not self._system.rename(self._as_path(path), self._as_path(target)):
            raise OSError(f"Could not move {path} to {target}")

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._as_path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        with closing(self._system.create(self._as_path(path), False)) as stream:
            stream.write(text.encode())
