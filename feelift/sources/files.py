"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self.root = self._hadoop.makeQualified(self._path(root)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List a directory's entries in sorted order, skipping hidden and marker files. Empty if it does not exist."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, directory: str, name: str, text: str) -> None:
        self.publish(directory, name, text.encode())

    def publish(self, directory: str, name: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = f"{directory}/_draft-{uuid.uuid4().hex}"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, f"{directory}/{name}")

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Raises ``FileExistsError`` if the target already exists."""
        destination = self._path(target)
        if self._hadoop.exists(destination):
            raise FileExistsError(target)
        self._hadoop.mkdirs(destination.getParent())
        if not self._hadoop.rename(self._path(source), destination):
            raise OSError(f"could not rename {source} to {target}")

    def remove(self, directory: str) -> None:
        self._hadoop.delete(self._path(directory), True)

    def remove_at_exit(self, directory: str) -> None:
        """Delete an existing directory on application exit. Cleanup is skipped if the application is killed."""
        self._hadoop.deleteOnExit(self._path(directory))


def fingerprint_files(*dfs: DataFrame) -> str:
    """Return a hash of the path, size and modification time of every input file of the DataFrames.

    Changes cannot be detected for a DataFrame with no input files, so a unique value is returned in that case.
    """
    files_per_df = [df.inputFiles() for df in dfs]
    if not all(files_per_df):
        return uuid.uuid4().hex
    paths = [unquote(path) for input_files in files_per_df for path in input_files]
    files_df = dfs[0].sparkSession.read.format("binaryFile").load(paths)
    return str(
        files_df.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )
