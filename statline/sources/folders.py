"""Helpers for Hadoop-compatible file systems and the cluster's shared working folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that outlives any executor: the one named in `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="statline-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/statline/{prefix}-{uuid.uuid4().hex}"


class Folder:
    """Hadoop FileSystem wrapper for listing a folder and reading and writing small files in it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._root = self._hadoop.Path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def location(self) -> str:
        """Return the folder's absolute path if it is local, otherwise its fully qualified URI."""
        return self._files.makeQualified(self._root).toString().removeprefix("file:")

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )

    def state(self, name: str) -> tuple[int, int, int]:
        """Return an entry's file count, size in bytes and modification time."""
        summary = self._files.getContentSummary(self._path(name))
        modified_at = self._files.getFileStatus(self._path(name)).getModificationTime()
        return summary.getFileCount(), summary.getLength(), modified_at

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Encode `text` as UTF-8 and write it with `publish`."""
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Write a new file atomically. An existing file is never overwritten."""
        temp_name = f"draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._path(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, raising `FileExistsError` if the target exists or the rename fails."""
        target = self._path(new_name)
        if self._files.exists(target) or not self._files.rename(
            self._path(name), target
        ):
            raise FileExistsError(f"{target.toString()} was written by another run")

    def _path(self, name: str):
        return self._hadoop.Path(self._root, name)
