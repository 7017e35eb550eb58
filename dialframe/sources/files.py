"""Utilities for Hadoop-compatible file systems and the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

from dialframe.session import is_local


@dataclass(frozen=True)
class HadoopPath:
    """A file or directory accessed through the Hadoop FileSystem API, using the session's configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def modified_at(self) -> int:
        return self._fs.getFileStatus(self._path).getModificationTime()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def children(self, depth: int = 1) -> list[str]:
        """Return sorted relative paths exactly ``depth`` levels deep, skipping hidden paths as Spark does."""
        if not self.exists():
            return []
        entries = self._path
        for _ in range(depth):
            entries = getattr(
                self.spark._jvm, "org.apache.hadoop.fs.FileUtil"
            ).stat2Paths(self._fs.listStatus(entries))
        paths = (entry.toString().split("/")[-depth:] for entry in entries)
        return sorted(
            "/".join(parts)
            for parts in paths
            if not any(part.startswith((".", "_")) for part in parts)
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write bytes to a new file. An existing file is never overwritten."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def publish_as(self, target: HadoopPath) -> bool:
        """Publish this path with a single rename. Return False if ``target`` already exists or the rename fails."""
        return not target.exists() and self._fs.rename(self._path, target._path)


def resolve_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which also becomes the session's checkpoint folder.

    Only a local session may go without the setting: on a cluster, a temporary folder would be lost with its machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="dialframe-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def unique_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{resolve_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


class ScratchDirectory:
    """A uniquely named directory that is owned by this run and therefore safe for it to delete."""

    def __init__(self, parent: HadoopPath, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.location = parent / self.name

    def remove(self, partition: str = "") -> None:
        """Recursively delete the directory, or only the given partition within it."""
        target = self.location / partition
        target._fs.delete(target._path, True)
