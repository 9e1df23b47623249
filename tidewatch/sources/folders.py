"""Shared file system utilities and job workspaces."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

_HADOOP_PATH = "org.apache.hadoop.fs.Path"

_TEMP_FOLDERS: ContextVar[list[SharedPath] | None] = ContextVar(
    "brief_folders", default=None
)


@dataclass(frozen=True)
class SharedPath:
    """A file or folder on any Hadoop-compatible file system. Intended for metadata only."""

    spark: SparkSession
    location: str

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.location.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_mounted(self) -> bool:
        """Return whether the path uses the ``file`` scheme, as local disks and network mounts do."""
        return self._file_system.getUri().getScheme() == "file"

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder is missing."""
        entries = self._file_system.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._file_system.getFileStatus(self._path).getLen()

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def move_to(self, target: SharedPath) -> None:
        """Rename to a path that does not exist yet."""
        self._file_system.mkdirs(target._path.getParent())
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def set_modified(self, epoch_millis: int) -> None:
        self._file_system.setTimes(self._path, epoch_millis, -1)

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = (
            SharedPath(self.spark, self._path.getParent().toString())
            / f".{uuid.uuid4().hex}"
        )
        stream = self._file_system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def remove(self) -> None:
        """Recursively delete a folder that the caller created earlier in this run."""
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Like :meth:`remove`, but deferred until the application exits."""
        self._file_system.deleteOnExit(self._path)

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, _HADOOP_PATH)(self.location)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class MetadataLog:
    """An append-only, single-writer log that stores each version of a small JSON object as a numbered file."""

    def __init__(self, folder: SharedPath) -> None:
        self._folder = folder
        self._known = 0

    def latest(self) -> dict:
        """Return the latest entry, or an empty dict if the log is empty."""
        count = self._count()
        return json.loads(self._entry(count).read_text()) if count else {}

    def append(self, metadata: dict) -> None:
        self._entry(self._count() + 1).create_text(json.dumps(metadata))

    def _count(self) -> int:
        # Exponential search stays fast after a job has run for months; listing the folder would not.
        step = 1
        while step:
            if self._entry(self._known + step).exists():
                self._known += step
                step *= 2
            else:
                step //= 2
        return self._known

    def _entry(self, version: int) -> SharedPath:
        return self._folder / f"{version:010d}.json"


def new_workspace(spark: SparkSession, prefix: str) -> str:
    """Name a fresh folder under ``spark.checkpoint.dir``, which outlives any executor."""
    return f"{_get_checkpoint_root(spark).rstrip('/')}/tidewatch/{prefix}-{uuid.uuid4().hex[:12]}"


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a workspace for intermediate data, deleted by default when the application exits."""
    folder = SharedPath(spark, new_workspace(spark, prefix))
    folder.make_folder()
    if (scoped_folders := _TEMP_FOLDERS.get()) is None:
        folder.remove_at_exit()
    else:
        scoped_folders.append(folder)
    return str(folder)


@contextmanager
def brief_scratch() -> Iterator[None]:
    """Delete scratch folders created in this context as soon as it exits, for long-running applications."""
    token = _TEMP_FOLDERS.set(scoped_folders := [])
    try:
        yield
    finally:
        _TEMP_FOLDERS.reset(token)
        for folder in scoped_folders:
            folder.remove()


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidewatch-"))
    return sc.getCheckpointDir()
