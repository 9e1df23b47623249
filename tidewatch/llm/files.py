"""Direct file I/O from Spark tasks on any shared filesystem that PyArrow supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from tidewatch.sources.folders import SharedPath


def create_output_folder(spark: SparkSession, folder: str) -> None:
    """Create an output folder. Raise ``FileExistsError`` if it is not empty, to avoid mixing old and new files."""
    path = SharedPath(spark, folder)
    if path.names():
        raise FileExistsError(f"{folder} is not empty")
    path.make_folder()


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically. A retried task overwrites the output of an earlier attempt."""
    fs, path = FileSystem.from_uri(folder)
    temp_path = f"{path}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    fs.move(temp_path, f"{path}/{name}")


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = FileSystem.from_uri(folder)
    return fs.open_input_file(f"{path}/{name}")
