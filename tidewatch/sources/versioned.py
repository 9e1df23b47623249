"""A partitioned Parquet table with atomic multi-partition overwrites."""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewatch.sources.folders import MetadataLog, SharedPath

PARTITION_COL = "part"

_RETAINED_VERSIONS = 3


class VersionedTable:
    """A table for read-modify-write jobs.

    Plain Parquet cannot be overwritten while it is being read, and a failed job would leave a
    partial write. Each change is therefore written to a new folder and takes effect once a small
    commit file maps every partition to its folder. Each commit has an ID (a name or an increasing batch
    number) so a restarted job can detect changes it already committed. Only one job may write at a time.

    Rows are partitioned by the integer column ``part``. Reading an empty table requires a ``schema``.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._data = SharedPath(spark, path) / "data"
        self._commits = MetadataLog(SharedPath(spark, path) / "commits")
        self._written: set[str] = set()
        self._superseded: list[set[str]] = []

    def holds(self, commit_id: str | int) -> bool:
        """Return whether a change with this ID has been committed."""
        latest_commit = self._commits.latest()
        return (
            commit_id in latest_commit.get("names", [])
            if isinstance(commit_id, str)
            else commit_id <= latest_commit.get("batch", -1)
        )

    def read(self, parts: Collection[int] | None = None) -> DataFrame:
        """Read the committed rows, optionally limited to the partitions in ``parts``."""
        selected_folders = [
            folder
            for part, folder in self._folders().items()
            if parts is None or part in parts
        ]
        reader = (
            self._spark.read
            if self._schema is None
            else self._spark.read.schema(self._schema)
        )
        return reader.parquet(
            *(str(self._data / folder) for folder in selected_folders)
        )

    def commit(
        self, commit_id: str | int, df: DataFrame, parts: Collection[int] | None = None
    ) -> None:
        """Atomically overwrite the partitions in ``parts`` with ``df``, or the whole table if ``parts`` is None."""
        attempt_id = uuid.uuid4().hex
        df.write.partitionBy(PARTITION_COL).parquet(str(self._data / attempt_id))

        previous_folders = self._folders()
        retained_folders = {
            part: folder
            for part, folder in previous_folders.items()
            if parts is not None and part not in parts
        }
        added_folders = {
            int(name.removeprefix(f"{PARTITION_COL}=")): f"{attempt_id}/{name}"
            for name in (self._data / attempt_id).names()
        }
        current_folders = retained_folders | added_folders
        latest_commit = self._commits.latest()
        id_fields = (
            {"names": [*latest_commit.get("names", []), commit_id]}
            if isinstance(commit_id, str)
            else {"batch": commit_id}
        )
        self._commits.append(latest_commit | id_fields | {"folders": current_folders})

        self._written.update(added_folders.values())
        self._retire(set(previous_folders.values()) - set(current_folders.values()))

    def unused_folders(self) -> list[str]:
        """List data folders the latest commit does not reference. Earlier runs' folders are left for their owner to delete."""
        referenced_folders = {
            folder.partition("/")[0] for folder in self._folders().values()
        }
        return [
            str(self._data / name)
            for name in self._data.names()
            if name not in referenced_folders
        ]

    def _folders(self) -> dict[int, str]:
        return {
            int(part): folder
            for part, folder in self._commits.latest().get("folders", {}).items()
        }

    def _retire(self, folders: set[str]) -> None:
        """Delete superseded folders written by this instance, after a few more commits so readers can finish."""
        self._superseded.append(folders & self._written)
        self._written -= folders
        if len(self._superseded) >= _RETAINED_VERSIONS:
            for folder in self._superseded.pop(0):
                (self._data / folder).remove()


def collect_partition_ids(df: DataFrame) -> set[int]:
    """Collect the distinct partition IDs in ``df``; the result size is bounded by the table's partition count."""
    return {row[PARTITION_COL] for row in df.select(PARTITION_COL).distinct().collect()}
