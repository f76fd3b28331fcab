"""A Parquet result table with atomic, idempotent writes.

Spark's overwrite mode deletes before it writes, so an interrupted job leaves nothing to read.
Here every write goes to a new directory, and a small numbered JSON commit file, written last, lists the
directories that the write added and removed. Commit size does not grow with the table's history::

    <location>/data/<write>/[date=2025-03-17/]part-*.parquet
    <location>/commits/00000007.json

Concurrent writers are not supported. Superseded directories remain until the storage owner
deletes them; :meth:`Table.superseded` lists them. ``table.replace(table.read())`` compacts a table
that has had many appends.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from sensorlens.session import create_small_df
from sensorlens.sources.folders import Folder

# Selects partitions by their string value: either a collection of values or a predicate.
Partitions = Collection[str] | Callable[[str], bool]

# Idempotency key for a write: any string, or a streaming batch ID.
WriteId = str | int | None


@dataclass
class _Snapshot:
    """The table state after applying the first ``number`` commits."""

    number: int = 0
    names: set[str] = field(default_factory=set)
    last_batch: int = -1
    folders: set[str] = field(default_factory=set)
    schema: StructType | None = None
    properties: dict = field(default_factory=dict)

    def apply(self, commit: dict) -> None:
        self.number += 1
        if isinstance(write_id := commit["write_id"], int):
            self.last_batch = write_id
        elif write_id is not None:
            self.names.add(write_id)
        self.folders -= set(commit["removed"])
        self.folders |= set(commit["added"])
        self.schema = StructType.fromJson(commit["schema"])
        self.properties |= commit["properties"]


class Table:
    """A file-based table backed by a commit log.

    ``partition_by`` names a low-cardinality column with simple values, or a timestamp column to partition by date.
    ``sort_by`` sorts the rows within each file to enable data skipping.

    A write whose ``write_id`` has already been committed is a no-op.

    With ``tidy``, directories written by this instance are deleted one write after the write that
    superseded them. This suits tables that a stream overwrites in every micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
        tidy: bool = False,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self._partition_by = partition_by
        self._format = file_format
        self._tidy = tidy
        self._sort_by = sort_by
        self._own_writes: set[str] = set()
        self._commits = Folder(spark, f"{self.location}/commits")
        self._state = _Snapshot()

    @property
    def exists(self) -> bool:
        return self._latest().number > 0

    def has(self, write_id: WriteId) -> bool:
        snapshot = self._latest()
        return (
            write_id <= snapshot.last_batch
            if isinstance(write_id, int)
            else write_id in snapshot.names
        )

    def write_names(self) -> set[str]:
        return set(self._latest().names)

    def properties(self) -> dict:
        """Return the table properties set by writes, such as input processing progress."""
        return dict(self._latest().properties)

    def read(
        self, partitions: Partitions | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot. A table with no commits reads as empty, with the schema of ``like``."""
        if not self.exists and like is None:
            raise FileNotFoundError(f"no table has been written at {self.location}")
        folders = sorted(
            name
            for name in self._state.folders
            if partitions is None or _matches_partitions(name, partitions)
        )
        return self._load(folders, self._state.schema or like.schema)

    def append(
        self, rows: DataFrame, write_id: WriteId = None, properties: dict | None = None
    ) -> "Table":
        return self._write(rows, write_id, properties, replaces=lambda folder: False)

    def replace(
        self,
        rows: DataFrame,
        write_id: WriteId = None,
        partitions: Partitions | None = None,
        properties: dict | None = None,
    ) -> "Table":
        """Overwrite the whole table, or only the given partitions, with ``rows``."""
        return self._write(
            rows,
            write_id,
            properties,
            replaces=lambda folder: partitions is None
            or _matches_partitions(folder, partitions),
        )

    def superseded(self) -> list[str]:
        """List the unreferenced data directories left by overwritten or uncommitted writes."""
        active_folders = _get_write_folders(self._latest().folders)
        all_folders = Folder(self.spark, self._data_path("")).names()
        return [
            self._data_path(name) for name in all_folders if name not in active_folders
        ]

    def _write(
        self,
        rows: DataFrame,
        write_id: WriteId,
        properties: dict | None,
        replaces: Callable[[str], bool],
    ) -> "Table":
        if self.has(write_id):
            return self
        snapshot = self._state
        removed = sorted(filter(replaces, snapshot.folders))
        if len(removed) < len(snapshot.folders):
            self._check_columns(rows, snapshot.schema)
        commit = {
            "write_id": write_id,
            "added": self._write_files(rows),
            "removed": removed,
            "schema": rows.schema.jsonValue(),
            "properties": properties or {},
        }
        self._commits.create_text(
            _commit_filename(snapshot.number + 1), json.dumps(commit)
        )
        snapshot.apply(commit)
        if self._tidy:
            for name in (
                self._own_writes
                - _get_write_folders(snapshot.folders)
                - _get_write_folders(removed)
            ):
                Folder(self.spark, self._data_path(name)).remove()
                self._own_writes.remove(name)
        return self

    def _write_files(self, rows: DataFrame) -> list[str]:
        folder = uuid.uuid4().hex
        self._own_writes.add(folder)
        partition_columns = []
        if self._partition_by and isinstance(
            rows.schema[self._partition_by].dataType, TimestampNTZType
        ):
            # Rebalancing writes a small date partition as one file and splits a skewed one across tasks.
            rows = rows.withColumn("date", F.col(self._partition_by).cast("date")).hint(
                "rebalance", "date"
            )
            partition_columns = ["date"]
        elif self._partition_by:
            rows = rows.withColumn("part", F.col(self._partition_by))
            partition_columns = ["part"]
        if self._sort_by:
            rows = rows.sortWithinPartitions(*partition_columns, *self._sort_by)
        rows.write.save(
            self._data_path(folder), self._format, partitionBy=partition_columns or None
        )
        return (
            [
                f"{folder}/{partition}"
                for partition in Folder(self.spark, self._data_path(folder)).names()
            ]
            if partition_columns
            else [folder]
        )

    def _check_columns(self, rows: DataFrame, table_schema: StructType) -> None:
        expected = {field.name: field.dataType.simpleString() for field in table_schema}
        if dict(rows.dtypes) != expected:
            raise ValueError(
                f"{self.location} has the columns {expected}, not {dict(rows.dtypes)}"
            )

    def _load(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_small_df(self.spark, [], schema)
        reader = (
            self.spark.read.format(self._format)
            .schema(schema)
            .option("recursiveFileLookup", "true")
        )
        return reader.load([self._data_path(folder) for folder in folders])

    def _data_path(self, folder: str) -> str:
        return f"{self.location}/data/{folder}"

    def _latest(self) -> _Snapshot:
        while self._commits.has(filename := _commit_filename(self._state.number + 1)):
            self._state.apply(json.loads(self._commits.read_text(filename)))
        return self._state


def collect_date_partitions(rows: DataFrame, time_column: str) -> set[str]:
    """Collect the distinct date partitions of ``rows``. The result is small: at most one value per day."""
    return {
        row[0]
        for row in rows.select(F.col(time_column).cast("date").cast("string"))
        .distinct()
        .collect()
    }


def date_range_filter(start: date, end: date | None = None) -> Callable[[str], bool]:
    """Return a predicate matching date partitions from ``start`` (inclusive) to ``end`` (exclusive)."""
    return lambda day: start.isoformat() <= day and (
        end is None or day < end.isoformat()
    )


def _commit_filename(commit_number: int) -> str:
    return f"{commit_number:08d}.json"


def _get_write_folders(folders: Iterable[str]) -> set[str]:
    return {folder.partition("/")[0] for folder in folders}


def _matches_partitions(folder: str, partitions: Partitions) -> bool:
    value = folder.partition("=")[2]
    return partitions(value) if callable(partitions) else value in partitions
