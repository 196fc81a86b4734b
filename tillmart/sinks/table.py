"""Versioned Parquet tables with atomic commits.

Spark's ``append`` and ``overwrite`` modes expose partial writes to readers, and leave them behind when a
job fails. Here each change is written to a new directory under ``_data/``. A small numbered manifest under
``_commits/`` then lists the table's data directories and completed loads, so rows and their load metadata
are committed together. Committed files are never rewritten or deleted.

Parquet readers skip names that start with an underscore, so reading the table's root directory directly fails
instead of mixing stale rows with current ones.
"""

from __future__ import annotations

import copy
import json
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    monotonically_increasing_id,
    shiftright,
    when,
)
from pyspark.sql.types import StructType

from tillmart.errors import ConcurrentWriteError, SchemaError
from tillmart.files import Location, OwnedFolder
from tillmart.operators.columns import create_empty_df
from tillmart.operators.ranking import top_k_per_group
from tillmart.scratch import scratch_path
from tillmart.session import JOIN_DEFAULTS, temporary_defaults

Target = str | os.PathLike

# Data directories use Hive-style partition names, so Spark exposes each row's write ID as a column.
_WRITE_ID_COLUMN = "written_in"


@dataclass
class Commit:
    """The manifest for one table version."""

    version: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    identity: str | None = None
    keys: list[str] = field(default_factory=list)
    highest_identity: int = 0
    folders: list[str] = field(default_factory=list)
    loads: list[str] = field(default_factory=list)
    marks: dict = field(default_factory=dict)

    def folders_of(self, partitions: Iterable[int]) -> list[str]:
        partition_names = {
            f"{self.partition_by}={partition}" for partition in partitions
        }
        return [
            folder
            for folder in self.folders
            if folder.partition("/")[2] in partition_names
        ]


class Table:
    """A snapshot of a table as of when it was opened, plus any changes committed through this instance.

    The keyword arguments apply only to a new table; an existing table keeps its definition.
    Without ``schema``, the first write defines it. ``partition_by`` names a non-null integer column.
    ``identity`` names a column whose missing values are generated, each greater than all previously
    written values. A table with ``keys`` is deduplicated on read, keeping the latest row for each key.

    Each write method forwards its ``commit_metadata`` arguments to ``change``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: Target,
        *,
        schema: StructType | None = None,
        partition_by: str | None = None,
        identity: str | None = None,
        keys: Iterable[str] = (),
    ) -> None:
        self.spark = spark
        self._data = Location(spark, f"{os.fspath(path)}/_data")
        self._commits = Location(spark, f"{os.fspath(path)}/_commits")
        commit_files = [
            name for name in self._commits.names() if name.endswith(".json")
        ]
        if commit_files:
            self._commit = Commit(
                **json.loads((self._commits / commit_files[-1]).read_text())
            )
        else:
            self._commit = Commit(
                0,
                schema.jsonValue() if schema else None,
                partition_by,
                identity,
                list(keys),
            )

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._commit.version

    @property
    def loads(self) -> frozenset[str]:
        """The names of the completed loads."""
        return frozenset(self._commit.loads)

    @property
    def marks(self) -> Mapping:
        """Small metadata values that writers commit with the data, such as high watermarks."""
        return dict(self._commit.marks)

    @property
    def partitions(self) -> set[int]:
        """The values of the non-empty partitions."""
        return {
            int(folder.rpartition("=")[2])
            for folder in self._commit.folders
            if "/" in folder
        }

    def folders(self) -> list[str]:
        """Return the current Parquet directories for external readers. Compact a keyed table first."""
        return [f"{self._data.uri}/{folder}" for folder in self._commit.folders]

    def unused_folders(self) -> list[str]:
        """Return directories of replaced, failed and in-progress writes, for a retention job to delete once old."""
        referenced = set(self._commit.folders)
        existing = (
            folder
            for name in self._data.names()
            for folder in _list_write_dirs(self._data / name, self._commit)
        )
        return [
            f"{self._data.uri}/{folder}"
            for folder in existing
            if folder not in referenced
        ]

    def read(self) -> DataFrame:
        if self._commit.schema is None:
            raise FileNotFoundError(
                f"Nothing has been published in {self._commits.uri}"
            )
        return _read_data_dirs(self._data, self._commit, self._commit.folders)

    def read_partitions(self, partitions: Iterable[int]) -> DataFrame:
        return _read_data_dirs(
            self._data, self._commit, self._commit.folders_of(partitions)
        )

    def append(self, rows: DataFrame, **commit_metadata) -> None:
        with self.change(**commit_metadata) as pending:
            pending.add(rows)

    def upsert(self, rows: DataFrame, most_layers: int = 32, **commit_metadata) -> None:
        """Upsert ``rows``, one per key, into a keyed table. Compact once it has ``most_layers`` data directories."""
        self.append(rows, **commit_metadata)
        if len(self._commit.folders) >= most_layers:
            self.compact()

    def replace(self, rows: DataFrame, **commit_metadata) -> None:
        with self.change(**commit_metadata) as pending:
            pending.retire_all()
            pending.add(rows)

    def replace_partitions(
        self, partitions: Iterable[int], rows: DataFrame, **commit_metadata
    ) -> None:
        """Remove the existing rows in ``partitions`` and add ``rows`` in a single commit."""
        with self.change(**commit_metadata) as pending:
            pending.retire(partitions)
            pending.add(rows)

    def compact(self) -> None:
        """Rewrite the table to compact the small files left by repeated appends."""
        partition_columns = (
            [self._commit.partition_by] if self._commit.partition_by else []
        )
        self.replace(self.read().hint("rebalance", *partition_columns))

    @contextmanager
    def change(
        self, loads: Iterable[str] = (), marks: Mapping | None = None
    ) -> Iterator[PendingCommit]:
        """Atomically commit the block's changes as one version, together with ``loads`` and ``marks``."""
        pending = PendingCommit(self._data, self._commit)
        try:
            yield pending
        except BaseException:
            pending.discard()
            raise
        commit = pending.commit
        commit.loads += loads
        commit.marks |= marks or {}
        if not (self._commits / f"{commit.version:010d}.json").create(
            json.dumps(asdict(commit)).encode()
        ):
            raise ConcurrentWriteError(
                f"Another writer published version {commit.version} in {self._commits.uri}"
            )
        self._commit = commit


class PendingCommit:
    """Staged changes for the next table version, invisible to readers until committed."""

    def __init__(self, data_dir: Location, base_commit: Commit) -> None:
        self.commit = copy.deepcopy(base_commit)
        self.commit.version += 1
        self._data = data_dir
        self._base = base_commit
        self._written: list[OwnedFolder] = []

    def add(self, rows: DataFrame) -> None:
        """Write rows, matching columns by name."""
        commit, observation = self.commit, Observation()
        rows = self._fitting(self._identified(rows) if commit.identity else rows)
        if commit.identity:
            rows = rows.observe(observation, F.max(commit.identity).alias("identity"))

        write_dir = OwnedFolder(self._data, f"{_WRITE_ID_COLUMN}={commit.version:010d}")
        self._written.append(write_dir)
        with temporary_defaults(rows.sparkSession, JOIN_DEFAULTS):
            rows.write.parquet(
                write_dir.uri, mode="append", partitionBy=commit.partition_by
            )

        commit.folders += _list_write_dirs(write_dir, commit)
        if commit.identity:
            commit.highest_identity = max(
                commit.highest_identity, observation.get["identity"] or 0
            )

    def added(self) -> DataFrame:
        """Read back the rows staged in this commit, including generated identity values."""
        return _read_data_dirs(
            self._data,
            self.commit,
            sorted(set(self.commit.folders) - set(self._base.folders)),
        )

    def retire(self, partitions: Iterable[int]) -> None:
        """Logically delete the base version's rows in ``partitions``."""
        self._take_out(set(self._base.folders_of(partitions)))

    def retire_all(self) -> None:
        self._take_out(set(self._base.folders))

    def discard(self) -> None:
        for write_dir in self._written:
            write_dir.remove()

    def _take_out(self, folders: set[str]) -> None:
        self.commit.folders = [
            folder for folder in self.commit.folders if folder not in folders
        ]

    def _identified(self, rows: DataFrame) -> DataFrame:
        """Generate missing identity values. They have gaps, but need neither a sort nor a counting pass.

        Szudzik's pairing function combines each row's partition ID and offset into one number. A write therefore
        consumes about max(partition count, rows in the largest partition) squared values, so a stream's many small
        appends don't overflow a bigint.
        """
        name = self.commit.identity
        monotonic_id = col("_number")
        partition_id = shiftright(monotonic_id, 33)
        offset = monotonic_id % 2**33
        paired = when(
            offset >= partition_id, offset * offset + offset + partition_id
        ).otherwise(partition_id * partition_id + offset)
        new_id = paired + (self.commit.highest_identity + 1)
        numbered = rows.withColumn("_number", monotonically_increasing_id())
        return numbered.withColumn(
            name, coalesce(name, new_id) if name in rows.columns else new_id
        ).drop("_number")

    def _fitting(self, rows: DataFrame) -> DataFrame:
        if self.commit.schema is None:
            self.commit.schema = rows.schema.jsonValue()
        schema = StructType.fromJson(self.commit.schema)
        expected, actual = (
            {column.simpleString() for column in struct_type}
            for struct_type in (schema, rows.schema)
        )
        if expected != actual:
            raise SchemaError(
                f"The rows don't match the table at {self._data.uri}: "
                f"missing {sorted(expected - actual)}, unexpected {sorted(actual - expected)}"
            )
        return rows.selectExpr(*(f"`{name}`" for name in schema.names))


def publish(rows: DataFrame, target: Target | None, label: str) -> DataFrame:
    """Overwrite the table at ``target`` (a scratch table by default) with ``rows`` and read it back."""
    table = Table(rows.sparkSession, target or scratch_path(rows.sparkSession, label))
    table.replace(rows)
    return table.read()


def _list_write_dirs(write_dir: Location, commit: Commit) -> list[str]:
    """List a write's partition directories, or its own directory if unpartitioned, relative to ``_data/``."""
    if commit.partition_by:
        return [
            f"{write_dir.name}/{name}"
            for name in write_dir.names()
            if name.startswith(f"{commit.partition_by}=")
        ]
    return [write_dir.name]


def _read_data_dirs(
    data_dir: Location, commit: Commit, folders: list[str]
) -> DataFrame:
    schema = StructType.fromJson(commit.schema)
    if not folders:
        return create_empty_df(data_dir.spark, schema)
    reader = data_dir.spark.read.schema(schema).option("basePath", data_dir.uri)
    df = reader.parquet(*(f"{data_dir.uri}/{folder}" for folder in folders))
    if commit.keys and len(folders) > 1:
        df = top_k_per_group(
            df, commit.keys, [desc(_WRITE_ID_COLUMN)], 1, name="_recency"
        )
    return df.selectExpr(*(f"`{name}`" for name in schema.names))
