"""Output tables on plain Parquet with atomic commits, so jobs can be stopped and retried at any point.

Every write goes to a new folder ``commit=<number>-<kind>-<attempt>`` and becomes visible once Spark writes its
``_SUCCESS`` marker. Partial writes are never read, and each commit number is used only once, so replayed writes are
idempotent. Files are never overwritten or deleted; :meth:`Table.obsolete_folders` lists what a retention job can remove.
A table supports one writer at a time. If a stream uses its batch IDs as commit numbers, it must be the only writer.
"""

import math
import uuid
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factmill.sources import files

_CHANGES = "changes"
_SNAPSHOT = "snapshot"


class Commit(NamedTuple):
    number: int
    kind: str
    folder: str


class Table:
    """A table that supports appends and full overwrites. ``write_options`` are passed to the Parquet writer."""

    _snapshots_are_whole = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.partition_by = partition_by
        self.write_options: dict[str, str] = {}
        self._schema = schema

    def commits(self, first: int = 0, kind_glob: str = "*") -> list[Commit]:
        """List completed commits from number ``first`` onward whose kind matches ``kind_glob``, oldest first.

        Other commit folders are not opened.
        """
        digits, commits_by_number = f"{first:010d}", {}
        later_globs = (
            f"{digits[:i]}[{int(digit) + 1}-9]*"
            for i, digit in enumerate(digits)
            if digit != "9"
        )
        for marker in files.glob(
            self.spark,
            f"{self.path}/commit={{{','.join([digits, *later_globs])}}}-{kind_glob}-*/_SUCCESS",
        ):
            folder = marker.rpartition("/")[0]
            number, kind, _ = folder.rpartition("=")[2].split("-")
            if kind == _SNAPSHOT or int(number) not in commits_by_number:
                commits_by_number[int(number)] = Commit(int(number), kind, folder)
        return sorted(commits_by_number.values())

    @property
    def version(self) -> int:
        """The latest commit number, or -1 if there are no commits."""
        return max((commit.number for commit in self._commits_in_force()), default=-1)

    def has_commit(self, number: int) -> bool:
        """Return whether the commit with this number has completed."""
        return bool(
            files.glob(self.spark, f"{self.path}/commit={number:010d}-*/_SUCCESS")
        )

    def append(self, df: DataFrame, number: int | None = None) -> bool:
        """Append ``df`` as commit ``number`` (default: the next). Return False without writing if that commit exists."""
        return self._commit(df, number, _CHANGES)

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``. Readers see the old data until the write completes."""
        self._commit(df, None, _SNAPSHOT)

    def compact(self) -> None:
        """Compact an appended table's commits into one snapshot of large files.

        The latest commit is excluded because a stream may replay it. The snapshot reuses the number of the last
        compacted commit, and the compacted folders become obsolete.
        """
        earlier_commits = self._commits_in_force()[:-1]
        if len(self._current_folders(earlier_commits)) > 1:
            df = self._load(self._current_folders(earlier_commits))
            self._write(
                df.hint("rebalance"),
                self._folder_for(earlier_commits[-1].number, _SNAPSHOT),
            )

    def read(self, first: int = 0, last: int | None = None) -> DataFrame:
        """Read the table, optionally limited to commits ``first`` through ``last``."""
        return self._load(
            self._current_folders(self._commits_in_force(max(first, 0), last))
        )

    def read_partition(self, value: str | int) -> DataFrame:
        """Read one partition. Outputs that must be committed atomically are stored as partitions of one table."""
        return (
            self.read()
            .filter(F.col(self.partition_by) == value)
            .drop(self.partition_by)
        )

    def publish(self, name: str) -> None:
        """Register the table's current contents as a temporary view."""
        self.read().createOrReplaceTempView(name)

    def obsolete_folders(self) -> list[str]:
        """List the folders of superseded commits and failed attempts. Call only while no write is in progress."""
        active_folders = self._current_folders(self.commits())
        return [
            folder
            for folder in files.glob(self.spark, f"{self.path}/commit=*")
            if not any(
                active_folder.startswith(folder) for active_folder in active_folders
            )
        ]

    def _commits_in_force(
        self, first: int = 0, last: int | None = None
    ) -> list[Commit]:
        """Return the commits in a range, excluding those superseded by a full snapshot in that range."""
        last = math.inf if last is None else last
        if self._snapshots_are_whole:
            first = max(
                [
                    first,
                    *(
                        commit.number
                        for commit in self.commits(first, _SNAPSHOT)
                        if commit.number <= last
                    ),
                ]
            )
        return [commit for commit in self.commits(first) if commit.number <= last]

    def _current_folders(self, commits: Sequence[Commit]) -> list[str]:
        start = max(
            (i for i, commit in enumerate(commits) if commit.kind == _SNAPSHOT),
            default=0,
        )
        return [commit.folder for commit in commits[start:]]

    def _load(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            if self._schema is None:
                raise FileNotFoundError(f"Nothing has been written to {self.path}.")
            return self.spark.createDataFrame([], self._schema).limit(0)
        reader = self.spark.read.option("basePath", self.path)
        if self._schema is not None:
            reader = reader.schema(self._schema)
        return reader.parquet(*folders).drop("commit")

    def _commit(self, df: DataFrame, number: int | None, kind: str) -> bool:
        self._schema = df.schema
        if number is None:
            number = self.version + 1
        elif self.has_commit(number):
            return False
        self._write(df, self._folder_for(number, kind))
        return True

    def _folder_for(self, number: int, kind: str) -> str:
        return f"{self.path}/commit={number:010d}-{kind}-{uuid.uuid4().hex[:12]}"

    def _write(self, df: DataFrame, folder: str) -> None:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.options(**self.write_options).parquet(
            folder, "append", self.partition_by
        )


class PartitionedTable(Table):
    """A table that supports appends and partition overwrites. Each write is atomic across its partitions."""

    _snapshots_are_whole = False

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str,
        schema: StructType | None = None,
    ):
        super().__init__(spark, path, schema, partition_by)

    def replace_partitions(
        self, df: DataFrame, also: Sequence[date | int | str] = ()
    ) -> None:
        """Overwrite only the partitions present in ``df`` and those listed in ``also``, even if they have no rows."""
        self._schema, folder = df.schema, self._folder_for(self.version + 1, _SNAPSHOT)
        files.make_folders(
            self.spark, folder, [f"{self.partition_by}={value}" for value in also]
        )
        self._write(df, folder)

    def compact(self) -> None:
        """Rewrite every partition into large files."""
        self.replace_partitions(self.read().hint("rebalance", self.partition_by))

    def read_layers(self) -> tuple[DataFrame, DataFrame | None]:
        """Return the rows of each partition's latest snapshot and the rows appended since (None if no appends)."""
        folders = self._current_folders(self.commits())
        delta_folders = [
            folder for folder in folders if f"-{_CHANGES}-" in folder.split("/")[-2]
        ]
        return self._load(sorted({*folders} - {*delta_folders})), (
            self._load(delta_folders) if delta_folders else None
        )

    def read_files(self, relative_paths: Sequence[str]) -> DataFrame:
        """Read specific data files, given as paths relative to the table root."""
        return (
            self._load([f"{self.path}/{path}" for path in relative_paths])
            if relative_paths
            else self.read().limit(0)
        )

    def _current_folders(self, commits: Sequence[Commit]) -> list[str]:
        kind_by_commit = {commit.folder: commit.kind for commit in commits}
        by_partition = {}
        for folder in files.glob(
            self.spark, f"{self.path}/commit=*/{self.partition_by}=*"
        ):
            commit, _, partition = folder.rpartition("/")
            if commit in kind_by_commit:
                by_partition[partition] = (
                    [*by_partition.get(partition, ()), folder]
                    if kind_by_commit[commit] == _CHANGES
                    else [folder]
                )
        return [folder for folders in by_partition.values() for folder in folders]


class KeyedTable(Table):
    """A merge-on-read table with one row per key that supports upserts and deletes.

    Writes store only the changed rows, and reads return the latest row for each key. Every ``snapshot_every``-th write
    compacts the changes into a full snapshot, which bounds how much a reader has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | None = None,
        snapshot_every: int = 32,
    ):
        if schema is not None:
            schema = (
                StructType([*schema]).add("_deleted", "boolean").add("_version", "long")
            )
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self._snapshot_every = snapshot_every

    def upsert(
        self, df: DataFrame, number: int | None = None, deletes: DataFrame | None = None
    ) -> bool:
        """Upsert the rows in ``df`` and delete the keys in ``deletes``. Keys must be unique across both inputs.

        Return False without writing if commit ``number`` already exists.
        """
        commits = self._commits_in_force()
        if number is None:
            number = commits[-1].number + 1 if commits else 0
        changes_df = df.withColumn("_deleted", F.lit(False))
        if deletes is not None:
            tombstones_df = deletes.select(*self.keys, F.lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = changes_df.withColumn("_version", F.lit(number).cast("long"))

        folders = self._current_folders(commits)
        if len(folders) < self._snapshot_every:
            return self._commit(changes_df, number, _CHANGES)
        merged_df = self._latest(super()._load(folders).unionByName(changes_df))
        return self._commit(merged_df.filter(~F.col("_deleted")), number, _SNAPSHOT)

    def compact(self) -> None:
        """Do nothing, since :meth:`upsert` compacts this table automatically."""

    def _load(self, folders: Sequence[str]) -> DataFrame:
        history_df = super()._load(folders)
        latest_df = self._latest(history_df) if len(folders) > 1 else history_df
        return latest_df.filter(~F.col("_deleted")).drop("_deleted", "_version")

    def _latest(self, history_df: DataFrame) -> DataFrame:
        non_key_cols = [name for name in history_df.columns if name not in self.keys]
        latest_df = history_df.groupBy(*self.keys).agg(
            F.max_by(F.struct(*non_key_cols), "_version").alias("_row")
        )
        return latest_df.select(*self.keys, "_row.*").select(*history_df.columns)


def overwrite_and_read(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = Table(df.sparkSession, path)
    table.replace(df)
    return table.read()
