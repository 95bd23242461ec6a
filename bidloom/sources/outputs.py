"""File-based output tables with idempotent writes.

A table is a directory with one ``commit=NUMBER-ID`` subdirectory per write. A commit becomes visible
once Spark writes its ``_SUCCESS`` marker, so partial writes are never read and nothing is
overwritten. Each table supports one writer at a time. The writer caches the commit list and deletes its
own superseded commits after a grace period; ``superseded`` lists those left by earlier runs.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from bidloom.sources.folders import Folder, TempFolder
from bidloom.sources.inputs import create_empty_df

_COMMIT_PREFIX = "commit="

# Retain a superseded commit for at least this many further writes so in-flight reads can finish.
GRACE_COMMITS = 16


class VersionedTable(ABC):
    """A table stored as numbered commits. Subclasses define which commits make up its contents."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)
        self.file_format = file_format
        self.options = dict(options or {})
        self.columns = StructType.fromDDL(schema).names
        self._folder = Folder(spark, path)
        self._remembered: dict[int, str] | None = None
        self._own: dict[int, TempFolder] = {}

    def commits(self, before: int | None = None) -> dict[int, str]:
        """Map each completed commit's number to its directory name, in ascending order."""
        commit_dirs = self._remembered
        if commit_dirs is None:
            names = [
                marker.partition("/")[0]
                for marker in self._folder.find(f"{_COMMIT_PREFIX}*/_SUCCESS")
            ]
            commit_dirs = {
                int(name.removeprefix(_COMMIT_PREFIX).split("-")[0]): name
                for name in names
            }
        return {
            number: name
            for number, name in commit_dirs.items()
            if before is None or number < before
        }

    def refresh(self) -> None:
        """Invalidate the cached commit list to pick up commits from other writers."""
        self._remembered = None

    def last_number(self) -> int:
        """Return the latest commit number, or -1 if there are no commits."""
        return max(self.commits(), default=-1)

    def write(self, rows: DataFrame, commit_number: int | None = None) -> int:
        """Commit ``rows`` as ``commit_number`` (default: the next number). Repeating the latest commit is a no-op."""
        last_commit = self.last_number()
        commit_number = last_commit + 1 if commit_number is None else commit_number
        if commit_number < last_commit:
            raise ValueError(
                f"{self.path} is already at commit {last_commit}; it belongs to another checkpoint"
            )
        if commit_number > last_commit:
            self._save(rows, commit_number)
            if commit_number % GRACE_COMMITS == 0:
                self.release(self._superseded_before(commit_number - GRACE_COMMITS))
        return commit_number

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or the table as it was before the given commit."""
        return self._load(self._needed(before))

    def read_commits(self, commit_numbers: Sequence[int]) -> DataFrame:
        """Read the rows written by the given commits."""
        commits = self.commits()
        return self._load([commits[number] for number in commit_numbers])

    def superseded(self) -> list[str]:
        """Return the paths of commits no longer needed by readers or by a retry of the latest write."""
        return [
            f"{self.path}/{name}"
            for name in self._superseded_before(self.last_number()).values()
        ]

    def release(self, commit_numbers: Iterable[int]) -> None:
        """Delete the given commits, skipping any that this instance did not write."""
        owned_commits = self._own.keys() & set(commit_numbers)
        self._remembered = {
            number: name
            for number, name in self.commits().items()
            if number not in owned_commits
        }
        for number in owned_commits:
            self._own.pop(number).remove()

    @abstractmethod
    def _needed(self, before: int | None) -> list[str]:
        """Return the commit or partition directories that make up the table."""

    def _superseded_before(self, before: int) -> dict[int, str]:
        commits = list(self.commits(before).items())[:-1]
        active_dirs = {path.partition("/")[0] for path in self._needed(before)}
        return {number: name for number, name in commits if name not in active_dirs}

    def _save(self, rows: DataFrame, commit_number: int) -> None:
        prior_commits = self.commits()
        folder = TempFolder(
            self.spark, self.path, f"{_COMMIT_PREFIX}{commit_number:010d}"
        )
        (
            rows.select(*self.columns)
            .write.format(self.file_format)
            .options(**self.options)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .partitionBy(*self.partition_by)
            .save(folder.path, mode="append")
        )
        self._own[commit_number] = folder
        self._remembered = {**prior_commits, commit_number: folder.name}

    def _load(self, subdirs: Sequence[str]) -> DataFrame:
        if not subdirs:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.format(self.file_format).schema(
            f"{self.schema}, commit string"
        )
        df = reader.options(basePath=self.path, **self.options).load(
            [f"{self.path}/{subdir}" for subdir in subdirs]
        )
        return df.select(*self.columns)


class SnapshotTable(VersionedTable):
    """A table where each commit replaces the entire contents."""

    def _needed(self, before: int | None) -> list[str]:
        return list(self.commits(before).values())[-1:]


class AppendTable(VersionedTable):
    """A table where each commit appends rows."""

    def insert_absent(self, rows: DataFrame, key: str) -> int:
        """Append the rows whose key is not already in the table."""
        return self.write(rows.join(self.read().select(key), key, "left_anti"))

    def _needed(self, before: int | None) -> list[str]:
        return list(self.commits(before).values())


class PartitionedTable(AppendTable):
    """A table partitioned by a numeric or date column (``self.section``) to allow partition pruning on read."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_col: str
    ) -> None:
        super().__init__(spark, path, schema, partition_by=[partition_col])
        self.section = partition_col
        self._sections: dict[str, list[str]] = {}

    def sections(self, commit_dir: str) -> list[str]:
        """Return the ``COLUMN=VALUE`` partition directories of a commit."""
        if commit_dir not in self._sections:
            # After a restart, populate the cache for all commits with a single listing.
            names, pattern = (
                ([commit_dir], commit_dir)
                if self._sections
                else (self.commits().values(), f"{_COMMIT_PREFIX}*")
            )
            partitions_by_commit = {commit: [] for commit in names}
            for commit, partition in (
                path.split("/")
                for path in self._folder.find(f"{pattern}/{self.section}=*")
            ):
                partitions_by_commit.get(commit, []).append(partition)
            self._sections.update(partitions_by_commit)
        return self._sections[commit_dir]

    def read_sections(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Read only the partitions whose values appear in ``df``."""
        stored_paths = self._needed(before)
        values = (
            df.select(col(self.section).cast("string")).distinct().collect()
            if stored_paths
            else []
        )
        target_partitions = {f"{self.section}={value}" for (value,) in values}
        return self._load(
            [
                path
                for path in stored_paths
                if path.partition("/")[2] in target_partitions
            ]
        )

    def _needed(self, before: int | None) -> list[str]:
        return [
            f"{name}/{partition}"
            for name in self.commits(before).values()
            for partition in self.sections(name)
        ]


class UpsertTable(PartitionedTable):
    """A table where each commit upserts rows by key, rewriting only the affected partitions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_col: str,
        keys: Sequence[str],
    ) -> None:
        super().__init__(spark, path, schema, partition_col)
        self.keys = list(keys)

    def _needed(self, before: int | None) -> list[str]:
        return list(
            {path.partition("/")[2]: path for path in super()._needed(before)}.values()
        )

    def _save(self, rows: DataFrame, commit_number: int) -> None:
        join_key = struct(*self.keys).alias("_key")
        unchanged_rows = (
            self.read_sections(rows)
            .select("*", join_key)
            .join(rows.select(join_key), "_key", "left_anti")
        )
        rows = rows.select(*self.columns).unionByName(unchanged_rows.drop("_key"))
        super()._save(rows.hint("rebalance", self.section), commit_number)


def publish(rows: DataFrame, path: str, **layout) -> DataFrame:
    """Replace the table at ``path`` with ``rows`` and return the written data."""
    table = SnapshotTable(
        rows.sparkSession, path, rows.schema.toNullable().toDDL(), **layout
    )
    return table.read_commits([table.write(rows)])


def materialize_once(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to ``path`` on the first call and always return that snapshot, even after a job restart."""
    table = SnapshotTable(rows.sparkSession, path, rows.schema.toNullable().toDDL())
    return table.read_commits([table.write(rows, 0)])
