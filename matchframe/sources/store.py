"""Parquet tables with atomic commits.

Each change is written to a new directory and becomes visible when a manifest referencing it is
committed. An interrupted job therefore leaves the previous version intact, and an upsert writes only
the incoming rows. This module never deletes data: ``live_folders`` tells a retention job what to
keep. Concurrent writers to a table are not supported.
"""

import logging
import uuid
from collections.abc import Sequence
from functools import cache, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchframe.session import resolve_hadoop_path, temporary_scratch
from matchframe.sources.files import escape_glob
from matchframe.sources.journal import CommitLog
from matchframe.sources.key_ranges import (
    KeyRanges,
    compute_file_key_ranges,
    create_sorted_writer,
)

log = logging.getLogger(__name__)

# Changes are merged on read. Above this count, the writer compacts the newer ones into one.
MAX_CHANGES = 16

# Sorted directories with more files than this get a key range index. With fewer, opening every file is faster.
MIN_FILES_TO_INDEX = 64

# Maximum files per directory that a lookup lists explicitly. Above this, it scans the whole directory.
MAX_LISTED_FILES = 4_096


class Change(NamedTuple):
    """A single write: its data directory, the directory of the keys it replaces (if any), and its size in bytes.

    Each directory listed in ``indexed`` has a per-file key range index in ``spans-<directory name>``.
    """

    rows: str
    keys: str | None
    size: int
    indexed: Sequence[str] = ()


class Manifest(NamedTuple):
    """Metadata for one table version. ``batch`` is the ID of the last committed micro-batch."""

    batch: int = -1
    schema: dict | None = None
    key: Sequence[str] = ()
    changes: Sequence[Change] = ()
    ordered: bool = False


class StoredTable:
    """A merge-on-read table at ``path``. ``key`` lists the columns that ``upsert`` matches on.

    ``append`` and ``upsert`` accept a streaming ``batch_id`` and skip batches that are already
    committed, which makes replays idempotent.

    A table created with ``ordered`` sorts each change by the first key column, so that a lookup
    reads only the files and pages that may contain its keys, regardless of table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        ordered: bool = False,
    ):
        self.spark = spark
        self.path = str(path)
        self.key = list(key)
        self.partition_by = list(partition_by)
        self._manifests = CommitLog(spark, f"{path}/manifests")
        manifest = self._manifest()
        self._ordered = manifest.ordered if manifest.changes else ordered

    def exists(self) -> bool:
        return bool(self._manifest().changes)

    def holds(self, batch_id: int | None) -> bool:
        """Return whether this micro-batch has already been committed."""
        return batch_id is not None and batch_id <= self._manifest().batch

    def live_folders(self) -> set[str]:
        """Return the data and index directories referenced by the current table version."""
        changes = self._manifest().changes
        data_dirs = {
            name for change in changes for name in (change.rows, change.keys) if name
        }
        index_dirs = {f"spans-{name}" for change in changes for name in change.indexed}
        return {f"{self.path}/{name}" for name in data_dirs | index_dirs}

    def read(self, keys: Column | KeyRanges | None = None) -> DataFrame:
        """Read a snapshot of the table, optionally filtered by key. Later writes don't affect the result."""
        manifest = self._manifest()
        if not manifest.changes:
            raise FileNotFoundError(f"No finished table at {self.path}.")
        return self._merged(manifest, manifest.changes, keys)[0]

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows matching ``keys_df`` on the first key column. Ordered tables prune most others."""
        return self.read(
            KeyRanges.covering(keys_df, self.key[0]) if self._ordered else None
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``keys_df``."""
        return self.near(keys_df).join(
            keys_df.select(*self.key).distinct(), self.key, "left_semi"
        )

    def overwrite(self, df: DataFrame) -> None:
        """Replace the whole table."""
        self._commit(
            self._manifest()._replace(
                schema=df.schema.jsonValue(), changes=[self._write(df)]
            )
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows to the table."""
        if not self.holds(batch_id):
            self._add(self._write(df), df.schema, batch_id)

    def upsert(
        self, df: DataFrame, batch_id: int | None = None, keys: DataFrame | None = None
    ) -> None:
        """Insert ``df``, replacing all stored rows with a matching key. Key comparison is null-safe.

        Pass ``keys`` to list the replaced keys explicitly, so that keys with no rows in ``df`` are deleted.
        """
        if not self.key:
            raise ValueError(
                f"The table at {self.path} was opened without a key to upsert by."
            )
        if not self.holds(batch_id):
            change = self._write(df, None if keys is None else keys.select(*self.key))
            self._add(
                change._replace(keys=change.keys or change.rows), df.schema, batch_id
            )

    def _merged(
        self,
        manifest: Manifest,
        changes: Sequence[Change],
        key_filter: Column | KeyRanges | None = None,
    ) -> tuple[DataFrame, DataFrame | None]:
        """Merge consecutive changes. Return the rows that are not superseded and the keys the changes replace."""
        schema = StructType.fromJson(manifest.schema)
        key = manifest.key
        ranges, predicate = (
            (key_filter, key_filter.row_filter())
            if isinstance(key_filter, KeyRanges)
            else (None, key_filter)
        )

        @cache
        def scan(dir_name: str, change_index: int) -> DataFrame:
            files = (
                self._files_meeting(ranges, dir_name)
                if ranges and dir_name in changes[change_index].indexed
                else None
            )
            df = self._open(dir_name, schema, files)
            return (df if predicate is None else df.filter(predicate)).withColumn(
                "_change", F.lit(change_index)
            )

        rows_df = reduce(
            DataFrame.unionByName,
            (scan(change.rows, i) for i, change in enumerate(changes)),
        )
        # The table's oldest change has no earlier rows to replace.
        oldest_change = manifest.changes[0]
        key_dirs = {
            i: change.keys
            for i, change in enumerate(changes)
            if change.keys and change != oldest_change
        }
        if not key_dirs:
            return rows_df.select(*schema.names), None
        keys = reduce(
            DataFrame.unionByName,
            (scan(dir_name, i) for i, dir_name in key_dirs.items()),
        )
        latest_change_df = keys.groupBy(*key).agg(F.max("_change").alias("_change"))
        is_superseded = " AND ".join(
            [
                *(f"old.{name} <=> new.{name}" for name in key),
                "old._change < new._change",
            ]
        )
        current_df = rows_df.alias("old").join(
            latest_change_df.alias("new"), F.expr(is_superseded), "left_anti"
        )
        return current_df.select(*schema.names), latest_change_df.select(*key)

    def _open(
        self, dir_name: str, schema: StructType, files: list[str] | None = None
    ) -> DataFrame:
        """Read a data directory, or only the given files in it."""
        reader = self.spark.read.schema(schema)
        path = f"{self.path}/{dir_name}"
        if files is None:
            return reader.parquet(escape_glob(path))
        return reader.option("basePath", path).parquet(
            *(escape_glob(f"{path}/{file}") for file in files)
        )

    def _files_meeting(self, ranges: KeyRanges, dir_name: str) -> list[str] | None:
        """Return the files in an indexed directory that overlap ``ranges``, or None if there are too many to list."""
        index_df = self.spark.read.parquet(escape_glob(f"{self.path}/spans-{dir_name}"))
        with temporary_scratch(self.spark):
            files = [
                row.file
                for row in ranges.files_among(index_df).take(MAX_LISTED_FILES + 1)
            ]
        return files if len(files) <= MAX_LISTED_FILES else None

    def _add(self, change: Change, schema: StructType, batch_id: int | None) -> None:
        manifest = self._manifest()
        table_schema = (
            StructType.fromJson(manifest.schema) if manifest.schema else schema
        )
        if {field.simpleString() for field in schema} != {
            field.simpleString() for field in table_schema
        }:
            raise ValueError(
                f"{self.path} has the columns {table_schema.simpleString()}, not {schema.simpleString()}."
            )
        batch_id = manifest.batch if batch_id is None else batch_id
        self._commit(
            manifest._replace(
                schema=table_schema.jsonValue(),
                changes=[*manifest.changes, change],
                batch=batch_id,
            )
        )
        if len(manifest.changes) >= MAX_CHANGES:
            self._fold()

    def _fold(self) -> None:
        """Compact the newer changes into one, skipping leading changes that are larger than all later ones combined."""
        manifest = self._manifest()
        changes, num_skipped = manifest.changes, 0
        while num_skipped < len(changes) - 2 and changes[num_skipped].size > sum(
            change.size for change in changes[num_skipped + 1 :]
        ):
            num_skipped += 1
        merged_df, keys = self._merged(manifest, changes[num_skipped:])
        self._commit(
            manifest._replace(
                changes=[
                    *changes[:num_skipped],
                    self._write(merged_df, keys if num_skipped else None),
                ]
            )
        )

    def _write(self, df: DataFrame, keys: DataFrame | None = None) -> Change:
        change_id, indexed_dirs = uuid.uuid4().hex, []
        sort_column = (self.key or self._manifest().key)[0] if self._ordered else None

        def write_parquet(
            output_df: DataFrame, dir_name: str, partition_by: list[str]
        ) -> int:
            writer = (
                create_sorted_writer(output_df, sort_column)
                if sort_column
                else output_df.write
            )
            writer.parquet(f"{self.path}/{dir_name}", partitionBy=partition_by)
            filesystem, path = resolve_hadoop_path(
                self.spark, f"{self.path}/{dir_name}"
            )
            summary = filesystem.getContentSummary(path)
            if sort_column and summary.getFileCount() > MIN_FILES_TO_INDEX:
                compute_file_key_ranges(
                    self._open(dir_name, output_df.schema), sort_column, dir_name
                ).write.parquet(f"{self.path}/spans-{dir_name}")
                indexed_dirs.append(dir_name)
            return summary.getLength()

        size_bytes = write_parquet(df, f"rows-{change_id}", self.partition_by)
        if keys is not None:
            write_parquet(keys, f"keys-{change_id}", [])
        return Change(
            f"rows-{change_id}",
            None if keys is None else f"keys-{change_id}",
            size_bytes,
            indexed_dirs,
        )

    def _manifest(self) -> Manifest:
        manifest = Manifest(**(self._manifests.last() or {}))
        return manifest._replace(
            changes=[Change(*change) for change in manifest.changes]
        )

    def _commit(self, manifest: Manifest) -> None:
        self._manifests.add(
            manifest._replace(
                key=self.key or manifest.key, ordered=self._ordered
            )._asdict()
        )


def quarantine_rows(rejected_df: DataFrame, reports_dir: str, name: str) -> None:
    """Write rejected rows to the table ``<reports_dir>/<name>`` and log a warning if there are any."""
    table = StoredTable(rejected_df.sparkSession, f"{reports_dir}/{name}")
    table.overwrite(rejected_df)
    if count := table.read().count():
        log.warning(
            "%s: %d, listed in %s",
            name.replace("_", " ").capitalize(),
            count,
            table.path,
        )
