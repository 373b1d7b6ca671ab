"""A series of numbered files in a directory that is replaced atomically.

Spark can only overwrite a directory by deleting it first. Here, new files are written to a hidden
staging directory and committed with a single commit log entry. A job that fails before the commit
leaves the previous series untouched. After the commit only renames remain. If those are interrupted,
``files`` still lists the complete new series, and ``finish`` or the next ``replace`` completes them.
"""

import re
import uuid
from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from matchframe.session import resolve_hadoop_path
from matchframe.sources.journal import CommitLog, write_text
from matchframe.sources.named_files import (
    move_files_concurrently,
    rename_with_overwrite,
)


class FileSeries:
    """Files in ``directory`` numbered from ``<stem>-00000<suffix>``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, directory: str, stem: str, suffix: str):
        self._spark = spark
        self._folder = directory
        self._stem = stem
        self._suffix = suffix
        self._system, self._root = resolve_hadoop_path(spark, directory)
        self._commits = CommitLog(spark, f"{directory}/_{stem}-commits")

    def files(self) -> list[str]:
        """Return the file paths of the last committed series."""
        relative_paths = {
            name: name for name in self._names_in_place()
        } | self._unmoved()
        return [
            f"{self._folder}/{relative_path}"
            for _, relative_path in sorted(relative_paths.items())
        ]

    def replace(self, write_fn: Callable[[str], None], empty_content: str) -> None:
        """Replace the series with the part files that ``write_fn`` writes to a staging directory.

        No existing files are deleted: leftovers from a longer series are overwritten with ``empty_content``.
        """
        self.finish()
        staging_dir = f".staged-{uuid.uuid4().hex}"
        try:
            write_fn(f"{self._folder}/{staging_dir}")
            part_files = sorted(
                name
                for name in self._listing(self._path(staging_dir))
                if name.startswith("part-")
            )
            moves = {
                f"{self._stem}-{index:05}{self._suffix}": part_file
                for index, part_file in enumerate(part_files)
            }
            for name in set(self._names_in_place()) - set(moves):
                write_text(
                    self._system, self._path(f"{staging_dir}/{name}"), empty_content
                )
                moves[name] = name
        except BaseException:
            self._system.delete(self._path(staging_dir), True)
            raise
        self._commits.add({"staging": staging_dir, "moves": moves})
        self.finish()
        self._system.delete(self._path(staging_dir), True)

    def finish(self) -> None:
        """Move any files of the last commit that are still staged to their final paths."""
        pending_moves = self._unmoved()
        move_files_concurrently(
            pending_moves,
            lambda name: rename_with_overwrite(
                self._spark,
                self._system,
                self._path(pending_moves[name]),
                self._path(name),
            ),
        )

    def _unmoved(self) -> dict[str, str]:
        commit = self._commits.last()
        if commit is None:
            return {}
        staged_files = set(self._listing(self._path(commit["staging"])))
        return {
            name: f"{commit['staging']}/{part_file}"
            for name, part_file in commit["moves"].items()
            if part_file in staged_files
        }

    def _names_in_place(self) -> list[str]:
        name_pattern = re.compile(
            rf"{re.escape(self._stem)}-\d{{5,}}{re.escape(self._suffix)}"
        )
        return list(filter(name_pattern.fullmatch, self._listing(self._root)))

    def _listing(self, directory: JavaObject) -> list[str]:
        statuses = (
            self._system.listStatus(directory) if self._system.exists(directory) else []
        )
        return [status.getPath().getName() for status in statuses]

    def _path(self, name: str) -> JavaObject:
        return self._root.suffix(f"/{name}")
