"""A commit log for atomically updating a small record on any file system that Spark supports."""

import json
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from matchframe.session import resolve_hadoop_path
from matchframe.sources.files import escape_glob


class CommitLog:
    """A folder of numbered JSON entries, where the latest is the current state. Entries are atomic and immutable."""

    def __init__(self, spark: SparkSession, folder: str):
        self._system, self._folder = resolve_hadoop_path(spark, folder)
        self._pattern = resolve_hadoop_path(
            spark, f"{escape_glob(folder)}/[0-9]*.json"
        )[1]
        self._jvm = spark._jvm

    def last(self) -> dict | None:
        version = self._last_number()
        if not version:
            return None
        stream = self._system.open(self._entry(version))
        try:
            return json.loads(
                self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            )
        finally:
            stream.close()

    def add(self, entry: dict) -> None:
        temp_path = self._folder.suffix(f"/.draft-{uuid.uuid4().hex}")
        target_path = self._entry(self._last_number() + 1)
        write_text(self._system, temp_path, json.dumps(entry))
        if not self._system.rename(temp_path, target_path):
            raise OSError(
                f"Could not write {target_path}; is another job writing there?"
            )

    def _last_number(self) -> int:
        sorted_statuses = self._system.globStatus(self._pattern)
        return (
            int(sorted_statuses[-1].getPath().getName().removesuffix(".json"))
            if sorted_statuses
            else 0
        )

    def _entry(self, version: int) -> JavaObject:
        return self._folder.suffix(f"/{version:012d}.json")


def write_text(fs: JavaObject, path: JavaObject, text: str) -> None:
    """Write a small text file from the driver."""
    stream = fs.create(path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
