"""Read folders of text files using only Spark, so that any file system it supports will work.

A small file is read as a single value. A large file is read in blocks by multiple tasks and
reassembled by the format-specific reader, so no task ever holds an entire large file in memory.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.session import resolve_hadoop_path, get_task_count

# Files above this size count as large. The threshold affects only how files are read, never the result.
SMALL_FILE_BYTES = 8 << 20


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", str(path))


def exists(spark: SparkSession, path: str) -> bool:
    fs, qualified_path = resolve_hadoop_path(spark, path)
    return fs.exists(qualified_path)


class TextFiles:
    """Reader for the file at ``source``, or the files ending in ``suffix`` if it is a folder. A missing path has no files.

    ``file_numbers`` restricts a folder to the files named ``<number><suffix>``; no other files are opened.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        suffix: str,
        file_numbers: Sequence[int] | None = None,
    ):
        fs, path = resolve_hadoop_path(spark, source)
        stem_glob = (
            "*"
            if file_numbers is None
            else "{" + ",".join(map(str, file_numbers)) + "}"
        )
        self._spark = spark
        self._paths = [escape_glob(source)] if fs.exists(path) else []
        self._pattern = "*" if fs.isFile(path) else stem_glob + suffix
        self._files = self._load("binaryFile")
        self._is_long = F.col("_metadata.file_size") > SMALL_FILE_BYTES

    def names(self) -> DataFrame:
        """Return every ``file_name``, taken from Spark's file index without leaving the JVM."""
        jvm = self._spark._jvm
        paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            self._files._jdf.inputFiles()
        )
        paths_jdf = self._spark._jsparkSession.createDataset(
            paths, jvm.org.apache.spark.sql.Encoders.STRING()
        ).toDF()
        return DataFrame(paths_jdf, self._spark).select(
            _decode_file_name(F.substring_index("value", "/", -1))
        )

    def has_long(self) -> bool:
        return not self._files.filter(self._is_long).isEmpty()

    def texts(self, small_only: bool = False) -> DataFrame:
        """Return each ``file_name`` with its full ``text``."""
        # Coalesce because Spark assumes an open cost of megabytes per file, which gives small files far too many tasks.
        name_col = _decode_file_name(F.col("_metadata.file_name"))
        num_tasks = get_task_count(self._spark)
        files_df = self._files.filter(~self._is_long) if small_only else self._files
        texts_df = files_df.select(
            name_col, F.col("content").cast("string").alias("text")
        ).coalesce(num_tasks)
        # Spark's readers return no row for an empty file, so find those with an anti join, which opens no files.
        empty_files_df = self.names().join(
            self._files.select(name_col).coalesce(num_tasks), "file_name", "left_anti"
        )
        return texts_df.union(empty_files_df.withColumn("text", F.lit("")))

    def long_blocks(self, separator: str, records_per_block: int) -> DataFrame:
        """Read large files as binary blocks with ``file_name``, ``file_size``, ``block`` (the sort key) and ``text``.

        A block holds up to ``records_per_block`` separator-delimited records and ends with a separator, even
        if its file doesn't. Blocks are built without a shuffle. Their boundaries can differ between reads,
        so the result must be materialized.
        """

        def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block_counter = count()
            separator_bytes = separator.encode()
            for batch in filter(len, batches):
                is_new_split = pc.or_(
                    *(
                        pc.not_equal(batch[column][1:], batch[column][:-1])
                        for column in ("name", "split")
                    )
                )
                split_boundaries = [0, *(np.flatnonzero(is_new_split) + 1), len(batch)]
                offsets = [
                    offset
                    for start, end in pairwise(split_boundaries)
                    for offset in range(start, end, records_per_block)
                ]
                block_texts = pc.binary_join(
                    pa.ListArray.from_arrays([*offsets, len(batch)], batch["value"]),
                    separator_bytes,
                )
                blocks = batch.drop_columns("value").take(offsets)
                blocks = blocks.append_column(
                    "number", pa.array([next(block_counter) for _ in offsets])
                )
                yield blocks.append_column(
                    "text",
                    pc.binary_join_element_wise(block_texts, b"", separator_bytes),
                )

        records_df = (
            self._load("text", lineSep=separator)
            .filter(self._is_long)
            .selectExpr(
                "_metadata.file_name AS name",
                "_metadata.file_size",
                "_metadata.file_block_start AS split",
                "binary(value) AS value",
            )
        )
        blocks_df = records_df.mapInArrow(
            build_blocks,
            "name string, file_size long, split long, number long, text binary",
        )
        sort_key = F.struct("split", "number").alias("block")
        return blocks_df.select(
            _decode_file_name(F.col("name")), "file_size", sort_key, "text"
        )

    def _load(self, file_format: str, **options: str) -> DataFrame:
        return self._spark.read.load(
            self._paths, file_format, pathGlobFilter=self._pattern, **options
        )


def _decode_file_name(percent_encoded: Column) -> Column:
    return F.url_decode(F.replace(percent_encoded, F.lit("+"), F.lit("%2B"))).alias(
        "file_name"
    )
