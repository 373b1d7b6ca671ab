"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchframe.llm.arrays import release_memory
from matchframe.session import materialize

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
VALUES_PER_PAGE = 4096
ROWS_PER_BATCH = 1024


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB for the rest of the session, unless a size is already configured.

    Text data fills the default 64 MB, and every task holds several copies of a batch outside the JVM heap.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, "4m")


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each write in the block as soon as it completes.

    The files are not needed once the table is written, so a job's peak disk usage is that of its largest step.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table in the shared directory and clean up its shuffle files."""
    with shuffles_released(df.sparkSession):
        return materialize(df)


def document_key(id_column: str, text_column: str) -> Column:
    """Return a document key that tolerates null or duplicate ids. It sorts by id (nulls last), then by content hash."""
    doc_id = F.col(id_column)
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64(text_column).alias("content"),
    )


def utf8_bytes(text_column: str) -> Column:
    """Cast a text column to UTF-8 bytes, replacing null with empty bytes."""
    return F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's values and return the rows it yields. Input and output use Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def flat_map_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            output_rows = (
                result
                for row in zip(*batch.to_pydict().values())
                for result in func(*row)
            )
            for chunk in batched(output_rows, ROWS_PER_BATCH):
                yield pa.record_batch(
                    [list(column) for column in zip(*chunk)], schema=arrow_schema
                )

    return df.mapInArrow(flat_map_partition, schema)


def sum_vectors_by_index(
    df: DataFrame,
    vector_fn: Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the ``(row index, vector)`` pairs yielded by ``vector_fn`` into a matrix of the given shape.

    Each partition pre-aggregates its own vectors. The partial sums are then merged across the cluster
    in fixed-size pages, so the driver collects only one matrix regardless of the number of partitions.
    """
    schema = "row int, start int, values binary"

    def to_record_batch(pages: dict[tuple[int, int], np.ndarray]) -> pa.RecordBatch:
        key_columns = (
            pa.array([key[i] for key in pages], pa.int32()) for i in range(2)
        )
        values = pa.array([page.tobytes() for page in pages.values()], pa.binary())
        return pa.record_batch([*key_columns, values], ["row", "start", "values"])

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            for row, vector in vector_fn(batch):
                sums[row] += vector
        release_memory()
        for row in np.flatnonzero(sums.any(axis=1)):
            page_starts = range(0, shape[1], VALUES_PER_PAGE)
            yield to_record_batch(
                {
                    (row, start): sums[row, start : start + VALUES_PER_PAGE]
                    for start in page_starts
                }
            )

    def sum_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = {}
        for batch in batches:
            for row, start, values in zip(*batch.to_pydict().values()):
                pages[row, start] = pages.get((row, start), 0) + np.frombuffer(values)
        yield to_record_batch(pages)

    page_sums = (
        df.mapInArrow(sum_partition, schema)
        .repartition("row", "start")
        .mapInArrow(sum_pages, schema)
    )
    total = np.zeros(shape)
    for row, start, values in page_sums.collect():
        total[row, start : start + VALUES_PER_PAGE] = np.frombuffer(values)
    return total
