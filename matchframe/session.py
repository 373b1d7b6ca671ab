"""Spark session helpers and management of the shared folder for intermediate results."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)
_core_share: ContextVar[int | None] = ContextVar("core_share", default=None)
_local_folder: str | None = None


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended configuration. Results do not depend on these settings."""
    builder = SparkSession.builder.appName("matchframe").config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_local_folder(folder: str) -> None:
    """Choose where single-machine sessions without ``spark.checkpoint.dir`` keep intermediate results."""
    global _local_folder
    _local_folder = folder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave that unset. It then uses the folder given to
    ``set_local_folder``, or else its warehouse.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _local_folder or spark.conf.get("spark.sql.warehouse.dir")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path inside the shared folder."""
    parent = _temporary_folder.get() or f"{get_shared_folder(spark)}/matchframe"
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Place the block's scratch folders under a temporary folder that is deleted on exit.

    Use only when results are stored elsewhere: DataFrames built inside the block may be unreadable afterwards.
    """
    folder = new_scratch_folder(spark, "temporary")
    token = _temporary_folder.set(folder)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        fs, path = resolve_hadoop_path(spark, folder)
        fs.delete(path, True)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to Parquet in the shared folder and read it back, using ``spark`` if given or else its own session.

    The copy survives executor loss. Unlike a row-based checkpoint, it supports column pruning
    and has accurate size statistics, so Spark broadcasts it only if it really is small.
    """
    spark = spark or df.sparkSession
    path = new_scratch_folder(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and the fully qualified Path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def create_local_dataframe(
    spark: SparkSession, records: list[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame from records via Arrow, so that reading it starts no Python workers."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a CPU-bound stage, regardless of its input size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_core_share(spark: SparkSession) -> int:
    """Return the number of cores this job can use without delaying other jobs started by ``run_concurrently``."""
    return _core_share.get() or spark.sparkContext.defaultParallelism


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = []
        for index, job in enumerate(jobs):
            context = copy_context()
            context.run(
                _core_share.set, max((get_core_share(spark) + index) // len(jobs), 1)
            )
            futures.append(
                pool.submit(context.run, inheritable_thread_target(spark)(job))
            )
        return [future.result() for future in futures]
