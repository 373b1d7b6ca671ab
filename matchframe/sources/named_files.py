"""Write text files with caller-specified names to any file system that Spark supports.

Spark's writers generate their own file names. If Arrow can also access the directory, each task
writes its named files directly. Otherwise tasks write through Hadoop and the driver renames the
output, as Hadoop's committer does. Either way, files are replaced atomically and their contents
never pass through the driver.
"""

import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import batched
from urllib.parse import quote, unquote

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from matchframe.session import resolve_hadoop_path
from matchframe.sources.files import exists, escape_glob

# Hadoop URI schemes that have a different name in Arrow.
ARROW_SCHEMES = {"s3a": "s3"}

# Names that are valid on every file system and not hidden by Spark, and the mapping table for all other names.
SAFE_NAME_PATTERN = r"\A[A-Za-z0-9][\w.-]{0,199}\z"
FILE_NAMES_TABLE = "file-names"

MAX_CONCURRENT_RENAMES = 32


@dataclass(frozen=True)
class Location:
    """A path resolved by Spark, paired with an Arrow file system so that executors can use it."""

    system: fs.FileSystem
    path: str

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "Location | None":
        """Resolve an existing path. Return None if Arrow lacks the scheme, a library or permission to access it."""
        uri = resolve_hadoop_path(spark, path)[1].toUri()
        scheme = uri.getScheme()
        arrow_uri = f"{ARROW_SCHEMES.get(scheme, scheme)}://{uri.getAuthority() or ''}{quote(uri.getPath())}"
        try:
            filesystem, arrow_path = fs.FileSystem.from_uri(arrow_uri)
            return (
                None
                if filesystem.get_file_info(arrow_path).type == fs.FileType.NotFound
                else cls(filesystem, arrow_path)
            )
        except (pa.ArrowException, OSError):
            return None

    def read(self, name: str) -> bytes | None:
        """Return the contents of a file in this directory, or None if it doesn't exist."""
        try:
            with self.system.open_input_file(posixpath.join(self.path, name)) as file:
                return file.readall()
        except FileNotFoundError:
            return None

    def write(self, name: str, text: str) -> None:
        """Write to a hidden temporary file and rename it, so that readers never see a partial file."""
        temp_path = posixpath.join(self.path, f".draft-{uuid.uuid4().hex}")
        with self.system.open_output_stream(temp_path, compression=None) as stream:
            stream.write(text.encode())
        self.system.move(temp_path, posixpath.join(self.path, name))


def write_files(files_df: DataFrame, output_dir: str) -> None:
    """Write each ``(name, text)`` row as one file, in parallel. Task retries are idempotent.

    If the directory is only accessible through Hadoop, a trailing newline is added to text that lacks one.
    """
    filesystem, path = resolve_hadoop_path(files_df.sparkSession, output_dir)
    filesystem.mkdirs(path)
    target = Location.of(files_df.sparkSession, output_dir)

    def write_partition(rows: Iterable[Row]) -> None:
        for name, text in rows:
            target.write(name, text or "")

    if target:
        files_df.foreachPartition(write_partition)
    else:
        _write_through_hadoop(files_df.toDF("name", "text"), output_dir)


def _write_through_hadoop(files_df: DataFrame, output_dir: str) -> None:
    """Write one partition per file to a hidden staging directory, then move each file to its final path."""
    spark = files_df.sparkSession
    staging_dir = f"{output_dir}/.staged-{uuid.uuid4().hex}"
    filesystem, staging_path = resolve_hadoop_path(spark, staging_dir)

    def iter_partition_dirs() -> Iterator[JavaObject]:
        statuses = filesystem.listStatusIterator(staging_path)
        while statuses.hasNext():
            if (status := statuses.next()).isDirectory():
                yield status.getPath()

    def move_part_file(partition_dir: JavaObject) -> None:
        name = unquote(partition_dir.getName().removeprefix("name="))
        rename_with_overwrite(
            spark,
            filesystem,
            filesystem.listStatus(partition_dir)[0].getPath(),
            staging_path.getParent().suffix(f"/{name}"),
        )

    try:
        stripped_text = F.regexp_replace(F.coalesce("text", F.lit("")), r"\n\z", "")
        files_df.withColumn("text", stripped_text).write.partitionBy("name").text(
            staging_dir, compression="none", lineSep="\n"
        )
        move_files_concurrently(iter_partition_dirs(), move_part_file)
    finally:
        filesystem.delete(staging_path, True)


def move_files_concurrently[File](
    files: Iterable[File], move_fn: Callable[[File], None]
) -> None:
    """Move files using a thread pool, since renames are I/O-bound."""
    with ThreadPoolExecutor(MAX_CONCURRENT_RENAMES) as pool:
        for batch in batched(files, 100 * MAX_CONCURRENT_RENAMES):
            for future in [pool.submit(move_fn, file) for file in batch]:
                future.result()


def rename_with_overwrite(
    spark: SparkSession, filesystem: JavaObject, source: JavaObject, target: JavaObject
) -> None:
    """Rename a file, overwriting the target if it exists. This is atomic where the file system supports it."""
    if filesystem.exists(target):
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            filesystem.getUri(), spark._jsc.hadoopConfiguration()
        )
        context.rename(source, target, options)
    elif not filesystem.rename(source, target):
        raise OSError(f"Could not rename {source} to {target}.")


def write_files_with_safe_names(
    files_df: DataFrame, output_dir: str, suffix: str
) -> None:
    """Like ``write_files``, but for untrusted names, which may be too long, hidden or allow path traversal.

    Unsafe names are replaced by their SHA-256 hash and saved in a mapping table for ``restore_original_names``.
    """
    original_name = F.col("given_name")
    safe_name = F.when(original_name.rlike(SAFE_NAME_PATTERN), original_name).otherwise(
        F.concat(F.lit("~"), F.sha2(original_name, 256), F.lit(suffix))
    )
    named_df = files_df.toDF("given_name", "text").withColumn("file_name", safe_name)
    named_df.filter("file_name <> given_name").drop("text").write.parquet(
        f"{output_dir}/{FILE_NAMES_TABLE}", "append"
    )
    write_files(named_df.select("file_name", "text"), output_dir)


def restore_original_names(df: DataFrame, directory: str) -> DataFrame:
    """Replace each hashed ``file_name`` with the original name from the mapping table."""
    spark = df.sparkSession
    mapping_path = f"{directory}/{FILE_NAMES_TABLE}"
    if not exists(spark, mapping_path):
        return df
    mapping_df = (
        spark.read.schema("given_name string, file_name string")
        .parquet(escape_glob(mapping_path))
        .distinct()
    )
    restored_df = df.join(mapping_df, "file_name", "left").withColumn(
        "file_name", F.coalesce("given_name", "file_name")
    )
    return restored_df.select(*df.columns)
