"""Data skipping for key lookups in large Parquet tables, using file pruning and predicate pushdown.

Rows are sorted by key and written in small pages. Each file, row group and page then covers a
narrow key range, so a pushed-down filter skips any whose range contains no lookup key.
An index of per-file min/max keys also avoids reading the footers of skipped files, for any number of keys.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from matchframe.operators.ordering import with_running_sums

ROWS_PER_PAGE = 256

# Up to this many keys are looked up individually. Larger key sets are covered by a few ranges with equal key counts.
MAX_LISTED_KEYS = 4_096
MAX_RANGES = 64

# Spark pushes individual IN-list values down to Parquet only for up to ten values; beyond that, effectively just min/max.
FAN_OUT = 8

# Inclusive lower and upper bounds of a key range, as SQL literals.
Bounds = tuple[str, str]


def create_sorted_writer(df: DataFrame, key: str) -> DataFrameWriter:
    """Return a writer that sorts rows by ``key``. A hash tiebreaker spreads a skewed key across multiple files."""
    atomic_cols = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    return df.orderBy(key, F.xxhash64(*atomic_cols)).write.option(
        "parquet.page.row.count.limit", ROWS_PER_PAGE
    )


def compute_file_key_ranges(
    scan_df: DataFrame, key: str, folder_name: str
) -> DataFrame:
    """Compute the ``low`` and ``high`` key and ``has_null`` for each scanned ``file`` (a path relative to the folder)."""
    keys_df = scan_df.select(
        F.col("_metadata.file_path").alias("url"), F.col(key).alias("key")
    )
    agg_exprs = [
        F.min("key").alias("low"),
        F.max("key").alias("high"),
        F.bool_or(F.isnull("key")).alias("has_null"),
    ]
    encoded_path = F.replace(
        F.substring_index("url", f"/{folder_name}/", -1), F.lit("+"), F.lit("%2B")
    )
    return (
        keys_df.groupBy("url")
        .agg(*agg_exprs)
        .withColumn("file", F.url_decode(encoded_path))
        .drop("url")
    )


@dataclass(frozen=True)
class KeyRanges:
    """A bounded number of ascending ranges that cover all lookup values of ``key``.

    If there are too many values for one range each, they are also kept in the ``unlisted`` DataFrame.
    """

    key: str
    ranges: Sequence[Bounds]
    with_null: bool
    unlisted: DataFrame | None = None

    @classmethod
    def covering(cls, lookup_df: DataFrame, key: str) -> "KeyRanges":
        keys_df = lookup_df.select(F.col(key).alias("key")).distinct()
        ranges = _collect_range_literals(
            keys_df.selectExpr("key AS low", "key AS high"), MAX_LISTED_KEYS + 1
        )
        has_null = (None, None) in ranges
        unlisted_df = None
        if len(ranges) > MAX_LISTED_KEYS:
            unlisted_df = keys_df.dropna()
            by_partition = unlisted_df.repartitionByRange(MAX_RANGES, "key").groupBy(
                F.spark_partition_id()
            )
            ranges = _collect_range_literals(
                by_partition.agg(F.min("key").alias("low"), F.max("key").alias("high")),
                MAX_RANGES,
            )
        return cls(
            key,
            [bounds for bounds in ranges if bounds != (None, None)],
            has_null,
            unlisted_df,
        )

    def row_filter(self) -> Column:
        """Build a predicate for rows whose key is in any range, in a form that supports Parquet page skipping."""
        quoted_key = f"`{self.key}`"

        def build_predicates(ranges: Sequence[Bounds]) -> list[str]:
            if ranges and all(low == high for low, high in ranges):
                return [f"{quoted_key} IN ({', '.join(low for low, _ in ranges)})"]
            return [
                f"{quoted_key} >= {low} AND {quoted_key} <= {high}"
                for low, high in ranges
            ]

        # The no-op SQL lambda keeps the filter out of whole-stage codegen, which can't split such a long predicate.
        return self._any(build_predicates, f"{quoted_key} IS NULL") & F.expr(
            f"exists(array({quoted_key}), key -> true)"
        )

    def files_among(self, file_ranges_df: DataFrame) -> DataFrame:
        """Return each ``file`` from ``compute_file_key_ranges`` whose key range contains a lookup key."""
        overlaps_range = self._any(
            lambda ranges: [f"high >= {low} AND low <= {high}" for low, high in ranges],
            "has_null",
        )
        if self.unlisted is None:
            return file_ranges_df.filter(overlaps_range).select("file")
        # Check exact keys too: outliers, such as late-arriving results, stretch a range over many files with no lookup key.
        null_key_files_df = file_ranges_df.filter(
            F.col("has_null") & F.lit(self.with_null)
        ).select("file")
        return (
            _find_files_covering_keys(
                file_ranges_df.filter(overlaps_range), self.unlisted
            )
            .union(null_key_files_df)
            .distinct()
        )

    def _any(
        self,
        build_predicates: Callable[[Sequence[Bounds]], list[str]],
        null_predicate: str,
    ) -> Column:
        predicates = [
            *([null_predicate] if self.with_null else []),
            *_build_nested_predicates(self.ranges, build_predicates),
        ]
        return F.expr(" OR ".join(predicates) or "false")


def _find_files_covering_keys(
    file_ranges_df: DataFrame, keys_df: DataFrame
) -> DataFrame:
    """Return each ``file`` whose key range contains at least one of the keys.

    Uses a sweep line to avoid a range join: keys and range endpoints are sorted together, with a running
    count of the keys. A range contains a key if and only if the count increases between its two endpoints.
    """
    endpoints_df = file_ranges_df.filter("low IS NOT NULL").selectExpr(
        "stack(2, low, -1, high, 1) AS (key, side)", "file", "0 AS wanted"
    )
    key_points_df = keys_df.selectExpr("key", "0 AS side", "'' AS file", "1 AS wanted")
    running_counts_df = with_running_sums(
        endpoints_df.union(key_points_df), ["key", "side", "file"], ["wanted"]
    )
    key_counts_df = (
        running_counts_df.filter("side <> 0")
        .groupBy("file")
        .agg(F.expr("sum(side * wanted_so_far) AS keys"))
    )
    return key_counts_df.filter("keys > 0").select("file")


def _collect_range_literals(
    ranges_df: DataFrame, limit: int
) -> list[tuple[str | None, str | None]]:
    """Collect the first ``limit`` ranges in ascending order, with their bounds as SQL literals."""
    key_type = ranges_df.schema["low"].dataType.simpleString()
    literals = (
        F.concat(
            F.lit("CAST(string(X'"),
            F.hex(F.col(bound).cast("string")),
            F.lit(f"') AS {key_type})"),
        )
        for bound in ("low", "high")
    )
    return [
        tuple(row) for row in ranges_df.orderBy("low").select(*literals).take(limit)
    ]


def _build_nested_predicates(
    ranges: Sequence[Bounds], build_predicates: Callable[[Sequence[Bounds]], list[str]]
) -> list[str]:
    """Build predicates whose OR matches exactly the ranges, nested as a search tree so each row needs few comparisons."""
    if len(ranges) <= FAN_OUT:
        return build_predicates(ranges)
    chunk_size = FAN_OUT
    while chunk_size * FAN_OUT < len(ranges):
        chunk_size *= FAN_OUT
    return [
        f"{build_predicates([(chunk[0][0], chunk[-1][1])])[0]} AND ({' OR '.join(_build_nested_predicates(chunk, build_predicates))})"
        for chunk in batched(ranges, chunk_size)
    ]
