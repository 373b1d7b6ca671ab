"""Row numbers and running aggregates over groups too large for a single task.

A window sends each group to a single task. Here rows are range-partitioned by the full sort key, so
a large group spans many partitions; each partition is aggregated independently and then offset by
the preceding ones. Only a partition's first and last group can span other partitions, so there are
at most two offsets per partition and they are safe to broadcast. Without grouping columns, Spark
warns about an unpartitioned window; that window sees only one row per range partition.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.session import materialize

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per group, numbered in ``rank_col``. Spark applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def with_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group, or globally. ``order_by`` must have no ties."""
    # Generated IDs are consecutive within a partition, so a row number is the ID plus an offset per partition and group.
    sorted_df = _range_partition(df, [*group_cols, *order_by]).sortWithinPartitions(
        *group_cols, *order_by
    )
    partitioned = materialize(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
    sizes = partitioned.groupBy(*group_cols, "_slice").agg(
        F.count("*").alias("size"), F.max(output_col).alias("last_id")
    )
    last_row_number = F.sum("size").over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    )
    offsets = materialize(
        sizes.select(
            _group_partition_key(group_cols),
            (last_row_number - F.col("last_id")).alias("_shift"),
        )
    )
    with_offsets = partitioned.select("*", _group_partition_key(group_cols)).join(
        offsets, "_piece"
    )
    return with_offsets.select(
        *df.columns, F.expr(f"{output_col} + _shift AS {output_col}")
    )


def with_running_sums(
    df: DataFrame,
    order_by: SortOrder,
    columns: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the running sum ``<column>_so_far``, including the current row, and the group total ``<column>_total``."""
    return _with_running_aggregate(
        df,
        order_by,
        columns,
        group_cols,
        F.sum,
        lambda local, offset: local + F.coalesce(offset, F.lit(0)),
    )


def with_running_max(
    df: DataFrame, order_by: SortOrder, column: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Replace ``column`` with its running maximum, which forward-fills a monotonically increasing value."""
    aggregated = _with_running_aggregate(
        df, order_by, [column], group_cols, F.max, F.greatest
    )
    return aggregated.withColumn(column, F.col(f"{column}_so_far")).drop(
        f"{column}_so_far", f"{column}_total"
    )


def with_running_n_smallest(
    df: DataFrame, order_by: SortOrder, column: str, n: int, group_cols: Sequence[str]
) -> DataFrame:
    """Replace ``column`` with the ``n`` smallest non-null values in the group's preceding rows, sorted ascending.

    Each partition is seeded with the smallest values from the group's earlier partitions. Within it, rank 1
    is a running minimum; the greater of that and the current value is the candidate for rank 2, and so on.
    """
    partitioned = materialize(_range_partition(df, [*group_cols, *order_by]))
    values = partitioned.select(*group_cols, "_slice", column)
    smallest = top_n_per_group(
        values, [*group_cols, "_slice"], [F.asc_nulls_last(column)], n, "_place"
    )
    seed_rows = (
        smallest.withColumn(
            "_last", F.max("_slice").over(Window.partitionBy(*group_cols))
        )
        .filter("_slice < _last")
        .selectExpr(
            *group_cols,
            column,
            "true AS _handed_on",
            "explode(sequence(_slice + 1, _last)) AS _slice",
        )
    )
    seeded = partitioned.unionByName(seed_rows, allowMissingColumns=True)
    local_window = Window.partitionBy("_slice", *group_cols).orderBy(
        F.desc("_handed_on"), *order_by
    )
    min_cols = [f"_least_{rank}" for rank in range(n)]
    for min_col in min_cols:
        seeded = seeded.withColumn(
            min_col,
            F.min(column).over(local_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        next_candidate_sql = f"CASE WHEN {column} < {min_col} THEN {min_col} WHEN {column} >= {min_col} THEN {column} END"
        seeded = seeded.withColumn(column, F.expr(next_candidate_sql))
    result = seeded.filter("_handed_on IS NULL").withColumn(
        column, F.array_compact(F.array(*min_cols))
    )
    return result.select(*df.columns)


def _range_partition(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition and add the partition ID as ``_slice``. Bounds are resampled per run, so materialize before reuse."""
    return df.repartitionByRange(*order_by).withColumn("_slice", F.spark_partition_id())


def _group_partition_key(group_cols: Sequence[str]) -> Column:
    """Build the join key for a group within one partition. Using a struct makes the join null-safe."""
    return F.struct("_slice", *group_cols).alias("_piece")


def _with_running_aggregate(
    df: DataFrame,
    order_by: SortOrder,
    columns: Sequence[str],
    group_cols: Sequence[str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    partitioned = materialize(_range_partition(df, [*group_cols, *order_by]))

    group_window = Window.partitionBy(*group_cols).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    group_total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy(*group_cols, "_slice")
        .agg(*(aggregate(name).alias(name) for name in columns))
        .select(
            _group_partition_key(group_cols),
            F.count("*").over(group_total_window).alias("_slices"),
            *(
                aggregate(name).over(preceding_window).alias(f"_{name}_earlier")
                for name in columns
            ),
            *(
                aggregate(name).over(group_total_window).alias(f"_{name}_group")
                for name in columns
            ),
        )
        .filter("_slices > 1")
    )

    local_window = Window.partitionBy("_slice", *group_cols).orderBy(*order_by)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_total_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    output_cols = []
    for name in columns:
        output_cols.append(
            combine(
                aggregate(name).over(running_window), F.col(f"_{name}_earlier")
            ).alias(f"{name}_so_far")
        )
        output_cols.append(
            F.coalesce(
                f"_{name}_group", aggregate(name).over(local_total_window)
            ).alias(f"{name}_total")
        )
    with_offsets = partitioned.select("*", _group_partition_key(group_cols)).join(
        F.broadcast(offsets), "_piece", "left"
    )
    return with_offsets.select(*df.columns, *output_cols)
