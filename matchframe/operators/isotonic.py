"""Exact isotonic calibration for many groups at once; MLlib fits only one model per job.

Pooling adjacent violators gives the same result in any order, so each range partition of the
probabilities is pooled independently, and only the resulting steps are shuffled for a final pass.
Steps have distinct draw rates, which limits their number to O(n^(2/3)) for n rows, and
typically about n^(1/3).
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.operators.ordering import with_running_max


def pool_adjacent_violators(
    forecast_counts: np.ndarray,
    draw_counts: np.ndarray,
    group_ids: np.ndarray | int = 0,
) -> tuple[np.ndarray, ...]:
    """Merge adjacent entries of each group, pre-sorted by probability, until draw rates are strictly increasing.

    Each pass merges all non-increasing runs. Returns each step's first index, last index, forecast count and draw count.
    """
    size = len(forecast_counts)
    starts = np.arange(size)
    group_ids = np.broadcast_to(group_ids, size)
    while True:
        boundaries = np.flatnonzero(
            np.append(
                True,
                (np.diff(draw_counts / forecast_counts) > 0)
                | (np.diff(group_ids[starts]) != 0),
            )
        )
        if len(boundaries) >= len(starts):
            return starts, np.append(starts, size)[1:] - 1, forecast_counts, draw_counts
        starts = starts[boundaries]
        forecast_counts = np.add.reduceat(forecast_counts, boundaries)
        draw_counts = np.add.reduceat(draw_counts, boundaries)


def fit_isotonic(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Fit a calibration map per group, as steps that map probabilities from ``lowest`` to ``highest`` to ``level``.

    ``counts`` must have ``forecasts`` and ``draws`` per group and distinct ``draw_prob``.
    """
    steps = counts.selectExpr(
        *group_cols, "draw_prob AS lowest", "draw_prob AS highest", "forecasts", "draws"
    )

    def pool_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Buffer the steps of each batch's last group, since it may continue in the next batch.
        pending = []
        for batch in batches:
            combined = (
                pa.Table.from_batches([*pending, batch])
                .combine_chunks()
                .to_batches()[0]
            )
            key_codes = [
                combined[name].dictionary_encode("encode").indices.to_numpy()
                for name in group_cols
            ]
            group_ids = np.diff(key_codes, prepend=0).any(axis=0).cumsum()
            starts, ends, *sums = pool_adjacent_violators(
                combined["forecasts"].to_numpy(),
                combined["draws"].to_numpy(),
                group_ids,
            )
            columns = [
                *combined.select([*group_cols, "lowest"]).take(starts).columns,
                combined["highest"].take(ends),
                *sums,
            ]
            pooled = pa.record_batch(columns, schema=combined.schema)
            last_group_start = np.searchsorted(group_ids[starts], group_ids[-1])
            yield pooled[:last_group_start]
            pending = [pooled[last_group_start:]]
        yield from pending

    def sort_and_pool(partitioned_df: DataFrame) -> DataFrame:
        return partitioned_df.sortWithinPartitions(*group_cols, "lowest").mapInArrow(
            pool_partition, steps.schema
        )

    partial_steps = sort_and_pool(steps.repartitionByRange(*group_cols, "lowest"))
    return sort_and_pool(partial_steps.repartition(*group_cols)).selectExpr(
        *group_cols, "lowest", "highest", "draws / forecasts AS level"
    )


def with_calibrated_probability(
    df: DataFrame,
    steps: DataFrame,
    group_cols: Sequence[str],
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``calibrated``: constant within a step, interpolated linearly between steps and clamped beyond the ends.

    It is null for groups without steps. Steps are unioned with the rows and forward-filled, so no row is
    joined to a full calibration map. ``id_cols`` lets rows with equal probability spread across tasks.
    """
    step_window = Window.partitionBy(*group_cols).orderBy("lowest")
    lower_bound = F.when(
        F.lag("lowest").over(step_window).isNull(), float("-inf")
    ).otherwise(F.col("lowest"))
    next_step_cols = (
        F.lead(name).over(step_window).alias(f"next_{name}")
        for name in ("lowest", "level")
    )
    markers = steps.select(
        *group_cols,
        lower_bound.alias("draw_prob"),
        F.struct("highest", "level", *next_step_cols).alias("step"),
    )
    combined = df.withColumn("is_row", F.lit(True)).unionByName(
        markers, allowMissingColumns=True
    )
    forward_filled = with_running_max(
        combined, ["draw_prob", "is_row", *id_cols], "step", group_cols
    ).filter("is_row")
    calibrated_expr = """CASE WHEN draw_prob <= step.highest OR step.next_level IS NULL THEN step.level
        ELSE least(step.next_level, step.level + (step.next_level - step.level)
                   * ((draw_prob - step.highest) / (step.next_lowest - step.highest))) END AS calibrated"""
    return forward_filled.selectExpr(*df.columns, calibrated_expr)
