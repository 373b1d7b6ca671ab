"""Class-weighted gradient-boosted trees, trained on the full training set with distributed histogram aggregation.

Rows are binned once and cached in blocks with their margins. Each pass over the blocks is one Spark job
shared by all forests. Trees are pipelined, with up to ``max_depth`` in progress per pass: the oldest gets
its final splits and leaves, and each newer tree grows by one level. Leaves and final splits therefore fit
the residuals of all earlier trees, while a split ``n`` levels higher uses residuals that exclude the ``n``
preceding trees. Five forests of 200 trees of depth 3 take 202 passes.
"""

import gc
import math
import sys
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from matchframe.functions.losses import PROBABILITY_MARGIN
from matchframe.model.histograms import FIXED_POINT_SCALE, Block, Histograms, Tree
from matchframe.model.trees import Forest
from matchframe.session import get_core_share
from matchframe.settings import TreeSettings

# Approximate number of rows sampled per forest to compute the quantiles used as candidate splits.
BIN_EDGE_SAMPLE_ROWS = 20_000

# Minimum number of trees between refreshes of the cached margins, and maximum number of refreshes.
# Between refreshes, each pass applies the newly finished trees on the fly.
REFRESH_TREES, REFRESHES = 15, 15

# Above this many tasks, histograms are reduced on the executors before being collected to the driver.
MAX_COLLECTED_TASKS = 64

# Launching a task costs as much as aggregating several blocks, so a concurrent fit exceeds
# its share of the cores only if each task gets at least this many blocks.
LONG_TASK_BLOCKS = 20


def count_classes(df: DataFrame) -> tuple[int, int]:
    """Return the number of draws and non-draws."""
    return tuple(
        df.selectExpr("count_if(is_draw = 1)", "count_if(is_draw = 0)").first()
    )


def to_weighted_examples(
    df: DataFrame, features: Sequence[str], class_counts: tuple[int, int]
) -> DataFrame:
    """Add a ``features`` array column and a ``weight`` column that balances the given ``class_counts``."""
    draws, non_draws = class_counts
    weight = F.when(F.col("is_draw") == 1, non_draws / max(draws, 1)).otherwise(1.0)
    return df.withColumns(
        {"features": F.array(*features).cast("array<double>"), "weight": weight}
    )


def to_matrix(features: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    values = features.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(features), len(values) // max(len(features), 1))


def repartition_by_row_count(examples: DataFrame, rows_per_task: int) -> DataFrame:
    """Hash-partition the examples to at most ``rows_per_task`` rows per partition, subject to hash skew."""
    return examples.repartition(
        math.ceil(examples.count() / rows_per_task) or 1, "match_id"
    )


def fit_trees(examples: DataFrame, settings: TreeSettings) -> Forest:
    """Fit a single forest on the output of ``to_weighted_examples``."""
    return fit_forests(examples, ["true"], settings)[0]


def fit_forests(
    examples: DataFrame, conditions: Sequence[str], settings: TreeSettings
) -> list[Forest]:
    """Fit one forest per SQL condition. Each forest depends only on the matching rows and the seed."""
    df = examples.select(
        "match_id",
        "features",
        F.expr("double(IF(is_draw = 1, weight, -weight)) AS weight"),
        F.pmod(
            F.xxhash64(F.lit("trees"), F.lit(settings.seed), "match_id", "features"),
            2**32,
        ).alias("lot"),
        F.array(*(F.expr(f"({condition}) IS TRUE") for condition in conditions)).alias(
            "fits"
        ),
    )
    weights = [f"IF(fits[{i}], abs(weight), NULL)" for i in range(len(conditions))]
    agg_exprs = (
        f"struct(count({weight}), nvl(nullif(max({weight}), 0), 1) / {FIXED_POINT_SCALE})"
        for weight in weights
    )
    row_counts, scales = zip(*df.selectExpr(*agg_exprs).first())
    if not all(row_counts):
        raise ValueError("There are no training rows to fit trees on.")
    edges = _compute_bin_edges(df, row_counts, settings.bins)
    stages = _fit_boosting_stages(
        _build_blocks(df, edges, scales, sum(row_counts), settings.rows_per_task),
        scales,
        edges.shape[1],
        settings,
    )
    forests = []
    for forest_edges, trees in zip(edges, zip(*stages)):
        feature, split_bin, leaf = (
            np.array([getattr(tree, name) for tree in trees])
            for name in ("feature", "cut", "leaf")
        )
        forests.append(Forest(feature, forest_edges[feature, split_bin], leaf))
    return forests


def _compute_bin_edges(
    df: DataFrame, row_counts: Sequence[int], num_bins: int
) -> np.ndarray:
    """Return inclusive upper bin edges per forest and feature. The last bin and any unused bins are unbounded."""
    hash_limits = [
        2**32 * BIN_EDGE_SAMPLE_ROWS // row_count for row_count in row_counts
    ]
    # ``lot`` hashes all features and is recomputed for every reference, so the filter references it only once.
    limits_sql = ", ".join(
        f"IF(fits[{i}], {limit}, 0)" for i, limit in enumerate(hash_limits)
    )
    sample = (
        df.filter(f"lot < greatest(0, {limits_sql})")
        .select("features", "fits", "lot")
        .distinct()
        .toArrow()
    )
    values, forest_masks = (
        to_matrix(sample[name].combine_chunks()) for name in ("features", "fits")
    )
    edges = np.full((len(row_counts), values.shape[1], num_bins), np.inf)
    for forest_edges, mask, limit in zip(edges, forest_masks.T, hash_limits):
        for feature_edges, column in zip(
            forest_edges, values[mask & (sample["lot"].to_numpy() < limit)].T
        ):
            if len(candidates := np.unique(column)) >= num_bins:
                candidates = np.unique(
                    np.quantile(
                        column, np.arange(1, num_bins) / num_bins, method="lower"
                    )
                )
            feature_edges[: len(candidates)] = candidates
    return edges


def _build_blocks(
    df: DataFrame,
    edges: np.ndarray,
    scales: Sequence[float],
    total_rows: int,
    rows_per_task: int,
) -> RDD:
    """Bin each forest's rows into blocks, spread evenly over at most one task per core with few forests per task."""
    spark = df.sparkSession
    max_tasks = max(
        get_core_share(spark), total_rows // (LONG_TASK_BLOCKS * rows_per_task)
    )
    num_tasks = min(
        math.ceil(total_rows / rows_per_task),
        max_tasks,
        spark.sparkContext.defaultParallelism,
    )
    num_partitions = math.ceil(df.count() / rows_per_task)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches)
        values, forest_masks = (
            to_matrix(table[name].combine_chunks()) for name in ("features", "fits")
        )
        if not np.isfinite(values).all():
            raise ValueError("Trees are fitted on finite features only.")
        for forest_id, mask in enumerate(forest_masks.T):
            arrays = {
                "binned": np.array(
                    [*map(np.searchsorted, edges[forest_id], values[mask].T)], np.uint8
                ),
                "weight": (table["weight"].to_numpy()[mask] / scales[forest_id]).astype(
                    np.float32
                ),
                "lot": table["lot"].to_numpy()[mask].astype(np.uint32),
            }
            task_id = (
                (forest_id * num_partitions + table["part"][0].as_py())
                * num_tasks
                // (len(edges) * num_partitions)
            )
            serialized = {name: [array.tobytes()] for name, array in arrays.items()}
            yield pa.record_batch(
                {
                    "task": pa.array([task_id], pa.int32()),
                    "forest": [forest_id],
                    **serialized,
                }
            )

    def decode(row: Row) -> Block:
        weight = np.frombuffer(row.weight, np.float32)
        row_hashes = np.frombuffer(row.lot, np.uint32)
        binned = np.frombuffer(row.binned, np.uint8).reshape(
            edges.shape[1], len(row_hashes)
        )
        return Block(row.forest, binned, weight, row_hashes, np.zeros_like(weight))

    partitioned_df = (
        repartition_by_row_count(df, rows_per_task)
        .drop("match_id")
        .withColumn("part", F.spark_partition_id())
    )
    encoded_df = partitioned_df.mapInArrow(
        encode, "task int, forest bigint, binned binary, weight binary, lot binary"
    )
    return (
        encoded_df.rdd.map(lambda row: (row.task, decode(row)))
        .partitionBy(num_tasks, int)
        .values()
    )


def _fit_boosting_stages(
    blocks: RDD, scales: Sequence[float], num_features: int, settings: TreeSettings
) -> list[list[Tree]]:
    """Run the boosting loop and return its stages, each with one tree per forest."""
    stages = [
        [Tree.planted(i, num_features, settings) for _ in scales]
        for i in range(settings.trees)
    ]
    rng = np.random.default_rng(settings.seed % 2**64)
    refresh_interval = max(math.ceil(settings.trees / REFRESHES), REFRESH_TREES)
    cached_rdds = [_cache_blocks(blocks)]
    num_applied = 0
    try:
        for iteration in range(settings.trees + settings.max_depth - 1):
            num_finished = max(iteration + 1 - settings.max_depth, 0)
            if num_finished - num_applied >= refresh_interval:
                cached_rdds.append(
                    _cache_blocks(
                        cached_rdds[-1].map(
                            partial(_apply_stages, stages[num_applied:num_finished])
                        )
                    )
                )
                num_applied = num_finished
            active_stages, hash_multiplier = (
                stages[num_finished : iteration + 1],
                rng.integers(2**32, dtype=np.uint32) | 1,
            )
            updated_blocks = cached_rdds[-1].map(
                partial(_apply_stages, stages[num_applied:num_finished])
            )
            for forest_id, sums in _aggregate_histograms(
                updated_blocks, active_stages, hash_multiplier, settings
            ).items():
                sums = scales[forest_id] * sums.reshape(
                    -1, len(active_stages[0][forest_id].offered), settings.bins
                )
                for stage in active_stages:
                    tree_sums, sums = np.split(sums, [2 ** stage[forest_id].levels])
                    stage[forest_id].deepen(tree_sums, settings.learning_rate)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return stages


def _cache_blocks(blocks: RDD) -> RDD:
    """Persist blocks as plain tuples. A ``Block`` is pickled with its class code, which every pass would reload."""
    return blocks.map(tuple).persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _apply_stages(stages: Sequence[list[Tree]], fields: tuple) -> Block:
    block = Block(*fields)
    return block.after([stage[block.forest] for stage in stages])


def _aggregate_histograms(
    blocks: RDD,
    active_stages: Sequence[list[Tree]],
    hash_multiplier: np.uint32,
    settings: TreeSettings,
) -> dict[int, np.ndarray]:
    """Return each forest's flattened histograms, summed over all its blocks in a single pass."""

    def aggregate_partition(
        partition: Iterable[Block],
    ) -> Iterable[tuple[int, np.ndarray]]:
        # Spark runs a full garbage collection after every task. Freezing once per worker excludes loaded modules from it.
        # Counting the frozen objects would traverse them all, so search the few unfrozen ones instead.
        if any(tracked is sys.modules for tracked in gc.get_objects()):
            gc.freeze()
        histograms_by_forest = {}
        for block in partition:
            if block.forest not in histograms_by_forest:
                trees = [stage[block.forest] for stage in active_stages]
                histograms_by_forest[block.forest] = Histograms(
                    trees, *block.binned.shape, settings.bins
                )
            histograms_by_forest[block.forest].add(
                block.binned, block.residuals(hash_multiplier, settings.row_share)
            )
        return [
            (forest_id, histograms.by_node())
            for forest_id, histograms in histograms_by_forest.items()
        ]

    partial_sums = blocks.mapPartitions(aggregate_partition)
    totals = defaultdict(int)
    if blocks.getNumPartitions() > MAX_COLLECTED_TASKS:
        partial_sums = partial_sums.reduceByKey(add, len(active_stages[0]), int)
    for forest_id, compressed in partial_sums.mapValues(
        lambda sums: zlib.compress(sums.tobytes(), 1)
    ).collect():
        totals[forest_id] = totals[forest_id] + np.frombuffer(
            zlib.decompress(compressed), complex
        )
    return totals


def with_score(examples: DataFrame, forest: Forest) -> DataFrame:
    """Add the uncalibrated draw ``score`` column."""

    def score(features: pa.Array) -> pa.Array:
        return pa.array(forest.scores(to_matrix(features)))

    return examples.withColumn("score", F.arrow_udf(score, "double")("features"))


def staged_losses(examples: DataFrame, forest: Forest) -> list[float | None]:
    """Compute the weighted mean log loss after each tree in one pass. All losses are ``None`` for empty input."""
    max_margin = math.log(1 / PROBABILITY_MARGIN - 1)

    def sum_partition_losses(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        losses, weights = np.zeros((2, forest.getNumTrees))
        for batch in batches:
            weight = batch["weight"].to_numpy()
            loss_sign = 1.0 - 2 * batch["is_draw"].to_numpy()
            for stage, margin in enumerate(
                forest.staged_margins(to_matrix(batch["features"]))
            ):
                losses[stage] += (
                    weight
                    * np.log1p(np.exp(loss_sign * margin.clip(-max_margin, max_margin)))
                ).sum()
            weights += weight.sum()
        yield pa.record_batch(
            {"stage": np.arange(len(losses)), "loss": losses, "weight": weights}
        )

    sums_df = examples.select("features", "is_draw", "weight").mapInArrow(
        sum_partition_losses, "stage long, loss double, weight double"
    )
    mean_losses = dict(
        sums_df.groupBy("stage")
        .agg(F.expr("try_divide(sum(loss), sum(weight))"))
        .collect()
    )
    return [mean_losses.get(stage) for stage in range(forest.getNumTrees)]
