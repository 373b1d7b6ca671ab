"""Exact bootstrap confidence intervals for a forecaster's edge over the base rate.

The edge is the precision at the recall nearest a target, minus the base rate. Resamples are never
materialized. With a forecaster's draws ranked by descending probability, a resample's edge depends
only on its draw count, the rank at which its recall crosses the target, the rank of its next draw,
and the number of non-draws above those ranks. These are order statistics and counts of uniform
samples, so they can be sampled directly from beta and binomial distributions. Each resample costs
two rank lookups regardless of the number of forecasts, and is distributed exactly like a full resample.
"""

from collections.abc import Generator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.operators.metrics import (
    TARGET_RECALL,
    compute_precision_at_recall,
    count_by_probability,
)
from matchframe.operators.ordering import with_row_number, with_running_sums
from matchframe.session import materialize, get_task_count

# A draw's rank, then the counts of draws above its probability, draws at or above it, and non-draws above it.
RANK_STAT_COLUMNS = ("rank", "draws_above", "draws_through", "others_above")


def bootstrap_edge_intervals(
    df: DataFrame,
    group_cols: Sequence[str],
    num_resamples: int = 2000,
    confidence_level: float = 0.95,
    target_recall: float = TARGET_RECALL,
    seed: int = 42,
) -> DataFrame:
    """Return the exact ``edge`` and its percentile interval (``edge_low``, ``edge_high``) per non-null group.

    The edge is 0 when predicting no positives is nearest the target recall, so a single-class group
    gets three zeros. Results are deterministic for the same data and seed, regardless of row order.
    """
    # Rows with equal probability are interchangeable, so an arbitrary ID can break ties and spread them across tasks.
    group_cols = list(group_cols)
    tiebreaker = F.monotonically_increasing_id().alias("tie")
    df = materialize(df.select(*group_cols, "draw_prob", "is_draw", tiebreaker))
    counts = with_running_sums(
        count_by_probability(df, group_cols),
        [F.desc("draw_prob")],
        ["forecasts", "draws"],
        group_cols,
    )
    threshold_stats = materialize(
        counts.filter("draws > 0").selectExpr(
            *group_cols,
            "draw_prob",
            "draws_so_far - draws AS draws_above",
            "draws_so_far AS draws_through",
            "forecasts_so_far - forecasts - draws_above AS others_above",
        )
    )
    ranked_draws = with_row_number(
        df.filter("is_draw = 1"), [F.desc("draw_prob"), "tie"], "rank", group_cols
    )

    groups = df.groupBy(*group_cols).agg(
        F.count("*").alias("forecasts"), F.sum("is_draw").alias("draws")
    )
    groups = groups.withColumns(
        {
            "seed": F.xxhash64(F.lit(seed), *group_cols),
            "known": F.array().cast("array<array<long>>"),
        }
    )
    for num_lookups in range(2):
        ranks = F.array_distinct(
            _replayed(num_lookups, num_resamples, target_recall).cast("array<long>")
        )
        lookup_keys = groups.repartition(
            get_task_count(df.sparkSession), *group_cols
        ).select(*group_cols, F.explode(ranks).alias("rank"))
        matched = ranked_draws.join(
            materialize(lookup_keys), [*group_cols, "rank"]
        ).join(threshold_stats, [*group_cols, "draw_prob"])
        new_stats = matched.groupBy(*group_cols).agg(
            F.collect_list(F.array(*RANK_STAT_COLUMNS)).alias("answers")
        )
        merged_stats = F.array_union("known", F.coalesce("answers", F.array()))
        groups = materialize(
            groups.join(new_stats, group_cols, "left")
            .withColumn("known", merged_stats)
            .drop("answers")
        )

    tail_size = int(num_resamples * (1 - confidence_level) / 2)
    edge_expr = "IF(threshold IS NULL, 0D, draw_precision - base_rate) AS edge"
    resampled = groups.withColumn(
        "edges", F.sort_array(_replayed(2, num_resamples, target_recall))
    )
    return resampled.join(
        compute_precision_at_recall(df, group_cols, target_recall), group_cols
    ).selectExpr(
        *group_cols,
        "forecasts",
        edge_expr,
        f"edges[{tail_size}] AS edge_low",
        f"edges[{num_resamples - 1 - tail_size}] AS edge_high",
        "edge_low > 0 AS beats_base_rate",
    )


def _replayed(num_lookups: int, num_resamples: int, target_recall: float) -> Column:
    """Return what ``resample_edges`` yields per group after ``num_lookups`` lookups in the ``known`` column."""

    def replay_group(
        seed: int, num_forecasts: int, num_draws: int, rank_stats: list[list[int]]
    ) -> np.ndarray:
        if not num_draws:
            return np.zeros(num_resamples)
        sampler = resample_edges(
            np.random.default_rng(seed % 2**64),
            num_forecasts,
            num_draws,
            num_resamples,
            target_recall,
        )
        lookup_table = np.array(sorted(rank_stats))
        yielded = next(sampler)
        for _ in range(num_lookups):
            yielded = sampler.send(
                lookup_table[np.searchsorted(lookup_table[:, 0], yielded)].T[1:]
            )
        return yielded

    def replay_batch(
        seeds: pa.Array,
        forecast_counts: pa.Array,
        draw_counts: pa.Array,
        rank_stats: pa.Array,
    ) -> pa.Array:
        groups = zip(seeds, forecast_counts, draw_counts, rank_stats)
        return pa.array(
            [replay_group(*(scalar.as_py() for scalar in group)) for group in groups],
            pa.list_(pa.float64()),
        )

    return F.arrow_udf(replay_batch, "array<double>").asNondeterministic()(
        "seed", "forecasts", "draws", "known"
    )


def resample_edges(
    rng: np.random.Generator,
    num_forecasts: int,
    num_draws: int,
    num_resamples: int,
    target_recall: float,
) -> Generator[np.ndarray, np.ndarray]:
    """Yield two rounds of rank lookups (one rank per resample), then the edge of each resample.

    After each lookup, the caller sends back the counts in ``RANK_STAT_COLUMNS`` for those ranks.
    A resample's draws are modelled as uniform positions between 0 and ``num_draws``, rounded up to a rank.
    """
    sampled_draws = rng.binomial(
        num_forecasts, num_draws / num_forecasts, num_resamples
    )
    num_positions = np.maximum(sampled_draws, 1)
    required_hits = (
        np.ceil(target_recall * num_positions).clip(1, num_positions).astype(np.int64)
    )
    crossing_position = num_draws * rng.beta(
        required_hits, num_positions - required_hits + 1
    ).clip(1e-300, 1 - 2**-52)
    draws_above, draws_through, non_draws_above = yield np.ceil(crossing_position)

    # Thresholds lie between distinct probabilities, so the nearest recall is just before or just after the crossing.
    hits_before = rng.binomial(required_hits - 1, draws_above / crossing_position)
    hits_after = required_hits + rng.binomial(
        num_positions - required_hits,
        (draws_through - crossing_position) / (num_draws - crossing_position),
    )
    use_after = np.abs(hits_after / num_positions - target_recall) <= np.abs(
        hits_before / num_positions - target_recall
    )

    # Among thresholds with equal recall, use the lowest, which flags every row above the resample's next draw.
    next_position = draws_through + (num_draws - draws_through) * rng.beta(
        1, np.maximum(num_positions - hits_after, 1)
    )
    *_, non_draws_above_next = yield np.minimum(
        np.maximum(np.ceil(next_position), draws_through + 1), num_draws
    )

    hits, non_draws = np.where(
        use_after, [hits_after, non_draws_above_next], [hits_before, non_draws_above]
    )
    flagged = hits + rng.binomial(
        num_forecasts - sampled_draws, non_draws / max(num_forecasts - num_draws, 1)
    )
    is_degenerate = (flagged == 0) | (hits >= sampled_draws)
    yield np.where(
        is_degenerate, 0, hits / np.maximum(flagged, 1) - sampled_draws / num_forecasts
    )
