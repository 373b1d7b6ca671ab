"""Evaluation metrics for draw probabilities. Accuracy is omitted because never predicting a draw scores about 75%.

Every function reads ``draw_prob`` and ``is_draw``, and aggregates by ``group_cols`` or over all rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.functions.losses import log_loss, squared_error
from matchframe.operators.ordering import with_running_sums
from matchframe.operators.skew import salted_join
from matchframe.session import materialize

TARGET_RECALL = 0.3


def mean_loss_aggregates(probability_col: str = "draw_prob") -> list[Column]:
    """Return the ``log_loss`` and ``brier`` aggregate expressions, which ignore null probabilities."""
    probability = F.col(probability_col)
    label = F.col("is_draw")
    return [
        F.avg(log_loss(probability, label)).alias("log_loss"),
        F.avg(squared_error(probability, label)).alias("brier"),
    ]


def compute_losses(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the forecast count, base rate, log loss and Brier score."""
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("forecasts"),
        F.avg("is_draw").alias("base_rate"),
        *mean_loss_aggregates(),
    )


def count_by_probability(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count ``forecasts`` and ``draws`` per distinct probability."""
    return df.groupBy(*group_cols, "draw_prob").agg(
        F.count("*").alias("forecasts"), F.sum("is_draw").alias("draws")
    )


def compute_reliability(
    df: DataFrame, group_cols: Sequence[str] = (), num_bins: int = 10
) -> DataFrame:
    """Compute the mean predicted probability and observed draw rate in equal-width bins."""
    return df.groupBy(
        *group_cols,
        F.expr(f"int(least(floor(draw_prob * {num_bins}), {num_bins - 1})) AS bin_no"),
    ).agg(
        F.count("*").alias("forecasts"),
        F.sum("is_draw").alias("draws"),
        F.avg("draw_prob").alias("mean_prob"),
        F.avg("is_draw").alias("draw_rate"),
    )


def compute_precision_recall_curve(
    df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute precision and recall at each distinct probability threshold, plus a final point with no predicted positives."""
    counts = count_by_probability(df, group_cols).withColumn("points", F.lit(1))
    cumulative_counts = with_running_sums(
        counts, ["draw_prob"], ["points", "forecasts", "draws"], group_cols
    )
    threshold_point = """struct(points_so_far AS point_no, draw_prob AS threshold,
        forecasts_total - forecasts_so_far + forecasts AS flagged, draws_total - draws_so_far + draws AS hits)"""
    final_point = "struct(points_total + 1 AS point_no, double(NULL) AS threshold, 0L AS flagged, 0L AS hits)"
    points = cumulative_counts.selectExpr(
        *group_cols,
        "draws_total",
        "draws_total / forecasts_total AS base_rate",
        f"inline(IF(points_so_far < points_total, array({threshold_point}), array({threshold_point}, {final_point})))",
    )
    return points.selectExpr(
        *group_cols,
        "point_no",
        "threshold",
        "flagged",
        "hits",
        "coalesce(try_divide(hits, flagged), 1D) AS draw_precision",
        "IF(flagged = 0, 0D, coalesce(try_divide(hits, draws_total), 1D)) AS draw_recall",
        "base_rate",
    )


def compute_precision_at_recall(
    df: DataFrame, group_cols: Sequence[str] = (), target_recall: float = TARGET_RECALL
) -> DataFrame:
    """The point of the curve whose recall is nearest the target; ties go to the lowest threshold."""
    metric_cols = ["threshold", "draw_precision", "draw_recall", "base_rate"]
    nearest_point = F.min(
        F.struct(F.abs(F.col("draw_recall") - target_recall), "point_no", *metric_cols)
    ).alias("point")
    return (
        compute_precision_recall_curve(df, group_cols)
        .groupBy(*group_cols)
        .agg(nearest_point)
        .select(*group_cols, *(f"point.{name}" for name in metric_cols))
    )


def estimate_precision_at_recall(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """Estimate the threshold for the target recall with a quantile sketch and compute its exact precision, avoiding a sort.

    Groups with no draws have no threshold and are omitted.
    """
    df = materialize(df.select(*group_cols, id_col, "draw_prob", "is_draw"))
    approx_threshold = F.percentile_approx(
        "draw_prob", 1 - target_recall, 10_000
    ).alias("threshold")
    thresholds = df.filter("is_draw = 1").groupBy(*group_cols).agg(approx_threshold)
    true_positives = "count_if(draw_prob >= threshold AND is_draw = 1)"
    return (
        salted_join(df, thresholds, group_cols, id_col)
        .groupBy(*group_cols, "threshold")
        .agg(
            F.expr("count(*) AS forecasts"),
            F.expr("sum(is_draw) AS draws"),
            F.expr(f"{true_positives} / sum(is_draw) AS draw_recall"),
            F.expr(
                f"{true_positives} / count_if(draw_prob >= threshold) AS draw_precision"
            ),
        )
    )
