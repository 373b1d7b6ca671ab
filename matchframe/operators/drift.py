"""Feature drift between the model's training data and the fixtures being scored."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.operators.features import feature_values
from matchframe.operators.ordering import with_running_sums
from matchframe.session import create_local_dataframe, materialize
from matchframe.settings import FeatureSettings

# Values within this tolerance differ only by floating-point noise and are treated as equal.
FLOAT_TOLERANCE = 1e-9
DATASET_NAMES = ("usable", "scoring")


def feature_drift(
    training_df: DataFrame,
    scoring_df: DataFrame,
    features: Sequence[str],
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Return each feature's row count and mean per dataset, and the exact two-sample Kolmogorov-Smirnov ``distance``.

    Uses the values the model would see, including imputed ones. Rows are aggregated by distinct
    value before sorting. If a dataset is empty, its mean and the distance are null.
    """
    training_values, scoring_values = (
        feature_values(
            df.withColumn("scored", F.lit(is_scoring)), "scored", features, settings
        )
        for df, is_scoring in ((training_df, False), (scoring_df, True))
    )
    count_exprs = (
        "count_if(NOT scored) AS usable",
        "count_if(scored) AS scoring",
        "count_if(filled) AS filled",
    )
    value_counts = materialize(
        training_values.union(scoring_values)
        .groupBy("feature_no", "feature_value")
        .agg(*map(F.expr, count_exprs))
    )
    stats = value_counts.groupBy("feature_no").agg(
        *(F.sum(name).alias(f"{name}_rows") for name in (*DATASET_NAMES, "filled")),
        *(
            F.expr(
                f"try_divide(sum({name} * feature_value), sum({name})) AS {name}_mean"
            )
            for name in DATASET_NAMES
        ),
    )

    # Compare the two empirical CDFs at a probe point just above each value.
    stack_expr = f"""stack(2, feature_value, false, usable, scoring, feature_value + {FLOAT_TOLERANCE}D, true, 0L, 0L)
        AS (position, is_probe, usable, scoring)"""
    with_probes = value_counts.selectExpr("feature_no", stack_expr)
    cumulative_counts = with_running_sums(
        with_probes, ["position", "is_probe"], DATASET_NAMES, ["feature_no"]
    )
    cdf_diff = "abs(try_divide(usable_so_far, usable_total) - try_divide(scoring_so_far, scoring_total))"
    distances = (
        cumulative_counts.filter("is_probe")
        .groupBy("feature_no")
        .agg(F.expr(f"max({cdf_diff}) AS distance"))
    )

    feature_rows = [
        {"feature_name": name, "feature_no": feature_no}
        for feature_no, name in enumerate(features, 1)
    ]
    feature_index = create_local_dataframe(
        training_df.sparkSession, feature_rows, "feature_name string, feature_no int"
    )
    report = feature_index.join(
        stats.join(distances, "feature_no"), "feature_no", "left"
    )
    return report.fillna(0, stats.columns[1:4]).select(
        "feature_name", *stats.columns, "distance"
    )
