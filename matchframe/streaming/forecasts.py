"""Streaming evaluation of forecasts against match results, which may arrive in either order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from matchframe.functions.losses import log_loss, squared_error
from matchframe.operators.forecasts import settle, filter_valid_forecasts
from matchframe.operators.results import clean_matches
from matchframe.session import materialize
from matchframe.sources.store import StoredTable
from matchframe.streaming.batches import each_batch

MONTH_KEY = ["forecaster", "month_start"]
SUM_COLUMNS = ("forecasts", "draws", "log_loss_sum", "squared_error_sum")


def stream_forecast_losses(
    forecasts_df: DataFrame, records_df: DataFrame, output_dir: str
) -> DataStreamWriter:
    """Maintain the ``months`` table of losses per forecaster and match month.

    A forecast is settled in the first micro-batch in which both it and its result are available. The delay
    between them is unbounded, so both streams are persisted, in the ``forecasts`` and ``results`` tables.
    Both tables are keyed by match, which also co-locates duplicate forecasts for deduplication.
    """
    spark = forecasts_df.sparkSession
    forecasts_table = StoredTable(
        spark, f"{output_dir}/forecasts", ["match_id"], ordered=True
    )
    results_table = StoredTable(
        spark, f"{output_dir}/results", ["match_id"], ordered=True
    )
    months_table = StoredTable(spark, f"{output_dir}/months", MONTH_KEY, ordered=True)
    results_df = clean_matches(records_df).select("match_id", "match_date", "is_draw")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_results_df = batch_df.filter("is_draw IS NOT NULL").select(
            *results_df.columns
        )
        new_forecasts_df = filter_valid_forecasts(
            batch_df.select(*forecasts_df.columns)
        )
        results_table.append(new_results_df, batch_id)
        if forecasts_table.exists():
            existing_forecasts_df = forecasts_table.near(new_forecasts_df)
            new_forecasts_df = materialize(
                new_forecasts_df.join(existing_forecasts_df, "forecast_id", "left_anti")
            )
        settled_df = settle(new_forecasts_df, results_table.near(new_forecasts_df))
        if forecasts_table.exists():
            settled_df = settled_df.unionByName(
                settle(forecasts_table.near(new_results_df), new_results_df)
            )
        months_table.upsert(_update_monthly_sums(settled_df, months_table), batch_id)
        forecasts_table.append(new_forecasts_df, batch_id)

    return each_batch(
        forecasts_df.unionByName(results_df, allowMissingColumns=True),
        output_dir,
        process_batch,
    )


def _update_monthly_sums(settled_df: DataFrame, months_table: StoredTable) -> DataFrame:
    """Add newly settled forecasts to the stored monthly sums and return the affected rows."""
    probability = F.col("draw_prob")
    label = F.col("is_draw")
    totals_df = settled_df.groupBy(
        "forecaster", F.trunc("match_date", "month").alias("month_start")
    ).agg(
        F.count("*").alias("forecasts"),
        F.sum(label).alias("draws"),
        F.sum(log_loss(probability, label)).alias("log_loss_sum"),
        F.sum(squared_error(probability, label)).alias("squared_error_sum"),
    )
    if months_table.exists():
        delta_df = materialize(totals_df)
        combined_df = delta_df.union(
            months_table.lookup(delta_df).select(*delta_df.columns)
        )
        totals_df = combined_df.groupBy(*MONTH_KEY).agg(
            *(F.sum(name).alias(name) for name in SUM_COLUMNS)
        )
    return totals_df.selectExpr(
        "*",
        "draws / forecasts AS base_rate",
        "log_loss_sum / forecasts AS log_loss",
        "squared_error_sum / forecasts AS brier",
    )
