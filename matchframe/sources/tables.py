"""Schemas, schema validation, and batch and streaming readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.sources.files import escape_glob

SCHEMAS = {
    "match_results": (
        "match_id bigint, league string, season string, date_text string, home string, away string, "
        "home_goals int, away_goals int, outcome string, odds_home double, odds_draw double, "
        "odds_away double, loaded_at timestamp"
    ),
    "result_files": "download_id bigint, file_name string, fetched_at timestamp, http_status int, csv_text string",
    "leagues": "league string, league_code string",
    "fixtures": (
        "fixture_id bigint, board_id bigint, home string, away string, date_text string, odds_home double, "
        "odds_draw double, odds_away double, feed_prob double, listed_at timestamp"
    ),
    "fixture_files": "board_id bigint, json_text string",
    "forecasts": "forecast_id bigint, match_id bigint, forecaster string, draw_prob double, issued_at timestamp",
    "release_files": "board_id bigint, json_text string",
    "release_runs": "run_id bigint, board_id bigint, run_at timestamp, up_to_tier int",
}

NUMERIC_TYPE_FAMILIES = ({"tinyint", "smallint", "int", "bigint"}, {"float", "double"})


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate ``df`` against the table's schema and cast numeric columns to the declared types. Keep extra columns."""
    actual_types = dict(df.dtypes)
    expected_types = dict(column.split() for column in SCHEMAS[table].split(","))
    mismatches = {
        name: dtype
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    }
    errors = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'absent')}"
        for name, dtype in mismatches.items()
        if not any(
            {dtype, actual_types.get(name)} <= family
            for family in NUMERIC_TYPE_FAMILIES
        )
    ]
    if errors:
        raise ValueError(f"Not a {table} table: {'; '.join(errors)}.")
    return df.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in mismatches.items()}
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a single file or a directory."""
    return conform_to_schema(
        spark.read.parquet(escape_glob(f"{data_dir}/{table}.parquet")), table
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` as a stream that picks up new Parquet files."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The streaming file source only accepts a single file if the path is a glob, hence the braces.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{table}.parquet}}")
