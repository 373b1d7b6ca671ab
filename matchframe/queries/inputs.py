"""Input loaders and staging helpers shared by several queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from matchframe.model.dataset import Dataset
from matchframe.model.saving import save_model
from matchframe.operators.features import (
    build_fixture_features,
    with_market_probability,
)
from matchframe.operators.fixtures import (
    filter_accepted_fixtures,
    filter_rated_fixtures,
)
from matchframe.operators.picks import build_picks, with_draw_probability
from matchframe.operators.results import (
    MATCH_COLUMNS,
    compute_baseline_draw_rate,
    clean_matches,
)
from matchframe.plans.archive import land_downloads
from matchframe.session import new_scratch_folder, temporary_scratch
from matchframe.settings import ModelSettings
from matchframe.sources.documents import read_documents, write_documents
from matchframe.sources.tables import read_table

# Fixed run timestamp for the releases that these queries produce.
DEFAULT_RUN_TIME = datetime(2025, 6, 1, 12, tzinfo=UTC)


def matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_matches(read_table(spark, data_dir, "match_results")).select(
        *MATCH_COLUMNS, "loaded_at"
    )


def load_accepted_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_accepted_fixtures(read_table(spark, data_dir, "fixtures"))


def load_rated_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_draw_probability(
        filter_rated_fixtures(read_table(spark, data_dir, "fixtures"))
    )


def load_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fixtures").select("board_id")


def load_supplier_picks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, float | None]:
    """Return the rated fixtures as picks with explanations, and the baseline draw rate used to compute their edge."""
    history_df = matches(spark, data_dir)
    baseline = compute_baseline_draw_rate(history_df)
    return (
        build_picks(
            build_fixture_features(
                with_market_probability(load_rated_fixtures(spark, data_dir)),
                history_df,
            ),
            baseline,
        ),
        baseline,
    )


def new_reports_folder(spark: SparkSession) -> str:
    return new_scratch_folder(spark, "reports")


def stage_result_files(spark: SparkSession, data_dir: str, reports_dir: str) -> str:
    """Write the current download of each results file to a new folder and return its path."""
    folder = new_scratch_folder(spark, "results")
    land_downloads(read_table(spark, data_dir, "result_files"), folder, reports_dir)
    return folder


def stage_documents(spark: SparkSession, data_dir: str, table: str) -> str:
    """Write a table's JSON documents to a new folder, one file per board, and return its path."""
    folder = new_scratch_folder(spark, table)
    write_documents(read_table(spark, data_dir, table), folder)
    return folder


def documents(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stage a table's JSON documents as files and read them back."""
    return read_documents(
        spark, stage_documents(spark, data_dir, table), new_reports_folder(spark)
    )


def stage_model(spark: SparkSession, data_dir: str, settings: ModelSettings) -> str:
    """Train a model on the stored results, save it to a new folder and return its path."""
    folder = new_scratch_folder(spark, "model")
    with temporary_scratch(spark):
        save_model(spark, Dataset.of(matches(spark, data_dir), settings).fit(), folder)
    return folder
