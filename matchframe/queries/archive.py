"""Queries over the archive of downloaded results files."""

from pyspark.sql import DataFrame, SparkSession

from matchframe.operators.results import MATCH_COLUMNS
from matchframe.plans import archive
from matchframe.queries import inputs
from matchframe.session import new_scratch_folder
from matchframe.sources.result_files import current_downloads
from matchframe.sources.store import StoredTable
from matchframe.sources.tables import read_table

# The seasons that every configured league should have a file for.
EXPECTED_SEASONS = ("2122", "2223", "2324", "2425")


def current_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current download of each results file, with the league and season parsed from its name."""
    downloads = current_downloads(read_table(spark, data_dir, "result_files"))
    return downloads.select(
        "file_name",
        "download_id",
        "league",
        "season",
        "size_bytes",
        "attempts",
        "failures",
    )


def scan_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records of the current files, with columns mapped by header name."""
    reports_dir = inputs.new_reports_folder(spark)
    files = archive.open_archive(
        spark, inputs.stage_result_files(spark, data_dir, reports_dir), reports_dir
    )
    return files.records().drop("line_no", "line")


def ingest_results_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the current files and return the stored matches table."""
    reports_dir = inputs.new_reports_folder(spark)
    source = inputs.stage_result_files(spark, data_dir, reports_dir)
    return archive.ingest_archive(
        spark, source, new_scratch_folder(spark, "matches"), reports_dir
    )


def refresh_results_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the seasons covered by the current files and summarize the stored matches per league and season."""
    table = StoredTable(spark, new_scratch_folder(spark, "matches"))
    table.overwrite(inputs.matches(spark, data_dir).select(*MATCH_COLUMNS))
    return archive.refresh_seasons(
        archive.current_files(read_table(spark, data_dir, "result_files")), table.path
    )


def reconcile_results_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current files with the stored table, match by match, for the seasons they would overwrite."""
    reports_dir = inputs.new_reports_folder(spark)
    files = archive.open_archive(
        spark, inputs.stage_result_files(spark, data_dir, reports_dir), reports_dir
    )
    return archive.reconcile(files, inputs.matches(spark, data_dir))


def archive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the header names of the current files to detect schema drift."""
    return archive.current_files(
        read_table(spark, data_dir, "result_files")
    ).column_profile()


def archive_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which expected leagues and seasons are loaded, and why the others are missing."""
    leagues, downloads = (
        read_table(spark, data_dir, table) for table in ("leagues", "result_files")
    )
    return archive.coverage(
        leagues, EXPECTED_SEASONS, downloads, inputs.matches(spark, data_dir)
    )


def export_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored matches as CSV files and read them back."""
    export_dir = new_scratch_folder(spark, "export")
    archive.export_matches(inputs.matches(spark, data_dir), export_dir)
    return archive.read_export(spark, export_dir)
