"""CLI entry point: ``python -m matchframe <job> ...``. Each job is also a function in ``matchframe.plans``."""

import argparse
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from matchframe.model.saving import ModelShelf
from matchframe.operators.results import compute_baseline_draw_rate
from matchframe.plans import archive, release, training
from matchframe.plans.matchday import run_matchday
from matchframe.plans.promotion import promote_model
from matchframe.session import build_session, new_scratch_folder, temporary_scratch
from matchframe.settings import ModelSettings, TierPlan, TreeSettings
from matchframe.sources.store import StoredTable

PATH_ARGS = {
    "results": "a folder of results CSV files, or one such file",
    "matches": "the stored match table",
    "model": "the folder of the saved model",
    "fixtures": "a folder of fixture lists named <board_id>.json, or one .json file",
    "releases": "a folder of release documents named <board_id>.json, or one .json file",
    "picks": "the stored table of ranked picks",
    "export": "the folder of the CSV export",
    "work": "the folder that belongs to this matchday",
}

# Mutually exclusive input options for jobs that need match history.
HISTORY_ARGS = ("matches", "results")

MAX_PRINTED_PICKS = 20


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest results CSV files into the match table."""
    print(
        f"{archive.ingest_archive(spark, args.results, args.matches, args.reports).count()} matches stored"
    )


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the matches as CSV files."""
    archive.export_matches(_load_match_history(spark, args), args.export)
    print(f"Exported to {args.export}")


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train, evaluate and save the model."""
    training.train_model(
        _load_match_history(spark, args), args.model, _build_model_settings(args)
    ).show(vertical=True)


def promote(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retrain on matches before the cut-off date and promote the new model if it does better on the later ones."""
    promote_model(
        _load_match_history(spark, args),
        args.cut_off,
        args.model,
        _build_model_settings(args),
    )
    print(f"Version {ModelShelf(spark, args.model).serving.number} serves")


def rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back to an earlier model version without retraining."""
    print(
        f"Version {ModelShelf(spark, args.model).roll_back(args.to_version).number} serves"
    )


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score, explain and rank every listed fixture without publishing, and print the first few."""
    matches = _load_match_history(spark, args)
    picks_table = StoredTable(spark, args.picks)
    _, entries = release.open_fixture_lists(spark, args.fixtures, args.reports)
    picks = release.score_picks(
        entries, matches, compute_baseline_draw_rate(matches), args.model, args.reports
    )
    picks_table.overwrite(release.ranked_report(picks))
    for row in (
        picks_table.read().orderBy("board_id", "board_rank").take(MAX_PRINTED_PICKS)
    ):
        print(
            f"{row.headline}, {row.edge_text}", *row.reasons.split("\n"), sep="\n    "
        )


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the fixture lists and publish their picks up to the given tier."""
    boards = release.publish_release(
        _load_match_history(spark, args),
        args.tier,
        args.clock,
        fixtures_dir=args.fixtures,
        releases_dir=args.releases,
        model_dir=args.model,
        reports_dir=args.reports,
    )
    print(f"{boards.count()} boards published")


def matchday(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest and train if not already done for this matchday, then score and publish up to the given tier."""
    boards = run_matchday(
        spark,
        {args.tier: args.clock},
        results_dir=args.results,
        fixtures_dir=args.fixtures,
        releases_dir=args.releases,
        work_dir=args.work,
        settings=_build_model_settings(args),
    )
    print(f"{boards.count()} boards published")


JOBS = {
    ingest: ("results", "matches"),
    export: (HISTORY_ARGS, "export"),
    train: (HISTORY_ARGS, "model"),
    promote: (HISTORY_ARGS, "model"),
    rollback: ("model",),
    score: (HISTORY_ARGS, "model", "fixtures", "picks"),
    publish: (HISTORY_ARGS, "model", "fixtures", "releases"),
    matchday: ("results", "fixtures", "releases", "work"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="matchframe", description="Football results in, draw picks out."
    )
    subparsers = parser.add_subparsers(required=True)
    for job, path_args in JOBS.items():
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job, reports=None)
        for path_arg in path_args:
            is_exclusive = path_arg == HISTORY_ARGS
            group = (
                subparser.add_mutually_exclusive_group(required=True)
                if is_exclusive
                else subparser
            )
            for name in path_arg if is_exclusive else [path_arg]:
                group.add_argument(
                    f"--{name}",
                    required=not is_exclusive,
                    metavar="PATH",
                    help=PATH_ARGS[name],
                )
        if "work" not in path_args:
            subparser.add_argument(
                "--reports",
                metavar="PATH",
                help="where rejected files and records are listed",
            )
        if job in (train, promote, matchday):
            subparser.add_argument(
                "--trees",
                type=int,
                default=TreeSettings.trees,
                help="trees per member of the model",
            )
            subparser.add_argument(
                "--rows-per-task",
                type=int,
                default=TreeSettings.rows_per_task,
                help="training rows that a task holds",
            )
        if job is promote:
            subparser.add_argument(
                "--cut-off",
                type=date.fromisoformat,
                required=True,
                help="the first day not fitted",
            )
        if job is rollback:
            subparser.add_argument(
                "--to-version", type=int, help="by default the one that served before"
            )
        if "releases" in path_args:
            subparser.add_argument(
                "--tier",
                type=int,
                required=True,
                choices=[int(key) for key in TierPlan().keys],
            )
            subparser.add_argument(
                "--clock",
                type=datetime.fromisoformat,
                default=datetime.now(UTC),
                help="ISO 8601, with an offset",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("matchframe").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    args.reports = args.reports or new_scratch_folder(spark, "reports")
    with temporary_scratch(spark):
        args.job(spark, args)


def _build_model_settings(args: argparse.Namespace) -> ModelSettings:
    return ModelSettings(
        trees=TreeSettings(trees=args.trees, rows_per_task=args.rows_per_task)
    )


def _load_match_history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.matches:
        return StoredTable(spark, args.matches).read()
    return archive.ingest_archive(
        spark, args.results, new_scratch_folder(spark, "matches"), args.reports
    )


if __name__ == "__main__":
    main()
