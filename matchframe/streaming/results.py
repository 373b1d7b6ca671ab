"""Streaming jobs that incrementally update tables from match results, including late-arriving data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from matchframe.operators.features import (
    MARKET_FEATURE,
    training_table,
    with_market_probability,
)
from matchframe.operators.history import (
    GAME_COLUMNS,
    PLAYED_MATCH_COLUMNS,
    TOTAL_MEASURES,
    build_form_exprs,
    latest_first_order,
    explode_team_games,
)
from matchframe.operators.ordering import top_n_per_group
from matchframe.operators.results import clean_matches
from matchframe.plans.archive import ARCHIVE_COLUMNS, file_matches
from matchframe.plans.training import update_training_table
from matchframe.session import materialize
from matchframe.settings import FeatureSettings
from matchframe.sources.result_files import (
    ResultFiles,
    current_downloads,
    texts_of,
    with_match_ids,
)
from matchframe.sources.store import StoredTable
from matchframe.sources.team_index import TeamIndex
from matchframe.streaming.batches import each_batch


def stream_downloads(downloads_df: DataFrame, output_dir: str) -> DataStreamWriter:
    """Maintain the ``files`` table (the current download per file name) and the ``matches`` parsed from those files."""
    files_table = StoredTable(
        downloads_df.sparkSession, f"{output_dir}/files", ["file_name"], ordered=True
    )
    matches_table = StoredTable(
        downloads_df.sparkSession, f"{output_dir}/matches", ["file_name"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = current_downloads(batch_df).select(
            "file_name", "fetched_at", "download_id"
        )
        if files_table.exists():
            existing_df = files_table.lookup(batch_df).selectExpr(
                "file_name", "struct(fetched_at, download_id) AS standing"
            )
            joined_df = updates_df.join(existing_df, "file_name", "left")
            updates_df = joined_df.filter(
                "standing IS NULL OR struct(fetched_at, download_id) > standing"
            ).drop("standing")
        updates_df = materialize(updates_df)
        result_files = ResultFiles.from_texts(texts_of(updates_df, batch_df))
        records_df = materialize(result_files.records().drop("line"))
        matches_df = file_matches(records_df)
        agg_exprs = [
            "count(*) AS matches",
            "sum(is_draw) AS draws",
            "max(match_date) AS last_date",
        ]
        file_stats_df = (
            updates_df.join(
                records_df.groupBy("file_name").agg(F.count("*").alias("records")),
                "file_name",
                "left",
            )
            .join(
                matches_df.groupBy("file_name").agg(*map(F.expr, agg_exprs)),
                "file_name",
                "left",
            )
            .join(result_files.lengths(), "file_name", "left")
        )
        matches_table.upsert(matches_df, batch_id, keys=updates_df)
        files_table.upsert(file_stats_df.fillna(0), batch_id)

    return each_batch(downloads_df, output_dir, process_batch)


def read_streamed_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the matches written by ``stream_downloads``, with the same IDs that batch ingestion would assign."""
    files_df, matches_df = (
        StoredTable(spark, f"{archive_dir}/{name}").read()
        for name in ("files", "matches")
    )
    return with_match_ids(
        matches_df, files_df.select("file_name", "line_count")
    ).select(*ARCHIVE_COLUMNS)


def stream_team_state(
    records_df: DataFrame,
    output_dir: str,
    matchday: date,
    settings: FeatureSettings = FeatureSettings(),
) -> DataStreamWriter:
    """Maintain the ``teams`` table of each team's form and totals for a fixture on ``matchday``.

    Each row stores the team's recent games and running totals, which is all the state later batches need.
    """
    teams_table = StoredTable(
        records_df.sparkSession, f"{output_dir}/teams", ["team"], ordered=True
    )
    in_lookback_window = (
        f"match_date >= date_sub(DATE '{matchday}', {settings.span_days})"
    )
    measure_exprs = [
        f"IF({in_lookback_window}, {expr}, 0) AS {name}"
        for name, expr in TOTAL_MEASURES.items()
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        games_df = explode_team_games(batch_df).select("team", *GAME_COLUMNS)
        measures_df = games_df.selectExpr("team", *measure_exprs)
        if teams_table.exists():
            previous_state_df = materialize(teams_table.lookup(games_df))
            games_df = games_df.unionByName(
                previous_state_df.selectExpr("team", "inline(last_games)")
            )
            measures_df = measures_df.unionByName(
                previous_state_df.select(*measures_df.columns)
            )
        recent_games_by_team = top_n_per_group(
            games_df, ["team"], latest_first_order(), settings.form_games, "place"
        ).groupBy("team")
        last_games = F.collect_list(F.struct(*GAME_COLUMNS)).alias("last_games")
        form_df = recent_games_by_team.agg(
            F.max("match_date").alias("last_played"), last_games
        )
        totals_df = measures_df.groupBy("team").agg(
            *(F.sum(name).alias(name) for name in TOTAL_MEASURES)
        )
        teams_table.upsert(
            form_df.selectExpr("*", *build_form_exprs("last_games", settings)).join(
                totals_df.hint("merge"), "team"
            ),
            batch_id,
        )

    return each_batch(
        clean_matches(records_df).filter(F.col("match_date") < matchday),
        output_dir,
        process_batch,
    )


def stream_training_table(
    records_df: DataFrame,
    output_dir: str,
    settings: FeatureSettings = FeatureSettings(),
) -> DataStreamWriter:
    """Maintain ``matches`` (all results so far, indexed by team) and the ``training`` table derived from them.

    Each batch reads the matches of its own teams, whose training rows may change, and those of their opponents.
    Every match is sorted and stored once per team, so only the columns needed for training rows are kept.
    """
    team_index = TeamIndex(records_df.sparkSession, f"{output_dir}/matches")
    target_table = StoredTable(
        records_df.sparkSession, f"{output_dir}/training", ["match_id"], ordered=True
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        team_index.append(batch_df, batch_id)
        if target_table.exists():
            history_df = team_index.matches_of(team_index.matches_of(batch_df))
            update_training_table(
                history_df, batch_df, target_table.path, settings, batch_id
            )
        else:
            target_table.upsert(training_table(batch_df, settings), batch_id)

    return each_batch(
        with_market_probability(clean_matches(records_df)).select(
            *PLAYED_MATCH_COLUMNS, MARKET_FEATURE
        ),
        output_dir,
        process_batch,
    )


def stream_weekly_draw_rate(records_df: DataFrame, output_dir: str) -> DataStreamWriter:
    """Maintain the ``weeks`` table of draw rates per league and week (from Monday). Late results update their match week."""
    weeks_table = StoredTable(
        records_df.sparkSession, f"{output_dir}/weeks", ["league", "week_start"]
    )
    rates_df = (
        clean_matches(records_df)
        .groupBy("league", F.trunc("match_date", "week").alias("week_start"))
        .agg(
            F.count("*").alias("matches"),
            F.sum("is_draw").alias("draws"),
            F.avg("is_draw").alias("draw_rate"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    return each_batch(rates_df, output_dir, weeks_table.upsert).outputMode("update")
