"""Fixture validation, league inference and cold-start reporting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.functions.dates import iso_date
from matchframe.operators.history import (
    TEAM_DAY_KEY,
    join_both_teams,
    explode_fixture_sides,
)
from matchframe.operators.results import HAS_TEAMS
from matchframe.settings import FeatureSettings

IS_RATED_SQL = "coalesce(status = 'ok' AND feed_prob BETWEEN 0 AND 1, false)"


def with_status(fixtures: DataFrame) -> DataFrame:
    """Add ``match_date`` and a ``status`` of 'no_team', 'bad_date' or 'ok'. Unknown teams and past dates are valid."""
    status = f"CASE WHEN ({HAS_TEAMS}) IS NOT TRUE THEN 'no_team' WHEN match_date IS NULL THEN 'bad_date' ELSE 'ok' END"
    return fixtures.withColumn("match_date", iso_date(F.col("date_text"))).withColumn(
        "status", F.expr(status)
    )


def filter_accepted_fixtures(fixtures: DataFrame) -> DataFrame:
    """Return the fixtures that can be scored."""
    return with_status(fixtures).filter(f"{HAS_TEAMS} AND match_date IS NOT NULL")


def filter_rated_fixtures(fixtures: DataFrame) -> DataFrame:
    """Return accepted fixtures with a valid ``feed_prob``, renamed to ``raw_probability``."""
    rated = filter_accepted_fixtures(fixtures).filter("feed_prob BETWEEN 0 AND 1")
    return rated.withColumnRenamed("feed_prob", "raw_probability")


def filter_rejected_fixtures(fixtures: DataFrame) -> DataFrame:
    """Return the fixtures that can't be scored, with the rejection reason in ``status``."""
    return with_status(fixtures).filter("status <> 'ok'")


def require_valid_fixtures(fixtures: DataFrame) -> None:
    """Raise ``ValueError`` with an example invalid row if any fixture can't be scored."""
    invalid_row = (
        filter_rejected_fixtures(fixtures)
        .select("status", "home", "away", "date_text")
        .first()
    )
    if invalid_row:
        status, home, away, date_text = invalid_row
        raise ValueError(
            f"Invalid fixture ({status}): {home!r} against {away!r} on {date_text!r}."
        )


def with_league(fixtures: DataFrame, matches: DataFrame) -> DataFrame:
    """Add the ``league`` both teams last played in before the fixture date; null if they differ or one has none."""
    played = explode_fixture_sides(
        matches.filter("league IS NOT NULL"),
        "struct(match_date, match_id, league) AS game",
    )
    sides = played.unionByName(
        explode_fixture_sides(fixtures), allowMissingColumns=True
    )
    team_days = sides.groupBy(*TEAM_DAY_KEY).agg(
        F.max("game").alias("game"), F.expr("any(game IS NULL) AS asks")
    )
    past_window = "OVER (PARTITION BY team ORDER BY match_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    latest_leagues = (
        team_days.selectExpr(
            *TEAM_DAY_KEY, "asks", f"(max(game) {past_window}).league AS league"
        )
        .filter("asks")
        .drop("asks")
    )
    joined = fixtures.join(
        join_both_teams(fixtures, "fixture_id", latest_leagues, ["match_date"]),
        "fixture_id",
        "left",
    )
    return joined.select(
        *fixtures.columns,
        F.expr("IF(home_league = away_league, home_league, NULL) AS league"),
    )


def build_cold_start_report(
    team_states: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Report the teams whose fixtures would be scored with less history than training requires.

    A side is "unknown" if it has no history, "dormant" if it has no recent games, and "thin" if it
    has fewer recent games than the warm-up threshold.
    """
    per_team = team_states.groupBy("team").agg(
        F.expr("count(*) AS sides"),
        F.expr("count_if(form_games = 0) AS unknown_sides"),
        F.expr("count_if(form_games > 0 AND games_played = 0) AS dormant_sides"),
        F.expr(
            f"count_if(games_played > 0 AND games_played < {settings.warmup_games}) AS thin_sides"
        ),
        F.expr(
            f"min(match_date) FILTER (WHERE games_played < {max(settings.warmup_games, 1)}) AS first_date"
        ),
    )
    return per_team.filter("first_date IS NOT NULL")
