"""Build a preview of a new season, with each league playing a double round robin."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.operators.features import build_fixture_features
from matchframe.operators.history import explode_fixture_sides
from matchframe.operators.ordering import with_running_sums
from matchframe.session import materialize, get_task_count

TEAMS_PER_TILE = 256


def build_season_preview(
    matches: DataFrame, last_season: str, opening_day: date
) -> DataFrame:
    """Generate all fixtures between each league's ``last_season`` teams, with features as of ``opening_day``."""
    last_season_matches = matches.filter(F.col("season") == last_season).filter(
        "league IS NOT NULL"
    )
    teams = (
        explode_fixture_sides(last_season_matches, "league")
        .select("league", "team")
        .distinct()
    )
    fixtures = materialize(generate_round_robin(teams))
    return build_fixture_features(
        fixtures.withColumn("match_date", F.lit(opening_day)),
        matches,
        key=fixtures.columns,
    )


def generate_round_robin(
    teams: DataFrame, teams_per_tile: int = TEAMS_PER_TILE
) -> DataFrame:
    """Expand a league's n ``(league, team)`` rows into the n * (n - 1) fixtures of a double round robin.

    The output is inherently quadratic. The self-join is split into square tiles distributed across all
    tasks, so no join key produces more than ``teams_per_tile`` squared rows, regardless of league size.
    Extra team columns are passed through as ``home_<name>`` and ``away_<name>``.
    """
    extra_cols = [name for name in teams.columns if name not in ("league", "team")]
    home_exprs, away_exprs = (
        [f"team AS {side}", *(f"{name} AS {side}_{name}" for name in extra_cols)]
        for side in ("home", "away")
    )
    numbered_teams = with_running_sums(
        teams.withColumn("teams", F.lit(1)), ["team"], ["teams"], ["league"]
    )
    tile_index_sql = f"(teams_so_far - 1) DIV {teams_per_tile}"
    all_tiles_sql = f"explode(sequence(0, (teams_total - 1) DIV {teams_per_tile}))"
    home_teams = numbered_teams.selectExpr(
        "league",
        *home_exprs,
        f"{tile_index_sql} AS tile_row",
        f"{all_tiles_sql} AS tile_column",
    )
    away_teams = numbered_teams.selectExpr(
        "league",
        *away_exprs,
        f"{tile_index_sql} AS tile_column",
        f"{all_tiles_sql} AS tile_row",
    )
    tile_key = ["league", "tile_row", "tile_column"]
    team_pairs = home_teams.repartition(
        get_task_count(teams.sparkSession), *tile_key
    ).join(away_teams.hint("merge"), tile_key)
    return team_pairs.filter("home <> away").drop("tile_row", "tile_column")
