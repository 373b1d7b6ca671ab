"""Project each league's final table from current points and the outcome probabilities of unplayed fixtures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.functions.evaluation import pushdown_barrier
from matchframe.operators.history import explode_team_games
from matchframe.operators.ordering import with_running_sums
from matchframe.operators.season_preview import generate_round_robin
from matchframe.operators.team_graph import fit_team_strengths
from matchframe.session import materialize

# Expected goals are clipped to these bounds so that the probability of exceeding MAX_GOALS is below 1e-19.
LEAST_MEAN, GREATEST_MEAN = 0.3, 10.0
MAX_GOALS = 50

# A team outranks another only if it leads by more than this many projected points.
POINTS_TIE_TOLERANCE = 1e-4


def project_tables(matches: DataFrame, season: str, min_games: int = 3) -> DataFrame:
    """Project points, remaining draws and final position per league and team with at least ``min_games`` in ``season``.

    Assumes a double round robin, where fixtures missing from the season's matches are still to be played.
    Goals are independent Poisson variables. A team's mean is its attack times the opponent's defence,
    both fitted on all matches, times the overall mean of home or away goals.
    """
    played = materialize(
        matches.filter(F.col("season") == season).filter("league IS NOT NULL")
    )
    games_by_team = explode_team_games(played, "league").groupBy("league", "team")
    standings = games_by_team.agg(
        F.count("*").alias("played"), F.sum("points").alias("points")
    )
    standings = materialize(
        standings.filter(f"played >= {min_games}").join(
            fit_team_strengths(matches), "team"
        )
    )

    fixtures = generate_round_robin(
        standings.select("league", "team", "attack", "defence")
    )
    remaining = fixtures.join(played, ["league", "home", "away"], "left_anti")
    avg_goals = matches.select(
        *(F.avg(F.greatest(goals, F.lit(0))) for goals in ("home_goals", "away_goals"))
    ).first()
    strengths = (
        F.expr("home_attack * away_defence"),
        F.expr("away_attack * home_defence"),
    )
    means = (
        _clip_mean(strength * (goals or 0.0))
        for strength, goals in zip(strengths, avg_goals)
    )
    remaining = remaining.withColumns(dict(zip(("home_mean", "away_mean"), means)))
    probabilities = remaining.withColumn(
        "chances",
        pushdown_barrier(outcome_probabilities(F.col("home_mean"), F.col("away_mean"))),
    )
    unpivot_sql = "stack(2, home, chances.home_win, away, 1 - chances.home_win - chances.draw) AS (team, win)"
    expected_results = (
        probabilities.selectExpr("league", "chances.draw", unpivot_sql)
        .groupBy("league", "team")
        .agg(
            F.count("*").alias("remaining"),
            F.sum("draw").alias("expected_draws"),
            F.sum("win").alias("wins"),
        )
    )
    projected = (
        standings.join(expected_results, ["league", "team"], "left")
        .fillna(0)
        .selectExpr(
            *("league", "team", "played", "points", "remaining", "expected_draws"),
            "points + expected_draws + 3 * wins AS projected_points",
        )
    )
    return _with_positions(materialize(projected))


def outcome_probabilities(home_mean: Column, away_mean: Column) -> Column:
    """Return a struct with the ``home_win`` and ``draw`` probabilities for independent Poisson goal counts."""

    def build_state(
        home_pmf: Column,
        away_pmf: Column,
        away_cdf: Column,
        home_win: Column,
        draw: Column,
    ) -> Column:
        """Accumulate the win and draw probabilities for k home goals, given both PMFs at k and the away CDF at k - 1."""
        return F.struct(
            home_pmf.alias("home"),
            away_pmf.alias("away"),
            (away_cdf + away_pmf).alias("away_fewer"),
            (home_win + home_pmf * away_cdf).alias("home_win"),
            (draw + home_pmf * away_pmf).alias("draw"),
        )

    def update_state(acc: Column, goals: Column) -> Column:
        home_pmf = acc["home"] * home_mean / goals
        away_pmf = acc["away"] * away_mean / goals
        return build_state(
            home_pmf, away_pmf, acc["away_fewer"], acc["home_win"], acc["draw"]
        )

    initial_state = build_state(F.exp(-home_mean), F.exp(-away_mean), *[F.lit(0.0)] * 3)
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(MAX_GOALS)), initial_state, update_state
    )


def _clip_mean(mean: Column) -> Column:
    return F.least(F.greatest(mean, F.lit(LEAST_MEAN)), F.lit(GREATEST_MEAN))


def _with_positions(teams: DataFrame) -> DataFrame:
    """Rank teams per league by adding a marker row at each team's points plus tolerance and counting teams above it."""
    markers_sql = f"stack(2, projected_points, 1, projected_points + {POINTS_TIE_TOLERANCE}D, 0) AS (height, ahead)"
    running_counts = with_running_sums(
        teams.selectExpr("*", markers_sql),
        [F.desc("height"), "ahead", "team"],
        ["ahead"],
        ["league"],
    )
    return running_counts.filter("ahead = 0").selectExpr(
        *teams.columns, "int(ahead_so_far + 1) AS projected_position"
    )
