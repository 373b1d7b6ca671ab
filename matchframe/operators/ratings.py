"""Elo ratings (Elo, 1978), computed by replaying matches day by day.

Each day depends on the previous one, so work is partitioned by team rather than by time. Connected
components of the match graph (``pool``) are independent, and a task replays many of them in one pass.
A component whose matches fit in one task is rated directly; larger ones are first aggregated into
meetings, with one row per team, day and opponent.

A component that is still too large is sharded by league. Each task then replays its own teams exactly,
while cross-shard matches enter as one summary row per team and day, computed from the previous
iteration's ratings. Errors only propagate forward in time and shrink whenever they cross a shard
boundary, so the iterations converge to the ratings of a sequential replay. This is waveform
relaxation (Lelarasmee, Ruehli and Sangiovanni-Vincentelli, 1982).
"""

import math
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.operators import skew
from matchframe.operators.history import (
    PLAYED_MATCH_COLUMNS,
    TEAM_DAY_KEY,
    explode_team_games,
)
from matchframe.operators.ordering import with_running_sums
from matchframe.operators.team_graph import connected_components
from matchframe.session import materialize, get_task_count
from matchframe.settings import RatingSettings

# Iteration stops when no rating changes by more than this.
CONVERGENCE_TOLERANCE = 1e-9


def compute_prematch_ratings(
    matches: DataFrame, settings: RatingSettings = RatingSettings()
) -> DataFrame:
    """Compute both teams' ratings at the start of each match day, and the home team's expected score.

    After each day, every team that played gains ``settings.step`` times its mean residual: its actual
    score (1, 0.5 or 0, based on goals) minus its expected score. Duplicate matches count each time.
    """
    matches = materialize(matches.select(*PLAYED_MATCH_COLUMNS, "league"))
    home_shards = _assign_home_team_shards(matches, settings.meetings_per_task)
    join_on_home = skew.SkewAwareJoin(home_shards, "home", "hosted")
    unsharded_teams = home_shards.where("shard IS NULL").select("home")
    results = matches.drop("league", "is_draw")
    rated = _compute_ratings_within_shards(
        join_on_home(results, home_shards.where("shard IS NOT NULL").drop("hosted")),
        settings,
    )
    if not unsharded_teams.isEmpty():
        remaining = materialize(join_on_home(matches, materialize(unsharded_teams)))
        ratings = compute_daily_ratings(remaining, settings)
        for side in ("home", "away"):
            remaining = remaining.join(
                ratings.toDF(side, "match_date", f"{side}_rating"), [side, "match_date"]
            )
        rated = rated.union(remaining.select(*rated.columns))
    return rated.selectExpr(
        "*",
        f"{_expected_score_sql('home_rating', 'away_rating', settings)} AS home_expectation",
    )


def _assign_home_team_shards(matches: DataFrame, max_load: int) -> DataFrame:
    """Return each ``home`` team's ``hosted`` count and ``shard``, null if its component exceeds ``max_load`` team games."""
    pair_counts = materialize(
        matches.groupBy("home", "away").agg(F.count("*").alias("hosted"))
    )
    home_teams = materialize(
        pair_counts.groupBy("home").agg(F.sum("hosted").alias("hosted"))
    )
    edges = pair_counts.selectExpr("home AS node", "away AS neighbour")
    components = connected_components(
        home_teams.selectExpr("home AS node"), edges
    ).toDF("home", "pool")
    team_components = materialize(home_teams.join(components, "home"))
    component_loads = team_components.groupBy("pool").agg(
        F.expr(f"IF(2 * sum(hosted) <= {max_load}, 2 * sum(hosted), 0) AS load")
    )
    shard_size_sql = (
        f"least({max_load}, 1 + load_total DIV {get_task_count(matches.sparkSession)})"
    )
    shard_sql = f"CASE WHEN load > 0 THEN (load_so_far - load) DIV {shard_size_sql} END AS shard"
    component_shards = with_running_sums(
        component_loads, ["pool"], ["load"]
    ).selectExpr("pool", shard_sql)
    return materialize(
        skew.salted_join(team_components, component_shards, ["pool"], "home").drop(
            "pool"
        )
    )


def _compute_ratings_within_shards(
    matches: DataFrame, settings: RatingSettings
) -> DataFrame:
    """Replay each ``shard`` of complete components directly from its matches, which avoids joining ratings back."""

    def replay_shard(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["day", "match_id"])
        team_idx = pd.factorize(pdf[["home", "away"]].to_numpy().ravel())[0]
        home_score = pdf["score"].to_numpy()
        opponent_idx = team_idx.reshape(-1, 2)[:, ::-1].ravel()
        scores = np.column_stack([home_score, 1 - home_score]).ravel()
        games = pd.DataFrame(
            {
                "day": pdf["day"].to_numpy().repeat(2),
                "games": 1,
                "score": scores,
                "slope": 0,
            }
        )
        prematch_ratings = _replay_ratings(games, team_idx, opponent_idx, settings)
        return pdf[["match_id", "day"]].assign(
            home_rating=prematch_ratings[::2], away_rating=prematch_ratings[1::2]
        )

    score_sql = (
        "(int(home_goals > away_goals) + int(home_goals >= away_goals)) / 2 AS score"
    )
    results = matches.selectExpr(
        "shard", "match_id", "unix_date(match_date) AS day", "home", "away", score_sql
    )
    shards = results.repartition(get_task_count(matches.sparkSession), "shard").groupBy(
        "shard"
    )
    schema = results.selectExpr(
        "match_id", "day", "0D AS home_rating", "0D AS away_rating"
    ).schema
    rated = shards.applyInPandas(replay_shard, schema)
    return rated.select(
        "match_id",
        F.date_from_unix_date("day").alias("match_date"),
        "home_rating",
        "away_rating",
    )


def compute_daily_ratings(
    matches: DataFrame, settings: RatingSettings = RatingSettings()
) -> DataFrame:
    """Compute each ``team``'s ``rating`` at the start of every ``match_date`` on which it played."""
    agg_exprs = [
        "count(*) AS games",
        "sum(int(gf > ga) + int(gf >= ga)) / 2 AS score",
        "max(league) AS league",
    ]
    meetings = materialize(
        explode_team_games(matches, "league")
        .groupBy(*TEAM_DAY_KEY, "opponent")
        .agg(*map(F.expr, agg_exprs))
    )
    meetings = materialize(_assign_shards(meetings, settings.meetings_per_task))
    intra_shard = (
        meetings.where("shard = opponent_shard")
        .selectExpr("*", "0D AS slope")
        .drop("opponent_shard")
    )
    cross_shard = meetings.where("shard <> opponent_shard")
    if cross_shard.isEmpty():
        return materialize(_replayed(intra_shard, settings))

    unsplit_meetings = intra_shard.where("shard >= 0")
    intra_shard = materialize(intra_shard.where("shard < 0"))
    cross_shard = materialize(cross_shard)
    estimates = (
        cross_shard.select(*TEAM_DAY_KEY)
        .distinct()
        .withColumn("rating", F.lit(float(settings.start)))
    )
    while True:
        rows = intra_shard.unionByName(
            _linearize_cross_shard_games(cross_shard, estimates, settings),
            allowMissingColumns=True,
        )
        ratings = materialize(_replayed(rows, settings))
        comparison = ratings.join(
            estimates.withColumnRenamed("rating", "guess"), TEAM_DAY_KEY
        )
        if comparison.where(f"abs(rating - guess) > {CONVERGENCE_TOLERANCE}").isEmpty():
            return (
                ratings
                if unsplit_meetings.isEmpty()
                else materialize(_replayed(unsplit_meetings, settings)).union(ratings)
            )
        estimates = ratings


def _assign_shards(meetings: DataFrame, max_load: int) -> DataFrame:
    """Add ``shard`` and ``opponent_shard`` to each meeting. Shard IDs of split components are negative.

    Unsplit components, and the individual teams of split ones, are sorted and bucketed by cumulative meeting
    count. Only a shard's last team can exceed ``max_load``, and its excess meetings are cross-shard.
    """
    primary_league = F.mode("league", deterministic=True).alias("league")
    teams = materialize(
        meetings.groupBy("team").agg(F.count("*").alias("load"), primary_league)
    )
    edges = meetings.where("team < opponent").selectExpr(
        "team AS node", "opponent AS neighbour"
    )
    components = connected_components(teams.selectExpr("team AS node"), edges).toDF(
        "team", "pool"
    )
    team_components = materialize(teams.join(components, "team"))
    component_fits = team_components.groupBy("pool").agg(
        (F.sum("load") <= max_load).alias("whole")
    )
    unit_key = F.expr(
        "struct(pool, IF(whole, NULL, league) AS league, IF(whole, NULL, team) AS team)"
    )
    team_components = materialize(
        skew.salted_join(team_components, component_fits, ["pool"], "team").withColumn(
            "unit", unit_key
        )
    )

    unit_loads = team_components.groupBy("whole", "unit").agg(
        F.sum("load").alias("load")
    )
    offset_sql = "(load_so_far - load)"
    num_tasks = get_task_count(meetings.sparkSession)
    shard_sql = f"IF(whole, {offset_sql} DIV least({max_load}, 1 + load_total DIV {num_tasks}), -1 - {offset_sql} DIV {max_load}) AS shard"
    unit_shards = with_running_sums(
        unit_loads, ["unit"], ["load"], ["whole"]
    ).selectExpr("unit", shard_sql)
    team_shards = materialize(
        team_components.join(unit_shards, "unit").select("team", "shard")
    )

    skewed_teams = skew.select_skewed_keys_by_load(
        teams, ["team"], F.col("load") / skew.ROWS_PER_LANE
    )
    for join_key, shard_col in (("team", "shard"), ("opponent", "opponent_shard")):
        meetings = skew.salted_join(
            meetings,
            team_shards.toDF(join_key, shard_col),
            [join_key],
            "*",
            skewed_teams.withColumnRenamed("team", join_key),
        )
    return meetings.drop("league")


def _linearize_cross_shard_games(
    cross_shard: DataFrame, estimates: DataFrame, settings: RatingSettings
) -> DataFrame:
    """Linearize each team's daily cross-shard residual as ``score - slope * rating`` around the estimated ratings."""
    with_estimates = cross_shard.join(estimates, TEAM_DAY_KEY).join(
        estimates.toDF("opponent", "match_date", "opposing"), ["opponent", "match_date"]
    )
    linearized = with_estimates.selectExpr(
        "*",
        f"{_expected_score_sql('rating', 'opposing', settings)} AS expected",
        f"games * expected * (1 - expected) * {math.log(10) / settings.scale}D AS slope",
    )
    agg_exprs = [
        "sum(games) AS games",
        "sum(score - games * expected + slope * rating) AS score",
        "sum(slope) AS slope",
    ]
    return linearized.groupBy("shard", *TEAM_DAY_KEY).agg(*map(F.expr, agg_exprs))


def _replayed(rows: DataFrame, settings: RatingSettings) -> DataFrame:
    """Compute daily ratings by replaying each shard's meetings and cross-shard summaries (rows with a null opponent)."""

    def replay_shard(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["day", "team", "opponent"])
        team_idx, opponent_idx = pd.factorize(
            pd.concat([pdf["team"], pdf["opponent"]])
        )[0].reshape(2, -1)
        prematch_ratings = _replay_ratings(pdf, team_idx, opponent_idx, settings)
        return (
            pdf[["team", "day"]]
            .assign(rating=prematch_ratings)
            .drop_duplicates(["team", "day"])
        )

    with_day = rows.withColumn("day", F.unix_date("match_date")).drop("match_date")
    shards = with_day.repartition(get_task_count(rows.sparkSession), "shard").groupBy(
        "shard"
    )
    ratings = shards.applyInPandas(replay_shard, "team string, day int, rating double")
    return ratings.select(
        "team", F.date_from_unix_date("day").alias("match_date"), "rating"
    )


def _replay_ratings(
    rows: pd.DataFrame,
    team_idx: np.ndarray,
    opponent_idx: np.ndarray,
    settings: RatingSettings,
) -> np.ndarray:
    """Return each row's start-of-day team rating. ``rows`` must be sorted by day; summaries have ``opponent_idx`` -1."""
    games, score, slope = (
        rows[name].to_numpy(float) for name in ("games", "score", "slope")
    )
    k_factor = (
        settings.step
        / rows.groupby(["day", team_idx])["games"].transform("sum").to_numpy()
    )
    ratings = np.full(
        1 + max(team_idx.max(), opponent_idx.max()), float(settings.start)
    )
    prematch_ratings = np.empty(len(rows))
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(rows["day"])) + 1, len(rows)]
    ):
        day = slice(start, end)
        team_ratings = prematch_ratings[day] = ratings[team_idx[day]]
        expected = games[day] / (
            1 + 10 ** ((ratings[opponent_idx[day]] - team_ratings) / settings.scale)
        )
        residual = score[day] - np.where(
            opponent_idx[day] < 0, slope[day] * team_ratings, expected
        )
        np.add.at(ratings, team_idx[day], k_factor[day] * residual)
    return prematch_ratings


def _expected_score_sql(
    rating_col: str, opponent_rating_col: str, settings: RatingSettings
) -> str:
    return (
        f"1 / (1 + pow(10, ({opponent_rating_col} - {rating_col}) / {settings.scale}D))"
    )
