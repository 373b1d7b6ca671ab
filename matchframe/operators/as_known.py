"""Point-in-time features, computed from only the results that a live run would have had available.

A game counts from the day after it was both played and loaded. Totals are running sums of changes by
day. Form is harder, because a late-arriving game can enter the last five at any position.

Most teams' games are shuffled once and processed with window functions. Games of skewed teams, which have
too many for one task, are first reduced to a few rows per day, and the results are joined back by day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.functions.dates import utc_date
from matchframe.functions.football import league_points
from matchframe.operators.features import feature_expressions, join_team_states
from matchframe.operators.history import (
    FORM_MEASURES,
    STATE_COLUMNS,
    TEAM_DAY_KEY,
    TOTAL_MEASURES,
    Timeline,
    latest_first_order,
    explode_team_games,
)
from matchframe.operators.ordering import top_n_per_group
from matchframe.operators.skew import salted_join
from matchframe.session import materialize
from matchframe.settings import FeatureSettings

AS_OF_COLUMNS = ("unseen", *STATE_COLUMNS)

# A game as a struct whose field order makes later games compare greater.
FORM_CANDIDATE_SQL = "struct(match_date, match_id, venue = 'A', points, gf, ga)"


def features_as_known(
    matches: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Add features as of 00:00 UTC on each match date, and ``unseen_games``, the count of earlier games not yet loaded."""
    arrivals = matches.withColumn(
        "known_on", F.greatest("match_date", utc_date(F.col("loaded_at")))
    )
    timeline = Timeline.of(
        arrivals.withColumn("match_date", F.col("known_on")), matches, settings
    )
    games = explode_team_games(arrivals, "known_on").drop("opponent")
    is_skewed = F.col("team").isin(timeline.busy_teams)
    states = _compute_states_on_timeline(games.filter(~is_skewed), settings)
    if timeline.busy_teams:
        skewed_games = materialize(games.filter(is_skewed))
        daily_states = _with_as_of_form(
            _compute_as_of_totals(skewed_games, settings), skewed_games, settings
        )
        states = states.union(
            salted_join(skewed_games, daily_states, TEAM_DAY_KEY, "match_id").select(
                *states.columns
            )
        )
    return join_team_states(
        timeline.pair_records(), states, ["match_id"], AS_OF_COLUMNS
    ).selectExpr(
        *(f"`{name}`" for name in matches.columns),
        *feature_expressions(),
        "home_unseen + away_unseen AS unseen_games",
    )


def _compute_states_on_timeline(
    games: DataFrame, settings: FeatureSettings
) -> DataFrame:
    """Compute ``AS_OF_COLUMNS`` per game. Each game emits two events: a lookup when played and an update when known."""
    by_team = (
        games.drop("points")
        .repartition("team")
        .withColumn("points", league_points(F.col("gf"), F.col("ga")))
    )
    timeline = by_team.selectExpr(
        "*", "stack(2, match_date, true, known_on, false) AS (day, asks)"
    )
    timeline = timeline.withColumn(
        "contender", F.expr(f"IF(asks, NULL, {FORM_CANDIDATE_SQL})")
    )
    prior_window, expired_window = (
        f"OVER (PARTITION BY team ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND {days} PRECEDING)"
        for days in (1, settings.span_days + 1)
    )
    known_before_expiry = f"known_on < date_add(match_date, {settings.span_days})"
    total_exprs = (
        f"nvl(sum(IF({known_before_expiry} AND NOT asks, {measure}, 0)) {prior_window}, 0)"
        f" - nvl(sum(IF({known_before_expiry} AND asks, {measure}, 0)) {expired_window}, 0) AS {name}"
        for name, measure in TOTAL_MEASURES.items()
    )
    states = _with_form(timeline, "day, asks DESC", settings).selectExpr(
        "match_id",
        "venue",
        "asks",
        *FORM_MEASURES,
        f"nvl(sum(IF(asks, 1, -1)) {prior_window}, 0) AS unseen",
        *total_exprs,
    )
    return states.filter("asks").select("match_id", "venue", *AS_OF_COLUMNS)


def _compute_as_of_totals(games: DataFrame, settings: FeatureSettings) -> DataFrame:
    """For each team and match date, total the games known by then and count the earlier games not yet loaded."""
    expiry = f"date_add(match_date, {settings.span_days})"
    events_sql = f"""stack(3,
        match_date, true,   1, 0,
        known_on,   false, -1, IF(known_on < {expiry}, 1, 0),
        {expiry},   false,  0, IF(known_on < {expiry}, -1, 0)) AS (day, played, unseen, sign)"""
    daily_deltas = (
        games.selectExpr("team", "points", "gf", "ga", events_sql)
        .groupBy("team", "day")
        .agg(
            F.expr("max(played) AS played"),
            F.expr("sum(unseen) AS unseen"),
            *(
                F.expr(f"sum(sign * ({measure})) AS {name}")
                for name, measure in TOTAL_MEASURES.items()
            ),
        )
    )
    prior_window = "OVER (PARTITION BY team ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    running_totals = (
        f"coalesce(sum({name}) {prior_window}, 0) AS {name}"
        for name in ("unseen", *TOTAL_MEASURES)
    )
    return (
        daily_deltas.selectExpr("team", "day", "played", *running_totals)
        .filter("played")
        .drop("played")
    )


def _with_as_of_form(
    daily_totals: DataFrame, games: DataFrame, settings: FeatureSettings
) -> DataFrame:
    """Add form features to ``daily_totals``, using the latest games known at the start of each day."""
    candidates = top_n_per_group(
        games, ["team", "known_on"], latest_first_order(), settings.form_games, "place"
    ).selectExpr(
        "team", "known_on AS day", "place", f"{FORM_CANDIDATE_SQL} AS contender"
    )
    timeline = daily_totals.unionByName(candidates, allowMissingColumns=True)
    start_of_day_states = _with_form(timeline, "day, place", settings).filter(
        "place IS NULL"
    )
    return start_of_day_states.selectExpr("team", "day AS match_date", *AS_OF_COLUMNS)


def _with_form(
    timeline: DataFrame, order_by: str, settings: FeatureSettings
) -> DataFrame:
    """Add form features, averaged over the latest games in the ``contender`` column of each team's preceding rows.

    Computes a running top-N in arrival order. The latest game so far is a running maximum. The earlier of that
    game and each new arrival becomes the candidate for the second rank, which is also a running maximum, and so on.
    """
    prior_window = f"OVER (PARTITION BY team ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    top_n_cols = [f"holder_{rank}" for rank in range(settings.form_games)]
    for top_col in top_n_cols:
        next_candidate = f"CASE WHEN contender < {top_col} THEN contender WHEN contender > {top_col} THEN {top_col} END"
        timeline = timeline.selectExpr(
            "*", f"max(contender) {prior_window} AS {top_col}"
        )
        timeline = timeline.withColumn("contender", F.expr(next_candidate))
    game_count = " + ".join(f"int({top_col} IS NOT NULL)" for top_col in top_n_cols)
    form_cols = {}
    for name, measure in FORM_MEASURES.items():
        total = " + ".join(f"nvl({top_col}.{measure}, 0L)" for top_col in top_n_cols)
        form_cols[name] = F.expr(
            f"nvl(try_divide({total}, {game_count}), {settings.form_prior}D)"
        )
    return timeline.withColumns(form_cols).drop(*top_n_cols)
