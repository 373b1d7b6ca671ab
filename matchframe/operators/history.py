"""Point-in-time team and head-to-head statistics, as of the start of a day.

Matches and the fixtures to look up are unioned into one timeline per team and evaluated with window
functions in a single shuffle. Skewed teams, with too many rows for one task, are handled separately.
Their rows are reduced map-side to a few per day, so the number of dates bounds the partition size;
the same windows run over those rows, and the results are joined back by day. Pairs work the same way.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.functions.football import pair_key, sorted_team_pair, league_points
from matchframe.operators.ordering import top_n_per_group
from matchframe.operators.skew import MAX_SKEWED_KEYS, find_skewed_keys, salted_join
from matchframe.session import materialize
from matchframe.settings import FeatureSettings

# Maps each form column to the per-game measure it averages.
FORM_MEASURES = {"ppg_recent": "points", "gf_recent": "gf", "ga_recent": "ga"}
# Maps each total column to the SQL expression for its per-game increment.
TOTAL_MEASURES = {
    "season_points": "bigint(points)",
    "season_gd": "bigint(gf) - ga",
    "games_played": "1L",
}
STATE_COLUMNS = (*FORM_MEASURES, *TOTAL_MEASURES)
H2H_COLUMNS = ("meetings", "draws", "h2h_draw_rate", "last_meeting")

PLAYED_MATCH_COLUMNS = (
    "match_id",
    "match_date",
    "home",
    "away",
    "home_goals",
    "away_goals",
    "is_draw",
)
GAME_COLUMNS = ("match_date", "match_id", "venue", "points", "gf", "ga")
TEAM_DAY_KEY = ["team", "match_date"]
PAIR_DAY_KEY = ["first_team", "second_team", "match_date"]


def explode_team_games(matches: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each match into one row per team. Points are derived from goals, never from the recorded outcome."""
    stack_expr = """stack(2,
        'H', home, away, home_goals, away_goals,
        'A', away, home, away_goals, home_goals) AS (venue, team, opponent, gf, ga)"""
    games = matches.selectExpr("match_id", "match_date", *extra_cols, stack_expr)
    return games.withColumn("points", league_points(F.col("gf"), F.col("ga")))


def explode_fixture_sides(fixtures: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each fixture into one row per side, with its ``venue`` and ``team``."""
    return fixtures.selectExpr(
        *extra_cols, "stack(2, 'H', home, 'A', away) AS (venue, team)", "match_date"
    )


def latest_first_order() -> list[Column]:
    """Return the sort order for a team's games, latest first. If a team plays itself, the home row counts as earlier."""
    return [F.desc("match_date"), F.desc("match_id"), F.asc("venue")]


def build_form_exprs(games_expr: str, settings: FeatureSettings) -> list[str]:
    """Build SQL expressions that compute the form columns from an array of games."""
    return [
        f"coalesce(try_divide(aggregate({games_expr}, 0L, (total, game) -> total + game.{measure}),"
        f" size({games_expr})), {settings.form_prior}D) AS {name}"
        for name, measure in FORM_MEASURES.items()
    ]


def join_both_teams(
    df: DataFrame, key: str, team_lookup: DataFrame, join_cols: Sequence[str] = ()
) -> DataFrame:
    """Look up both teams of each row in a table keyed by ``team`` and ``join_cols``, salting skewed keys.

    Returns the unique ``key`` with ``home_*`` and ``away_*`` columns. Rows where neither team matches are dropped.
    """
    value_cols = [
        name for name in team_lookup.columns if name not in ("team", *join_cols)
    ]
    sides = df.selectExpr(
        key, *join_cols, "stack(2, 'home', home, 'away', away) AS (side, team)"
    )
    pivot_exprs = (
        F.expr(f"max({name}) FILTER (WHERE side = '{side}') AS {side}_{name}")
        for side in ("home", "away")
        for name in value_cols
    )
    return (
        salted_join(sides, team_lookup, ["team", *join_cols], key)
        .groupBy(key)
        .agg(*pivot_exprs)
    )


@dataclass(frozen=True)
class Timeline:
    """Played matches combined with the query rows (flagged by ``asks``) to compute statistics for.

    ``busy_teams`` lists the skewed teams, and ``crowded`` is a materialized copy of the rows involving them.
    """

    rows: DataFrame
    busy_teams: list[str]
    crowded: DataFrame | None
    settings: FeatureSettings

    @classmethod
    def of(
        cls,
        matches: DataFrame,
        fixtures: DataFrame | None = None,
        settings: FeatureSettings = FeatureSettings(),
    ) -> "Timeline":
        """Build a timeline whose query rows are ``fixtures``, or the matches themselves if ``fixtures`` is None."""
        df = (matches if fixtures is None else fixtures).withColumn("asks", F.lit(True))
        df = df.withColumn("played", F.lit(fixtures is None))
        if fixtures is not None:
            history = matches.selectExpr(
                *PLAYED_MATCH_COLUMNS, "false AS asks", "true AS played"
            )
            df = df.unionByName(history, allowMissingColumns=True)
        skewed_teams = [
            row["team"]
            for row in find_skewed_keys(explode_fixture_sides(df), ["team"]).take(
                MAX_SKEWED_KEYS
            )
        ]
        skewed_df = (
            materialize(
                df.filter(
                    F.col("home").isin(skewed_teams) | F.col("away").isin(skewed_teams)
                )
            )
            if skewed_teams
            else None
        )
        return cls(df, skewed_teams, skewed_df, settings)

    def team_states(self, *key: str) -> DataFrame:
        """Return the ``key`` and the team's form and totals from strictly earlier games, per query row and side.

        Form never expires, so an inactive team keeps its form while its totals fall to zero.
        """
        state_cols = ["form_games", *STATE_COLUMNS]
        output_cols = [*key, "venue", *TEAM_DAY_KEY, *state_cols]
        is_skewed = F.col("team").isin(self.busy_teams)
        # Add the columns derived from goals after the shuffle to keep shuffled rows narrow.
        by_team = _explode_sides(self.rows, key).filter(~is_skewed).repartition("team")
        unskewed_states = self._team_windows(_with_total_increments(by_team)).select(
            *output_cols
        )
        if self.crowded is None:
            return unskewed_states
        skewed_sides = _with_total_increments(
            _explode_sides(self.crowded, key).filter(is_skewed)
        )
        # Later form depends only on each day's last games, and totals only on the daily sums.
        games = skewed_sides.filter("played").select("team", "played", *GAME_COLUMNS)
        last_games = top_n_per_group(
            games,
            TEAM_DAY_KEY,
            latest_first_order(),
            self.settings.form_games,
            "from_end",
        )
        daily_sums = _aggregate_daily_sums(
            skewed_sides, TEAM_DAY_KEY, [f"gain_{name}" for name in TOTAL_MEASURES]
        )
        daily_states = self._team_windows(
            last_games.unionByName(daily_sums, allowMissingColumns=True).repartition(
                "team"
            )
        )
        skewed_states = salted_join(
            skewed_sides.filter("asks"),
            daily_states.select(*TEAM_DAY_KEY, *state_cols),
            TEAM_DAY_KEY,
            "*",
        )
        return unskewed_states.union(skewed_states.select(*output_cols))

    def pair_records(self) -> DataFrame:
        """Return the query rows with their teams' head-to-head record from strictly earlier meetings at either venue."""
        is_skewed = F.col("home").isin(self.busy_teams) & F.col("away").isin(
            self.busy_teams
        )
        unskewed_records = self._pair_windows(
            _with_h2h_columns(
                self.rows.filter(~is_skewed).repartition(*sorted_team_pair())
            )
        )
        if self.crowded is None:
            return unskewed_records
        meetings = _with_h2h_columns(self.crowded.filter(is_skewed))
        daily_records = self._pair_windows(
            _aggregate_daily_sums(meetings, PAIR_DAY_KEY, ["met", "drawn"])
        )
        skewed_records = salted_join(
            meetings.filter("asks"),
            daily_records.select(*PAIR_DAY_KEY, *H2H_COLUMNS),
            PAIR_DAY_KEY,
            "*",
        )
        return unskewed_records.unionByName(skewed_records)

    def _team_windows(self, sides: DataFrame) -> DataFrame:
        """Compute rolling form after each game, then give each query row the form and totals as of the previous day."""
        form_games = self.settings.form_games
        prior = self.settings.form_prior
        partition_key = "_owner, team"
        window_spec = f"PARTITION BY {partition_key}, played ORDER BY match_date, match_id, venue DESC"
        form_window = f"OVER ({window_spec} ROWS {form_games - 1} PRECEDING)"
        post_game_form = _with_sort_hash(sides, "team").selectExpr(
            "*",
            f"CASE WHEN played THEN row_number() OVER ({window_spec}) END AS game_no",
            *(
                f"avg({measure}) {form_window} AS after_{name}"
                for name, measure in FORM_MEASURES.items()
            ),
        )
        past_window = _preceding_days_window(partition_key, 1)
        expired_window = _preceding_days_window(
            partition_key, self.settings.span_days + 1
        )
        return post_game_form.selectExpr(
            "*",
            f"least(nvl(max(game_no) {past_window}, 0), {form_games}) AS form_games",
            *(
                f"nvl(max_by(after_{name}, game_no) {past_window}, {prior}D) AS {name}"
                for name in FORM_MEASURES
            ),
            *(
                f"nvl(sum(gain_{name}) {past_window}, 0) - nvl(sum(gain_{name}) {expired_window}, 0) AS {name}"
                for name in TOTAL_MEASURES
            ),
        ).filter("asks")

    def _pair_windows(self, meetings: DataFrame) -> DataFrame:
        past_window = _preceding_days_window("_owner, first_team, second_team", 1)
        records = _with_sort_hash(meetings, "first_team", "second_team").selectExpr(
            "*",
            f"nvl(sum(met) {past_window}, 0) AS meetings",
            f"nvl(sum(drawn) {past_window}, 0) AS draws",
            f"max(CASE WHEN met > 0 THEN match_date END) {past_window} AS last_meeting",
        )
        draw_rate = F.expr(
            f"nvl(try_divide(draws, meetings), {self.settings.h2h_prior}D)"
        )
        return (
            records.filter("asks").withColumn("h2h_draw_rate", draw_rate).drop("_owner")
        )


def _explode_sides(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    return explode_team_games(
        df, "asks", "played", *(name for name in key if name not in GAME_COLUMNS)
    ).drop("points")


def _with_total_increments(sides: DataFrame) -> DataFrame:
    increment_exprs = (
        f"IF(played, {increment}, 0) AS gain_{name}"
        for name, increment in TOTAL_MEASURES.items()
    )
    return sides.withColumn(
        "points", league_points(F.col("gf"), F.col("ga"))
    ).selectExpr("*", *increment_exprs)


def _with_sort_hash(df: DataFrame, *key_cols: str) -> DataFrame:
    """Add a hash of ``key_cols`` as a leading sort key. Sorting is fast only when the first key's prefix bytes differ."""
    return df.withColumn("_owner", F.xxhash64(*key_cols))


def _with_h2h_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", "int(played) AS met", "IF(played, is_draw, 0) AS drawn"
    ).select("*", *pair_key())


def _aggregate_daily_sums(
    df: DataFrame, day_key: list[str], sum_cols: list[str]
) -> DataFrame:
    return df.groupBy(*day_key).agg(
        F.max("asks").alias("asks"), *(F.sum(name).alias(name) for name in sum_cols)
    )


def _preceding_days_window(partition_key: str, days: int) -> str:
    return f"OVER (PARTITION BY {partition_key} ORDER BY match_date RANGE BETWEEN UNBOUNDED PRECEDING AND {days} PRECEDING)"
