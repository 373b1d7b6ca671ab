"""Feature definitions shared by training and scoring. Features are point-in-time correct:
each row depends only on matches dated strictly before it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.functions.football import ODDS_COLUMNS, market_draw_probability
from matchframe.operators.history import (
    PLAYED_MATCH_COLUMNS,
    STATE_COLUMNS,
    Timeline,
    explode_fixture_sides,
)
from matchframe.session import materialize
from matchframe.settings import FeatureSettings

# Features derived from past results, in model input order.
HISTORY_FEATURES = {
    "ppg_gap": "abs(home_ppg_recent - away_ppg_recent)",
    "gf_gap": "abs(home_gf_recent - away_gf_recent)",
    "ga_gap": "abs(home_ga_recent - away_ga_recent)",
    "combined_goal_expectation": "home_gf_recent + away_gf_recent",
    "season_points_gap": "double(abs(home_season_points - away_season_points))",
    "season_gd_gap": "double(abs(home_season_gd - away_season_gd))",
    "home_ppg_recent": "home_ppg_recent",
    "away_ppg_recent": "away_ppg_recent",
    "h2h_draw_rate": "h2h_draw_rate",
}
MARKET_FEATURE = "bookmaker_draw_prob"
FEATURE_COLUMNS = (*HISTORY_FEATURES, "min_games_played")
TRAINING_COLUMNS = (
    "match_id",
    "match_date",
    *FEATURE_COLUMNS,
    "is_draw",
    MARKET_FEATURE,
)

# Maximum estimated size of the team list that is broadcast to pre-filter the match history.
NARROWING_BYTES = 8 << 20


def feature_expressions() -> list[str]:
    """Return SQL expressions for the ten feature columns, based on both teams' states and head-to-head record."""
    definitions = {
        **HISTORY_FEATURES,
        "min_games_played": "least(home_games_played, away_games_played)",
    }
    return [f"{definition} AS {name}" for name, definition in definitions.items()]


def match_features(
    matches: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Add features to played matches, using the same matches as history."""
    return _with_features(
        Timeline.of(matches, settings=settings), matches.columns, ["match_id"]
    )


def build_fixture_features(
    fixtures: DataFrame,
    matches: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
    key: Sequence[str] = ("fixture_id",),
) -> DataFrame:
    """Add features to fixtures, which must have a unique ``key`` plus ``home``, ``away`` and ``match_date``.

    Unknown teams and pairs fall back to the priors.
    """
    return _with_features(
        Timeline.of(matches, fixtures, settings), fixtures.columns, list(key)
    )


def _with_features(timeline: Timeline, columns: list[str], key: list[str]) -> DataFrame:
    joined = join_team_states(
        timeline.pair_records(), timeline.team_states(*key), key, STATE_COLUMNS
    )
    return joined.selectExpr(*(f"`{name}`" for name in columns), *feature_expressions())


def join_team_states(
    records: DataFrame, states: DataFrame, key: list[str], state_cols: Sequence[str]
) -> DataFrame:
    """Join home and away team states to each head-to-head record on the unique row key, which can't be skewed."""
    pivot_exprs = (
        F.expr(f"max({name}) FILTER (WHERE venue = '{venue}') AS {side}_{name}")
        for side, venue in (("home", "H"), ("away", "A"))
        for name in state_cols
    )
    # A row's two sides rarely share a partition, so map-side aggregation would only widen the shuffled rows.
    pivoted_states = states.repartition(*key).groupBy(*key).agg(*pivot_exprs)
    return records.join(pivoted_states.hint("merge"), key)


def filter_relevant_history(
    matches: DataFrame, fixtures: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return at least every match of the fixtures' teams, with the feature input columns and ``extra_cols``.

    If the team list is small enough to broadcast, other matches are filtered out in one scan without
    a shuffle. Otherwise all matches are returned, which produces the same features.
    """
    teams = materialize(explode_fixture_sides(fixtures).select("team").distinct())
    estimated_bytes = teams.selectExpr(
        "coalesce(sum(octet_length(team) + 32), 0)"
    ).first()[0]
    if estimated_bytes > NARROWING_BYTES:
        return matches
    flagged = matches
    for side in ("home", "away"):
        flagged = flagged.join(
            F.broadcast(teams.selectExpr(f"team AS {side}", f"true AS {side}_listed")),
            side,
            "left",
        )
    return materialize(
        flagged.filter("home_listed OR away_listed").select(
            *PLAYED_MATCH_COLUMNS, *extra_cols
        )
    )


def with_market_probability(rows: DataFrame) -> DataFrame:
    """Replace the odds columns with the market-implied draw probability, which is null when odds are missing.

    Idempotent: input that has already been converted is returned unchanged.
    """
    if MARKET_FEATURE in rows.columns and set(ODDS_COLUMNS).isdisjoint(rows.columns):
        return rows
    missing_cols = {
        name: F.lit(None).cast("double")
        for name in ODDS_COLUMNS
        if name not in rows.columns
    }
    return (
        rows.withColumns(missing_cols)
        .withColumn(MARKET_FEATURE, market_draw_probability())
        .drop(*ODDS_COLUMNS)
    )


def drop_warmup_rows(features: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Keep rows where both teams have enough recent games for their features to be meaningful."""
    return features.filter(f"min_games_played >= {settings.warmup_games}")


def training_table(
    matches: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the features, label and market probability per match. Warm-up matches are used only as history."""
    with_market = with_market_probability(matches).select(
        *PLAYED_MATCH_COLUMNS, MARKET_FEATURE, *extra_cols
    )
    return drop_warmup_rows(match_features(with_market, settings), settings).select(
        *TRAINING_COLUMNS, *extra_cols
    )


def get_model_features(table: DataFrame) -> list[str]:
    """Return the ordered feature names, including the market feature if any training row has it."""
    has_market = not table.filter(f"{MARKET_FEATURE} IS NOT NULL").isEmpty()
    return [*HISTORY_FEATURES, MARKET_FEATURE] if has_market else [*HISTORY_FEATURES]


def get_complete_training_rows(
    matches: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
    extra_cols: Sequence[str] = (),
) -> tuple[DataFrame, list[str]]:
    """Return the training rows with no null model features, and the feature names. No values are imputed."""
    table = materialize(training_table(matches, settings, extra_cols))
    features = get_model_features(table)
    return (
        table.filter(" AND ".join(f"{name} IS NOT NULL" for name in features)),
        features,
    )


def feature_values(
    rows: DataFrame,
    key: str,
    features: Sequence[str],
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Unpivot to one row per input row and feature, with the model's input value and whether it was imputed."""
    stack_args = ", ".join(
        f"{feature_no}, '{name}', {name}" for feature_no, name in enumerate(features, 1)
    )
    unpivoted = rows.selectExpr(
        key,
        f"stack({len(features)}, {stack_args}) AS (feature_no, feature_name, given)",
    )
    return unpivoted.selectExpr(
        key,
        "feature_no",
        "feature_name",
        f"coalesce(given, {settings.missing_value}D) AS feature_value",
        "given IS NULL AS filled",
    )


def feature_quantiles(
    training_df: DataFrame,
    features: Sequence[str],
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Compute approximate quantiles of each feature for draws and non-draws, with a rank error of 0.01%."""
    fractions = [percentile / 100 for percentile in percentiles]
    per_class = training_df.groupBy("is_draw").agg(
        F.count("*").alias("matches"),
        *(
            F.percentile_approx(name, fractions, 10_000).alias(name)
            for name in features
        ),
    )
    per_feature = per_class.unpivot(
        ["is_draw", "matches"], list(features), "feature_name", "quantile_value"
    )
    quantiles = F.inline(
        F.arrays_zip(F.lit(list(percentiles)).alias("quantile_pct"), "quantile_value")
    )
    return per_feature.select("feature_name", "is_draw", "matches", quantiles).select(
        "feature_name", "is_draw", "quantile_pct", "matches", "quantile_value"
    )
