"""Build picks with confidence labels and explanations from draw probabilities and features.

The rules explain a probability but never change it. Probabilities are always read from
``raw_probability``, whether they come from the model or an external supplier.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.functions.numbers import round_exact, whole_percent
from matchframe.operators.features import MARKET_FEATURE
from matchframe.settings import RuleThresholds

# Explanation rules in output order: rule name -> (feature, operator used to compare it with the threshold).
RULES = {
    "form": ("ppg_gap", "<="),
    "table": ("season_points_gap", "<="),
    "goal_diff": ("season_gd_gap", "<="),
    "low_scoring": ("combined_goal_expectation", "<="),
    "h2h": ("h2h_draw_rate", ">="),
}

FACTOR_DESCRIPTIONS = {
    "form": "Little separates the two sides on points from their latest games",
    "table": "They have gathered nearly the same points over the past season",
    "goal_diff": "Their goal differences over the past season are close",
    "low_scoring": "Neither attack has been producing many goals lately",
    "h2h": "{percent}% of their earlier meetings ended level",
    "market_higher": "Bookmakers rate the draw at least as highly as this forecast",
    "model_higher": "This forecast rates the draw more highly than bookmakers do",
    "fallback": "No single factor stands out; the forecast rests on all of them together",
}

# Statistics published with a pick: output column -> (source feature, decimal places).
SUPPORTING_STATS = {
    "recent_form_gap_ppg": ("ppg_gap", 2),
    "table_points_gap": ("season_points_gap", 1),
    "combined_recent_goals": ("combined_goal_expectation", 2),
    "head_to_head_draw_rate": ("h2h_draw_rate", 2),
}
PROBABILITY_DECIMALS = 3

H2H_PERCENT_SQL = "int(rint(h2h_draw_rate * 100))"


def confidence_label(
    probability: Column, thresholds: RuleThresholds = RuleThresholds()
) -> Column:
    """Label an unrounded probability 'High', 'Medium' or 'Low'. Thresholds are inclusive lower bounds."""
    return (
        F.when(probability >= thresholds.high_confidence, "High")
        .when(probability >= thresholds.medium_confidence, "Medium")
        .otherwise("Low")
    )


def with_draw_probability(df: DataFrame) -> DataFrame:
    """Add the rounded probability used to publish and rank fixtures."""
    return df.withColumn(
        "draw_probability", round_exact(F.col("raw_probability"), PROBABILITY_DECIMALS)
    )


def with_factors(
    df: DataFrame,
    thresholds: RuleThresholds = RuleThresholds(),
    descriptions: Mapping[str, str] = FACTOR_DESCRIPTIONS,
) -> DataFrame:
    """Add the arrays ``factors`` (triggered factor codes, in rule order) and ``analysis`` (their descriptions)."""
    conditions = {
        **_build_rule_conditions(thresholds),
        "market_higher": f"{MARKET_FEATURE} >= raw_probability",
        "model_higher": f"{MARKET_FEATURE} < raw_probability",
    }
    description_map = F.map_from_arrays(
        F.lit(list(descriptions)), F.lit(list(descriptions.values()))
    )
    percent = F.expr(f"string({H2H_PERCENT_SQL})")
    analysis = F.transform(
        "factors",
        lambda factor: F.replace(description_map[factor], F.lit("{percent}"), percent),
    )
    return df.withColumn("factors", _triggered_factors(conditions)).withColumn(
        "analysis", analysis
    )


def explode_factors(df: DataFrame, key_col: str) -> DataFrame:
    """Explode the output of ``with_factors`` into one row per factor."""
    factors = df.selectExpr(
        key_col, "h2h_draw_rate", "posexplode(arrays_zip(factors, analysis))"
    )
    return factors.selectExpr(
        key_col,
        "pos + 1 AS factor_no",
        "col.factors AS factor",
        f"CASE WHEN col.factors = 'h2h' THEN {H2H_PERCENT_SQL} END AS h2h_percent",
        "col.analysis AS sentence",
    )


def build_picks(
    df: DataFrame,
    baseline: float | None,
    thresholds: RuleThresholds = RuleThresholds(),
    descriptions: Mapping[str, str] = FACTOR_DESCRIPTIONS,
) -> DataFrame:
    """Add all published columns for each fixture. Edge, confidence and factors use unrounded values."""
    probability = F.col("raw_probability")
    return with_draw_probability(
        with_factors(df, thresholds, descriptions)
    ).withColumns(
        {
            "vs_baseline": round_exact(
                probability - F.lit(baseline).cast("double"), PROBABILITY_DECIMALS
            ),
            "confidence": confidence_label(probability, thresholds),
            **{
                name: round_exact(F.col(feature), decimals)
                for name, (feature, decimals) in SUPPORTING_STATS.items()
            },
        }
    )


def with_report_lines(picks: DataFrame) -> DataFrame:
    """Add report text columns: a headline, the edge over the baseline, and newline-separated reasons."""
    edge = F.col("vs_baseline")
    sign = F.when(edge >= 0, "+").otherwise("-")
    headline_sql = "format_string('%.1f%% (%s)  %s vs %s (%s)', draw_probability * 100, confidence, home, away, date_text)"
    return picks.withColumns(
        {
            "headline": F.expr(headline_sql),
            "edge_text": F.concat(
                sign,
                whole_percent(F.abs(edge)).cast("string"),
                F.lit("pp vs league average"),
            ),
            "reason_count": F.size("analysis"),
            "reasons": F.array_join("analysis", "\n"),
        }
    )


def compute_factor_draw_rates(
    training_df: DataFrame, thresholds: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """For each rule and the fallback, compute the draw rate of the training rows that trigger it and of the rest."""
    factors = [*RULES, "fallback"]
    counts_sql = ", ".join(
        f"struct('{factor}' AS factor, count_if(array_contains(factors, '{factor}')) AS fired,"
        f" count_if(array_contains(factors, '{factor}') AND is_draw = 1) AS draws)"
        for factor in factors
    )
    totals = training_df.withColumn(
        "factors", _triggered_factors(_build_rule_conditions(thresholds))
    ).selectExpr(
        f"array({counts_sql}) AS tallies",
        "count(*) AS all_rows",
        "count_if(is_draw = 1) AS all_draws",
    )
    return totals.selectExpr("inline(tallies)", "all_rows", "all_draws").selectExpr(
        "factor",
        "fired",
        "draws",
        "try_divide(draws, fired) AS draw_rate",
        "try_divide(all_draws - draws, all_rows - fired) AS other_draw_rate",
    )


def _build_rule_conditions(thresholds: RuleThresholds) -> dict[str, str]:
    return {
        rule: f"{feature} {op} {float(getattr(thresholds, rule))}D"
        for rule, (feature, op) in RULES.items()
    }


def _triggered_factors(conditions: Mapping[str, str]) -> Column:
    codes_sql = ", ".join(
        f"CASE WHEN {condition} THEN '{code}' END"
        for code, condition in conditions.items()
    )
    return F.expr(
        f"split(coalesce(nullif(concat_ws(',', {codes_sql}), ''), 'fallback'), ',')"
    )
