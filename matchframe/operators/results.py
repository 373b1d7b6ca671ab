"""Clean raw result records into the matches used by all downstream jobs, and report on data quality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.functions.dates import result_date
from matchframe.functions.evaluation import pushdown_barrier
from matchframe.functions.football import (
    ODDS_COLUMNS,
    OUTCOMES,
    draw_label,
    match_outcome,
    pair_key,
)
from matchframe.functions.numbers import finite_or_null
from matchframe.operators.ordering import with_row_number

RESULT_COLUMNS = ("home", "away", "home_goals", "away_goals", "outcome", *ODDS_COLUMNS)
MATCH_COLUMNS = (
    "match_id",
    "league",
    "season",
    "match_date",
    *RESULT_COLUMNS,
    "is_draw",
)

HAS_TEAMS = "home <> '' AND away <> ''"
HAS_GOALS = "home_goals IS NOT NULL AND away_goals IS NOT NULL"

# HyperLogLog sketches with 2^14 registers have a standard error below 1%.
HLL_PRECISION_BITS = 14


def clean_matches(records: DataFrame) -> DataFrame:
    """Keep records with a parseable date, both teams and both scores, and add the ``is_draw`` label.

    Team names are not normalized and duplicates are retained. Non-finite odds are set to null.
    """
    parsed = records.withColumn(
        "match_date", pushdown_barrier(result_date(F.col("date_text")))
    ).drop("date_text")
    valid_records = parsed.filter(
        f"{HAS_TEAMS} AND {HAS_GOALS} AND match_date IS NOT NULL"
    )
    odds = {name: finite_or_null(F.col(name)) for name in ODDS_COLUMNS}
    return valid_records.withColumns({**odds, "is_draw": draw_label(F.col("outcome"))})


def drop_reason() -> Column:
    """Return the reason ``clean_matches`` drops a record: 'bad_date', 'no_team' or 'no_goals'. Null if it is valid."""
    return (
        F.when(result_date(F.col("date_text")).isNull(), "bad_date")
        .when(F.expr(f"({HAS_TEAMS}) IS NOT TRUE"), "no_team")
        .when(F.expr(f"NOT ({HAS_GOALS})"), "no_goals")
    )


def get_dropped_records(records: DataFrame) -> DataFrame:
    """Return the raw records that ``clean_matches`` drops, with an added ``reason`` column."""
    return records.withColumn("reason", drop_reason()).filter("reason IS NOT NULL")


def summarize_quality_by_season(records: DataFrame) -> DataFrame:
    """Per league and season, count dropped records by reason, kept records, and kept records missing an outcome or odds."""
    quality_flags = records.select(
        "league",
        "season",
        F.coalesce(drop_reason(), F.lit("kept")).alias("fate"),
        F.col("outcome").isin(*OUTCOMES).alias("has_outcome"),
        (finite_or_null(F.col("odds_draw")) > 0).alias("has_market"),
    )
    return quality_flags.groupBy("league", "season").agg(
        F.count("*").alias("records"),
        *(
            F.expr(f"count_if(fate = '{status}') AS {status}")
            for status in ("bad_date", "no_team", "no_goals", "kept")
        ),
        F.expr("count_if(fate = 'kept' AND has_outcome IS NOT TRUE) AS no_outcome"),
        F.expr("count_if(fate = 'kept' AND has_market IS NOT TRUE) AS no_market"),
    )


def check_outcomes(matches: DataFrame) -> DataFrame:
    """Compare each recorded outcome with the outcome derived from the goals."""
    recorded = F.col("outcome")
    derived = match_outcome(F.col("home_goals"), F.col("away_goals"))
    verdict = (
        F.when(recorded.isNull() | (recorded == ""), "missing")
        .when(recorded == derived, "agrees")
        .when(F.upper(F.trim(recorded)) == derived, "misspelt")
        .otherwise("conflicts")
    )
    return matches.select(
        "match_id",
        "outcome",
        derived.alias("derived_outcome"),
        verdict.alias("verdict"),
        (F.col("is_draw") != draw_label(derived)).alias("wrong_label"),
    )


def deduplicate_matches(matches: DataFrame) -> DataFrame:
    """Deduplicate by date, home team and away team, returning the record count and the most recently loaded result."""
    match_key = ["match_date", "home", "away"]
    record = F.struct("loaded_at", "match_id", "home_goals", "away_goals", "is_draw")
    per_score = matches.groupBy(*match_key, "home_goals", "away_goals").agg(
        F.count("*").alias("copies"),
        F.min(record).alias("first"),
        F.max(record).alias("last"),
    )
    per_match = per_score.groupBy(*match_key).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("distinct_scores"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    return per_match.selectExpr(
        *match_key,
        "copies",
        "distinct_scores",
        "first.match_id AS first_match_id",
        "last.match_id AS last_match_id",
        "last.home_goals",
        "last.away_goals",
        "last.is_draw",
    )


def with_sequence_number(matches: DataFrame) -> DataFrame:
    """Add ``sequence_no``, a global row number ordered by match date and then match ID."""
    return with_row_number(matches, ["match_date", "match_id"], "sequence_no")


def compute_baseline_draw_rate(matches: DataFrame) -> float | None:
    """Return the overall draw rate, or None if there are no matches."""
    return matches.agg(F.avg("is_draw")).first()[0]


def compute_draw_rates(matches: DataFrame) -> DataFrame:
    """Compute the draw rate at three grains: 'all', 'league' and 'season'. The 'all' row exists even for empty input."""
    per_season = matches.groupBy("league", "season").agg(
        F.count("*").alias("matches"), F.sum("is_draw").alias("draws")
    )
    sum_exprs = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in ("matches", "draws")
    ]
    per_league = per_season.groupBy("league").agg(*sum_exprs)
    rollup = (
        per_season.withColumn("grain", F.lit("season"))
        .unionByName(
            per_league.withColumn("grain", F.lit("league")), allowMissingColumns=True
        )
        .unionByName(
            per_season.agg(*sum_exprs).withColumn("grain", F.lit("all")),
            allowMissingColumns=True,
        )
    )
    return rollup.selectExpr(
        "grain",
        "league",
        "season",
        "matches",
        "draws",
        "try_divide(draws, matches) AS draw_rate",
    )


def estimate_distinct_counts(matches: DataFrame) -> DataFrame:
    """Estimate distinct teams and team pairs per season, and overall by merging the per-season HLL sketches."""

    def build_sketch(*key_cols: Column | str) -> Column:
        return F.hll_sketch_agg(F.xxhash64(*key_cols), HLL_PRECISION_BITS)

    per_season = matches.groupBy("season").agg(
        F.count("*").alias("matches"),
        F.hll_union(build_sketch("home"), build_sketch("away")).alias("teams"),
        build_sketch(*pair_key()).alias("pairs"),
    )
    overall = per_season.agg(
        F.expr("coalesce(sum(matches), 0) AS matches"),
        F.hll_union_agg("teams").alias("teams"),
        F.hll_union_agg("pairs").alias("pairs"),
    )
    rollup = per_season.withColumn("grain", F.lit("season")).unionByName(
        overall.withColumn("grain", F.lit("all")), allowMissingColumns=True
    )
    estimates = (F.hll_sketch_estimate(name).alias(name) for name in ("teams", "pairs"))
    return rollup.select("grain", "season", "matches", *estimates)
