"""Column expressions for league points, match outcomes and betting odds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ODDS_COLUMNS = ("odds_home", "odds_draw", "odds_away")
OUTCOMES = ("H", "D", "A")


def league_points(scored: Column, conceded: Column) -> Column:
    """Return league points: 3 for a win, 1 for a draw, 0 for a loss."""
    return F.when(scored > conceded, 3).when(scored == conceded, 1).otherwise(0)


def match_outcome(home_goals: Column, away_goals: Column) -> Column:
    """Derive the outcome from the score: 'H' (home win), 'A' (away win) or 'D' (draw)."""
    return (
        F.when(home_goals > away_goals, "H")
        .when(home_goals < away_goals, "A")
        .otherwise("D")
    )


def draw_label(outcome: Column) -> Column:
    """Return 1 if the recorded outcome is exactly 'D', and 0 for anything else, including null."""
    return outcome.eqNullSafe("D").cast("int")


def sorted_team_pair() -> list[Column]:
    """Return ``home`` and ``away`` in sorted order, so the pair doesn't depend on the venue."""
    return [F.least("home", "away"), F.greatest("home", "away")]


def pair_key() -> list[Column]:
    """Return ``sorted_team_pair`` aliased as ``first_team`` and ``second_team``."""
    return [
        team.alias(name)
        for team, name in zip(sorted_team_pair(), ("first_team", "second_team"))
    ]


def count_valid_odds() -> Column:
    """Count how many of a row's three odds are finite and positive."""
    return F.size(F.array_compact(F.array(*map(_implied_probability, ODDS_COLUMNS))))


def overround() -> Column:
    """Return the sum of the implied probabilities of a row's valid odds, or null if none are valid."""
    home, draw, away = (
        F.coalesce(_implied_probability(name), F.lit(0.0)) for name in ODDS_COLUMNS
    )
    return F.nullif(home + draw + away, F.lit(0.0))


def market_draw_probability() -> Column:
    """Return the implied draw probability net of the bookmaker's margin, or null without valid draw odds."""
    return _implied_probability("odds_draw") / overround()


def _implied_probability(odds_column: str) -> Column:
    return F.expr(
        f"CASE WHEN {odds_column} > 0 AND {odds_column} < double('inf') THEN 1 / {odds_column} END"
    )
