"""Entity resolution between team names in fixtures and their spellings in the results.

Features join on the exact team name, so an extra space or different case makes a known club unknown.
Names that differ only in case, whitespace or Unicode form are linked. Names that differ in
accents, punctuation or one letter may be different clubs, so those are only suggested.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.operators.history import explode_fixture_sides
from matchframe.operators.skew import SkewAwareJoin
from matchframe.session import materialize


def link_names(fixtures: DataFrame, matches: DataFrame) -> DataFrame:
    """Map each team name in the fixtures to its canonical spelling, the most frequent one in the results.

    ``link`` is 'exact' if the name is already canonical, 'respelt' if it maps to another spelling,
    and 'unknown' if nothing matches; only unknown names can have a ``suggestion``. ``games_as_listed``
    and ``games_linked`` count the games found under the original and the linked name. Spellings are
    reduced to one candidate per blocking key before the join, which avoids pairwise comparison.
    """
    fixture_teams = (
        explode_fixture_sides(fixtures).groupBy("team").agg(F.count("*").alias("sides"))
    )
    known_teams = materialize(
        explode_fixture_sides(matches).groupBy("team").agg(F.count("*").alias("games"))
    )
    linked = fixture_teams.join(known_teams, "team", "left")
    for match_type, key in (
        ("same", _spelling_key()),
        ("similar", _accent_insensitive_key()),
        ("near", _typo_keys()),
    ):
        candidates = (
            known_teams.withColumn("key", key)
            .groupBy("key")
            .agg(F.expr("min(struct(-games, team, games)) AS best"))
        )
        best_candidates = (
            fixture_teams.withColumn("key", key)
            .join(candidates, "key")
            .groupBy("team")
            .agg(F.min("best").alias(match_type))
        )
        linked = linked.join(best_candidates, "team", "left")
    return linked.selectExpr(
        "team",
        "sides",
        "CASE WHEN same IS NULL THEN 'unknown' WHEN same.team = team THEN 'exact' ELSE 'respelt' END AS link",
        "same.team AS linked_team",
        "coalesce(games, 0) AS games_as_listed",
        "coalesce(same.games, 0) AS games_linked",
        "CASE WHEN same IS NULL THEN coalesce(similar.team, near.team) END AS suggestion",
    )


def normalize_team_names(fixtures: DataFrame, links: DataFrame) -> DataFrame:
    """Replace ``home`` and ``away`` with the canonical names from ``link_names``. Unlinked names are unchanged."""
    name_lookup = materialize(links.select("team", "sides", "linked_team"))
    normalized = fixtures
    for side in ("home", "away"):
        side_lookup = name_lookup.withColumnRenamed("team", side)
        joined = SkewAwareJoin(side_lookup, side, "sides")(
            normalized,
            side_lookup.filter(f"linked_team <> {side}").drop("sides"),
            "left",
        )
        normalized = joined.withColumn(side, F.coalesce("linked_team", side)).drop(
            "linked_team"
        )
    return normalized.select(*fixtures.columns)


def merge_spellings(matches: DataFrame) -> DataFrame:
    """Normalize team names in the matches to the canonical spelling used by ``link_names``, unifying each club's history.

    Otherwise a game recorded under a variant spelling is missing from the club's form, totals and head-to-head record.
    """
    known_teams = materialize(
        explode_fixture_sides(matches).groupBy("team").agg(F.count("*").alias("sides"))
    )
    keyed_teams = known_teams.withColumn("key", _spelling_key())
    canonical_names = keyed_teams.groupBy("key").agg(
        F.expr("min(struct(-sides, team)).team AS linked_team")
    )
    return normalize_team_names(matches, keyed_teams.join(canonical_names, "key"))


def _spelling_key() -> Column:
    return F.collate(F.trim(F.regexp_replace("team", r"[\s\p{Z}]+", " ")), "UNICODE_CI")


def _accent_insensitive_key() -> Column:
    return F.collate(_alphanumeric_name(), "UNICODE_CI_AI")


def _typo_keys() -> Column:
    """Hash the name and each single-character deletion, so names one substitution, insertion or transposition apart share a key."""
    name = F.lower(_alphanumeric_name())
    positions = F.sequence(F.lit(1), F.length(name) + 1)
    return F.explode(
        F.transform(
            positions, lambda pos: F.xxhash64(F.overlay(name, F.lit(""), pos, 1))
        )
    )


def _alphanumeric_name() -> Column:
    return F.nullif(F.regexp_replace("team", r"[^\p{L}\p{N}\p{M}]+", ""), F.lit(""))
