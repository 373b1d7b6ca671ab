"""Point-in-time league positions before each match.

Cross joining teams with match days would be too expensive for a large league. Instead, each day's
results are recorded as deltas: -1 for a team's old standing and +1 for its new one. A position is
then 1 plus the sum of the deltas for better standings on earlier days. Earlier days are covered by
ranges of 1, 2, 4, ... match days, as in a Fenwick tree, so the cost is O(games * log(days)),
regardless of the number of teams.

A league table that fits in one task is shuffled once and ranked in memory, so its ranges are never
written to disk. Only the ranges of larger tables are distributed across the cluster.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.operators.history import join_both_teams, explode_team_games
from matchframe.operators.ordering import with_running_sums
from matchframe.operators.skew import find_skewed_keys, salted_join
from matchframe.session import materialize, get_task_count

TABLE_KEY = ["league", "season"]
TABLE_DAY_KEY = ["table_id", "day_no"]
# Ranking criteria in priority order, each mapped to the SQL expression for one game's contribution.
STANDING_MEASURES = {
    "points": "points",
    "goal_difference": "bigint(gf) - ga",
    "goals": "gf",
}


def table_positions(matches: DataFrame) -> DataFrame:
    """Return the table size, both teams' positions and the position gap for each match with a league and season.

    A league table includes only teams that have already played in it; any other team's position is
    null. Tied teams share a position.
    """
    results = matches.filter("league IS NOT NULL AND season IS NOT NULL").select(
        "match_id", *TABLE_KEY, "match_date", "home", "away", "home_goals", "away_goals"
    )
    skewed_keys = F.broadcast(materialize(find_skewed_keys(results, TABLE_KEY)))
    if skewed_keys.isEmpty():
        return _compute_positions_in_memory(results)
    unskewed_positions = _compute_positions_in_memory(
        results.join(skewed_keys, TABLE_KEY, "left_anti")
    )
    return unskewed_positions.union(
        _compute_positions_distributed(
            materialize(results.join(skewed_keys, TABLE_KEY, "left_semi"))
        )
    )


def _compute_positions_in_memory(results: DataFrame) -> DataFrame:
    """Compute positions for league tables that fit in one task, buffering one batch and one incomplete table at a time."""

    def rank_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            rows = (
                pa.Table.from_batches([*pending, batch])
                .combine_chunks()
                .to_batches()[0]
            )
            key_codes = [
                rows[name].dictionary_encode().indices.to_numpy() for name in TABLE_KEY
            ]
            table_idx = np.diff(key_codes, prepend=0).any(axis=0).cumsum()
            if last_table_start := np.searchsorted(table_idx, table_idx[-1]):
                yield _compute_batch_positions(
                    rows[:last_table_start], table_idx[:last_table_start]
                )
            pending = [rows[last_table_start:]]
        yield from (
            _compute_batch_positions(rows, np.zeros(len(rows), np.int64))
            for rows in pending
        )

    output_columns = (
        f"int(NULL) AS {name}"
        for name in ("table_size", "home_position", "away_position")
    )
    sorted_results = results.repartition(
        get_task_count(results.sparkSession), *TABLE_KEY
    ).sortWithinPartitions(*TABLE_KEY, "match_date")
    positions = sorted_results.mapInArrow(
        rank_partition, results.selectExpr("match_id", *output_columns).schema
    )
    return positions.selectExpr(
        "*", "abs(home_position - away_position) AS position_gap"
    )


def _compute_batch_positions(
    batch: pa.RecordBatch, table_idx: np.ndarray
) -> pa.RecordBatch:
    """Compute table sizes and positions for a batch of complete league tables, sorted by ``table_idx`` and date."""
    day_idx = (
        np.diff(batch["match_date"].cast(pa.int32()).to_numpy(), prepend=0) != 0
    ).cumsum()
    day_no = day_idx - day_idx[np.searchsorted(table_idx, table_idx)]
    bits = int(day_no.max()).bit_length()
    table_day = table_idx << bits | day_no
    team_idx = (
        pa.concat_arrays([batch["home"], batch["away"]])
        .dictionary_encode()
        .indices.to_numpy()
    )
    team_keys = np.tile(table_idx, 2) * len(team_idx) + team_idx
    team_days, first_idx, inverse_idx = np.unique(
        team_keys << bits | np.tile(day_no, 2), return_index=True, return_inverse=True
    )
    team_keys = team_days >> bits
    day_keys = np.tile(table_day, 2)[first_idx]
    has_played = np.diff(team_keys, prepend=-1) == 0

    goals_for = np.concatenate(
        [batch["home_goals"].to_numpy(), batch["away_goals"].to_numpy()]
    ).astype(np.int64)
    goal_diff = goals_for - np.roll(goals_for, len(batch))
    daily_totals = np.zeros((len(STANDING_MEASURES), len(day_keys)), np.int64)
    for totals, increments in zip(
        daily_totals, (3 * (goal_diff > 0) + (goal_diff == 0), goal_diff, goals_for)
    ):
        np.add.at(totals, inverse_idx, increments)
    running_totals = daily_totals.cumsum(axis=1)
    running_totals -= (running_totals - daily_totals)[
        :, np.searchsorted(team_keys, team_keys)
    ]
    ascending_idx = np.lexsort(running_totals[::-1])
    standing = np.zeros(len(day_keys), np.int64)
    standing[ascending_idx[1:]] = (
        np.diff(running_totals[:, ascending_idx]).any(axis=0).cumsum()
    )

    position = pa.array(
        1 + _count_teams_ahead(day_keys, standing, has_played, bits),
        pa.int32(),
        mask=~has_played,
    ).take(inverse_idx)
    debut_days = np.sort(day_keys[~has_played])
    table_size = (
        np.searchsorted(debut_days, table_day)
        - np.searchsorted(debut_days, table_idx << bits)
    ).astype(np.int32)
    position_columns = {
        "home_position": position[: len(batch)],
        "away_position": position[len(batch) :],
    }
    return pa.record_batch(
        {"match_id": batch["match_id"], "table_size": table_size, **position_columns}
    )


def _count_teams_ahead(
    day_keys: np.ndarray, standing_after: np.ndarray, has_played: np.ndarray, bits: int
) -> np.ndarray:
    """Count the teams ahead of each team at the start of each day, using the ranges of ``_rank_daily_standings``."""
    standing_before = np.roll(standing_after, 1)
    teams_ahead = np.zeros(len(day_keys), np.int64)
    for bit in range(bits):
        is_set = day_keys >> bit & 1 == 1
        offset = (day_keys >> bit + 1) * len(day_keys)
        queries = np.flatnonzero(is_set & has_played)
        for delta, update_keys in (
            (1, (offset + standing_after)[~is_set]),
            (-1, (offset + standing_before)[~is_set & has_played]),
        ):
            start, end = np.searchsorted(
                np.sort(update_keys),
                [
                    offset[queries] + standing_before[queries] + 1,
                    offset[queries] + len(day_keys),
                ],
            )
            teams_ahead[queries] += delta * (end - start)
    return teams_ahead


def _compute_positions_distributed(results: DataFrame) -> DataFrame:
    """Compute positions for league tables of any size."""
    numbered = materialize(_with_table_day(results))
    team_days = materialize(_compute_daily_standings(numbered))
    debuts = team_days.groupBy(*TABLE_DAY_KEY).agg(
        F.expr("count_if(previous_day IS NULL) AS debuts")
    )
    sizes = debuts.selectExpr(
        *TABLE_DAY_KEY,
        "sum(debuts) OVER (PARTITION BY table_id ORDER BY day_no) - debuts AS size",
    )
    positions = join_both_teams(
        numbered, "match_id", _rank_daily_standings(team_days), TABLE_DAY_KEY
    )
    with_size = salted_join(numbered, sizes, TABLE_DAY_KEY, "match_id")
    return with_size.join(positions, "match_id", "left").selectExpr(
        "match_id",
        "int(size) AS table_size",
        "home_position",
        "away_position",
        "abs(home_position - away_position) AS position_gap",
    )


def _with_table_day(matches: DataFrame) -> DataFrame:
    """Add ``table_id``, ``day_no`` (the match day's index in that table) and ``bits`` (the bit width of those indices)."""
    day_key = ["league", "season", "match_date"]
    table_window = Window.partitionBy("league", "season")
    days = matches.groupBy(*day_key).agg(F.min("match_id").alias("lowest_id"))
    day_numbers = days.select(
        *day_key,
        F.min("lowest_id").over(table_window).alias("table_id"),
        (F.row_number().over(table_window.orderBy("match_date")) - 1).alias("day_no"),
        F.length(F.bin(F.count("*").over(table_window) - 1)).alias("bits"),
    )
    results = matches.select(
        "match_id", *day_key, "home", "away", "home_goals", "away_goals"
    )
    return salted_join(results, day_numbers, day_key, "match_id").drop(
        "league", "season"
    )


def _compute_daily_standings(matches: DataFrame) -> DataFrame:
    """Return each team's standing before and after each of its match days in a table, with its previous and next match day."""
    grouped_games = explode_team_games(matches, *TABLE_DAY_KEY, "bits").groupBy(
        *TABLE_DAY_KEY, "bits", "team"
    )
    daily_totals = grouped_games.agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in STANDING_MEASURES.items())
    )
    team_window = "PARTITION BY table_id, team ORDER BY day_no"
    return daily_totals.selectExpr(
        *TABLE_DAY_KEY,
        "bits",
        "team",
        f"lag(day_no) OVER ({team_window}) AS previous_day",
        f"lead(day_no) OVER ({team_window}) AS next_day",
        *(
            f"sum({name}) OVER ({team_window} ROWS UNBOUNDED PRECEDING) AS evening_{name}"
            for name in STANDING_MEASURES
        ),
        *(
            f"sum({name}) OVER ({team_window} ROWS UNBOUNDED PRECEDING) - {name} AS morning_{name}"
            for name in STANDING_MEASURES
        ),
    )


def _rank_daily_standings(team_days: DataFrame) -> DataFrame:
    """Return each team's position at the start of every match day it plays, except its first.

    One day precedes another if and only if it has a 0 at the highest bit where their numbers differ.
    So a delta is emitted for each 0 bit of its day and a rank query for each 1 bit, both keyed by
    the higher bits; every earlier delta then shares exactly one range with the query. A +1 and a -1
    for the same standing within one range cancel out, so neither is emitted.
    """
    before_columns, after_columns = (
        ", ".join(f"{prefix}_{name}" for name in STANDING_MEASURES)
        for prefix in ("morning", "evening")
    )
    is_query = "is_one AND previous_day IS NOT NULL"
    is_removal = "NOT is_one AND previous_day >> bit <> day_no >> bit"
    is_insertion = "NOT is_one AND NOT (next_day >> bit <=> day_no >> bit)"
    stack_expr = f"stack(3, {is_query}, 0, {before_columns}, {is_removal}, -1, {before_columns}, {is_insertion}, 1, {after_columns})"
    events = (
        team_days.selectExpr("*", "explode(sequence(0, bits - 1)) AS bit")
        .selectExpr(
            "*",
            "getbit(day_no, bit) = 1 AS is_one",
            "day_no >> (bit + 1) AS upper_bits",
        )
        .selectExpr(
            *TABLE_DAY_KEY,
            "team",
            "bit",
            "upper_bits",
            f"{stack_expr} AS (filed, moves, {', '.join(STANDING_MEASURES)})",
        )
    )
    # Sort a query before the deltas of the same standing, so that only strictly better standings count.
    sort_order = [*map(F.desc, STANDING_MEASURES), F.abs("moves"), "team", "day_no"]
    running_sums = with_running_sums(
        events.filter("filed"), sort_order, ["moves"], ["table_id", "bit", "upper_bits"]
    )
    return (
        running_sums.filter("moves = 0")
        .groupBy(*TABLE_DAY_KEY, "team")
        .agg(F.expr("int(1 + sum(moves_so_far)) AS position"))
    )
