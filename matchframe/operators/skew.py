"""Skewed key detection and salted joins.

Adaptive query execution splits a skewed join only if both sides are shuffled for it and the next step
doesn't reuse its partitioning. Joining a group's rows to an aggregate of that group meets neither condition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.session import get_task_count

ROWS_PER_LANE = 50_000

# Only this many of the largest keys are salted. Any other key holds under 1/10,000 of the rows.
MAX_SKEWED_KEYS = 10_000
FIRST_COPIES = 256


def find_skewed_keys(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the keys that need more than one salt bucket, with the bucket count in ``_lanes``."""
    return select_skewed_keys_by_load(
        rows.groupBy(*on).agg(F.count("*").alias("_rows")),
        on,
        F.col("_rows") / ROWS_PER_LANE,
    )


def select_skewed_keys_by_load(
    keys: DataFrame, on: Sequence[str], load: Column
) -> DataFrame:
    """Like ``find_skewed_keys``, for distinct keys with a precomputed ``load``, measured in salt buckets."""
    bucket_counts = keys.select(*on, F.ceil(load).alias("_lanes")).filter("_lanes > 1")
    return bucket_counts.orderBy(F.desc("_lanes"), *on).limit(MAX_SKEWED_KEYS)


def in_lanes(
    rows: DataFrame,
    summaries: DataFrame,
    on: Sequence[str],
    row_id: str,
    skewed_keys: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``lane`` salt to both sides, hashing a skewed key's rows into buckets and replicating its summaries to each."""
    skewed_keys = F.broadcast(
        find_skewed_keys(rows, on) if skewed_keys is None else skewed_keys
    )
    rows, summaries = (
        side.join(skewed_keys, list(on), "left").fillna(1, ["_lanes"])
        for side in (rows, summaries)
    )
    salted = rows.withColumn(
        "lane", F.expr(f"pmod(xxhash64('lane', {row_id}), _lanes)")
    )
    # Replicate in two stages, so that no single task has to write every replica of one key.
    replicated = (
        summaries.withColumn(
            "lane", F.expr(f"explode(sequence(0, least(_lanes, {FIRST_COPIES}) - 1))")
        )
        .repartition(get_task_count(rows.sparkSession), *on, "lane")
        .withColumn(
            "lane", F.expr(f"explode(sequence(lane, _lanes - 1, {FIRST_COPIES}))")
        )
    )
    return salted.drop("_lanes"), replicated.drop("_lanes")


def salted_join(
    rows: DataFrame,
    summaries: DataFrame,
    on: Sequence[str],
    row_id: str,
    skewed_keys: DataFrame | None = None,
) -> DataFrame:
    """Inner join many rows per key to a few summary rows per key, salting the skewed keys.

    ``row_id`` names the column that uniquely identifies a row, or is ``*`` to hash all columns. ``rows``
    is scanned twice, unless the result of ``select_skewed_keys_by_load`` is passed as ``skewed_keys``.
    """
    salted, replicated = in_lanes(rows, summaries, on, row_id, skewed_keys)
    return salted.join(replicated, [*on, "lane"]).drop("lane")


class SkewAwareJoin:
    """A reusable join on one ``key`` that detects skew once, from the ``rows`` counts in a materialized ``sizes`` table.

    Falls back to a plain join if no key is skewed, so iterative algorithms avoid the salting overhead.
    """

    def __init__(self, sizes: DataFrame, key: str, rows: str):
        skewed_keys = select_skewed_keys_by_load(
            sizes, [key], F.col(rows) / ROWS_PER_LANE
        )
        self._key = key
        self._heavy = None if skewed_keys.isEmpty() else skewed_keys

    def __call__(
        self,
        rows: DataFrame,
        summaries: DataFrame,
        how: str = "inner",
        shuffled: bool = False,
    ) -> DataFrame:
        """Join many rows per key to a few summary rows ('inner' or 'left'). ``shuffled`` forces a sort-merge join."""
        on = [self._key]
        if self._heavy is not None:
            (rows, summaries), on = in_lanes(rows, summaries, on, "*", self._heavy), [
                *on,
                "lane",
            ]
        return rows.join(
            summaries.hint("merge") if shuffled else summaries, on, how
        ).drop(*on[1:])
