"""Helpers for building small test inputs and comparing results."""

import math
import random
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, date, datetime, time, timedelta

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchframe.operators.results import clean_matches
from matchframe.queries import plain_sql
from matchframe.settings import ModelSettings, TreeSettings
from matchframe.sources.tables import SCHEMAS

# Just enough trees to fit some signal, for tests that exercise the pipeline rather than model accuracy.
FAST_MODEL_SETTINGS = ModelSettings(trees=TreeSettings(trees=12, learning_rate=0.3))

DEFAULT_RUN_TIME = datetime(2025, 6, 1, 12, tzinfo=UTC)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def matches_of(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return clean_matches(make_df(spark, "match_results", records))


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(plain_sql.load_definition(name)).to_arrow_table()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    row_values = (row.values() if isinstance(row, dict) else row for row in rows)
    return [
        tuple(
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in row
        )
        for row in row_values
    ]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, counting duplicates. Doubles get a tolerance, as summation order varies."""

    def sort_key(row: tuple) -> tuple:
        exact_key = repr([value for value in row if not isinstance(value, float)])
        return exact_key, [
            (index, round(value, 9))
            for index, value in enumerate(row)
            if isinstance(value, float)
        ]

    def is_close(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-13) or (
                math.isnan(left) and math.isnan(right)
            )
        return left == right

    actual, expected = sorted(collect_tuples(actual), key=sort_key), sorted(
        collect_tuples(expected), key=sort_key
    )
    mismatches = [
        (a, e)
        for a, e in zip(actual, expected)
        if len(a) != len(e) or not all(map(is_close, a, e))
    ]
    assert mismatches[:2] == []
    assert len(actual) == len(expected)


def roc_auc(label: np.ndarray, score: np.ndarray) -> float:
    """Return the ROC AUC: the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    return (
        np.sign(np.subtract.outer(score[label == 1], score[label == 0])).mean() + 1
    ) / 2


@contextmanager
def spark_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_queries_concurrently(
    jobs: Mapping[object, Callable[[], DataFrame]],
) -> dict[object, Future]:
    """Run queries in a thread pool. Each future holds an Arrow table, or an exception for the relevant test to report."""
    with ThreadPoolExecutor(6) as pool:
        return {
            key: pool.submit(lambda job=job: job().toArrow())
            for key, job in jobs.items()
        }


def result(
    match_id: int,
    day: str,
    home: str,
    away: str,
    home_goals: int,
    away_goals: int,
    **overrides,
) -> dict:
    """Build a match result record, loaded at 22:00 UTC on the match date, with the outcome derived from the score."""
    match_date = date.fromisoformat(day)
    return {
        "match_id": match_id,
        "league": "north",
        "season": "2425",
        "date_text": match_date.strftime("%d/%m/%Y"),
        "match_date": match_date,
        "home": home,
        "away": away,
        "home_goals": home_goals,
        "away_goals": away_goals,
        "outcome": "D" if home_goals == away_goals else "HA"[home_goals < away_goals],
        "loaded_at": datetime.combine(match_date, time(22), UTC),
        **overrides,
    }


def random_results(count: int, seed: int = 0, teams: int = 9) -> list[dict]:
    """Generate complete match results with edge cases: team and date skew, self-matches and late-arriving records."""
    rng = random.Random(seed)
    team_names = [f"Team {number}" for number in range(teams)]
    invalid_odds = [None, 0.0, -1.0, math.nan, math.inf]
    records = []
    for match_id in rng.sample(range(-count, 10 * count), count):
        day = date(2023, 9, 1) + timedelta(
            200 if rng.random() < 0.15 else 5 * rng.randrange(130)
        )
        home = team_names[0] if rng.random() < 0.33 else rng.choice(team_names)
        record = result(
            match_id,
            day.isoformat(),
            home,
            rng.choice(team_names),
            rng.randrange(4),
            rng.randrange(3),
        )
        record["league"] = rng.choice(
            ["north", "north", "north", "south_2", "south_2", "", None]
        )
        record["season"] = rng.choice(
            ["2324" if day < date(2024, 7, 1) else "2425"] * 9 + [None]
        )
        record["outcome"] = rng.choice([record["outcome"]] * 12 + [None, "", " d", "D"])
        record["loaded_at"] += timedelta(
            hours=rng.choice([0, 0, 0, 2, -48, 98, 24 * 40, 24 * 299, 24 * 400])
        )
        for odds_column in ("odds_home", "odds_draw", "odds_away"):
            record[odds_column] = rng.choice(
                [round(rng.uniform(1.5, 6), 2)] * 20 + invalid_odds
            )
        records.append(record)
    return records
