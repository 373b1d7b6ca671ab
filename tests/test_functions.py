import csv
import io
import json
import math
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from matchframe.functions import dates, football, numbers
from tests.support import make_df, spark_conf, collect_tuples


def evaluate(spark, function, data_type: str, values) -> list:
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in collect_tuples(df.select(function(F.col("value"))))]


def assert_maps(spark, function, data_type: str, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, function, data_type, cases))) == cases


def test_result_date_parses_day_first_and_iso_formats(spark):
    valid_cases = {
        "10/08/2021": date(2021, 8, 10),
        " 1/8/21 ": date(2021, 8, 1),
        "2021-08-10": date(2021, 8, 10),
        "31/12/69": date(2069, 12, 31),
        "01/01/70": date(1970, 1, 1),
        "01/01/1678": date(1678, 1, 1),
    }
    invalid_inputs = [
        "31/02/2021",
        "00/00/0000",
        "14/03/202",
        "2021-8-1",
        "31/12/1677",
        "2262-01-01",
        "1/8/21\n",
        "",
        None,
    ]
    assert_maps(
        spark,
        dates.result_date,
        "string",
        {**valid_cases, **dict.fromkeys(invalid_inputs)},
    )


def test_result_date_ignores_leading_space(spark):
    years = [
        *(f"{year:02}" for year in range(100)),
        "1999",
        "2000",
        "2024",
        "2099",
        "2100",
        "2262",
    ]
    texts = [
        (f"{day}/{year}",)
        for day in ("29/02", "31/12", "00/01", "01/13")
        for year in years
    ]
    date_columns = (
        dates.result_date(F.concat(F.lit(pad), "text")) for pad in ("", " ")
    )
    rows = spark.createDataFrame(texts, "text string").select(*date_columns).collect()
    assert [unpadded for unpadded, _ in rows] == [padded for _, padded in rows]


def test_iso_date_accepts_only_strict_iso_format(spark):
    invalid_inputs = [
        " 2024-02-29",
        "2023-02-29",
        "2024-02-29T12:00",
        "29/02/2024",
        "２０２４-02-29",
    ]
    assert_maps(
        spark,
        dates.iso_date,
        "string",
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid_inputs)},
    )


def test_timestamp_conversions_ignore_session_time_zone(spark):
    cases = {
        "2025-01-18T16:09:56.274393+00:00": datetime(
            2025, 1, 18, 16, 9, 56, 274393, UTC
        ),
        "2025-01-18T17:09+0100": datetime(2025, 1, 18, 16, 9, tzinfo=UTC),
        "2025-01-18T16:09:56": datetime(2025, 1, 18, 16, 9, 56, tzinfo=UTC),
        **dict.fromkeys(["16:09", "2025", "2025-13-01T00:00:00Z", "now"]),
    }
    with spark_conf(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert_maps(spark, dates.iso_instant, "string", cases)
        assert_maps(
            spark,
            dates.utc_date,
            "timestamp",
            {datetime(1969, 12, 31, 23, tzinfo=UTC): date(1969, 12, 31)},
        )


def test_format_utc_timestamp_requires_timezone_aware_datetime():
    assert (
        dates.format_utc_timestamp(datetime.fromisoformat("2025-06-01T14:00+02:00"))
        == "2025-06-01T12:00:00.000000+00:00"
    )
    with pytest.raises(ValueError, match="time zone"):
        dates.format_utc_timestamp(datetime(2025, 6, 1))


@pytest.mark.parametrize("places", [1, 2, 3])
def test_round_exact_matches_python_round_near_ties(spark, places):
    ties = [number / 2000 for number in range(-2000, 6001)]
    values = ties + [
        math.nextafter(tie, direction) for tie in ties for direction in (-9, 9)
    ]
    rounded = evaluate(
        spark, lambda value: numbers.round_exact(value, places), "double", values
    )
    assert rounded == [round(value, places) for value in values]
    assert all(math.copysign(1, value) == 1 for value in rounded if value == 0)


def test_number_parsing_and_percent_conversion(spark):
    assert_maps(
        spark,
        numbers.whole_number,
        "string",
        {" 2.0 ": 2, "-1": -1, "2.5": None, "3e9": None, "2d": None},
    )
    assert_maps(
        spark,
        numbers.finite_number,
        "string",
        {".5": 0.5, **dict.fromkeys(["1e999", "NaN", "0x1p3", ""])},
    )
    assert_maps(
        spark,
        numbers.whole_percent,
        "double",
        {0.125: 13, -0.125: -13, 0.285: 28, 1e300: None},
    )


def test_market_probability_is_normalized_over_valid_odds(spark):
    cases = {
        (2.0, 3.0, 4.0): (3, pytest.approx(4 / 13)),
        (None, 4.0, 4.0): (2, 0.5),
        (2.0, 4.0, -1.0): (2, 1 / 3),
        (math.nan, 4.0, math.inf): (1, 1.0),
        (2.0, 0.0, 4.0): (2, None),
        (None, None, None): (0, None),
    }
    odds_df = make_df(
        spark, "odds_home double, odds_draw double, odds_away double", cases
    )
    assert collect_tuples(
        odds_df.select(football.count_valid_odds(), football.market_draw_probability())
    ) == list(cases.values())
