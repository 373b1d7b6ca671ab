"""Small input tables that cover edge cases. All data is synthetic, and malformed values are intentional."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from matchframe.sources.tables import SCHEMAS
from tests.support import random_results, result

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
START_TIME = datetime(2025, 1, 1, tzinfo=UTC)
EDGE_CASE_NAMES = [
    " Team 1",
    "TEAM 1",
    'Old "B", Boys',
    "back\\slash",
    "Sø 蹴球団 ",
    "NA",
    "#1",
    '"',
    '""',
    " ",
]
EDGE_CASE_NAMES += ["two\nlines", "cr\rlf\r\n", "lone\rreturn", "nul\0"]
IRREGULAR_DATES = [
    None,
    "",
    "TBC",
    "31/02/2024",
    "1/8/24",
    " 2024-08-01 ",
    "2024-8-1",
    "01/08/69",
    "01/08/70",
    "01/08/202",
]
BOUNDARY_DATES = [
    "31/12/1677",
    "01/01/1678",
    "2261-12-31",
    "2262-01-01",
    "01/08/2024\n",
    "29/02/2024",
    "29/02/23",
]
CSV_HEADER = "Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR,B365H,B365D,B365A"


def match_results() -> list[dict]:
    edge_case_overrides = [
        *({"date_text": text} for text in IRREGULAR_DATES + BOUNDARY_DATES),
        *({"home": name} for name in [*EDGE_CASE_NAMES, None, ""]),
        {"away": None, "date_text": None},
        {"home_goals": None},
        {"home_goals": 2**31 - 1, "away_goals": -(2**31)},
        {"outcome": '"D"', "odds_draw": 1e-7, "odds_home": 1e22},
    ]
    edge_case_rows = [
        {**result(10_000 + i, "2024-08-01", "Team 2", "Team 3", 1, 1), **overrides}
        for i, overrides in enumerate(edge_case_overrides)
    ]
    # Stored versions of the matches in west_2425.csv.
    overrides_by_day = {
        1: {},
        2: {},
        3: {"outcome": None},
        4: {"odds_home": 2.0},
        6: {},
    }
    west_rows = [
        {
            **result(
                11_000 + day,
                f"2024-08-0{day}",
                "A",
                "B",
                1,
                1,
                league="west",
                odds_draw=3.0,
            ),
            **overrides,
        }
        for day, overrides in overrides_by_day.items()
    ]
    return random_results(400) + edge_case_rows + west_rows


def result_files() -> list[dict]:
    simple_csv = f"{CSV_HEADER}\n10/08/2024,A,B,1,1,D,2,3,4\n10/08/2024,A,B,1,1,D,2,3,4\n17/08/24,B,A,2.0,0,H,NA,,x\n"
    malformed_csv = "\r\n".join(
        [
            '\ufeffAwayTeam,"Date",Notes,HomeTeam,FTAG,FTHG,,Date',
            '"Old ""B"", Boys",2024-09-01,"a,b", A ,0, 3 ,x,junk',
            "",
            ",,,,,",
            " ",
            "B,1/9/2024",
            '"two\r\n\nlines, ""B""",2024-09-02,"\n",A,0,0',
            'B,2024-09-04,"a stray quote,A,1,0',
            'O"Neill,2024-09-03,6" of snow,A,1,0',
            'B,1/9/2024,,"NA",1,1',
            "B,1/9/2024,,A,1.5,1e1,,,surplus,fields",
            "B,1/9/2024,,A,99999999999,inf",
            'AwayTeam,"Date",Notes,HomeTeam,FTAG,FTHG,,Date',
        ]
    )
    files = [
        ("north_2425.csv", 1, 200, simple_csv),
        ("north_2425.csv", 2, 200, malformed_csv),
        ("north_2425.csv", 3, 503, simple_csv),
        ("south_2_2324.csv", 5, 200, malformed_csv),
        ("south_2_2324.csv", 5, 302, simple_csv),
        ("south_2_2425.csv", 1, 200, simple_csv),
        ("south_2_2425.csv", 2, 200, "<html>\n<p>Sorry</p>"),
        ("north_2324.csv", 1, None, None),
        ("north_2223.csv", 1, 200, None),
        ("north_2122.csv", 1, 200, CSV_HEADER),
        (
            "west_2425.csv",
            1,
            200,
            "\n".join(
                [CSV_HEADER, *(f"0{day}/08/2024,A,B,1,1,D,,3," for day in "122345")]
            ),
        ),
        ("blank_first_2122.csv", 1, 200, f"\n{simple_csv}"),
        ("no_teams_2122.csv", 1, 200, "Date,Home,Away,FTHG,FTAG\n10/08/2024,A,B,1,1"),
        *(
            (name, 1, 200, simple_csv)
            for name in (
                "north_2425.CSV",
                "north_2425.csv.bak",
                "extra.csv",
                "_2425.csv",
                ".csv",
            )
        ),
        *(
            (name, 1, 200, simple_csv)
            for name in (
                "../up/é [1]*+%41:_0102.csv",
                "_hidden_2425.csv",
                "NORTH_2425.csv",
            )
        ),
    ]
    return [
        {
            "download_id": download_id,
            "file_name": name,
            "fetched_at": START_TIME + timedelta(days),
            "http_status": status,
            "csv_text": text,
        }
        for download_id, (name, days, status, text) in enumerate(files)
    ]


def fixtures() -> list[dict]:
    rng = random.Random(1)
    teams = [f"Team {i}" for i in range(11)] * 4 + EDGE_CASE_NAMES + [None, ""]
    dates = (
        ["2025-04-19", "2025-04-20", "2024-03-19", "2020-01-01", "2027-01-01"] * 12
        + IRREGULAR_DATES
        + BOUNDARY_DATES
    )
    probabilities = [
        0.0,
        1.0,
        0.3,
        0.38,
        0.3506,
        0.3514,
        0.0005,
        0.0625,
        0.2999,
        None,
        math.nan,
        -0.1,
        1.1,
    ]
    return [
        {
            "fixture_id": fixture_id,
            "board_id": rng.choice([1, 1, 2, 3, rng.randrange(-3, 30)]),
            "home": rng.choice(teams),
            "away": rng.choice(teams),
            "date_text": rng.choice(dates),
            "odds_home": rng.choice([2.0, 2.0, None, math.nan]),
            "odds_draw": rng.choice([4.0, 3.1, None, 0.0, math.inf]),
            "odds_away": rng.choice([4.0, 4.0, -1.0]),
            "feed_prob": rng.choice(
                [rng.choice(probabilities), 0.25, round(rng.random(), 4)]
            ),
            "listed_at": START_TIME + timedelta(hours=rng.randrange(10)),
        }
        for fixture_id in rng.sample(range(2000), 250)
    ]


def fixture_files() -> list[dict]:
    def make_entry(
        home: str | None, away: str = "Team 0", day: str = "2025-04-19"
    ) -> dict:
        return {"home": home, "away": away, "date": day}

    def make_api_match(home: str | None, status: str | None = "SCHEDULED") -> dict:
        teams = {"homeTeam": {"name": home}, "awayTeam": {"name": "B"}}
        return {"utcDate": "2025-04-19T15:00:00Z", "status": status, **teams}

    valid_json = json.dumps([make_entry(f"Team {i % 9}") for i in range(14)], indent=2)
    payloads = [
        valid_json,
        json.dumps(
            [
                *map(make_entry, EDGE_CASE_NAMES),
                make_entry(None),
                make_entry("A", ""),
                make_entry("A", day="19/04/2025"),
                {},
                None,
            ]
        ),
        json.dumps(
            [
                make_entry("Team 1"),
                7,
                [make_entry("A")],
                {**make_entry("Team 2"), "note": {"home": "X"}},
            ]
        ),
        json.dumps(
            {
                "matches": [
                    make_api_match("A", "FINISHED"),
                    make_api_match("Sø"),
                    make_api_match(None),
                    make_api_match("A", None),
                    None,
                ]
            }
        ),
        json.dumps(
            {
                "matches": [
                    {"status": "SCHEDULED", "homeTeam": "A", "awayTeam": None},
                    make_api_match("A"),
                ]
            }
        ),
        *(
            " [ ] ",
            valid_json[:-9],
            valid_json + "]",
            valid_json + " x",
            "[{'home': 'A'}]",
            json.dumps(make_entry("A")),
        ),
        *(
            '{"errorCode": 429, "message": "Slow down"}',
            "",
            None,
            "null",
            '[],"end":0} junk',
        ),
    ]
    return [
        {"board_id": board_id, "json_text": payload}
        for board_id, payload in enumerate(payloads, 1)
    ]


def forecasts() -> list[dict]:
    rng = random.Random(2)
    match_ids = [record["match_id"] for record in match_results()] + [None, 999_999]
    edge_cases = [0.0, 1.0, 0.3, 0.38, 0.7, None, math.nan, 2.0]
    rows = [
        {
            "forecast_id": forecast_id,
            "match_id": match_ids[0] if rng.random() < 0.1 else rng.choice(match_ids),
            "forecaster": rng.choice(
                ["owl"] * 5 + ["Owl", "", None, f"tipster {rng.randrange(25)}"]
            ),
            "draw_prob": rng.choice([rng.random(), rng.choice(edge_cases)]),
            "issued_at": START_TIME + timedelta(rng.choice([0, 1, -288])),
        }
        for forecast_id in range(600)
    ]
    return rows + rng.sample(rows, 40)


def release_files() -> list[dict]:
    def make_pick(home: str | None, **overrides: object) -> dict:
        stats = {
            "recent_form_gap_ppg": 0.2,
            "table_points_gap": 1,
            "combined_recent_goals": "many",
        }
        metrics = {
            "draw_probability": 0.375,
            "vs_baseline": -0.005,
            "confidence": "High",
            "supporting_stats": stats,
        }
        return {
            "home": home,
            "away": "Team 3",
            "date": "2024-08-01",
            "analysis": ["é", "b | c"],
            **metrics,
            **overrides,
        }

    def make_tier(
        *picks: dict | None, released_at: str = "2025-01-18T16:09:56.274393+00:00"
    ) -> dict:
        return {
            "label": "Old",
            "released_at": released_at,
            "picks": picks,
            "editor": {"initials": "AB"},
        }

    def make_document(
        tiers: object, updated_at: str = "2025-01-19T00:30:00+01:00"
    ) -> str:
        return json.dumps(
            {"updated_at": updated_at, "league_draw_rate": 0.285, "tiers": tiers},
            indent=1,
        )

    full_document = make_document(
        {
            "1": make_tier(
                make_pick("Team 2"),
                make_pick("Team 2"),
                make_pick("TEAM 1", analysis=None, confidence="high"),
            ),
            "2": make_tier(
                make_pick(None),
                None,
                make_pick(
                    "X", analysis=[], supporting_stats=None, draw_probability="n/a"
                ),
            ),
            "3": make_tier(
                make_pick("Team 2"),
                make_pick(None),
                make_pick("Team 2", date="1/8/2024"),
                released_at="2025-01-17T23:59:59.999999Z",
            ),
            "4": make_tier(
                make_pick("Y"),
                make_pick("Y"),
                released_at="2025-01-18T23:30:00.5+00:00",
            ),
        }
    )
    payloads = [
        full_document,
        make_document(
            {
                "1": None,
                "2": make_tier(),
                "3": {},
                'odd "key"': {"picks": None},
                "": make_tier(make_pick("Z"), released_at="soon"),
            }
        ),
        *(
            full_document[:-20],
            make_document({}),
            make_document(None),
            make_document([1]),
            make_document({"3": make_tier(make_pick("Z"))}, updated_at="yesterday"),
        ),
        *("{}", "[]", full_document + "}", "", None),
    ]
    return [
        {"board_id": board_id, "json_text": payload}
        for board_id, payload in [*enumerate(payloads, 1), (99, full_document)]
    ]


def release_runs() -> list[dict]:
    rng = random.Random(3)
    rows = [
        {
            "run_id": run_id,
            "board_id": rng.choice([1, rng.randrange(35), rng.randrange(35)]),
            "run_at": START_TIME + timedelta(hours=rng.randrange(-1, 11)),
            "up_to_tier": rng.choice([1, 1, 2, 2, 3, 0, 4, None]),
        }
        for run_id in rng.sample(range(500), 70)
    ]
    return rows + rng.sample(rows, 10)


def build_tables() -> dict[str, list[dict]]:
    factories = (
        match_results,
        result_files,
        fixtures,
        fixture_files,
        forecasts,
        release_files,
        release_runs,
    )
    leagues = [
        {"league": league, "league_code": league[:2]}
        for league in ("north", "south_2", "east")
    ]
    return {
        "leagues": leagues,
        **{factory.__name__: factory() for factory in factories},
    }


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    columns = (column.split() for column in SCHEMAS[table].split(","))
    pq.write_table(
        pa.Table.from_pylist(
            rows, pa.schema((name, ARROW_TYPES[dtype]) for name, dtype in columns)
        ),
        path,
    )


def write(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    for table, rows in rows_by_table.items():
        write_table(output_dir / f"{table}.parquet", table, rows)
    return str(output_dir)
