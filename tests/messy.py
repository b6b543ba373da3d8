"""Generate a small league dataset covering a wide range of edge cases.

All names, responses and corrupted values are synthetic test data.
"""

import json
import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from boxtally import schema
from tests.build import make_arrow_table

# Start dates of the periods in which games are played.
PERIOD_START_DATES = [
    date(2025, 9, 26),
    date(2025, 10, 18),
    date(2026, 3, 9),
    date(2026, 3, 25),
]
FIRST_NAMES = [
    "Orla",
    "ORKA",
    "Ada",
    " Ada",
    "Émile",
    "Иван",
    "a_b",
    "x%",
    "b\\",
    "🏀",
    "",
    None,
]
FAMILY_NAMES = [
    "Stone",
    "stone",
    "da Silva",
    "Zed",
    "O'Hara",
    "Jordan",
    "line\nbreak",
    "",
    None,
]
EDGE_CASE_MINUTES = [
    "",
    None,
    "0:00",
    "5:75",
    "-1:30",
    " 7 : 05 ",
    "12",
    "1:02:03",
    "3:30\n",
    "+9:+1",
]
EDGE_CASE_COUNTS = [None, None, None, -3, 0]
EDGE_CASE_PERCENTAGES = [None, math.nan, math.inf, -math.inf, 45.5, -0.0, 0.333333]
EDGE_CASE_NUMERIC_STRINGS = [
    "",
    " 7 ",
    "+3",
    "007",
    "7.5",
    "1e3",
    "NaN",
    "\t4",
    "٣",
    "9" * 11,
    "1d",
    ".5",
    None,
]
EDGE_CASE_DATES = ["2026-02-30", "TBD", "", None, "20260105", " 2026-01-05"]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "{}",
    "<html>",
    '{"game_id": "1"',
    "{} x",
    "{},{}",
]
EDGE_CASE_FIELDS = [
    ("points", 7.5),
    ("Points", 1),
    ("steals", True),
    ("comment", False),
    ("new", None),
]
EDGE_CASE_FIELDS += [
    ("position", "G" * 11),
    ("team_name", {"a": 1}),
    ("game_id", [1]),
    ("person_id", 1),
]
EDGE_CASE_SIDES = [None, [], [None], [1], "", {}, [[]], [{}]]
TERMS = ["or_a", "ADA", "a\\_", "%", "_", "\\", "x\\", "\\\\", "\\a"]
TERMS += ["", None, " ", "É", "ив", ".*"]
TERMS += [
    "o'h",
    "a%e",
    "e_b",
    "_ zed",
    "%%%%a%%%%z",
    "____________",
    "ada",
    "long" * 300,
    "\\e",
]


def write_tables(output_dir: Path, seed: int = 7) -> str:
    rng = Random(seed)
    games = [_generate_game(rng, game_number) for game_number in range(150)]
    stored_games = [
        game for game in games if game[0] < date(2026, 3, 18) and rng.random() < 0.9
    ]
    logs = [_inject_edge_cases(rng, row) for _, rows in stored_games for row in rows]
    terms = [{"term_id": term_id, "term": term} for term_id, term in enumerate(TERMS)]
    tables = {
        "player_game_logs": (logs + _generate_skewed_games(rng), schema.GAME_LOGS),
        "game_list": (_generate_listings(rng, games), schema.GAME_LIST),
        "box_scores": (_generate_responses(rng, games), schema.BOX_SCORES),
        "staged_rows": (_generate_staged_rows(rng, games), schema.STAGED_ROWS),
        "stat_requests": (_generate_requests(rng), schema.STAT_REQUESTS),
        "search_terms": (terms, schema.SEARCH_TERMS),
    }
    for name, (rows, table_schema) in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(rows, table_schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _get_league_id(game_id: str) -> str:
    """Return the league ID for a game.

    Most games are in the main league, whose loads succeed. Faults are injected into league 41.
    """
    return {0: "41", 5: "57"}.get(int(game_id) % 10, "00")


def _generate_game(rng: Random, game_number: int) -> tuple[date, list[dict]]:
    period_start = rng.choice(PERIOD_START_DATES)
    day = period_start + timedelta(days=rng.randrange(12))
    home_id, away_id = rng.sample(range(1, 6), 2)
    rows = [
        _generate_stat_line(
            rng,
            f"{game_number:04d}",
            day,
            home_id,
            away_id,
            team_id,
            team_id * 10 + roster_index,
        )
        for team_id in (home_id, away_id)
        for roster_index in rng.sample(range(7), rng.choice([6, 7, 7]))
    ]
    placeholder = _generate_stat_line(
        rng,
        f"{game_number:04d}",
        day,
        home_id,
        away_id,
        rng.choice([home_id, away_id]),
        1,
    )
    return day, [*rows, placeholder]


def _generate_stat_line(
    rng: Random,
    game_id: str,
    day: date,
    home_id: int,
    away_id: int,
    team_id: int,
    person_id: int,
) -> dict:
    row = {name: rng.randrange(6) for name in schema.COUNT_COLUMNS}
    row |= {name: rng.randrange(1001) / 1000 for name in schema.PERCENTAGE_COLUMNS}
    return row | {
        "game_id": game_id,
        "game_date": day,
        "home_team_id": home_id,
        "away_team_id": away_id,
        "team_id": team_id,
        "team_name": f"Team {team_id}",
        "team_tricode": f"T{team_id % 4}",
        "person_id": person_id,
        "first_name": FIRST_NAMES[person_id % len(FIRST_NAMES)],
        "family_name": FAMILY_NAMES[person_id % len(FAMILY_NAMES)],
        "position": (
            "GGFFC"[person_id % 10 : person_id % 10 + 1] if person_id > 1 else ""
        ),
        "comment": rng.choice(["", "", "", "true", '{"a": [1]}', 'said "no"\n' * 40]),
        "jersey_num": rng.choice(["00", "0", "🏀" * 25]),
        "minutes": f"{rng.randrange(48)}:{rng.randrange(60):02d}",
        "points": rng.choice([rng.randrange(16, 25)] * 14 + [70]),
        "created_at": datetime(2026, 3, 18, 1, 2, 3, rng.randrange(10**6)),
    }


def _sample_edge_cases(
    rng: Random, edge_cases: dict[str, list], probability: float
) -> dict:
    return {
        name: rng.choice(values)
        for name, values in edge_cases.items()
        if rng.random() < probability
    }


def _inject_edge_cases(rng: Random, row: dict) -> dict:
    edge_cases = dict.fromkeys(schema.COUNT_COLUMNS, EDGE_CASE_COUNTS) | dict.fromkeys(
        schema.PERCENTAGE_COLUMNS, EDGE_CASE_PERCENTAGES
    )
    edge_cases |= dict.fromkeys(["home_team_id", "away_team_id", "created_at"], [None])
    edge_cases |= {
        "game_date": [None, date(2025, 10, 21)],
        "team_id": [None] * 5 + [9],
        "team_name": [None, "Renamed"],
        "team_tricode": [None, "", "t1", "🏀", "￮"],
        "first_name": FIRST_NAMES,
        "family_name": FAMILY_NAMES,
        "position": [None, " ", "g", "G "],
        "rebounds_offensive": [None, 2**31 - 1],
        "field_goals_made": [None, 2**31 - 1],
    }
    row = row | _sample_edge_cases(rng, edge_cases, 0.04)
    return (
        row | {"minutes": rng.choice(EDGE_CASE_MINUTES)} if rng.random() < 0.2 else row
    )


def _generate_skewed_games(rng: Random) -> list[dict]:
    """Generate rows for two games with oversized rosters and two games with a single player."""
    day = date(2025, 10, 25)
    person_ids_by_game = {
        "9001": range(10, 70),
        "9002": range(30, 80),
        "9003": [200],
        "": [-5],
    }
    return [
        _inject_edge_cases(
            rng, _generate_stat_line(rng, game_id, day, 1, 2, 1, person_id)
        )
        for game_id, person_ids in person_ids_by_game.items()
        for person_id in person_ids
    ]


def _generate_listings(rng: Random, games: list) -> list[dict]:
    rows = []
    for day, (first_row, *_) in games:
        game_id = first_row["game_id"]
        date_variants = [
            str(day),
            f"{day}T00:00:00",
            f"{day.year}-{day.month}-{day.day}",
        ] * 12 + EDGE_CASE_DATES
        if _get_league_id(game_id) == "41":
            date_variants += [str(day - timedelta(days=1))] * 10
        for team_column in [
            "home_team_id",
            "away_team_id",
            *rng.choice([[], ["team_id"]]),
        ]:
            rows.append(
                {
                    "game_id": rng.choice([game_id] * 30 + ["", None]),
                    "game_date": rng.choice(date_variants),
                    "league_id": _get_league_id(game_id),
                    "season": "2024-25" if day.month == 9 else "2025-26",
                    "team_id": rng.choice([first_row[team_column]] * 30 + [None, 9]),
                }
            )
    cross_league_duplicates = [row | {"league_id": "é/b=c %+"} for row in rows[3:12]]
    return [*rows, *cross_league_duplicates, {"league_id": "", "season": "1999-00"}]


def _generate_responses(rng: Random, games: list) -> list[dict]:
    rows = []
    for day, stat_lines in games:
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
            payload = _generate_payload(rng, stat_lines)
            fetched_at = datetime(day.year, day.month, day.day) + timedelta(
                hours=rng.randrange(90)
            )
            row = {
                "fetch_id": len(rows) + 1,
                "game_id": stat_lines[0]["game_id"],
                "fetched_at": fetched_at,
                "error": rng.choice([None] * 15 + ["timed out", ""]),
                "payload": rng.choice(
                    [payload] * 50 + [payload[:-1], payload + "}", *EDGE_CASE_PAYLOADS]
                ),
            }
            rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _generate_payload(rng: Random, stat_lines: list[dict]) -> str:
    sides = []
    for name, team_column in (
        (schema.HOME_SIDE, "home_team_id"),
        (schema.AWAY_SIDE, "away_team_id"),
    ):
        player_objects = [
            _generate_player_json(rng, row)
            for row in stat_lines
            if row["team_id"] == row[team_column]
        ]
        totals = {
            "person_id": rng.choice([0, "", None, "TOTALS", True, 1.5]),
            "unheard_of": 1,
        }
        side_json = f"[{', '.join([*player_objects, json.dumps(totals)])}]"
        sides.append(
            f'"{name}": {rng.choice([side_json] * 70 + [*map(json.dumps, EDGE_CASE_SIDES)])}'
        )
    return f"{{{', '.join(sides)}}}"


def _generate_player_json(rng: Random, row: dict) -> str:
    values = {name: row.get(name) for name in schema.PLAYER_FIELDS}
    values["assists"] = rng.choice([row["assists"]] * 9 + [" 9 ", None])
    values["game_id"] = rng.choice(
        [row["game_id"]] * 40 + ["", None, f"x{row['game_id']}"]
    )
    fields = list(values.items())
    if rng.random() < 0.2:
        shuffled = rng.sample(fields, rng.choice([30, 36]))
        fields = [(name.upper(), value) for name, value in shuffled]
    if _get_league_id(row["game_id"]) == "41" and rng.random() < 0.15:
        name, value = rng.choice(EDGE_CASE_FIELDS)
        other_fields = [
            field for field in fields if field[0] != name or rng.random() < 0.2
        ]
        fields = [(name, value), *other_fields]
    return f"{{{', '.join(f'{json.dumps(name)}: {json.dumps(value)}' for name, value in fields)}}}"


def _generate_staged_rows(rng: Random, games: list) -> list[dict]:
    stat_lines = [row for _, rows in games[:12] for row in rows]
    extras = [
        [],
        [{"name": "Tip", "value": "1"}, {"name": "tip"}, {"name": None}, None],
    ]
    rows = []
    for line_id in range(300):
        source = rng.choice(stat_lines)
        row = {
            name: str(source[name])
            for name in schema.STAT_LINE_COLUMNS
            if name in source
        }
        edge_cases = dict.fromkeys(
            ["points", "team_id", "person_id", "free_throws_percentage"],
            EDGE_CASE_NUMERIC_STRINGS,
        )
        edge_cases |= {
            "game_date": [*EDGE_CASE_DATES, "2024-1-5"],
            "game_id": ["", None],
            "extras": extras,
        }
        edge_cases |= {"position": ["G" + " " * 10, "🏀" * 10]}
        row |= _sample_edge_cases(rng, edge_cases, 0.05)
        received_at = datetime(2026, 3, 19) + timedelta(hours=rng.randrange(320))
        batch = {"batch_id": rng.randrange(90), "received_at": received_at}
        rows.append(row | batch | {"line_id": line_id})
    return rows


def _generate_requests(rng: Random) -> list[dict]:
    since_dates = [
        None,
        date(2020, 1, 1),
        date(2025, 10, 25),
        date(2025, 12, 1),
        date(2026, 1, 1),
    ]
    rows = [
        {
            "request_id": request_id,
            "person_id": rng.choice([1, 1, 1, None, 999, rng.randrange(10, 57)]),
            "since_date": rng.choice(
                [*since_dates, date(2026, 3, 15), date(2030, 1, 1)]
            ),
            "opponent_tricode": rng.choice([None, None, "T1", "T2", "t1", ""]),
        }
        for request_id in range(200)
    ]
    return rows + rows[:20]
