"""Schemas for all input and stored tables, and the measures that are averaged."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Column types of a stat line (one player in one game), in stored column order.
STAT_LINE_TYPES: dict[str, DataType] = {
    "game_id": TEXT,
    "game_date": DATE,
    "away_team_id": BIGINT,
    "home_team_id": BIGINT,
    "team_id": BIGINT,
    "team_name": TEXT,
    "team_city": TEXT,
    "team_tricode": TEXT,
    "team_slug": TEXT,
    "person_id": BIGINT,
    "first_name": TEXT,
    "family_name": TEXT,
    "name_i": TEXT,
    "player_slug": TEXT,
    "position": TEXT,
    "comment": TEXT,
    "jersey_num": TEXT,
    "minutes": TEXT,
    "field_goals_made": INT,
    "field_goals_attempted": INT,
    "field_goals_percentage": DOUBLE,
    "three_pointers_made": INT,
    "three_pointers_attempted": INT,
    "three_pointers_percentage": DOUBLE,
    "free_throws_made": INT,
    "free_throws_attempted": INT,
    "free_throws_percentage": DOUBLE,
    "rebounds_offensive": INT,
    "rebounds_defensive": INT,
    "rebounds_total": INT,
    "assists": INT,
    "steals": INT,
    "blocks": INT,
    "turnovers": INT,
    "fouls_personal": INT,
    "points": INT,
    "plus_minus_points": INT,
}

# Maximum length of each string column, in code points. ``comment`` has no limit.
TEXT_LIMITS = {
    "game_id": 50,
    "team_name": 255,
    "team_city": 100,
    "team_tricode": 10,
    "team_slug": 50,
    "first_name": 255,
    "family_name": 255,
    "name_i": 255,
    "player_slug": 255,
    "position": 10,
    "jersey_num": 25,
    "minutes": 20,
}

# The twenty averaged measures in report order, with their display labels.
MEASURE_LABELS = {
    "minutes_pg": "Minutes",
    "points": "Points",
    "field_goals_made": "FGM",
    "field_goals_attempted": "FGA",
    "field_goals_percentage": "FG%",
    "three_pointers_made": "3PM",
    "three_pointers_attempted": "3PA",
    "three_pointers_percentage": "3P%",
    "free_throws_made": "FTM",
    "free_throws_attempted": "FTA",
    "free_throws_percentage": "FT%",
    "rebounds_offensive": "OREB",
    "rebounds_defensive": "DREB",
    "rebounds_total": "REB",
    "assists": "AST",
    "steals": "STL",
    "blocks": "BLK",
    "turnovers": "TO",
    "fouls_personal": "PF",
    "plus_minus_points": "+/-",
}

PRIMARY_KEY = ["game_id", "person_id"]
LEAGUE_SEASON_KEY = ["league_id", "season"]
STAT_LINE_COLUMNS = list(STAT_LINE_TYPES)
# Box scores do not include the game date; it comes from the game list.
PLAYER_FIELDS = [name for name in STAT_LINE_COLUMNS if name != "game_date"]

MEASURES = list(MEASURE_LABELS)
STORED_MEASURES = [name for name in MEASURES if name in STAT_LINE_TYPES]
PERCENTAGE_COLUMNS = [
    name for name in STORED_MEASURES if STAT_LINE_TYPES[name] == DOUBLE
]
COUNT_COLUMNS = [name for name in STORED_MEASURES if STAT_LINE_TYPES[name] == INT]
SHOT_KINDS = [name.removesuffix("_percentage") for name in PERCENTAGE_COLUMNS]

# The two box-score payload fields that contain the player records.
HOME_SIDE = "home_team_player_traditional"
AWAY_SIDE = "away_team_player_traditional"

GAME_LOGS = struct(**STAT_LINE_TYPES, created_at=TIMESTAMP)
GAME_LIST = struct(
    game_id=TEXT, game_date=TEXT, league_id=TEXT, season=TEXT, team_id=BIGINT
)
BOX_SCORES = struct(
    fetch_id=BIGINT, game_id=TEXT, fetched_at=TIMESTAMP, error=TEXT, payload=TEXT
)
STAGED_ROWS = struct(
    line_id=BIGINT,
    batch_id=BIGINT,
    received_at=TIMESTAMP,
    **dict.fromkeys(STAT_LINE_COLUMNS, TEXT),
    extras=ArrayType(struct(name=TEXT, value=TEXT)),
)
STAT_REQUESTS = struct(
    request_id=BIGINT, person_id=BIGINT, since_date=DATE, opponent_tricode=TEXT
)
SEARCH_TERMS = struct(term_id=BIGINT, term=TEXT)
