"""Explicit schemas and keys. Schema inference is not used, so types never depend on the data."""

from pyspark.sql.types import (
    BooleanType,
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

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parts`` followed by the named ``columns``."""
    base_fields = [field for part in parts for field in part.fields]
    return StructType(
        base_fields + [StructField(*column) for column in columns.items()]
    )


ARCHIVE_MONTH = ["archive_year", "archive_month"]
ARCHIVE_KEY = ["username", *ARCHIVE_MONTH]
RATING_KEY = ["username", "time_class"]
SUMMARY_KEY = ["username", "win_loss", "eco", "family", "opening", "time_class"]

# Ascending with nulls first, so undated games sort as oldest. The other columns are tiebreakers.
KPI_ORDER = ["date", "game_id", "user_rating", "win_loss"]
GAME_ORDER = [*KPI_ORDER, "row_id"]

PLAYER_SIDE = schema(username=STRING, rating=INT, result=STRING)
GAME = schema(
    uuid=STRING,
    url=STRING,
    pgn=STRING,
    time_control=STRING,
    end_time=LONG,
    rated=BOOLEAN,
    time_class=STRING,
    rules=STRING,
    white=PLAYER_SIDE,
    black=PLAYER_SIDE,
)
ARCHIVE = schema(username=STRING, archive_year=INT, archive_month=INT)
RAW_GAMES = schema(schema(row_id=LONG), ARCHIVE, schema(fetched_at=TIMESTAMP_NTZ), GAME)
ARCHIVE_FILES = schema(path=STRING, modified_at=TIMESTAMP_NTZ, body=STRING)
BOOK_RECORD = schema(eco=STRING, family=STRING, name=STRING, pgn=STRING)
TEXT_LINES = schema(line_no=LONG, line_text=STRING)

INPUT_TABLES = {
    "raw_games": RAW_GAMES,
    "refetched_games": RAW_GAMES,
    "archive_files": ARCHIVE_FILES,
    "archive_responses": schema(
        response_id=LONG,
        username=STRING,
        url=STRING,
        fetched_at=TIMESTAMP_NTZ,
        status=INT,
        body=STRING,
    ),
    "archive_listing": schema(username=STRING, url=STRING, listed_at=TIMESTAMP_NTZ),
    "tracked_players": schema(username=STRING, all_archives=STRING),
    "opening_lines": schema(schema(ord=LONG), BOOK_RECORD),
    "opening_csv": TEXT_LINES,
    "events": schema(event_id=LONG, ts=TIMESTAMP_NTZ, user_id=LONG, event_type=STRING),
}

OPENING = schema(eco=STRING, family=STRING, opening=STRING)
CLEAN_GAME = schema(
    username=STRING,
    game_id=STRING,
    color_played=STRING,
    user_rating=INT,
    opponent_rating=INT,
    win_loss=STRING,
    victory_method=STRING,
    date=TIMESTAMP_NTZ,
    year=INT,
    duration=DOUBLE,
    time_class=STRING,
    rules=STRING,
)
SILVER_GAME = schema(CLEAN_GAME, OPENING)
SILVER = schema(schema(row_id=LONG), SILVER_GAME)

SUMMARY = schema(**dict.fromkeys(SUMMARY_KEY, STRING), game_count=LONG)
KPI_VALUES = schema(
    current_rating=INT,
    rating_change_last_n=INT,
    win_count=LONG,
    loss_count=LONG,
    draw_count=LONG,
    win_pct=DOUBLE,
    win_count_last_n=LONG,
    loss_count_last_n=LONG,
    draw_count_last_n=LONG,
    win_pct_last_n=DOUBLE,
)
KPIS = schema(schema(username=STRING, time_class=STRING), KPI_VALUES)
TOP_OPENINGS = schema(
    username=STRING,
    time_class=STRING,
    color_played=STRING,
    opening=STRING,
    win_count=LONG,
    loss_count=LONG,
    total_games=LONG,
)
GOLD_TABLES = {"summary": SUMMARY, "kpis": KPIS, "top_openings": TOP_OPENINGS}
