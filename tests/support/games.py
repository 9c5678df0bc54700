"""Test data builders. All players, games and files are synthetic."""

import datetime
import json
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gamelake.schemas import GAME, INPUT_TABLES

DEFAULT_START_TIME = datetime.datetime(2024, 3, 5, 12)
DEFAULT_FETCHED_AT = datetime.datetime(2024, 4, 2)

BOOK = [
    {
        "ord": ordinal,
        "eco": eco,
        "family": name.split(":")[0],
        "name": name,
        "pgn": moves,
    }
    for ordinal, (eco, name, moves) in enumerate(
        [
            ("B00", "King's Pawn", "1. e4"),
            ("C20", "Open Game", "1. e4 e5"),
            ("C40", "Open Game: Knight", "1. e4 e5 2. Nf3"),
            ("B20", "Sicilian", "1. e4 c5"),
            ("B21", "Sicilian: Counter", "1. e4 c5 2. f4 d5"),
            ("D00", "Queen's Pawn", "1. d4 d5"),
            ("C20", "Open Game: Renamed", "1.e4 e5"),
        ]
    )
]


def make_pgn(
    moves: str = "1. e4 e5",
    start: datetime.datetime = DEFAULT_START_TIME,
    duration_seconds: int = 60,
) -> str:
    end = start + datetime.timedelta(seconds=duration_seconds)
    return (
        f'[Date "{start:%Y.%m.%d}"]\n[StartTime "{start:%H:%M:%S}"]\n'
        f'[EndDate "{end:%Y.%m.%d}"]\n[EndTime "{end:%H:%M:%S}"]\n\n{moves} 1-0\n'
    )


def make_player_side(
    username: str | None, rating: int | None = 1500, result: str | None = "win"
) -> dict:
    return {"username": username, "rating": rating, "result": result}


def raw_game(row_id: int, username: str = "ann", **changes) -> dict:
    """Build a valid game the archive owner won as White, starting ``row_id`` minutes after noon."""
    return {
        "row_id": row_id,
        "username": username,
        "archive_year": 2024,
        "archive_month": 3,
        "fetched_at": DEFAULT_FETCHED_AT,
        "uuid": f"game-{row_id}",
        "url": f"https://site.example/game/{row_id}",
        "pgn": make_pgn(start=DEFAULT_START_TIME + datetime.timedelta(minutes=row_id)),
        "time_control": "180+2",
        "end_time": 1_709_640_060 + 60 * row_id,
        "rated": True,
        "time_class": "blitz",
        "rules": "chess",
        "white": make_player_side(username),
        "black": make_player_side("visitor", 1400, "resigned"),
    } | changes


def to_game_object(row: dict) -> dict:
    """Convert a raw game row to the site's JSON game object."""
    return {name: row[name] for name in GAME.names}


def make_archive_file(path: str, body: str | list[dict]) -> dict:
    text = (
        body
        if isinstance(body, str)
        else json.dumps(body, indent=2, ensure_ascii=False)
    )
    return {"path": path, "modified_at": DEFAULT_FETCHED_AT, "body": text}


def make_archive_url(username: str, month: str) -> str:
    return f"https://site.example/player/{username}/games/{month}"


def make_response(
    response_id: int, username: str, month: str, body: str | list[dict], status=200
) -> dict:
    text = (
        body
        if isinstance(body, str)
        else json.dumps({"games": body}, ensure_ascii=False)
    )
    request_fields = {
        "response_id": response_id,
        "username": username,
        "url": make_archive_url(username, month),
    }
    return request_fields | {
        "fetched_at": DEFAULT_FETCHED_AT,
        "status": status,
        "body": text,
    }


def frame(spark: SparkSession, schema: str | StructType, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a StructType or the name of an input table."""
    schema = INPUT_TABLES[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_inputs(directory: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``directory`` and return its path. Omitted tables are empty."""
    directory.mkdir(exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


def write_files(directory: Path, files: list[dict]) -> str:
    """Write ``make_archive_file`` rows as files under ``directory`` and return its path."""
    for file in files:
        path = directory / file["path"]
        modified_at = file["modified_at"].replace(tzinfo=datetime.UTC)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(file["body"], "utf-8")
        os.utime(path, (modified_at.timestamp(), modified_at.timestamp()))
    return str(directory)


def get_data_files(df: DataFrame) -> set[str]:
    """Return the data files a versioned table reads, excluding files that list replaced keys."""
    return {path for path in df.inputFiles() if "/bucket=" in path}


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the mtime of each file under ``directory``, excluding Spark's ``_SUCCESS`` markers."""
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    return {
        path: path.stat().st_mtime_ns for path in files if "_SUCCESS" not in path.name
    }
