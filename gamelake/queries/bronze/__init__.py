"""Archive ingestion jobs: plan fetches, write to the landing zone and read staged files."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gamelake.plans import bronze, ingest, refetch
from gamelake.queries import inputs
from gamelake.schemas import ARCHIVE_KEY, PLAYER_SIDE
from gamelake.sources.landing import LandingZone
from gamelake.sources.tables import read_input

# Default run timestamp. Jobs never read the system clock, which keeps them reproducible.
AS_OF = datetime.datetime(2025, 1, 1, 6)


def archive_key_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the year and month from each listed archive URL and count its occurrences."""
    return ingest.parse_archive_urls(read_input(spark, data_dir, "archive_listing"))


def archive_fetch_plan(
    spark: SparkSession, data_dir: str, now: datetime.datetime = AS_OF
) -> DataFrame:
    """Classify each tracked player's listed archives as too old, already staged or due to fetch."""
    tracked_df, listing_df, files_df = (
        read_input(spark, data_dir, name)
        for name in ("tracked_players", "archive_listing", "archive_files")
    )
    staged_df = ingest.staged_archives(files_df, inputs.raw_games(spark, data_dir))
    return ingest.build_fetch_plan(tracked_df, listing_df, staged_df, now)


def ingest_archives(
    spark: SparkSession, data_dir: str, now: datetime.datetime = AS_OF
) -> DataFrame:
    """Write pending archives to the landing zone as JSON and report success or failure for each."""
    plan_df = archive_fetch_plan(spark, data_dir, now)
    responses_df = read_input(spark, data_dir, "archive_responses")
    return ingest.ingest(plan_df, responses_df, inputs.create_lake(spark, data_dir))


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily request outcomes to detect throttling, outages and truncated responses."""
    return ingest.request_outcomes(read_input(spark, data_dir, "archive_responses"))


def bronze_scan_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games from all readable staged files, ranked per player in ingestion order."""
    files_df = inputs.archive_files(spark, data_dir)
    quarantine_path = inputs.create_lake(spark, data_dir).quarantine("unreadable_files")
    games_df = bronze.rank_staged_games(files_df, quarantine_path)
    provenance_cols = ["path", "position", "username", "game_rank"]
    side_cols = [
        col(side)[field].alias(f"{side}_{field}")
        for side in ("white", "black")
        for field in PLAYER_SIDE.names
    ]
    return games_df.select(
        *provenance_cols, "uuid", "url", "pgn", "time_class", "rules", *side_cols
    )


def bronze_reland(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw games to the JSON landing zone, overwrite refetched archives and read it back."""
    layout = inputs.create_lake(spark, data_dir)
    landing_zone = LandingZone(spark, layout.landing, layout.buckets)
    refetch.land_games(inputs.raw_games(spark, data_dir), landing_zone)
    refetch.land_refetched(inputs.refetched_games(spark, data_dir), landing_zone)
    return landing_zone.games().select(
        *ARCHIVE_KEY, "position", "uuid", "pgn", "refetched"
    )


def archive_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each staged file's status (read, ignored, empty or corrupt) and game count."""
    return bronze.audit_files(inputs.archive_files(spark, data_dir))


def year_file_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the months in raw files with no month directory, and whether each is also staged."""
    files_df = read_input(spark, data_dir, "archive_files")
    staged_df = ingest.staged_archives(files_df, inputs.raw_games(spark, data_dir))
    return bronze.year_file_months(files_df, staged_df)


def archive_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in staged games to detect schema drift."""
    return bronze.profile_schema(inputs.archive_files(spark, data_dir))
