"""Plan which monthly archives to fetch and write the API responses to the landing zone."""

import datetime
from functools import reduce
from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    count,
    count_distinct,
    lit,
    make_ym_interval,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from gamelake.functions.addresses import (
    address_month,
    archive_month_columns,
    extract_path_owner,
    staged_month,
)
from gamelake.functions.archives import response_games
from gamelake.operators.joins import lookup
from gamelake.operators.lineage import checkpoint
from gamelake.plans.layout import Layout
from gamelake.schemas import ARCHIVE, ARCHIVE_KEY, LONG, STRING, schema
from gamelake.sources.files import FileSystem
from gamelake.sources.landing import LandingZone
from gamelake.sources.tables import create_empty_df, read_parquet

# Only this exact value enables fetching a player's full history.
FULL_HISTORY_FLAG = "True"
INGEST_LOG_SCHEMA = schema(ARCHIVE, outcome=STRING, response_id=LONG, game_count=LONG)


def parse_archive_urls(listing: DataFrame) -> DataFrame:
    """Deduplicate each player's archive URLs and parse the month, which is null if invalid."""
    month_start = col("month_start")
    return (
        listing.groupBy("username", "url")
        .agg(count(lit(1)).alias("times_listed"))
        .withColumn("month_start", address_month(col("url")))
        .select(
            "username",
            "url",
            *archive_month_columns(month_start),
            month_start,
            "times_listed",
        )
    )


def staged_archives(files: DataFrame, *tables: DataFrame) -> DataFrame:
    """Return the archive keys with a raw file (regardless of content) or a row in ``tables``."""
    months = files.select(
        extract_path_owner(col("path")).alias("username"),
        staged_month(col("path")).alias("month"),
    )
    file_keys = months.select("username", *archive_month_columns(col("month")))
    table_keys = (table.select(*ARCHIVE_KEY) for table in tables)
    return reduce(DataFrame.union, table_keys, file_keys).distinct()


def build_fetch_plan(
    tracked_players: DataFrame,
    listing: DataFrame,
    staged: DataFrame,
    now: datetime.datetime,
) -> DataFrame:
    """Assign each listed archive of a tracked player an ``action``: too_old, staged or fetch.

    Unless full history is enabled for the player, a month is too old if it began more than a year
    before ``now``. A naive ``now`` is interpreted as UTC.
    """
    full_history = bool_or(col("all_archives").eqNullSafe(FULL_HISTORY_FLAG)).alias(
        "wants_all"
    )
    listed_archives = (
        listing.select("username", address_month(col("url")).alias("month"))
        .dropna()
        .distinct()
        .select("*", *archive_month_columns(col("month")))
    )
    if now.tzinfo:
        now = now.astimezone(datetime.UTC).replace(tzinfo=None)
    cutoff = lit(now.isoformat()).cast("timestamp_ntz") - make_ym_interval(lit(1))
    is_too_old = ~col("wants_all") & (col("month").cast("timestamp_ntz") < cutoff)
    action = (
        when(is_too_old, "too_old").when(col("is_staged"), "staged").otherwise("fetch")
    )
    return (
        listed_archives.join(
            tracked_players.groupBy("username").agg(full_history), "username"
        )
        .join(staged.withColumn("is_staged", lit(True)), ARCHIVE_KEY, "left")
        .select(*ARCHIVE_KEY, action.alias("action"))
    )


def ingest(plan: DataFrame, responses: DataFrame, layout: Layout) -> DataFrame:
    """Land the latest valid response for each archive marked ``fetch`` and log the outcomes.

    Returns this run's log rows. Archives already logged as landed are skipped, even if they had no
    games. Failed archives are retried.
    """
    spark = plan.sparkSession
    already_landed = read_ingest_log(spark, layout).filter(col("outcome") == "landed")
    pending = plan.filter(col("action") == "fetch").join(
        already_landed, ARCHIVE_KEY, "left_anti"
    )

    ok_responses = responses.filter(col("status") == HTTPStatus.OK.value).select(
        "*", *archive_month_columns(address_month(col("url")))
    )
    outcome = when(col("response_id").isNull(), "failed").otherwise("landed")
    outcomes = checkpoint(
        pending.join(_latest_valid_responses(ok_responses), ARCHIVE_KEY, "left")
        .withColumn("outcome", outcome)
        .select(*INGEST_LOG_SCHEMA.names)
    )

    to_land = outcomes.filter(col("outcome") == "landed")
    if not to_land.isEmpty():
        _land_responses(
            ok_responses, to_land, LandingZone(spark, layout.landing, layout.buckets)
        )
    outcomes.write.mode("append").parquet(layout.ingest_log)
    return outcomes


def read_ingest_log(spark: SparkSession, layout: Layout) -> DataFrame:
    """Read the log of all ingestion attempts, or return an empty DataFrame if there is none."""
    if not FileSystem(spark, layout.root).exists(layout.ingest_log):
        return create_empty_df(spark, INGEST_LOG_SCHEMA)
    return read_parquet(spark, layout.ingest_log, INGEST_LOG_SCHEMA)


def request_outcomes(responses: DataFrame) -> DataFrame:
    """Count requests, players and games by day and outcome, with the share of daily requests."""
    status = col("status")
    is_ok = status == HTTPStatus.OK.value
    outcome = (
        when(col("games").isNotNull(), "usable")
        .when(is_ok, "broken_body")
        .when(status.isNull(), "timed_out")
        .when(status == HTTPStatus.NOT_FOUND.value, "not_found")
        .when(status == HTTPStatus.TOO_MANY_REQUESTS.value, "throttled")
        .otherwise("other_error")
    )
    daily_requests = F.sum("request_count").over(Window.partitionBy("day"))
    return (
        responses.withColumn(
            "games", when(is_ok, array_size(response_games(responses)))
        )
        .groupBy(col("fetched_at").cast("date").alias("day"), outcome.alias("outcome"))
        .agg(
            count("response_id").alias("request_count"),
            count_distinct("username").alias("player_count"),
            zeroifnull(F.sum("games")).alias("game_count"),
        )
        .withColumn("share_of_day", col("request_count") / daily_requests)
    )


def _land_responses(
    responses: DataFrame, to_land: DataFrame, zone: LandingZone
) -> None:
    # A run interrupted before writing the log may have landed these archives already.
    write = zone.replace if zone.holds_any(to_land) else zone.append
    write(
        lookup(
            responses, to_land.select("response_id"), ["response_id"], "left_semi"
        ).select(
            *ARCHIVE_KEY,
            "fetched_at",
            lit(False).alias("refetched"),
            posexplode(response_games(responses)).alias("position", "game"),
        )
    )


def _latest_valid_responses(responses: DataFrame) -> DataFrame:
    with_counts = responses.withColumn(
        "game_count", array_size(response_games(responses))
    )
    record = struct(
        "fetched_at", "response_id", col("game_count").cast("long").alias("games")
    )
    return (
        with_counts.groupBy(*ARCHIVE_KEY)
        .agg(F.max(when(col("game_count").isNotNull(), record)).alias("latest"))
        .select(
            *ARCHIVE_KEY, "latest.response_id", col("latest.games").alias("game_count")
        )
    )
