"""Data quality checks for invalid rows, duplicate conflicts, suspicious games and missing rows."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    isnull,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gamelake.functions import pgn
from gamelake.functions.results import game_count
from gamelake.operators.intervals import overlap_counts
from gamelake.operators.joins import lookup
from gamelake.operators.lineage import checkpoint
from gamelake.plans.bronze import unreadable_files
from gamelake.plans.gold import read_gold
from gamelake.plans.ingest import staged_archives
from gamelake.plans.layout import Layout
from gamelake.plans.players import filter_live_games
from gamelake.plans.refetch import archive_month_end, pgn_digest, find_stale_archives
from gamelake.plans.silver import (
    DEDUP_ORDER,
    distinct_games,
    read_silver,
    with_game_facts,
)
from gamelake.schemas import ARCHIVE_KEY, ARCHIVE_MONTH, PLAYER_SIDE
from gamelake.sources.tables import materialize_table

TIME_CLASSES = ["bullet", "blitz", "rapid", "daily"]
SIDES = ["white", "black"]
COPY_COMPARISON_FIELDS = [
    *["pgn", "time_class", "rules", "end_time"],
    *(f"{side}.{field}" for side in SIDES for field in PLAYER_SIDE.names),
]
MIN_REPLAY_PLIES = 20


def with_validation_errors(raw: DataFrame) -> DataFrame:
    """Add a ``faults`` column listing the validation errors that would distort the gold tables."""
    duplicates = checkpoint(
        raw.filter(col("uuid").isNotNull())
        .groupBy("username", "uuid")
        .agg(F.max(struct(*DEDUP_ORDER))["row_id"].alias("latest_row_id"), game_count())
        .filter(col("game_count") > 1)
        .drop("game_count")
    )
    checks = {
        "no_id": col("uuid").isNull(),
        "repeated": col("row_id") != col("latest_row_id"),
        "owner_not_found": ~_either_side("username", col("username").eqNullSafe),
        "bad_rating": _either_side(
            "rating", lambda rating: rating.isNull() | (rating < 1)
        ),
        "no_result": _either_side("result", isnull),
        "no_moves": get(pgn.moves(col("pgn"), limit=1), 0).isNull(),
        "no_start": col("date").isNull(),
        "negative_duration": col("duration") < 0,
        "unknown_time_class": ~col("time_class").isin(TIME_CLASSES).eqNullSafe(True),
    }
    errors = array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )
    joined = lookup(raw, duplicates, ["username", "uuid"], spread_by=["row_id"])
    return with_game_facts(joined.withColumn("raw", struct(*raw.columns))).select(
        "raw.*", errors.alias("faults")
    )


def validate(raw: DataFrame, path: str) -> DataFrame:
    """Write each row once, to ``verdict=sound`` or ``verdict=quarantined``; return them stored."""
    verdict = when(size("faults") == 0, "sound").otherwise("quarantined")
    validated = with_validation_errors(raw).withColumn("verdict", verdict)
    return materialize_table(validated, path, ["verdict"], rebalance=False)


def find_duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Return one row per game and field where duplicates disagree. Null counts as a value."""
    duplicates = checkpoint(
        raw.filter(col("uuid").isNotNull())
        .groupBy("uuid")
        .agg(
            game_count().alias("copies"),
            count_distinct("username").alias("owner_count"),
        )
        .filter(col("copies") > 1)
    )
    values = [
        pgn_digest() if name == "pgn" else col(name) for name in COPY_COMPARISON_FIELDS
    ]
    string_values = array(*(value.cast("string") for value in values)).alias("texts")
    group_keys = ["uuid", "copies", "owner_count", "field"]
    return (
        lookup(
            raw.select("row_id", "uuid", string_values),
            duplicates,
            ["uuid"],
            "inner",
            ["row_id"],
        )
        .select("*", posexplode("texts").alias("field", "text"))
        .select(*group_keys, "text")
        .distinct()
        .groupBy(*group_keys)
        .agg(count("field").alias("value_count"))
        .filter(col("value_count") > 1)
        .select(
            col("uuid").alias("game_id"),
            lit(COPY_COMPARISON_FIELDS)[col("field")].alias("field_name"),
            "value_count",
            "copies",
            "owner_count",
        )
    )


def incomplete_archives(raw: DataFrame) -> DataFrame:
    """Find loaded archives with missing games by cross-checking other players' archives.

    A player's game is missing if it appears in none of their own archives. It is attributed to the
    earliest month in which another player's archive contains it. Usernames are case-insensitive.
    """
    owner = lower("username")
    usernames = array_distinct(
        array(owner, *(lower(f"{side}.username") for side in SIDES))
    )
    missing_counts = (
        raw.filter(col("uuid").isNotNull())
        .withColumn("name", explode(usernames))
        .groupBy("name", "uuid")
        .agg(
            bool_or(col("name") == owner).alias("is_held"),
            F.min(struct(*ARCHIVE_MONTH)).alias("month"),
        )
        .filter(~col("is_held"))
        .select("name", "month.*", "uuid")
        .groupBy("name", *ARCHIVE_MONTH)
        .agg(
            count("uuid").alias("missing_count"),
            F.min("uuid").alias("first_missing_id"),
        )
    )
    archives = raw.groupBy(*ARCHIVE_KEY).agg(game_count()).withColumn("name", owner)
    return archives.join(missing_counts, ["name", *ARCHIVE_MONTH]).select(
        *ARCHIVE_KEY, "game_count", "missing_count", "first_missing_id"
    )


def refetch_plan(
    tracked_players: DataFrame, files: DataFrame, raw: DataFrame, refetched: DataFrame
) -> DataFrame:
    """List the staged archives of tracked players that need refetching, with the ``reasons``.

    Ingestion skips staged archives, so these stay incorrect until they are refetched. Archives
    already refetched after their month ended are excluded, as the source has no better data.
    """
    archives_by_reason = {
        "fetched_early": find_stale_archives(raw, refetched),
        "lacks_games": incomplete_archives(raw),
        "unreadable": staged_archives(unreadable_files(files)).dropna(),
    }
    candidates = (
        archives.select(*ARCHIVE_KEY, lit(reason).alias("reason"))
        for reason, archives in archives_by_reason.items()
    )
    finalized = (
        refetched.filter(col("fetched_at") >= archive_month_end())
        .select(*ARCHIVE_KEY)
        .distinct()
    )
    return (
        reduce(DataFrame.union, candidates)
        .groupBy(*ARCHIVE_KEY)
        .agg(array_join(sort_array(collect_set("reason")), ",").alias("reasons"))
        .join(finalized, ARCHIVE_KEY, "left_anti")
        .join(tracked_players.select("username").distinct(), "username")
    )


def find_replayed_games(raw: DataFrame, min_plies: int = MIN_REPLAY_PLIES) -> DataFrame:
    """Find full move sequences shared by distinct games, which may indicate match fixing."""
    games = checkpoint(
        distinct_games(raw.withColumn("moves", pgn.extract_move_path(col("pgn"))))
        .withColumn("ply_count", pgn.ply_count(col("moves")))
        .filter(col("ply_count") >= min_plies)
        .select("moves", "ply_count", "game_id", "date", "white_name", "black_name")
        .withColumn("moves_hash", xxhash64("moves"))
    )
    # Nearly all move sequences are unique, so prefilter by hash to avoid reshuffling the text.
    duplicate_hashes = (
        games.groupBy("moves_hash").count().filter(col("count") > 1).drop("count")
    )
    return (
        lookup(
            games, duplicate_hashes, ["moves_hash"], "left_semi", spread_by=["game_id"]
        )
        .select(
            "*", posexplode(array("white_name", "black_name")).alias("side", "name")
        )
        .groupBy("moves", "ply_count")
        .agg(
            count_if(col("side") == 0).alias("game_count"),
            count_distinct("name").alias("player_count"),
            F.min("game_id").alias("first_game_id"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .filter(col("game_count") > 1)
    )


def find_overlapping_games(games: DataFrame) -> DataFrame:
    """Find live player games that overlap in time with others on the same account."""
    live_games = filter_live_games(games).filter(col("duration") > 0)
    counts = overlap_counts(live_games, ["username"], "row_id", "date", "ended_at")
    return counts.filter(col("overlap_count") > 0)


def reconcile_layers(raw: DataFrame, layout: Layout) -> DataFrame:
    """Reconcile each player's game counts across the raw, silver and gold tables."""
    spark = raw.sparkSession
    is_other = col("win_loss") == "other"
    kpi_games = col("win_count") + col("loss_count") + col("draw_count")
    layers = [
        (raw, {"raw_rows": lit(1)}),
        (
            read_silver(spark, layout.silver),
            {"silver_rows": lit(1), "other_rows": is_other},
        ),
        (read_gold(spark, layout, "summary"), {"summary_games": col("game_count")}),
        (read_gold(spark, layout, "kpis"), {"kpi_games": kpi_games}),
        (read_gold(spark, layout, "top_openings"), {"top_games": col("total_games")}),
    ]
    metrics = [name for _, exprs in layers for name in exprs]
    layer_counts = (
        df.select(
            "username",
            *(exprs.get(name, lit(0)).cast("long").alias(name) for name in metrics),
        )
        for df, exprs in layers
    )
    raw_rows = col("raw_rows")
    is_reconciled = (
        (raw_rows == col("silver_rows"))
        & (raw_rows == col("summary_games"))
        & (raw_rows == col("kpi_games") + col("other_rows"))
        & (col("top_games") <= col("kpi_games"))
    )
    return (
        reduce(DataFrame.union, layer_counts)
        .groupBy("username")
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .withColumn("balanced", is_reconciled)
    )


def _either_side(field: str, predicate: Callable[[Column], Column]) -> Column:
    return predicate(col("white")[field]) | predicate(col("black")[field])
