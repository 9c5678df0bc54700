"""Parse staged JSON files, audit their status and profile their observed schema."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    array_distinct,
    array_position,
    array_size,
    col,
    concat_ws,
    count_distinct,
    explode,
    isnotnull,
    lit,
    map_keys,
    map_values,
    octet_length,
    posexplode,
    posexplode_outer,
    reverse,
    schema_of_variant,
    sha2,
    size,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)

from gamelake.functions.addresses import (
    archive_month_columns,
    is_archive_file,
    is_year_file,
    extract_path_owner,
)
from gamelake.functions.archives import (
    VARIANT_MAP_TYPE,
    file_games,
    json_type,
    extract_game_fields,
    extract_game_field,
)
from gamelake.functions.results import game_count
from gamelake.functions.times import from_epoch_seconds
from gamelake.operators.joins import lookup
from gamelake.operators.lineage import checkpoint
from gamelake.operators.ordered import Frame, partition_ordered_groups, total
from gamelake.schemas import ARCHIVE_KEY
from gamelake.sources.tables import write_parquet


def parse_archive_files(files: DataFrame) -> DataFrame:
    """Parse each archive file into a typed ``games`` array. Only unreadable files keep ``body``.

    Persist the result if both the games and the unreadable files are needed, to parse only once.
    """
    games = transform(
        file_games(files), lambda game: struct(*extract_game_fields(game))
    )
    parsed_df = files.filter(is_archive_file(col("path"))).withColumn("games", games)
    return parsed_df.withColumn("body", when(col("games").isNull(), col("body")))


def explode_games(parsed_df: DataFrame) -> DataFrame:
    """Explode the output of ``parse_archive_files`` into one row per game.

    Each row includes ``path``, ``position`` and ``username``.
    """
    exploded_df = parsed_df.drop("body").select(
        "*", posexplode_outer("games").alias("position", "game")
    )
    owner = extract_path_owner(col("path")).alias("username")
    return (
        exploded_df.dropna(subset="position")
        .select("*", owner, "game.*")
        .drop("games", "game")
    )


def filter_unreadable(parsed_df: DataFrame) -> DataFrame:
    """Return the files from ``parse_archive_files`` that are not valid JSON arrays of objects."""
    return parsed_df.filter(col("body").isNotNull()).drop("games")


def staged_games(files: DataFrame) -> DataFrame:
    """Parse the readable archive files into one typed row per game."""
    return explode_games(parse_archive_files(files))


def unreadable_files(files: DataFrame) -> DataFrame:
    """Return the archive files that are not valid JSON arrays of objects."""
    return files.filter(is_archive_file(col("path")) & file_games(files).isNull())


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's size, status (ignored, unreadable, empty or ok) and game count."""
    is_archive = is_archive_file(col("path"))
    game_ids = transform(
        file_games(files), lambda game: extract_game_field(game, "uuid")
    )
    num_games = array_size("ids").cast("long")
    status = (
        when(~is_archive, "ignored")
        .when(num_games > 0, "ok")
        .when(num_games == 0, "empty")
    )
    return files.withColumn("ids", when(is_archive, game_ids)).select(
        "path",
        status.otherwise("unreadable").alias("status"),
        octet_length("body").cast("long").alias("size_bytes"),
        num_games.alias("game_count"),
        array_size(array_distinct(array_compact("ids")))
        .cast("long")
        .alias("distinct_ids"),
    )


def rank_staged_games(files: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse staged games and add ``game_rank``, a 0-based index per player by path and position.

    Only the files are sorted; a game's rank is its position plus the game count of the player's
    preceding files. The paths of unreadable files are written to ``quarantine_path``.
    """
    audit_df = checkpoint(audit_files(files).drop("distinct_ids"))
    unreadable_files = audit_df.filter(col("status") == "unreadable")
    write_parquet(unreadable_files.select("path", "size_bytes"), quarantine_path)

    counts_by_file = audit_df.filter(col("status") == "ok").select(
        extract_path_owner(col("path")).alias("username"), "path", "game_count"
    )
    running_totals = partition_ordered_groups(
        counts_by_file, ["username"], ["path"]
    ).running(earlier_games=total(col("game_count"), Frame.BEFORE_ROW))
    offsets = checkpoint(running_totals.rows().select("path", "earlier_games"))
    games = staged_games(lookup(files, offsets, ["path"], "inner"))
    rank = zeroifnull("earlier_games") + col("position")
    return games.withColumn("game_rank", rank).drop("earlier_games")


def year_file_months(files: DataFrame, staged_months: DataFrame) -> DataFrame:
    """Count each yearly file's games by end month, which is null if the end time is missing.

    Yearly files do not mark a month as staged. If a month also ``is_staged``, its games are
    double-counted.
    """
    ended_at = from_epoch_seconds(col("end_time"))
    return (
        staged_games(files.filter(is_year_file(col("path"))))
        .groupBy("path", "username", *archive_month_columns(ended_at))
        .agg(game_count())
        .join(staged_months.withColumn("is_staged", lit(True)), ARCHIVE_KEY, "left")
        .select(
            "path",
            *ARCHIVE_KEY,
            "game_count",
            isnotnull("is_staged").alias("is_staged")
        )
    )


def profile_schema(files: DataFrame) -> DataFrame:
    """Report the frequency and first/last seen time of each field and JSON type, at any depth.

    Games have few distinct schemas, so they are counted by schema hash (``shape``) and only one
    sample of each schema is flattened.
    """
    games = files.filter(is_archive_file(col("path"))).select(
        "path",
        "modified_at",
        explode(file_games(files, VARIANT_MAP_TYPE)).alias("members"),
    )
    field_types = transform(map_values("members"), schema_of_variant)
    schema_hash = sha2(to_json(array(map_keys("members"), field_types)), 256).alias(
        "shape"
    )
    file_schemas = checkpoint(
        games.groupBy("path", "modified_at", schema_hash).agg(
            game_count(), any_value("members").alias("members")
        )
    )
    samples = file_schemas.groupBy("shape").agg(any_value("members").alias("members"))
    total_games = file_schemas.agg(F.sum("game_count")).scalar()
    return (
        lookup(
            file_schemas.drop("members"), _fields_by_shape(samples), ["shape"], "inner"
        )
        .groupBy("member_path", "json_type")
        .agg(
            F.sum("game_count").alias("game_count"),
            count_distinct("path").alias("file_count"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
        .withColumn("share", col("game_count") / total_games)
    )


def _fields_by_shape(samples: DataFrame) -> DataFrame:
    objects = samples.withColumn("member_path", lit(None).cast("string"))
    levels = []
    while not levels or not objects.isEmpty():
        entries = objects.select("*", posexplode("members"))
        pos_from_end = array_position(reverse(map_keys("members")), col("key"))
        level = entries.filter(col("pos") + pos_from_end == size("members")).select(
            "shape",
            concat_ws(".", "member_path", "key").alias("member_path"),
            json_type(col("value")).alias("json_type"),
            col("value").try_cast(VARIANT_MAP_TYPE).alias("members"),
        )
        levels.append(checkpoint(level))
        objects = levels[-1].filter(col("json_type") == "object")
    return reduce(
        DataFrame.union, (level.drop("members") for level in levels)
    ).distinct()
