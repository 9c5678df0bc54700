"""Resolve current rows and detect changes in refetched archives."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat_ws,
    lit,
    max_by,
    sha2,
    struct,
    when,
)

from gamelake.functions.results import game_count
from gamelake.functions.times import first_of_month, seconds_between
from gamelake.operators.joins import lookup
from gamelake.operators.lineage import checkpoint
from gamelake.schemas import ARCHIVE_KEY, GAME
from gamelake.sources.landing import LandingZone

COMPARED_FIELDS = ["black", "pgn", "rules", "time_class", "white"]


def latest_fetches(refetched: DataFrame) -> DataFrame:
    """Return the rows from each archive's latest fetch, deduplicated by ``row_id``."""
    latest = refetched.groupBy(*ARCHIVE_KEY).agg(
        F.max("fetched_at").alias("fetched_at")
    )
    latest_rows = lookup(
        refetched, latest, latest.columns, "left_semi", spread_by=["row_id"]
    )
    return latest_rows.dropDuplicates(["row_id"])


def affected_players(refetched: DataFrame) -> DataFrame:
    """Return the distinct usernames with an archive in ``refetched``."""
    return refetched.select("username").distinct()


def current_games_for_affected_players(
    raw: DataFrame, refetched: DataFrame
) -> DataFrame:
    """Return all games of ``affected_players``, using each refetched archive's latest fetch."""
    archives = refetched.select(*ARCHIVE_KEY).distinct()
    affected_games = lookup(
        raw, affected_players(refetched), ["username"], "left_semi", ["row_id"]
    )
    unchanged_games = lookup(
        affected_games, archives, ARCHIVE_KEY, "left_anti", ["row_id"]
    )
    return unchanged_games.unionByName(latest_fetches(refetched))


def land_games(raw: DataFrame, zone: LandingZone) -> None:
    """Append the rows of archives that are not yet in the landing zone."""
    zone.append(_to_landing_rows(raw, refetched=False), order=["row_id"])


def land_refetched(refetched: DataFrame, zone: LandingZone) -> None:
    """Idempotently upsert each archive's latest fetch into the landing zone."""
    landing_rows = _to_landing_rows(
        checkpoint(latest_fetches(refetched)), refetched=True
    )
    zone.replace(landing_rows, order=["row_id"])


def detect_changes(raw: DataFrame, refetched: DataFrame) -> DataFrame:
    """List games added, removed or changed by each archive's latest fetch, with changed fields."""
    archives = refetched.select(*ARCHIVE_KEY).distinct()
    before = _game_versions(
        lookup(raw, archives, ARCHIVE_KEY, "left_semi", ["row_id"]), "old"
    )
    after = _game_versions(latest_fetches(refetched), "new")
    old, new = col("old"), col("new")
    changed_fields = [
        when(~old[name].eqNullSafe(new[name]), name) for name in COMPARED_FIELDS
    ]
    in_both = old.isNotNull() & new.isNotNull()
    change_type = (
        when(in_both, "changed").when(old.isNull(), "added").otherwise("removed")
    )
    return (
        before.join(after, [*ARCHIVE_KEY, "game_id"], "full")
        .select(
            *ARCHIVE_KEY,
            "game_id",
            change_type.alias("change_type"),
            when(in_both, concat_ws(",", *changed_fields)).alias("changed_fields"),
        )
        .filter(~col("changed_fields").eqNullSafe(""))
    )


def find_stale_archives(raw: DataFrame, refetched: DataFrame) -> DataFrame:
    """Find archives last fetched before their month ended, flagging those a refetch repaired."""
    month_end = archive_month_end()
    refetches = refetched.groupBy(*ARCHIVE_KEY).agg(
        F.max("fetched_at").alias("refetched_at")
    )
    return (
        raw.groupBy(*ARCHIVE_KEY)
        .agg(F.max("fetched_at").alias("last_fetched_at"), game_count())
        .filter(col("last_fetched_at") < month_end)
        .join(refetches, ARCHIVE_KEY, "left")
        .withColumn(
            "uncovered_seconds", seconds_between(col("last_fetched_at"), month_end)
        )
        .withColumn("repaired", coalesce(col("refetched_at") >= month_end, lit(False)))
        .drop("refetched_at")
    )


def archive_month_end() -> Column:
    """Return the exclusive end timestamp of the row's archive month."""
    month_start = first_of_month(col("archive_year"), col("archive_month"))
    return add_months(month_start, 1).cast("timestamp_ntz")


def pgn_digest() -> Column:
    """Hash ``pgn`` so that it can be compared without shuffling kilobytes of text per row."""
    return sha2("pgn", 256)


def _game_versions(games: DataFrame, output_col: str) -> DataFrame:
    return (
        games.filter(col("uuid").isNotNull())
        .withColumn("pgn", pgn_digest())
        .groupBy(*ARCHIVE_KEY, col("uuid").alias("game_id"))
        .agg(max_by(struct(*COMPARED_FIELDS), "row_id").alias(output_col))
    )


def _to_landing_rows(games: DataFrame, refetched: bool) -> DataFrame:
    return games.withColumns({"refetched": lit(refetched), "game": struct(*GAME.names)})
