"""Incrementally match mirrors: copies of the same game in two different owners' archives."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    sequence,
    struct,
    unix_date,
)

from gamelake.functions.times import days_interval
from gamelake.operators.joins import lookup
from gamelake.operators.lineage import checkpoint
from gamelake.plans.layout import Layout
from gamelake.schemas import BOOLEAN, LONG, STRING, schema
from gamelake.sources.files import FileSystem
from gamelake.sources.tables import read_parquet, write_parquet
from gamelake.streaming.feeds import drain, store_batch_and_read_history

MATCH_WITHIN_DAYS = 7
MIRROR_PAIRS = schema(
    first_row_id=LONG,
    second_row_id=LONG,
    game_id=STRING,
    lag_seconds=LONG,
    agrees=BOOLEAN,
)


def match_mirrors(raw: DataFrame, layout: Layout) -> DataFrame:
    """Append pairs of copies fetched by different owners within a week, and return all pairs.

    ``agrees`` is true if both copies report the same rating and result for each side. A batch is
    joined only to stored copies near its own fetch times, so it can arrive arbitrarily late. Output
    is partitioned by batch ID, so rerunning a batch overwrites its previous output.
    """
    spark = raw.sparkSession
    root = layout.stream("mirrors")
    FileSystem(spark, root).make_folder(f"{root}/pairs")
    comparison_cols = (
        col(side)[field].alias(f"{side}_{field}")
        for side in ("white", "black")
        for field in ("rating", "result")
    )
    copies = raw.filter(col("uuid").isNotNull()).select(
        "uuid",
        "username",
        "row_id",
        "fetched_at",
        struct(*comparison_cols).alias("facts"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_copies = checkpoint(batch_df)
        candidates = store_batch_and_read_history(
            new_copies, batch_id, f"{root}/copies", "fetched_at", MATCH_WITHIN_DAYS
        )
        pairs = _join_mirror_pairs(
            new_copies, candidates.withColumn("is_new", col("batch") == batch_id)
        )
        write_parquet(pairs, f"{root}/pairs/batch={batch_id}")

    drain(copies, f"{root}/checkpoint", process_batch)
    return read_parquet(spark, f"{root}/pairs", MIRROR_PAIRS)


def _join_mirror_pairs(new_copies: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pair ``new_copies`` with their mirrors in ``candidates``, which includes the new copies.

    Each copy is first joined to the other owners of its game in the same or adjacent weeks, and
    then to their rows. This avoids a quadratic self-join when one archive has many duplicates of
    a game.
    """
    candidates = candidates.withColumns(
        {"week": _fetch_week_index(), "other_owner": col("username")}
    )
    join_keys = ["uuid", "week", "other_owner"]
    probes = new_copies.select(
        "uuid",
        struct(*new_copies.columns).alias("own"),
        explode(sequence(_fetch_week_index() - 1, _fetch_week_index() + 1)).alias(
            "week"
        ),
    )
    probes_with_owner = checkpoint(
        lookup(
            probes, candidates.select(*join_keys).distinct(), ["uuid", "week"], "inner"
        ).filter(col("own.username") != col("other_owner"))
    )
    lag = F.abs(col("fetched_at") - col("own.fetched_at"))
    # Salting handles skew in the candidates; the AQE skew join handles skew in the probes.
    return (
        lookup(candidates, probes_with_owner, join_keys, "inner", spread_by=["row_id"])
        .filter(lag <= days_interval(MATCH_WITHIN_DAYS))
        .filter(~col("is_new") | (col("row_id") < col("own.row_id")))
        .select(
            least("row_id", "own.row_id").alias("first_row_id"),
            greatest("row_id", "own.row_id").alias("second_row_id"),
            col("uuid").alias("game_id"),
            lag.cast("long").alias("lag_seconds"),
            (col("facts") == col("own.facts")).alias("agrees"),
        )
    )


def _fetch_week_index() -> Column:
    return floor(unix_date(col("fetched_at").cast("date")) / MATCH_WITHIN_DAYS)
