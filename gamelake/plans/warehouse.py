"""Star schema for the keyed games, with surrogate keys that are stable across loads."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, zeroifnull

from gamelake.operators.concurrent import run_concurrently
from gamelake.operators.joins import lookup
from gamelake.operators.lineage import checkpoint
from gamelake.operators.ordered import with_index
from gamelake.plans.layout import Layout
from gamelake.schemas import DATE, LONG, OPENING, SILVER, STRING, schema
from gamelake.sources.versioned import VersionedTable

DIMENSIONS = {
    "player": schema(username=STRING),
    "opening": OPENING,
    "day": schema(day=DATE),
}
FACT_KEY = ["player_key", "game_id"]
MEASURES = """game_id time_class rules color_played win_loss victory_method user_rating
    opponent_rating duration""".split()
FACT_SCHEMA = schema(
    **{f"{name}_key": LONG for name in DIMENSIONS},
    **{name: SILVER[name].dataType for name in MEASURES},
)


class Warehouse:
    """A fact table with one row per player and game id, plus player, opening and day dimensions.

    Dimensions retain every value ever loaded. Null is a valid dimension value, so unclassified
    and undated games also have dimension rows.
    """

    def __init__(self, spark: SparkSession, layout: Layout):
        self._spark = spark
        self.facts = VersionedTable(
            spark,
            layout.warehouse("games"),
            FACT_SCHEMA,
            bucket_by="player_key",
            buckets=layout.buckets,
        )
        self.dimensions = {
            name: VersionedTable(
                spark,
                layout.warehouse(f"{name}s"),
                schema(dim_schema, **{f"{name}_key": LONG}),
                bucket_by=dim_schema.names[0],
                buckets=1,
            )
            for name, dim_schema in DIMENSIONS.items()
        }

    def load(self, games: DataFrame) -> None:
        """Upsert new and changed games. ``games`` must be materialised and may be any subset.

        Dimensions are committed and validated before facts, so an interrupted load can be retried.
        """
        games = games.withColumn("day", col("date").cast("date"))
        run_concurrently(
            self._spark, (partial(self._add_values, name, games) for name in DIMENSIONS)
        )
        for name, dim_schema in DIMENSIONS.items():
            games = lookup(
                games,
                self.dimensions[name].read(),
                dim_schema.names,
                spread_by=["game_id"],
            )
        facts_df = checkpoint(games.select(*FACT_SCHEMA.names))
        if not facts_df.filter(
            " OR ".join(f"{name}_key IS NULL" for name in DIMENSIONS)
        ).isEmpty():
            raise ValueError("a game has no row in one of the dimensions")
        changed_df = checkpoint(
            facts_df.subtract(self.facts.rows_of(facts_df.select(*FACT_KEY)))
        )
        if not (self.facts.exists() and changed_df.isEmpty()):
            self.facts.replace(changed_df.select(*FACT_KEY), changed_df)

    def games(self) -> DataFrame:
        """Return the fact table joined to its dimensions."""
        games_df = self.facts.read()
        for name, table in self.dimensions.items():
            games_df = lookup(
                games_df, table.read(), [f"{name}_key"], spread_by=["game_id"]
            )
        key_cols = (f"{name}_key" for name in DIMENSIONS)
        return games_df.select(
            "username", "game_id", *key_cols, "day", *OPENING.names, *MEASURES[1:]
        )

    def _add_values(self, name: str, games: DataFrame) -> None:
        table = self.dimensions[name]
        value_cols = DIMENSIONS[name].names
        key_col = f"{name}_key"
        existing_df = table.read()
        count_exprs = (
            count("*"),
            count_distinct(key_col),
            count_distinct(struct(*value_cols)),
        )
        max_key, *counts = existing_df.agg(
            zeroifnull(F.max(key_col)), *count_exprs
        ).first()
        if len(set(counts)) > 1:
            raise ValueError(f"the {name} dimension holds a key or a value twice")
        new_values_df = checkpoint(
            games.select(*value_cols)
            .distinct()
            .subtract(existing_df.select(*value_cols))
        )
        if not (table.exists() and new_values_df.isEmpty()):
            batch_df = new_values_df.withColumn("load", lit(0))
            table.append(
                with_index(batch_df, ["load"], value_cols, key_col, first=max_key + 1)
            )
