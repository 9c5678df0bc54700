"""Player graph analytics: connected components, communities and ratings based only on results.

All functions take the output of ``silver.distinct_games``. Games are aggregated per player pair
before iterating, so iteration cost scales with the number of pairs rather than games.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    unix_date,
    when,
)

from gamelake.functions.results import expected_score, game_count
from gamelake.functions.times import truncate_to_month
from gamelake.operators import graph
from gamelake.operators.lineage import checkpoint, fold, new_scratch_dir, materialize
from gamelake.sources.tables import read_parquet, materialize_table

ITERATIONS = 20
DAMPING = 0.85
# Community detection stops once a pass over all players improves modularity by at most this much.
COMMUNITY_TOLERANCE = 0.001

# Elo with monthly rating periods: initial rating, K factor, and the cap on K times a month's games.
INITIAL_RATING = 1500.0
K_FACTOR = 20
K_TIMES_GAMES_CAP = 700


def find_rating_pools(games: DataFrame) -> DataFrame:
    """Assign each player to a pool: a connected component labelled by its minimum player name."""
    edges = checkpoint(_player_edges(games))
    out_weights = edges.groupBy(col("source").alias("vertex")).agg(
        F.sum("weight").alias("games")
    )
    members = graph.connected_components(edges).join(
        out_weights.hint("merge"), "vertex", "left"
    )
    pools = graph.relabel_by_min_vertex(
        members, "pool", F.sum("games").alias("pool_games")
    )
    return pools.drop("games").withColumnsRenamed(
        {"vertex": "player", "member_count": "pool_size"}
    )


def playing_circles(
    games: DataFrame, tolerance: float = COMMUNITY_TOLERANCE
) -> DataFrame:
    """Detect each player's community (``circle``) and count their intra-community games."""
    edges = materialize(graph.add_reverse_edges(_player_edges(games)))
    labels = graph.detect_communities(edges, tolerance)
    members = checkpoint(graph.relabel_by_min_vertex(labels, "circle"))
    is_same_community = col("source_circle") == col("target_circle")
    counts = (
        graph.with_endpoint_values(
            edges, members, "circle", graph.choose_vertex_lookup(edges)
        )
        .groupBy(col("source").alias("vertex"))
        .agg(
            F.sum(when(is_same_community, col("weight")).otherwise(0)).alias(
                "inside_games"
            ),
            F.sum("weight").alias("game_count"),
        )
    )
    return members.join(counts.hint("merge"), "vertex").withColumnsRenamed(
        {"vertex": "player", "member_count": "circle_size"}
    )


def compute_player_pagerank(
    games: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Compute PageRank (``prestige``) over decisive games, with edges from loser to winner."""
    white_won = col("outcome") == "white"
    white = col("white_name")
    black = col("black_name")
    edges = checkpoint(
        _exclude_self_play(games)
        .filter(col("outcome").isin("white", "black"))
        .groupBy(
            when(white_won, black).otherwise(white).alias("source"),
            when(white_won, white).otherwise(black).alias("target"),
        )
        .agg(game_count().alias("weight"))
    )
    wins = edges.select("target", "weight", lit(0)).toDF("vertex", "wins", "losses")
    player_stats = (
        wins.union(edges.select("source", lit(0), "weight"))
        .groupBy("vertex")
        .agg(F.sum("wins").alias("win_count"), F.sum("losses").alias("loss_count"))
    )
    ranked = player_stats.join(
        graph.page_rank(edges, iterations, DAMPING).hint("merge"), "vertex"
    )
    return ranked.withColumnsRenamed({"vertex": "player", "rank": "prestige"})


def pairwise_strength(games: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Fit Bradley-Terry strengths with Hunter's MM algorithm, initializing all strengths to 1.

    Each player is credited with two virtual draws against an opponent of strength 1, which keeps
    strengths positive and finite for players with no wins or no losses.
    """
    edges = materialize(_scored_pairs(games))
    player_stats = edges.groupBy(col("source").alias("vertex")).agg(
        F.sum("game_count").alias("game_count"), F.sum("points").alias("points")
    )
    edges, player_stats = graph.index_vertices(edges, player_stats)
    strategy = graph.choose_vertex_lookup(edges)
    player = col("source_strength")
    opponent = col("target_strength")
    denominator = 2 / (F.max(player) + 1) + F.sum(
        col("game_count") / (player + opponent)
    )
    strength = ((F.sum("points") + 1) / denominator).alias("strength")

    def update_strengths(strengths: DataFrame, _: int) -> DataFrame:
        pairs = join_on_target(strengths.toDF("target", "target_strength"))
        sources = strengths.toDF("source", "source_strength")
        pairs = strategy.join(pairs, sources, ["source"], spread_by=["target"])
        return pairs.groupBy(col("source").alias("number")).agg(strength)

    initial_strengths = player_stats.select("number", lit(1.0).alias("strength"))
    with strategy.repeatedly(edges, ["target"]) as join_on_target:
        strengths = fold(
            initial_strengths, range(iterations), update_strengths, steps_per_write=2
        )
    rated_players = player_stats.join(strengths.hint("merge"), "number").drop("number")
    return rated_players.withColumnRenamed("vertex", "player")


def compute_elo_ratings(games: DataFrame) -> DataFrame:
    """Recompute Elo ratings per player and time class from rated games, month by month.

    All games in a month use start-of-month ratings, so only the months are processed sequentially.
    Each updated rating is keyed by the player's next active month, so an iteration touches only
    that month's players. Rows with a null ``next_month`` hold the final ratings.
    """
    spark = games.sparkSession
    pairs = checkpoint(_monthly_pairs(games))
    players = materialize(
        pairs.groupBy(col("source").alias("vertex")).agg(
            F.sum("game_count").alias("game_count"),
            collect_set("month").alias("months"),
        )
    )
    months = sorted(
        row[0] for row in players.select(explode("months")).distinct().collect()
    )
    strategy = graph.choose_vertex_lookup(pairs)
    player_months = players.select(col("vertex").alias("source"), "months")
    next_month = array_min(F.filter("months", lambda month: month > col("month")))
    edges = strategy.join(pairs, player_months, ["source"]).withColumn(
        "next_month", next_month
    )
    edges = materialize_table(
        edges.drop("months"), new_scratch_dir(spark, "pairs"), ["month"]
    )

    ratings_path = new_scratch_dir(spark, "ratings")
    initial_cols = array_min("months").alias("next_month"), lit(INITIAL_RATING).alias(
        "rating"
    )
    # Sort the files so that scans can skip other months using Parquet min/max statistics.
    ratings = materialize_table(
        players.select("vertex", *initial_cols).sortWithinPartitions("next_month"),
        ratings_path,
    )
    for month in months:
        start_ratings = ratings.filter(col("next_month") == month)
        matchups = graph.with_endpoint_values(
            edges.filter(col("month") == month), start_ratings, "rating", strategy
        )
        updated_ratings = _update_ratings(matchups).sortWithinPartitions("next_month")
        updated_ratings.write.mode("append").parquet(ratings_path)
        ratings = read_parquet(spark, ratings_path, ratings.schema)

    active_months = array_size("months").cast("long").alias("active_months")
    final_ratings = players.join(ratings.filter(col("next_month").isNull()), "vertex")
    return final_ratings.select("vertex.*", "rating", "game_count", active_months)


def _monthly_pairs(games: DataFrame) -> DataFrame:
    """Return monthly ``_scored_pairs`` for rated games, with (player, time class) vertices."""
    rated_games = games.filter("rated").dropna(subset=["date", "time_class"])
    rated_games = rated_games.withColumn(
        "month", unix_date(truncate_to_month(col("date")))
    )
    vertices = {
        name: struct(col(name).alias("player"), "time_class")
        for name in ("source", "target")
    }
    return (
        _scored_pairs(rated_games, "time_class", "month")
        .withColumns(vertices)
        .drop("time_class")
    )


def _update_ratings(matchups: DataFrame) -> DataFrame:
    player_rating = col("source_rating")
    expected_points = col("game_count") * expected_score(
        player_rating, col("target_rating")
    )
    k_factor = least(lit(K_FACTOR), K_TIMES_GAMES_CAP / F.sum("game_count"))
    rating = F.max(player_rating) + k_factor * F.sum(col("points") - expected_points)
    return matchups.groupBy(col("source").alias("vertex"), "next_month").agg(
        rating.alias("rating")
    )


def _exclude_self_play(games: DataFrame) -> DataFrame:
    return games.filter(col("white_name") != col("black_name"))


def _player_edges(games: DataFrame) -> DataFrame:
    """Build one undirected edge per player pair, with their game count as ``weight``."""
    names = ["white_name", "black_name"]
    pair = [least(*names).alias("source"), greatest(*names).alias("target")]
    return _exclude_self_play(games).groupBy(*pair).agg(game_count().alias("weight"))


def _scored_pairs(games: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate ``game_count`` and ``points`` for ``source`` against ``target``, both ways."""

    def make_edge(player_col: str, opponent_col: str, points: Column) -> Column:
        endpoints = col(player_col).alias("source"), col(opponent_col).alias("target")
        return struct(*endpoints, points.alias("points"))

    score = col("white_score")
    edges = array(
        make_edge("white_name", "black_name", score),
        make_edge("black_name", "white_name", 1 - score),
    )
    return (
        _exclude_self_play(games)
        .filter(score.isNotNull())
        .select(inline(edges), *group_cols)
        .groupBy("source", "target", *group_cols)
        .agg(game_count(), F.sum("points").alias("points"))
    )
