"""Compare players by the opening families they play. Inputs are classified player games."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    desc,
    explode,
    lit,
    map_from_arrays,
    map_from_entries,
    map_keys,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    zeroifnull,
    zip_with,
)

from gamelake.operators.joins import lookup
from gamelake.operators.lineage import checkpoint
from gamelake.operators.neighbours import nearest_neighbours
from gamelake.operators.ranking import top_rows

PROFILE_MIN_GAMES = 10
NUM_NEIGHBOURS = 5
NUM_STYLES = 6
CLUSTER_ITERATIONS = 50
NUM_RECOMMENDATIONS = 5
# Smoothing for recommendations: the cluster centroid counts as this many of a player's own games.
STYLE_WEIGHT_GAMES = 10


class Profiles(NamedTuple):
    """A ``game_count`` and ``profile`` (frequency vector over ``families``) per ``username``."""

    players: DataFrame
    families: list[str]


def build_family_profiles(
    games: DataFrame, min_games: int = PROFILE_MIN_GAMES
) -> Profiles:
    """Build profiles for players with at least ``min_games`` games whose family is known."""
    # Family names come from the book, which bounds the size of each map and the collected list.
    counts = checkpoint(
        games.filter(col("family").isNotNull())
        .groupBy("username", "family")
        .count()
        .groupBy("username")
        .agg(
            F.sum("count").alias("game_count"),
            map_from_entries(collect_list(struct("family", "count"))).alias("counts"),
        )
        .filter(col("game_count") >= min_games)
    )
    family_rows = counts.select(explode(map_keys("counts"))).distinct().collect()
    families = sorted(row[0] for row in family_rows)
    profile = transform(
        lit(families).cast("array<string>"),
        lambda family: zeroifnull(try_element_at("counts", family)) / col("game_count"),
    )
    return Profiles(
        counts.select("username", "game_count", profile.alias("profile")), families
    )


def find_similar_repertoires(games: DataFrame, k: int = NUM_NEIGHBOURS) -> DataFrame:
    """Find each player's ``k`` nearest neighbours by cosine similarity of their profiles."""
    vectors = (
        build_family_profiles(games)
        .players.select("username", "profile")
        .toDF("id", "vector")
    )
    return nearest_neighbours(vectors, k).select(
        col("id").alias("username"),
        "neighbour",
        col("rank").alias("neighbour_rank"),
        "similarity",
    )


def cluster_styles(games: DataFrame, num_clusters: int = NUM_STYLES) -> DataFrame:
    """Assign each player a style cluster and compute the Euclidean distance to its centroid."""
    squared_diffs = zip_with(
        "profile", "centre", lambda value, mean: (value - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return _with_cluster(build_family_profiles(games).players, num_clusters).select(
        "username", "game_count", "cluster", distance.alias("distance")
    )


def recommend_openings(games: DataFrame, top_n: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Recommend the ``top_n`` unplayed openings that each player is most likely to play next.

    ``affinity`` is P(family) * P(opening | family). P(family) smooths the player's profile towards
    their cluster centroid, so cold-start recommendations come from similar players.
    P(opening | family) is based on distinct player counts, so high-volume bots cannot dominate.
    It ranks a family's openings identically for all players, so only the first ``top_n`` unplayed
    openings in each family need to be scored.
    """
    played_openings = checkpoint(
        games.filter(col("opening").isNotNull()).select(
            "username", "opening", coalesce("family", lit("")).alias("family")
        )
    )
    players, families = build_family_profiles(played_openings, min_games=1)
    opening_stats = checkpoint(
        played_openings.groupBy("opening")
        .agg(
            F.max("family").alias("family"), count_distinct("username").alias("players")
        )
        .withColumn(
            "share",
            col("players") / F.sum("players").over(Window.partitionBy("family")),
        )
    )
    by_popularity = sort_array(collect_list(struct(-col("players"), "opening")))
    ranked_openings = opening_stats.groupBy("family").agg(
        by_popularity["opening"].alias("shelf")
    )
    repertoires = played_openings.groupBy("username").agg(
        collect_set("opening").alias("known")
    )

    num_games = col("game_count")
    smoothed_profile = zip_with(
        "profile",
        "centre",
        lambda observed, prior: (observed * num_games + prior * STYLE_WEIGHT_GAMES)
        / (num_games + STYLE_WEIGHT_GAMES),
    )
    family_probs = map_from_arrays(
        lit(families).cast("array<string>"), smoothed_profile
    )
    preferences = (
        _with_cluster(players, NUM_STYLES)
        .join(repertoires, "username")
        .select("username", "known", explode(family_probs).alias("family", "taste"))
    )
    top_unplayed = explode(F.slice(array_except("shelf", "known"), 1, top_n)).alias(
        "opening"
    )
    joined = lookup(preferences, ranked_openings, ["family"], "inner")
    candidates = joined.select("username", "taste", top_unplayed)
    scored = lookup(candidates, opening_stats, ["opening"]).withColumn(
        "affinity", col("taste") * col("share")
    )
    ranked = top_rows(
        scored, ["username"], [desc("affinity"), "opening"], top_n, "suggestion_rank"
    )
    return ranked.select("username", "suggestion_rank", "opening", "affinity")


def _with_cluster(players: DataFrame, num_clusters: int) -> DataFrame:
    """Add each profile's k-means ``cluster`` and that cluster's centroid as ``centre``."""
    if players.isEmpty():
        return players.withColumns({"cluster": lit(0), "centre": col("profile")})
    vectors = checkpoint(players.withColumn("features", array_to_vector("profile")))
    kmeans = KMeans(
        k=num_clusters,
        maxIter=CLUSTER_ITERATIONS,
        tol=0,
        seed=1,
        predictionCol="cluster",
    )
    clustered = kmeans.fit(vectors).transform(vectors)
    centroid = vector_to_array(Summarizer.mean(col("features"))).alias("centre")
    return clustered.join(
        broadcast(clustered.groupBy("cluster").agg(centroid)), "cluster"
    )
