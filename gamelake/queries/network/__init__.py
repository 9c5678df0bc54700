"""Graph analytics over all players, whether or not they own an archive."""

from pyspark.sql import DataFrame, SparkSession

from gamelake.plans import network, silver
from gamelake.queries import inputs


def rating_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of players; ratings are only comparable within a component."""
    return network.find_rating_pools(_games(spark, data_dir))


def playing_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of players who mostly play each other, such as clubs or rings."""
    return network.playing_circles(_games(spark, data_dir))


def win_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's PageRank, giving more weight to wins over successful players."""
    return network.compute_player_pagerank(_games(spark, data_dir))


def pairwise_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate opponent-adjusted player strength from results alone with a Bradley-Terry model."""
    return network.pairwise_strength(_games(spark, data_dir))


def rating_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute Elo ratings month by month, independently of the site's ratings."""
    return network.compute_elo_ratings(_games(spark, data_dir))


def _games(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.distinct_games(inputs.raw_games(spark, data_dir))
