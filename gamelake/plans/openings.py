"""Opening statistics and opening book coverage."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    get,
    grouping_id,
    least,
    lit,
    rank,
    sequence,
    size,
    try_divide,
    when,
)

from gamelake.functions.pgn import eco_tag, side_to_move
from gamelake.functions.results import (
    expected_score,
    game_count,
    is_plausible_rating,
    outcome_counts,
    percentage,
)
from gamelake.functions.times import truncate_to_month
from gamelake.operators.joins import lookup
from gamelake.operators.lineage import checkpoint
from gamelake.operators.prefix import PrefixTree, first_tokens, tokens_to_path
from gamelake.plans.silver import distinct_games

STANDARD_RULES = "chess"
RATING_BAND_WIDTH = 200
EXPLORER_STEPS = (5, 10)


def build_opening_explorer(games: DataFrame, min_games: int = 5) -> DataFrame:
    """Count games and outcomes for each opening move sequence in standard games.

    ``games`` are classified, deduplicated games. Sequences below ``min_games`` are dropped. Depths
    are processed in batches, and games with an infrequent prefix are pruned between batches.
    """
    outcomes = {"white_wins": "white", "draws": "draw", "black_wins": "black"}
    depth = col("depth")
    plies = size("book_moves").alias("plies")
    line = tokens_to_path(col("book_moves")).alias("line")
    lines = _filter_standard_games(games).select(line, plies, "outcome", "node_depth")
    lines = checkpoint(lines.filter(col("plies") > 0))

    def count_frequent_prefixes(
        lines: DataFrame, min_depth: int, max_depth: int | None
    ) -> DataFrame:
        depths = sequence(lit(min_depth), least("plies", lit(max_depth)))
        return checkpoint(
            lines.withColumn("depth", explode(depths))
            .groupBy(first_tokens(col("line"), depth).alias("path"), depth)
            .agg(
                game_count(),
                *(
                    count_if(col("outcome") == s).alias(name)
                    for name, s in outcomes.items()
                ),
                bool_or(depth <= col("node_depth")).alias("in_book"),
            )
            .filter(col("game_count") >= min_games)
        )

    # Depth 0 is the starting position, which is the parent of all first moves.
    positions = count_frequent_prefixes(lines, 0, EXPLORER_STEPS[0])
    for prev_depth, max_depth in pairwise([*EXPLORER_STEPS, None]):
        candidates = lines.filter(col("plies") > prev_depth)
        candidates = candidates.withColumn(
            "path", first_tokens(col("line"), lit(prev_depth))
        )
        frontier = positions.filter(depth == prev_depth).select("path")
        to_expand = lookup(candidates, frontier, ["path"], "left_semi")
        positions = positions.union(
            count_frequent_prefixes(to_expand, prev_depth + 1, max_depth)
        )
    parents = positions.select("path", "game_count").toDF("parent", "parent_games")
    moves = positions.filter(depth > 0).withColumn(
        "parent", first_tokens(col("path"), depth - 1)
    )
    return lookup(moves, parents, ["parent"]).select(
        "path",
        depth,
        "game_count",
        *outcomes,
        (col("game_count") / col("parent_games")).alias("share_of_parent"),
        "in_book",
    )


def find_book_gaps(games: DataFrame, min_games: int = 3) -> DataFrame:
    """Find moves that leave the book in at least ``min_games`` classified, deduplicated games."""
    depth = col("node_depth")
    is_whites_turn = side_to_move(depth) == "white"
    player_to_move = when(is_whites_turn, col("white_name")).otherwise(
        col("black_name")
    )
    return (
        _filter_standard_games(games)
        .filter(size("book_moves") > depth)
        .groupBy(
            tokens_to_path(F.slice("book_moves", 1, depth)).alias("book_path"),
            get("book_moves", depth).alias("next_move"),
            depth.alias("depth"),
        )
        .agg(game_count(), count_distinct(player_to_move).alias("player_count"))
        .filter(col("game_count") >= min_games)
    )


def book_exits(games: DataFrame) -> DataFrame:
    """Aggregate each player's results by colour and by who played the first out-of-book move.

    ``games`` are classified player games. ``left_by`` is ``player``, ``opponent``, or ``nobody``
    for a game that ends inside the book.
    """
    depth = col("node_depth")
    left_by = (
        when(size("book_moves") == depth, "nobody")
        .when(side_to_move(depth) == col("color_played"), "player")
        .otherwise("opponent")
    )
    return (
        _filter_standard_games(games)
        .filter(size("book_moves") > 0)
        .groupBy("username", "color_played", left_by.alias("left_by"))
        .agg(
            game_count(),
            avg(depth).alias("mean_book_plies"),
            avg("score").alias("mean_score"),
        )
    )


def tag_agreement(raw: DataFrame, book: PrefixTree) -> DataFrame:
    """Count games by PGN ECO tag and book ECO code, and classify how closely the two agree."""
    tag_eco = col("tag_eco")
    book_eco = col("book_eco")
    agreement = (
        when(tag_eco.isNull() & book_eco.isNull(), "neither")
        .when(tag_eco.isNull(), "no_tag")
        .when(book_eco.isNull(), "no_book")
        .when(tag_eco == book_eco, "same")
        .when(tag_eco.substr(1, 1) == book_eco.substr(1, 1), "same_letter")
        .otherwise("different")
    )
    return (
        distinct_games(raw.withColumn("tag_eco", eco_tag(col("pgn"))), book)
        .groupBy(tag_eco, col("eco").alias("book_eco"))
        .agg(game_count())
        .select(tag_eco, book_eco, agreement.alias("verdict"), "game_count")
        .withColumn("share_of_tag", _share_of_games("tag_eco"))
    )


def rollup_openings(games: DataFrame) -> DataFrame:
    """Roll up each player's results: total (level 0), family (1), ECO code (2) and opening (3)."""
    levels = ["family", "eco", "opening"]
    per_opening = games.groupBy("username", *levels).agg(
        game_count(), *outcome_counts()
    )
    count_cols = [column for column in per_opening.columns if column.endswith("_count")]
    grouping_sets = [["username", *levels[:level]] for level in range(len(levels) + 1)]
    return (
        per_opening.groupingSets(grouping_sets, "username", *levels)
        .agg(
            (len(levels) - bit_count(grouping_id())).alias("level"),
            *(F.sum(column).alias(column) for column in count_cols),
        )
        .select("username", "level", *levels, *count_cols)
        .withColumn("win_pct", percentage(col("win_count"), col("game_count")))
    )


def monthly_family_trends(games: DataFrame) -> DataFrame:
    """Compute each opening family's monthly share, previous-month share and popularity rank.

    ``games`` are classified, deduplicated games.
    """
    month_window = Window.partitionBy("month_start")
    shares = (
        games.filter(col("date").isNotNull())
        .groupBy(truncate_to_month(col("date")).alias("month_start"), "family")
        .agg(game_count())
        .withColumn("share", _share_of_games("month_start"))
    )
    is_current_month = col("months_on") == 0
    # Carry each share forward one month, even if the family has no games in that month.
    with_previous_share = (
        shares.withColumn("months_on", explode(lit([0, 1])))
        .groupBy(add_months("month_start", "months_on").alias("month_start"), "family")
        .agg(
            F.max(when(is_current_month, col("game_count"))).alias("game_count"),
            F.max(when(is_current_month, col("share"))).alias("share"),
            F.max(when(~is_current_month, col("share"))).alias("previous_share"),
        )
    )
    default_share = when(count("previous_share").over(month_window) > 0, 0.0)
    return with_previous_share.withColumns(
        {
            "previous_share": coalesce("previous_share", default_share),
            "popularity_rank": rank().over(month_window.orderBy(desc("game_count"))),
        }
    ).filter(col("game_count").isNotNull())


def results_by_rating_band(games: DataFrame) -> DataFrame:
    """Aggregate classified, deduplicated games by time class, rating band and opening family."""
    mean_rating = (col("white_rating").cast("long") + col("black_rating")) / 2
    band = (floor(mean_rating / RATING_BAND_WIDTH) * RATING_BAND_WIDTH).cast("int")
    return (
        _filter_standard_games(games)
        .filter(col("white_score").isNotNull())
        .filter((col("white_rating") >= 1) & (col("black_rating") >= 1))
        .groupBy("time_class", band.alias("rating_band"), "family")
        .agg(
            game_count(),
            avg("white_score").alias("white_score"),
            avg((col("outcome") == "draw").cast("int")).alias("draw_share"),
            avg("matched_plies").alias("mean_book_plies"),
        )
        .withColumn("share_of_band", _share_of_games("time_class", "rating_band"))
    )


def player_performance(games: DataFrame, min_games: int = 5) -> DataFrame:
    """Compare each player's mean score per colour and family with the expected and peer scores.

    ``games`` are classified player games.
    """
    user_rating = col("user_rating")
    opponent_rating = col("opponent_rating")
    opening_keys = ["color_played", "family"]
    per_player = checkpoint(
        games.dropna(subset=["score", "family"])
        .filter(is_plausible_rating(user_rating) & is_plausible_rating(opponent_rating))
        .groupBy("username", *opening_keys)
        .agg(
            game_count(),
            F.sum("score").alias("points"),
            avg(expected_score(user_rating, opponent_rating)).alias("mean_expected"),
        )
    )
    opening_totals = per_player.groupBy(*opening_keys).agg(
        F.sum("game_count").alias("all_games"), F.sum("points").alias("all_points")
    )
    n_games = col("game_count")
    points = col("points")
    return lookup(
        per_player.filter(n_games >= min_games), opening_totals, opening_keys
    ).select(
        "username",
        *opening_keys,
        n_games,
        (points / n_games).alias("mean_score"),
        "mean_expected",
        try_divide(col("all_points") - points, col("all_games") - n_games).alias(
            "peer_score"
        ),
    )


def _filter_standard_games(games: DataFrame) -> DataFrame:
    return games.filter(col("rules") == STANDARD_RULES)


def _share_of_games(*keys: str) -> Column:
    """Return each row's share of the total ``game_count`` within its ``keys`` partition.

    Expects rows pre-aggregated to one per name in the book, which bounds the window size.
    """
    return col("game_count") / F.sum("game_count").over(Window.partitionBy(*keys))
