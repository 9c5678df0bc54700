"""Build the opening book's dictionary and prefix tree, and classify games by opening.

Functions take the book's ``lines`` (``ord``, ``eco``, ``family``, ``name``, ``pgn``). When several
lines have the same moves, the last one in the file takes precedence, including its null values.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    bool_and,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    sequence,
    split,
    struct,
    substr,
    trim,
    when,
    zeroifnull,
)

from gamelake.functions import pgn
from gamelake.operators.joins import lookup
from gamelake.operators.lineage import checkpoint
from gamelake.operators.prefix import (
    PrefixTree,
    explode_prefixes,
    first_tokens,
    match_prefix,
    tokens_to_path,
    build_prefix_tree,
)
from gamelake.schemas import OPENING

MIN_FUZZY_LINE_PLIES = 6


def normalize_book_lines(lines: DataFrame) -> DataFrame:
    """Select each line's move ``tokens``, ``ord`` and opening columns, named as in game tables."""
    tokens = pgn.book_line_moves(col("pgn")).alias("tokens")
    return lines.select(tokens, "ord", "eco", "family", col("name").alias("opening"))


def dictionary(lines: DataFrame) -> DataFrame:
    """Deduplicate book lines by move ``path`` and count the lines sharing each path."""
    return (
        normalize_book_lines(lines)
        .groupBy(
            tokens_to_path("tokens").alias("path"),
            array_size("tokens").alias("ply_count"),
        )
        .agg(
            F.max(struct("ord", "eco", "family", col("opening").alias("name"))).alias(
                "line"
            ),
            count("ord").alias("line_count"),
        )
        .filter(col("ply_count") > 0)
        .select("path", "ply_count", "line.*", "line_count")
    )


def max_depth(lines: DataFrame) -> int:
    """Return the depth of the book's tree, including the root."""
    max_plies = normalize_book_lines(lines).agg(F.max(array_size("tokens"))).first()[0]
    return (max_plies or 0) + 1


def build_opening_book(lines: DataFrame) -> PrefixTree:
    """Build the prefix tree for ``with_opening``. It can be reused across jobs and streams."""
    return build_prefix_tree(normalize_book_lines(lines))


def with_opening(games: DataFrame, book: PrefixTree) -> DataFrame:
    """Classify each game by the longest book line that is a prefix of the moves in its ``pgn``.

    Adds ``eco``, ``family`` and ``opening`` (null if unmatched), the line's ``matched_plies``,
    the first ``max_depth`` moves as ``book_moves``, and the number of leading moves found in the
    tree as ``node_depth``.
    """
    opening_columns = {name: col("entry")[name] for name in OPENING.names}
    return (
        _match_book_prefix(games, book)
        .withColumns({**opening_columns, "matched_plies": zeroifnull("entry.length")})
        .drop("entry")
    )


def fuzzy_match_openings(games: DataFrame, lines: DataFrame) -> DataFrame:
    """Classify each ``row_id`` by the longest book line with at most one mismatched move.

    Lines shorter than ``MIN_FUZZY_LINE_PLIES`` must match exactly. Ties in length go to an exact
    match, then to the last line in the file. ``differing_ply`` is the position of the mismatch.

    Lines are indexed once per ply that could differ, using the surrounding moves as the join key,
    and games are keyed the same way. All moves before the mismatch must be in the book, so a game
    is only probed up to and including its first out-of-book move.
    """
    ply = col("ply")
    exact_matches = _match_book_prefix(
        games.select("row_id", "pgn"), build_opening_book(lines)
    )
    max_ply = least(col("node_depth") + 1, array_size("book_moves"))
    # A line may end at the mismatched move or continue past it.
    join_keys = array_distinct(
        array(_ply_context(up_to=ply), _ply_context(up_to=ply + 1))
    )
    probes = _explode_plies(exact_matches, "book_moves", max_ply).withColumn(
        "around", explode(join_keys)
    )
    mismatched_lines = when(col("move") != col("line_move"), col("lines"))

    def build_candidate(line: Column, differing_ply: Column) -> Column:
        length, *other_fields = (
            line[name].alias(name) for name in ["length", "ord", *OPENING.names]
        )
        is_exact = differing_ply.isNull().alias("is_exact")
        return struct(
            length, is_exact, *other_fields, differing_ply.alias("differing_ply")
        )

    suffix_matches = col("after").startswith(col("line.after"))
    best_match = greatest(
        build_candidate(col("entry"), lit(None).cast("int")),
        when(suffix_matches, build_candidate(col("line"), ply)),
    )
    return (
        lookup(
            probes, checkpoint(_line_variants(lines)), ["around"], spread_by=["row_id"]
        )
        .withColumn("line", explode_outer(mismatched_lines))
        .filter(suffix_matches | (ply == 1))
        .groupBy("row_id")
        .agg(F.max(best_match).alias("best"))
        .select(
            "row_id",
            *(f"best.{name}" for name in OPENING.names),
            zeroifnull("best.length").alias("matched_plies"),
            "best.differing_ply",
        )
    )


def tree_nodes(lines: DataFrame) -> DataFrame:
    """Return one row per distinct book line prefix, named or not. Names are not inherited."""
    terminal_line = when(col("next_token").isNull(), struct("ord", "eco", "opening"))
    depth = col("depth")
    return (
        explode_prefixes(normalize_book_lines(lines))
        .groupBy(col("prefix").alias("path"), depth)
        .agg(
            F.max(terminal_line).alias("line"),
            collect_set("next_token").alias("children"),
        )
        .select(
            "path",
            when(depth > 1, first_tokens("path", depth - 1)).alias("parent_path"),
            depth,
            first_tokens("path", lit(-1)).alias("move"),
            col("line").isNotNull().alias("is_line"),
            col("line.eco").alias("eco"),
            col("line.opening").alias("name"),
            array_size("children").cast("long").alias("child_count"),
        )
    )


def eco_branches(lines: DataFrame, eco_code: str) -> DataFrame:
    """Return the subtree leading to the lines of one ECO code, labelling only those lines.

    A node qualifies if it or a child has the code. It is included if it and all ancestors qualify.
    """
    depth = col("depth")
    is_line = depth == col("ply_count")
    label = when(is_line, struct("eco", "name"))
    # Only lines with the code and their parents can qualify, so explode only those paths.
    eco_lines = (
        dictionary(lines)
        .filter(col("eco") == eco_code)
        .withColumn("tokens", split("path", " "))
    )
    qualifies = bool_or(depth >= col("ply_count") - 1).over(
        Window.partitionBy("prefix")
    )
    is_shown = bool_and("qualifies").over(Window.partitionBy("path").orderBy(depth))
    return (
        explode_prefixes(eco_lines)
        .withColumn("qualifies", qualifies)
        .withColumn("is_shown", is_shown)
        .filter("is_shown")
        .groupBy(col("prefix").alias("path"), depth)
        .agg(F.max(label).alias("label"))
        .select(
            "path",
            when(depth > 1, first_tokens("path", depth - 1)).alias("parent_path"),
            depth,
            first_tokens("path", lit(-1)).alias("move"),
            "label.*",
        )
    )


def _match_book_prefix(games: DataFrame, book: PrefixTree) -> DataFrame:
    games_with_moves = games.withColumn(
        "book_moves", pgn.moves(col("pgn"), book.depth + 1)
    )
    return match_prefix(games_with_moves.drop("pgn"), "book_moves", book)


def _line_variants(lines: DataFrame) -> DataFrame:
    """Index lines long enough to fuzzy match by each ply's context (``around``) and move."""
    entries = normalize_book_lines(lines).withColumn("length", array_size("tokens"))
    join_key = _ply_context(up_to=col("ply") + 1).alias("around")
    return (
        _explode_plies(entries, "tokens", col("length"))
        .filter(col("length") >= MIN_FUZZY_LINE_PLIES)
        .groupBy(join_key, col("move").alias("line_move"))
        .agg(
            collect_list(struct("length", "ord", *OPENING.names, "after")).alias(
                "lines"
            )
        )
    )


def _explode_plies(df: DataFrame, moves_col: str, max_ply: Column) -> DataFrame:
    """Explode into one row per ``ply`` up to ``max_ply``, always at least one.

    Each row has the ply's ``move`` and the remaining moves in ``after``.
    """
    ply, path = col("ply"), col("path")
    suffix = concat(substr(path, F.length(first_tokens(path, ply)) + 1), lit(" "))
    return (
        df.withColumn("path", tokens_to_path(moves_col))
        .withColumn("ply", explode(sequence(lit(1), greatest(max_ply, lit(1)))))
        .withColumns({"move": get(moves_col, ply - 1), "after": suffix})
    )


def _ply_context(up_to: Column) -> Column:
    """Build a join key from ``ply`` and the moves before and after it.

    The key extends through ply ``up_to`` or ``MIN_FUZZY_LINE_PLIES``, whichever is greater.
    """
    ply = col("ply")
    suffix_length = greatest(up_to, lit(MIN_FUZZY_LINE_PLIES)) - ply
    suffix = trim(first_tokens("after", suffix_length + 1))
    return concat_ws(" ", ply, first_tokens("path", ply - 1), suffix)
