"""Jobs for inspecting the opening book and classifying games by opening."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gamelake.plans import book, funnels, positions
from gamelake.queries import inputs
from gamelake.schemas import OPENING
from gamelake.sources.book_csv import parse_book
from gamelake.sources.tables import read_input, write_parquet


def openings_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV opening book into typed records in file order; quarantine malformed lines."""
    parsed_book = parse_book(read_input(spark, data_dir, "opening_csv"))
    write_parquet(
        parsed_book.malformed,
        inputs.create_lake(spark, data_dir).quarantine("book_lines"),
    )
    return parsed_book.records


def opening_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one book entry per move path, with the maximum depth of the opening tree."""
    lines_df = inputs.book_lines(spark, data_dir)
    return book.dictionary(lines_df).withColumn(
        "max_depth", lit(book.max_depth(lines_df))
    )


def opening_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per node of the opening tree, including unnamed internal nodes."""
    return book.tree_nodes(inputs.book_lines(spark, data_dir))


def opening_tree_eco_view(
    spark: SparkSession, data_dir: str, code: str = "B10"
) -> DataFrame:
    """Return the branches of the opening tree for one ECO code."""
    return book.eco_branches(inputs.book_lines(spark, data_dir), code)


def opening_prefix_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each game's opening by longest prefix match of its moves against the book."""
    games_df = book.with_opening(
        inputs.read_raw_games_for_parsing(spark, data_dir),
        inputs.load_opening_book(spark, data_dir),
    )
    return games_df.select("row_id", *OPENING.names, "matched_plies")


def opening_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each game's opening by fuzzy match, allowing one mismatched or annotated move."""
    games_df = inputs.read_raw_games_for_parsing(spark, data_dir)
    lines_df = inputs.book_lines(spark, data_dir)
    return book.fuzzy_match_openings(games_df, lines_df)


def opening_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each game's opening by the last book position reached, regardless of move order."""
    games_df = inputs.read_raw_games_for_parsing(spark, data_dir)
    lines_df = inputs.book_lines(spark, data_dir)
    return positions.match_openings_by_position(games_df, lines_df)


def event_sequence_prefix_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each user's daily event sequence with the same prefix matching used for openings."""
    return funnels.label_days(read_input(spark, data_dir, "events"))
