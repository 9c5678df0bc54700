"""Parse moves, tags and timestamps from PGN text."""

from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    startswith,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    when,
)

# Non-move PGN elements. (?U) enables Unicode matching for digits and whitespace.
BRACKETED_PATTERN = r"\[[^\]]*\]"
COMMENT_PATTERN = r"\{[^}\n]*\}"
RESULT_PATTERN = r"(?:1-0|0-1|1/2-1/2|\*)"
FINAL_RESULT_PATTERN = rf"(?U){RESULT_PATTERN}\s*\z"
MOVE_NUMBER_PATTERN = r"(?U)\d+\.(?:\.\.)?"
BOOK_MOVE_NUMBER_PATTERN = r"(?U)\d+\."
WHITESPACE_PATTERN = r"(?U)\s+"
# Leftover non-move tokens: a variation's closing parenthesis, NAGs ($14), dots and symbols (!?, +-).
NON_MOVE_PATTERN = r"\)|\$[0-9]+|\.{2,}|e\.p\.|(?<![^ ])[!?+=/-]+(?![^ ])"

# Standard layout: tags, then moves separated only by clocks and move numbers, then a result.
# Java matches a single-range or plain-list character class several times faster than a mixed one.
HEADER_PATTERN = r"\A(?:\[[^\]]*\]\s*)*+"
CLOCK_OR_NUMBER_PATTERN = r" (?:\{\[%clk [.-:]*\]\} (?:[0-9]+\.(?:\.\.)? )?|[0-9]+\. )"
BARE_MOVES_PATTERN = (
    rf"\A((?: [{ascii_letters}][{ascii_letters}{digits}+#=-]*)++) {RESULT_PATTERN}\n?\z"
)

# Accepted formats for tags and tag values; anything else is ignored.
ECO_TAG_PATTERN = r'(?U)\[ECO\s+"([A-E][0-9]{2})"\]'
DATE_PATTERN = r"[0-9]{4}\.[0-9]{2}\.[0-9]{2}"
TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
TAG_LINE_PATTERN = r'\A\[\w+ +"[^"]*"\]\r?\z'


def extract_move_path(pgn: Column) -> Column:
    """Return a game's move tokens joined by single spaces, or null for null or empty input.

    Variations and annotation symbols are preserved. Nearly all games use the standard layout and
    take a fast path that does half the work of the fallback. Both paths give the same result.
    """
    return trim(coalesce(_extract_moves_fast(pgn), _extract_moves_fallback(pgn)))


def moves(pgn: Column, limit: int | None = None) -> Column:
    """Return the ``extract_move_path`` tokens as an array, optionally only the first ``limit``."""
    path = extract_move_path(pgn)
    return _split_moves(path if limit is None else substring_index(path, " ", limit))


def ply_count(path: Column) -> Column:
    """Count the tokens in a move path returned by ``extract_move_path``."""
    space_count = octet_length(path) - octet_length(replace(path, lit(" ")))
    return space_count + (path != "").cast("int")


def book_line_moves(pgn: Column) -> Column:
    """Tokenize an opening book line. Books number only White's moves, so ``1...`` leaves ``..``."""
    return _split_moves(
        regexp_replace(
            regexp_replace(pgn, BOOK_MOVE_NUMBER_PATTERN, ""), WHITESPACE_PATTERN, " "
        )
    )


def extract_main_line(tokens: Column) -> Column:
    """Remove variations at any nesting depth and standalone annotations from move tokens.

    An unclosed variation extends to the end of the game.
    """

    def merge_segment(acc: Column, segment: Column) -> Column:
        depth = acc["depth"] + startswith(segment, lit("(")).cast("int")
        depth = greatest(depth - startswith(segment, lit(")")).cast("int"), lit(0))
        text = when(depth == 0, concat(acc["text"], segment)).otherwise(acc["text"])
        return struct(depth.alias("depth"), text.alias("text"))

    initial_state = struct(lit(0).alias("depth"), lit("").alias("text"))
    main_line = aggregate(
        split(array_join(tokens, " "), "(?=[()])"), initial_state, merge_segment
    )["text"]
    return _split_moves(regexp_replace(main_line, NON_MOVE_PATTERN, " "))


def side_to_move(plies_played: Column) -> Column:
    """Return the side to move, ``white`` or ``black``."""
    return when(plies_played.bitwiseAND(1) == 0, "white").otherwise("black")


def eco_tag(pgn: Column) -> Column:
    """Extract the site-assigned ECO opening code, or null if there is none."""
    return _extract_first_group(pgn, ECO_TAG_PATTERN)


def parse_tag_timestamp(pgn: Column, date_tag: str, time_tag: str) -> Column:
    """Parse date and time tags into a ``timestamp_ntz``; null if either is missing or invalid."""
    date = _extract_first_group(pgn, rf'\[{date_tag} "({DATE_PATTERN})"\]')
    time = _extract_first_group(pgn, rf'\[{time_tag} "({TIME_PATTERN})"\]')
    # Spark accepts year 0, but in PGN it can only mean that the year is unknown.
    date = replace(date, lit("0000."), lit("????."))
    iso_date = replace(date, lit("."), lit("-"))
    return concat(iso_date, lit(" "), time).try_cast("timestamp_ntz")


def started_at(pgn: Column) -> Column:
    """Parse the game's start timestamp."""
    return parse_tag_timestamp(pgn, "Date", "StartTime")


def parse_end_timestamp(pgn: Column) -> Column:
    """Parse the game's end timestamp."""
    return parse_tag_timestamp(pgn, "EndDate", "EndTime")


def tags(pgn: Column) -> Column:
    """Parse each line that is exactly one tag into ``(tag_name, tag_value)``, preserving order."""

    def parse_tag(line: Column) -> Column:
        name = substr(substring_index(line, " ", 1), lit(2))
        value = substring_index(substring_index(line, '"', 2), '"', -1)
        return struct(name.alias("tag_name"), value.alias("tag_value"))

    return transform(
        F.filter(split(pgn, "\n"), lambda line: line.rlike(TAG_LINE_PATTERN)), parse_tag
    )


def _extract_first_group(text: Column, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def _extract_moves_fast(pgn: Column) -> Column:
    """Extract moves if the entire PGN matches the standard layout; otherwise return null."""
    text = regexp_replace(
        regexp_replace(pgn, HEADER_PATTERN, " "), CLOCK_OR_NUMBER_PATTERN, " "
    )
    return get(regexp_extract_all(text, lit(BARE_MOVES_PATTERN), 1), 0)


def _extract_moves_fallback(pgn: Column) -> Column:
    text = when(pgn != "", pgn)
    # Strip bracketed text before comments, because it can span lines and comments cannot.
    for pattern in (
        BRACKETED_PATTERN,
        COMMENT_PATTERN,
        FINAL_RESULT_PATTERN,
        MOVE_NUMBER_PATTERN,
    ):
        text = regexp_replace(text, pattern, "")
    return regexp_replace(text, WHITESPACE_PATTERN, " ")


def _split_moves(path: Column) -> Column:
    return array_remove(split(path, " "), "")
