"""Column expressions for archive URLs and archive paths in the raw directory."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, regexp_extract, substring_index

from gamelake.functions.times import first_of_month
from gamelake.schemas import ARCHIVE_KEY

ARCHIVE_FILE_NAME = "games.json"

# URLs end in <year>/<month>; monthly archives are staged at <username>/<YYYY>/<MM>/games.json.
# Legacy raw directories have one file per year instead.
URL_MONTH_PATTERN = r"(?:\A|/)([0-9]+)/([0-9]+)/*\z"
STAGED_MONTH_PATTERN = r"\A[^/]*/([0-9]{4})/([0-9]{2})/games\.json\z"
YEAR_FILE_PATTERN = r"\A[^/]*/[0-9]{4}/games\.json\z"


def address_month(url: Column) -> Column:
    """Extract the month start date from an archive URL, or null if it has no valid month."""
    return _extract_month(url, URL_MONTH_PATTERN)


def staged_month(path: Column) -> Column:
    """Extract the month start date from a raw file path, or null if not in a month directory."""
    return _extract_month(path, STAGED_MONTH_PATTERN)


def archive_month_columns(month_start: Column) -> list[Column]:
    """Derive the ``archive_year`` and ``archive_month`` columns from a date."""
    return [
        F.year(month_start).alias("archive_year"),
        F.month(month_start).alias("archive_month"),
    ]


def archive_path() -> Column:
    """Build an archive's path within the raw directory from the ``ARCHIVE_KEY`` columns."""
    return format_string(f"%s/%04d/%02d/{ARCHIVE_FILE_NAME}", *ARCHIVE_KEY)


def is_archive_file(path: Column) -> Column:
    """Check whether a raw file is a game archive, based on its file name."""
    return substring_index(path, "/", -1) == ARCHIVE_FILE_NAME


def is_year_file(path: Column) -> Column:
    """Check whether an archive file is directly under a year directory."""
    return path.rlike(YEAR_FILE_PATTERN)


def extract_path_owner(path: Column) -> Column:
    """Extract the username from the first path segment. Numeric usernames remain strings."""
    return substring_index(path, "/", 1)


def _extract_month(text: Column, pattern: str) -> Column:
    year, month = (
        regexp_extract(text, pattern, group).try_cast("int") for group in (1, 2)
    )
    return first_of_month(year, month)
