"""Storage paths for each layer of the data lake."""

import re
from dataclasses import dataclass
from urllib.parse import quote

from gamelake.sources.tables import DEFAULT_BUCKETS


@dataclass(frozen=True)
class Layout:
    """Directory layout under ``root``.

    If ``player`` is set, it prefixes table and export names so that a single-player run cannot
    modify or export another player's data. The bronze layer is shared by all runs. ``buckets`` is
    the bucket count for newly created bucketed tables. For ``export_parts``, see
    ``Settings``.
    """

    root: str
    player: str | None = None
    buckets: int = DEFAULT_BUCKETS
    export_parts: bool | None = None

    @property
    def landing(self) -> str:
        return f"{self.root}/bronze/games"

    @property
    def ingest_log(self) -> str:
        return f"{self.root}/bronze/ingest_log"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/{self._name('games')}"

    @property
    def silver_csv(self) -> str:
        return f"{self.root}/silver/{self._name('games.csv')}"

    @property
    def backfill(self) -> str:
        return f"{self.root}/silver/{self._name('backfill')}"

    def gold(self, table: str) -> str:
        return f"{self.root}/gold/{self._name(table)}"

    def maintained(self, table: str) -> str:
        """Return the path of a table that is updated incrementally rather than rebuilt each run."""
        return f"{self.root}/maintained/{self._name(table)}"

    def warehouse(self, table: str) -> str:
        return f"{self.root}/warehouse/{self._name(table)}"

    def stream(self, job: str) -> str:
        """Return the directory for a streaming job's checkpoint and output."""
        return f"{self.root}/streams/{self._name(job)}"

    def export(self, table: str) -> str:
        return f"{self.root}/export/{self._name(table)}.csv"

    def export_folder(self, table: str) -> str:
        """Return the directory holding the versions of a table's multi-part export."""
        return f"{self.root}/export/{self._name(table)}"

    def quarantine(self, dataset: str) -> str:
        return f"{self.root}/quarantine/{self._name(dataset)}"

    def _name(self, table: str) -> str:
        if self.player is None:
            return table
        # Percent-encode to prevent path traversal, and because Spark skips names starting _ or dot.
        escaped = re.sub(
            r"\A[._]", lambda match: f"%{ord(match[0]):X}", quote(self.player, safe="")
        )
        return f"{escaped}_{table}"
