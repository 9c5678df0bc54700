"""Pipeline configuration: inputs, outputs and player selection."""

import datetime
import tomllib
from collections.abc import Sequence
from dataclasses import MISSING, dataclass, fields
from pathlib import Path

from gamelake.plans.kpis import LAST_N


@dataclass(frozen=True, kw_only=True)
class Settings:
    """Settings for a pipeline run.

    Attributes:
        data_dir: Directory of input tables. If unset, the run reads only ``raw_dir``.
        lake_dir: Output directory for all layers and exports.
        now: UTC reference time for the one-year fetch lookback window.
        username: Process only this player, tracked or not, instead of all tracked players.
        all_archives: Fetch full histories, overriding each tracked player's setting.
        raw_dir: Directory tree of raw JSON files to read instead of ``archive_files``.
        openings_file: CSV opening book to read instead of ``opening_lines``.
        last_n: Number of recent games used for the KPIs.
        time_classes: Restrict the gold tables to these time classes; empty means all.
        ignore_case: Match the archive owner's username to a side case-insensitively.
        silver_csv: Also export silver as CSV. Enabled by default only if ``data_dir`` is unset.
        export_parts: Export each gold table as sorted part files instead of one file. Enabled by
            default only on file systems that cannot concatenate files, such as object stores.
    """

    data_dir: str | None = None
    lake_dir: str
    now: datetime.datetime
    username: str | None = None
    all_archives: bool = False
    raw_dir: str | None = None
    openings_file: str | None = None
    last_n: int = LAST_N
    time_classes: Sequence[str] = ()
    ignore_case: bool = False
    silver_csv: bool | None = None
    export_parts: bool | None = None

    def __post_init__(self) -> None:
        # A quoted "False" in a config file is a string and would be truthy.
        for name in ("all_archives", "ignore_case", "silver_csv", "export_parts"):
            if not isinstance(getattr(self, name), bool | None):
                raise ValueError(f"{name} must be true or false, without quotes")
        if isinstance(self.time_classes, str):
            raise ValueError("time_classes must be a list")

    @property
    def wants_silver_csv(self) -> bool:
        return self.data_dir is None if self.silver_csv is None else self.silver_csv


def load_settings(config_file: str | None, **overrides) -> Settings:
    """Load settings from a TOML file. Overrides that are not None take precedence."""
    defaults = {"now": datetime.datetime.now(datetime.UTC).replace(tzinfo=None)}
    file_values = (
        tomllib.loads(Path(config_file).read_text("utf-8")) if config_file else {}
    )
    override_values = {
        name: value for name, value in overrides.items() if value is not None
    }
    values = defaults | file_values | override_values

    known = {field.name for field in fields(Settings)}
    required = {field.name for field in fields(Settings) if field.default is MISSING}
    if unknown := values.keys() - known:
        raise ValueError(f"unknown settings: {', '.join(sorted(unknown))}")
    if missing := required - values.keys():
        raise ValueError(f"missing settings: {', '.join(sorted(missing))}")
    if not values.keys() & {"data_dir", "raw_dir"}:
        raise ValueError("missing settings: data_dir or raw_dir")
    return Settings(**values)
