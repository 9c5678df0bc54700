"""Discover the predefined jobs and index them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gamelake.queries import (
    book,
    bronze,
    estimates,
    exports,
    gold,
    maintenance,
    models,
    network,
    openings,
    parsing,
    players,
    quality,
    silver,
    streams,
)

QUERY_MODULES = [
    *[bronze, parsing, book, silver, gold, exports, maintenance, streams],
    *[quality, openings, players, network, estimates, models],
]


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
