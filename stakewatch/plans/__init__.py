"""Predefined jobs over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

A plan reads its input tables, runs operators or streaming jobs on them and returns the result. Plans
that persist data write to a new directory under ``spark.checkpoint.dir``. Each module has a companion
``*_sql`` module with equivalent DuckDB SQL, which the tests use as the reference implementation.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "detection",
    "reporting",
    "staging",
    "feed",
    "alerts",
    "players",
    "games",
    "collusion",
    "learning",
)


def catalogue() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
