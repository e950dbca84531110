"""Predefined analytical queries over a directory of source tables.

Every query takes ``(spark, sf_dir)``, a session and the source directory, and returns a DataFrame. Queries
that write tables do so in a new warehouse under the session's shared checkpoint directory.

Where a result can be expressed in SQL, a constant next to the query holds its reference SQL in DuckDB's
dialect, e.g. ``MONTHLY_TREND_SQL`` for ``monthly_trend``. The reference SQL favours obvious correctness
over performance, and the tests check each query's result against it.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "warehouse",
    "loading",
    "cleaning",
    "sales",
    "rfm",
    "clustering",
    "tiers",
    "baskets",
    "updates",
    "streams",
)


def get_query_catalogue() -> dict[str, Query]:
    """Return all queries keyed by name, in topic order."""
    catalogue = {}
    for topic in TOPICS:
        module = importlib.import_module(f"{__name__}.{topic}")
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if (
                is_module_function
                and not name.startswith("_")
                and not name.endswith("_sql")
            ):
                catalogue[name] = member
    return catalogue


def get_query_sql(query: Query) -> str | None:
    """Return a query's reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
