"""Routing call records by outcome: side outputs and tagged selections."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_success(call_type: str = "call_type", value: str = "success") -> Column:
    """Exact, case-sensitive outcome test; null is not a success."""
    return F.col(call_type).eqNullSafe(value)


def route_rows(df: DataFrame, routes: Mapping[str, Column], rest: str, route: str = "route"
               ) -> DataFrame:
    """Add ``route``: the name of the first condition in ``routes`` that holds.

    A condition that is null does not hold.  Rows without any go to ``rest``, so
    the routes are disjoint and cover every row.
    """
    chosen = F.lit(rest)
    for name, condition in reversed(list(routes.items())):
        chosen = F.when(condition, F.lit(name)).otherwise(chosen)
    return df.withColumn(route, chosen)


def write_routes(routed: DataFrame, path: str, route: str = "route") -> Callable[[str], DataFrame]:
    """Deliver each route as an output of its own, all written in one pass.

    An output is the folder ``<path>/<route>=<name>``.  Returns a function from
    the name of a route to its rows, which are none if it got none.
    """
    routed.write.partitionBy(route).parquet(path)
    stored = routed.sparkSession.read.schema(routed.schema).parquet(path)
    return lambda name: stored.where(F.col(route) == name).drop(route)


def route_calls(calls: DataFrame, call_type: str = "call_type",
                main: str = "success", side: str = "not_success") -> DataFrame:
    """Add ``route``: ``main`` for successful calls, ``side`` for all others,
    null outcomes included."""
    return route_rows(calls, {main: is_success(call_type)}, side)


def split_routes(routed: DataFrame, names: Iterable[str] = ("success", "not_success"),
                 route: str = "route") -> dict[str, DataFrame]:
    """One filtered frame per route, for streams with a sink of their own each."""
    return {name: routed.where(F.col(route) == name).drop(route) for name in names}


def tag_calls(calls: DataFrame, call_type: str = "call_type") -> DataFrame:
    """Add ``tags``: ``['Success']`` for a successful call, else ``['No Success']``."""
    return calls.withColumn(
        "tags",
        F.when(is_success(call_type), F.array(F.lit("Success")))
        .otherwise(F.array(F.lit("No Success"))),
    )


def select_tag(tagged: DataFrame, tag: str, tags: str = "tags") -> DataFrame:
    """The substream of rows whose tags contain ``tag``."""
    return tagged.where(F.array_contains(F.col(tags), tag))
