"""Small helpers shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only when a count proves it small; above the
# bound the join falls back to a shuffle join chosen by the planner.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, of: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows.  ``of``
    may name a table with as many rows or more that is cheaper to count."""
    if (df if of is None else of).limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def system_zones(registry: DataFrame, checked: bool = True) -> DataFrame:
    """(system, tz) of every registered system, ready to join."""
    zones = registry.select(F.col("name").alias("system"), "tz")
    return bounded_broadcast(zones) if checked else zones


def with_zone(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Attach each row's system zone; rows of unregistered systems drop out."""
    return df.join(system_zones(registry), "system", "inner")


def null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition where NULL matches NULL on every key."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def sum_long(name: str) -> Column:
    return F.sum(name).cast("long").alias(name)
