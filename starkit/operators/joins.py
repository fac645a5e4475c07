"""Join helpers: null-safe lookups, semi and anti joins on keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    df: DataFrame, dim: DataFrame, left_on: str, right_on: str, take: list[str], null_safe: bool = True
) -> DataFrame:
    """Left join fetching ``take`` columns of ``dim``.

    With ``null_safe`` a null value finds the dimension's null member; otherwise a null
    key finds nothing. ``dim`` must be unique on ``right_on``, so every left row is kept
    exactly once.
    """
    d = dim.select(F.col(right_on).alias("_lookup_key"), *take)
    cond = df[left_on].eqNullSafe(d["_lookup_key"]) if null_safe else df[left_on] == d["_lookup_key"]
    return df.join(d, cond, "left").drop("_lookup_key")


def lookup_key(df: DataFrame, dim: DataFrame, key: str, take: list[str]) -> DataFrame:
    """Fetch attributes of a dimension through its surrogate key.

    Dimensions are written tables, so the planner knows their size and broadcasts them
    below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    return lookup(df, dim, key, key, take, null_safe=False)


def orphans(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None, null_safe: bool = False) -> DataFrame:
    """Distinct ``key`` values of ``child`` with no equal value in ``parent``.

    With ``null_safe`` a null key is a value that matches a null in the parent; without
    it null keys are skipped.
    """
    pk = parent_key or key
    keys = child.select(F.col(key).alias("_k"))
    if not null_safe:
        keys = keys.filter(F.col("_k").isNotNull())
    keys = keys.distinct()
    parents = parent.select(F.col(pk).alias("_p")).distinct()
    cond = keys["_k"].eqNullSafe(parents["_p"]) if null_safe else keys["_k"] == parents["_p"]
    return keys.join(parents, cond, "left_anti").select(F.col("_k").alias(key))
