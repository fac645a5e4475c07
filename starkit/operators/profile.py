"""Profiling operators: schema, null counts and distinct values of every column.

Each profile is one aggregation pass over the table; results are reshaped to one row
per column with ``unpivot`` and never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _type_name(dt: T.DataType) -> str:
    return dt.simpleString()


def _schema_rows(df: DataFrame) -> DataFrame:
    rows = [(i + 1, f.name, _type_name(f.dataType)) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string")


def _per_column(df: DataFrame, exprs: dict[str, F.Column], value_name: str, keep: dict | None = None) -> DataFrame:
    """One aggregate per column in a single pass, reshaped to (column_name, value_name).

    ``keep`` adds table-wide aggregates that are repeated on every output row.
    """
    keep = keep or {}
    wide = df.agg(*[e.alias(c) for c, e in exprs.items()], *[e.alias(k) for k, e in keep.items()])
    return wide.unpivot(list(keep), list(exprs), "column_name", value_name)


def schema_profile(df: DataFrame) -> DataFrame:
    """Position, declared type and non-null count of each column, with the table's row count."""
    counts = _per_column(
        df, {c: F.count(F.col(c)) for c in df.columns}, "non_null", {"total_rows": F.count(F.lit(1))}
    )
    return (
        _schema_rows(df)
        .join(counts, "column_name")
        .select("position", "column_name", "data_type", "non_null", "total_rows")
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Number of null values of each column."""
    return _per_column(df, {c: F.count_if(F.col(c).isNull()) for c in df.columns}, "null_count")


def null_profile(stages: dict[str, DataFrame]) -> DataFrame:
    """Null counts per column for each named stage of a table (e.g. before and after filling)."""
    out = None
    for stage, df in stages.items():
        part = null_counts(df).select(F.lit(stage).alias("stage"), "column_name", "null_count")
        out = part if out is None else out.unionByName(part)
    return out


def distinct_values(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every distinct value of every column as text, null included once per column."""
    cols = columns or df.columns
    as_text = df.select([F.col(c).cast("string").alias(c) for c in cols])
    return as_text.unpivot([], cols, "column_name", "value").distinct()


def repeated_keys(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Keys found on two or more rows: their row count and number of distinct versions.

    Two rows are one version when all ``columns`` are equal, null equal to null. Repeated keys
    are found from the key column alone; only their rows are then compared. Those
    are first counted per distinct version, so a key repeated on many rows is
    pre-aggregated before the per-key count.
    """
    again = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1")
    rows = df.join(again, F.col(key).eqNullSafe(F.col("_key")), "left_semi")
    versions = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy(key)
        .agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions"))
    )


def distinct_counts(df: DataFrame) -> DataFrame:
    """Number of distinct values of each column, a null counting as one value when present."""
    return distinct_values(df).groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
