"""Reading the catalog's source tables and writing Parquet tables, always with declared schemas."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starkit.catalog import SOURCE_SCHEMAS


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in its order, cast to its types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet dataset with a declared schema; no inference, no extra columns."""
    return conform(spark.read.schema(schema).parquet(path), schema)


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the source tables (raw_titles, title_updates, ...) kept as ``folder/name.parquet``."""
    return read_parquet(spark, f"{folder.rstrip('/')}/{name}.parquet", SOURCE_SCHEMAS[name])


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a table, replacing an earlier version at the same path; zstd needs far less room for texts than Spark's default."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)


def materialize(df: DataFrame, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Write a table to a folder and continue from the written copy.

    This cuts the lineage: a lost executor re-reads the files instead of recomputing
    the plan that made them, and later scans get column pruning and file statistics.
    """
    write_parquet(df, path)
    return read_parquet(df.sparkSession, path, schema or df.schema)


def dealt(df: DataFrame, key: str, parts: int, path: str) -> DataFrame:
    """Write a table dealt out by ``key`` into ``parts``, so that later joins on the key move only their other side."""
    spark, name = df.sparkSession, f"dealt_{uuid.uuid4().hex}"
    written = df.repartition(parts, key).write.bucketBy(parts, key).option("path", path)
    written.option("compression", "zstd").saveAsTable(name)
    found = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name: the files stay, and ``found`` reads them
    return found
