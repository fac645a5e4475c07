"""What the corpus operators share: the document view they work on, and bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.session import run_folder
from starkit.sources.tables import dealt


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """The two columns every operator reads; a null text counts as empty.

    Any further column, whatever its name, is left out, so it can't clash with the
    columns an operator adds.
    """
    return docs.select(F.col("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a table to the shared folder and continue from the files.

    Later steps then read the same rows however often they run, and a lost executor
    costs a re-read, not the work behind the table.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sampled(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows at the most, chosen by a hash of their key, so every run picks the same."""
    n = rows.count()
    if n <= most:
        return rows
    return rows.filter(_share(F.col(key)) < most / n)


def _share(key: Column) -> Column:
    """A number from 0 to 1 that only depends on the key."""
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) / 1_000_000


def remainder(key: str, by: int) -> Column:
    """CRC-32 of the key as text, modulo ``by``: the rule that holds rows out of training."""
    return F.crc32(F.col(key).cast("string")) % by


def bucketed(df: DataFrame, key: str, job: str) -> DataFrame:
    """Store a table dealt out by ``key``, so that later joins on the key move only their other side."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt(df, key, parts, run_folder(df.sparkSession, job))
