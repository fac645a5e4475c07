"""Stored results that are replaced as a whole: a new version is written beside the old one, then committed.

``folder/versions/<name>`` holds each version and ``folder/commits`` one row per commit. Readers
follow the latest commit, so a job may read the version that it replaces, and one that stops half-way
leaves the earlier version in force. One job at a time may write to a folder. Old versions stay
until whoever runs the store removes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMITS = "number long, version string"


def _commits(spark: SparkSession, folder: str) -> DataFrame:
    try:
        return spark.read.schema(_COMMITS).parquet(f"{folder}/commits")
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], _COMMITS)
        raise


def _latest(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    last = _commits(spark, folder).agg(F.max(F.struct("number", "version")).alias("last")).first().last
    return (last.number, last.version) if last else (0, None)


def committed_versions(spark: SparkSession, folder: str) -> list[str]:
    """Where all committed versions lie, the oldest first, for stores whose versions add to each other."""
    return [f"{folder}/versions/{r.version}" for r in _commits(spark, folder).orderBy("number").collect()]


def new_version(folder: str) -> str:
    """A fresh place for the next version; nobody reads it before it is committed."""
    return f"{folder}/versions/{uuid.uuid4().hex}"


def commit_version(spark: SparkSession, folder: str, version: str) -> None:
    """Make a completely written version the current one."""
    row = (_latest(spark, folder)[0] + 1, version.rsplit("/", 1)[-1])
    spark.createDataFrame([row], _COMMITS).coalesce(1).write.mode("append").parquet(f"{folder}/commits")


def current_version(spark: SparkSession, folder: str) -> str:
    """Where the current version lies; a folder without commits is read as it is."""
    version = _latest(spark, folder)[1]
    return f"{folder}/versions/{version}" if version else folder
