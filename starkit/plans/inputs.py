"""Where the jobs get their inputs: source tables in a folder, the clean catalog, the star."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from starkit.catalog import STAR_SCHEMAS, TITLE_CATALOG
from starkit.operators.clean import clean_titles
from starkit.operators.model import Star, build_star, save_star
from starkit.session import run_folder, shared_dir
from starkit.sources.tables import read_parquet, read_source
from starkit.sources.versions import commit_version, committed_versions, new_version


def raw_titles(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, "raw_titles")


def clean_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The clean catalog as a lazy plan over the raw table (a projection, no shuffle)."""
    return clean_titles(raw_titles(spark, folder), TITLE_CATALOG)


def star_of(clean: DataFrame, job: str) -> Star:
    """The star over a clean catalog, its labels written to a fresh run folder."""
    return build_star(clean, run_folder(clean.sparkSession, job), TITLE_CATALOG)


def planned_star(spark: SparkSession, folder: str, job: str) -> Star:
    """The star of the raw catalog in ``folder`` as lazy plans: a report reads only the raw columns that it needs."""
    return star_of(clean_catalog(spark, folder), job)


def star_store(spark: SparkSession, folder: str) -> str:
    """Where the star of the raw catalog in ``folder`` is stored, as long as the catalog's files are the same.

    The place is named after the files with their sizes and times, so a changed catalog has another star, and
    one that was built from earlier files is never read by mistake.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{folder.rstrip('/')}/raw_titles.parquet")
    files = sorted(map(str, listing.select("path", "length", "modificationTime").collect()))
    return f"{shared_dir(spark)}/starkit/stars/{sha256(''.join(files).encode()).hexdigest()}"


def publish_star(clean: DataFrame, store: str) -> Star:
    """Write all eight star tables and make them the current star of ``store``; continue from the files.

    The clean catalog itself is not stored: each table cleans only the columns that it holds.
    """
    version = new_version(store)
    star = save_star(build_star(clean, version, TITLE_CATALOG), version)
    commit_version(clean.sparkSession, store, version)
    return star


def current_star(spark: SparkSession, store: str) -> Star | None:
    """The star last published in ``store``, if there is one."""
    versions = committed_versions(spark, store)
    return Star(**{n: read_parquet(spark, f"{versions[-1]}/{n}", s) for n, s in STAR_SCHEMAS.items()}) if versions else None


def catalog_star(spark: SparkSession, folder: str, job: str) -> Star:
    """The star that reports read: the stored one if the catalog of ``folder`` has one, else planned from raw."""
    return current_star(spark, star_store(spark, folder)) or planned_star(spark, folder, job)


def saved_star(spark: SparkSession, folder: str) -> Star:
    """The star that checks read: tables as stored. Without a current star, one is built and published first."""
    store = star_store(spark, folder)
    return current_star(spark, store) or publish_star(clean_catalog(spark, folder), store)
