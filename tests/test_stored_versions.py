"""Stored results are replaced whole: jobs may read what they replace, and a broken run changes nothing."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starkit.catalog import RAW_TITLES_SCHEMA, SOURCE_SCHEMAS
from starkit.plans.feed import stored_catalog, upsert_catalog
from starkit.plans.jobs import load_catalog, read_star, validate_catalog

TITLES = [
    (f"s{k}", "Movie" if k % 2 else "TV Show", f"Title {k}", "Ann Lee", None, "France", "March 7, 2019", 2019, "PG", None, "Dramas", None)
    for k in range(6)
]


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="versions-", dir=os.environ.get("TMPDIR", "/tmp"))


@pytest.fixture
def raw(spark):
    return spark.createDataFrame(TITLES, RAW_TITLES_SCHEMA)


def _changes(spark):
    day = dt.datetime(2026, 1, 1)
    image = ("Movie", "New title", *TITLES[0][3:])
    rows = [(1, "s1", "upsert", day, day, *image), (2, "s2", "delete", day, day, *[None] * 11), (3, "s9", "upsert", day, day, *image)]
    return spark.createDataFrame(rows, SOURCE_SCHEMAS["title_updates"])


def test_merging_into_the_stored_catalog_twice_changes_nothing(spark, raw, folder):
    first = sorted(upsert_catalog(raw, _changes(spark), folder).collect())
    assert [(r.show_id, r.title) for r in first] == [
        ("s0", "Title 0"), ("s1", "New title"), ("s3", "Title 3"), ("s4", "Title 4"), ("s5", "Title 5"), ("s9", "New title"),
    ]
    again = upsert_catalog(stored_catalog(spark, folder), _changes(spark), folder)
    assert sorted(again.collect()) == first == sorted(stored_catalog(spark, folder).collect())


def test_a_load_that_breaks_off_leaves_the_earlier_star(spark, raw, folder):
    load_catalog(raw, folder)
    before = sorted(read_star(spark, folder).fact_titles.collect())
    # The title column can't be computed for one row, which stops the fact table after the dimensions are written.
    broken = raw.withColumn("title", F.when(F.col("show_id") == "s3", F.raise_error(F.lit("made to fail"))).otherwise(F.col("title")))
    with pytest.raises(PySparkException):
        load_catalog(broken.withColumn("type", F.concat("type", F.lit("!"))), folder)
    star = read_star(spark, folder)
    assert sorted(star.fact_titles.collect()) == before
    assert {r.type for r in star.dim_type.collect()} == {"Movie", "TV Show"}
    sizes = {r.table_name: r.rows for r in load_catalog(raw.limit(0).union(raw.filter("show_id = 's1'")), folder).collect()}
    assert sizes["fact_titles"] == 1 == read_star(spark, folder).fact_titles.count()


def test_missing_datasets_fail_the_verdict(spark, folder):
    result = validate_catalog(spark, f"{folder}/none", f"{folder}/star")
    assert result.findings.count() == 9 and not result.verdict.first().passed
