"""The stored star: who finds it, when it is current, and what checks make of a damaged one."""

import pytest
from pyspark.sql import functions as F

from starkit.catalog import RAW_TITLES_SCHEMA
from starkit.operators.model import save_star
from starkit.plans import checks, modelling, reporting
from starkit.plans.inputs import current_star, raw_titles, star_store
from starkit.sources.versions import commit_version, new_version

ROW = ("Movie", "One", "Ann Lee", "Bo Kim", "France", "March 7, 2019", 2018, "PG", "90 min", "Dramas", None)


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([("s1", *ROW), ("s2", *ROW)], RAW_TITLES_SCHEMA).write.parquet(f"{tmp_path}/raw_titles.parquet")
    return str(tmp_path)


def reads_raw(df) -> bool:
    return any("raw_titles.parquet" in f for f in df.inputFiles())


def test_reports_read_the_stored_star_and_no_raw_title(spark, folder):
    assert reads_raw(reporting.top_genres(spark, folder))
    modelling.star_build(spark, folder)
    report = reporting.titles_by_year(spark, folder)
    assert not reads_raw(report) and not reads_raw(reporting.top_genres(spark, folder))
    assert [tuple(r) for r in report.collect()] == [(2019, 2)]


def test_a_changed_catalog_has_no_star_yet(spark, folder):
    modelling.star_build(spark, folder)
    spark.createDataFrame([("s3", *ROW)], RAW_TITLES_SCHEMA).write.mode("append").parquet(f"{folder}/raw_titles.parquet")
    assert current_star(spark, star_store(spark, folder)) is None
    assert [tuple(r) for r in reporting.titles_by_year(spark, folder).collect()] == [(2019, 3)]


def test_checks_find_faults_of_the_stored_star(spark, folder):
    assert checks.check_fk_type(spark, folder).first().passed
    store = star_store(spark, folder)
    star = current_star(spark, store)
    assert star, "the first check publishes the star"
    damaged = new_version(store)
    fact = star.fact_titles.filter("show_id = 's1'").withColumn("RatingKey", F.lit(99))
    save_star(star.replace(dim_type=star.dim_type.limit(0), fact_titles=fact, dim_date=star.dim_date.limit(0)), damaged)
    commit_version(spark, store, damaged)
    for check in ("fk_type", "fk_rating", "fk_date", "row_count"):
        found = getattr(checks, f"check_{check}")(spark, folder).first()
        assert (found.passed, found.violations) == (False, 1), check
    assert {r.violations for r in checks.check_bridge_orphans(spark, folder).collect()} == {1}
