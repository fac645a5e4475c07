"""Six hand-written catalog rows through the whole pipeline, and every check made to fail once.

The rows are made up for the test; each carries one of the anomalies the cleaning and
the checks exist for (missing values, a duration in rating, a padded or impossible
date, embedded line breaks, list separators at either end, names differing by case).
"""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starkit.catalog import RAW_TITLES_SCHEMA
from starkit.functions.dates import parse_date
from starkit.operators import quality, reports
from starkit.operators.clean import clean_titles
from starkit.operators.model import build_star
from starkit.plans.jobs import validate_catalog, write_star
from starkit.sources.tables import write_parquet

ROWS = [
    ("s1", "Movie", "Alpha", "Ann Lee", "Bo Kim, Cy Diaz", "France, India", "December 30, 2019", 2018, "PG-13", "90 min", "Dramas, Comedies", "Plain"),
    ("s2", "TV Show", "Beta", None, "Bo Kim", "India", " January 1, 2020", 2019, "TV-MA", "2 Seasons", "TV Dramas", 'Says "hi", twice'),
    ("s3", "Movie", "Gamma", "ann lee", None, None, "January 4, 2020", 2017, "74 min", None, "Comedies", "one\r\n\r\ntwo"),
    ("s4", "Movie", " Delta\t", "Ann Lee, Eve Roy,", "bo kim, , Cy Diaz", ", France", None, 2015, None, "100 min", "Dramas", "Plain"),
    ("s5", "TV Show", "Epsilon", "Eve Roy", "Cy Diaz, Cy Diaz", "India,", "February 30, 2020", 2020, "NR", None, "TV Dramas,Kids", "Plain"),
    ("s6", "Movie", "Zeta", " ", "Di Wu", "france", "January 5, 2020", 2020, "PG-13", "85 min", "Dramas", None),
]


def rows_of(df, order=None):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def golden(spark):
    raw = spark.createDataFrame(ROWS, RAW_TITLES_SCHEMA)
    folder = tempfile.mkdtemp(prefix="golden-", dir=os.environ.get("TMPDIR", "/tmp"))
    star = build_star(clean_titles(raw), f"{folder}/keys")
    return raw, star, folder


def test_dimensions(golden):
    _, star, _ = golden
    assert rows_of(star.dim_type) == [(1, "Movie"), (2, "TV Show")]
    assert rows_of(star.dim_rating) == [(1, "NR"), (2, "Not specified"), (3, "PG-13"), (4, "TV-MA")]
    days = star.dim_date.orderBy("Date").collect()
    assert len(days) == 7
    assert tuple(days[0]) == (dt.date(2019, 12, 30), 20191230, 2019, "Q4", 12, "December", 1, 30, "Monday", 1, False)
    assert [d.Is_Weekend for d in days] == [False] * 5 + [True] * 2
    assert {d.Week for d in days} == {1}


def test_fact(golden):
    _, star, _ = golden
    assert rows_of(star.fact_titles) == rows_of_list([
        ("s1", "Alpha", 2018, "90 min", "Plain", 1, 3, 20191230),
        ("s2", "Beta", 2019, "2 Seasons", 'Says "hi", twice', 2, 4, 20200101),
        ("s3", "Gamma", 2017, "74 min", "one two", 1, 2, 20200104),
        ("s4", "Delta", 2015, "100 min", "Plain", 1, 2, None),
        ("s5", "Epsilon", 2020, "Not specified", "Plain", 2, 1, None),
        ("s6", "Zeta", 2020, "85 min", None, 1, 3, 20200105),
    ])


def rows_of_list(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_bridges(golden):
    _, star, _ = golden
    assert rows_of(star.bridge_genre) == rows_of_list([
        ("s1", "Dramas"), ("s1", "Comedies"), ("s2", "TV Dramas"), ("s3", "Comedies"),
        ("s4", "Dramas"), ("s5", "TV Dramas,Kids"), ("s6", "Dramas"),
    ])
    assert rows_of(star.bridge_country) == rows_of_list([
        ("s1", "France"), ("s1", "India"), ("s2", "India"), ("s3", "Unknown"), ("s4", None),
        ("s4", "France"), ("s5", "India"), ("s5", None), ("s6", "france"),
    ])
    assert rows_of(star.bridge_director) == rows_of_list([
        ("s1", "Ann Lee"), ("s2", "Unknown"), ("s3", "ann lee"), ("s4", "Ann Lee"), ("s4", "Eve Roy"), ("s5", "Eve Roy"),
    ])
    assert rows_of(star.bridge_actor) == rows_of_list([
        ("s1", "Bo Kim"), ("s1", "Cy Diaz"), ("s2", "Bo Kim"), ("s3", "Not specified"), ("s4", "bo kim"),
        ("s4", "Cy Diaz"), ("s5", "Cy Diaz"), ("s5", "Cy Diaz"), ("s6", "Di Wu"),
    ])


def test_reports(golden):
    _, star, _ = golden
    assert dict(map(tuple, reports.titles_by_year(star).collect())) == {2019: 1, 2020: 3, None: 2}
    assert [tuple(r) for r in reports.top_genres(star).orderBy("rank").collect()] == [
        (1, "Dramas", 3), (2, "Comedies", 2), (3, "TV Dramas", 1), (4, "TV Dramas,Kids", 1)
    ]
    assert dict(map(tuple, reports.titles_by_rating(star).collect())) == {"Not specified": 2, "PG-13": 2, "NR": 1, "TV-MA": 1}
    assert dict(map(tuple, reports.titles_by_type(star).collect())) == {"Movie": 4, "TV Show": 2}
    assert dict(map(tuple, reports.reconciliation_summary(star).collect())) == {
        "titles": 6, "movies": 4, "tv_shows": 2, "genre_rows": 7, "genres": 4, "country_rows": 9, "countries": 4,
        "director_rows": 6, "directors": 4, "directors_ci": 3, "actor_rows": 9, "actors": 5, "actors_ci": 4,
        "titles_without_date": 2,
    }
    assert tuple(reports.kpi_cards(star).first()) == (6, 4, 2, 3)
    assert dict(map(tuple, reports.top_countries(star).collect())) == {"France": 3, "India": 3, "Unknown": 1}


def test_case_checks(golden):
    _, star, _ = golden
    counts = {r.subject: r.violations for r in quality.case_variant_counts(star).collect()}
    assert counts == {"bridge_director.Director": 1, "bridge_actor.Actor": 1, "bridge_country.Country": 1}
    examples = quality.case_variant_examples(star).filter(F.col("subject") == "bridge_director.Director")
    assert [r.value for r in examples.orderBy("rank").collect()] == ["Ann Lee", "ann lee"]


def test_verdict(golden):
    raw, star, _ = golden
    v = quality.verdict(quality.validation_report(raw, star)).first()
    assert (v.errors, v.warnings, v.passed) == (0, 1, True)


def test_cross_filter_never_double_counts(golden):
    _, star, _ = golden
    narrowed = reports.cross_filter(star, {"Country": ("France",), "Actor": ("Cy Diaz",)})
    assert sorted(r.show_id for r in narrowed.fact_titles.collect()) == ["s1", "s4"]
    assert tuple(reports.kpi_cards(narrowed).first()) == (2, 2, 0, 2)


def _errors(raw, star):
    findings = quality.validation_report(raw, star)
    failed = {(r.check_name, r.subject): r.violations for r in findings.collect() if not r.passed and r.severity == "error"}
    return failed, quality.verdict(findings).first()


def test_fault_extra_source_row(golden, spark):
    raw, star, _ = golden
    more = raw.unionByName(spark.createDataFrame([ROWS[0]], RAW_TITLES_SCHEMA))
    failed, v = _errors(more, star)
    assert set(failed) == {("row_count", "fact_titles")} and v.errors == 1


def test_fault_duplicate_fact_row(golden):
    raw, star, _ = golden
    fact = star.fact_titles.unionByName(star.fact_titles.filter("show_id = 's1'"))
    failed, v = _errors(raw, star.replace(fact_titles=fact))
    assert set(failed) == {("row_count", "fact_titles"), ("primary_key", "fact_titles.show_id")} and v.errors == 2


def test_fault_null_show_id(golden):
    raw, star, _ = golden
    fact = star.fact_titles.withColumn("show_id", F.when(F.col("show_id") != "s6", F.col("show_id")))
    failed, v = _errors(raw, star.replace(fact_titles=fact))
    assert set(failed) == {
        ("primary_key", "fact_titles.show_id"), ("bridge_orphans", "bridge_genre.show_id"),
        ("bridge_orphans", "bridge_country.show_id"), ("bridge_orphans", "bridge_actor.show_id"),
    }
    assert v.errors == 4


def test_fault_orphan_type_key(golden):
    raw, star, _ = golden
    fact = star.fact_titles.withColumn("TypeKey", F.when(F.col("show_id").isin("s1", "s2"), 99).otherwise(F.col("TypeKey")))
    failed, v = _errors(raw, star.replace(fact_titles=fact))
    assert failed == {("foreign_key", "fact_titles.TypeKey"): 1} and v.errors == 1


def test_fault_null_type_key(golden):
    raw, star, _ = golden
    fact = star.fact_titles.withColumn("TypeKey", F.when(F.col("show_id") != "s1", F.col("TypeKey")))
    broken = star.replace(fact_titles=fact)
    failed, v = _errors(raw, broken)
    assert failed == {} and v.errors == 0
    assert dict(map(tuple, reports.titles_by_type(broken).collect()))["Movie"] == 3


def test_fault_orphan_rating_key(golden):
    raw, star, _ = golden
    fact = star.fact_titles.withColumn("RatingKey", F.when(F.col("show_id") == "s1", 99).otherwise(F.col("RatingKey")))
    broken = star.replace(fact_titles=fact)
    failed, v = _errors(raw, broken)
    assert failed == {("foreign_key", "fact_titles.RatingKey"): 1} and v.errors == 1
    assert dict(map(tuple, reports.titles_by_rating(broken).collect()))[None] == 1


def test_fault_missing_calendar_day(golden):
    raw, star, _ = golden
    broken = star.replace(dim_date=star.dim_date.filter(F.col("DateKey") != 20200104))
    failed, v = _errors(raw, broken)
    assert failed == {("foreign_key", "fact_titles.DateKey"): 1} and v.errors == 1
    assert dict(map(tuple, reports.titles_by_year(broken).collect()))[None] == 3


def test_fault_bridge_orphans(golden, spark):
    raw, star, _ = golden
    extra = {}
    for table, df in star.tables().items():
        if table.startswith("bridge_"):
            orphan = spark.createDataFrame([("s99", "X"), ("s99", "Y")], df.schema)
            extra[table] = df.unionByName(orphan)
    failed, v = _errors(raw, star.replace(**extra))
    assert {s for (c, s) in failed if c == "bridge_orphans"} == {
        "bridge_genre.show_id", "bridge_country.show_id", "bridge_director.show_id", "bridge_actor.show_id"
    }
    assert all(n == 1 for n in failed.values()) and v.errors == 4


def test_missing_datasets_stop_validation(golden, spark):
    raw, star, folder = golden
    write_parquet(raw, f"{folder}/source")
    kept = {n: df for n, df in star.tables().items() if n not in ("dim_rating", "bridge_actor")}
    for name, df in kept.items():
        write_parquet(df, f"{folder}/partial/{name}")
    result = validate_catalog(spark, f"{folder}/source", f"{folder}/partial")
    rows = result.findings.collect()
    assert sorted(r.subject for r in rows) == ["bridge_actor", "dim_rating"]
    assert all(r.severity == "fatal" and not r.passed for r in rows)
    write_star(star, f"{folder}/complete")
    full = validate_catalog(spark, f"{folder}/source", f"{folder}/complete")
    assert full.findings.count() == 13 and full.verdict.first().passed


def test_year_zero_is_no_date(spark):
    rows = spark.createDataFrame([("March 7, 0000",), ("March 7, 0001",), ("March 7, 2019",)], "day string")
    found = [r.day for r in rows.select(parse_date("day").alias("day")).collect()]
    assert found == [None, dt.date(1, 3, 7), dt.date(2019, 3, 7)]
