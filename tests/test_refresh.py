"""The refreshed star depends on the changes alone, not on how they were divided into batches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starkit.catalog import RAW_TITLES_SCHEMA, SOURCE_SCHEMAS
from starkit.operators import reports
from starkit.plans.refresh import refresh_star, refreshed_star, star_rows, start_star
from starkit.session import run_folder
from starkit.sources.versions import committed_versions

# Titles and changes made up for the test.
REST = ("Ann Lee, Bo Ray", None, "France", "March 7, 2019", 2019)
TITLES = [(f"s{k}", "Movie", f"Title {k}", *REST, "PG", None, "Dramas", None) for k in range(5)]


def _change(number, show_id, op, changed, kind="Movie", rating="PG", day="March 9, 2019"):
    image = (kind, f"New {number}", *REST[:3], day, 2019, rating, None, "Dramas, Comedies", None)
    at = dt.datetime(2026, 1, 1)
    return (number, show_id, op, at + dt.timedelta(days=changed), at + dt.timedelta(days=number), *image)


CHANGES = [
    _change(1, "s1", "upsert", 5, rating="R"),
    _change(2, "s1", "upsert", 2, kind="Short"),  # older than the change before: loses, but its type gets a key
    _change(3, "s2", "delete", 3),
    _change(4, "s9", "upsert", 4, kind="Clip", rating="A", day="April 1, 2019"),
    _change(5, "s2", "upsert", 1, rating="B"),
    _change(6, "s9", "UPSERT ", 6, kind="Clip", rating=None),
]


@pytest.mark.parametrize("batches", [[CHANGES], [CHANGES[:2], CHANGES[2:5], CHANGES[5:]], [CHANGES[:4], CHANGES[:4], CHANGES[4:], CHANGES]])
def test_batches_give_one_star(spark, batches):
    out = run_folder(spark, "test_refresh")
    start_star(spark.createDataFrame(TITLES, RAW_TITLES_SCHEMA), out)
    for batch in batches:
        refresh_star(spark.createDataFrame(batch, SOURCE_SCHEMAS["title_updates"]), out)
    star = refreshed_star(spark, out)
    assert {r.type: r.TypeKey for r in star.dim_type.collect()} == {"Movie": 1, "Short": 2, "Clip": 3}
    assert {r.rating: r.RatingKey for r in star.dim_rating.collect()} == {"PG": 1, "R": 2, "A": 3, "B": 4, "Not specified": 5}
    fact = star_rows(star).filter("table_name = 'fact_titles'").drop("table_name")
    assert sorted(map(tuple, fact.collect())) == [
        ("s0", "Title 0", 1, 1, 20190307), ("s1", "New 1", 1, 2, 20190309), ("s3", "Title 3", 1, 1, 20190307),
        ("s4", "Title 4", 1, 1, 20190307), ("s9", "New 6", 3, 5, 20190309),
    ]
    assert [r.Genre for r in reports.top_genres(star).collect()] == ["Dramas", "Comedies"]
    assert star.dim_date.count() >= 3 and star.dim_date.agg(F.count_distinct("Date") == F.datediff(F.max("Date"), F.min("Date")) + 1).first()[0]


def test_a_batch_writes_only_what_it_changes(spark):
    out = run_folder(spark, "test_refresh")
    start_star(spark.createDataFrame(TITLES, RAW_TITLES_SCHEMA), out)
    refresh_star(spark.createDataFrame(CHANGES[:1], SOURCE_SCHEMAS["title_updates"]), out)
    refresh_star(spark.createDataFrame(CHANGES[:1], SOURCE_SCHEMAS["title_updates"]), out)
    written = [spark.read.parquet(f"{v}/fact_titles").count() for v in committed_versions(spark, out)]
    assert written == [5, 1, 0]
