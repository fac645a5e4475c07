"""Panels of saved selections against rows worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starkit.catalog import RAW_TITLES_SCHEMA, SOURCE_SCHEMAS
from starkit.operators import selections as sel
from starkit.operators.changes import apply_winners, winners
from starkit.operators.clean import clean_titles
from starkit.operators.model import Star
from starkit.operators.reports import cross_filter, kpi_cards
from starkit.plans.dashboard import cards_by_day, panels_when_saved
from starkit.plans.inputs import clean_catalog, star_of
from starkit.sources.tables import read_source

TITLES = [
    ("s1", "Movie", "One", "Ann Lee", "Bo Kim", "France", "March 7, 2019", 2018, "PG", "90 min", "Dramas, Kids", None),
    ("s2", "Movie", "Two", "ann lee", None, "France, India", "May 1, 2019", 2018, "R", "80 min", "Dramas", None),
    ("s3", "TV Show", "Three", "Cy Diaz", "Bo Kim", "India", "May 1, 2020", 2020, "PG", "1 Season", "Kids", None),
]
SAVED = [
    (1, "year", "2019"), (1, "Year ", " 02019"), (1, "year", "2019"),  # one year, written in three ways
    (2, "director", "ANN LEE"), (2, "country", "india"),
    (3, "studio", "unknown attribute"), (4, "genre", "Westerns"), (5, "type", "tv show"), (5, "year", "2019"), (5, "year", "2020"),
]


@pytest.fixture(scope="module")
def matched(spark):
    clean = clean_titles(spark.createDataFrame(TITLES, RAW_TITLES_SCHEMA))
    saved = spark.createDataFrame([(*s, dt.datetime(2026, 1, 1)) for s in SAVED], SOURCE_SCHEMAS["filter_selections"])
    return sel.count_panels(clean, saved)


def test_cards(matched):
    rows = sorted(tuple(r) for r in sel.selection_kpis(matched).collect())
    assert rows == [(1, 2, 2, 0, 1), (2, 1, 1, 0, 1), (3, 3, 2, 1, 2), (4, 0, 0, 0, 0), (5, 1, 0, 1, 1)]


def test_cards_alone_read_only_what_they_count_and_filter_by(spark):
    clean = clean_titles(spark.createDataFrame(TITLES, RAW_TITLES_SCHEMA))

    def cards(saved):
        saved = spark.createDataFrame([(*s, dt.datetime(2026, 1, 1)) for s in saved], SOURCE_SCHEMAS["filter_selections"])
        needed = sel.needed_for_cards(list(sel.selection_indexes(saved)))
        return needed, sorted(tuple(r) for r in sel.selection_kpis(sel.count_panels(clean, saved, only_cards=True)).collect())

    assert cards([(1, None, None)]) == ({"type", "Director"}, [(1, 3, 2, 1, 2)])
    assert cards(SAVED) == (
        {"type", "Director", "year", "Country", "Genre"}, [(1, 2, 2, 0, 1), (2, 1, 1, 0, 1), (3, 3, 2, 1, 2), (4, 0, 0, 0, 0), (5, 1, 0, 1, 1)]
    )


def test_trend(matched):
    rows = sorted(tuple(r) for r in sel.selection_trend(matched).collect())
    assert rows == [(1, 2019, 2), (2, 2019, 1), (3, 2019, 2), (3, 2020, 1), (5, 2020, 1)]


def test_countries(matched):
    rows = sorted(tuple(r) for r in sel.selection_top_countries(matched).collect())
    assert rows == [
        (1, 1, "France", 2), (1, 2, "India", 1), (2, 1, "France", 1), (2, 2, "India", 1),
        (3, 1, "France", 2), (3, 2, "India", 2), (5, 1, "India", 1),
    ]


def test_genres_and_ratings(matched):
    rows = {tuple(r) for r in sel.selection_genre_rating(matched).collect() if r.selection_id in (1, 5)}
    assert rows == {
        (1, "genre", 1, "Dramas", 2), (1, "genre", 2, "Kids", 1), (1, "rating", None, "PG", 1), (1, "rating", None, "R", 1),
        (5, "genre", 1, "Kids", 1), (5, "rating", None, "PG", 1),
    }


def test_cross_filter_without_members_changes_nothing():
    star = Star()
    assert cross_filter(star, {}) is star


def test_many_selections_take_several_passes(spark, sf0001, monkeypatch):
    titles, saved = clean_catalog(spark, sf0001), read_source(spark, sf0001, "filter_selections")
    once = {tuple(r) for r in sel.panel_rows(sel.count_panels(titles, saved)).collect()}
    monkeypatch.setattr(sel, "SELECTIONS_AT_ONCE", 150)
    assert {tuple(r) for r in sel.panel_rows(sel.count_panels(titles, saved)).collect()} == once
    assert len(list(sel.selection_indexes(saved))) == 3


def test_without_selections_or_titles(spark):
    titles = spark.createDataFrame([], RAW_TITLES_SCHEMA)
    none = spark.createDataFrame([], SOURCE_SCHEMAS["filter_selections"])
    assert sel.panel_rows(sel.count_panels(clean_titles(titles), none)).collect() == []
    one = spark.createDataFrame([(7, "year", "2019", dt.datetime(2026, 1, 1))], none.schema)
    assert {(r.label, r.value) for r in sel.panel_rows(sel.count_panels(clean_titles(titles), one)).collect()} == {
        ("titles", 0), ("movies", 0), ("tv_shows", 0), ("directors", 0)
    }


def test_panels_when_saved_equal_panels_of_the_catalog_merged_up_to_then(spark, tables):
    """Per moment the change feed is cut there and merged, and the selections of that moment are counted on the result."""
    raw, updates = read_source(spark, tables, "raw_titles"), read_source(spark, tables, "title_updates")
    saved = read_source(spark, tables, "filter_selections")
    got = {}
    for r in panels_when_saved(raw, updates, saved).collect():
        got.setdefault(r.selection_id, set()).add(tuple(r))
    moments = {r.selection_id: r.saved_at for r in saved.groupBy("selection_id").agg(F.max("made_at").alias("saved_at")).collect()}
    assert got.keys() == moments.keys()
    order = sorted(moments, key=lambda i: (moments[i], i))
    for key in (order[0], order[len(order) // 2], order[-1]):
        merged = apply_winners(raw, winners(updates.filter(F.col("changed_at") <= F.lit(moments[key]))))
        own = sel.panel_rows(sel.count_panels(clean_titles(merged), saved.filter(F.col("selection_id") == key)))
        assert {tuple(r) for r in own.collect()} == got[key]


def test_a_version_counts_from_its_change_until_the_next(spark):
    """Made-up changes at the very moments at which selections were saved."""
    def at(day):
        return dt.datetime(2026, 2, day)

    updates = spark.createDataFrame(
        [(1, "s1", "upsert", at(2), at(9), "TV Show", *TITLES[0][2:]), (2, "s1", "delete", at(4), at(4), *[None] * 11)],
        SOURCE_SCHEMAS["title_updates"],
    )
    saved = spark.createDataFrame([(d, "director", "ann lee", at(d)) for d in (1, 2, 3, 4)], SOURCE_SCHEMAS["filter_selections"])
    cards = panels_when_saved(spark.createDataFrame(TITLES, RAW_TITLES_SCHEMA), updates, saved).filter("panel = 'cards'").collect()
    assert {(r.selection_id, r.value) for r in cards if r.label == "movies"} == {(1, 2), (2, 1), (3, 1), (4, 1)}
    assert {(r.selection_id, r.value) for r in cards if r.label == "tv_shows"} == {(1, 0), (2, 1), (3, 1), (4, 0)}


def test_cards_by_day_equal_those_of_the_catalog_merged_each_evening(spark, tables):
    raw, updates = read_source(spark, tables, "raw_titles"), read_source(spark, tables, "title_updates")
    got = {}
    for r in cards_by_day(raw, updates).collect():
        got.setdefault(r.day, {})[r.card] = (r.published, r.restated)
    days = sorted(got)
    assert all(a == b for a, b in got[days[-1]].values()), "on the last day all changes are in"
    for day in (days[0], days[len(days) // 2]):
        end = F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc))
        for k, column in enumerate(("ingested_at", "changed_at")):
            merged = apply_winners(raw, winners(updates.filter(F.col(column) < end)))
            assert kpi_cards(star_of(clean_titles(merged), "evening")).first().asDict() == {c: v[k] for c, v in got[day].items()}
