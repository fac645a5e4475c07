"""Sketch-based counts stay within their allowed 5% of the exact counts."""

from pyspark.sql import functions as F

from oracle import duckdb_rows
from starkit.plans import dashboard, reporting
from starkit.plans.reference_sql import with_star


def test_approx_distinct_members(spark, tables):
    got = {r.subject: (r.members, r.rows) for r in reporting.approx_distinct_members(spark, tables).collect()}
    sql = with_star(" UNION ALL ".join(
        f"SELECT '{m}' AS subject, count(DISTINCT lower({m})) AS members, count(*) AS rows FROM {t}"
        for m, t in [("Genre", "bridge_genre"), ("Country", "bridge_country"),
                     ("Director", "bridge_director"), ("Actor", "bridge_actor")]
    ))
    _, exact = duckdb_rows(sql, tables)
    for subject, members, rows in exact:
        est, n = got[subject]
        assert n == rows
        assert abs(est - members) <= 0.05 * members


def test_approx_selection_kpis(spark, tables):
    approx = {r.selection_id: r for r in dashboard.approx_selection_kpis(spark, tables).collect()}
    exact = {r.selection_id: r for r in dashboard.selection_kpis(spark, tables).collect()}
    assert approx.keys() == exact.keys()
    for sid, e in exact.items():
        a = approx[sid]
        assert (a.titles, a.movies, a.tv_shows) == (e.titles, e.movies, e.tv_shows)
        if e.directors == 0:
            assert a.directors == 0
        else:
            assert abs(a.directors - e.directors) <= 0.05 * e.directors


def test_dashboard_refresh_publishes_every_panel(spark, sf001):
    published = dashboard.dashboard_refresh(spark, sf001)
    counts = {(r.panel, r.selection_id): r.rows for r in published.collect()}
    expected = {
        "cards": dashboard.selection_kpis(spark, sf001),
        "trend": dashboard.selection_trend(spark, sf001),
        "countries": dashboard.selection_top_countries(spark, sf001),
        "genre_rating": dashboard.selection_genre_rating(spark, sf001),
    }
    for panel, df in expected.items():
        want = {(panel, r.selection_id): r.n for r in df.groupBy("selection_id").agg(F.count(F.lit(1)).alias("n")).collect()}
        assert {k: v for k, v in counts.items() if k[0] == panel} == want
