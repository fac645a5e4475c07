"""Dashboard panels for every saved selection, over the star of the raw catalog of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.operators import selections as sel
from starkit.operators.changes import arrived_changes, counted_changes, title_versions, valid_changes
from starkit.operators.clean import clean_titles
from starkit.plans.inputs import clean_catalog, raw_titles
from starkit.plans.reference_sql import WS, star_sql, strip_sql
from starkit.session import run_folder
from starkit.sources.tables import materialize, read_source, write_parquet


def _counted(spark: SparkSession, folder: str) -> sel.PanelCounts:
    return sel.count_panels(clean_catalog(spark, folder), read_source(spark, folder, "filter_selections"))


def selection_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Titles, movies, series and directors for every saved selection."""
    return sel.selection_kpis(_counted(spark, folder))


def approx_selection_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The headline cards per saved selection with the director count estimated by a sketch."""
    return sel.selection_kpis(_counted(spark, folder), exact_directors=False)


def selection_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Selected titles added per year, for every saved selection."""
    return sel.selection_trend(_counted(spark, folder))


def selection_top_countries(spark: SparkSession, folder: str) -> DataFrame:
    """The five leading countries of production for every saved selection."""
    return sel.selection_top_countries(_counted(spark, folder))


def selection_genre_rating(spark: SparkSession, folder: str) -> DataFrame:
    """The genre and rating panels for every saved selection."""
    return sel.selection_genre_rating(_counted(spark, folder))


def panels_when_saved(raw: DataFrame, updates: DataFrame, selections: DataFrame) -> DataFrame:
    """Every panel of each selection as it stood at the selection's latest ``made_at``.

    The catalog of that moment holds the changes made up to then, whenever they arrived. All moments are answered in one pass over
    the versions of the titles.
    """
    counted = materialize(counted_changes(updates), run_folder(raw.sparkSession, "panels_when_saved"))
    versions = clean_titles(title_versions(raw, counted))
    return sel.panel_rows(sel.count_panels(versions, selections))


def panels_as_saved(spark: SparkSession, folder: str) -> DataFrame:
    """Every saved selection's panels as they stood when it was saved, to reproduce figures quoted then."""
    return panels_when_saved(
        raw_titles(spark, folder), read_source(spark, folder, "title_updates"), read_source(spark, folder, "filter_selections")
    )


def cards_by_day(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """The headline cards at the end of each day of a change feed: ``day, card, published, restated``.

    ``published`` counts the catalog as the changes that had arrived made it, ``restated`` as those made by then do, whenever they
    arrived. Days are UTC days on which a valid change was made or arrived. Each day is a selection without filters,
    saved at the day's last microsecond, so two passes over title versions answer all days.
    """
    spark = raw.sparkSession
    moments = valid_changes(updates).select(F.explode(F.array("changed_at", "ingested_at")).alias("moment"))
    days = moments.select(F.expr("unix_micros(moment) div 86400000000").alias("day")).filter("day is not null").distinct()
    evening = F.timestamp_micros((F.col("day") + 1) * 86_400_000_000 - 1)
    none = F.lit(None).cast("string")
    saved = days.select(F.col("day").alias("selection_id"), none.alias("attribute"), none.alias("value"), evening.alias("made_at"))
    saved = materialize(saved, run_folder(spark, "cards_by_day"))

    def cards(changes: DataFrame, column: str) -> DataFrame:
        versions = title_versions(raw, materialize(changes, run_folder(spark, "cards_by_day")))
        found = sel.selection_kpis(sel.count_panels(clean_titles(versions), saved, only_cards=True))
        return found.unpivot(["selection_id"], found.columns[1:], "card", column)

    both = cards(arrived_changes(updates), "published").join(cards(counted_changes(updates), "restated"), ["selection_id", "card"])
    return both.select(F.date_from_unix_date(F.col("selection_id").cast("int")).alias("day"), "card", "published", "restated")


def restated_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of the change feed, the cards as published that evening beside those known once late changes are in."""
    return cards_by_day(raw_titles(spark, folder), read_source(spark, folder, "title_updates"))


def publish_dashboard(found: sel.PanelCounts, out: str) -> dict[str, str]:
    """Write every panel of every saved selection, each panel as a table under ``out``.

    The selections are matched once for all panels; as separate tables, the reporting tool can refresh
    them independently.
    """
    panels = {
        "cards": sel.selection_kpis(found),
        "trend": sel.selection_trend(found),
        "countries": sel.selection_top_countries(found),
        "genre_rating": sel.selection_genre_rating(found),
    }
    paths = {}
    for name, df in panels.items():
        paths[name] = f"{out}/{name}"
        write_parquet(df, paths[name])
    return paths


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute and publish every panel for every saved selection.

    Returns one row per published panel and selection: how many rows the panel holds
    for that selection.
    """
    paths = publish_dashboard(_counted(spark, folder), run_folder(spark, "dashboard_refresh") + "/panels")
    parts = [
        spark.read.parquet(p).groupBy("selection_id").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("panel"), "selection_id", "rows"
        )
        for name, p in paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL: every selection tested against every fact group by brute force.
_MEMBER_JOIN = """
  SELECT u.selection_id, u.attr, g.show_id, g.TypeKey, g.DateKey, g.RatingKey
  FROM used u JOIN {bridge} b ON u.attr = '{attr}' AND lower({strip_member}) = lower(u.v)
  JOIN groups g ON g.show_id = b.show_id"""

_SELECTED = "WITH " + star_sql() + f""",
used AS (
  SELECT DISTINCT selection_id, lower({strip_sql('attribute')}) AS attr, {strip_sql('value')} AS v
  FROM filter_selections
  WHERE lower({strip_sql('attribute')}) IN ('year', 'type', 'genre', 'country', 'director', 'actor')
    AND {strip_sql('value')} IS NOT NULL AND {strip_sql('value')} <> ''
),
needed AS (SELECT selection_id, count(DISTINCT attr) AS k FROM used GROUP BY selection_id),
ids AS (SELECT DISTINCT selection_id FROM filter_selections),
groups AS (
  SELECT g.*, lower(trim(t.type, {WS})) AS tkey, d.Year
  FROM (SELECT show_id, TypeKey, DateKey, RatingKey, count(*) AS n FROM fact_titles GROUP BY ALL) g
  LEFT JOIN dim_type t USING (TypeKey) LEFT JOIN dim_date d USING (DateKey)
),
hits AS (
  SELECT u.selection_id, u.attr, g.show_id, g.TypeKey, g.DateKey, g.RatingKey
  FROM used u JOIN groups g ON u.attr = 'type' AND g.tkey = lower(u.v)
  UNION
  SELECT u.selection_id, u.attr, g.show_id, g.TypeKey, g.DateKey, g.RatingKey
  FROM used u JOIN groups g ON u.attr = 'year' AND g.Year = TRY_CAST(u.v AS INTEGER)
  UNION {_MEMBER_JOIN.format(bridge='bridge_genre', attr='genre', strip_member=strip_sql('b.Genre'))}
  UNION {_MEMBER_JOIN.format(bridge='bridge_country', attr='country', strip_member=strip_sql('b.Country'))}
  UNION {_MEMBER_JOIN.format(bridge='bridge_director', attr='director', strip_member=strip_sql('b.Director'))}
  UNION {_MEMBER_JOIN.format(bridge='bridge_actor', attr='actor', strip_member=strip_sql('b.Actor'))}
),
matched AS (
  SELECT h.selection_id, h.show_id, h.TypeKey, h.DateKey, h.RatingKey
  FROM hits h JOIN needed n USING (selection_id)
  GROUP BY h.selection_id, h.show_id, h.TypeKey, h.DateKey, h.RatingKey, n.k
  HAVING count(DISTINCT h.attr) = n.k
),
selected AS (
  SELECT m.selection_id, g.show_id, g.TypeKey, g.DateKey, g.RatingKey, g.n, g.Year
  FROM matched m JOIN groups g
    ON g.show_id = m.show_id AND g.TypeKey IS NOT DISTINCT FROM m.TypeKey
   AND g.DateKey IS NOT DISTINCT FROM m.DateKey AND g.RatingKey IS NOT DISTINCT FROM m.RatingKey
  UNION ALL
  SELECT i.selection_id, g.show_id, g.TypeKey, g.DateKey, g.RatingKey, g.n, g.Year
  FROM ids i CROSS JOIN groups g WHERE i.selection_id NOT IN (SELECT selection_id FROM needed)
),
titles AS (SELECT DISTINCT selection_id, show_id FROM selected)"""

SELECTION_KPIS_SQL = _SELECTED + """
SELECT i.selection_id,
       CAST(coalesce(sum(s.n), 0) AS BIGINT) AS titles,
       CAST(coalesce(sum(s.n) FILTER (WHERE t.type = 'Movie'), 0) AS BIGINT) AS movies,
       CAST(coalesce(sum(s.n) FILTER (WHERE t.type = 'TV Show'), 0) AS BIGINT) AS tv_shows,
       (SELECT count(DISTINCT lower(b.Director)) FROM titles x JOIN bridge_director b USING (show_id)
        WHERE x.selection_id = i.selection_id) AS directors
FROM ids i LEFT JOIN selected s USING (selection_id) LEFT JOIN dim_type t USING (TypeKey)
GROUP BY i.selection_id"""

SELECTION_TREND_SQL = _SELECTED + """
SELECT selection_id, Year, CAST(sum(n) AS BIGINT) AS titles FROM selected WHERE Year IS NOT NULL GROUP BY ALL"""

SELECTION_TOP_COUNTRIES_SQL = _SELECTED + """,
c AS (
  SELECT x.selection_id, min(b.Country) AS Country, count(DISTINCT x.show_id) AS titles
  FROM titles x JOIN bridge_country b USING (show_id) WHERE b.Country IS NOT NULL
  GROUP BY x.selection_id, lower(b.Country)
)
SELECT selection_id, CAST(row_number() OVER (PARTITION BY selection_id ORDER BY titles DESC, Country) AS INTEGER) AS rank,
       Country, titles
FROM c QUALIFY rank <= 5"""

SELECTION_GENRE_RATING_SQL = _SELECTED + """,
g AS (
  SELECT x.selection_id, b.Genre, count(*) AS titles
  FROM titles x JOIN bridge_genre b USING (show_id) WHERE b.Genre IS NOT NULL GROUP BY ALL
)
SELECT selection_id, 'genre' AS panel,
       CAST(row_number() OVER (PARTITION BY selection_id ORDER BY titles DESC, Genre) AS INTEGER) AS rank,
       Genre AS label, titles
FROM g QUALIFY rank <= 10
UNION ALL
SELECT s.selection_id, 'rating', CAST(NULL AS INTEGER), r.rating, CAST(sum(s.n) AS BIGINT)
FROM selected s LEFT JOIN dim_rating r USING (RatingKey) GROUP BY s.selection_id, r.rating"""
