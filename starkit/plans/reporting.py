"""Report and dashboard queries over the star of the raw catalog of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.functions.text import fold
from starkit.operators import reports
from starkit.operators.reports import Slicer, approx_distinct
from starkit.plans.inputs import catalog_star
from starkit.plans.reference_sql import star_sql, strip_sql, with_star


def titles_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Titles added per year, undated titles in a null year."""
    return reports.titles_by_year(catalog_star(spark, folder, "titles_by_year"))


def top_genres(spark: SparkSession, folder: str) -> DataFrame:
    """The ten genres with the most bridge rows."""
    return reports.top_genres(catalog_star(spark, folder, "top_genres"))


def titles_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Titles per age rating, with a null group."""
    return reports.titles_by_rating(catalog_star(spark, folder, "titles_by_rating"))


def titles_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Titles per content type, unknown types left out."""
    return reports.titles_by_type(catalog_star(spark, folder, "titles_by_type"))


def reconciliation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The fourteen control totals of the star."""
    return reports.reconciliation_summary(catalog_star(spark, folder, "reconciliation_summary"))


def kpi_cards(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's four headline cards."""
    return reports.kpi_cards(catalog_star(spark, folder, "kpi_cards"))


def additions_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Titles added per calendar year, 0 for years without additions."""
    return reports.additions_trend(catalog_star(spark, folder, "additions_trend"))


def additions_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Titles added per calendar month, 0 for months without additions."""
    return reports.additions_by_month(catalog_star(spark, folder, "additions_by_month"))


def additions_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Titles added per day of the week."""
    return reports.additions_by_weekday(catalog_star(spark, folder, "additions_by_weekday"))


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Titles per country of production, ignoring case."""
    return reports.top_countries(catalog_star(spark, folder, "top_countries"))


def genre_additions_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct titles added per year and genre."""
    return reports.genre_additions_trend(catalog_star(spark, folder, "genre_additions_trend"))


# The dashboard state the slicer queries show: header slicers, then a country and genre filter.
SLICE_YEARS = (2019, 2020)
SLICE_TYPES = ("Movie",)
CROSS_FILTER = {"Country": ("Valdoria",), "Genre": ("Drama Films", "Comedy Films")}
PANEL_SLICER = Slicer(years=(2024,), types=("TV Show",), members={"Country": ("Valdoria",)})


def slice_year_type(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows added in 2019 or 2020 that are movies."""
    star = catalog_star(spark, folder, "slice_year_type")
    return reports.slice_facts(star, Slicer(years=SLICE_YEARS, types=SLICE_TYPES))


def cross_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the star narrowed to Valdoria titles listed as drama or comedy films."""
    star = reports.cross_filter(catalog_star(spark, folder, "cross_filter"), CROSS_FILTER)
    t = star.tables()
    return reports.table_sizes(
        {n: t[n] for n in ("fact_titles", "bridge_genre", "bridge_country", "bridge_director", "bridge_actor")}
    )


def sliced_genre_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Genre and rating panels for 2024 TV shows from Valdoria."""
    star = catalog_star(spark, folder, "sliced_genre_rating")
    return reports.genre_rating_panels(star, reports.slice_facts(star, PANEL_SLICER))


def approx_distinct_members(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated case-blind distinct members and exact row counts of the four bridges."""
    star = catalog_star(spark, folder, "approx_distinct_members")
    parts = [
        star.bridge(m).agg(
            approx_distinct(fold(m)).alias("members"),
            F.count(F.lit(1)).alias("rows"),
        ).select(F.lit(m).alias("subject"), "members", "rows")
        for m in ("Genre", "Country", "Director", "Actor")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL for the queries above, over the source tables registered as views.
TITLES_BY_YEAR_SQL = with_star(
    "SELECT d.Year, count(f.show_id) AS titles FROM fact_titles f LEFT JOIN dim_date d USING (DateKey) GROUP BY d.Year"
)
TOP_GENRES_SQL = with_star("""
SELECT CAST(row_number() OVER (ORDER BY titles DESC, Genre) AS INTEGER) AS rank, Genre, titles
FROM (SELECT Genre, count(*) AS titles FROM bridge_genre WHERE Genre IS NOT NULL GROUP BY Genre)
ORDER BY titles DESC, Genre LIMIT 10""")
TITLES_BY_RATING_SQL = with_star(
    "SELECT r.rating, count(f.show_id) AS titles FROM fact_titles f LEFT JOIN dim_rating r USING (RatingKey) GROUP BY r.rating"
)
TITLES_BY_TYPE_SQL = with_star(
    "SELECT t.type, count(f.show_id) AS titles FROM fact_titles f LEFT JOIN dim_type t USING (TypeKey) "
    "WHERE t.type IS NOT NULL GROUP BY t.type"
)
_TYPE_TOTALS = """
SELECT count(*) AS titles,
       count(*) FILTER (WHERE t.type = 'Movie') AS movies,
       count(*) FILTER (WHERE t.type = 'TV Show') AS tv_shows,
       count(*) FILTER (WHERE f.DateKey IS NULL) AS titles_without_date
FROM fact_titles f LEFT JOIN dim_type t USING (TypeKey)"""
RECONCILIATION_SELECT = f"""
SELECT metric, CAST(value AS BIGINT) AS value FROM (
  SELECT * FROM ({_TYPE_TOTALS}) UNPIVOT (value FOR metric IN (titles, movies, tv_shows, titles_without_date))
  UNION ALL SELECT 'genre_rows', count(*) FROM bridge_genre
  UNION ALL SELECT 'genres', count(DISTINCT Genre) FROM bridge_genre
  UNION ALL SELECT 'country_rows', count(*) FROM bridge_country
  UNION ALL SELECT 'countries', count(DISTINCT Country) FROM bridge_country
  UNION ALL SELECT 'director_rows', count(*) FROM bridge_director
  UNION ALL SELECT 'directors', count(DISTINCT Director) FROM bridge_director
  UNION ALL SELECT 'directors_ci', count(DISTINCT lower(Director)) FROM bridge_director
  UNION ALL SELECT 'actor_rows', count(*) FROM bridge_actor
  UNION ALL SELECT 'actors', count(DISTINCT Actor) FROM bridge_actor
  UNION ALL SELECT 'actors_ci', count(DISTINCT lower(Actor)) FROM bridge_actor
)"""
RECONCILIATION_SUMMARY_SQL = with_star(RECONCILIATION_SELECT)
KPI_SELECT = f"""
SELECT x.titles, x.movies, x.tv_shows, (SELECT count(DISTINCT lower(Director)) FROM bridge_director) AS directors
FROM ({_TYPE_TOTALS}) x"""
KPI_CARDS_SQL = with_star(KPI_SELECT)
ADDITIONS_TREND_SQL = with_star("""
SELECT d.Year, CAST(count(f.show_id) AS BIGINT) AS titles
FROM dim_date d LEFT JOIN fact_titles f USING (DateKey) GROUP BY d.Year""")
ADDITIONS_BY_MONTH_SQL = with_star("""
SELECT d.Year, d.Month, min(d.Month_Name) AS Month_Name, count(f.DateKey) AS titles
FROM dim_date d LEFT JOIN fact_titles f USING (DateKey) GROUP BY d.Year, d.Month""")
ADDITIONS_BY_WEEKDAY_SQL = with_star("""
SELECT d.Day_of_Week, min(d.Day_Name) AS Day_Name, bool_and(d.Is_Weekend) AS Is_Weekend, count(f.DateKey) AS titles
FROM dim_date d LEFT JOIN fact_titles f USING (DateKey) GROUP BY d.Day_of_Week""")
TOP_COUNTRIES_SQL = with_star("""
SELECT min(Country) AS Country, count(DISTINCT show_id) AS titles
FROM bridge_country WHERE Country IS NOT NULL GROUP BY lower(Country)""")
SLICE_YEAR_TYPE_SQL = with_star("""
SELECT f.* FROM fact_titles f
WHERE f.DateKey IN (SELECT DateKey FROM dim_date WHERE Year IN (2019, 2020))
  AND f.TypeKey IN (SELECT TypeKey FROM dim_type WHERE type = 'Movie')""")
_KEPT = f"""kept AS (
  SELECT DISTINCT show_id FROM bridge_country WHERE lower({strip_sql('Country')}) = 'valdoria'
  INTERSECT
  SELECT DISTINCT show_id FROM bridge_genre WHERE lower({strip_sql('Genre')}) IN ('drama films', 'comedy films')
)"""
CROSS_FILTER_SQL = "WITH " + star_sql() + ",\n" + _KEPT + """
SELECT 'fact_titles' AS table_name, count(*) AS rows FROM fact_titles WHERE show_id IN (SELECT show_id FROM kept)
UNION ALL SELECT 'bridge_genre', count(*) FROM bridge_genre WHERE show_id IN (SELECT show_id FROM kept)
UNION ALL SELECT 'bridge_country', count(*) FROM bridge_country WHERE show_id IN (SELECT show_id FROM kept)
UNION ALL SELECT 'bridge_director', count(*) FROM bridge_director WHERE show_id IN (SELECT show_id FROM kept)
UNION ALL SELECT 'bridge_actor', count(*) FROM bridge_actor WHERE show_id IN (SELECT show_id FROM kept)"""
SLICED_GENRE_RATING_SQL = "WITH " + star_sql() + f""",
sel AS (
  SELECT f.* FROM fact_titles f
  WHERE f.DateKey IN (SELECT DateKey FROM dim_date WHERE Year = 2024)
    AND f.TypeKey IN (SELECT TypeKey FROM dim_type WHERE type = 'TV Show')
    AND f.show_id IN (SELECT show_id FROM bridge_country WHERE lower({strip_sql('Country')}) = 'valdoria')
),
g AS (
  SELECT Genre, count(*) AS titles FROM bridge_genre
  WHERE Genre IS NOT NULL AND show_id IN (SELECT show_id FROM sel) GROUP BY Genre
)
SELECT 'genre' AS panel, CAST(row_number() OVER (ORDER BY titles DESC, Genre) AS INTEGER) AS rank, Genre AS label, titles
FROM g QUALIFY rank <= 10
UNION ALL
SELECT 'rating', CAST(NULL AS INTEGER), r.rating, count(s.show_id)
FROM sel s LEFT JOIN dim_rating r USING (RatingKey) GROUP BY r.rating"""
GENRE_ADDITIONS_TREND_SQL = with_star("""
SELECT d.Year, g.Genre, count(DISTINCT f.show_id) AS titles
FROM fact_titles f JOIN dim_date d USING (DateKey) JOIN bridge_genre g USING (show_id)
WHERE g.Genre IS NOT NULL
GROUP BY d.Year, g.Genre""")
