"""SQL building blocks that state the clean catalog and the star independently of Spark.

Each query module pairs its query with SQL over the source tables, registered as views
under their own names (raw_titles, title_updates, filter_selections, landing_files).
The SQL is written for DuckDB and serves as an executable statement of what the query
returns; the tests run both and compare.
"""

from __future__ import annotations

from starkit.functions.text import WHITESPACE

WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"


def strip_sql(expr: str) -> str:
    return f"trim({expr}, {WS})"


def normalize_sql(expr: str) -> str:
    return strip_sql(f"regexp_replace({expr}, '[\\r\\n]+', ' ', 'g')")


def parse_date_sql(expr: str) -> str:
    s = strip_sql(expr)
    return (
        f"CASE WHEN regexp_full_match({s}, '[A-Za-z]+ [0-9]{{1,2}}, [0-9]{{4}}') "
        f"THEN CAST(try_strptime({s}, '%B %d, %Y') AS DATE) END"
    )


def clean_sql(source: str = "raw_titles") -> str:
    """CTEs ``filled`` and ``clean`` over a table with the raw catalog's columns."""
    n = normalize_sql
    return f"""
filled AS (
  SELECT show_id, type, title,
         coalesce(director, 'Unknown') AS director,
         coalesce("cast", 'Not specified') AS "cast",
         coalesce(country, 'Unknown') AS country,
         date_added, release_year,
         coalesce(rating, 'Not specified') AS rating,
         coalesce(duration, 'Not specified') AS duration,
         listed_in, description
  FROM {source}
),
normalized AS (
  SELECT {n('show_id')} AS show_id, {n('type')} AS type, {n('title')} AS title,
         {n('director')} AS director, {n('"cast"')} AS "cast", {n('country')} AS country,
         {parse_date_sql('date_added')} AS date_added, release_year,
         {n('rating')} AS rating, {n('duration')} AS duration,
         {n('listed_in')} AS listed_in, {n('description')} AS description
  FROM filled
),
clean AS (
  SELECT show_id, type, title, director, "cast", country, date_added, release_year,
         CASE WHEN coalesce(contains(rating, 'min'), false) THEN 'Not specified' ELSE rating END AS rating,
         CASE WHEN coalesce(contains(rating, 'min'), false) THEN rating ELSE duration END AS duration,
         listed_in, description
  FROM normalized
)"""


def star_sql(source: str = "raw_titles") -> str:
    """CTEs for the clean catalog and the eight star tables."""
    s = strip_sql
    return clean_sql(source) + f""",
dim_type AS (
  SELECT CAST(row_number() OVER (ORDER BY type ASC NULLS LAST) AS INTEGER) AS TypeKey, type
  FROM (SELECT DISTINCT type FROM clean)
),
dim_rating AS (
  SELECT CAST(row_number() OVER (ORDER BY rating ASC NULLS LAST) AS INTEGER) AS RatingKey, rating
  FROM (SELECT DISTINCT rating FROM clean)
),
spine AS (
  SELECT CAST(d AS DATE) AS Date
  FROM (SELECT min(date_added) AS lo, max(date_added) AS hi FROM clean) b,
       generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) g(d)
  WHERE b.lo IS NOT NULL
),
dim_date AS (
  SELECT Date,
         CAST(strftime(Date, '%Y%m%d') AS INTEGER) AS DateKey,
         CAST(year(Date) AS INTEGER) AS Year,
         'Q' || CAST(quarter(Date) AS VARCHAR) AS Quarter,
         CAST(month(Date) AS INTEGER) AS Month,
         strftime(Date, '%B') AS Month_Name,
         CAST(weekofyear(Date) AS INTEGER) AS Week,
         CAST(day(Date) AS INTEGER) AS Day,
         strftime(Date, '%A') AS Day_Name,
         CAST(isodow(Date) AS INTEGER) AS Day_of_Week,
         isodow(Date) >= 6 AS Is_Weekend
  FROM spine
),
fact_titles AS (
  SELECT c.show_id, c.title, c.release_year, c.duration, c.description,
         t.TypeKey, r.RatingKey,
         CAST(strftime(c.date_added, '%Y%m%d') AS INTEGER) AS DateKey
  FROM clean c
  LEFT JOIN dim_type t ON c.type IS NOT DISTINCT FROM t.type
  LEFT JOIN dim_rating r ON c.rating IS NOT DISTINCT FROM r.rating
),
bridge_genre AS (
  SELECT show_id, nullif(g, '') AS Genre
  FROM (SELECT show_id, unnest(coalesce(string_split(listed_in, ', '), [NULL])) AS g FROM clean)
),
bridge_country AS (
  SELECT show_id, nullif({s('m')}, '') AS Country
  FROM (SELECT show_id, unnest(coalesce(string_split(country, ','), [NULL])) AS m FROM clean)
),
bridge_director AS (
  SELECT show_id, {s('m')} AS Director
  FROM (SELECT show_id, unnest(string_split(director, ',')) AS m FROM clean)
  WHERE {s('m')} <> ''
),
bridge_actor AS (
  SELECT show_id, {s('m')} AS Actor
  FROM (SELECT show_id, unnest(string_split("cast", ',')) AS m FROM clean)
  WHERE {s('m')} <> ''
)"""


def with_star(select: str, source: str = "raw_titles") -> str:
    return "WITH " + star_sql(source) + "\n" + select


def with_clean(select: str, source: str = "raw_titles") -> str:
    return "WITH " + clean_sql(source) + "\n" + select
