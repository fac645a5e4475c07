"""Star-schema queries over the raw catalog of a folder: bridges, dimensions, fact, the star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starkit.catalog import TITLE_CATALOG
from starkit.operators import members, model, people, spelling
from starkit.operators.reports import table_sizes
from starkit.plans.inputs import catalog_star, clean_catalog, planned_star, publish_star, star_store
from starkit.plans.reference_sql import with_star
from starkit.session import run_folder


def _bridge(spark: SparkSession, folder: str, member: str) -> DataFrame:
    return model.bridge(clean_catalog(spark, folder), TITLE_CATALOG.key, TITLE_CATALOG.bridge(member))


def bridge_genre(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listed genre of each clean row; split at ', ', tokens kept as they are."""
    return _bridge(spark, folder, "Genre")


def bridge_country(spark: SparkSession, folder: str) -> DataFrame:
    """One trimmed country per row; empty members kept as null."""
    return _bridge(spark, folder, "Country")


def bridge_director(spark: SparkSession, folder: str) -> DataFrame:
    """One trimmed, non-empty director name per row."""
    return _bridge(spark, folder, "Director")


def bridge_actor(spark: SparkSession, folder: str) -> DataFrame:
    """One trimmed, non-empty actor name per row."""
    return _bridge(spark, folder, "Actor")


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """First and last day added, the days between them inclusive, and the dated rows."""
    return model.date_bounds(clean_catalog(spark, folder), TITLE_CATALOG.date_column)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The gap-free calendar over the span of days added."""
    return model.calendar(clean_catalog(spark, folder), TITLE_CATALOG.date_column)


def _dimension(spark: SparkSession, folder: str, column: str, key: str) -> DataFrame:
    return model.dimension(model.numbered_labels(clean_catalog(spark, folder), [column]), column, key)


def dim_type(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct clean types numbered in code-point order, null last."""
    return _dimension(spark, folder, "type", "TypeKey")


def dim_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct repaired ratings numbered in code-point order, null last."""
    return _dimension(spark, folder, "rating", "RatingKey")


def fact_titles(spark: SparkSession, folder: str) -> DataFrame:
    """One row per clean row with the surrogate keys of its type, rating and day added."""
    return planned_star(spark, folder, "fact_titles").fact_titles


def star_build(spark: SparkSession, folder: str) -> DataFrame:
    """Clean once, build all eight star tables and publish them for reports and checks; each table's size."""
    return table_sizes(publish_star(clean_catalog(spark, folder), star_store(spark, folder)).tables())


def member_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Genres, countries, directors and actors, each name once ignoring case, with a key and its number of titles."""
    return members.member_dimensions(
        catalog_star(spark, folder, "member_dimensions"), run_folder(spark, "member_dimensions")
    )


def misspelt_names(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of genres, countries, directors or actors that are probably one name spelt two ways."""
    return spelling.near_names(member_dimensions(spark, folder))


def central_people(spark: SparkSession, folder: str) -> DataFrame:
    """Directors and actors by how central they are among the people who share titles."""
    return people.central_people(people.title_people(catalog_star(spark, folder, "central_people")))


# Reference SQL for the queries above, over the source tables registered as views.
BRIDGE_GENRE_SQL = with_star("SELECT * FROM bridge_genre")
BRIDGE_COUNTRY_SQL = with_star("SELECT * FROM bridge_country")
BRIDGE_DIRECTOR_SQL = with_star("SELECT * FROM bridge_director")
BRIDGE_ACTOR_SQL = with_star("SELECT * FROM bridge_actor")
DATE_BOUNDS_SQL = with_star(
    "SELECT min(date_added) AS first_date, max(date_added) AS last_date, "
    "CAST(datediff('day', min(date_added), max(date_added)) + 1 AS INTEGER) AS days, "
    "count(date_added) AS dated FROM clean"
)
DIM_DATE_SQL = with_star("SELECT * FROM dim_date")
DIM_TYPE_SQL = with_star("SELECT * FROM dim_type")
DIM_RATING_SQL = with_star("SELECT * FROM dim_rating")
FACT_TITLES_SQL = with_star("SELECT * FROM fact_titles")
STAR_BUILD_SQL = with_star(
    " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}"
        for t in ("fact_titles", "dim_type", "dim_rating", "dim_date",
                  "bridge_genre", "bridge_country", "bridge_director", "bridge_actor")
    )
)
MEMBER_DIMENSIONS_SQL = with_star(
    "SELECT dimension, CAST(row_number() OVER (PARTITION BY dimension ORDER BY lower(member)) AS INTEGER) AS MemberKey, "
    "min(member) AS member, count(DISTINCT show_id) AS titles FROM ("
    + " UNION ALL ".join(
        f"SELECT '{m}' AS dimension, show_id, {m} AS member FROM bridge_{m}" for m in ("genre", "country", "director", "actor")
    )
    + ") WHERE member IS NOT NULL GROUP BY dimension, lower(member)"
)
