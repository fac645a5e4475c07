"""Publishing the star as stored versions, and what each table gained and lost between two of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.catalog import STAR_SCHEMAS
from starkit.operators.joins import lookup_key
from starkit.operators.model import Star
from starkit.plans.feed import CURRENT_CATALOG_CTE, current_catalog
from starkit.plans.inputs import raw_titles
from starkit.plans.jobs import load_catalog, read_star
from starkit.plans.reference_sql import with_star
from starkit.session import run_folder


def without_keys(star: Star) -> dict[str, DataFrame]:
    """The star's tables with labels in place of surrogate keys, which each version numbers for itself."""
    fact = lookup_key(star.fact_titles, star.dim_type, "TypeKey", ["type"])
    fact = lookup_key(fact, star.dim_rating, "RatingKey", ["rating"])
    return star.tables() | {
        "fact_titles": fact.drop("TypeKey", "RatingKey"),
        "dim_type": star.dim_type.select("type"),
        "dim_rating": star.dim_rating.select("rating"),
    }


def compare_stars(before: Star, after: Star) -> DataFrame:
    """One row per star table: ``table_name, rows_before, rows_after, removed, added``.

    Rows are compared as multisets, each shuffled once: equal rows of both versions are counted together.
    """
    old, new = without_keys(before), without_keys(after)

    def compared(name: str) -> DataFrame:
        rows = old[name].withColumns({"_a": F.lit(1), "_b": F.lit(0)}).unionByName(
            new[name].withColumns({"_a": F.lit(0), "_b": F.lit(1)})
        )
        counts = rows.groupBy(old[name].columns).agg(F.sum("_a").alias("_a"), F.sum("_b").alias("_b"))
        figures = {
            "rows_before": F.col("_a"), "rows_after": F.col("_b"),
            "removed": F.greatest(F.col("_a") - F.col("_b"), F.lit(0)), "added": F.greatest(F.col("_b") - F.col("_a"), F.lit(0)),
        }
        sums = (F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(column) for column, value in figures.items())
        return counts.agg(*sums).select(F.lit(name).alias("table_name"), *figures)

    return reduce(DataFrame.unionByName, map(compared, STAR_SCHEMAS))


def star_release(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star of the raw catalog, then that of the catalog after its changes, and compare the two.

    Both stay stored under one folder; readers get the latest complete one.
    """
    out = run_folder(spark, "star_release")
    load_catalog(raw_titles(spark, folder), out)
    before = read_star(spark, out)
    load_catalog(current_catalog(spark, folder, "star_release"), out)
    return compare_stars(before, read_star(spark, out))


# Reference SQL: the rows of all tables as text, from a star of each catalog.
_FACT = """(SELECT f.* EXCLUDE (TypeKey, RatingKey), type, rating FROM fact_titles f
    LEFT JOIN dim_type USING (TypeKey) LEFT JOIN dim_rating USING (RatingKey))"""
_SOURCES = {t: t for t in STAR_SCHEMAS} | {
    "fact_titles": _FACT, "dim_type": "(SELECT type FROM dim_type)", "dim_rating": "(SELECT rating FROM dim_rating)",
}
_ROWS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(to_json(x) AS VARCHAR) AS content FROM {source} x" for t, source in _SOURCES.items()
)

STAR_RELEASE_SQL = f"""
WITH {CURRENT_CATALOG_CTE},
counts AS (
  SELECT table_name, content, sum(a) AS a, sum(b) AS b FROM (
    SELECT *, 1 AS a, 0 AS b FROM ({with_star(_ROWS)})
    UNION ALL
    SELECT *, 0 AS a, 1 AS b FROM ({with_star(_ROWS, "current_catalog")})
  ) GROUP BY table_name, content
)
SELECT table_name, CAST(sum(a) AS BIGINT) AS rows_before, CAST(sum(b) AS BIGINT) AS rows_after,
       CAST(sum(greatest(a - b, 0)) AS BIGINT) AS removed, CAST(sum(greatest(b - a, 0)) AS BIGINT) AS added
FROM counts GROUP BY table_name"""
