"""Integrity and case checks on the star of the raw catalog of a folder, and the landing check.

Checks run on the star as stored, the form that reports and later consumers read. The first one builds and
publishes it if the catalog has no current star.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.catalog import LANDING_FILE_NAMES
from starkit.operators import quality
from starkit.plans.inputs import raw_titles, saved_star
from starkit.plans.reference_sql import with_star
from starkit.sources.tables import read_source


def check_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Error unless the fact has as many rows as the raw catalog."""
    star = saved_star(spark, folder)
    return quality.row_count_check(raw_titles(spark, folder), star.fact_titles)


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Error unless show_id identifies fact rows."""
    star = saved_star(spark, folder)
    return quality.primary_key_check(star.fact_titles, "show_id", "fact_titles.show_id")


def check_fk_type(spark: SparkSession, folder: str) -> DataFrame:
    star = saved_star(spark, folder)
    return quality.foreign_key_check(star.fact_titles, star.dim_type, "TypeKey", "fact_titles.TypeKey")


def check_fk_rating(spark: SparkSession, folder: str) -> DataFrame:
    star = saved_star(spark, folder)
    return quality.foreign_key_check(star.fact_titles, star.dim_rating, "RatingKey", "fact_titles.RatingKey")


def check_fk_date(spark: SparkSession, folder: str) -> DataFrame:
    star = saved_star(spark, folder)
    return quality.foreign_key_check(star.fact_titles, star.dim_date, "DateKey", "fact_titles.DateKey")


def check_null_date_key(spark: SparkSession, folder: str) -> DataFrame:
    """Warning with the number of titles the calendar cannot place."""
    star = saved_star(spark, folder)
    return quality.not_null_check(star.fact_titles, "DateKey", "fact_titles.DateKey", "null_date_key")


def check_bridge_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Per bridge, show_ids missing from the fact."""
    return quality.bridge_orphans_check(saved_star(spark, folder))


def check_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Exact minus case-blind distinct counts of directors, actors and countries."""
    return quality.case_variant_counts(saved_star(spark, folder))


def case_variant_examples(spark: SparkSession, folder: str) -> DataFrame:
    """The first four values colliding by case, per checked bridge column."""
    return quality.case_variant_examples(saved_star(spark, folder))


def case_variant_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every group of spellings equal but for case."""
    return quality.case_variant_groups(saved_star(spark, folder))


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """All thirteen findings on the star."""
    return quality.validation_report(raw_titles(spark, folder), saved_star(spark, folder))


def validation_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Failed errors and warnings of the findings, and whether the star passes."""
    findings = quality.validation_report(raw_titles(spark, folder), saved_star(spark, folder))
    return quality.verdict(findings)


def landing_files_missing(listing: DataFrame, expected: list[str] = LANDING_FILE_NAMES) -> DataFrame:
    """Per load of a folder listing, the expected file names it lacks.

    Only rows naming an expected file are kept before grouping, so each load carries at
    most ``len(expected)`` names; no pairs of loads and names are formed.
    """
    wanted = F.array(*[F.lit(n) for n in sorted(expected)])
    per_load = listing.groupBy("load_id").agg(
        F.min("folder").alias("folder"),
        F.collect_set(F.when(F.col("file_name").isin(expected), F.col("file_name"))).alias("_present"),
    )
    missing = F.array_sort(F.array_except(wanted, F.col("_present")))
    return per_load.select(
        "load_id",
        "folder",
        F.size(missing).cast("bigint").alias("missing"),
        missing.alias("missing_files"),
        (F.size(missing) == 0).alias("passed"),
    )


def landing_check(spark: SparkSession, folder: str) -> DataFrame:
    """For every load of the landing folder, the missing expected files."""
    return landing_files_missing(read_source(spark, folder, "landing_files"))


# Reference SQL for the queries above, over the source tables registered as views.
def _finding(check: str, subject: str, severity: str, violations: str) -> str:
    return (
        f"SELECT '{check}' AS check_name, '{subject}' AS subject, '{severity}' AS severity, "
        f"v = 0 AS passed, CAST(v AS BIGINT) AS violations FROM (SELECT ({violations}) AS v)"
    )


def _fk(key: str, dim: str) -> str:
    return _finding(
        "foreign_key", f"fact_titles.{key}", "error",
        f"SELECT count(DISTINCT {key}) FROM fact_titles WHERE {key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM {dim})",
    )


def _orphans(table: str) -> str:
    return _finding(
        "bridge_orphans", f"{table}.show_id", "error",
        f"SELECT count(*) FROM (SELECT DISTINCT show_id FROM {table}) b "
        f"WHERE NOT EXISTS (SELECT 1 FROM fact_titles f WHERE f.show_id IS NOT DISTINCT FROM b.show_id)",
    )


_CASE_SUBJECTS = [("bridge_director", "Director"), ("bridge_actor", "Actor"), ("bridge_country", "Country")]

_ROW_COUNT = _finding("row_count", "fact_titles", "error",
                      "abs((SELECT count(*) FROM raw_titles) - (SELECT count(*) FROM fact_titles))")
_PRIMARY_KEY = _finding("primary_key", "fact_titles.show_id", "error",
                        "SELECT count(*) - count(DISTINCT show_id) FROM fact_titles")
_NULL_DATE = _finding("null_date_key", "fact_titles.DateKey", "warning",
                      "SELECT count(*) FILTER (WHERE DateKey IS NULL) FROM fact_titles")
_BRIDGE_ORPHANS = " UNION ALL ".join(_orphans(t) for t in ("bridge_genre", "bridge_country", "bridge_director", "bridge_actor"))
_CASE_VARIANTS = " UNION ALL ".join(
    f"SELECT '{t}.{c}' AS subject, count(DISTINCT {c}) AS sensitive, count(DISTINCT lower({c})) AS insensitive, "
    f"count(DISTINCT {c}) - count(DISTINCT lower({c})) AS violations FROM {t}"
    for t, c in _CASE_SUBJECTS
)
_REPORT = " UNION ALL ".join(
    [_ROW_COUNT, _PRIMARY_KEY, _fk("TypeKey", "dim_type"), _fk("RatingKey", "dim_rating"), _fk("DateKey", "dim_date"),
     _NULL_DATE, _BRIDGE_ORPHANS,
     f"SELECT 'case_variants', subject, 'info', violations = 0, violations FROM ({_CASE_VARIANTS})"]
)

CHECK_ROW_COUNT_SQL = with_star(_ROW_COUNT)
CHECK_PRIMARY_KEY_SQL = with_star(_PRIMARY_KEY)
CHECK_FK_TYPE_SQL = with_star(_fk("TypeKey", "dim_type"))
CHECK_FK_RATING_SQL = with_star(_fk("RatingKey", "dim_rating"))
CHECK_FK_DATE_SQL = with_star(_fk("DateKey", "dim_date"))
CHECK_NULL_DATE_KEY_SQL = with_star(_NULL_DATE)
CHECK_BRIDGE_ORPHANS_SQL = with_star(_BRIDGE_ORPHANS)
CHECK_CASE_VARIANTS_SQL = with_star(_CASE_VARIANTS)
VALIDATION_REPORT_SQL = with_star(_REPORT)
VALIDATION_VERDICT_SQL = with_star(f"""
SELECT count(*) FILTER (WHERE severity = 'error' AND NOT passed) AS errors,
       count(*) FILTER (WHERE severity = 'warning' AND NOT passed) AS warnings,
       count(*) FILTER (WHERE severity = 'error' AND NOT passed) = 0 AS passed
FROM ({_REPORT})""")

_COLLIDING = " UNION ALL ".join(
    f"""SELECT '{t}.{c}' AS subject, value, folded FROM (
      SELECT DISTINCT {c} AS value, lower({c}) AS folded FROM {t} WHERE {c} IS NOT NULL)
    WHERE folded IN (SELECT lower({c}) FROM {t} WHERE {c} IS NOT NULL GROUP BY lower({c}) HAVING count(DISTINCT {c}) > 1)"""
    for t, c in _CASE_SUBJECTS
)
CASE_VARIANT_EXAMPLES_SQL = with_star(f"""
SELECT subject, CAST(row_number() OVER (PARTITION BY subject ORDER BY folded, value) AS INTEGER) AS rank, value
FROM ({_COLLIDING}) QUALIFY rank <= 4""")
CASE_VARIANT_GROUPS_SQL = with_star(" UNION ALL ".join(
    f"""SELECT '{t}.{c}' AS subject, lower({c}) AS folded, count(DISTINCT {c}) AS spellings,
           list(DISTINCT {c} ORDER BY {c}) AS variants, count(*) AS rows
    FROM {t} WHERE {c} IS NOT NULL GROUP BY lower({c}) HAVING count(DISTINCT {c}) > 1"""
    for t, c in _CASE_SUBJECTS
))

_EXPECTED = ", ".join(f"'{n}'" for n in sorted(LANDING_FILE_NAMES))
LANDING_CHECK_SQL = f"""
WITH loads AS (SELECT load_id, min(folder) AS folder FROM landing_files GROUP BY load_id),
expected AS (SELECT unnest([{_EXPECTED}]) AS file_name),
missing AS (
  SELECT l.load_id, e.file_name FROM loads l CROSS JOIN expected e
  WHERE NOT EXISTS (SELECT 1 FROM landing_files f WHERE f.load_id = l.load_id AND f.file_name = e.file_name)
)
SELECT l.load_id, l.folder, count(m.file_name) AS missing,
       coalesce(list(m.file_name ORDER BY m.file_name) FILTER (WHERE m.file_name IS NOT NULL), []) AS missing_files,
       count(m.file_name) = 0 AS passed
FROM loads l LEFT JOIN missing m USING (load_id) GROUP BY l.load_id, l.folder"""
