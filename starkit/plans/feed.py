"""Change-feed queries: quarantine, late arrivals, the merge, its metrics and the updated star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starkit.catalog import RAW_TITLES_SCHEMA, TITLE_CATALOG
from starkit.operators import changes, reports
from starkit.operators.clean import clean_titles
from starkit.plans.inputs import raw_titles, star_of
from starkit.plans.reference_sql import strip_sql, star_sql
from starkit.plans.reporting import RECONCILIATION_SELECT
from starkit.session import run_folder
from starkit.sources.tables import materialize, read_parquet, read_source, write_parquet
from starkit.sources.versions import commit_version, current_version, new_version


def _updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, "title_updates")


def rejected_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Changes whose operation is missing or unknown, with the reason."""
    return changes.rejected_changes(_updates(spark, folder))


def late_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Valid changes that arrived after a newer change of the same title."""
    return changes.late_changes(_updates(spark, folder))


def upsert_catalog(raw: DataFrame, updates: DataFrame, out: str) -> DataFrame:
    """Merge the change feed into the catalog and make the result the current version of ``out``.

    A version holds ``winners`` (the winning change per title), ``rejected`` (changes that cannot be
    applied) and ``catalog``, which is returned read back. ``raw`` may be the catalog stored in ``out``
    itself (:func:`stored_catalog`). Merging the same changes into the result again yields
    the same catalog: winning upserts replace their titles by the same image and winning
    deletes find nothing left to delete.
    """
    version = new_version(out)
    write_parquet(changes.rejected_changes(updates), f"{version}/rejected")
    won = materialize(changes.winners(updates), f"{version}/winners")
    merged = materialize(changes.apply_winners(raw, won), f"{version}/catalog", RAW_TITLES_SCHEMA)
    commit_version(raw.sparkSession, out, version)
    return merged


def stored_catalog(spark: SparkSession, out: str) -> DataFrame:
    """The catalog as the latest complete merge into ``out`` left it."""
    return read_parquet(spark, f"{current_version(spark, out)}/catalog", RAW_TITLES_SCHEMA)


def current_catalog(spark: SparkSession, folder: str, job: str) -> DataFrame:
    return upsert_catalog(raw_titles(spark, folder), _updates(spark, folder), run_folder(spark, job))


def catalog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog after the latest valid change of each title replaced or deleted it."""
    return current_catalog(spark, folder, "catalog_upsert")


def upsert_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Titles inserted, updated, deleted, unchanged, and deletes of unknown titles."""
    return changes.merge_summary(raw_titles(spark, folder), changes.winners(_updates(spark, folder)))


def updated_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """The fourteen control totals of the star rebuilt from the updated catalog."""
    current = current_catalog(spark, folder, "updated_reconciliation")
    star = star_of(clean_titles(current, TITLE_CATALOG), "updated_reconciliation")
    return reports.reconciliation_summary(star)


def title_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every title, so that the catalog of any past moment can be read from one table."""
    counted = materialize(changes.counted_changes(_updates(spark, folder)), run_folder(spark, "title_history"))
    return changes.title_versions(raw_titles(spark, folder), counted)


# Reference SQL for the queries above, over the source tables registered as views.
OP_SQL = f"lower({strip_sql('op')})"

REJECTED_UPDATES_SQL = f"""
SELECT DISTINCT change_id, show_id, op,
       CASE WHEN op IS NULL OR {strip_sql('op')} = '' THEN 'missing op' ELSE 'unknown op' END AS reason
FROM title_updates WHERE {OP_SQL} IS NULL OR {OP_SQL} NOT IN ('upsert', 'delete')"""

_VALID = f"valid AS (SELECT DISTINCT * FROM title_updates WHERE {OP_SQL} IN ('upsert', 'delete'))"

LATE_UPDATES_SQL = f"""
WITH {_VALID}
SELECT c.change_id, c.show_id, c.changed_at, c.ingested_at, count(*) AS newer
FROM valid c JOIN valid d
  ON d.show_id = c.show_id AND d.ingested_at < c.ingested_at
 AND (d.changed_at > c.changed_at OR (d.changed_at = c.changed_at AND d.change_id > c.change_id))
GROUP BY c.change_id, c.show_id, c.changed_at, c.ingested_at"""

_WINNERS = f"""{_VALID},
winners AS (
  SELECT *, {OP_SQL} AS op_key FROM valid
  QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY changed_at DESC, change_id DESC) = 1
)"""

CURRENT_CATALOG_CTE = f"""{_WINNERS},
current_catalog AS (
  SELECT * FROM raw_titles WHERE show_id NOT IN (SELECT show_id FROM winners)
  UNION ALL
  SELECT show_id, type, title, director, "cast", country, date_added, release_year, rating, duration,
         listed_in, description
  FROM winners WHERE op_key = 'upsert'
)"""

CATALOG_UPSERT_SQL = f"WITH {CURRENT_CATALOG_CTE}\nSELECT * FROM current_catalog"

UPSERT_SUMMARY_SQL = f"""
WITH {_WINNERS},
known AS (SELECT DISTINCT show_id FROM raw_titles),
both_sides AS (
  SELECT k.show_id IS NOT NULL AS is_known, w.op_key
  FROM known k FULL JOIN winners w ON k.show_id = w.show_id
)
SELECT metric, CAST(value AS BIGINT) AS value FROM (
  SELECT count(*) FILTER (WHERE op_key = 'upsert' AND NOT is_known) AS inserted,
         count(*) FILTER (WHERE op_key = 'upsert' AND is_known) AS updated,
         count(*) FILTER (WHERE op_key = 'delete' AND is_known) AS deleted,
         count(*) FILTER (WHERE op_key = 'delete' AND NOT is_known) AS missing_deletes,
         count(*) FILTER (WHERE op_key IS NULL AND is_known) AS unchanged
  FROM both_sides
) UNPIVOT (value FOR metric IN (inserted, updated, deleted, missing_deletes, unchanged))"""

UPDATED_RECONCILIATION_SQL = f"WITH {CURRENT_CATALOG_CTE},\n{star_sql('current_catalog')}\n{RECONCILIATION_SELECT}"

_IMAGE = 'type, title, director, "cast", country, date_added, release_year, rating, duration, listed_in, description'

TITLE_HISTORY_SQL = f"""
WITH {_VALID},
counted AS (
  SELECT *, {OP_SQL} AS op_key FROM valid
  QUALIFY row_number() OVER (PARTITION BY show_id, changed_at ORDER BY change_id DESC) = 1
),
spans AS (SELECT *, lead(changed_at) OVER (PARTITION BY show_id ORDER BY changed_at) AS valid_to FROM counted)
SELECT show_id, {_IMAGE}, NULL AS valid_from, valid_to
FROM raw_titles LEFT JOIN (SELECT show_id, min(changed_at) AS valid_to FROM counted GROUP BY show_id) USING (show_id)
UNION ALL
SELECT show_id, {_IMAGE}, changed_at, valid_to FROM spans WHERE op_key = 'upsert'"""
