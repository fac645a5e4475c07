"""A stored star that follows the change feed: each batch writes only the rows of the titles it changes.

Every committed version of the store holds one batch: new fact and bridge rows, the titles it
touched, and the complete (small) labels and calendar. A title's rows count if no later batch touched it, so
readers put the batches together and no row is ever rewritten. Keys of types and ratings stay as first given.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starkit.catalog import BRIDGE_TABLE_OF, RAW_TITLE_COLUMNS, STAR_SCHEMAS, TITLE_CATALOG
from starkit.operators import changes
from starkit.operators.clean import clean_titles
from starkit.operators.model import Star, bridge, calendar, dimension, fact, numbered_labels
from starkit.plans.feed import CURRENT_CATALOG_CTE, OP_SQL
from starkit.plans.inputs import raw_titles
from starkit.plans.reference_sql import clean_sql, star_sql, with_star
from starkit.session import run_folder
from starkit.sources.tables import conform, materialize, read_source, write_parquet
from starkit.sources.versions import commit_version, committed_versions, new_version

# Rows are stored with the title's id as delivered, since cleaning may give two titles one show_id.
# As bytes it passes the cleaning unchanged.
KEYED = replace(TITLE_CATALOG, key="_id")
TOUCHED = "source_id binary, changed_at timestamp, change_id long"


def _clean(titles: DataFrame) -> DataFrame:
    clean = clean_titles(titles.withColumn("source_id", F.col("show_id").cast("binary")))
    return clean.withColumn("_id", F.struct("source_id", "show_id"))


def _write_batch(clean: DataFrame, labels: DataFrame, days: DataFrame, touched: DataFrame, version: str) -> None:
    write_parquet(touched, f"{version}/touched")
    labels = materialize(labels, f"{version}/labels")
    write_parquet(calendar(days, "Date"), f"{version}/dim_date")
    rows = fact(clean, dimension(labels, "type", "TypeKey"), dimension(labels, "rating", "RatingKey"), KEYED)
    write_parquet(rows.select("_id.*", "*").drop("_id"), f"{version}/fact_titles")
    for member in BRIDGE_TABLE_OF:
        rows = bridge(clean, "_id", TITLE_CATALOG.bridge(member))
        write_parquet(rows.select("_id.*", member), f"{version}/{BRIDGE_TABLE_OF[member]}")


def start_star(raw: DataFrame, out: str) -> None:
    """Store the star of a catalog in ``out`` as the first batch; ``out`` must hold no star yet."""
    spark, version = raw.sparkSession, new_version(out)
    clean = materialize(_clean(raw), run_folder(spark, "start_star"))
    days = clean.select(F.col("date_added").alias("Date"))
    _write_batch(clean, numbered_labels(clean, ["type", "rating"]), days, spark.createDataFrame([], TOUCHED), version)
    commit_version(spark, out, version)


def refresh_star(updates: DataFrame, out: str) -> None:
    """Apply one batch of changes to the star stored in ``out``.

    Batches come in order of arrival and may have any size. A change older than one already applied to
    its title is passed over, as is one delivered again, so a batch may be repeated after a failure.
    """
    spark, version = updates.sparkSession, new_version(out)
    earlier = committed_versions(spark, out)
    applied = spark.read.schema(TOUCHED).parquet(*(f"{v}/touched" for v in earlier)).groupBy("source_id").agg(
        F.max(F.struct("changed_at", "change_id")).alias("_applied")
    )
    won = changes.winners(updates).withColumn("source_id", F.col("show_id").cast("binary"))
    won = won.join(applied, "source_id", "left").filter(
        F.col("_applied").isNull() | (F.struct("changed_at", "change_id") > F.col("_applied"))
    )
    won = materialize(won.drop("_applied"), run_folder(spark, "refresh_star"))
    clean = _clean(won.filter("op_key = 'upsert'").select(RAW_TITLE_COLUMNS))
    labels = spark.read.parquet(f"{earlier[-1]}/labels")
    days = spark.read.parquet(f"{earlier[-1]}/dim_date").select("Date").union(clean.select("date_added"))
    _write_batch(clean, labels.unionByName(_new_labels(updates, labels)), days, won.select("source_id", "changed_at", "change_id"), version)
    commit_version(spark, out, version)


def _new_labels(updates: DataFrame, labels: DataFrame) -> DataFrame:
    """Types and ratings that valid upserts deliver for the first time, numbered on in order of arrival."""
    upserts = changes.valid_changes(updates).filter("op_key = 'upsert'")
    clean = clean_titles(upserts.select(*RAW_TITLE_COLUMNS, "ingested_at", "change_id"))
    pairs = F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in ("type", "rating")))
    found = (
        clean.select("ingested_at", "change_id", F.explode(pairs).alias("_pair"))
        .groupBy("_pair.column", "_pair.value").agg(F.min(F.struct("ingested_at", "change_id")).alias("first"))
    )
    known = labels.select(F.col("column").alias("_column"), F.col("value").alias("_value"))
    new = found.join(known, (F.col("column") == F.col("_column")) & F.col("value").eqNullSafe(F.col("_value")), "left_anti")
    last = labels.groupBy("column").agg(F.max("number").alias("last"))
    place = F.row_number().over(Window.partitionBy("column").orderBy("first"))
    return new.withColumn("place", place).join(last, "column", "left").select(
        "column", "value", (F.coalesce("last", F.lit(0)) + F.col("place")).alias("number")
    )


def refreshed_star(spark: SparkSession, out: str) -> Star:
    """The star in ``out`` as the latest complete batch left it."""
    versions = committed_versions(spark, out)

    def stored(table: str) -> DataFrame:
        parts = (spark.read.parquet(f"{v}/{table}").withColumn("_batch", F.lit(k)) for k, v in enumerate(versions))
        return reduce(DataFrame.unionByName, parts)

    latest = stored("touched").groupBy("source_id").agg(F.max("_batch").alias("_latest"))

    def current(table: str) -> DataFrame:
        rows = stored(table).join(latest, "source_id", "left").filter(F.col("_batch") == F.coalesce("_latest", F.lit(0)))
        return conform(rows, STAR_SCHEMAS[table])

    labels = spark.read.parquet(f"{versions[-1]}/labels")
    return Star(
        dim_type=dimension(labels, "type", "TypeKey"),
        dim_rating=dimension(labels, "rating", "RatingKey"),
        dim_date=spark.read.parquet(f"{versions[-1]}/dim_date"),
        **{t: current(t) for t in ("fact_titles", *BRIDGE_TABLE_OF.values())},
    )


def star_rows(star: Star) -> DataFrame:
    """Fact and bridge rows in one table: ``table_name, show_id, value, TypeKey, RatingKey, DateKey``."""
    keys = ["TypeKey", "RatingKey", "DateKey"]
    rows = star.fact_titles.select(F.lit("fact_titles").alias("table_name"), "show_id", F.col("title").alias("value"), *keys)
    for member, table in BRIDGE_TABLE_OF.items():
        rows = rows.unionByName(
            star.bridge(member).select(F.lit(table).alias("table_name"), "show_id", F.col(member).alias("value")),
            allowMissingColumns=True,
        )
    return rows


def incremental_star_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Store the raw catalog's star, refresh it from the change feed, and return its fact and bridge rows."""
    out = run_folder(spark, "incremental_star_refresh")
    start_star(raw_titles(spark, folder), out)
    refresh_star(read_source(spark, folder, "title_updates"), out)
    return star_rows(refreshed_star(spark, out))


# Reference SQL: the star of the current catalog, with keys from the first star and, after them, in order of arrival.
def _keys_sql(column: str, key: str) -> str:
    return f"""{column}_keys AS (
  WITH first AS ({with_star(f"SELECT {key}, {column} FROM dim_{column}")}),
  new AS (
    SELECT {column}, min((ingested_at, change_id)) AS arrival FROM delivered d
    WHERE NOT EXISTS (SELECT 1 FROM first f WHERE f.{column} IS NOT DISTINCT FROM d.{column}) GROUP BY {column}
  )
  SELECT {key}, {column} FROM first UNION ALL
  SELECT (SELECT coalesce(max({key}), 0) FROM first) + row_number() OVER (ORDER BY arrival), {column} FROM new
)"""


INCREMENTAL_STAR_REFRESH_SQL = f"""
WITH {CURRENT_CATALOG_CTE},
upserts AS (SELECT * REPLACE (CAST(change_id AS VARCHAR) AS show_id) FROM valid WHERE {OP_SQL} = 'upsert'),
delivered AS (
  SELECT u.ingested_at, u.change_id, c.type, c.rating
  FROM (WITH {clean_sql("upserts")} SELECT * FROM clean) c JOIN upserts u USING (show_id)
),
{_keys_sql("type", "TypeKey")},
{_keys_sql("rating", "RatingKey")},
{star_sql("current_catalog")}
SELECT 'fact_titles' AS table_name, show_id, title AS value, CAST(tk.TypeKey AS INTEGER) AS TypeKey,
       CAST(rk.RatingKey AS INTEGER) AS RatingKey, DateKey
FROM fact_titles f JOIN dim_type t USING (TypeKey) JOIN dim_rating r USING (RatingKey)
JOIN type_keys tk ON tk.type IS NOT DISTINCT FROM t.type JOIN rating_keys rk ON rk.rating IS NOT DISTINCT FROM r.rating
""" + "".join(
    f"UNION ALL SELECT '{table}', show_id, {member}, NULL, NULL, NULL FROM {table}\n" for member, table in BRIDGE_TABLE_OF.items()
)
