"""Deliveries that land as CSV texts: check that they parse, validate each by itself, import the good ones.

A delivery is small and there are many, so every step works on all loads at once, with load_id as part of each key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.catalog import BRIDGE_TABLE_OF, LANDING_FILE_NAMES
from starkit.functions.text import fold
from starkit.operators.model import calendar, numbered_labels
from starkit.operators.quality import CASE_CHECKED
from starkit.session import run_folder
from starkit.sources.landed import landed_rows, parsed_files
from starkit.sources.tables import materialize, read_source, write_parquet

# The thirteen checks on a delivered star: name, subject, severity.
CHECKS = [
    ("row_count", "fact_titles", "error"), ("primary_key", "fact_titles.show_id", "error"),
    *(("foreign_key", f"fact_titles.{key}", "error") for key in ("TypeKey", "RatingKey", "DateKey")),
    ("null_date_key", "fact_titles.DateKey", "warning"),
    *(("bridge_orphans", f"{table}.show_id", "error") for table in BRIDGE_TABLE_OF.values()),
    *(("case_variants", f"{BRIDGE_TABLE_OF[m]}.{m}", "info") for m in CASE_CHECKED),
]
FINDING = ["load_id", "check_name", "subject", "severity", "passed", "violations"]


def _parsed(spark: SparkSession, folder: str, job: str) -> tuple[DataFrame, DataFrame]:
    """All landed files, and the expected ones parsed and stored."""
    landed = read_source(spark, folder, "landing_texts")
    return landed, materialize(parsed_files(landed), f"{run_folder(spark, job)}/parsed")


def unusable_files(landed: DataFrame, parsed: DataFrame) -> DataFrame:
    """Fatal findings: one per missing file of a load or, if none is missing, one per file that doesn't parse."""
    expected = F.array(*map(F.lit, LANDING_FILE_NAMES))
    per_load = landed.select("load_id").distinct().join(
        parsed.groupBy("load_id").agg(
            F.collect_set("file_name").alias("present"),
            F.collect_set(F.when(F.col("status") != "ok", F.col("file_name"))).alias("unreadable"),
        ),
        "load_id", "left",
    )
    missing = F.array_except(expected, F.coalesce("present", F.array().cast("array<string>")))
    found = F.when(F.size(missing) > 0, F.struct(F.lit("tables_present").alias("check_name"), missing.alias("files"))).otherwise(
        F.struct(F.lit("file_readable").alias("check_name"), F.col("unreadable").alias("files"))
    )
    return per_load.withColumn("found", found).select(
        "load_id", "found.check_name", F.explode("found.files").alias("subject"), F.lit("fatal").alias("severity"),
        F.lit(False).alias("passed"), F.lit(1).cast("bigint").alias("violations"),
    )


def star_findings(parsed: DataFrame) -> DataFrame:
    """The thirteen findings for each load of ``parsed``, whose files must all be there and parse."""
    fact = landed_rows(parsed, "fact_titles.csv")

    def violations(rows: DataFrame, value: F.Column, check: str, subject: str) -> DataFrame:
        counts = rows.groupBy("load_id").agg(value.cast("bigint").alias("found"))
        return counts.select("load_id", F.lit(check).alias("check_name"), F.lit(subject).alias("subject"), "found")

    def unknown(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
        a, b = child.select("load_id", column).distinct(), parent.select(F.col("load_id").alias("_load"), F.col(column).alias("_key"))
        return a.join(b, (F.col("load_id") == F.col("_load")) & F.col(column).eqNullSafe(F.col("_key")), "left_anti")

    more = F.when(F.col("file_name") == "catalog.csv", F.col("rows")).when(F.col("file_name") == "fact_titles.csv", -F.col("rows"))
    parts = [
        violations(parsed, F.abs(F.sum(more)), "row_count", "fact_titles"),
        violations(fact, F.count(F.lit(1)) - F.count_distinct("show_id"), "primary_key", "fact_titles.show_id"),
        violations(fact, F.count_if(F.col("DateKey").isNull()), "null_date_key", "fact_titles.DateKey"),
    ]
    for key, name in (("TypeKey", "dim_type.csv"), ("RatingKey", "dim_rating.csv"), ("DateKey", "dim_date.csv")):
        lost = unknown(fact.filter(F.col(key).isNotNull()), landed_rows(parsed, name), key)
        parts.append(violations(lost, F.count(F.lit(1)), "foreign_key", f"fact_titles.{key}"))
    for member, table in BRIDGE_TABLE_OF.items():
        rows = landed_rows(parsed, f"{table}.csv")
        parts.append(violations(unknown(rows, fact, "show_id"), F.count(F.lit(1)), "bridge_orphans", f"{table}.show_id"))
        if member in CASE_CHECKED:
            extra = F.count_distinct(member) - F.count_distinct(fold(member))
            parts.append(violations(rows, extra, "case_variants", f"{table}.{member}"))
    checks = F.array(*(F.struct(*(F.lit(v).alias(n) for v, n in zip(c, FINDING[1:4]))) for c in CHECKS))
    asked = parsed.select("load_id").distinct().select("load_id", F.explode(checks).alias("c")).select("load_id", "c.*")
    count = F.coalesce("found", F.lit(0)).cast("bigint")
    return asked.join(reduce(DataFrame.unionByName, parts), ["load_id", "check_name", "subject"], "left").select(
        *FINDING[:4], (count == 0).alias("passed"), count.alias("violations")
    )


def validate_loads(landed: DataFrame, parsed: DataFrame, out: str) -> DataFrame:
    """All findings of all loads; writes them to ``out/findings`` and a verdict per load to ``out/verdicts``."""
    unusable = materialize(unusable_files(landed, parsed), f"{out}/unusable")
    usable = parsed.join(unusable.select("load_id").distinct(), "load_id", "left_anti")
    findings = materialize(unusable.unionByName(star_findings(usable)), f"{out}/findings")

    def failed(*severities: str) -> F.Column:
        return F.count_if(~F.col("passed") & F.col("severity").isin(*severities))

    write_parquet(findings.groupBy("load_id").agg(
        failed("error").alias("errors"), failed("warning").alias("warnings"), (failed("error", "fatal") == 0).alias("passed")
    ), f"{out}/verdicts")
    return findings


def import_loads(landed: DataFrame, parsed: DataFrame, out: str) -> DataFrame:
    """Put the loads that pass into one star under ``out`` and return its fact table.

    Each load numbered its types and ratings for itself; they get common keys through their texts. Loads with failed
    findings, or with a key that names two labels, are listed in ``out/set_aside`` with the reasons.
    """
    spark = landed.sparkSession
    findings = validate_loads(landed, parsed, out)
    reasons = findings.filter("not passed and severity in ('fatal', 'error')").select(
        "load_id", F.concat_ws(" ", "check_name", "subject").alias("reason")
    )
    for key, name in (("TypeKey", "dim_type.csv"), ("RatingKey", "dim_rating.csv")):
        keys = landed_rows(parsed, name).filter(F.col(key).isNotNull()).groupBy("load_id", key).count()
        reasons = reasons.unionByName(keys.filter("count > 1").select("load_id", F.lit(f"repeated key {name}").alias("reason")))
    write_parquet(reasons.groupBy("load_id").agg(F.array_sort(F.collect_set("reason")).alias("reasons")), f"{out}/set_aside")
    taken = parsed.join(spark.read.parquet(f"{out}/set_aside").select("load_id"), "load_id", "left_anti")

    fact = landed_rows(taken, "fact_titles.csv")
    for column, key in (("type", "TypeKey"), ("rating", "RatingKey")):
        delivered = landed_rows(taken, f"dim_{column}.csv")
        common = materialize(numbered_labels(delivered, [column]).select(F.col("number").alias(key), F.col("value").alias(column)), f"{out}/dim_{column}")
        texts = delivered.select("load_id", F.col(key).alias("_own"), F.col(column).alias("_text")).filter("_own is not null")
        own = texts.join(common, F.col("_text").eqNullSafe(F.col(column))).select("load_id", "_own", F.col(key).alias("_common"))
        fact = fact.withColumnRenamed(key, "_own").join(own, ["load_id", "_own"], "left").withColumnRenamed("_common", key).drop("_own")
    write_parquet(calendar(landed_rows(taken, "dim_date.csv"), "Date"), f"{out}/dim_date")
    for table in BRIDGE_TABLE_OF.values():
        write_parquet(landed_rows(taken, f"{table}.csv"), f"{out}/{table}")
    columns = ["load_id", "show_id", "title", "release_year", "duration", "description", "TypeKey", "RatingKey", "DateKey"]
    return materialize(fact.select(columns), f"{out}/fact_titles")


def landing_parse_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each expected file of each load parses as the table its name promises."""
    return parsed_files(read_source(spark, folder, "landing_texts")).drop("records")


def landing_validation(spark: SparkSession, folder: str) -> DataFrame:
    """The findings of every load: files missing, files that don't parse, or all checks on the delivered star."""
    landed, parsed = _parsed(spark, folder, "landing_validation")
    return validate_loads(landed, parsed, run_folder(spark, "landing_validation"))


def landing_import(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table of one star made of all loads that pass validation."""
    landed, parsed = _parsed(spark, folder, "landing_import")
    return import_loads(landed, parsed, run_folder(spark, "landing_import"))
