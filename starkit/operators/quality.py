"""Data-quality checks on a star. Each check returns findings, never raises.

A finding is ``(check_name, subject, severity, passed, violations)``: one row per check
and subject, however many rows offend. Every check is one small aggregate; only the
findings, a handful of rows, ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starkit.catalog import BRIDGE_TABLE_OF
from starkit.functions.text import fold
from starkit.operators.joins import orphans
from starkit.operators.model import Star

FINDINGS_SCHEMA = "check_name string, subject string, severity string, passed boolean, violations bigint"

# The bridge columns whose spellings are compared ignoring case (genres are not).
CASE_CHECKED = ("Director", "Actor", "Country")


def finding(violations: DataFrame, check_name: str, subject: str, severity: str) -> DataFrame:
    """Turn a one-row frame with a ``violations`` column into a finding."""
    return violations.select(
        F.lit(check_name).alias("check_name"),
        F.lit(subject).alias("subject"),
        F.lit(severity).alias("severity"),
        (F.col("violations") == 0).alias("passed"),
        F.col("violations").cast("bigint").alias("violations"),
    )


def row_count_check(source: DataFrame, target: DataFrame, subject: str = "fact_titles") -> DataFrame:
    """Error when the target does not have exactly as many rows as the source."""
    signed = source.select(F.lit(1).alias("d")).unionByName(target.select(F.lit(-1).alias("d")))
    v = signed.agg(F.abs(F.coalesce(F.sum("d"), F.lit(0))).alias("violations"))
    return finding(v, "row_count", subject, "error")


def primary_key_check(df: DataFrame, key: str, subject: str) -> DataFrame:
    """Error unless ``key`` is unique and never null: rows minus distinct non-null keys."""
    v = df.agg((F.count(F.lit(1)) - F.count_distinct(F.col(key))).alias("violations"))
    return finding(v, "primary_key", subject, "error")


def foreign_key_check(child: DataFrame, parent: DataFrame, key: str, subject: str, null_safe: bool = False, check_name: str = "foreign_key") -> DataFrame:
    """Error when distinct child keys are missing from the parent; each orphan key counts once."""
    v = orphans(child, parent, key, null_safe=null_safe).agg(F.count(F.lit(1)).alias("violations"))
    return finding(v, check_name, subject, "error")


def not_null_check(df: DataFrame, column: str, subject: str, check_name: str, severity: str = "warning") -> DataFrame:
    """Finding with the number of rows whose ``column`` is null."""
    v = df.agg(F.count_if(F.col(column).isNull()).alias("violations"))
    return finding(v, check_name, subject, severity)


def bridge_orphans_check(star: Star) -> DataFrame:
    """Per bridge, distinct show_ids missing from the fact; here null equals null."""
    out = None
    for member, table in BRIDGE_TABLE_OF.items():
        part = foreign_key_check(
            star.bridge(member), star.fact_titles, "show_id", f"{table}.show_id", null_safe=True, check_name="bridge_orphans"
        )
        out = part if out is None else out.unionByName(part)
    return out


def case_variant_counts(star: Star) -> DataFrame:
    """Exact and case-blind distinct counts of the checked bridge columns, and their difference."""
    out = None
    for member in CASE_CHECKED:
        table = BRIDGE_TABLE_OF[member]
        part = star.bridge(member).agg(
            F.count_distinct(F.col(member)).alias("sensitive"),
            F.count_distinct(fold(member)).alias("insensitive"),
        ).select(
            F.lit(f"{table}.{member}").alias("subject"),
            "sensitive",
            "insensitive",
            (F.col("sensitive") - F.col("insensitive")).alias("violations"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def _colliding_values(star: Star, member: str) -> DataFrame:
    """Distinct non-null values whose lower-cased form another distinct value shares."""
    values = star.bridge(member).select(F.col(member).alias("value")).filter(F.col("value").isNotNull()).distinct()
    groups = (
        values.groupBy(fold("value").alias("folded"))
        .agg(F.count(F.lit(1)).alias("spellings"))
        .filter(F.col("spellings") > 1)
    )
    return values.withColumn("folded", fold("value")).join(groups, "folded", "left_semi")


def case_variant_examples(star: Star, k: int = 4) -> DataFrame:
    """Per checked column, the first ``k`` colliding values by lower-cased form, then value."""
    out = None
    for member in CASE_CHECKED:
        subject = f"{BRIDGE_TABLE_OF[member]}.{member}"
        colliding = _colliding_values(star, member)
        top = colliding.orderBy("folded", "value").limit(k)
        part = top.select(
            F.lit(subject).alias("subject"),
            F.row_number().over(Window.orderBy("folded", "value")).cast("int").alias("rank"),
            "value",
        )
        out = part if out is None else out.unionByName(part)
    return out


def case_variant_groups(star: Star) -> DataFrame:
    """Every group of spellings equal but for case, with its bridge row count."""
    out = None
    for member in CASE_CHECKED:
        subject = f"{BRIDGE_TABLE_OF[member]}.{member}"
        counted = (
            star.bridge(member)
            .filter(F.col(member).isNotNull())
            .groupBy(F.col(member).alias("value"))
            .agg(F.count(F.lit(1)).alias("n"))
        )
        part = (
            counted.groupBy(fold("value").alias("folded"))
            .agg(
                F.count(F.lit(1)).alias("spellings"),
                F.array_sort(F.collect_list("value")).alias("variants"),
                F.sum("n").alias("rows"),
            )
            .filter(F.col("spellings") > 1)
            .select(F.lit(subject).alias("subject"), "folded", "spellings", "variants", F.col("rows").cast("bigint"))
        )
        out = part if out is None else out.unionByName(part)
    return out


def validation_report(source: DataFrame, star: Star) -> DataFrame:
    """Every integrity and case check on a star: thirteen findings."""
    fact = star.fact_titles
    parts = [
        row_count_check(source, fact),
        primary_key_check(fact, "show_id", "fact_titles.show_id"),
        foreign_key_check(fact, star.dim_type, "TypeKey", "fact_titles.TypeKey"),
        foreign_key_check(fact, star.dim_rating, "RatingKey", "fact_titles.RatingKey"),
        foreign_key_check(fact, star.dim_date, "DateKey", "fact_titles.DateKey"),
        not_null_check(fact, "DateKey", "fact_titles.DateKey", "null_date_key"),
        bridge_orphans_check(star),
        case_variant_counts(star).select(
            F.lit("case_variants").alias("check_name"),
            "subject",
            F.lit("info").alias("severity"),
            (F.col("violations") == 0).alias("passed"),
            "violations",
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def verdict(findings: DataFrame) -> DataFrame:
    """Failed errors, failed warnings, and whether the star passes: nothing fatal and no failed error."""
    failed = ~F.col("passed")
    return findings.agg(
        F.count_if(failed & (F.col("severity") == "error")).alias("errors"),
        F.count_if(failed & (F.col("severity") == "warning")).alias("warnings"),
        (F.count_if(failed & F.col("severity").isin("error", "fatal")) == 0).alias("passed"),
    )
