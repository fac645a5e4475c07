"""End-to-end jobs: load the catalog into a star, validate a stored star, publish CSV, profile.

Each job takes its input and output locations as arguments. A stored star is replaced as a
whole on a rerun, when its new version is complete, and intermediate tables go to a fresh folder under the session's
shared checkpoint folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.catalog import (
    CLEAN_TITLES_SCHEMA, RAW_TITLES_SCHEMA, SOURCE_DATASET, STAR_SCHEMAS, STAR_TABLES, TITLE_CATALOG,
)
from starkit.operators import profile, quality, reports
from starkit.operators.clean import clean_titles, fill_defaults
from starkit.operators.model import Star, build_star, save_star
from starkit.plans.checks import VALIDATION_REPORT_SQL
from starkit.plans.inputs import catalog_star
from starkit.plans.modelling import STAR_BUILD_SQL
from starkit.plans.reference_sql import with_star
from starkit.session import run_folder
from starkit.sources.csv import read_csv, write_csv
from starkit.sources.tables import conform, materialize, read_parquet, write_parquet
from starkit.sources.versions import commit_version, current_version, new_version


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_star(spark: SparkSession, folder: str) -> Star:
    """Load the star stored under ``folder``, in its current version, with its declared schemas."""
    at = current_version(spark, folder)
    return Star(**{n: read_parquet(spark, f"{at}/{n}", STAR_SCHEMAS[n]) for n in STAR_TABLES})


def write_star(star: Star, folder: str) -> None:
    """Store the eight star tables under ``folder`` as its new current version."""
    version = new_version(folder)
    save_star(star, version)
    commit_version(star.fact_titles.sparkSession, folder, version)


def load_catalog(raw: DataFrame, out: str) -> DataFrame:
    """The load job: profile, clean, build and write the star under ``out``.

    ``raw`` must carry the raw catalog's declared schema. The star and its null profile before and
    after filling (``null_profile``) become the current version of ``out`` once they are complete;
    until then readers see the earlier star. Returns one row per star table with the number of rows written.
    """
    spark = raw.sparkSession
    raw = conform(raw, RAW_TITLES_SCHEMA)
    stages = {"raw": raw, "filled": fill_defaults(raw, TITLE_CATALOG.fill_labels)}
    version = new_version(out)
    write_parquet(profile.null_profile(stages), f"{version}/null_profile")
    save_star(build_star(clean_titles(raw, TITLE_CATALOG), run_folder(spark, "load_catalog"), TITLE_CATALOG), version)
    commit_version(spark, out, version)
    return reports.table_sizes(read_star(spark, out).tables())


def catalog_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the load job on the raw catalog of ``folder`` into a fresh output folder."""
    raw = read_parquet(spark, f"{folder.rstrip('/')}/raw_titles.parquet", RAW_TITLES_SCHEMA)
    return load_catalog(raw, run_folder(spark, "catalog_load"))


@dataclass(frozen=True)
class Validation:
    """Outcome of the validation job: findings, the verdict and where figures went."""

    findings: DataFrame
    verdict: DataFrame
    figures: str | None


def dataset_missing(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds no data file (or does not exist); lists paths only."""
    try:
        listing = (
            spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path")
        )
        names = listing.filter(~F.regexp_extract("path", r"([^/]+)$", 1).rlike(r"^[._]"))
        return names.limit(1).count() == 0
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return True
        raise


def validate_catalog(spark: SparkSession, source: str, star_folder: str, figures: str | None = None) -> Validation:
    """The validation job over a stored source catalog and the star stored under ``star_folder``.

    First checks that all nine datasets exist; if any is missing, the findings are one
    fatal row per missing dataset and nothing else runs. Otherwise every table is read
    with its declared schema and all thirteen checks run on the tables as stored. When
    ``figures`` is given, the report figures and the verdict are written there.
    """
    at = current_version(spark, star_folder)
    paths = {SOURCE_DATASET: source, **{n: f"{at}/{n}" for n in STAR_TABLES}}
    missing = [n for n, p in paths.items() if dataset_missing(spark, p)]
    if missing:
        findings = spark.createDataFrame(
            [("tables_present", n, "fatal", False, 1) for n in missing], quality.FINDINGS_SCHEMA
        )
        return Validation(findings, quality.verdict(findings), None)
    source_df = read_parquet(spark, source, RAW_TITLES_SCHEMA)
    star = read_star(spark, star_folder)
    findings = quality.validation_report(source_df, star)
    verdict = quality.verdict(findings)
    if figures:
        for name, df in {
            "titles_by_year": reports.titles_by_year(star),
            "top_genres": reports.top_genres(star),
            "titles_by_rating": reports.titles_by_rating(star),
            "titles_by_type": reports.titles_by_type(star),
            "reconciliation_summary": reports.reconciliation_summary(star),
            "findings": findings,
            "verdict": verdict,
        }.items():
            write_parquet(df, f"{figures}/{name}")
    return Validation(findings, verdict, figures)


def catalog_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw catalog of ``folder`` into a star, then validate the stored star."""
    out = run_folder(spark, "catalog_validation")
    load_catalog(read_parquet(spark, f"{folder.rstrip('/')}/raw_titles.parquet", RAW_TITLES_SCHEMA), f"{out}/star")
    result = validate_catalog(spark, f"{folder.rstrip('/')}/raw_titles.parquet", f"{out}/star", f"{out}/figures")
    return result.findings


def same_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row, ``same``: true when two tables hold the same rows as multisets.

    Rows of one count up and rows of the other down, so each row is shuffled once.
    """
    signed = a.withColumn("_sign", F.lit(1)).unionByName(b.withColumn("_sign", F.lit(-1)))
    counts = signed.groupBy(*a.columns).agg(F.sum("_sign").alias("_more")).filter("_more <> 0")
    return counts.agg((F.count(F.lit(1)) == 0).alias("same"))


def star_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Store the eight star tables, load them back by name, compare with what was written."""
    star = catalog_star(spark, folder, "star_roundtrip")
    stored = run_folder(spark, "star_roundtrip")
    write_star(star, stored)
    back = read_star(spark, stored)
    written = star.tables()
    parts = []
    for name, df in back.tables().items():
        rows = df.agg(F.count(F.lit(1)).alias("rows"))
        same = same_rows(conform(written[name], STAR_SCHEMAS[name]), df)
        parts.append(reports.side_by_side(rows, same).select(F.lit(name).alias("table_name"), "rows", "same"))
    return _union(parts)


def export_star_csv(star: Star, folder: str) -> DataFrame:
    """Publish the star tables as headed UTF-8 CSV with a byte-order mark under ``folder/<table>``.

    Earlier files of the same table are replaced. Returns the rows written per table.
    """
    for name, df in star.tables().items():
        write_csv(conform(df, STAR_SCHEMAS[name]), f"{folder}/{name}")
    return reports.table_sizes(star.tables())


def read_star_csv(spark: SparkSession, folder: str) -> Star:
    """Load a star published by :func:`export_star_csv`, values exactly as written."""
    return Star(
        **{n: read_csv(spark, f"{folder}/{n}", STAR_SCHEMAS[n], missing_tokens=None) for n in STAR_TABLES}
    )


def star_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star of the raw catalog of ``folder`` as CSV; rows written per table."""
    work = run_folder(spark, "star_csv_export")
    clean = materialize(clean_catalog_of(spark, folder), f"{work}/clean_titles", CLEAN_TITLES_SCHEMA)
    star = save_star(build_star(clean, work, TITLE_CATALOG), f"{work}/star")
    return export_star_csv(star, f"{work}/csv")


def clean_catalog_of(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_parquet(spark, f"{folder.rstrip('/')}/raw_titles.parquet", RAW_TITLES_SCHEMA)
    return clean_titles(raw, TITLE_CATALOG)


def read_catalog_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog delivered as a headed, multi-line CSV export into the raw schema."""
    return read_csv(spark, path, RAW_TITLES_SCHEMA, multi_line=True)


# Reference SQL for the jobs above: what each returns, over the source tables as views.
CATALOG_LOAD_SQL = STAR_BUILD_SQL
STAR_CSV_EXPORT_SQL = STAR_BUILD_SQL
CATALOG_VALIDATION_SQL = VALIDATION_REPORT_SQL
STAR_ROUNDTRIP_SQL = with_star(
    " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS rows, true AS same FROM {t}" for t in STAR_TABLES)
)
