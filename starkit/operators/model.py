"""Dimensional modelling: bridges, keyed dimensions, the calendar, the fact and the star.

The fact and the bridges grow with the catalog and are only ever produced by narrow
operators (projection, explode) plus broadcast lookups into dimensions whose size is
checked. The dimensions are small by nature (distinct labels, days in a span) and are
written once per build so that every later lookup reads the same keys.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkit.catalog import STAR_SCHEMAS, STAR_TABLES, TITLE_CATALOG, BridgeSpec, CatalogSpec
from starkit.functions.dates import calendar_columns, date_key
from starkit.functions.text import blank_to_null, strip
from starkit.operators.joins import lookup
from starkit.sources.tables import conform, materialize


def _parts(spec: BridgeSpec) -> Column:
    pattern = "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in spec.separator)
    return F.split(F.col(spec.source), pattern)


def members(spec: BridgeSpec) -> Column:
    """The members of a separated list column as an array; empty ones are still in it."""
    return F.transform(_parts(spec), strip) if spec.strip else _parts(spec)


def bridge(df: DataFrame, key: str, spec: BridgeSpec) -> DataFrame:
    """One row per member of a separated list column.

    Without ``drop_empty`` an empty member, or a null list, gives one row with a null
    member; with it, empty members give no row. Members repeated in a list stay repeated.
    """
    parts = _parts(spec)
    if spec.drop_empty:
        exploded = df.select(F.col(key), F.explode(parts).alias("_m"))
        member = strip("_m") if spec.strip else F.col("_m")
        return exploded.select(F.col(key), member.alias(spec.name)).filter(F.col(spec.name) != "")
    exploded = df.select(F.col(key), F.explode_outer(parts).alias("_m"))
    member = strip("_m") if spec.strip else F.col("_m")
    return exploded.select(F.col(key), blank_to_null(member).alias(spec.name))


def date_bounds(df: DataFrame, column: str) -> DataFrame:
    """First and last non-null date, the number of days they span and the dated rows."""
    lo, hi = F.min(column), F.max(column)
    return df.agg(
        lo.alias("first_date"),
        hi.alias("last_date"),
        (F.datediff(hi, lo) + 1).cast("int").alias("days"),
        F.count(F.col(column)).alias("dated"),
    )


def date_spine(df: DataFrame, column: str) -> DataFrame:
    """One row per day from the earliest to the latest date, inclusive; empty without dates."""
    bounds = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).filter(F.col("lo").isNotNull())
    return bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("Date"))


def calendar(df: DataFrame, column: str) -> DataFrame:
    """The gap-free calendar dimension over the span of a date column."""
    return date_spine(df, column).select(*calendar_columns("Date"))


def numbered_labels(df: DataFrame, columns: list[str]) -> DataFrame:
    """The distinct values of several columns, found in one pass: ``column, value, number``.

    Values are text, numbered 1..N per column in code-point order, null last. The columns of a dimension
    hold labels, few however long the table is; only those are sorted.
    """
    pairs = F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns))
    found = df.select(F.explode(pairs).alias("_pair")).select("_pair.*").distinct()
    order = Window.partitionBy("column").orderBy(F.col("value").asc_nulls_last())
    return found.withColumn("number", F.row_number().over(order))


def dimension(labels: DataFrame, column: str, key: str) -> DataFrame:
    """One column's labels as a keyed dimension: (key, column)."""
    return labels.filter(F.col("column") == column).select(F.col("number").alias(key), F.col("value").alias(column))


class Star:
    """The eight tables of the title star, as attributes.

    A table may be given as a function that builds it; the function runs when the table is first
    used, so a report pays only for the tables it reads.
    """

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]):
        self._tables = {n: t if isinstance(t, DataFrame) else cache(t) for n, t in tables.items()}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in STAR_TABLES:
            raise AttributeError(name)
        table = self._tables[name]
        return table if isinstance(table, DataFrame) else table()

    def tables(self) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in STAR_TABLES}

    def replace(self, **tables: DataFrame) -> "Star":
        return Star(**{**self._tables, **tables})

    def bridge(self, member: str) -> DataFrame:
        return {
            "Genre": self.bridge_genre,
            "Country": self.bridge_country,
            "Director": self.bridge_director,
            "Actor": self.bridge_actor,
        }[member]


def fact(clean: DataFrame, dim_type: DataFrame, dim_rating: DataFrame, spec: CatalogSpec = TITLE_CATALOG) -> DataFrame:
    """One row per clean row with the surrogate keys of its type, rating and day added."""
    # The dimensions are written tables: Spark broadcasts them when their files are below
    # spark.sql.autoBroadcastJoinThreshold and shuffles otherwise.
    with_type = lookup(clean, dim_type, "type", "type", ["TypeKey"])
    with_rating = lookup(with_type, dim_rating, "rating", "rating", ["RatingKey"])
    return with_rating.select(
        spec.key, "title", "release_year", "duration", "description", "TypeKey", "RatingKey",
        date_key(spec.date_column).alias("DateKey"),
    )


def build_star(clean: DataFrame, folder: str, spec: CatalogSpec = TITLE_CATALOG) -> Star:
    """Build the star over a clean catalog, each table when it is first used.

    The three dimensions come from one pass over the catalog, whose small result is written to
    ``folder``, so that every lookup uses the same keys and broadcasts after a size check. Fact and
    bridges stay lazy plans over ``clean``; use :func:`save_star` to write all tables.
    """
    day = spec.date_column

    @cache
    def labels() -> DataFrame:
        return materialize(numbered_labels(clean, ["type", "rating", day]), f"{folder}/labels")

    def dim_type() -> DataFrame:
        return dimension(labels(), "type", "TypeKey")

    def dim_rating() -> DataFrame:
        return dimension(labels(), "rating", "RatingKey")

    def dim_date() -> DataFrame:
        return calendar(dimension(labels(), day, "_").select(F.col(day).cast("date").alias(day)), day)

    return Star(
        fact_titles=lambda: fact(clean, dim_type(), dim_rating(), spec),
        dim_type=dim_type,
        dim_rating=dim_rating,
        dim_date=dim_date,
        **{f"bridge_{b.name.lower()}": bridge(clean, spec.key, b) for b in spec.bridges},
    )


def save_star(star: Star, folder: str) -> Star:
    """Write every star table under ``folder/<table>`` and continue from the written copies."""
    schemas = STAR_SCHEMAS
    return Star(**{n: materialize(conform(t, schemas[n]), f"{folder}/{n}", schemas[n]) for n, t in star.tables().items()})
