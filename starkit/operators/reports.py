"""Reports and dashboard panels computed on a star.

The fact and the bridges are aggregated before they meet a dimension, so the only rows
that cross a shuffle are partial counts; dimensions join by size-checked broadcast.
Top-k panels use ``orderBy().limit()``, which Spark runs as a distributed partial top-k.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkit.catalog import BRIDGE_TABLE_OF
from starkit.functions.text import fold, match_key
from starkit.operators.joins import lookup_key
from starkit.operators.model import Star


# Size of the distinct-count sketches: 2^14 HyperLogLog buckets, a relative standard error
# near 0.8%, so the allowed 5% error is six standard errors away. Until a sketch holds a
# few thousand values it keeps hashed values in a list and counts them exactly, so small
# groups are not estimated at all. Sketches merge across tasks, so a large group costs
# one fixed-size sketch per task.
SKETCH_LG_K = 14


def approx_distinct(c) -> Column:
    """Estimated number of distinct non-null values of ``c``, as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_LG_K)).cast("double")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def side_by_side(*one_row: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates into one row, without a join."""
    cols = [c for df in one_row for c in df.columns]
    parts = [df.select([F.col(c) if c in df.columns else F.lit(None).alias(c) for c in cols]) for df in one_row]
    return _union(parts).agg(*[F.max(c).alias(c) for c in cols])


def ranked_top(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of an order, numbered 1..k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def with_year(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    return lookup_key(fact, dim_date, "DateKey", ["Year"])


def with_type(fact: DataFrame, dim_type: DataFrame) -> DataFrame:
    return lookup_key(fact, dim_type, "TypeKey", ["type"])


def with_rating(fact: DataFrame, dim_rating: DataFrame) -> DataFrame:
    return lookup_key(fact, dim_rating, "RatingKey", ["rating"])


def titles_by_year(star: Star) -> DataFrame:
    """Fact rows per year added; undated or unmatched rows form a null year."""
    per_key = star.fact_titles.groupBy("DateKey").agg(F.count("show_id").alias("n"))
    return with_year(per_key, star.dim_date).groupBy("Year").agg(F.sum("n").cast("bigint").alias("titles"))


def top_genres(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` genres with most bridge rows, ties by genre."""
    counts = genre_counts(star.bridge_genre)
    return ranked_top(counts, [F.col("titles").desc(), F.col("Genre").asc()], k).select("rank", "Genre", "titles")


def genre_counts(bridge_genre: DataFrame) -> DataFrame:
    return bridge_genre.filter(F.col("Genre").isNotNull()).groupBy("Genre").agg(F.count(F.lit(1)).alias("titles"))


def rating_counts(fact: DataFrame, dim_rating: DataFrame) -> DataFrame:
    """Fact rows per rating; a null or unmatched key gives the null rating."""
    per_key = fact.groupBy("RatingKey").agg(F.count("show_id").alias("n"))
    return with_rating(per_key, dim_rating).groupBy("rating").agg(F.sum("n").cast("bigint").alias("titles"))


def titles_by_rating(star: Star) -> DataFrame:
    return rating_counts(star.fact_titles, star.dim_rating)


def titles_by_type(star: Star) -> DataFrame:
    """Fact rows per type, leaving out rows whose type is unknown."""
    per_key = star.fact_titles.groupBy("TypeKey").agg(F.count("show_id").alias("n"))
    typed = with_type(per_key, star.dim_type).filter(F.col("type").isNotNull())
    return typed.groupBy("type").agg(F.sum("n").cast("bigint").alias("titles"))


def _type_counts(fact: DataFrame, dim_type: DataFrame) -> DataFrame:
    """One row: fact rows, and those typed exactly 'Movie' and 'TV Show'."""
    per_key = fact.groupBy("TypeKey").agg(F.count(F.lit(1)).alias("n"))
    typed = with_type(per_key, dim_type)
    return typed.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("titles"),
        F.coalesce(F.sum(F.when(F.col("type") == "Movie", F.col("n"))), F.lit(0)).cast("bigint").alias("movies"),
        F.coalesce(F.sum(F.when(F.col("type") == "TV Show", F.col("n"))), F.lit(0)).cast("bigint").alias("tv_shows"),
    )


def kpi_cards(star: Star) -> DataFrame:
    """Titles, movies, series, and directors counted ignoring case."""
    types = _type_counts(star.fact_titles, star.dim_type)
    directors = star.bridge_director.agg(F.count_distinct(fold("Director")).alias("directors"))
    return side_by_side(types, directors)


def reconciliation_summary(star: Star) -> DataFrame:
    """The fourteen control totals a reporting tool must reproduce."""
    fact_totals = side_by_side(
        _type_counts(star.fact_titles, star.dim_type),
        star.fact_titles.agg(F.count_if(F.col("DateKey").isNull()).alias("titles_without_date")),
    )
    parts = [fact_totals.unpivot([], ["titles", "movies", "tv_shows", "titles_without_date"], "metric", "value")]
    names = {"Genre": ("genre", "genres"), "Country": ("country", "countries"),
             "Director": ("director", "directors"), "Actor": ("actor", "actors")}
    for member, (stem, plural) in names.items():
        aggs = [F.count(F.lit(1)).alias(f"{stem}_rows"), F.count_distinct(F.col(member)).alias(plural)]
        if member in ("Director", "Actor"):
            aggs.append(F.count_distinct(fold(member)).alias(f"{plural}_ci"))
        wide = star.bridge(member).agg(*aggs)
        parts.append(wide.unpivot([], wide.columns, "metric", "value"))
    return _union(parts).select("metric", F.col("value").cast("bigint").alias("value"))


def _days_with_additions(star: Star) -> DataFrame:
    """Calendar days with the number of dated fact rows on each, 0 for days without."""
    per_key = star.fact_titles.filter(F.col("DateKey").isNotNull()).groupBy("DateKey").agg(F.count(F.lit(1)).alias("n"))
    return star.dim_date.join(per_key, "DateKey", "left").withColumn("n", F.coalesce("n", F.lit(0)))


def additions_trend(star: Star) -> DataFrame:
    """Titles added per year of the calendar, 0 for years without additions."""
    return _days_with_additions(star).groupBy("Year").agg(F.sum("n").cast("bigint").alias("titles"))


def additions_by_month(star: Star) -> DataFrame:
    """Titles added per month of the calendar, 0 for months without additions."""
    return (
        _days_with_additions(star)
        .groupBy("Year", "Month")
        .agg(F.first("Month_Name").alias("Month_Name"), F.sum("n").cast("bigint").alias("titles"))
        .select("Year", "Month", "Month_Name", "titles")
    )


def additions_by_weekday(star: Star) -> DataFrame:
    """Titles added per day of the week, 0 for weekdays without additions."""
    return (
        _days_with_additions(star)
        .groupBy("Day_of_Week")
        .agg(
            F.first("Day_Name").alias("Day_Name"),
            F.first("Is_Weekend").alias("Is_Weekend"),
            F.sum("n").cast("bigint").alias("titles"),
        )
        .select("Day_of_Week", "Day_Name", "Is_Weekend", "titles")
    )


def country_groups(bridge_country: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Countries grouped ignoring case: smallest exact spelling and distinct titles."""
    by = by or []
    rows = bridge_country.filter(F.col("Country").isNotNull())
    return rows.groupBy(*by, fold("Country").alias("_folded")).agg(
        F.min("Country").alias("Country"), F.count_distinct("show_id").alias("titles")
    ).drop("_folded")


def top_countries(star: Star) -> DataFrame:
    return country_groups(star.bridge_country).select("Country", "titles")


@dataclass(frozen=True)
class Slicer:
    """A dashboard selection applied to one star.

    ``years`` and ``types`` filter fact rows (the year added, the type); ``members``
    maps a bridge member name (Genre, Country, Director, Actor) to chosen values, which
    keep a title when its bridge has a row with one of them. Values of one filter are
    alternatives and all filters must hold. With ``exact_types`` types compare exactly;
    members always compare ignoring case and surrounding whitespace.
    """

    years: tuple[int, ...] | None = None
    types: tuple[str, ...] | None = None
    members: dict[str, tuple[str, ...]] = field(default_factory=dict)
    exact_types: bool = True


def chosen_titles(star: Star, members: dict[str, tuple[str, ...]]) -> DataFrame | None:
    """Distinct show_ids having, for every filtered bridge, a row with a chosen member."""
    kept = None
    for member, values in members.items():
        wanted = [v.strip().lower() for v in values]
        ids = star.bridge(member).filter(match_key(member).isin(wanted)).select("show_id").distinct()
        kept = ids if kept is None else kept.join(ids, "show_id", "left_semi")
    return kept


def slice_facts(star: Star, s: Slicer) -> DataFrame:
    """Fact rows a slicer selects, each once, all columns."""
    fact = star.fact_titles
    if s.years is not None:
        days = star.dim_date.filter(F.col("Year").isin(list(s.years))).select("DateKey")
        fact = fact.join(days, "DateKey", "left_semi")
    if s.types is not None:
        t = F.col("type") if s.exact_types else match_key("type")
        wanted = list(s.types) if s.exact_types else [v.strip().lower() for v in s.types]
        keys = star.dim_type.filter(t.isin(wanted)).select("TypeKey")
        fact = fact.join(keys, "TypeKey", "left_semi")
    kept = chosen_titles(star, s.members)
    if kept is not None:
        fact = fact.join(kept, "show_id", "left_semi")
    return fact.select(star.fact_titles.columns)


def narrow(star: Star, fact: DataFrame) -> Star:
    """The star narrowed to a set of fact rows: every bridge keeps the rows of their titles."""
    ids = fact.select("show_id").distinct()
    bridges = {BRIDGE_TABLE_OF[m]: star.bridge(m).join(ids, "show_id", "left_semi") for m in BRIDGE_TABLE_OF}
    return star.replace(fact_titles=fact, **bridges)


def cross_filter(star: Star, members: dict[str, tuple[str, ...]]) -> Star:
    """Two-way filtering: chosen members narrow the titles, the titles narrow every bridge.

    Without chosen members the star stays as it is.
    """
    kept = chosen_titles(star, members)
    if kept is None:
        return star
    fact = star.fact_titles.join(kept, "show_id", "left_semi")
    bridges = {BRIDGE_TABLE_OF[m]: star.bridge(m).join(kept, "show_id", "left_semi") for m in BRIDGE_TABLE_OF}
    return star.replace(fact_titles=fact, **bridges)


def table_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name and row count."""
    return _union(
        [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n, df in tables.items()]
    )


def genre_rating_panels(star: Star, fact: DataFrame, k: int = 10) -> DataFrame:
    """Genre panel (top ``k`` genres of the titles of ``fact``) and rating panel (all ratings)."""
    ids = fact.select("show_id").distinct()
    genres = genre_counts(star.bridge_genre.join(ids, "show_id", "left_semi"))
    genre_panel = ranked_top(genres, [F.col("titles").desc(), F.col("Genre").asc()], k).select(
        F.lit("genre").alias("panel"), "rank", F.col("Genre").alias("label"), F.col("titles").cast("bigint")
    )
    rating_panel = rating_counts(fact, star.dim_rating).select(
        F.lit("rating").alias("panel"), F.lit(None).cast("int").alias("rank"), F.col("rating").alias("label"), "titles"
    )
    return genre_panel.unionByName(rating_panel)


def genre_additions_trend(star: Star) -> DataFrame:
    """Distinct titles added per year and genre, for the trend panel split by genre.

    A title counts once per year and genre however many rows it or its genre list has.
    Both sides are reduced to distinct (title, year) and (title, genre) pairs before the
    join on show_id, so repeated rows never multiply.
    """
    dated = (
        with_year(star.fact_titles.filter(F.col("DateKey").isNotNull()).select("show_id", "DateKey"), star.dim_date)
        .filter(F.col("Year").isNotNull())
        .select("show_id", "Year")
        .distinct()
    )
    genres = star.bridge_genre.filter(F.col("Genre").isNotNull()).select("show_id", "Genre").distinct()
    return dated.join(genres, "show_id").groupBy("Year", "Genre").agg(F.count(F.lit(1)).alias("titles"))
