"""Dashboard panels for many saved selections at once, by bitmaps.

A saved selection is a set of (attribute, value) rows: values of one attribute are alternatives and all
attributes must hold. Every selection is one bit. For each saved value the index holds the bits of the selections that
chose it, so one pass over the catalog finds a title's selections with a few bit operations: OR over a title's
values of one attribute, AND across attributes. Titles and selections are never paired. A task counts a panel's
labels for all selections together and hands on sums, so what is moved grows with selections and labels, not with titles.

Selections are numbered by the moment they were saved. Those saved while a version of a title was current are then
neighbouring bits, and panels of past catalogs cost no more than today's.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkit.catalog import TITLE_CATALOG, CatalogSpec
from starkit.functions.text import WHITESPACE, fold, strip
from starkit.operators.model import members
from starkit.operators.reports import approx_distinct
from starkit.session import run_folder
from starkit.sources.tables import materialize, write_parquet

MEMBER_ATTRIBUTES = {"genre": "Genre", "country": "Country", "director": "Director", "actor": "Actor"}
ATTRIBUTES = (*MEMBER_ATTRIBUTES, "year", "type")
# Selections that share a pass over the catalog, and so the size of a bitmap.
SELECTIONS_AT_ONCE = 4096
VALUES_KEPT = 200_000
LABELS_KEPT = 20_000


def used_filters(selections: DataFrame) -> DataFrame:
    """Distinct usable filter rows: (selection_id, attr, value_key, value_year).

    A row is usable when its trimmed, lower-cased attribute is known and its trimmed
    value is neither null nor empty.
    """
    attr = fold(strip("attribute"))
    value = strip("value")
    return (
        selections.select("selection_id", attr.alias("attr"), value.alias("_v"))
        .filter(F.col("attr").isin(list(ATTRIBUTES)) & F.col("_v").isNotNull() & (F.col("_v") != ""))
        .select(
            "selection_id",
            "attr",
            F.lower("_v").alias("value_key"),
            F.when(F.col("attr") == "year", F.col("_v").try_cast("int")).alias("value_year"),
        )
        .distinct()
    )


class Bits(dict):
    """The selections that a value of one attribute satisfies; those that don't use the attribute are always among them."""

    def __init__(self, free: int, chosen: dict):
        super().__init__()
        self.free, self.chosen = free, chosen

    def __missing__(self, value: str | int | None) -> int:
        if len(self) > VALUES_KEPT:
            self.clear()
        key = value.strip(WHITESPACE).lower() if isinstance(value, str) else value
        found = self[value] = self.free | self.chosen.get(key, 0)
        return found


@dataclass
class SelectionIndex:
    """A block of saved selections: bit k stands for ``ids[k]``, saved at ``moments[k]`` (microseconds, rising)."""

    ids: list[int]
    moments: list[int]
    free: dict[str, int] = field(default_factory=dict)
    chosen: dict[str, dict] = field(default_factory=dict)

    def current(self, start: int | None, end: int | None) -> int:
        """Selections saved from ``start`` on and before ``end``; null is no limit."""
        low = 0 if start is None else bisect_left(self.moments, start)
        high = len(self.ids) if end is None else bisect_left(self.moments, end)
        return (1 << high) - (1 << low) if low < high else 0


def selection_indexes(selections: DataFrame) -> Iterator[SelectionIndex]:
    """The saved selections in blocks of ``SELECTIONS_AT_ONCE``, in the order of their latest ``made_at``."""
    moment = F.max(F.coalesce(F.unix_micros("made_at"), F.lit(0))).alias("moment")
    saved = selections.filter("selection_id is not null").groupBy("selection_id").agg(moment)
    # Saved selections are few, whatever the catalog's size; their values are fetched block by block.
    order = sorted((r.moment, r.selection_id) for r in saved.collect())
    used = used_filters(selections)
    for at in range(0, len(order), SELECTIONS_AT_ONCE):
        block = order[at : at + SELECTIONS_AT_ONCE]
        index = SelectionIndex([i for _, i in block], [m for m, _ in block])
        place = {i: 1 << k for k, i in enumerate(index.ids)}
        rows = used if len(order) == len(block) else used.filter(F.col("selection_id").isin(index.ids))
        using = dict.fromkeys(ATTRIBUTES, 0)
        index.chosen = {a: defaultdict(int) for a in ATTRIBUTES}
        for r in rows.filter("selection_id is not null").collect():
            using[r.attr] |= place[r.selection_id]
            key = r.value_year if r.attr == "year" else r.value_key
            if key is not None:
                index.chosen[r.attr][key] |= place[r.selection_id]
        index.free = {a: (1 << len(block)) - 1 & ~bits for a, bits in using.items()}
        yield index


def titles_with_members(clean: DataFrame, spec: CatalogSpec = TITLE_CATALOG, needed: set[str] | None = None) -> DataFrame:
    """One row per title and span of validity: ``show_id, valid_from, valid_to, rows``.

    ``rows`` holds the title's catalog rows, equal ones once with their number ``n``, and their members line by line. A catalog without ``valid_from`` and
    ``valid_to`` holds at all times. The rows of a span are the deliveries of one title in one export. With ``needed``, the other parts
    of a row are null and are not read.
    """
    always = F.lit(None).cast("timestamp")
    spans = {c: F.unix_micros(F.col(c) if c in clean.columns else always) for c in ("valid_from", "valid_to")}
    lists = {b.name: F.array_join(members(b), "\n") for b in spec.bridges}  # clean values hold no line break
    row = {"type": F.col("type"), "year": F.year(spec.date_column), "rating": F.col("rating"), **lists}
    if needed is not None:
        row = {name: value if name in needed else F.lit(None).cast("int" if name == "year" else "string") for name, value in row.items()}
    parts = clean.select(spec.key, *(s.alias(c) for c, s in spans.items()), *(value.alias(name) for name, value in row.items()))
    counted = parts.groupBy(parts.columns).agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy(spec.key, "valid_from", "valid_to").agg(F.collect_list(F.struct(*row, "n")).alias("rows"))


def _lines(joined: str | None) -> Iterator[str]:
    return filter(None, (joined or "").split("\n"))


class _Tally:
    """Counts per panel label for all selections of an index."""

    def __init__(self, index: SelectionIndex):
        self.index = index
        self.bits = {a: Bits(index.free[a], dict(index.chosen[a])) for a in ATTRIBUTES}
        self.waiting: dict[tuple, Counter] = defaultdict(Counter)
        self.totals: dict[tuple, np.ndarray] = {}
        self.directors: dict[str, int] = defaultdict(int)

    def add(self, title: dict) -> None:
        """Count one title in the panels of the selections that choose it."""
        rows, chosen = title["rows"], self.index.current(title["valid_from"], title["valid_to"])
        for attr, name in MEMBER_ATTRIBUTES.items():
            if not chosen:
                return
            bits = self.bits[attr]
            own = bits.free
            for row in rows:
                for value in _lines(row[name]):
                    own |= bits[value]
            chosen &= own
        hit = 0
        for row in rows:
            own = chosen & self.bits["type"][row["type"]] & self.bits["year"][row["year"]]
            if own:
                hit |= own
                self._count("cards", "titles", own, row["n"])
                if row["type"] in ("Movie", "TV Show"):
                    self._count("cards", "movies" if row["type"] == "Movie" else "tv_shows", own, row["n"])
                self._count("rating", row["rating"], own, row["n"])
                if row["year"] is not None:
                    self._count("trend", str(row["year"]), own, row["n"])
        if not hit:
            return
        countries: dict[str, str] = {}
        for row in rows:
            for genre in _lines(row["Genre"]):
                self._count("genre", genre, hit, row["n"])
            for country in _lines(row["Country"]):
                key = country.lower()
                countries[key] = min(country, countries.get(key, country))
            for director in _lines(row["Director"]):
                self.directors[director.lower()] |= hit
        for key, spelling in countries.items():
            self.waiting["country", key, spelling][hit] += 1

    def _count(self, panel: str, label: str | None, selections: int, n: int) -> None:
        self.waiting[panel, label, label][selections] += n

    def sum_up(self) -> None:
        """Turn bitmaps with their counts into one count per selection."""
        size = -(-len(self.index.ids) // 64) * 8
        for key, found in self.waiting.items():
            raw = np.frombuffer(b"".join(bits.to_bytes(size, "little") for bits in found), np.uint8).reshape(-1, size)
            counts = np.array(list(found.values()), np.int64) @ np.unpackbits(raw, axis=1, bitorder="little").astype(np.int64)
            self.totals[key] = self.totals[key] + counts if key in self.totals else counts
        self.waiting.clear()

    def rows(self) -> Iterator[pa.RecordBatch]:
        """What was counted so far; the tally starts anew."""
        self.sum_up()
        for (panel, label, spelling), counts in self.totals.items():
            at = np.flatnonzero(counts)
            yield _batch([panel] * len(at), [label] * len(at), [spelling] * len(at), [self.index.ids[k] for k in at], counts[at])
        names, words, bits = [], [], []
        for name, found in self.directors.items():
            for word in range(-(-found.bit_length() // 64)):
                if part := found >> 64 * word & (1 << 64) - 1:
                    names.append(name)
                    words.append(word)
                    bits.append(part)
        yield _batch(["director"] * len(names), names, names, words, np.array(bits, np.uint64).view(np.int64))
        self.totals, self.directors = {}, defaultdict(int)


def _batch(panel: list, label: list, spelling: list, selection: list, n: np.ndarray) -> pa.RecordBatch:
    kinds = [pa.string()] * 3 + [pa.int64()] * 2
    columns = [pa.array(c, kind) for c, kind in zip((panel, label, spelling, selection, n), kinds)]
    return pa.RecordBatch.from_arrays(columns, ["panel", "label", "spelling", "selection_id", "n"])


@dataclass(frozen=True)
class PanelCounts:
    """Counts that all panels are read from, and every saved selection with its moment."""

    counts: DataFrame  # panel, label, spelling, selection_id, n: one row per label and selection, countries also per spelling
    directors: DataFrame  # selection_id, name: which directors' lower-cased names a selection shows
    selections: DataFrame  # selection_id, saved_at


def needed_for_cards(indexes: list[SelectionIndex]) -> set[str]:
    """What the cards count, and what any selection filters by."""
    return {"type", "Director"} | {MEMBER_ATTRIBUTES.get(a, a) for x in indexes for a, chosen in x.chosen.items() if chosen}


def count_panels(clean: DataFrame, selections: DataFrame, only_cards: bool = False) -> PanelCounts:
    """Match all selections against a clean catalog in one pass and count every panel's labels.

    With ``valid_from`` and ``valid_to`` on the catalog's rows, each selection sees the rows that were current when it was saved.
    With ``only_cards``, what :func:`selection_kpis` reads is counted and only the columns behind it are moved.
    """
    spark = clean.sparkSession
    work, indexes = run_folder(spark, "selection_panels"), list(selection_indexes(selections))
    titles = titles_with_members(clean, needed=needed_for_cards(indexes) if only_cards else None)
    if len(indexes) > 1:
        write_parquet(titles, f"{work}/titles")
        titles = spark.read.parquet(f"{work}/titles")

    def counted(index: SelectionIndex, block: int) -> DataFrame:
        sent = spark.sparkContext.broadcast(index)  # SELECTIONS_AT_ONCE selections at the most

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tally = _Tally(sent.value)
            for b in batches:
                for title in b.to_pylist():
                    tally.add(title)
                tally.sum_up()
                if len(tally.totals) + len(tally.directors) > LABELS_KEPT:
                    yield from tally.rows()
            yield from tally.rows()

        found = titles.select("valid_from", "valid_to", "rows").mapInArrow(
            run, "panel string, label string, spelling string, selection_id long, n long"
        )
        if only_cards:
            found = found.filter(F.col("panel").isin("cards", "director"))
        return found.withColumn("block", F.lit(block))

    ids = [(i, k // 64 + (b << 32), k % 64, m) for b, x in enumerate(indexes) for k, (i, m) in enumerate(zip(x.ids, x.moments))]
    numbered = spark.createDataFrame(ids, "selection_id long, word long, bit int, moment long")
    parts = [counted(index, b) for b, index in enumerate(indexes)]
    if not parts:
        empty = spark.createDataFrame([], "panel string, label string, spelling string, selection_id long, n long, block int")
        parts = [empty]
    found = parts[0]
    for more in parts[1:]:
        found = found.unionByName(more)
    # A table of partial sums: small beside the catalog, and read by every panel.
    found = materialize(found, f"{work}/counts")
    counts = found.filter("panel <> 'director'").groupBy("panel", "label", "spelling", "selection_id").agg(F.sum("n").alias("n"))
    word = F.col("selection_id") + F.shiftleft(F.col("block").cast("long"), 32)
    shown = found.filter("panel = 'director'").groupBy(F.col("label").alias("name"), word.alias("word")).agg(F.bit_or("n").alias("bits"))
    held = F.expr("shiftright(bits, bit) & 1") == 1
    directors = shown.join(F.broadcast(numbered), "word").filter(held).select("selection_id", "name")
    return PanelCounts(counts, directors, numbered.select("selection_id", F.timestamp_micros("moment").alias("saved_at")))


def _card(label: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("label") == label, F.col("n"))), F.lit(0)).cast("bigint").alias(label)


def selection_kpis(found: PanelCounts, exact_directors: bool = True) -> DataFrame:
    """Titles, movies, series and case-blind directors per saved selection; zeros when empty."""
    cards = found.counts.filter("panel = 'cards'").groupBy("selection_id").agg(*map(_card, ("titles", "movies", "tv_shows")))
    # A sketch keeps its size however many directors a selection shows, so none of their names are moved again.
    names = F.count(F.lit(1)) if exact_directors else approx_distinct(F.col("name"))
    people = found.directors.groupBy("selection_id").agg(names.alias("directors"))
    zero = F.lit(0).cast("bigint" if exact_directors else "double")
    return found.selections.join(cards, "selection_id", "left").join(people, "selection_id", "left").select(
        "selection_id", *(F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("titles", "movies", "tv_shows")),
        F.coalesce("directors", zero).alias("directors"),
    )


def selection_trend(found: PanelCounts) -> DataFrame:
    """Selected titles added per year, per saved selection."""
    return found.counts.filter("panel = 'trend'").select("selection_id", F.col("label").cast("int").alias("Year"), F.col("n").alias("titles"))


def _top_per_selection(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows of each selection in the given order, ranked 1..k.

    ``df`` holds aggregated panel rows (one per selection and label), so a window
    partition holds one selection's labels, never its titles.
    """
    w = Window.partitionBy("selection_id").orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def selection_top_countries(found: PanelCounts, k: int = 5) -> DataFrame:
    """The ``k`` countries with most selected titles, per saved selection."""
    groups = found.counts.filter("panel = 'country'").groupBy("selection_id", "label").agg(
        F.min("spelling").alias("Country"), F.sum("n").alias("titles")
    )
    top = _top_per_selection(groups, [F.col("titles").desc(), F.col("Country").asc()], k)
    return top.select("selection_id", "rank", "Country", "titles")


def selection_genre_rating(found: PanelCounts, k: int = 10) -> DataFrame:
    """Genre panel (top ``k``) and rating panel (all ratings), per saved selection."""
    genres = found.counts.filter("panel = 'genre'")
    top = _top_per_selection(genres, [F.col("n").desc(), F.col("label").asc()], k)
    ratings = found.counts.filter("panel = 'rating'").withColumn("rank", F.lit(None).cast("int"))
    return top.unionByName(ratings.select(top.columns)).select("selection_id", "panel", "rank", "label", F.col("n").alias("titles"))


def panel_rows(found: PanelCounts) -> DataFrame:
    """Every panel of every selection in one table: ``selection_id, saved_at, panel, label, rank, value``."""
    cards = selection_kpis(found)
    no_rank = F.lit(None).cast("int").alias("rank")
    parts = [
        cards.unpivot(["selection_id"], cards.columns[1:], "label", "value").select("selection_id", F.lit("cards").alias("panel"), "label", no_rank, "value"),
        selection_trend(found).select("selection_id", F.lit("trend"), F.col("Year").cast("string"), no_rank, "titles"),
        selection_top_countries(found).select("selection_id", F.lit("country"), "Country", "rank", "titles"),
        selection_genre_rating(found).select("selection_id", "panel", "label", "rank", "titles"),
    ]
    rows = parts[0]
    for more in parts[1:]:
        rows = rows.union(more)
    return rows.join(found.selections, "selection_id").select("selection_id", "saved_at", "panel", "label", "rank", "value")
