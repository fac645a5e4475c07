"""The people of the catalog, and how central each is among those who share titles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starkit.catalog import TITLE_CATALOG
from starkit.functions.text import fold
from starkit.operators.model import Star
from starkit.session import run_folder
from starkit.sources.tables import dealt, materialize

# Labels that stand for missing names.
NOBODY = sorted({TITLE_CATALOG.fill_labels[c].lower() for c in ("director", "cast")})
# Steps after which no score is off by more than a few millionths, and steps between two stored ones.
STEPS, STEPS_PER_WRITE = 24, 6
# How many links of people with titles a task works on at once, about.
LINKS_PER_BLOCK = 1 << 20
# Numbers on their way between a block of people and a block of titles; a block of people sends its own state on with ``other`` -1.
SENT = "home int, other int, data binary"
STATE = -1


def title_people(star: Star) -> DataFrame:
    """``show_id, folded, person``: who directs or acts in each title, once ignoring case, with the smallest spelling there."""
    named = star.bridge_director.select("show_id", F.col("Director").alias("person")).unionByName(
        star.bridge_actor.select("show_id", F.col("Actor").alias("person"))
    )
    known = named.filter("show_id is not null and person is not null").withColumn("folded", fold("person"))
    return known.filter(~F.col("folded").isin(NOBODY)).groupBy("show_id", "folded").agg(F.min("person").alias("person"))


def _packed(rows: pa.Table) -> pa.Table:
    """One block of titles: its links as numbers, and for each block of people those who occur, with their number of titles here."""
    home = rows["home"][0].as_py()
    title = rows["show_id"].combine_chunks().dictionary_encode().indices.to_numpy().astype("i4")
    person = rows["block"].to_numpy().astype("i8") << 32 | rows["place"].to_numpy()
    people, slot, titles = np.unique(person, return_inverse=True, return_counts=True)
    block, first = np.unique(people >> 32, return_index=True)
    place, titles = (people & 0xFFFFFFFF).astype("i4"), titles.astype("i4")
    ends = [*first[1:], len(people)]
    return _table(
        home=[home, *block.tolist()], other=[STATE, *[home] * len(block)],
        data=[slot.astype("i4").tobytes(), *(place[a:z].tobytes() for a, z in zip(first, ends))],
        more=[title.tobytes(), *(titles[a:z].tobytes() for a, z in zip(first, ends))],
    )


def _table(**columns: list) -> pa.Table:
    kinds = {"home": pa.int32(), "other": pa.int32(), "data": pa.binary(), "more": pa.binary()}
    return pa.table({n: pa.array(c, kinds[n]) for n, c in columns.items()})


def _joined(rows: pa.Table, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(rows[column].to_pylist()), kind)


def _parts(numbers: np.ndarray, like: pa.Table) -> list[bytes]:
    """Cut numbers into as many for each row as its ``data`` holds."""
    ends = np.cumsum([len(d) // 4 for d in like["data"].to_pylist()])
    return [part.tobytes() for part in np.split(numbers.astype("f4"), ends[:-1])]


def _split(rows: pa.Table) -> tuple[pa.Table, pa.Table]:
    """The state, and what other blocks sent in their order."""
    own = rows["other"].to_numpy() == STATE
    return rows.filter(pa.array(own)), rows.filter(pa.array(~own)).sort_by("other")


def _through_titles(links: pa.Table, arrived: pa.Table) -> pa.Table:
    """Each title deals out what its people sent, in equal shares; people get the sum over their titles in this block."""
    state, values = _split(arrived)
    if not links.num_rows:
        return state.select(["home", "other", "data"])
    slot, title = _joined(links, "data", "i4"), _joined(links, "more", "i4")
    shares = np.bincount(title, _joined(values, "data", "f4")[slot]) / np.bincount(title)
    sent = _parts(np.bincount(slot, shares[title]), values)
    back = _table(home=values["other"].to_pylist(), other=values["home"].to_pylist(), data=sent)
    return pa.concat_tables([state.select(back.column_names), back])


def central_people(links: DataFrame, jump: float = 0.15) -> DataFrame:
    """``person, titles, score`` from ``show_id, folded, person``.

    ``score`` is the long-run share of steps that a walker spends at a person: with probability ``jump`` it goes to
    anybody, else to one of the person's titles and on to one of that title's people, all equally likely.

    The shares solve a linear system whose eigenvalues lie between ``jump`` and 1, so Chebyshev's iteration more than halves
    the error with every step, where following the walker takes off a sixth. People and titles are dealt into blocks, and the
    links stay with their block of titles. In a step, a block of people sends each block of titles one number per person who occurs
    there and gets one back, summed over the person's titles; a person with very many titles is no burden to one task.
    """
    spark, work = links.sparkSession, run_folder(links.sparkSession, "central_people")
    links = materialize(links, f"{work}/links")
    n_links = links.count()
    blocks = max(1, -(-n_links // LINKS_PER_BLOCK))

    def block(column: str) -> F.Column:
        return F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")

    people = links.groupBy("folded").agg(F.min("person").alias("person"), F.count(F.lit(1)).alias("titles"))
    place = F.row_number().over(Window.partitionBy("block").orderBy("folded")) - 1
    people = materialize(people.withColumn("block", block("folded")).withColumn("place", place), f"{work}/people")
    n = people.count()
    placed = links.join(people.select("folded", "block", "place"), "folded").select(block("show_id").alias("home"), "show_id", "block", "place")
    packed = materialize(placed.groupBy("home").applyInArrow(_packed, f"{SENT}, more binary"), f"{work}/packed")
    at_titles = dealt(packed.filter(F.col("other") == STATE), "home", blocks, f"{work}/at_titles")
    at_people = dealt(packed.filter(F.col("other") != STATE), "home", blocks, f"{work}/at_people")

    middle, reach = 2 / (1 + jump), (1 - jump) / (1 + jump)

    def stepped(weight: float):
        def run(known: pa.Table, arrived: pa.Table) -> pa.Table:
            known, (state, sums) = known.sort_by("other"), _split(arrived)
            who = _joined(known, "data", "i4")
            titles = np.bincount(who, _joined(known, "more", "i4"))
            if state.num_rows:
                score, before = _joined(state, "data", "f4").astype("f8").reshape(2, -1)
                reached = (1 - jump) * np.bincount(who, _joined(sums, "data", "f4")) + jump / n
                score, before = before + weight * (middle * reached + (1 - middle) * score - before), score
            else:
                score, before = jump / n + (1 - jump) * titles / n_links, np.zeros(len(titles))
            home = known["home"][0].as_py()
            return _table(
                home=[home, *known["other"].to_pylist()], other=[STATE, *[home] * known.num_rows],
                data=[np.r_[score, before].astype("f4").tobytes(), *_parts((score / titles)[who], known)],
            )

        return run

    def at(rows: DataFrame):
        return rows.groupBy("home")

    sent = at(at_people).cogroup(at(spark.createDataFrame([], SENT))).applyInArrow(stepped(0), SENT)
    weight = 1.0
    for step in range(1, STEPS + 1):
        back = at(at_titles).cogroup(at(sent)).applyInArrow(_through_titles, SENT)
        sent = at(at_people).cogroup(at(back)).applyInArrow(stepped(weight), SENT)
        weight = 1 / (1 - reach**2 * weight / (2 if step == 1 else 4))
        if step % STEPS_PER_WRITE == 0:
            sent = materialize(sent, f"{work}/step{step}")

    def scores(batches):
        for b in batches:
            for home, data in zip(b["home"].to_pylist(), b["data"].to_pylist()):
                score = np.frombuffer(data, "f4").reshape(2, -1)[0].astype("f8")
                yield pa.RecordBatch.from_pydict({"block": np.full(len(score), home, "i4"), "place": np.arange(len(score), dtype="i4"), "score": score})

    found = sent.filter(F.col("other") == STATE).mapInArrow(scores, "block int, place int, score double")
    return people.join(found, ["block", "place"]).select("person", "titles", "score")
