"""Removing long byte strings that a corpus holds more than once, by a family of sparse suffix arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkit.llm.corpus import bucketed, stored

# A suffix is known by a fingerprint of its first so many bytes.
HEAD = 64
# Windows that are compared together before they are compared one by one.
BLOCK = 12
# Windows hashed at a time: few enough for a processor's cache.
SEGMENT = 1 << 17
REPEATED, ASKED = 1, 2
_rng = np.random.default_rng(13)
BYTE_HASHES = _rng.integers(0, 1 << 64, 256, dtype=np.uint64)
FACTORS = _rng.integers(0, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Windows:
    """All strings of ``least`` bytes in a stretch of text, by where they start.

    Each window has an anchor: the place inside it whose next ``HEAD`` bytes have the smallest fingerprint. Equal windows
    have equal anchors, so a suffix array needs only the suffixes that start at anchors, about one in sixty.
    """

    def __init__(self, raw: bytes, least: int):
        h, n = BYTE_HASHES[np.frombuffer(raw + bytes(HEAD), np.uint8)], 1
        while n < HEAD:
            h = h[:-n] * FACTORS[n.bit_length()] + h[n:]
            n *= 2
        self.heads, self.least, width = h, least, least - HEAD + 1
        # The smallest fingerprint of each ``width`` places; the first of equals, as the place is part of the value.
        low, n = mixed(h) >> np.uint64(24) << np.uint64(24) | np.arange(len(h), dtype=np.uint64), 1
        while n * 2 <= width:
            low, n = np.minimum(low[:-n], low[n:]), n * 2
        low = np.minimum(low[: len(low) - (width - n)], low[width - n :])
        self.anchors = (low & np.uint64(0xFFFFFF)).astype(np.int64)

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Of the ``length`` bytes from each start on."""
        out = np.full(len(starts), length, np.uint64)
        for k in np.linspace(0, length - HEAD, -(-length // HEAD)).astype(np.int64).tolist():
            out = out * FACTORS[8] + self.heads[starts + k]
        return mixed(out)

    def united(self, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Of all bytes that ``counts`` neighbouring windows from each start on cover."""
        ends = self.hashes(starts + counts - 1, self.least) + counts.astype(np.uint64)
        return mixed(self.hashes(starts, self.least) * np.uint64(3) + mixed(ends)).astype(np.uint32).view(np.int32)

    def pieces(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``row, start, count``: runs of neighbouring windows with one anchor, inside the ranges of windows given."""
        cuts = np.flatnonzero(np.diff(self.anchors[: ends.max(initial=0)])) + 1
        cuts = np.unique(np.concatenate([cuts, starts, ends]))
        row = np.searchsorted(starts, cuts[:-1], side="right") - 1
        real = (row >= 0) & (cuts[:-1] < ends[row])
        return row[real], cuts[:-1][real], np.diff(cuts)[real]


def segments(texts: list[bytes], least: int) -> Iterator[tuple[Windows, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined or divided into stretches of about ``SEGMENT`` windows.

    With each come arrays of the texts it holds, where their windows start and end in it, and what to add to get a
    place in the text.
    """
    held, size = [], 0
    for k, text in enumerate(texts):
        for at in range(0, len(text) - least + 1, SEGMENT):
            part = text[at : at + SEGMENT + least - 1]
            held.append((k, size, size + len(part) - least + 1, at - size, part))
            size += len(part)
            if size >= SEGMENT:
                yield Windows(b"".join(h[4] for h in held), least), *(np.array([h[i] for h in held]) for i in range(4))
                held, size = [], 0
    if held:
        yield Windows(b"".join(h[4] for h in held), least), *(np.array([h[i] for h in held]) for i in range(4))


Rows = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def suffixes(w: Windows, row: np.ndarray, start: np.ndarray, count: np.ndarray) -> Rows:
    """One entry per piece: the head of its anchor's suffix, all its bytes, and its windows."""
    return row, mixed(w.heads[w.anchors[start]] + np.uint64(1)), w.united(start, count), start, count


def blocks(w: Windows, row: np.ndarray, start: np.ndarray, count: np.ndarray) -> Rows:
    """Pieces divided into blocks of up to ``BLOCK`` windows, counted from the anchor: what all of a block's windows share, and all its bytes."""
    each, at = _spread(start, count)
    anchor = w.anchors[at]
    block = (anchor - at) // BLOCK
    first = np.flatnonzero(np.r_[True, (each[1:] != each[:-1]) | (block[1:] != block[:-1])]) if len(at) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(first, len(at)))
    shared = w.hashes((anchor - block * BLOCK)[first], w.least - BLOCK + 1)
    return row[each[first]], shared, w.united(at[first], sizes), at[first], sizes


def single(w: Windows, row: np.ndarray, start: np.ndarray, count: np.ndarray) -> Rows:
    """Each window for itself."""
    each, at = _spread(start, count)
    one = np.ones(len(at), np.int64)
    return row[each], w.hashes(at, w.least), w.united(at, one), at, one


def _spread(start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers from each start on, ``count`` of them, and which start they belong to."""
    each = np.repeat(np.arange(len(start)), count)
    return each, np.arange(len(each)) + (start - np.cumsum(count) + count)[each]


def entries(docs: DataFrame, least: int, kind: Callable[..., Rows]) -> DataFrame:
    """``head, whole, doc_id, start, count, state`` of the texts' windows, grouped by ``kind``.

    ``docs`` has ``doc_id, text binary``, and where only some windows are asked for, ``asked``: an array of
    their ``start, count``.
    """
    some = "asked" in docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 500):
                part = b.slice(at, 500)
                texts = [t or b"" for t in part.column(1).to_pylist()]
                wanted = part.column(2).to_pylist() if some else None
                for w, texts_in, starts, ends, shift in segments(texts, least):
                    if some:
                        found = [
                            (k, max(a["start"] - s, lo), min(a["start"] + a["count"] - s, hi))
                            for k, (t, lo, hi, s) in enumerate(zip(texts_in.tolist(), starts.tolist(), ends.tolist(), shift.tolist()))
                            for a in wanted[t]
                        ]
                        row, lo, hi = np.array([f for f in found if f[1] < f[2]], np.int64).reshape(-1, 3).T
                        pieces = row, lo, hi - lo
                    else:
                        pieces = w.pieces(starts, ends)
                    row, head, whole, start, count = kind(w, *pieces)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(head.view(np.int64)), pa.array(whole), part.column(0).take(pa.array(texts_in[row])),
                            pa.array((start + shift[row]).astype(np.int32)), pa.array(count.astype(np.int32)),
                            pa.array(np.zeros(len(row), np.int32)),
                        ],
                        ["head", "whole", "doc_id", "start", "count", "state"],
                    )

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"head long, whole int, doc_id {key}, start int, count int, state int")


def scanned(rows: DataFrame) -> DataFrame:
    """Sort entries by head and compare neighbours, however many are equal; ``state`` keeps what was found.

    Equal neighbours are ``REPEATED``. Where neighbours share the head only, both are ``ASKED``: parts of them may be equal. An
    entry at the edge of a task's range doesn't see its neighbour and is asked as well, so nothing is missed.
    """
    key = [F.col(c) for c in ("head", "whole", "doc_id", "start")]
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, first = None, True
        for b in batches:
            if not b.num_rows:
                continue
            table = pa.Table.from_batches([b] if held is None else [held, b]).combine_chunks()
            head, whole, state = (table[c].to_numpy() for c in ("head", "whole", "state"))
            near, same = head[1:] == head[:-1], whole[1:] == whole[:-1]
            found = np.where(near, np.where(same, REPEATED, ASKED), 0)
            state = state | np.r_[ASKED if first else 0, found] | np.r_[found, 0]
            table = table.set_column(table.column_names.index("state"), "state", pa.array(state.astype(np.int32)))
            done = table.slice(0, table.num_rows - 1).to_batches()
            held, first = table.slice(table.num_rows - 1).to_batches()[0], first and not done
            yield from done
        if held is not None:
            last = held.column("state").to_numpy() | ASKED
            yield pa.RecordBatch.from_arrays([*held.columns[:-1], pa.array(last.astype(np.int32))], held.schema.names)

    return rows.repartitionByRange(parts, *key).sortWithinPartitions(*key).mapInArrow(run, rows.schema)


class SuffixFamily:
    """Suffix arrays of a growing corpus. Each level holds twice as many batches as the one behind it, or more.

    A new batch is merged with the levels of its size, and every merge compares the suffixes that it
    brings together. So each suffix is written again only as often as the corpus doubles.
    """

    def __init__(self):
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, batch: DataFrame) -> None:
        """Take in a batch's entries."""
        size, parts = 1, [batch]
        while self.levels and self.levels[-1][0] <= size:
            held, level = self.levels.pop()
            size, parts = size + held, [*parts, level]
        self.levels.append((size, stored(scanned(reduce(DataFrame.union, parts)), "suffixes")))

    def merged(self, batch: DataFrame | None = None) -> DataFrame:
        """All entries with what comparing them found, a last batch among them if it is given; the levels stay."""
        parts = [level for _, level in self.levels] + ([batch] if batch is not None else [])
        return parts[0] if len(parts) == 1 and batch is None else scanned(reduce(DataFrame.union, parts))


def _gathered(rows: DataFrame, name: str) -> DataFrame:
    """A document's stretches of windows in one array; there are fewer than its text has bytes."""
    return rows.groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias(name))


def without_long_matches(docs: DataFrame, least: int = 200, batches: int = 2) -> DataFrame:
    """Every document without the bytes that a repeated string of ``least`` bytes covers: ``doc_id, n_bytes, kept, removed``.

    A string is repeated if it starts anywhere else, in the same document or another; no string crosses documents. All of
    its occurrences go, and all are found in the texts as they were given. ``kept`` holds the remaining UTF-8 bytes, ``removed`` the
    maximal runs ``start, end`` that went. ``least`` must be 128 or more.

    The corpus is taken in by ``batches``. Suffixes with an equal beginning become neighbours; where the strings around them
    differ, these are compared in blocks, then one by one. Strings are compared by hashes of 64 and 32 bits together.

    A null text counts as empty. A row without doc_id can't be found again: it stays whole and nothing is compared with it.
    Rows repeated under one doc_id are taken for copies, so all they have of ``least`` bytes or more goes.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    known = rows.filter("doc_id is not null")
    family = SuffixFamily()
    share = F.pmod(F.xxhash64("doc_id", F.lit("batch")), F.lit(batches))
    *early, last = (entries(known.filter(share == k), least, suffixes) for k in range(batches))
    for batch in early:
        family.add(batch)
    found = stored(family.merged(last).filter("state > 0").select("doc_id", "start", "count", "state"), "suffix-matches")

    texts = bucketed(rows, "doc_id", "texts")
    spans = found.filter(F.col("state").bitwiseAND(REPEATED) > 0)
    for kind in (blocks, single):
        asked = _gathered(found.filter(F.col("state").bitwiseAND(ASKED) > 0), "asked")
        finer = entries(texts.join(asked, "doc_id"), least, kind)
        if kind is blocks:
            found = stored(scanned(finer).filter("state > 0").select("doc_id", "start", "count", "state"), "block-matches")
            spans = spans.select("doc_id", "start", "count").union(
                found.filter(F.col("state").bitwiseAND(REPEATED) > 0).select("doc_id", "start", "count")
            )
        else:
            finer = stored(finer, "windows")
            twice = finer.groupBy("head", "whole").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
            spans = spans.union(finer.join(twice, ["head", "whole"]).select("doc_id", "start", "count"))

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in parts:
            sizes, kept, removed = [], [], []
            for value, matches in zip(b.column(1), b.column(2)):
                text = value.as_py() or b""
                gone = covered([(m["start"], m["start"] + m["count"] - 1 + least) for m in matches.as_py() or ()], len(text))
                ends = [0, *(x for span in gone for x in span), len(text)]
                sizes.append(len(text))
                kept.append(b"".join(text[a:z] for a, z in zip(ends[::2], ends[1::2])))
                removed.append([{"start": a, "end": z} for a, z in gone])
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()), pa.array(removed, runs)],
                ["doc_id", "n_bytes", "kept", "removed"],
            )

    runs = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    key = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(_gathered(spans, "matches"), "doc_id", "left").mapInArrow(
        cut, f"doc_id {key}, n_bytes long, kept binary, removed array<struct<start:long,end:long>>"
    )


def covered(spans: list[tuple[int, int]], size: int) -> list[tuple[int, int]]:
    """The maximal runs that overlapping or touching spans cover, up to ``size``."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        start, end = min(start, size), min(end, size)
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], end)
        elif start < end:
            out.append((start, end))
    return out
