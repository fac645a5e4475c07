"""Finding passages of benchmark questions and answers in a corpus."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from starkit.llm.corpus import stored

# Bytes to bytes of equal number: A-Z become a-z, other ASCII characters but letters and digits a space.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
WORD = re.compile(rb"[^ ]+")


def normal_words(text: bytes) -> list[bytes]:
    return text.translate(NORMAL).split()


def windows(text: bytes, words: int) -> Iterator[bytes]:
    """Each run of ``words`` consecutive words, space-joined; a shorter text is one run, no words are none."""
    own = normal_words(text)
    for at in range(max(1, len(own) - words + 1) if own else 0):
        yield b" ".join(own[at : at + words])


@lru_cache(maxsize=1)
def automaton(items: tuple[tuple[object, bytes], ...], words: int) -> ahocorasick.Automaton:
    """One automaton over the windows of all items; a match gives its word count and its items.

    Windows are bounded by spaces, so that they only match whole words. Bytes stand for
    characters one to one, so positions are byte offsets. A worker keeps the last automaton
    for its next tasks.
    """
    known: dict[bytes, set] = {}
    for item, text in items:
        for w in windows(text, words):
            known.setdefault(w, set()).add(item)
    found = ahocorasick.Automaton()
    for w, owners in known.items():
        found.add_word(f" {w.decode('latin-1')} ", (w.count(b" ") + 1, tuple(owners)))
    found.make_automaton()
    return found


def passages(text: bytes, found: ahocorasick.Automaton) -> tuple[int, list[tuple]]:
    """A text's word count, and for each item its passages as ``item, first word, last word``.

    The text is scanned once. Overlapping windows of one item are joined into one passage.
    """
    own = normal_words(text)
    if not own or not len(found):
        return len(own), []
    runs: dict[object, list[list[int]]] = {}
    starts = None
    for end, (n, items) in found.iter(f" {b' '.join(own).decode('latin-1')} "):
        if starts is None:  # where each word ends in the joined text
            starts = np.cumsum([len(w) + 1 for w in own])
        last = int(np.searchsorted(starts, end))
        for item in items:
            held = runs.setdefault(item, [])
            if held and last - n + 1 <= held[-1][1] + 1:
                held[-1][0] = min(held[-1][0], last - n + 1)
                held[-1][1] = last
            else:
                held.append([last - n + 1, last])
    return len(own), [(item, a, b) for item, held in runs.items() for a, b in held]


def contaminated(docs: DataFrame, benchmark: DataFrame, words: int = 10, block_bytes: int = 512 << 10) -> DataFrame:
    """What each document shares with a benchmark: ``doc_id, n_words, passages``.

    ``passages`` is an array of ``item_id, first, last, start, end``: a benchmark item, the document's words
    that repeat ``words`` or more consecutive words of it (all words of a shorter item), and
    where that is in the original text, in UTF-8 bytes, end exclusive. Letters A-Z match
    in either case; ASCII punctuation only separates words.

    Every worker holds an automaton, of some hundred times the benchmark's bytes. A benchmark whose
    text exceeds ``block_bytes`` is therefore divided into blocks with an automaton each, one pass over the corpus per block.
    Null texts have no words and no windows. Items without item_id are left out, since a match
    could not be named; rows repeated under one item_id are one item. Document rows
    repeated under one doc_id each get a row. An empty benchmark finds nothing.
    """
    items = benchmark.filter("item_id is not null and text is not null").select("item_id", F.col("text").cast("binary"))
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-total // block_bytes))
    kinds = {"doc": docs.schema["doc_id"].dataType.simpleString(), "item": benchmark.schema["item_id"].dataType.simpleString()}
    hits = f"array<struct<item_id:{kinds['item']},first:long,last:long,start:long,end:long>>"

    def scan(block: int) -> DataFrame:
        own = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        sent = docs.sparkSession.sparkContext.broadcast(tuple((r.item_id, bytes(r.text)) for r in own))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = automaton(sent.value, words)
            for b in batches:
                counts, hit = [], []
                for value in b.column(1):
                    text = value.as_py() or b""
                    n, own = passages(text, found)
                    places = [m.span() for m in WORD.finditer(text.translate(NORMAL))] if own else []
                    counts.append(n)
                    hit.append([
                        {"item_id": i, "first": a, "last": z, "start": places[a][0], "end": places[z][1]} for i, a, z in own
                    ])
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": b.column(0), "digest": b.column(2), "n_words": pa.array(counts, pa.int64()), "passages": hit}, schema=arrow
                )

        arrow = pa.schema([
            ("doc_id", to_arrow_type(docs.schema["doc_id"].dataType)), ("digest", pa.int64()), ("n_words", pa.int64()),
            ("passages", pa.list_(pa.struct([("item_id", to_arrow_type(benchmark.schema["item_id"].dataType)), *(
                (k, pa.int64()) for k in ("first", "last", "start", "end")
            )]))),
        ])
        rows = docs.select("doc_id", F.col("text").cast("binary"), F.xxhash64("text").alias("digest"))
        return rows.mapInArrow(run, f"doc_id {kinds['doc']}, digest long, n_words long, passages {hits}")

    if blocks == 1:
        return scan(0).drop("digest")
    # The blocks' findings of a row meet by its id and text. Equal rows found the same: they are merged, then repeated.
    both = reduce(DataFrame.union, (stored(scan(k), "decontamination") for k in range(blocks)))
    merged = both.groupBy("doc_id", "digest", "n_words").agg(
        F.flatten(F.collect_set("passages")).alias("passages"), F.count(F.lit(1)).alias("found")
    )
    return merged.withColumn("_copy", F.explode(F.sequence(F.lit(1), (F.col("found") / blocks).cast("int")))).select(
        "doc_id", "n_words", "passages"
    )
