"""Toxicity scores from gradient-boosted trees over a few dense text features."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkit.llm.boosted import CalibratedTrees, fit_calibrated
from starkit.llm.corpus import sampled

# Second-person words of the corpus languages (English, German, French, Spanish).
SECOND_PERSON = frozenset("you your yours u du dich dir dein deine ihr tu te toi ton ta vous votre tú ti tus usted".split())
# ASCII but letters ends a word; digits and signs put in place of letters are looked at apart.
WORD_ENDS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))
CAPITALS = bytes(range(65, 91))
SIGNS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
OBFUSCATED = re.compile(rb"[A-Za-z][@$*0-9][@$*0-9A-Za-z]*[A-Za-z]")
STEMS = range(3, 9)
WORDS_KEPT = 400_000


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_ENDS).split()


def stems(word: str) -> list[str]:
    """The word's beginnings of 3 to 8 letters, which catch its inflections and compounds."""
    return [word[:n] for n in STEMS if n <= len(word)]


class Lexicon(dict):
    """The toxic weight of words by their heaviest known stem; 0 for all others."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: bytes) -> float:
        if len(self) > WORDS_KEPT:
            self.clear()
        own = max((self.weights.get(s, 0.0) for s in stems(word.decode("utf-8", "replace"))), default=0.0)
        self[word] = own
        return own


def features(text: str, lexicon: Lexicon) -> list[float]:
    """What the trees see of a whole text; all zeros for an empty one.

    Densities of lexicon words (all, strong and strongest), how many of them stand within three words of
    a second-person word, shares of capitals, of exclamation and question marks, of other signs and of
    words with letters replaced, and the length.
    """
    raw = text.encode("utf-8", "replace")
    words = words_of(text.lower().encode("utf-8", "replace"))
    n, size = len(words), len(raw)
    if not n:
        return [0.0] * 10
    weight = np.fromiter((lexicon[w] for w in words), dtype=np.float64, count=n)
    hits = np.flatnonzero(weight)
    near = sum(
        any(w.decode("utf-8", "replace") in SECOND_PERSON for w in words[max(0, k - 3) : k + 4]) for k in hits.tolist()
    )
    strong = weight[weight > 3]
    return [
        len(hits) / n, weight.sum() / n, len(strong) / n, float(len(strong)), float(weight.max()), near / n,
        (size - len(raw.translate(None, CAPITALS))) / size, sum(raw.count(c) for c in (b"!", b"?")) / size,
        (size - len(raw.translate(None, SIGNS))) / size, float(np.log1p(n)) + len(OBFUSCATED.findall(raw)) / n,
    ]


def learn_lexicon(labelled: DataFrame, size: int, least: int = 5) -> dict[str, float]:
    """Stems with their log-odds of standing in a toxic text, from ``text, label``.

    The ``size`` heaviest are kept, of those in at least ``least`` texts and clearly tied to toxic ones.
    Stems whose beginning is as heavy are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[float, Counter] = {0.0: Counter(), 1.0: Counter()}
        for b in batches:
            for text, label in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                own = {w.decode("utf-8", "replace") for w in words_of(text.lower().encode("utf-8", "replace"))}
                seen[label].update({s for w in own for s in stems(w)})
        keys = list(seen[0.0].keys() | seen[1.0].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.string()), *(pa.array([seen[y][k] for k in keys], pa.int64()) for y in (0.0, 1.0))],
            ["stem", "clean", "toxic"],
        )

    texts = dict(labelled.groupBy("label").count().collect())
    clean, toxic = texts.get(0.0, 0), texts.get(1.0, 0)
    counts = labelled.select("text", "label").mapInArrow(count, "stem string, clean long, toxic long")
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    heavy = (
        counts.groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .filter(F.col("toxic") >= least).withColumn("weight", odds).filter("weight > 1")
        .orderBy(F.desc(F.col("weight") * F.sqrt("toxic")), "stem").limit(size)
    )
    found = {r.stem: r.weight for r in heavy.collect()}
    return {s: w for s, w in found.items() if all(found.get(s[:n], -1.0) < w for n in range(3, len(s)))}


@dataclass
class ToxicityModel:
    lexicon: dict[str, float]
    trees: CalibratedTrees


def with_features(rows: DataFrame, lexicon: dict[str, float], keep: list[str]) -> DataFrame:
    """The ``keep`` columns with ``features array<double>`` of ``text``; null counts as empty."""
    sent = rows.sparkSession.sparkContext.broadcast(lexicon)  # of bounded size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Lexicon(sent.value)
        for b in batches:
            found = [features(t.as_py() or "", known) for t in b.column(len(keep))]
            yield pa.RecordBatch.from_arrays(
                [*b.columns[: len(keep)], pa.array(found, pa.list_(pa.float64()))], [*keep, "features"]
            )

    kinds = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep)
    return rows.select(*keep, "text").mapInArrow(run, f"{kinds}, features array<double>")


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, lexicon_size: int = 2_000) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id, toxic`` 0 or 1), about ``max_rows`` of them at the most, chosen by hash.

    Half of them teach the lexicon; the trees and the calibration see the other half, so they learn
    what the lexicon is worth on texts it was not made from. Rows without label or text are left out.
    With labels of one kind only, every text gets that kind's share as its score.
    """
    chosen = sampled(labels.filter("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic"), "doc_id", max_rows)
    chosen = chosen.select("doc_id", F.col("toxic").cast("double").alias("label"),
                           F.pmod(F.xxhash64("doc_id"), F.lit(8)).alias("fold"))
    rows = docs.filter("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    lexicon = learn_lexicon(rows.filter("fold < 4"), lexicon_size)
    seen = with_features(rows.filter("fold >= 4"), lexicon, ["label", "fold"])
    return ToxicityModel(lexicon, fit_calibrated(seen.withColumn("calibrate", F.col("fold") == 7)))


def scored(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every whole text: the calibrated probability that it is toxic.

    Null and empty texts get the score of a text without words. Rows repeated under one doc_id each get a row.
    """
    seen = with_features(docs, model.lexicon, ["doc_id"])
    return model.trees.score(seen, "features", "score").select("doc_id", "score")
