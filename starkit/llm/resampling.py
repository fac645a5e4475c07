"""Drawing the documents of a corpus that read most like a target text, by importance weights of hashed word n-grams."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkit.llm.corpus import stored
from starkit.operators.scan import count_preceding

# A-Z become a-z; of the other ASCII characters all but letters and digits become a space.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
# Bytes of a text that are split into words at a time, so that a text of any length needs little memory.
BYTES_AT_ONCE = 1 << 22
FEATURES_AT_ONCE = 1 << 20


def word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, in blocks of about ``BYTES_AT_ONCE`` bytes; no word is parted."""
    plain, at = text.translate(WORD_BYTES), 0
    while at < len(plain):
        end = plain.find(b" ", at + BYTES_AT_ONCE)
        end = len(plain) if end < 0 else end
        yield plain[at:end].split()
        at = end


def ngram_hashes(text: bytes, longest: int) -> Iterator[tuple[int, list[int]]]:
    """Per block its number of words, and the CRC-32 of each run of 1 to ``longest`` words that ends in it.

    A run's words are joined by one space. The checksum of a run is the seed for the run that
    has one word more, so no run is ever put together.
    """
    before: list[bytes] = []
    for words in word_blocks(text):
        joined = before + words
        spaced = [b" " + w for w in joined]
        hashes = list(map(crc32, joined))
        found = hashes[len(before) :]
        for n in range(2, longest + 1):
            hashes = list(map(crc32, spaced[n - 1 :], hashes))
            found += hashes[max(0, len(before) - n + 1) :]
        yield len(words), found
        before = joined[-(longest - 1) :] if longest > 1 else []


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many n-grams of all whole texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, waiting, held = Counter(), [], 0
        for b in batches:
            for value in b.column(0):
                for _, hashes in ngram_hashes(value.as_py(), longest):
                    waiting.append(np.array(hashes, np.uint32))
                    held += len(hashes)
                    if held >= FEATURES_AT_ONCE:
                        seen.update((np.concatenate(waiting) % buckets).tolist())
                        waiting, held = [], 0
        if waiting:
            seen.update((np.concatenate(waiting) % buckets).tolist())
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.int32()), pa.array(list(seen.values()), pa.int64())], ["bucket", "n"]
        )

    texts = docs.filter("text is not null").select(F.col("text").cast("binary"))
    rows = texts.mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(buckets, np.int64)
    for r in rows:  # one row per bucket at the most
        counts[r.bucket] = r.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket the log-ratio of its shares in target and corpus, in thousandths, rounded down; counts are smoothed by 1."""
    k, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1) * (all_corpus + k) / ((s + 1) * (all_target + k))))
        for s, t in zip(corpus.astype(float).tolist(), target.astype(float).tolist())
    ], np.int64)


def gumbel(key: str) -> int:
    """Reproducible noise of a Gumbel distribution, in thousandths, rounded down: the greatest sums draw by weight."""
    h = int(sha256(key.encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def weighed(docs: DataFrame, gains: np.ndarray, longest: int, seed: int) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every whole text."""
    sent = docs.sparkSession.sparkContext.broadcast(gains)  # one number per bucket

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = sent.value
        for b in batches:
            words, features, weights, scores = [], [], [], []
            for key, value in zip(b.column(0).to_pylist(), b.column(1)):
                n = count = weight = 0
                for own, hashes in ngram_hashes(value.as_py() or b"", longest):
                    n, count = n + own, count + len(hashes)
                    weight += int(gain[np.array(hashes, np.uint32) % len(gain)].sum())
                words.append(n)
                features.append(count)
                weights.append(weight)
                scores.append(None if key is None else weight + gumbel(f"{seed}:{key}"))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), *(pa.array(x, pa.int64()) for x in (words, features, weights, scores))],
                ["doc_id", "n_words", "n_features", "weight", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        run, f"doc_id {kind}, n_words long, n_features long, weight long, score long"
    )


def resampled(
    docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, longest: int = 3, buckets: int = 10_000, seed: int = 42
) -> DataFrame:
    """Draw ``percent`` of the documents so that they read like ``target``, without replacement.

    One row per document: ``doc_id, n_words, n_features, weight, score, rank``. The features of a text are all runs of 1 to
    ``longest`` words, hashed into ``buckets``. A bucket gains by how much commoner it is in the target than in
    the corpus, and ``weight`` sums the gains of a text. ``score`` adds noise that depends on ``seed`` and doc_id alone, and the
    highest scores are drawn: ``rank`` counts them from 1, ties to the smaller doc_id, and is null for all others. Only documents of
    ``least_words`` or more take part.

    Letters A-Z count in either case; ASCII signs only part words. A null text has no words. A row without doc_id has no
    score and isn't drawn. Rows repeated under one doc_id each take part. An empty target or corpus counts as one in which every
    bucket is as common.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    found = stored(weighed(docs, gains, longest, seed), "resampling")
    able = F.col("score").isNotNull() & (F.col("n_words") >= least_words)
    drawn = found.filter(able).count() * percent // 100
    # Ranks come from a sort that is spread over tasks, however many documents take part.
    order = found.select("*", able.alias("_able"), (-F.col("score")).alias("_low")).withColumn("_late", ~F.col("_able"))
    ranked = count_preceding(order, ["_late"], ["_low", "doc_id"], "_able", "_before")
    rank = F.when(F.col("_able") & (F.col("_before") < drawn), F.col("_before") + 1)
    return ranked.select("doc_id", "n_words", "n_features", "weight", "score", rank.alias("rank"))
