"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkit.llm.corpus import sampled

BUCKETS = 1 << 16
CHARS_AT_ONCE = 1 << 20
LETTER = r"\p{L}"


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of a text's 1-, 2- and 3-character sequences, lower-cased, a bounded part at a time."""
    for at in range(0, len(text), CHARS_AT_ONCE):
        part = text[at : at + CHARS_AT_ONCE + 2].lower()
        c = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        one = c * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ c[1:]) * np.uint32(0x85EBCA6B)
        three = (two[:-1] ^ c[2:]) * np.uint32(0xC2B2AE35)
        yield from ((h >> np.uint32(16)).astype(np.intp) for h in (one, two, three))


@dataclass
class LanguageModel:
    """``log_probability[language, bucket]`` and the learned languages."""

    languages: list[str]
    log_probability: np.ndarray


def fit(labelled: DataFrame, max_rows: int = 20_000) -> LanguageModel:
    """Learn from ``doc_id, text, lang``, on about ``max_rows`` rows at the most, chosen by hash.

    Rows without text or language teach nothing. Without any row to learn from, the model
    knows no language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for b in batches:
            for text, lang in zip(b.column(0), b.column(1)):
                own = totals.setdefault(lang.as_py(), np.zeros(BUCKETS, dtype=np.int64))
                for h in ngrams(text.as_py()):
                    own += np.bincount(h, minlength=BUCKETS)
        for lang, own in totals.items():
            bucket = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(bucket)), pa.array(bucket), pa.array(own[bucket])], ["lang", "bucket", "n"]
            )

    rows = sampled(labelled.filter("text is not null and lang is not null"), "doc_id", max_rows)
    counts = rows.select("text", "lang").mapInArrow(count, "lang string, bucket long, n long")
    # At most one row per language and bucket comes back, whatever the corpus holds.
    counts = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), BUCKETS), 0.5)
    table[pd.Categorical(counts["lang"], languages).codes, counts["bucket"]] += counts["n"]
    return LanguageModel(languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, unknown: str = "und") -> DataFrame:
    """``doc_id, lang_pred, score`` for every whole text.

    Log-probabilities are summed over all n-grams of a text. The score is the posterior with the evidence
    divided by the square root of its size, since neighbouring n-grams overlap and would
    make every long text certain. A text that is null or has no letter is ``unknown`` with
    score 0, as is every text if the model knows no language. Ties go to the first
    language in alphabetical order.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # languages x 65,536 numbers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, languages = sent.value.log_probability, sent.value.languages
        for b in batches:
            lettered = pc.fill_null(pc.match_substring_regex(b.column(1), LETTER), False)
            names, scores = [], []
            for text, has_letter in zip(b.column(1), lettered.to_pylist()):
                if not has_letter or not languages:
                    names.append(unknown)
                    scores.append(0.0)
                    continue
                total, n = np.zeros(len(languages)), 0
                for h in ngrams(text.as_py()):
                    total += [row.take(h).sum(dtype=np.float64) for row in table]
                    n += len(h)
                best = int(total.argmax())
                names.append(languages[best])
                scores.append(float(1 / np.exp((total - total[best]) / np.sqrt(n)).sum()))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
