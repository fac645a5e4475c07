"""From raw documents to packed training sequences, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.llm import decontamination, exact_dedup, packing, queries, simhash, toxicity
from starkit.llm.corpus import read_table, remainder, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose calibrated toxicity reaches the threshold.

    The labels of one third of the documents stay out of training, so the stage can be judged.
    """
    labels = read_table(spark, sf_dir, "labels").filter(remainder("doc_id", 3) != 1)
    found = toxicity.scored(docs, toxicity.fit(docs, labels))
    return without(docs, found.filter(F.col("score") >= queries.TOXIC_FROM))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of equal texts."""
    return without(docs, exact_dedup.exact_duplicates(docs).filter("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    found = simhash.near_duplicates(docs, queries.SHINGLE_WORDS, queries.SIMHASH_BITS)
    return without(docs, found.filter("doc_id <> component_id"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten or more consecutive words of a benchmark item."""
    found = decontamination.contaminated(docs, read_table(spark, sf_dir, "benchmark"), queries.BENCHMARK_WORDS)
    return without(docs, found.filter(F.size("passages") > 0))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each document that is left its place in a training sequence."""
    return packing.packed_documents(docs, queries.vocabulary(), queries.SEQUENCE_LENGTH)


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents, with all their columns, whose doc_id is not among the rejected.

    Documents without doc_id can't be told apart and stay.
    """
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each is stored before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return docs
