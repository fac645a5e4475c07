"""The corpus jobs: each applies one operator to its whole table and returns a digest of the result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.llm import (
    decontamination, exact_dedup, language, long_matches, packing, personal_data, resampling, sharding, simhash,
    toxicity, url_rules, whitening,
)
from starkit.llm.corpus import read_table, remainder

SEQUENCE_LENGTH = 2048
SHARDS = 40
TOXIC_FROM = 0.7
SHINGLE_WORDS, SIMHASH_BITS = 4, 4
BENCHMARK_WORDS = 10
URL_RULES = [
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"),
]


def vocabulary(folder: str | None = None) -> str:
    """The content of the packing tokenizer's file; its folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of at most 2048 tokens."""
    return packing.packed_documents(read_table(spark, folder, "documents"), vocabulary(), SEQUENCE_LENGTH)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 40 shards of near-equal bytes."""
    return sharding.histogram_sorted(read_table(spark, folder, "documents"), SHARDS).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model learned from three quarters of the labelled ones."""
    docs, held = read_table(spark, folder, "documents"), remainder("doc_id", 4) == 2
    found = language.identify(docs, language.fit(docs.filter(~held)))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints link them."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), SHINGLE_WORDS, SIMHASH_BITS)


def find_benchmark_text(spark: SparkSession, folder: str) -> DataFrame:
    """Find all documents that repeat passages of the benchmark, and the items they repeat."""
    found = decontamination.contaminated(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), BENCHMARK_WORDS
    )
    words = F.array_distinct(F.flatten(F.transform("passages", lambda p: F.sequence(p["first"], p["last"]))))
    items = F.array_sort(F.array_distinct(F.transform("passages", lambda p: p["item_id"].cast("string"))))
    return found.select(
        "doc_id", "n_words", F.size(words).cast("long").alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.size("passages") > 0).alias("contaminated"),
    )


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_rules.judged(read_table(spark, folder, "pages"), URL_RULES)


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find e-mail and IP addresses, card and phone numbers in all documents."""
    found = personal_data.found(read_table(spark, folder, "documents"))
    names = F.array(*map(F.lit, personal_data.KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", *(count(k).alias(f"n_{name}") for k, name in enumerate(personal_data.KINDS)),
        F.sha2(listed(F.col("exact")), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("exact", "added"))).alias("spans"),
        (F.size("exact") + F.size("added")).cast("long").alias("n_spans"),
    )


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity with a model learned from two thirds of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held = remainder("doc_id", 3) == 1
    found = toxicity.scored(docs, toxicity.fit(docs, labels.filter(~held)))
    return found.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def group_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents with equal texts; the largest doc_id of a group stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"), keep="largest")


def draw_benchmark_like(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the twentieth of all documents that reads most like the benchmark, by importance weights."""
    found = resampling.resampled(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten all embeddings: one row per vector and leading component."""
    found, model = whitening.whitened(read_table(spark, folder, "embeddings"))
    explained = F.array(*(F.lit(float(e)) for e in model.explained)) if model else F.array().cast("array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, "at").alias("explained"), F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )


def remove_long_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Cut every string of 200 bytes that stands anywhere else out of all documents."""
    found = long_matches.without_long_matches(read_table(spark, folder, "documents"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
