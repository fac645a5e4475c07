"""Exact duplicates: equal texts form a group and one document of each group stays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkit.llm.corpus import texts


def exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are grouped by their 128-bit MD5 digest and, inside it, by their bytes, so two
    texts that merely share a digest stay apart. The grouping aggregates before it
    shuffles: a text copied into a third of the corpus reaches its reducer as one row per
    map task. Only groups of two or more are joined back, by digests alone.

    ``keep`` names the document that stays: the ``smallest`` or ``largest`` doc_id.
    A null text equals an empty one. Rows repeated under one doc_id are one document and
    share its verdict. A row without doc_id never stands for its group while another has
    one. An empty table gives an empty result.
    """
    chosen = {"smallest": F.min, "largest": F.max}[keep]
    rows = texts(docs).withColumns({"digest": F.md5("text"), "text_sha256": F.sha2("text", 256)})
    copied = (
        rows.groupBy("digest", "text")
        .agg(chosen("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .filter("group_size > 1")
        .select("digest", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    return (
        rows.drop("text")
        .join(copied, ["digest", "text_sha256"], "left")
        .withColumn("keep_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")))
        .select(
            "doc_id",
            "keep_id",
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )
