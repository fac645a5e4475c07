"""Cutting a corpus into shards of near-equal bytes by a histogram sort."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starkit.llm.corpus import stored

# The low bits of a sort key order the copies of one text; the bits above come from the text.
COPY_BITS = 24
PROBES = 64


def _cell_of(bounds: np.ndarray):
    """Spark function: how many of the sorted bounds are at or below a key."""

    @F.pandas_udf("long")
    def cell(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(), side="right"))

    return cell


def _probes(low: int, high: int) -> Iterator[int]:
    """Boundaries to try between two others: between texts if there are any, else between copies of one."""
    one = 1 << COPY_BITS if high - low > 1 << COPY_BITS else 1
    step = max(one, (high - low) // PROBES // one * one)
    return range(low + step, high, step)


def _larger_than(share: float, edges: list[int], weight: np.ndarray) -> np.ndarray:
    """Per cell whether it holds copies of one text that weigh more than ``share`` together."""
    text = np.array([e >> COPY_BITS for e in edges[:-1]])
    one = np.array([a >> COPY_BITS == (b - 1) >> COPY_BITS for a, b in zip(edges, edges[1:])])
    _, group = np.unique(text, return_inverse=True)
    return one & (np.bincount(group, weights=weight * one)[group] > share)


def histogram_sorted(
    docs: DataFrame,
    shards: int,
    row_bytes: int = 16,
    tolerance: float = 0.01,
    task_bytes: int = 64 << 20,
) -> DataFrame:
    """All documents with the shard they go to: ``doc_id, text, size, shard, slot``.

    A document weighs the UTF-8 bytes of its text (null: none) plus ``row_bytes``. Documents are
    ordered by a hash of their text, copies by a hash of doc_id, so copies lie together.
    Shards are ranges of that order. Their boundaries are found by counting: each round
    sums the exact bytes between candidate boundaries over all partitions, and adds
    candidates where a shard's boundary still misses its goal by more than ``tolerance`` of a shard, or
    where a range is too heavy for a task. Then the texts move once. Shards end between
    two texts, at the nearest place to their goal. Copies are only parted where they weigh more together than
    a shard.

    ``slot`` counts from 0 inside a shard without gaps. Rows repeated under one doc_id each
    get a slot. An empty table gives an empty result; shards may stay empty if there
    are fewer documents than shards.
    """
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    key = text_hash.bitwiseAND(~((1 << COPY_BITS) - 1)) + F.xxhash64("doc_id").bitwiseAND((1 << COPY_BITS) - 1)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + row_bytes
    keyed = docs.select("doc_id", "text", key.alias("key"), size.alias("size"))
    sizes = stored(keyed.select("key", "size"), "sharding")

    low, high = -(1 << 63), (1 << 63) - 1
    bounds = sorted({*_probes(low, high)})
    while True:
        found = sizes.groupBy(_cell_of(np.array(bounds, dtype=np.int64))("key").alias("cell"))
        cells = {r.cell: (r.bytes, r.rows) for r in found.agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()}
        weight = np.array([cells.get(k, (0, 0))[0] for k in range(len(bounds) + 1)], dtype=np.int64)
        rows = np.array([cells.get(k, (0, 0))[1] for k in range(len(bounds) + 1)], dtype=np.int64)
        edges, upto = [low, *bounds, high], np.cumsum(weight)
        share, goals = upto[-1] / shards, upto[-1] * np.arange(1, shards) / shards
        at = np.searchsorted(upto, goals)  # the cell in which each goal falls
        miss = np.minimum(upto[at] - goals, goals - (upto - weight)[at])
        large = _larger_than(share, edges, weight)
        coarse = {*at[miss > tolerance * share].tolist(), *np.flatnonzero(weight > task_bytes).tolist()}
        inner = [edges[k + 1] - edges[k] <= 1 << COPY_BITS and not large[k] and weight[k] <= task_bytes for k in range(len(weight))]
        more = {p for k in coarse if rows[k] > 1 and not inner[k] for p in _probes(edges[k], edges[k + 1])} - {*bounds}
        if not more:
            break
        bounds = sorted({*bounds, *more})

    # Each goal takes the nearest boundary at which a shard may end; a cell then belongs to one shard.
    free = np.array([k for k in range(len(weight) + 1) if k in (0, len(weight)) or edges[k] % (1 << COPY_BITS) == 0 or large[k]])
    sums = np.r_[0, upto][free]
    after = np.searchsorted(sums, goals).clip(1)
    ends = free[np.where(sums[after] - goals <= goals - sums[after - 1], after, after - 1)]
    shard = np.searchsorted(np.maximum.accumulate(ends), np.arange(len(weight)), side="right")
    before = np.cumsum(rows) - rows
    first = before[np.searchsorted(shard, shard, side="left")]
    table = pd.DataFrame({"cell": np.arange(len(weight)), "shard": shard.astype(np.int32), "before": before - first})
    table = docs.sparkSession.createDataFrame(table[rows > 0], "cell long, shard int, before long")
    in_cell = Window.partitionBy("cell").orderBy("key", "doc_id")
    return (
        keyed.withColumn("cell", _cell_of(np.array(bounds, dtype=np.int64))("key"))
        .withColumn("place", F.row_number().over(in_cell))
        .join(F.broadcast(table), "cell")  # one row per counted range, each about task_bytes of text
        .select("doc_id", "text", "size", "shard", (F.col("before") + F.col("place") - 1).alias("slot"))
    )
