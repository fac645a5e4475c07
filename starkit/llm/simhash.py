"""Near duplicates by SimHash: 64-bit fingerprints linked through Gray-ordered hierarchical indexes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkit.llm.components import connected
from starkit.llm.corpus import stored

ALL_BITS = (1 << 64) - 1
# Shingles hashed at a time, so that a text of any length needs little memory.
SHINGLES_AT_ONCE = 500_000


def fingerprint(text: bytes, words: int) -> int:
    """SimHash of a text's word shingles, repeats included; a text without words gives 0.

    ASCII letters are lower-cased and words end at ASCII white space. A bit is set if it
    is set in more than half of the shingles' XXH64 hashes (seed 42).
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    n = max(1, len(tokens) - words + 1)
    ones = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, SHINGLES_AT_ONCE):
        part = tokens[at : min(at + SHINGLES_AT_ONCE, n) + words - 1]
        shingles = zip(*(part[k:] for k in range(words))) if len(part) >= words else [part]
        hashes = np.array([digest(s, 42) for s in map(b" ".join, shingles)], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, fingerprint long`` (the 64 bits, signed) of every whole text; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [fingerprint(t.as_py() or b"", words) for t in b.column(1)]
            found = pa.array(np.array(found, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([b.column(0), found], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, f"doc_id {kind}, fingerprint long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each 64-bit code in the Gray sequence, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Fingerprints in Gray order under levels of nodes that hold what their members share.

    A node keeps a mask of the bits on which all its members agree, and their values. Bits
    that an upper node has settled are not looked at again below it: a search adds up the
    differences on its way down and drops a whole node once they exceed the limit.
    """

    FAN = 16

    def __init__(self, codes: np.ndarray):
        """``codes``: unsigned 64-bit, in Gray order."""
        masks, values = np.full(len(codes), ALL_BITS, dtype=np.uint64), codes
        self.levels = [[masks, values, None]]
        while len(values) > self.FAN:
            starts = np.arange(0, len(values), self.FAN)
            common = np.bitwise_and.reduceat(masks, starts)
            common &= ~(np.bitwise_or.reduceat(values, starts) ^ np.bitwise_and.reduceat(values, starts))
            parents = np.arange(len(values)) // self.FAN
            self.levels[-1][0] = masks & ~common[parents]  # what is left to compare below the parent
            masks, values = common, values[starts] & common
            self.levels.append([masks, values, None])

    def join(self, most: int, block: int = 256) -> np.ndarray:
        """For each code the position of a linked one that stands for its component.

        Codes are linked if at most ``most`` bits differ. Blocks of codes search the
        index one after another; nodes whose members all belong to the searching
        code's component already are skipped, so a dense group costs no all-pairs work.
        """
        n = len(self.levels[0][1])
        codes, label = self.levels[0][1], np.arange(n)
        near = np.flatnonzero(np.bitwise_count(codes[1:] ^ codes[:-1]) <= most)
        label = _merge(label, near, near + 1)
        for at in range(0, n, block):
            whole = self._uniform(label)
            query = np.arange(at, min(at + block, n))
            top = len(self.levels) - 1
            q = np.repeat(query, len(self.levels[top][1]))
            node = np.tile(np.arange(len(self.levels[top][1])), len(query))
            gone = np.zeros(len(q), dtype=np.uint8)
            for level in range(top, -1, -1):
                masks, values, _ = self.levels[level]
                gone = gone + np.bitwise_count((codes[q] ^ values[node]) & masks[node])
                stay = (gone <= most) & (whole[level][node] != label[q])
                q, node, gone = q[stay], node[stay], gone[stay]
                if level:
                    below = len(self.levels[level - 1][1])
                    q, gone = np.repeat(q, self.FAN), np.repeat(gone, self.FAN)
                    node = (node[:, None] * self.FAN + np.arange(self.FAN)).ravel()
                    real = node < below
                    q, node, gone = q[real], node[real], gone[real]
            if len(q):
                label = _merge(label, q, node)
        return label

    def _uniform(self, label: np.ndarray) -> list[np.ndarray]:
        """Per level and node: the component of all its members, or -1 if they have several."""
        out = [label]
        for _ in self.levels[1:]:
            starts = np.arange(0, len(out[-1]), self.FAN)
            low, high = np.minimum.reduceat(out[-1], starts), np.maximum.reduceat(out[-1], starts)
            out.append(np.where(low == high, low, -1))
        return out


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Component labels after linking ``a[i]`` with ``b[i]``; a label is its component's smallest position."""
    label = label.copy()
    while True:
        x, y = label[a], label[b]
        if (x == y).all():
            return label
        low = np.minimum(x, y)
        np.minimum.at(label, x, low)
        np.minimum.at(label, y, low)
        while (label[label] != label).any():
            label = label[label]


def _split(mask: int, parts: int) -> list[int]:
    """Divide the bits outside ``mask`` into ``parts`` blocks; return ``mask`` with each block added."""
    free = [k for k in range(64) if not mask >> k & 1]
    cuts = [len(free) * k // parts for k in range(parts + 1)]
    return [mask | sum(1 << k for k in free[a:b]) for a, b in zip(cuts, cuts[1:])]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _links(nodes: DataFrame, most: int, bucket_size: int) -> list[DataFrame]:
    """Links between nodes (``code long, node``) whose codes differ in at most ``most`` bits.

    If at most ``most`` bits differ, one of ``most + 1`` blocks of bits is equal. So every
    code goes to one bucket per block, and each bucket is searched by itself through a
    Gray index. A bucket above ``bucket_size`` codes is not searched but divided again by blocks
    of its remaining bits, which is as exact; bits run out before this can go on for long.
    """
    schema = f"a {nodes.schema['node'].dataType.simpleString()}, b {nodes.schema['node'].dataType.simpleString()}"

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for pdf in batches:
            pdf = pdf if rest is None else pd.concat([rest, pdf], ignore_index=True)
            key = pdf[["mask", "bucket"]].to_numpy()
            starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]).any(axis=1)]) if len(pdf) else np.array([0])
            rest = pdf.iloc[starts[-1] :]  # its bucket may go on in the next batch
            yield _search_buckets(pdf, starts)
        if rest is not None and len(rest):
            yield _search_buckets(rest, np.array([0, len(rest)]))

    def _search_buckets(pdf: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        codes, ids = pdf["code"].to_numpy().view(np.uint64), pdf["node"].to_numpy()
        left, right = [], []
        for a, b in zip(starts, starts[1:]):
            if b - a < 2:
                continue
            order = np.argsort(gray_rank(codes[a:b]), kind="stable")
            label = GrayIndex(codes[a:b][order]).join(most)
            own = ids[a:b][order]
            linked = label != np.arange(len(label))
            left.append(own[linked])
            right.append(own[label[linked]])
        return pd.DataFrame({"a": np.concatenate(left or [ids[:0]]), "b": np.concatenate(right or [ids[:0]])})

    found, masks, waiting = [], {0: _split(0, most + 1)}, nodes.withColumn("mask", F.lit(0).cast("long"))
    while masks:
        children = F.create_map(
            *(x for m, kids in masks.items() for x in (F.lit(_signed(m)), F.array(*(F.lit(_signed(k)) for k in kids))))
        )
        dealt = waiting.select("code", "node", F.explode(children[F.col("mask")]).alias("mask"))
        dealt = dealt.withColumn("bucket", F.col("code").bitwiseAND(F.col("mask")))
        sizes = dealt.groupBy("mask", "bucket").count().filter("count > 1")
        sizes = stored(sizes, "simhash-buckets")
        large = sizes.filter(F.col("count") > bucket_size)
        small = dealt.join(sizes.filter(F.col("count") <= bucket_size), ["mask", "bucket"], "left_semi")
        found.append(
            small.repartition("mask", "bucket").sortWithinPartitions("mask", "bucket").mapInPandas(search, schema)
        )
        hot = [r.mask & ALL_BITS for r in large.select("mask").distinct().collect()]  # at most one per block
        masks = {m: _split(m, most + 1) for m in hot if m != ALL_BITS}
        if masks:
            waiting = stored(dealt.join(large, ["mask", "bucket"], "left_semi").drop("bucket"), "simhash-large")
    return found


def near_duplicates(docs: DataFrame, words: int, most: int, bucket_size: int = 16_384) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    Documents whose fingerprints differ in at most ``most`` bits are linked;
    ``component_id`` is the smallest doc_id reachable over links. ``fingerprint`` has 16
    lower-case hex digits; ``words`` is the shingle length.

    Equal fingerprints are one node, so copies cost nothing beyond their fingerprint. Texts without
    words, null ones included, have fingerprint 0 and are linked like any others. A
    row without doc_id keeps its fingerprint and takes part only through others that share
    it. An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, words), "simhash-fingerprints")
    nodes = prints.groupBy(F.col("fingerprint").alias("code")).agg(F.min("doc_id").alias("node"))
    nodes = stored(nodes.filter("node is not null"), "simhash-nodes")
    links = _links(nodes, most, bucket_size)
    pairs = links[0]
    for more in links[1:]:
        pairs = pairs.union(more)
    roots = connected(pairs).select(F.col("id").alias("node"), "component")
    grouped = nodes.join(roots, "node", "left").select(
        F.col("code").alias("fingerprint"), F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(grouped, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
