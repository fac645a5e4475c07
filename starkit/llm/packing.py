"""Packing tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starkit.llm.corpus import stored

# Distinct words whose ids a worker remembers, and ids it holds before it hands them on.
WORDS_KEPT = 600_000
IDS_AT_ONCE = 4_000_000
# A control character with a token of its own.
MARK = b"\x01"


class WordIds(dict):
    """Token ids by word, as little-endian 32-bit bytes, for a vocabulary that drops white space.

    Such a tokenizer treats the words between white space one by one, so a word is
    encoded once and looked up from then on.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary)

    def of(self, texts: list[bytes]) -> Iterator[bytes]:
        if len(self) > WORDS_KEPT:
            self.clear()
        # Special tokens are found before letters are lower-cased, and the mark must stay
        # ours: texts that hold either are encoded whole.
        words = [None if b"<|" in t or MARK in t else t.lower().split() for t in texts]
        new = list({w for ws in words if ws for w in ws if w not in self})
        for at in range(0, len(new), 50_000):
            self._learn(new[at : at + 50_000])
        for t, ws in zip(texts, words):
            yield self._encode(t).tobytes() if ws is None else b"".join(map(self.__getitem__, ws))

    def _encode(self, text: bytes) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)
        return np.array(found[0].ids, dtype="<u4")

    def _learn(self, words: list[bytes]) -> None:
        """Encode many words at once, with a mark between them that shows where each ends."""
        ids, mark = self._encode((b" " + MARK + b" ").join(words)), self._encode(MARK)
        ends = np.flatnonzero(ids == mark[0]) * 4
        raw = ids.tobytes()
        self.update(zip(words, (raw[a:z] for a, z in zip([0, *(ends + 4).tolist()], [*ends.tolist(), len(raw)]))))


@lru_cache(maxsize=1)
def word_ids(vocabulary: str) -> WordIds:
    """The words a worker knows already; it keeps them from task to task."""
    return WordIds(vocabulary)


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Whole texts as token ids, cut only where a document exceeds ``capacity``.

    Returns ``doc_id, piece int, start long, length long, ids binary`` (little-endian
    unsigned 32-bit ids). Each document ends with ``end_id``, so an empty or null text is
    one piece of one id. ``vocabulary`` is the content of a tokenizer file; its tokenizer
    must lower-case text and drop white space.
    """
    send = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = np.array([end_id], dtype="<u4").tobytes()
    step = capacity * 4

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(send.value)
        names = ["doc_id", "piece", "start", "length", "ids"]
        for b in batches:
            rows, held = defaultdict(list), 0
            for at in range(0, b.num_rows, 500):
                part = b.slice(at, 500)
                for k, ids in enumerate(known.of([t.as_py() or b"" for t in part.column(1)])):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), step)):
                        rows["row"].append(at + k)
                        rows["piece"].append(piece)
                        rows["ids"].append(ids[start : start + step])
                    held += len(ids) // 4
                if held > IDS_AT_ONCE or at + 500 >= b.num_rows:
                    piece = np.array(rows["piece"], dtype=np.int64)
                    yield pa.RecordBatch.from_arrays([
                        b.column(0).take(pa.array(rows["row"])),
                        pa.array(piece.astype(np.int32)),
                        pa.array(piece * capacity),
                        pa.array([len(x) // 4 for x in rows["ids"]], pa.int64()),
                        pa.array(rows["ids"], pa.binary()),
                    ], names)
                    rows, held = defaultdict(list), 0

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids binary"
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, schema)


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that these lengths need, by dual-feasible functions.

    Such a function changes lengths so that whatever fitted one bin still does; the sum of
    the changed lengths is then a bound. One family counts lengths that leave less than a
    threshold free as a full bin and lengths below it as nothing (threshold 0: the plain
    sum), the other rounds lengths to fractions of a bin. The largest bound holds.
    """
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=capacity + 1)
    total = np.concatenate([[0], np.cumsum(count * np.arange(capacity + 1))])  # total[k]: of lengths below k
    upto = np.concatenate([[0], np.cumsum(count)])
    k = np.arange(capacity // 2 + 1)
    full = upto[-1] - upto[capacity - k + 1]
    part = total[capacity - k + 1] - total[k]
    best = int((full + -(-part // capacity)).max())
    x = np.arange(capacity + 1)
    for k in range(1, 20):  # a length's share in (k + 1)-ths of a bin, rounded down, counts in k-ths
        share = np.where((k + 1) * x % capacity == 0, k * x, (k + 1) * x // capacity * capacity)
        best = max(best, -(-int(count @ share) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length, for lengths in falling order.

    Each goes to the fullest bin with room for it. Open bins are kept by free space; the
    bits of one number say which amounts of free space exist, so the search is a shift.
    """
    bins, offsets = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = made = 0
    for i, n in enumerate(lengths.tolist()):
        fit = spaces >> n
        if fit:
            space = n + (fit & -fit).bit_length() - 1
            b = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, b, made = capacity, made, made + 1
        bins[i], offsets[i] = b, capacity - space
        if space > n:
            by_space[space - n].append(b)
            spaces |= 1 << (space - n)
    return bins, offsets


def pack(pieces: DataFrame, capacity: int, pieces_per_task: int = 50_000, rounds: int = 4) -> DataFrame:
    """Place pieces into as few sequences as can be found: adds ``sequence_id, offset``.

    ``pieces`` has ``doc_id, piece, length`` (1 to ``capacity``) and any other columns, which
    stay. Pieces are dealt by hash to partitions of about ``pieces_per_task`` and packed by
    best-fit decreasing. A partition that reaches its lower bound is certified: no packing
    of its pieces is shorter. The others exchange their pieces under a new hash and are packed
    again, as long as that saves sequences, for ``rounds`` rounds at most.

    Offsets are gapless from 0 inside a sequence. Ties in length are settled by doc_id and
    piece. Rows repeated under one doc_id are packed as often as they occur. An empty table gives an empty result.
    """
    schema = pieces.withColumns({
        "sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long"), "_gap": F.lit(0).cast("long"),
        "_part": F.lit(0).cast("long"),
    }).schema

    def packed(turn: int):
        def run(pdf: pd.DataFrame) -> pd.DataFrame:
            pdf = pdf.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
            lengths = pdf["length"].to_numpy()
            bins, offsets = best_fit_decreasing(lengths, capacity)
            made = int(bins.max()) + 1
            first = (turn << 56) + (int(pdf["_part"].iloc[0]) << 28)
            return pdf.assign(sequence_id=bins + first, offset=offsets, _gap=made - fewest_bins(lengths, capacity))

        return run

    def deal(rows: DataFrame, turn: int) -> DataFrame:
        parts = max(1, -(-rows.count() // pieces_per_task))
        part = F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(parts))
        out = rows.withColumn("_part", part).groupBy("_part").applyInPandas(packed(turn), schema)
        return stored(out, "packing")

    def made(rows: DataFrame) -> int:
        return rows.select("sequence_id").distinct().count()

    now = deal(pieces, 0)
    done = now.filter("_gap = 0")
    left = now.filter("_gap > 0")
    for turn in range(1, rounds):
        if left.select("_part").distinct().count() < 2:  # nobody to exchange with
            break
        again = deal(left.select(pieces.columns), turn)
        if made(again) >= made(left):
            break
        done, left = done.union(again.filter("_gap = 0")), again.filter("_gap > 0")
    return done.union(left).drop("_gap", "_part")


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the token ids of each sequence, from packed pieces that kept their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def packed_documents(docs: DataFrame, vocabulary: str, capacity: int) -> DataFrame:
    """Where each piece of each document goes: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    The ids themselves are reduced to their CRC-32 before pieces move; to carry them
    along, give ``token_pieces`` to ``pack`` as they are.
    """
    pieces = token_pieces(docs, vocabulary, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(stored(pieces, "token-pieces"), capacity)
