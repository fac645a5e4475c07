import os
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starkit.llm import packing
from starkit.llm.queries import vocabulary


def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_word_by_word_ids_equal_whole_texts(odd):
    texts = [t or "" for t in odd] + ["Don't STOP,'sun'", "a<|endoftext|>b", "<|ENDOFTEXT|>", "mark \x01 inside", "Étè İ ΣΑΣ x\x85y"]
    known, own = packing.WordIds(vocabulary()), tokenizer()
    want = [np.array(own.encode(t, add_special_tokens=False).ids, dtype="<u4").tobytes() for t in texts]
    assert list(known.of([t.encode() for t in texts])) == want


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=9))
def test_bound_never_exceeds_the_fewest_bins(lengths):
    def least(rest, space):
        if not rest:
            return len(space)
        options = {s for s in space if s >= rest[0]}
        tries = [least(rest[1:], sorted([*space[: space.index(s)], *space[space.index(s) + 1 :], s - rest[0]])) for s in options]
        return min([*tries, least(rest[1:], sorted([*space, 20 - rest[0]]))])

    lengths = np.array(sorted(lengths, reverse=True))
    bins, offsets = packing.best_fit_decreasing(lengths, 20)
    assert packing.fewest_bins(lengths, 20) <= least(lengths.tolist(), []) <= bins.max() + 1


def test_round_trip_of_sequences(corpus, odd, clashing):
    own = tokenizer()
    docs = clashing(corpus(odd))
    packed = packing.pack(packing.token_pieces(docs, vocabulary(), 64), 64)
    joined = {r.sequence_id: bytes(r.ids) for r in packing.sequences(packed).collect()}
    parts = defaultdict(list)
    for r in packed.collect():
        assert joined[r.sequence_id][r.offset * 4 : (r.offset + r.length) * 4] == bytes(r.ids)
        parts[r.doc_id].append((r.piece, bytes(r.ids)))
    for k, t in enumerate(odd):
        want = np.array([*own.encode(t or "", add_special_tokens=False).ids, 0], dtype="<u4").tobytes()
        assert b"".join(ids for _, ids in sorted(parts[k])) == want
    assert max(map(len, joined.values())) <= 64 * 4


def test_partitions_exchange_until_certified(spark):
    rng = np.random.default_rng(1)
    rows = [(k, 0, int(n)) for k, n in enumerate(rng.integers(20, 60, 2000))]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    packed = packing.pack(pieces, 100, pieces_per_task=100).collect()
    used = defaultdict(list)
    for r in packed:
        used[r.sequence_id].append((r.offset, r.length))
    for places in used.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 100
    assert sorted(r.doc_id for r in packed) == list(range(2000))
    assert packing.pack(pieces.limit(0), 100).count() == 0


def test_crc_of_pieces(corpus):
    rows = packing.packed_documents(corpus([None]), vocabulary(), 2048).collect()
    assert [(r.length, r.ids_crc32, r.offset) for r in rows] == [(1, zlib.crc32(bytes(4)), 0)]
