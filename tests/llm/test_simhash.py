import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starkit.llm import simhash
from starkit.llm.components import connected


def brute_fingerprint(text, words):
    own = (text or "").encode().lower().split()
    shingles = [b" ".join(own[k : k + words]) for k in range(max(1, len(own) - words + 1))] if own else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def brute_components(codes, most):
    label = list(range(len(codes)))
    for i in range(len(codes)):
        for j in range(i):
            if (codes[i] ^ codes[j]).bit_count() <= most and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def clustered(n, seed):
    """Codes in groups whose members differ in a few bits, and lone ones."""
    rng = np.random.default_rng(seed)
    codes = []
    while len(codes) < n:
        code = int(rng.integers(0, 1 << 63)) * 2
        for _ in range(int(rng.integers(1, 30))):
            codes.append(code)
            for k in rng.integers(0, 64, 3):
                code ^= 1 << int(k)
    return codes[:n]


@pytest.mark.parametrize("n", [2, 17, 600])
def test_gray_index_finds_all_links(n):
    codes = np.array(sorted(set(clustered(n, n))), dtype=np.uint64)
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    assert simhash.GrayIndex(codes).join(4, block=64).tolist() == brute_components([int(c) for c in codes], 4)


def test_gray_neighbours_differ_in_one_bit():
    codes = np.arange(256, dtype=np.uint64)
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    assert (np.bitwise_count(codes[1:] ^ codes[:-1]) == 1).all()


@pytest.mark.parametrize("bucket_size", [16_384, 40])
def test_components_match_brute_force_however_buckets_are_divided(spark, monkeypatch, bucket_size):
    codes = clustered(400, 5)
    table = spark.createDataFrame(
        [(k, int(np.uint64(c).astype(np.int64))) for k, c in enumerate(codes)], "doc_id long, fingerprint long"
    )
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, words: docs)
    rows = simhash.near_duplicates(table, 4, 4, bucket_size).collect()
    assert [r.component_id for r in sorted(rows)] == brute_components(codes, 4)


def test_fingerprints_of_odd_texts(corpus, odd, clashing, monkeypatch):
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 1000)
    texts = [t if len(t or "") < 10_000 else t[:20_000] for t in odd]
    rows = sorted(simhash.near_duplicates(clashing(corpus(texts)), 4, 4).collect())
    assert [int(r.fingerprint, 16) for r in rows] == [brute_fingerprint(t, 4) for t in texts]
    assert [r.component_id for r in rows[:4]] == [0, 0, 0, rows[3].component_id]
    assert simhash.near_duplicates(corpus([]), 4, 4).count() == 0


def test_a_long_chain_is_one_component(spark):
    pairs = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    rows = connected(pairs.union(spark.createDataFrame([(900, 901)], "a long, b long"))).collect()
    assert {r.id: r.component for r in rows} == {**{k: 0 for k in range(301)}, 900: 900, 901: 900}
