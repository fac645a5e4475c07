"""Importance resampling against a plain version that counts whole n-grams, on made-up texts."""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

from starkit.llm import resampling

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text):
    raw = bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode())
    words = WORD.findall(raw)
    return len(words), [b" ".join(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def plain(docs, target, buckets, percent, least):
    """``doc_id: n_features, weight, score, rank`` by counting one n-gram after another."""
    s, t = (Counter(crc32(f) % buckets for _, text in rows for f in runs(text)[1]) for rows in (docs, target))
    all_s, all_t = sum(s.values()), sum(t.values())

    def gain(b):
        return math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets))))

    out, able = {}, []
    for key, text in docs:
        n, found = runs(text)
        h = int(sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(crc32(f) % buckets) for f in found)
        out[key] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
        if n >= least:
            able.append((-out[key][2], key))
    for rank, (_, key) in enumerate(sorted(able)[: len(able) * percent // 100], 1):
        out[key][3] = rank
    return {k: tuple(v) for k, v in out.items()}


def found(rows):
    return {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in rows.collect()}


def test_same_as_counting_whole_ngrams(corpus, clashing, odd, text, monkeypatch):
    monkeypatch.setattr(resampling, "BYTES_AT_ONCE", 50)
    docs = list(enumerate([*odd, *(text(k, 15 + k) for k in range(60)), "A-b_C d/E:f 7g Ünd und"]))
    target = list(enumerate([text(3, 40), None, "", text(70, 50)]))
    got = found(resampling.resampled(clashing(corpus(docs)), corpus(target), 20, 20, 3, 500))
    assert got == plain(docs, target, 500, 20, 20)
    assert sum(r[3] is not None for r in got.values()) == 11


def test_blocks_of_any_size_give_the_same_runs(text, monkeypatch):
    raw = text(5, 300).encode()
    expected = Counter(map(crc32, runs(text(5, 300))[1]))
    for size in (1, 7, 64, 1 << 20):
        monkeypatch.setattr(resampling, "BYTES_AT_ONCE", size)
        parts = list(resampling.ngram_hashes(raw, 3))
        assert sum(n for n, _ in parts) == 300
        assert Counter(h for _, hashes in parts for h in hashes) == expected


def test_what_reads_like_the_target_is_drawn(corpus, text):
    like = "the quick answer to this question is that seven plus five makes twelve and nothing else will do here today ok"
    docs = corpus([text(k, 30) for k in range(95)] + [like] * 5)
    drawn = resampling.resampled(docs, corpus([like])).filter("rank is not null").collect()
    assert {r.doc_id for r in drawn} == set(range(95, 100))


def test_empty_tables_repeats_and_rows_without_id(corpus, text):
    assert resampling.resampled(corpus([]), corpus(["a b"])).collect() == []
    rows = [(1, text(1, 30)), (1, text(1, 30)), (None, text(2, 30)), (2, text(3, 30))]
    got = resampling.resampled(corpus(rows), corpus([]), percent=100).collect()
    assert sorted(r["rank"] or 0 for r in got) == [0, 1, 2, 3]
    assert [r.score for r in got if r.doc_id is None] == [None]
