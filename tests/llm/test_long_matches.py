"""Removal of long repeated strings against a count of every string, on made-up texts."""

import random
from collections import Counter

import pytest

from starkit.llm import long_matches
from starkit.llm.long_matches import SuffixFamily, entries, suffixes, without_long_matches


def plain(texts, least):
    """Per text what is left and the runs that went, by counting every string of ``least`` bytes."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[k : k + least] for r in raw for k in range(len(r) - least + 1))
    out = []
    for r in raw:
        gone = bytearray(len(r) + 1)
        for k in range(len(r) - least + 1):
            if seen[r[k : k + least]] > 1:
                gone[k : k + least] = b"\1" * least
        edges = [k for k in range(len(r) + 1) if gone[k] != (gone[k - 1] if k else 0)]
        out.append((bytes(c for c, g in zip(r, gone) if not g), list(zip(edges[::2], edges[1::2]))))
    return out


def result(rows):
    return [(bytes(r.kept), [(s.start, s.end) for s in r.removed]) for r in sorted(rows.collect(), key=lambda r: r.doc_id)]


@pytest.fixture
def texts(text, odd):
    """Copies, passages at many offsets and of lengths about the limit, overlaps, periods, and repeats inside one text."""
    rng = random.Random(4)
    shared = [text(900 + k, 120) for k in range(6)]
    out = [*odd[:-1], text(1, 900), text(1, 900), text(1, 900)[37:], "a" * 199, "b" * 200, "c" * 201, "c" * 450, "ab" * 300, "xyz" * 80]
    for k in range(60):
        passage = rng.choice(shared)
        start = rng.randrange(0, 150)
        passage = passage[start : start + rng.choice([150, 190, 199, 200, 201, 213, 260, 400])]
        out.append(text(k, rng.randrange(0, 60)) + passage + text(100 + k, rng.randrange(0, 60)) + rng.choice(["", passage, "é" + passage]))
    return out


@pytest.mark.parametrize("batches", [1, 2, 5])
def test_same_as_counting_every_string(corpus, clashing, texts, batches):
    assert result(without_long_matches(clashing(corpus(texts)), batches=batches)) == plain(texts, 200)


def test_long_texts_are_divided_without_a_seam(corpus, text):
    long = text(7, 80_000)
    assert len(long) > 2 * long_matches.SEGMENT
    rows = [long, "<" + long[long_matches.SEGMENT - 150 : long_matches.SEGMENT + 150] + ">", "<" + long[-260:]]
    expected = [[(long_matches.SEGMENT - 150, long_matches.SEGMENT + 150), (len(long) - 260, len(long))]]
    assert [r[1] for r in result(without_long_matches(corpus(rows)))][:1] == expected


def test_very_common_passage(corpus, text):
    line = text(3, 90)[:230]
    rows = [text(k + 10, 30) + line + text(k + 5000, 30) for k in range(600)]
    assert result(without_long_matches(corpus(rows))) == plain(rows, 200)


def test_empty_table_repeated_rows_and_rows_without_id(corpus, text):
    assert without_long_matches(corpus([])).collect() == []
    rows = [(1, text(1, 100)), (1, text(1, 100)), (None, text(2, 100)), (2, text(2, 100)), (3, None)]
    got = sorted((r.doc_id or 0, len(r.kept)) for r in without_long_matches(corpus(rows)).collect())
    assert got == [(0, len(text(2, 100))), (1, 0), (1, 0), (2, len(text(2, 100))), (3, 0)]


def test_levels_grow_geometrically(corpus, text):
    family = SuffixFamily()
    for k in range(7):
        docs = corpus([(k, text(k, 80)), (100 + k, text(k // 2, 80))])
        family.add(entries(docs.selectExpr("doc_id", "cast(text as binary) text"), 200, suffixes))
    assert [size for size, _ in family.levels] == [4, 2, 1]
    matched = {r.doc_id for r in family.merged().filter(f"state & {long_matches.REPEATED} > 0").collect()}
    assert matched == {0, 1, 2, 3} | {100 + k for k in range(7)}
