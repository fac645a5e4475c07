import re

from starkit.llm.decontamination import contaminated

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute(text, items, n):
    own, hit, found = WORD.findall((text or "").encode().lower()), set(), set()
    for item, question in items:
        words = WORD.findall((question or "").encode().lower())
        for k in range(max(1, len(words) - n + 1) if words else 0):
            window = words[k : k + n]
            for at in range(len(own) - len(window) + 1):
                if own[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(item)
    return len(own), hit, found


def test_matches_brute_force_in_one_block_or_many(spark, corpus, odd, text, clashing):
    items = [(1, text(1, 30)), (2, "Short answer!"), (3, None), (4, "..."), (5, text(1, 30)), (5, "élan Vital"), (None, text(2, 20))]
    passage = text(1, 30).split()
    texts = [t if len(t or "") < 10_000 else t[:3000] for t in odd] + [
        text(7, 12) + " " + ", ".join(passage[5:17]).upper() + "\n\n" + text(8, 5), " ".join(passage[:9]), "a short--ANSWER here; short answer",
        "short answers", text(1, 30), text(2, 20),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    named = [i for i in items if i[0] is not None]
    for block_bytes in (1 << 20, 60):
        rows = contaminated(clashing(corpus(texts)), benchmark, 10, block_bytes).collect()
        assert len(rows) == len(texts)
        for r in rows:
            raw = (texts[r.doc_id] or "").encode()
            words = {k for p in r.passages for k in range(p["first"], p["last"] + 1)}
            assert (r.n_words, words, {p["item_id"] for p in r.passages}) == brute(texts[r.doc_id], named, 10)
            for p in r.passages:  # the offsets lead to the same words in the original
                assert len(WORD.findall(raw[p["start"] : p["end"]].lower())) == p["last"] - p["first"] + 1


def test_empty_tables(spark, corpus):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.passages for r in contaminated(corpus(["some words"]), none).collect()] == [[]]
    assert contaminated(corpus([]), none).count() == 0


def test_repeated_rows_each_keep_a_row(spark, corpus):
    items = spark.createDataFrame([(k, f"question number {w}") for k, w in enumerate(("one", "two", "three"))], "item_id long, text string")
    docs = corpus([(1, "question number two"), (1, "question number two"), (1, "another question altogether"), (None, None), (None, None)])
    for block_bytes in (1 << 20, 20):
        found = contaminated(docs, items, 10, block_bytes).collect()
        assert sorted((r.doc_id or 0, r.n_words, [p["item_id"] for p in r.passages]) for r in found) == [
            (0, 0, []), (0, 0, []), (1, 3, []), (1, 3, [1]), (1, 3, [1]),
        ]
