"""Operators that learn: held-out accuracy on the documents tables, exact parts against brute force, odd rows."""

import re

import pytest
from pyspark.sql import functions as F

from starkit.llm import language, personal_data, queries, toxicity, url_rules
from starkit.llm.corpus import read_table


def test_language_of_held_out_documents(spark, sf001):
    found = queries.identify_languages(spark, sf001).filter("held_out")
    known = found.join(read_table(spark, sf001, "documents").select("doc_id", "lang"), "doc_id")
    right, total = known.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("lang")).first()
    assert right >= 0.97 * total and total > 100


def test_language_of_odd_texts(corpus, odd, clashing):
    model = language.fit(corpus([]))
    assert {(r.lang_pred, r.score) for r in language.identify(corpus(odd), model).collect()} == {("und", 0.0)}
    labelled = corpus(["the cat and the dog", "le chat et le chien"]).withColumn(
        "lang", F.when(F.col("doc_id") == 0, "en").otherwise("fr")
    )
    rows = sorted(language.identify(clashing(corpus([*odd, "the dog", "le chien"])), language.fit(labelled)).collect())
    assert [r.lang_pred for r in rows[:4]] == ["und"] * 4 and [r.lang_pred for r in rows[-2:]] == ["en", "fr"]
    assert all(0 <= r.score <= 1 for r in rows)


def test_toxicity_of_held_out_documents(spark, sf001):
    found = queries.score_toxicity(spark, sf001).filter("held_out")
    known = found.join(read_table(spark, sf001, "labels"), "doc_id").filter("toxic is not null")
    counts = {(r.toxic, r.predicted): r["count"] for r in known.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] >= 0.7 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) <= 0.03 * counts[0, 0]


def test_toxicity_without_labels_or_words(spark, corpus, odd, clashing):
    labels = spark.createDataFrame([(0, 0), (1, None), (None, 1)], "doc_id long, toxic int")
    docs = clashing(corpus(odd))
    rows = toxicity.scored(docs, toxicity.fit(docs, labels)).collect()
    assert len(rows) == len(odd) and {r.score for r in rows} == {0.0}


# Addresses and numbers made up for the test.
PERSONAL = (
    "write to a.b+c@mail.example.com, or x@y or b@c.de_m@n.org; host 10.0.0.1 and 300.1.1.1 and 1.2.3.4.5; "
    "card 4111 1111 1111 1111 or 4111111111111112, call +1 (017) 555-7713 or +12 or +1.2 (3) 4-567890123456789."
)


def plain_spans(t):
    digits = lambda s: re.sub(r"\D", "", s)
    yield from ((0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", t))
    yield from ((1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", t) if all(int(x) < 256 for x in m[0].split(".")))
    yield from ((2, *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", t) if 16 <= len(digits(m[0])) <= 19 and personal_data.luhn(digits(m[0])))
    yield from ((3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", t) if 8 <= len(digits(m[0])) <= 15)


def test_exact_personal_data_matches_plain_patterns(corpus, odd, clashing):
    texts = [t if len(t or "") < 10_000 else t[:5000] for t in odd] + [PERSONAL, PERSONAL[::-1], "1" * 5000, "@" * 50, "a@" * 50 + "b.c"]
    rows = sorted(personal_data.found(clashing(corpus(texts))).collect())
    assert [[tuple(s) for s in r.exact] for r in rows] == [list(plain_spans(t or "")) for t in texts]
    assert all(len(r.exact) >= 5 for r in rows if texts[r.doc_id] == PERSONAL)


def test_numbers_written_otherwise_are_added(corpus, text):
    texts = [f"{text(k, 5)} +1 ({100 + k}) 555-{1000 + k} {text(k + 1, 5)} {k}00 {4000 + k}" for k in range(600)]
    texts.append(f"{text(1, 5)} 1 (321) 555-1234 {text(2, 5)}")
    rows = {r.doc_id: r for r in personal_data.found(corpus(texts)).collect()}
    assert [texts[600][s["start"] : s["end"]] for s in rows[600].added] == ["1 (321) 555-1234"]


def test_forms_that_are_common_in_the_corpus_are_added(corpus, text):
    # Addresses and numbers made up for the test; every tenth document holds the usual forms, the others another one.
    def card(k):
        return next(n for c in range(10) if personal_data.luhn(n := f"37{10**11 + 7919 * k}"[:14] + str(c)))

    forms = [
        lambda k: f"({200 + k}) 555-{1000 + k}", lambda k: f"{200 + k}-555-{1000 + k}", lambda k: f"ann{k} [at] mail{k} [dot] com",
        lambda k: f"10[.]{k % 250}[.]3[.]{k % 200}", card,
    ]
    clean = [lambda k: f"2019-05-{10 + k % 20} 10", lambda k: f"a{10**9 + k}f", lambda k: f"{1900 + k % 99} {1901 + k % 99} {1902 + k % 99}"]
    texts, wanted = [], []
    for k in range(600):
        usual = f"a{k}@mail.com , 10.1.2.{k % 250} , 4111 1111 1111 1111 , +1 ({200 + k}) 555-{1000 + k}"
        form = "" if k % 10 == 0 else forms[k % 5](k)
        texts.append(f"{text(k, 9)} {form or usual} {text(k + 1, 9)} {clean[k % 3](k)} {text(k + 2, 5)}")
        wanted.append([form] if form else [])
    rows = sorted(personal_data.found(corpus(texts)).collect())
    added = [[texts[r.doc_id][s["start"] : s["end"]] for s in r.added] for r in rows]
    assert [(a, w) for a, w in zip(added, wanted) if a != w] == []


RULES = [("allow", "com/"), ("block", "bad.com/x/"), ("allow", "www.bad.com/x/"), ("block", "net/casino/")]


def test_url_rules(spark):
    cases = {
        "http://A.Com/x": ("a.com", "/x", "com/", "allow"), "https://m.bad.com/x/1?q#f": ("m.bad.com", "/x/1", "bad.com/x/", "block"),
        "https://www.bad.com/x/": ("www.bad.com", "/x/", "www.bad.com/x/", "allow"), "http://notbad.com/x/": ("notbad.com", "/x/", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "allow"), "http://a.com?u=http://b.net/": ("a.com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    rows = sorted(url_rules.judged(pages, RULES).collect())
    assert [tuple(r)[1:] for r in rows] == list(cases.values())
    assert url_rules.judged(pages.limit(0), RULES).count() == 0


def test_mined_combinations_reach_hosts_without_a_rule(spark):
    urls = [f"http://h{k}.net/casino/{k}" for k in range(60)] + [f"http://h{k}.net/news/{k}" for k in range(60)]
    urls += ["http://other.org/casino/1", "http://other.org/news/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = {r.page_id: r.verdict for r in url_rules.judged(pages, RULES).collect()}
    assert [verdicts[k] for k in (0, 60, 120, 121)] == ["block", "allow", "block", "allow"]
