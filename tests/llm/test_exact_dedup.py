from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starkit.llm.exact_dedup import exact_duplicates


@pytest.mark.parametrize("keep,chosen", [("smallest", min), ("largest", max)])
def test_groups_equal_texts(corpus, odd, clashing, keep, chosen):
    texts = odd + ["copy"] * 50 + ["Copy", "copy "]
    groups = defaultdict(list)
    for k, t in enumerate(texts):
        groups[t or ""].append(k)
    want = {(k, chosen(groups[t or ""]), len(groups[t or ""]), k == chosen(groups[t or ""])) for k, t in enumerate(texts)}
    rows = exact_duplicates(clashing(corpus(texts)), keep).drop("text_sha256").collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(texts)


def test_a_shared_digest_does_not_make_texts_equal(corpus, monkeypatch):
    monkeypatch.setattr(F, "md5", lambda column: F.lit("the same for all"))
    rows = exact_duplicates(corpus(["a", "b", "a"])).collect()
    assert {(r.doc_id, r.keep_id) for r in rows} == {(0, 0), (1, 1), (2, 0)}


def test_empty_table_and_missing_ids(corpus):
    assert exact_duplicates(corpus([])).count() == 0
    rows = exact_duplicates(corpus([(None, "a"), (4, "a"), (None, "alone")])).collect()
    assert sorted((r.doc_id is None, r.keep_id, r.kept) for r in rows if r.group_size == 2) == [(False, 4, True), (True, 4, False)]
    assert [r.kept for r in rows if r.group_size == 1] == [True]
