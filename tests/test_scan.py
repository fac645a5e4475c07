"""The distributed ordered counts agree with brute force, whatever the partitioning.

Inputs are small rows built here, with one segment holding most of the rows so that it
spans many range partitions.
"""

import random

import pytest
from pyspark.sql import functions as F

from starkit.operators import changes
from starkit.operators.model import dimension, numbered_labels
from starkit.operators.scan import count_preceding


def _rows(seed=7, n=600):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        seg = "hot" if i % 3 else f"s{rnd.randint(0, 20)}"
        rows.append((seg, rnd.randint(0, 50), i, rnd.random() < 0.4))
    return rows


@pytest.mark.parametrize("partitions", [1, 3, 7, 16])
def test_count_preceding_matches_brute_force(spark, partitions):
    rows = _rows()
    df = spark.createDataFrame(rows, "seg string, t int, id int, flag boolean")
    got = {r.id: r.n for r in count_preceding(df, ["seg"], ["t", "id"], "flag", "n", partitions).collect()}
    want = {
        id_: sum(1 for s2, t2, i2, f2 in rows if s2 == seg and f2 and (t2, i2) < (t, id_))
        for seg, t, id_, _ in rows
    }
    assert got == want


def test_labels_are_numbered_densely_and_in_order(spark):
    values = ["b", "a", None, "B", "é", "aa", "Z", "z"]
    df = spark.createDataFrame([(v, "same") for v in values * 2], "v string, w string")
    labels = numbered_labels(df, ["v", "w"])
    ordered = sorted(v for v in values if v is not None) + [None]
    assert sorted(dimension(labels, "v", "k").collect()) == list(zip(range(1, len(values) + 1), ordered))
    assert dimension(labels, "w", "k").collect() == [(1, "same")]


@pytest.mark.parametrize("joined_together", [100_000, 16])
def test_late_changes_match_brute_force(spark, monkeypatch, joined_together):
    monkeypatch.setattr(changes, "JOINED_TOGETHER", joined_together)
    rnd = random.Random(3)
    rows = []
    for cid in range(400):
        show = "hot" if cid % 2 else f"t{rnd.randint(0, 30)}"
        changed, arrived = rnd.randint(0, 40), rnd.randint(0, 40)
        rows.append((cid, show, "upsert" if cid % 5 else " DELETE ", changed, arrived))
    rows.append(rows[10])  # a redelivered copy
    df = spark.createDataFrame(rows, "change_id long, show_id string, op string, c int, a int").select(
        "change_id", "show_id", "op",
        F.timestamp_seconds(F.col("c") * 3600).alias("changed_at"),
        F.timestamp_seconds(F.col("a") * 3600).alias("ingested_at"),
    )
    got = {r.change_id: r.newer for r in changes.late_changes(df).collect()}
    distinct = {r[0]: r for r in rows}.values()
    want = {}
    for cid, show, _, c, a in distinct:
        n = sum(1 for cid2, s2, _, c2, a2 in distinct if s2 == show and (c2, cid2) > (c, cid) and a2 < a)
        if n:
            want[cid] = n
    assert got == want
