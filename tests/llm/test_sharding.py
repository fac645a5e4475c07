from collections import defaultdict

from pyspark.sql import functions as F

from starkit.llm.sharding import COPY_BITS, histogram_sorted


def check(rows, texts, shards):
    slots, weight = defaultdict(list), defaultdict(int)
    for r in rows:
        assert r.text == texts[r.doc_id] and r.size == len((r.text or "").encode()) + 16
        slots[r.shard].append(r.slot)
        weight[r.shard] += r.size
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(shards))
    return weight


def test_shards_are_near_equal_and_keep_copies_together(corpus, text, clashing):
    texts = [text(k % 900, 20 + k % 60) for k in range(3000)]
    rows = histogram_sorted(clashing(corpus(texts)), 5).collect()
    weight = check(rows, texts, 5)
    mean = sum(weight.values()) / 5
    assert max(abs(w - mean) for w in weight.values()) < 0.03 * mean
    where = defaultdict(set)
    for r in rows:
        where[r.text].add(r.shard)
    assert sum(len(s) > 1 for s in where.values()) == 0


def test_a_group_larger_than_a_shard_is_divided(corpus, text):
    texts = ["the same text in a third of the rows"] * 1000 + [text(k, 8) for k in range(2000)]
    weight = check(histogram_sorted(corpus(texts), 8, task_bytes=4096).collect(), texts, 8)
    mean = sum(weight.values()) / 8
    assert max(abs(w - mean) for w in weight.values()) < 0.03 * mean


def test_odd_rows(corpus, odd):
    check(histogram_sorted(corpus(odd), 3).collect(), odd, 3)
    assert histogram_sorted(corpus([]), 3).count() == 0


def sort_and_cut(rows, shards):
    """Shard per doc_id: sort whole groups of equal texts by hash, and cut each shard at the nearest end of a group."""
    groups = defaultdict(list)
    for r in rows:
        groups[r.place].append(r)
    ends, total = [0], 0
    for place in sorted(groups):
        total += sum(r.size for r in groups[place])
        ends.append(total)
    cuts = [min(range(len(ends)), key=lambda k: (abs(ends[k] - total * s / shards), -k)) for s in range(1, shards)]
    return {r.doc_id: sum(c <= k for c in cuts) for k, place in enumerate(sorted(groups)) for r in groups[place]}


def test_same_as_sorting_groups_and_cutting(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    place = F.shiftright(F.xxhash64(F.coalesce("text", F.lit(""))), COPY_BITS)
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    expected = sort_and_cut(docs.select("doc_id", place.alias("place"), size.alias("size")).collect(), 40)
    assert {r.doc_id: r.shard for r in histogram_sorted(docs, 40, tolerance=0).collect()} == expected
    close = histogram_sorted(docs, 40).groupBy("text").agg(F.count_distinct("shard").alias("shards"), F.sum("size").alias("size"))
    assert close.filter("shards > 1").count() == 0
