"""The streaming merge ends where the batch merge does, however the feed is cut and restarted.

The catalog rows and changes are made up for the test: repeated titles, a late change,
a redelivered change, a delete, an insert and an invalid operation.
"""

import datetime as dt
import os
import tempfile

import pytest

from oracle import multiset
from starkit.catalog import RAW_TITLES_SCHEMA, TITLE_UPDATES_SCHEMA
from starkit.operators import changes
from starkit.operators.clean import clean_titles
from starkit.operators.model import build_star
from starkit.operators.reports import kpi_cards
from starkit.streaming.catalog_stream import KPI_CARDS, CatalogStream, read_change_stream


def _title(show_id, type_="Movie", director="Ann Lee"):
    return (show_id, type_, f"Title {show_id}", director, "Bo Kim", "France", "March 7, 2019", 2019, "PG", "90 min", "Dramas", "Plain")


BASE = [_title("s1"), _title("s1"), _title("s2", "TV Show", "ann lee"), _title("s3"), _title("s4", director=None)]


def _change(cid, show_id, op, changed_h, arrived_h, type_="Movie", director="Eve Roy"):
    t0 = dt.datetime(2026, 1, 1)
    image = _title(show_id, type_, director)[1:] if op and op.strip().lower() == "upsert" else (None,) * 11
    return (cid, show_id, op, t0 + dt.timedelta(hours=changed_h), t0 + dt.timedelta(hours=arrived_h), *image)


CHANGES = [
    _change(1, "s1", "upsert", 5, 1, director="Di Wu"),
    _change(2, "s1", "upsert", 3, 2, director="Old Name"),  # late: older than change 1, arrives later
    _change(3, "s2", " DELETE", 4, 3),
    _change(4, "s9", "upsert", 1, 4, type_="TV Show"),  # a new title
    _change(5, "s3", "merge", 9, 5),  # invalid operation
    _change(1, "s1", "upsert", 5, 1, director="Di Wu"),  # redelivered copy
    _change(6, "s4", "Upsert", 2, 6, director="Cy Diaz"),
]


@pytest.fixture()
def inputs(spark):
    base = spark.createDataFrame(BASE, RAW_TITLES_SCHEMA)
    updates = spark.createDataFrame(CHANGES, TITLE_UPDATES_SCHEMA)
    return base, updates


def _deliver(spark, updates_rows, folder, cuts):
    for part in cuts:
        rows = [updates_rows[i] for i in part]
        spark.createDataFrame(rows, TITLE_UPDATES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("cuts,restart_after", [([[0, 1, 2, 3, 4, 5, 6]], None), ([[0], [1, 2], [3, 4, 5], [6]], 2), ([[6, 5], [4, 3, 2, 1, 0]], 1)])
def test_stream_equals_batch_merge(spark, inputs, cuts, restart_after):
    base, updates = inputs
    work = tempfile.mkdtemp(prefix="stream-", dir=os.environ.get("TMPDIR", "/tmp"))
    landing, checkpoint = f"{work}/landing", f"{work}/checkpoint"
    stream = CatalogStream(base, f"{work}/state", {"kpi_cards": KPI_CARDS}, fold_every=2)
    first = cuts if restart_after is None else cuts[:restart_after]
    _deliver(spark, CHANGES, landing, first)
    stream.start(read_change_stream(spark, landing, files_per_batch=1), checkpoint).awaitTermination()
    if restart_after is not None:
        _deliver(spark, CHANGES, landing, cuts[restart_after:])
        restarted = CatalogStream(base, f"{work}/state", {"kpi_cards": KPI_CARDS}, fold_every=2)
        restarted.start(read_change_stream(spark, landing, files_per_batch=1), checkpoint).awaitTermination()
        stream = restarted
    expected = changes.apply_winners(base, changes.winners(updates))
    assert multiset(map(tuple, stream.current().collect())) == multiset(map(tuple, expected.collect()))
    cards = kpi_cards(build_star(clean_titles(expected), f"{work}/keys")).first()
    assert tuple(stream.summary("kpi_cards").first()) == tuple(cards)
    directors = {r.director for r in stream.current().collect()}
    assert "Old Name" not in directors and "Di Wu" in directors


def test_a_batch_writes_only_changed_titles_and_is_counted_once(spark, inputs):
    base, updates = inputs
    stream = CatalogStream(base, tempfile.mkdtemp(prefix="stream-", dir=os.environ.get("TMPDIR", "/tmp")) + "/state", {"kpi_cards": KPI_CARDS})
    change = updates.filter("change_id = 6")
    stream.process(change, 0)
    stream.process(change, 0)  # replayed after its commit
    stream.process(change, 1)  # delivered again
    for batch in (0, 1):
        assert [r.show_id for r in spark.read.parquet(f"{stream.state}/batches/{batch}/winners").collect()] == ["s4"]
    # s1 twice, s3 and s4 are films, s2 is a series; Ann Lee in two spellings and Cy Diaz direct them.
    assert tuple(stream.summary("kpi_cards").first()) == (5, 4, 1, 2)
