"""Applying the change feed continuously with Structured Streaming.

Changes arrive as a stream (any file or message source with the change-feed schema).
Each micro-batch is merged into a state table of winners, the latest valid change per
title, with the same ``max`` over (changed_at, change_id) as the batch merge. The max is
idempotent and order-free, so late arrivals, redelivered change_ids and replayed
batches cannot change the outcome, and the result does not depend on how the feed is
cut into batches.

The catalog is merged when it is read. A batch writes only the winners among its own
changes and, for each figure kept alongside, by how much they move it; however many
titles the catalog has, unchanged ones are never written again. Now and then the
batches so far are folded into one, so that a reader never merges many.

Progress lives in the streaming checkpoint: a restart with the same checkpoint and
state folder resumes after the last committed batch. A batch that failed half-way is
replayed and writes its own folder anew; one that was already committed is passed over.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starkit.catalog import IMAGE_COLUMNS, RAW_TITLE_COLUMNS, RAW_TITLES_SCHEMA, TITLE_CATALOG, TITLE_UPDATES_SCHEMA
from starkit.functions.text import fold
from starkit.operators import changes
from starkit.operators.clean import clean_titles
from starkit.operators.model import bridge
from starkit.sources.tables import materialize, read_parquet, write_parquet

WINNER_SCHEMA = (
    "show_id string, changed_at timestamp, change_id bigint, op_key string, "
    + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TITLE_UPDATES_SCHEMA.fields if f.name in IMAGE_COLUMNS)
)

COMMIT_SCHEMA = "batch_id long, folder string, folded boolean"


def read_change_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The change feed as a stream of Parquet files arriving in ``path``, with its declared schema."""
    reader = spark.readStream.schema(TITLE_UPDATES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def merge_winners(won: DataFrame) -> DataFrame:
    """The winners of several batches: the greatest (changed_at, change_id) per title."""
    best = won.groupBy("show_id").agg(F.max(F.struct("changed_at", "change_id", "op_key", *IMAGE_COLUMNS)).alias("_w"))
    return best.select("show_id", "_w.*")


@dataclass(frozen=True)
class Summary:
    """A figure kept current while changes stream in.

    ``count`` maps catalog rows to counts ``n`` under some keys, as ``schema`` says; counts of different titles must add up.
    ``combine`` turns the counts of the whole catalog, one row per key and none of zero, into the figure.
    """

    schema: str
    count: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]


def _add_up(counts: DataFrame) -> DataFrame:
    keys = [c for c in counts.columns if c != "n"]
    return counts.groupBy(*keys).agg(F.sum("n").alias("n")).filter("n <> 0")


def _card_counts(catalog: DataFrame) -> DataFrame:
    """Title, movie and series counts, and the rows of each case-blind director name."""
    clean = clean_titles(catalog, TITLE_CATALOG)
    counts = clean.agg(
        F.count(F.lit(1)).alias("titles"),
        F.count_if(F.col("type") == "Movie").alias("movies"),
        F.count_if(F.col("type") == "TV Show").alias("tv_shows"),
    ).unpivot([], ["titles", "movies", "tv_shows"], "kind", "n")
    names = bridge(clean, "show_id", TITLE_CATALOG.bridge("Director")).groupBy(fold("Director").alias("name")).count()
    return counts.select("kind", F.lit(None).cast("string").alias("name"), "n").unionByName(
        names.select(F.lit("director").alias("kind"), "name", F.col("count").alias("n"))
    )


def _cards(counts: DataFrame) -> DataFrame:
    def total(kind: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).cast("bigint").alias(kind)

    return counts.agg(total("titles"), total("movies"), total("tv_shows"), F.count_if(F.col("kind") == "director").alias("directors"))


# The dashboard's headline cards.
KPI_CARDS = Summary("kind string, name string, n long", _card_counts, _cards)


class CatalogStream:
    """Keeps the current catalog of ``base`` (the starting catalog) under ``state``.

    ``state/start`` holds the starting catalog and its counts, ``state/batches/<id>`` what each batch
    changed, ``state/folded/<id>`` all changes up to a batch, and ``state/commits`` which of these are complete.
    After ``fold_every`` batches they are folded into one. Folded batches stay on disk until
    whoever runs the stream removes them.
    """

    def __init__(self, base: DataFrame, state: str, summaries: dict[str, Summary] | None = None, fold_every: int = 20):
        self.spark = base.sparkSession
        self.state = state.rstrip("/")
        self.summaries = summaries or {}
        self.fold_every = fold_every
        self.base = base.select(*RAW_TITLE_COLUMNS)

    def _has(self, path: str) -> bool:
        try:
            self.spark.read.schema("x int").parquet(path)
            return True
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return False
            raise

    def _start(self) -> DataFrame:
        return read_parquet(self.spark, f"{self.state}/start/catalog", RAW_TITLES_SCHEMA)

    def _ensure_start(self) -> None:
        """Store the starting catalog once, with its counts."""
        if self._has(f"{self.state}/ready"):
            return
        write_parquet(self.base, f"{self.state}/start/catalog")
        for name, summary in self.summaries.items():
            write_parquet(summary.count(self._start()), f"{self.state}/start/{name}")
        # Marks the start as complete; a run stopped before this line redoes it.
        write_parquet(self.spark.range(1), f"{self.state}/ready")

    def _committed(self) -> tuple[int, list[str]]:
        """The last committed batch (-1: none) and the folders that together hold all changes so far."""
        if not self._has(f"{self.state}/commits"):
            return -1, []
        commits = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.state}/commits")
        folded = commits.agg(F.coalesce(F.max(F.when(F.col("folded"), F.col("batch_id"))), F.lit(-1))).first()[0]
        later = (F.col("batch_id") > folded) | (F.col("folded") & (F.col("batch_id") == folded))
        rows = commits.filter(later).collect()  # one row per batch since the last folding
        return max(r.batch_id for r in rows), [r.folder for r in rows]

    def _commit(self, batch_id: int, folder: str, folded: bool) -> None:
        row = self.spark.createDataFrame([(batch_id, folder, folded)], COMMIT_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(f"{self.state}/commits")

    def _read(self, table: str, schema: str, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.state}/{f}/{table}" for f in folders))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write what one micro-batch changes, then commit it."""
        self._ensure_start()
        last, folders = self._committed()
        if batch_id <= last:
            return
        own = f"batches/{batch_id}"
        new = materialize(changes.winners(batch), f"{self.state}/{own}/winners")
        if self.summaries:
            self._count_changes(new, folders, own)
        self._commit(batch_id, own, False)
        if len(folders) >= self.fold_every:
            self._fold(batch_id, [*folders, own])

    def _count_changes(self, new: DataFrame, folders: list[str], own: str) -> None:
        """Store how the kept counts move: what the batch's titles count now, less what they counted before."""
        titles = new.select("show_id")
        known = self._read("winners", WINNER_SCHEMA, folders).join(titles, "show_id", "left_semi")
        known = materialize(merge_winners(known), f"{self.state}/{own}/known")
        start = self._start().join(titles, "show_id", "left_semi")
        # Not stored: each count reads only the columns that it needs from the starting catalog.
        before = changes.apply_winners(start, known)
        # Each of these titles has a winner now, so none of its starting rows is left.
        after = merge_winners(known.unionByName(new)).filter("op_key = 'upsert'").select(*RAW_TITLE_COLUMNS)
        for name, summary in self.summaries.items():
            gone = summary.count(before).withColumn("n", -F.col("n"))
            write_parquet(_add_up(summary.count(after).unionByName(gone)), f"{self.state}/{own}/{name}")

    def _fold(self, batch_id: int, folders: list[str]) -> None:
        """Write the changes of several folders as one."""
        into = f"folded/{batch_id}"
        write_parquet(merge_winners(self._read("winners", WINNER_SCHEMA, folders)), f"{self.state}/{into}/winners")
        for name, summary in self.summaries.items():
            write_parquet(_add_up(self._read(name, summary.schema, folders)), f"{self.state}/{into}/{name}")
        self._commit(batch_id, into, True)

    def start(self, updates: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Run the merge over a change stream; progress is kept in ``checkpoint``."""
        self._ensure_start()
        writer = updates.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def current(self) -> DataFrame:
        """The current catalog: the starting one with all committed changes applied."""
        self._ensure_start()
        won = self._read("winners", WINNER_SCHEMA, self._committed()[1])
        return changes.apply_winners(self._start(), merge_winners(won))

    def summary(self, name: str) -> DataFrame:
        """A kept figure over the current catalog."""
        self._ensure_start()
        kept = self.summaries[name]
        return kept.combine(_add_up(self._read(name, kept.schema, ["start", *self._committed()[1]])))
