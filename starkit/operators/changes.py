"""Applying a change feed of catalog corrections.

A change is valid when its operation, trimmed and case-blind, is 'upsert' or 'delete';
rows sharing a change_id are copies of one change. Per title the winner is the valid
change with the greatest (changed_at, change_id): arrival order never matters. Winners
are found with a ``max`` over a struct, an aggregate that Spark pre-combines in every
task, so a title changed millions of times costs no more shuffle than one changed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkit.catalog import IMAGE_COLUMNS, RAW_TITLE_COLUMNS
from starkit.functions.text import fold, strip
from starkit.operators.scan import count_preceding

VALID_OPS = ("upsert", "delete")
# How many changes of one title may meet in one task.
JOINED_TOGETHER = 100_000


def op_key(c: str = "op") -> F.Column:
    return fold(strip(c))


def distinct_changes(updates: DataFrame) -> DataFrame:
    """One row per change_id (redelivered copies are identical rows)."""
    return updates.dropDuplicates(["change_id"])


def valid_changes(updates: DataFrame) -> DataFrame:
    """Changes whose operation can be applied, with the normalized operation ``op_key``."""
    return updates.withColumn("op_key", op_key()).filter(F.col("op_key").isin(list(VALID_OPS)))


def rejected_changes(updates: DataFrame) -> DataFrame:
    """Changes whose operation cannot be applied, with the reason, one row per change."""
    k = op_key()
    changes = distinct_changes(updates.select("change_id", "show_id", "op"))
    return changes.filter(k.isNull() | ~k.isin(list(VALID_OPS))).select(
        "change_id",
        "show_id",
        "op",
        F.when(F.col("op").isNull() | (strip("op") == ""), F.lit("missing op")).otherwise(F.lit("unknown op")).alias("reason"),
    )


def winners(updates: DataFrame) -> DataFrame:
    """Per show_id with a valid change, the winning change: op_key, changed_at, change_id, image."""
    v = valid_changes(updates)
    best = v.groupBy("show_id").agg(
        F.max(F.struct("changed_at", "change_id", "op_key", *IMAGE_COLUMNS)).alias("_w")
    )
    return best.select("show_id", "_w.*")


def apply_winners(raw: DataFrame, won: DataFrame) -> DataFrame:
    """The current catalog: raw rows of untouched titles, plus one row per winning upsert."""
    untouched = raw.join(won.select("show_id"), "show_id", "left_anti")
    upserts = won.filter(F.col("op_key") == "upsert").select(*RAW_TITLE_COLUMNS)
    return untouched.select(*RAW_TITLE_COLUMNS).unionByName(upserts)


def merge_summary(raw: DataFrame, won: DataFrame) -> DataFrame:
    """Titles inserted, updated, deleted, unchanged, and deletes of unknown titles."""
    known = raw.select("show_id").distinct().withColumn("_known", F.lit(True))
    both = known.join(won.select("show_id", "op_key"), "show_id", "full")
    is_known = F.coalesce(F.col("_known"), F.lit(False))
    wide = both.agg(
        F.count_if((F.col("op_key") == "upsert") & ~is_known).alias("inserted"),
        F.count_if((F.col("op_key") == "upsert") & is_known).alias("updated"),
        F.count_if((F.col("op_key") == "delete") & is_known).alias("deleted"),
        F.count_if((F.col("op_key") == "delete") & ~is_known).alias("missing_deletes"),
        F.count_if(F.col("op_key").isNull() & is_known).alias("unchanged"),
    )
    return wide.unpivot([], wide.columns, "metric", "value").select("metric", F.col("value").cast("bigint"))


def late_changes(updates: DataFrame) -> DataFrame:
    """Valid changes that arrived after a newer change of the same title had arrived.

    ``newer`` counts, for a change c, the valid changes d of the same title with a
    greater (changed_at, change_id) and a strictly smaller ingested_at: a dominance
    count. Comparing all pairs of a title's changes is quadratic in the title's change
    count, so the count is split along the binary blocks of the change order instead:
    number the title's changes 0..n-1 by (changed_at, change_id); at each level l, the
    changes in the older half of a block of size 2^(l+1) count the changes of the newer
    half that arrived earlier. Every newer change lies in the newer half of exactly one
    block containing c, so the per-level counts add up to ``newer``. A block is one
    segment of a distributed ordered count, so even a title with a third of all changes
    is spread over many tasks; each change takes part in about log2(n) blocks. Changes meet their
    title's count in runs of ``JOINED_TOGETHER``, so no task gets all changes of one title there either.
    """
    v = distinct_changes(valid_changes(updates).select("change_id", "show_id", "changed_at", "ingested_at"))
    v = v.withColumn("_one", F.lit(True))
    ranked = count_preceding(v, ["show_id"], ["changed_at", "change_id"], "_one", "_rank")
    sizes = v.groupBy("show_id").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").withColumn(
        "_run", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_n") - 1) / JOINED_TOGETHER)))
    )
    with_n = ranked.withColumn("_run", F.floor(F.col("_rank") / JOINED_TOGETHER)).join(sizes, ["show_id", "_run"]).drop("_run")
    top_level = F.floor(F.log2(F.col("_n") - 1)).cast("int")
    exploded = with_n.withColumn("_level", F.explode(F.sequence(F.lit(0), top_level)))
    placed = exploded.withColumns(
        {
            "_block": F.expr("shiftright(_rank, _level + 1)"),
            "_newer_half": F.expr("(shiftright(_rank, _level) & 1) = 1"),
        }
    ).filter(
        # Keep a block only when its newer half holds at least one change.
        F.expr("shiftleft(_block, _level + 1) + shiftleft(1L, _level) < _n")
    )
    counted = count_preceding(
        placed, ["show_id", "_level", "_block"], ["ingested_at", "_newer_half", "change_id"], "_newer_half", "_earlier"
    )
    newer = (
        counted.filter(~F.col("_newer_half"))
        .groupBy("change_id")
        .agg(F.sum("_earlier").cast("bigint").alias("newer"))
        .filter(F.col("newer") > 0)
    )
    return v.join(newer, "change_id").select("change_id", "show_id", "changed_at", "ingested_at", "newer")


def counted_changes(updates: DataFrame) -> DataFrame:
    """The valid changes that end or begin a version: of those of a title at one moment, the greatest change_id."""
    same_moment = valid_changes(updates).groupBy("show_id", "changed_at")
    return same_moment.agg(F.max(F.struct("change_id", "op_key", *IMAGE_COLUMNS)).alias("_c")).select(
        "show_id", "changed_at", "_c.*"
    )


def arrived_changes(updates: DataFrame) -> DataFrame:
    """The valid changes that took effect when they arrived, with that moment as ``changed_at``, for :func:`title_versions`.

    A change that arrives after a newer one of its title never takes effect. Of those arriving together, the newest does.
    """
    late = late_changes(updates).select("change_id")
    in_time = valid_changes(updates).join(late, "change_id", "left_anti").groupBy("show_id", "ingested_at")
    return in_time.agg(F.max(F.struct("changed_at", "change_id", "op_key", *IMAGE_COLUMNS)).alias("_c")).select(
        "show_id", F.col("ingested_at").alias("changed_at"), "_c.change_id", "_c.op_key", *(f"_c.{c}" for c in IMAGE_COLUMNS)
    )


def title_versions(raw: DataFrame, counted: DataFrame) -> DataFrame:
    """Every version of every title with the span in which it was current: ``valid_from, valid_to``.

    Titles of the raw catalog are current from the start (``valid_from`` null), upserts from their
    changed_at; both end at the title's next change, or never (``valid_to`` null). ``counted`` comes from
    :func:`counted_changes`. Changes are numbered per title by a distributed count and meet their successor by
    number, so a title with very many changes is spread over many tasks.
    """
    moments = counted.select("show_id", "changed_at", F.lit(True).alias("_one"))
    numbered = count_preceding(moments, ["show_id"], ["changed_at"], "_one", "_number").drop("_one")
    following = numbered.select("show_id", (F.col("_number") - 1).alias("_number"), F.col("changed_at").alias("valid_to"))
    spans = numbered.join(following, ["show_id", "_number"], "left").drop("_number")
    upserts = counted.filter(F.col("op_key") == "upsert").join(spans, ["show_id", "changed_at"])
    first = numbered.filter("_number = 0").select("show_id", F.col("changed_at").alias("valid_to"))
    exported = raw.join(first, "show_id", "left").withColumn("valid_from", F.lit(None).cast("timestamp"))
    columns = [*RAW_TITLE_COLUMNS, "valid_from", "valid_to"]
    return exported.select(columns).unionByName(upserts.withColumn("valid_from", F.col("changed_at")).select(columns))
