"""Order-dependent counting that stays distributed for inputs of any size.

A window over a large segment moves all its rows to one task. Here rows are range-partitioned
on segment and order key instead: each task counts its own slice, and a table of per-partition
totals (one row per partition, so its size is bounded by the partition count) supplies
what came before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starkit.session import run_folder
from starkit.sources.tables import materialize

def count_preceding(
    df: DataFrame,
    segment: list[str],
    order: list[str],
    flag: str,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the number of rows with ``flag`` true that precede each row in its segment.

    Rows of one segment (equal ``segment`` values) are ordered by ``order``, which must
    make rows unique within a segment so the result does not depend on partitioning. A
    segment may be arbitrarily large: the sort is range-partitioned on segment and order
    together, so one huge segment is split over many tasks. Each task counts within its
    own slice, then the count carried over from earlier slices of the same segment is
    added from a table with one row per partition.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_last() for c in segment + order]
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).withColumn("_pid", F.spark_partition_id())
    schema = T.StructType(
        ranged.schema.fields
        + [
            T.StructField("_local", T.LongType()),
            T.StructField("_inclusive", T.LongType()),
            T.StructField("_is_last", T.BooleanType()),
        ]
    )

    def local_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry_key, carry = None, 0
        held = None
        for pdf in batches:
            if pdf.empty:
                continue
            seg = pdf[segment]
            new = (seg != seg.shift()).any(axis=1).to_numpy()
            first_key = tuple(seg.iloc[0])
            new[0] = carry_key is None or first_key != carry_key
            seg_id = new.cumsum()
            f = pdf[flag].fillna(False).astype("int64").to_numpy()
            inclusive = pd.Series(f).groupby(seg_id).cumsum().to_numpy()
            if not new[0]:
                inclusive = inclusive + (seg_id == seg_id[0]) * carry
            pdf = pdf.assign(_local=inclusive - f, _inclusive=inclusive, _is_last=False)
            carry_key, carry = tuple(seg.iloc[-1]), int(inclusive[-1])
            if held is not None:
                yield held
            held = pdf
        if held is not None:
            held.iloc[-1, held.columns.get_loc("_is_last")] = True
            yield held

    local = materialize(ranged.mapInPandas(local_counts, schema), run_folder(spark, "count_preceding"))
    # One row per non-empty partition: its last segment and that segment's count in it.
    tails = local.filter("_is_last").select("_pid", *segment, "_inclusive")
    by_pid = Window.orderBy("_pid")
    runs = tails.select(
        F.lead("_pid").over(by_pid).alias("_next_pid"),
        *segment,
        F.sum("_inclusive").over(Window.partitionBy(*segment).orderBy("_pid")).alias("_carried"),
    ).filter(F.col("_next_pid").isNotNull())
    offsets = runs.withColumnRenamed("_next_pid", "_pid")
    joined = local.join(F.broadcast(offsets), ["_pid", *segment], "left")
    return joined.withColumn(out, F.col("_local") + F.coalesce(F.col("_carried"), F.lit(0))).drop(
        "_pid", "_local", "_inclusive", "_is_last", "_carried"
    )
