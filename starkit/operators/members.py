"""True dimensions of the names that titles list: genres, countries, directors and actors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkit.catalog import BRIDGE_TABLE_OF
from starkit.functions.text import fold
from starkit.operators.model import Star
from starkit.operators.scan import count_preceding
from starkit.sources.tables import materialize


def member_dimensions(star: Star, folder: str) -> DataFrame:
    """Every listed name once, ignoring case: ``dimension, MemberKey, member, titles``.

    Keys count from 1 per dimension in code-point order of the lower-cased name; the name shown is its smallest
    spelling. Writes the result to ``folder/members`` and the titles of each member, every pair once, to
    ``folder/links``, partitioned by dimension. Names are numbered by a distributed count, since
    there are about as many people as titles.
    """
    listed = [
        star.bridge(name).select(F.lit(name.lower()).alias("dimension"), "show_id", F.col(name).alias("member"))
        for name in BRIDGE_TABLE_OF
    ]
    named = reduce(DataFrame.unionByName, listed).filter("member is not null")
    pairs = named.groupBy("dimension", fold("member").alias("folded"), "show_id").agg(F.min("member").alias("member"))
    pairs = materialize(pairs, f"{folder}/pairs")
    members = pairs.groupBy("dimension", "folded").agg(F.min("member").alias("member"), F.count("show_id").alias("titles"))
    numbered = count_preceding(members.withColumn("_one", F.lit(True)), ["dimension"], ["folded"], "_one", "_before")
    keyed = materialize(numbered.withColumn("MemberKey", (F.col("_before") + 1).cast("int")), f"{folder}/members")
    links = pairs.join(keyed, ["dimension", "folded"]).select("dimension", "show_id", "MemberKey")
    links.write.partitionBy("dimension").parquet(f"{folder}/links")
    return keyed.select("dimension", "MemberKey", "member", "titles")
