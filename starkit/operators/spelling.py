"""Finding names that are probably one name spelt two ways."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkit.session import run_folder
from starkit.sources.tables import materialize

# Length of the pieces that two spellings of a name are expected to share.
GRAM = 3
# One change is allowed per so many characters of the longer text.
CHARACTERS_PER_CHANGE = 8


def _changes(length: Column) -> Column:
    return F.floor(length / CHARACTERS_PER_CHANGE).cast("int")


def rare_grams(names: DataFrame) -> DataFrame:
    """``dimension, text, length, gram``: the few rarest pieces of each text that every near text shares one of.

    A change touches at most ``GRAM`` pieces. So among one piece more than the allowed changes can touch, taken by rarity, two
    near texts have one in common. Texts that repeat so few pieces that all may be touched also get the empty piece.
    """
    length = F.length("text")
    grams = F.array_distinct(F.transform(F.sequence(F.lit(1), length - GRAM + 1), lambda i: F.substr("text", i, F.lit(GRAM))))
    # A partner may be longer, and so allow a change more than the text itself does.
    needed = GRAM * F.floor(length / (CHARACTERS_PER_CHANGE - 1)) + 1
    wide = names.filter(length >= CHARACTERS_PER_CHANGE - 1).select(
        "dimension", "text", length.alias("length"), needed.cast("int").alias("needed"), F.explode(grams).alias("gram")
    )
    wide = materialize(wide, run_folder(names.sparkSession, "name_pieces"))
    common = wide.groupBy("dimension", "gram").agg(F.count(F.lit(1)).alias("names"))
    ranked = wide.join(common, ["dimension", "gram"]).groupBy("dimension", "text", "length", "needed").agg(
        F.array_sort(F.collect_list(F.struct("names", "gram"))).alias("grams")
    )
    chosen = F.slice("grams", 1, F.col("needed"))["gram"]
    chosen = F.when(F.size("grams") < F.col("needed"), F.array_append(chosen, F.lit(""))).otherwise(chosen)
    return ranked.select("dimension", "text", "length", F.explode(chosen).alias("gram"))


def near_names(members: DataFrame) -> DataFrame:
    """Pairs of members of one dimension that differ in few characters: ``dimension, member, titles, suspect, suspect_titles, distance``.

    ``members`` has ``dimension, member, titles``, each member once ignoring case. ``distance`` counts inserted, deleted and replaced
    characters of the lower-cased texts; one is allowed per ``CHARACTERS_PER_CHANGE`` characters of the longer text. The
    member with more titles comes first, then the one that is first in code-point order.

    Only texts that share a rare piece and have fitting lengths are compared, never all pairs.
    """
    names = members.select("dimension", F.lower("member").alias("text"), "member", "titles")
    names = materialize(names, run_folder(members.sparkSession, "names"))
    pieces = materialize(rare_grams(names), run_folder(members.sparkSession, "rare_pieces"))
    longest = F.floor(F.col("length") * CHARACTERS_PER_CHANGE / (CHARACTERS_PER_CHANGE - 1)).cast("int")
    shorter = pieces.select("dimension", "gram", F.col("text").alias("a"), "length", F.explode(F.sequence("length", longest)).alias("other"))
    longer = pieces.select("dimension", "gram", F.col("text").alias("b"), F.col("length").alias("other"))
    pairs = shorter.join(longer, ["dimension", "gram", "other"]).filter((F.col("length") < F.col("other")) | (F.col("a") < F.col("b")))
    distance = F.expr("levenshtein(a, b)")
    near = (
        pairs.select("dimension", "a", "b", "other").distinct()
        .withColumn("distance", distance).filter(F.col("distance") <= _changes(F.col("other")))
    )
    left = names.select("dimension", F.col("text").alias("a"), F.struct("titles", "text", "member").alias("x"))
    right = names.select("dimension", F.col("text").alias("b"), F.struct("titles", "text", "member").alias("y"))
    both = near.join(left, ["dimension", "a"]).join(right, ["dimension", "b"])
    first = (F.col("x.titles") > F.col("y.titles")) | ((F.col("x.titles") == F.col("y.titles")) & (F.col("a") < F.col("b")))
    more, less = F.when(first, F.col("x")).otherwise(F.col("y")), F.when(first, F.col("y")).otherwise(F.col("x"))
    return both.select(
        "dimension", more["member"].alias("member"), more["titles"].alias("titles"),
        less["member"].alias("suspect"), less["titles"].alias("suspect_titles"), "distance",
    )
