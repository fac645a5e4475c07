"""Judging URLs by host and path rules, and by token combinations mined from what those rules decide."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkit.llm.corpus import stored

BLOCKED = "verdict:block"


def host(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def ruled(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Add ``host, path, rule, ruling`` to ``page_id, url``; ``rules`` are pairs like ``("block", "net/es/")``.

    A rule covers its host with all subdomains, and the paths that start with its own. The longest
    covering rule decides; without one, rule and ruling are null.
    """
    out = pages.select("page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    best = F.lit(None).cast("struct<rule:string,ruling:string>")
    for ruling, rule in sorted(rules, key=lambda r: len(r[1])):
        name, _, rest = rule.partition("/")
        covers = F.concat(F.lit("."), "host").endswith(f".{name}") & F.col("path").startswith(f"/{rest}")
        best = F.when(covers, F.struct(F.lit(rule).alias("rule"), F.lit(ruling).alias("ruling"))).otherwise(best)
    return out.withColumn("_best", best).select("page_id", "url", "host", "path", "_best.rule", "_best.ruling")


def tokens(host: Column, path: Column) -> Column:
    """The distinct tokens of a URL: the labels of its host, and the words of its path without numbers."""
    names = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    words = F.transform(F.split(F.lower(path), r"[^\p{L}]+"), lambda x: F.concat(F.lit("path:"), x))
    return F.array_distinct(F.filter(F.concat(names, words), lambda x: ~x.isin("host:", "path:")))


def mined_rules(urls: DataFrame, support: float, confidence: float) -> DataFrame:
    """Token combinations that mean a block: ``combination, confidence``, from ``tokens, blocked``.

    FP-growth counts token sets together with the label. A combination becomes a rule if it
    occurs among at least ``support`` of all URLs as blocked, and at least ``confidence`` of its URLs are
    blocked. Combinations that contain a shorter rule are dropped, for they add nothing.
    """
    labelled = F.when(F.col("blocked"), F.array_append("tokens", F.lit(BLOCKED))).otherwise(F.col("tokens"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(urls.select(labelled.alias("items")))
    rules = model.associationRules.filter(F.col("consequent")[0] == BLOCKED).select(
        F.array_sort("antecedent").alias("combination"), "confidence"
    )
    rules = stored(rules, "url-rules")
    # Support bounds how many combinations there are, however many URLs were read.
    shorter = rules.select(F.col("combination").alias("part"), F.explode("combination").alias("token"))
    whole = rules.select("combination", F.explode("combination").alias("token"))
    inside = (
        whole.join(shorter, "token").groupBy("combination", "part").count()
        .filter((F.col("count") == F.size("part")) & (F.size("part") < F.size("combination")))
    )
    return rules.join(inside, "combination", "left_anti")


def judged(pages: DataFrame, rules: list[tuple[str, str]], support: float = 0.005, confidence: float = 0.8) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict``.

    Where a rule covers the URL, it decides. Its rulings also label the URLs from which token
    combinations are mined; URLs without a ruling count as not blocked, so only combinations
    that the rules block almost everywhere spread to hosts that no rule names. Such a URL is
    blocked if it holds all tokens of a mined combination, found by an index from token to
    combination, and allowed otherwise.

    A null URL, or one without ``://``, has an empty host and path and is allowed unless a rule
    with neither covers it. Rows repeated under one page_id each get a row.
    """
    known = ruled(pages, rules).withColumn("tokens", tokens(F.col("host"), F.col("path")))
    known = stored(known.drop("url"), "url-tokens")
    mined = mined_rules(known.select("tokens", F.coalesce(F.col("ruling") == "block", F.lit(False)).alias("blocked")),
                        support, confidence)
    index = mined.select("combination", F.explode("combination").alias("token"))
    # Equal token sets are judged once.
    asked = known.filter("rule is null").select("tokens").distinct()
    hit = (
        asked.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
        .groupBy("tokens", "combination").count()
        .filter(F.col("count") == F.size("combination"))
        .select("tokens", F.lit("block").alias("mined")).distinct()
    )
    return known.join(hit, "tokens", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruling", "mined", F.lit("allow")).alias("verdict")
    )
