"""Filtering pages by their URLs: fixed host and path rules, and association rules mined from labelled pages."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteledger.llm.common import stored

BAD = "!bad"  # the label as an item; no URL token holds an exclamation mark


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct words of host and path; numbers alone tell nothing about a site."""
    words = F.split(F.concat_ws("/", host, F.lower(path)), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.filter(words, lambda w: w.rlike(r"\p{L}")))


def fixed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host and path, such as ``net/``) that covers the URL, or null.

    A rule covers its host and all subdomains where the URL's path starts with the rule's.  ``rules`` is a
    hand-kept list and becomes one expression, so it needs no join.
    """
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        site, slash, start = rule.partition("/")
        covers = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + start)
        chosen = F.when(covers, F.lit(rule)).otherwise(chosen)
    return chosen


def _frequent_items(pages: DataFrame, least: int) -> DataFrame:
    """Tokens that stand on ``least`` bad pages or more, wherever in the URL: ``item`` and ``any``, its tokens.

    A rarer token is part of no rule.  Tokens that stand on exactly the same pages are one item: each says as
    much as the others, and their combinations say nothing further.
    """
    each = pages.select("row", "bad", F.explode("held").alias("token"))
    same = [F.bit_xor(F.xxhash64("row")).alias("a"), F.bit_xor(F.xxhash64("row", F.lit(1))).alias("b")]  # tells sets of pages apart
    often = each.groupBy("token").agg(F.count("*").alias("n"), F.count_if("bad").alias("n_bad"), *same).where(F.col("n_bad") >= least)
    return often.groupBy("n", "a", "b").agg(F.min("token").alias("item"), F.array_sort(F.collect_list("token")).alias("any")).select("item", "any")


def _above_chance(n: int, n_bad: int, min_deviation: float) -> Column:
    """Whether a rule's pages are bad more often than pages drawn at random, by ``min_deviation`` standard deviations.

    Any share of bad pages below 1 leaves room for such rules, which a fixed lift above 1 does not.
    """
    bad = F.round(F.col("support") * n)
    own = F.round(bad / F.col("confidence"))
    surplus = bad * n - own * n_bad
    variance = own * (n - own) * (float(n_bad) * (n - n_bad) / max(1, n - 1))
    return (surplus > 0) & (surplus * surplus >= min_deviation**2 * variance)


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float, min_deviation: float) -> DataFrame:
    """Token combinations that mark bad pages: ``tokens``, a ``probe`` to look them up by, and ``confidence``.

    ``labelled`` has ``host``, ``path`` and boolean ``bad``.  FP-growth finds the frequent combinations with
    the label as one more item; a rule stays if it reaches the confidence, is no chance find and no part
    of it alone is as sure.  Each element of ``tokens`` lists tokens of which a page must hold one, and a rule has a row for
    each token of its rarest element.  The number of rules depends on ``min_support``, not on the number of pages.
    """
    pages = labelled.where("bad is not null").select(F.monotonically_increasing_id().alias("row"), "bad", url_tokens(F.col("host"), F.col("path")).alias("held"))
    pages = stored(pages, "labelled-pages")
    n, n_bad = pages.agg(F.count("*"), F.count_if("bad")).first()
    items = stored(_frequent_items(pages, max(1, math.ceil(min_support * n))), "url-items")
    item_of = F.broadcast(items.select(F.explode("any").alias("token"), "item"))
    held = pages.select("row", "bad", F.explode_outer("held").alias("token")).join(item_of, "token", "left").groupBy("row", "bad").agg(F.collect_set("item").alias("items"))
    baskets = held.select(F.when(F.col("bad"), F.concat("items", F.array(F.lit(BAD)))).otherwise(F.col("items")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    found = model.associationRules.where((F.col("consequent") == F.array(F.lit(BAD))) & _above_chance(n, n_bad, min_deviation))
    found = found.select(F.array_sort("antecedent").alias("rule"), "confidence")
    parts = found.select(F.col("rule").alias("part"), F.col("confidence").alias("part_confidence"), F.col("rule")[0].alias("of"))
    wider = found.select("rule", "confidence", F.explode("rule").alias("of")).join(parts, "of")
    wider = wider.where((F.size("part") < F.size("rule")) & (F.size(F.array_except("part", "rule")) == 0) & (F.col("part_confidence") >= F.col("confidence")))
    kept = found.join(wider.select("rule").distinct(), "rule", "left_anti")
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), "freq")
    each = kept.select("rule", "confidence", F.explode("rule").alias("item")).join(single, "item").join(items, "item")
    whole = each.groupBy("rule", "confidence").agg(F.collect_list("any").alias("tokens"), F.min_by("any", F.struct("freq", "item")).alias("rarest"))
    return whole.select("tokens", F.explode("rarest").alias("probe"), "confidence")


def match_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``host`` and ``path`` of pages that a mined rule covers, once each, with the surest rule's confidence.

    Inverted index: a page meets only rules of whose rarest element it holds a token.
    """
    tokens = pages.select("host", "path").distinct().withColumn("held", url_tokens(F.col("host"), F.col("path")))
    met = tokens.select("host", "path", "held", F.explode("held").alias("probe")).join(rules, "probe")
    return met.where(F.forall("tokens", lambda t: F.arrays_overlap(t, F.col("held")))).groupBy("host", "path").agg(F.max("confidence").alias("confidence"))


def filter_urls(
    pages: DataFrame, labels: DataFrame, rules: dict[str, str], min_support: float = 0.002, min_confidence: float = 0.5, min_deviation: float = 3.0
) -> DataFrame:
    """Judge every page by URL: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    ``labels`` has ``page_id`` and boolean ``bad`` for some pages.  A fixed rule decides where one covers the
    URL; elsewhere a mined rule that matches blocks the page, and all others are allowed.  A null URL or one
    without ``://`` has an empty host and path and is allowed; every row is judged by its own URL, whatever its
    ``page_id``.  Without labels nothing is mined.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    marks = labels.groupBy("page_id").agg(F.bool_or("bad").alias("bad"))
    mined = mine_rules(parts.join(marks, "page_id"), min_support, min_confidence, min_deviation)
    judged = parts.join(match_rules(parts, mined), ["host", "path"], "left").withColumn("rule", fixed_rule(F.col("host"), F.col("path"), rules))
    of_rule = reduce(lambda e, r: e.when(F.col("rule") == r, F.lit(rules[r])), rules, F.when(F.lit(False), F.lit("")))
    verdict = F.coalesce(of_rule, F.when(F.col("confidence").isNotNull(), F.lit("block")).otherwise(F.lit("allow")))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"))
