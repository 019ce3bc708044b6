"""URL filtering by rules mined from labelled URLs.

Single tokens that go with unwanted pages are rules by themselves.  FP-growth
finds such combinations of the other tokens.  Rules with enough support and
confidence are kept, less those that a shorter rule already covers.  They are matched through an inverted index from token to
rule: a rule fits a URL that holds all its tokens.  Written rules for hosts
and paths come before mined ones.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BAD = "label=unwanted"


class PathRule(NamedTuple):
    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path; both empty without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def written_rule(rules: list[PathRule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of name and verdict, or null.

    A rule fits its host and all subdomains, where the path starts with its
    own.  The list is short and written by hand, so it is part of the plan.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct host names and path words; numbers carry no meaning."""
    names = F.transform(F.split(host, r"\."), lambda t: F.concat(F.lit("host="), t))
    words = F.transform(F.split(path, r"[/._\-]+"), lambda t: F.concat(F.lit("path="), t))
    return F.array_distinct(F.filter(F.concat(names, words), lambda t: ~F.rlike(t, F.lit(r"=\d*$"))))


def mine_rules(labelled: DataFrame, min_pages: int = 5, min_confidence: float = 0.8) -> DataFrame:
    """``rule_id`` and ``tokens`` of combinations that mark unwanted URLs.

    ``labelled`` has ``tokens`` and a boolean ``unwanted``; rows with a null in
    either take no part.  A rule needs ``min_pages`` unwanted pages, however many
    pages are labelled, so a small host gets its rule in a large crawl too.
    """
    pages = labelled.where("unwanted is not null and tokens is not null")
    seen = (pages.select("unwanted", F.explode("tokens").alias("token")).groupBy("token")
            .agg(F.count_if("unwanted").alias("bad"), F.count(F.lit(1)).alias("n")).where(F.col("bad") >= min_pages))
    alone = F.col("bad") / F.col("n") >= min_confidence
    single = seen.where(alone).select(F.array("token").alias("tokens"))
    # Only tokens with enough unwanted pages that are no rules yet can be part of a further one.
    open_tokens = (pages.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token"))
                   .join(seen.where(~alone), "token").groupBy("tokens").agg(F.collect_list("token").alias("left")))
    items = pages.join(open_tokens, "tokens").select(
        F.when(F.col("unwanted"), F.concat("left", F.array(F.lit(_BAD)))).otherwise(F.col("left")).alias("items"))
    n_items = items.count()
    rules = single
    if n_items:
        # Half a page less, so that rounding cannot ask for one page more.
        model = FPGrowth(itemsCol="items", minSupport=(min_pages - 0.5) / n_items, minConfidence=min_confidence).fit(items)
        rules = single.unionByName(model.associationRules.where(F.col("consequent") == F.array(F.lit(_BAD))).select(
            F.array_sort("antecedent").alias("tokens")).where(F.size("tokens") > 1))
    # A rule goes if one of its tokens can be left out and a rule remains.
    shorter = rules.select("tokens", F.explode("tokens").alias("left_out")).select(
        "tokens", F.array_remove("tokens", F.col("left_out")).alias("short"))
    covered = shorter.join(rules.select(F.col("tokens").alias("short")), "short").select("tokens")
    return rules.join(covered, "tokens", "left_anti").select(F.xxhash64("tokens").alias("rule_id"), "tokens")


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct ``id`` of the ``urls`` (``id``, ``tokens``) that some rule fits."""
    index = rules.select("rule_id", F.size("tokens").alias("size"), F.explode("tokens").alias("token"))
    return (urls.select("id", F.explode("tokens").alias("token")).join(index, "token")
            .groupBy("id", "rule_id", "size").count().where("count = size").select("id").distinct())


def judge_urls(pages: DataFrame, labels: DataFrame, written: list[PathRule]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    ``labels`` marks some page ids (``doc_id``) with ``quality`` and ``toxic``;
    a page of low quality or with toxic text is unwanted.  URLs that no written
    rule fits are blocked if a mined rule fits, else allowed.  Equal URLs are
    judged once.  A null URL has an empty host and path.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    tokens = url_tokens(F.col("host"), F.col("path"))
    marks = labels.select(F.col("doc_id").alias("page_id"),
                          ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted"))
    rules = mine_rules(split.join(marks, "page_id").select(tokens.alias("tokens"), "unwanted"))
    sites = split.select("host", "path").distinct().select(
        F.struct("host", "path").alias("id"), tokens.alias("tokens"))
    blocked = match_rules(sites, rules).select("id.*", F.lit(True).alias("mined"))
    found = written_rule(written, F.col("host"), F.col("path"))
    mined = F.when(F.col("mined"), "block").otherwise("allow")
    return (split.join(blocked, ["host", "path"], "left").withColumn("found", found)
            .select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", mined).alias("verdict")))
