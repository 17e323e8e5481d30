"""URL filter: path rules, and trust and distrust spread over the links between hosts.

Rules of the form ``host/path`` decide the urls they fit, the longest first.
Other urls get their host's verdict from two propagations over the link graph
that the pages' HTML holds:

* Trust flows along links from hosts whose pages the rules allow
  (personalised PageRank).
* Distrust flows against links from hosts whose pages the rules block: who
  links to blocked hosts is suspect.

What the rules say of a host's own pages stays with it in full; only the rest of
its score comes from other hosts. A host is blocked when its distrust reaches ``BLOCK_AT`` and exceeds its trust.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossguard.session import materialize

#: host/path and whether urls below it are allowed.
RULES = {"com/": True, "example.com/en/": False, "www.example.com/en/": True, "net/es/": False, "net/fr/": False}
FOLLOW = 0.85
ROUNDS = 10
BLOCK_AT = 0.5
#: Rounds between two writes of the scores, which keep plans short.
WRITE_EVERY = 5
_AUTHORITY = r"(?s)^.*?://([^/?#]*)"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _AUTHORITY, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _AUTHORITY + r"([^?#]*)", 2)


def matching_rule(host: Column, path: Column, rules: dict[str, bool]) -> Column:
    """The longest rule that fits the host or a domain above it and starts the path; else NULL."""
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        fitting.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def host_links(pages: DataFrame) -> DataFrame:
    """``src, dst, share``: the share of a host's links to other hosts that lead to each of them."""
    targets = F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']?([^"'\s>]+)"""), F.lit(1))
    hosts = F.transform(targets, lambda t: F.when(t.contains("://"), host_of(t))
                        .when(t.startswith("//"), host_of(F.concat(F.lit("http:"), t))).otherwise(F.col("host")))
    links = (pages.where("host != ''").select(F.col("host").alias("src"), F.explode(hosts).alias("dst"))
             .where("dst != '' and dst != src").groupBy("src", "dst").agg(F.count("*").alias("links")))
    totals = links.groupBy("src").agg(F.sum("links").alias("all_links"))
    return links.join(totals, "src").select("src", "dst", (F.col("links") / F.col("all_links")).alias("share"))


def spread(seeds: DataFrame, links: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Scores after ``rounds`` steps: each host keeps its seed, and links fill up what the seed leaves open.

    ``seeds`` is ``host, seed`` with seeds from 0 to 1; ``links`` is ``giver, taker, share``.
    Each link passes on ``FOLLOW`` of the giver's score, so scores fade with distance from the seeds.
    """
    scores = seeds.select("host", F.col("seed").alias("score"))
    for step in range(1, rounds + 1):
        flow = (links.join(scores, links["giver"] == scores["host"])
                .groupBy("taker").agg(F.sum(F.col("score") * F.col("share")).alias("flow")))
        scores = seeds.join(flow, seeds["host"] == flow["taker"], "left").select(
            "host", (F.col("seed") + (1 - F.col("seed")) * FOLLOW * F.coalesce("flow", F.lit(0.0))).alias("score"))
        if step % WRITE_EVERY == 0:
            scores = materialize(scores)
    return scores


def host_scores(pages: DataFrame) -> DataFrame:
    """``host, trust, distrust`` of every host that has pages or is linked to.

    ``pages`` needs ``host, html`` and ``allowed``, the rules' decision or NULL.
    A host's seed is the share of its pages that the rules allow, or block.
    """
    links = materialize(host_links(pages))
    seen = pages.where("host != ''").groupBy("host").agg(
        F.avg(F.when(F.col("allowed"), 1.0).otherwise(0.0)).alias("good"),
        F.avg(F.when(~F.col("allowed"), 1.0).otherwise(0.0)).alias("bad"))
    hosts = materialize(seen.join(links.select(F.col("dst").alias("host")).distinct(), "host", "full")
                        .select("host", F.coalesce("good", F.lit(0.0)).alias("good"), F.coalesce("bad", F.lit(0.0)).alias("bad")))
    trust = spread(hosts.select("host", F.col("good").alias("seed")),
                   links.select(F.col("src").alias("giver"), F.col("dst").alias("taker"), "share"))
    distrust = spread(hosts.select("host", F.col("bad").alias("seed")),
                      links.select(F.col("dst").alias("giver"), F.col("src").alias("taker"), "share"))
    return trust.withColumnRenamed("score", "trust").join(distrust.withColumnRenamed("score", "distrust"), "host")


def judge_urls(pages: DataFrame, rules: dict[str, bool] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` for every page.

    Urls that are NULL or have no ``://`` have an empty host and path, fit no
    rule and are allowed, as is any host that no evidence speaks against.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    ruled = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    allowed = F.coalesce(*(F.when(F.col("rule") == rule, F.lit(ok)) for rule, ok in rules.items()))
    ruled = ruled.withColumn("allowed", allowed)
    blocked = F.coalesce((F.col("distrust") >= BLOCK_AT) & (F.col("distrust") > F.col("trust")), F.lit(False))
    return (ruled.drop("html").join(host_scores(ruled), "host", "left")
            .select("page_id", "host", "path", "rule",
                    F.when(F.coalesce("allowed", ~blocked), "allow").otherwise("block").alias("verdict"), "trust", "distrust"))
