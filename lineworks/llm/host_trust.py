"""URL filtering: host and path rules first, trust spread over the link graph for the rest.

Trust starts at hosts that a rule allows and follows links; distrust starts at
hosts that a rule blocks and runs against them, to the pages that link there
(personalised PageRank in both directions). A host is blocked when more distrust
than trust reaches it.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineworks.session import checkpoint_root

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)<a\b[^>]*?\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


# Rounds between two checkpoints, after which the scores are looked at.
_ROUNDS_AT_ONCE = 4


class Rule(NamedTuple):
    """Verdict for a host with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty where there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Text of the longest rule that fits, else null. ``rules`` is a configuration list."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.lit(rule.text)).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: ``src``, ``dst`` and ``n``, counted before the shuffle."""
    links = pages.select(
        url_host(F.col("url")).alias("src"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1)).alias("dst")
    ).select("src", F.translate("dst", _UPPER, _LOWER).alias("dst"))
    return links.filter("src != '' AND dst != '' AND src != dst").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def propagate(links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """Personalised PageRank: ``host``, ``score``. ``seeds`` has one row per starting host.

    The seeds share a score of 1. In each round what has just arrived moves on along
    ``links`` in proportion to ``n``, less the share that ``damping`` takes. This ends when
    all that can still arrive is below ``tolerance`` and no more hosts are reached, however
    far from the seeds. The seeds' own start is left out, so the score is what a host gets from
    others: a host that only has some bad pages is not condemned by them.
    """
    total = links.groupBy("src").agg(F.sum("n").alias("total"))
    shares = links.join(total, "src").select("src", "dst", (F.col("n") / F.col("total")).alias("share")).checkpoint()
    start = seeds.select(
        "host", F.lit(0.0).alias("score"), (F.lit(1 - damping) / F.greatest(F.lit(1), F.lit(seeds.count()))).alias("moving")
    ).checkpoint()
    if shares.isEmpty() or start.isEmpty():
        return start.limit(0).select("host", "score")
    state, reached = start, 0
    while True:
        for _ in range(_ROUNDS_AT_ONCE):
            arriving = state.filter("moving > 0").join(shares, F.col("host") == F.col("src")).select(
                F.col("dst").alias("host"), F.lit(0.0).alias("score"), (F.col("moving") * F.col("share") * damping).alias("moving")
            )
            state = state.select("host", "score", F.lit(0.0).alias("moving")).unionAll(arriving).groupBy("host").agg(
                (F.sum("score") + F.sum("moving")).alias("score"), F.sum("moving").alias("moving")
            )
        state = state.checkpoint()
        before = reached
        reached, moving = state.agg(F.count_if(F.col("score") > 0), F.sum("moving")).first()
        if reached == before and moving * damping / (1 - damping) < tolerance:
            return state.filter("score > 0").select("host", "score")


def judge_pages(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``trust``, ``distrust``, ``verdict``.

    ``rule`` is the longest rule that fits and decides alone. Elsewhere a host is
    blocked if more distrust than trust reaches it over the links; hosts that
    neither reaches, and pages without a host, are allowed. A host starts as
    trusted (distrusted) if rules allow (block) most of its judged pages.
    """
    checkpoint_root(pages.sparkSession)
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = judged.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    blocking = [r.text for r in rules if not r.allow]
    by_rule = F.when(F.col("rule").isin(blocking), F.lit(-1)).when(F.col("rule").isNotNull(), F.lit(1))
    hosts = judged.filter("host != ''").groupBy("host").agg(F.sum(by_rule).alias("lean")).checkpoint()
    links = host_links(pages).checkpoint()
    back = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "n")
    trust = propagate(links, hosts.filter("lean > 0")).withColumnRenamed("score", "trust")
    distrust = propagate(back, hosts.filter("lean < 0")).withColumnRenamed("score", "distrust")
    scores = trust.join(distrust, "host", "full_outer").na.fill(0.0, ["trust", "distrust"]).checkpoint()
    verdict = F.when(
        F.coalesce(by_rule == -1, F.col("distrust") > F.col("trust"), F.lit(False)), F.lit("block")
    ).otherwise(F.lit("allow"))
    return judged.join(scores, "host", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
        verdict.alias("verdict"),
    )
