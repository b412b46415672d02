"""URL verdicts by rules, and by trust that spreads over the link graph where no rule fits.

Hosts whose pages the rules allow seed trust, hosts whose pages they block seed
distrust, each by the share of its pages. Both spread as personalised PageRank,
in which a surfer follows links with probability DAMPING and otherwise restarts:

* Trust runs along the links from surfers who start at trusted hosts. A host's
  trust is how often they are there, up to once a surfer.
* Distrust runs against the links. A host's distrust is how likely a surfer who
  starts there ends at a blocked page, so it doesn't matter how many other hosts
  link to the same blocked ones.

Links never lower distrust below what the host's own pages give it. A host is
blocked if its distrust reaches a threshold and exceeds its trust.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotrail.llm.common import stored

DAMPING = 0.7
STEPS = 28  # leaves an error under DAMPING ** STEPS, 0.00005
STORED_STEPS = 7  # between written scores
BLOCK_FROM = 0.5
LINK = r"""<[aA][\s/][^<>]*?\b[hH][rR][eE][fF]\s*=\s*["']?\s*((?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//[^\s"'<>]+)"""


@dataclass(frozen=True)
class Rule:
    """Fits ``host`` and all its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; empty without ``://``."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""

    def fits(rule: Rule) -> Column:
        return ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))

    def told(rule: Rule) -> Column:
        return F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))

    longest_first = sorted(rules, key=lambda r: (-len(r.text), r.text))
    return F.coalesce(*(F.when(fits(r), told(r)) for r in longest_first), F.lit(None).cast("struct<rule:string,verdict:string>"))


def host_links(pages: DataFrame) -> DataFrame:
    """``src``, ``dst`` and ``links``: how many anchors of one host's pages lead to another host."""
    targets = F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))
    found = pages.select("host", targets.alias("link")).where("host != ''")
    full = F.when(F.startswith("link", F.lit("//")), F.concat(F.lit("http:"), "link")).otherwise(F.col("link"))
    return (
        found.select(F.col("host").alias("src"), url_host(full).alias("dst"))
        .where("src != dst and dst != ''")
        .groupBy("src", "dst")
        .agg(F.count("*").alias("links"))
    )


def spread(seeds: DataFrame, links: DataFrame, damping: float = DAMPING, steps: int = STEPS) -> DataFrame:
    """``kind`` (trust or distrust), ``host`` and ``score``, from 0 to 1.

    ``seeds`` has ``kind``, ``host`` and ``seed``, ``links`` has ``src``, ``dst``
    and ``links``. A surfer takes each of a host's links as often as the host has
    it. One who would start from a trusted host without links goes no further, one
    who looks for blocked pages stays at such a host.
    """
    if links.isEmpty():
        return seeds.select("kind", "host", F.col("seed").alias("score"))
    linking = links.groupBy("src").agg(F.sum("links").alias("all_links"))
    shares = links.join(linking, "src").select("src", "dst", (damping * F.col("links") / F.col("all_links")).alias("share"))
    along = shares.select(F.lit("trust").alias("kind"), F.col("src").alias("host"), F.col("dst").alias("to"), "share")
    against = shares.select(F.lit("distrust"), "dst", "src", "share")
    edges = stored(along.union(against), "host-shares")
    restarts = F.when((F.col("kind") == "distrust") & F.col("all_links").isNotNull(), 1 - damping).otherwise(1.0)
    own = stored(
        seeds.join(linking.withColumnRenamed("src", "host"), "host", "left").select("kind", "host", (restarts * F.col("seed")).alias("part")),
        "host-restarts",
    )

    scores = own.withColumnRenamed("part", "score")
    for step in range(1, steps + 1):
        moved = edges.join(scores, ["kind", "host"]).select("kind", F.col("to").alias("host"), (F.col("share") * F.col("score")).alias("part"))
        scores = moved.union(own).groupBy("kind", "host").agg(F.sum("part").alias("score"))
        if step % STORED_STEPS == 0:
            scores = stored(scores, "host-steps")
    found = scores.join(seeds, ["kind", "host"], "left")
    seeded = F.when(F.col("kind") == "distrust", F.coalesce("seed", F.lit(0.0))).otherwise(0.0)
    return found.select("kind", "host", F.least(F.greatest("score", seeded), F.lit(1.0)).alias("score"))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = RULES,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    block_from: float = BLOCK_FROM,
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row, with the host's ``trust`` and ``distrust``.

    A URL that is null or has no ``://`` has an empty host and path, which no
    rule fits and no link reaches: it is allowed.
    """
    address = F.col(url).cast("string")
    cut = pages.select(
        F.col(page_id).alias("page_id"),
        url_host(address).alias("host"),
        url_path(address).alias("path"),
        F.col(html).cast("string").alias("html"),
    )
    told = cut.withColumn("told", fitting_rule(F.col("host"), F.col("path"), rules))

    def share(verdict: str) -> Column:
        return F.avg(F.coalesce(F.col("told.verdict") == verdict, F.lit(False)).cast("double"))

    shares = told.where("host != ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    seeds = stored(shares.unpivot("host", ["trust", "distrust"], "kind", "seed").where("seed > 0"), "host-seeds")
    links = stored(host_links(cut), "host-links")
    scores = spread(seeds, links).groupBy(F.col("host").alias("of"))
    scores = scores.agg(*(F.sum(F.when(F.col("kind") == k, F.col("score")).otherwise(0.0)).alias(k) for k in ("trust", "distrust")))
    scores = stored(scores, "host-scores")  # of known size, so URLs are shuffled by host only if it is large
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    by_host = F.when((distrust >= block_from) & (distrust > trust), "block").otherwise("allow")
    return told.join(scores, F.col("host") == F.col("of"), "left").select(
        "page_id",
        "host",
        "path",
        F.col("told.rule").alias("rule"),
        F.coalesce(F.col("told.verdict"), by_host).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )
