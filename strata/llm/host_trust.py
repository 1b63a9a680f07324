"""URL filters with trust that spreads over links between hosts.

Listed rules come first: a rule fits its host, all subdomains and every path
that starts with its own, and the longest one decides.  Other pages follow
their host.  Trust spreads by personalised PageRank from hosts with allowed
pages along links; distrust spreads from mostly blocked hosts against them,
from a site to those that link to it.  A host with more distrust than trust is
blocked.

Links are absolute ones in the page, and ties between a host and the domain it
belongs to.  A page without host, or whose host neither reaches, is allowed.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import written
from strata.sources.tables import read_table

DAMPING = 0.85
STEPS = 12
KEPT_EVERY = 4
#: What to do with a host and path, as ``(verdict, host/path)``.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
LINK = r"""(?i)(?:href|src)\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


def small(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in small letters, and path; both empty without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return small(F.regexp_extract(rest, r"^([^/?#]*)", 1)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_of(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule as ``struct<rule, verdict>``, or null; of equally long ones the first listed."""
    out = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(reversed(rules), key=lambda r: len(r[1])):
        of, slash, rest = rule.partition("/")
        fits = ((host == of) | host.endswith("." + of)) & path.startswith(slash + rest)
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def host_links(pages: DataFrame) -> DataFrame:
    """``(source, target)``: distinct links between hosts, from columns ``host`` and ``html``."""
    linked = pages.select(F.col("host").alias("source"), F.explode(F.array_distinct(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(LINK), F.lit(1)))).alias("target"))
    linked = linked.select("source", small(F.col("target")).alias("target")).distinct()
    hosts = linked.select(F.explode(F.array("source", "target")).alias("host")).union(pages.select("host")).distinct()
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    chain = hosts.where(F.size(labels) > 2).select(F.explode(F.arrays_zip(F.slice(above, 1, F.size(labels) - 2).alias("host"), F.slice(above, 2, F.size(labels) - 2).alias("domain"))).alias("t")).select("t.*")
    ties = chain.where(F.contains("domain", F.lit("."))).distinct()
    both = linked.union(ties).union(ties.select("domain", "host"))
    return both.where("source != target and source != '' and target != ''").distinct()


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(host, trust, distrust)`` by personalised PageRank from ``seeds (host, trusted, blocked)``.

    Both run in the same steps: trust on the links, distrust on their reverse.
    """
    total = seeds.agg(F.sum(F.col("trusted").cast("int")), F.sum(F.col("blocked").cast("int"))).first()
    start = seeds.select("host", *[(F.col(c).cast("int") / F.lit(max(n or 0, 1))).alias(c) for c, n in zip(("trusted", "blocked"), total)]).where("trusted + blocked > 0")
    ways = links.select("source", "target", F.lit(1).alias("forward")).union(links.select("target", "source", F.lit(0)))
    degree = ways.groupBy("source", "forward").agg(F.count(F.lit(1)).alias("out"))
    ways = written(ways.join(degree, ["source", "forward"]), "host_links")
    start = written(start, "host_seeds")
    first = start.select("host", F.col("trusted").alias("trust"), F.col("blocked").alias("distrust"))
    ranks = first
    for step in range(1, STEPS + 1):
        share = lambda c, way: F.when(F.col("forward") == way, F.col(c) / F.col("out")).otherwise(0.0) * DAMPING
        passed = ranks.join(ways, ranks["host"] == ways["source"]).select(F.col("target").alias("host"), share("trust", 1).alias("trust"), share("distrust", 0).alias("distrust"))
        given = first.select("host", *[(F.col(c) * (1 - DAMPING)).alias(c) for c in ("trust", "distrust")])
        ranks = passed.union(given).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        if step % KEPT_EVERY == 0:
            ranks = written(ranks, "host_ranks")
    return ranks


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``(key, host, path, rule, verdict, trust, distrust)`` for every page."""
    host, path = host_and_path(F.col(url))
    pages = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"), F.col(html).alias("html"))
    ruled = pages.withColumn("by", rule_of(F.col("host"), F.col("path"), rules))
    count = lambda verdict: F.count_if(F.col("by.verdict") == verdict)
    seeds = ruled.where("host != ''").groupBy("host").agg(count("allow").alias("allowed"), count("block").alias("blocked"), F.count(F.lit(1)).alias("n")).select(
        "host", ((F.col("allowed") > 0) & (F.col("allowed") > F.col("blocked"))).alias("trusted"), (2 * F.col("blocked") >= F.col("n")).alias("blocked"))
    ranks = spread(host_links(pages), seeds)
    found = ruled.drop("html").join(ranks, "host", "left")
    own = F.when(F.coalesce("distrust", F.lit(0.0)) > F.coalesce("trust", F.lit(0.0)), "block").otherwise("allow")
    return found.select("key", "host", "path", F.col("by.rule").alias("rule"), F.coalesce("by.verdict", own).alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict on the url of every page."""
    return judge_urls(read_table(spark, source_dir, "pages")).withColumnRenamed("key", "page_id")
