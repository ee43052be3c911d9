"""Allow or block page urls by rules, and by trust that flows along links between hosts.

A rule decides the urls it fits.  For all others the host decides: trust starts at hosts
with allowed pages and follows their links (personalised PageRank), distrust starts at hosts with
blocked pages and runs against the links, to the hosts that point there.  A host's distrust is the
mean over its own links, so it does not shrink when many hosts point to the same place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.staging import staged
from starmart.sources.tables import read_table

# Host, path and verdict; a rule also fits the host's subdomains, and the longest one wins.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
DAMPING = 0.85
ROUNDS = 8
BLOCK_FROM = 0.5  # distrust from which a host is blocked, if it also exceeds the host's trust

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Host of a url with A-Z lower-cased; empty for null and for text without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, _ADDRESS, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a url, up to a query or fragment; empty for null and for text without ``://``."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def best_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Struct of the longest fitting rule and its verdict, or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = (host == rule_host) | F.endswith(host, F.lit("." + rule_host))
        fits &= F.startswith(path, F.lit(rule_path))
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``source, target, pages`` for hosts that link to each other, from ``pages(host, html)``.

    Relative links stay on their host; links that are no web addresses are left out.
    """
    link = F.explode(F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(r"""(?i)\bhref\s*=\s*["']?([^"'\s>]*)""")), _link_host)))
    return (
        pages.where("host <> ''")
        .select("host", link.alias("target"))
        .select(F.col("host").alias("source"), F.when(F.col("target") == "", F.col("host")).otherwise(F.col("target")).alias("target"))
        .where("target is not null")
        .groupBy("source", "target")
        .agg(F.count("*").alias("pages"))
    )


def _link_host(link: Column) -> Column:
    """Host that a link names, empty for a relative one, null for other schemes."""
    absolute = F.when(F.startswith(link, F.lit("//")), F.concat(F.lit("http:"), link)).otherwise(link)
    named = F.when(absolute.rlike("(?i)^https?://"), url_host(absolute))
    return named.when(~absolute.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(""))


def spread_trust(links: DataFrame, seeds: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING) -> DataFrame:
    """Trust and distrust of every host that either reaches: ``host, trust, distrust``.

    ``links`` holds ``source, target, pages`` and ``seeds`` holds ``host, kind, seed`` with kind
    ``trust`` or ``distrust``.  A host divides its trust among the hosts it links to, and takes over the
    mean distrust of these hosts, both in proportion to the pages that link.  A host that no score can
    reach keeps its whole seed, and no host's distrust falls below its own seed, wherever else it links.
    """
    totals = links.groupBy("source").agg(F.sum("pages").alias("all"))
    parts = links.join(totals, "source").withColumn("part", F.col("pages") / F.col("all"))
    along = parts.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("next"), "part")
    against = parts.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("next"), "part")
    flows = staged(along.unionByName(against), "trust_flows")
    reached = flows.select("kind", F.col("next").alias("host"), F.lit(1 - damping).alias("own")).distinct()
    start = staged(
        seeds.join(reached, ["kind", "host"], "left").select(
            "kind", "host", (F.col("seed") * F.coalesce("own", F.lit(1.0))).alias("score"), F.when(F.col("kind") == "distrust", F.col("seed")).alias("least")
        ),
        "trust_start",
    )
    scores = seeds.select("kind", "host", F.col("seed").alias("score"))
    for _ in range(rounds):
        passed = flows.join(scores, ["kind", "host"]).select("kind", F.col("next").alias("host"), (F.col("score") * F.col("part") * damping).alias("score"))
        score = F.greatest(F.sum("score"), F.max("least")).alias("score")
        scores = staged(passed.unionByName(start, allowMissingColumns=True).groupBy("kind", "host").agg(score), "trust_scores")
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return scores.groupBy("host").agg(of("trust"), of("distrust"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Verdict on every row of ``pages(page_id, url, html)``.

    Returns ``page_id, host, path, rule, verdict, trust, distrust``; other columns are ignored.
    Without a rule a page is blocked if its host's distrust is at least ``BLOCK_FROM`` and above its trust.
    Rows with a null or broken url have an empty host and path and are allowed; null html
    has no links; repeated rows each get their verdict.
    """
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
    ruled = parsed.withColumn("ruled", best_rule(F.col("host"), F.col("path"), rules))
    share = lambda verdict: F.count(F.when(F.col("ruled.verdict") == verdict, 1)) / F.count("*")
    seeds = (
        ruled.where("host <> ''")
        .groupBy("host")
        .agg(share("allow").alias("trust"), share("block").alias("distrust"))
        .unpivot("host", ["trust", "distrust"], "kind", "seed")
        .where("seed > 0")
    )
    scores = spread_trust(staged(host_links(parsed), "host_links"), staged(seeds, "trust_seeds"))
    trust, distrust = (F.coalesce(c, F.lit(0.0)) for c in ("trust", "distrust"))
    by_host = F.when((distrust >= BLOCK_FROM) & (distrust > trust), "block").otherwise("allow")
    return ruled.join(scores, "host", "left").select(
        "page_id", "host", "path", "ruled.rule", F.coalesce("ruled.verdict", by_host).alias("verdict"),
        trust.alias("trust"), distrust.alias("distrust"),
    )


def run_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the urls of all pages."""
    return judge_urls(read_table(spark, folder, "pages"))
