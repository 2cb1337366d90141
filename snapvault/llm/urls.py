"""Allow or block web addresses: explicit rules first, then what the link graph says of a host.

Hosts without a rule are judged by two personalised PageRanks over the host graph.
Trust flows along links from pages that the rules allow; distrust flows against them, from
pages that they block to those that link there.  A host is blocked where more distrust than
trust reaches it from others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapvault.llm.storage import stored
from snapvault.session import checkpoint_root, read_table

RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
LINK = r"""(?i)\bhref\s*=\s*["']?\s*((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; '' without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; '' without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts as ``source``, ``target`` and the number of links."""
    links = F.explode(F.regexp_extract_all("html", F.lit(LINK), 1))
    return (
        pages.select("host", links.alias("link"))
        .select(F.col("host").alias("source"), host_of(F.concat(F.lit("x://"), F.regexp_replace("link", "^[^/]*//", ""))).alias("target"))
        .where("source <> '' AND target <> '' AND source <> target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("links"))
    )


def propagate(edges: DataFrame, seeds: DataFrame, rounds: int = 12, damping: float = 0.85) -> DataFrame:
    """Personalised PageRank for each ``kind`` of seed.

    ``edges`` holds ``kind``, ``source``, ``target`` and ``links``; ``seeds`` holds ``kind``,
    ``host`` and ``weight`` and gets all of the restarts.  Weights of all kinds share one scale.
    Returns ``kind``, ``host`` and the ``rank`` that reaches the host over links, without its own restarts.
    """
    spread = edges.groupBy("kind", "source").agg(F.sum("links").alias("all_links"))
    shares = edges.join(spread, ["kind", "source"]).select(
        "kind", "source", "target", (F.col("links") / F.col("all_links")).alias("share")
    ).checkpoint()
    total = seeds.agg(F.sum("weight").alias("all_weight"))
    start = seeds.crossJoin(F.broadcast(total)).select(
        "kind", "host", (F.col("weight") / F.col("all_weight")).alias("rank")
    ).checkpoint()
    restart = start.withColumn("rank", F.col("rank") * (1 - damping))
    ranks = start
    for at in range(1, rounds + 1):
        flow = shares.join(ranks.withColumnRenamed("host", "source"), ["kind", "source"]).select(
            "kind", F.col("target").alias("host"), (F.col("rank") * F.col("share") * damping).alias("rank")
        )
        ranks = (restart.unionAll(flow) if at < rounds else flow).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if at % 4 == 0:
            ranks = ranks.checkpoint()
    return ranks


def filter_urls(pages: DataFrame, rules: DataFrame, ratio: float = 1.0) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    ``rules`` holds ``verdict`` (allow or block), ``host`` and ``path``.  A rule covers its host
    and all subdomains where the path of the page starts with its own; the longest wins.
    Without a rule the page's host is blocked if the distrust that reaches it over links is
    above ``ratio`` times the trust.  A page without an address or host has no links to judge it by and is allowed.
    """
    checkpoint_root(pages.sparkSession)
    pages = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    ordered = F.array_sort(
        F.collect_list(F.struct(-F.length(F.concat("rule_host", "rule_path")), "rule_path", "rule_host", "rule_verdict"))
    )
    fitting = (
        pages.groupBy("host").agg(F.count("*").alias("pages"))
        .select("host", F.explode(parents).alias("rule_host"))
        .join(rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"),
                           F.col("verdict").alias("rule_verdict")), "rule_host")
        .groupBy("host").agg(ordered.alias("rules"))
    )
    first = F.get(F.filter("rules", lambda r: F.startswith(F.col("path"), r["rule_path"])), F.lit(0))
    ruled = stored(pages.drop("html").join(fitting, "host", "left").select(
        "page_id", "host", "path", F.concat(first["rule_host"], first["rule_path"]).alias("rule"),
        first["rule_verdict"].alias("rule_verdict"),
    ), "ruled-pages")
    known = ruled.where("host <> ''").groupBy("host").agg(
        F.count_if(F.col("rule_verdict") == "allow").alias("allowed"),
        F.count_if(F.col("rule_verdict") == "block").alias("blocked"),
    )
    seeds = known.select("host", F.explode(F.create_map(F.lit("trust"), "allowed", F.lit("distrust"), "blocked")).alias("kind", "weight")).where(
        "weight > 0")
    links = host_links(pages).checkpoint()
    edges = links.select(F.lit("trust").alias("kind"), "source", "target", "links").unionAll(
        links.select(F.lit("distrust"), "target", "source", "links")
    )
    hosts = propagate(edges, seeds).groupBy("host").agg(
        F.sum(F.when(F.col("kind") == "trust", F.col("rank")).otherwise(0)).alias("trust"),
        F.sum(F.when(F.col("kind") == "distrust", F.col("rank")).otherwise(0)).alias("distrust"),
    )
    judged = F.when(F.col("distrust") > ratio * F.col("trust"), "block").otherwise("allow")
    return ruled.join(hosts, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("rule_verdict", judged).alias("verdict"), "trust", "distrust"
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the address of every row of ``pages`` by :data:`RULES` and the links between pages."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return filter_urls(read_table(spark, folder, "pages"), rules)
