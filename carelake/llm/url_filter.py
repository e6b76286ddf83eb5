"""Admission of web pages by url: explicit rules first, then a tree of path templates.

Paths become templates by writing variable segments as wildcards. Each host has
a tree of template prefixes that counts labelled urls. Going down a url's
branch, a node whose share of bad urls is no different from what is known so
far is merged with its parent; otherwise its smoothed share takes over. The
last share, the purity of the template, decides. Hosts without any label go by
what is known of the same template on all hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
ALLOW, BLOCK = "allow", "block"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, URL, 1), UPPER, UPPER.lower()), F.regexp_extract(url, URL, 2)


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, else nulls.

    A rule such as ``("block", "example.org/es/")`` fits its host and all
    subdomains where the path starts with the rule's.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def template(path: Column) -> Column:
    """The segments of a path; those with digits or over 40 characters are wildcards that keep a file ending."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    ending = lambda s: F.concat(F.lit("*"), F.regexp_extract(s, r"(\.[A-Za-z]{1,5})$", 1))
    return F.transform(segments, lambda s: F.when(s.rlike("[0-9]") | (F.length(s) > 40), ending(s)).otherwise(s))


def template_branches(urls: DataFrame) -> DataFrame:
    """(host, template, branch): labelled and bad urls at each node from a host's root down to the template.

    ``urls`` has host, template and bad (1, 0, or null where unlabelled). Nodes
    are known by their depth and a hash, so that long paths stay small.
    """
    leaves = urls.groupBy("host", "template").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    nodes_of = F.transform(F.sequence(F.lit(0), F.size("template")), lambda i: F.struct(i.alias("depth"), F.xxhash64(F.slice("template", F.lit(1), i)).alias("node")))
    steps = leaves.select("host", F.xxhash64("template").alias("leaf"), F.size("template").alias("length"), "n", "bad", F.inline(nodes_of))
    nodes = steps.groupBy("host", "depth", "node").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    branches = (
        steps.drop("n", "bad")
        .join(nodes, ["host", "depth", "node"])
        .groupBy("host", "leaf", "length")
        .agg(F.array_sort(F.collect_list(F.struct("depth", "n", "bad"))).alias("branch"))
    )
    named = leaves.select("host", "template", F.xxhash64("template").alias("leaf"), F.size("template").alias("length"))
    return named.join(branches, ["host", "leaf", "length"]).select("host", "template", "branch")


def template_purity(urls: DataFrame, weight: float = 4.0, distance: float = 2.0) -> DataFrame:
    """(host, template, purity): the share of bad urls that each template stands for.

    ``weight`` is how many urls the parent's share counts for; a branch is
    merged with its parent unless it is ``distance`` standard errors away. A
    host without labels takes the branch that the template has over all hosts.
    """
    prior = urls.agg(((F.coalesce(F.sum("bad"), F.lit(0)) + 1) / (F.count("bad") + 2)).alias("prior"))
    everywhere = template_branches(urls.withColumn("host", F.lit("*"))).select("template", F.col("branch").alias("shared"))

    def descend(share: Column, node: Column) -> Column:
        apart = F.abs(node["bad"] / node["n"] - share) > distance * F.sqrt(share * (1 - share) / node["n"])
        return F.when((node["n"] > 0) & apart, (node["bad"] + weight * share) / (node["n"] + weight)).otherwise(share)

    branch = F.when(F.col("branch")[0]["n"] > 0, F.col("branch")).otherwise(F.col("shared"))
    found = template_branches(urls).join(everywhere, "template").crossJoin(F.broadcast(prior))
    return found.select("host", "template", F.aggregate(branch, F.col("prior"), descend).alias("purity"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], labels: DataFrame | None = None, tolerated: float = 0.5) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every page.

    ``labels`` (url, bad) teaches the templates; without it, the urls that a
    rule decides do. Templates with a purity over ``tolerated`` are blocked.
    Null urls and those without ``://`` have an empty host and path, and are
    judged as a host of their own. Repeated rows are judged alike; other columns
    are dropped.
    """

    def parsed(table: DataFrame, *columns: str) -> DataFrame:
        host, path = host_and_path(F.col("url"))
        found = table.select(*columns, host.alias("host"), path.alias("path"))
        rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
        return found.select("*", rule.alias("rule"), verdict.alias("ruled"), template(F.col("path")).alias("template"))

    urls = parsed(pages, "page_id")
    known = F.when(F.col("ruled") == BLOCK, 1).when(F.col("ruled") == ALLOW, 0)
    taught = urls.select("host", "template", known.alias("bad"))
    if labels is not None:
        taught = urls.select("host", "template", F.lit(None).cast("int").alias("bad")).unionByName(parsed(labels, "bad").select("host", "template", F.col("bad").cast("int").alias("bad")))
    purity = template_purity(taught)
    judged = F.when(F.col("purity") > tolerated, BLOCK).otherwise(ALLOW)
    return urls.join(purity, ["host", "template"], "left").select("page_id", "host", "path", "rule", F.coalesce("ruled", judged).alias("verdict"))
