"""URL filtering with rules and, where no rule fits, a tree of path templates.

Rules judge what they fit, and their verdicts label the template tree: for each
host, variable path segments become wildcards, and every node of the tree
counts the allowed and blocked URLs below it. A branch whose share of blocked
URLs doesn't differ significantly from its parent's is merged into it. The
smoothed share at the end of a URL's own branch decides.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loggerlake.llm.word_runs import sent_if_small


class Rule(NamedTuple):
    """Judges URLs whose host is ``host`` or a subdomain of it and whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
#: A segment value in a smaller share of a host's URLs at its depth, or in fewer URLs, is variable.
LITERAL_SHARE = 0.02
LITERAL_URLS = 2
#: Labelled URLs that a parent's share counts as in its branches.
SMOOTHING = 5.0
#: Standard deviations from the parent's share from which a branch stands for itself.
SIGNIFICANT = 2.0


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def rule_for(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Struct ``rule``, ``verdict`` of the longest rule that fits; null if none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _templates(forms: DataFrame) -> DataFrame:
    """``host``, ``form``, ``template``: each form with its variable segments as ``*``."""
    parts = forms.select("host", "form", "n", F.posexplode(F.split("form", "/")).alias("depth", "part"))
    counts = parts.groupBy("host", "depth", "part").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("host", "depth").agg(F.sum("n").alias("total"))
    literal = counts.join(totals, ["host", "depth"]).where(
        (F.col("n") >= F.col("total") * LITERAL_SHARE) & (F.col("n") >= LITERAL_URLS)
    ).select(
        "host", "depth", "part", F.col("part").alias("literal")
    )
    named = parts.join(literal, ["host", "depth", "part"], "left").withColumn("literal", F.coalesce("literal", F.lit("*")))
    ordered = F.sort_array(F.collect_list(F.struct("depth", "literal"))).getField("literal")
    return named.groupBy("host", "form").agg(ordered.alias("template"))


def judged_forms(urls: DataFrame) -> DataFrame:
    """``host``, ``form``, ``template``, ``blocked_share`` from labelled URLs (``host``, ``form``, ``verdict`` or null)."""
    forms = (
        urls.groupBy("host", "form")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("verdict") == "block").alias("blocked"),
            F.count("verdict").alias("labelled"),
        )
        .checkpoint()
    )
    overall = forms.agg((F.sum("blocked") + 1) / (F.sum("labelled") + 2)).first()[0]
    templates = forms.join(_templates(forms), ["host", "form"]).checkpoint()
    depths = F.sequence(F.lit(0), F.size("template"))
    branch = F.array_join(F.slice("template", F.lit(1), F.col("depth")), "/").alias("branch")
    placed = templates.select("*", F.explode(depths).alias("depth")).select("*", branch)
    nodes = placed.groupBy("host", "depth", "branch").agg(F.sum("blocked").alias("b"), F.sum("labelled").alias("m"))
    path = F.sort_array(F.collect_list(F.struct("depth", "b", "m")))

    def descend(share: Column, node: Column) -> Column:
        b, m = node["b"], node["m"]
        differs = F.abs(b - m * share) > SIGNIFICANT * F.sqrt(m * share * (1 - share))
        return F.when(differs, (b + SMOOTHING * share) / (m + SMOOTHING)).otherwise(share)

    return (
        placed.select("host", "form", "template", "depth", "branch")
        .join(nodes, ["host", "depth", "branch"])
        .groupBy("host", "form", "template")
        .agg(path.alias("nodes"))
        .select(
            "host",
            "form",
            F.array_join("template", "/").alias("template"),
            F.aggregate("nodes", F.lit(float(overall if overall is not None else 0.5)), descend).alias("blocked_share"),
        )
    )


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template``, ``blocked_share``.

    ``verdict`` is that of the longest fitting rule; else ``block`` if more than
    half of the labelled URLs of the page's template count as blocked, and
    ``allow`` otherwise. A null URL or one without ``://`` has empty host and
    path and is judged like any other. In a ``template``, ``*`` stands for a number
    or a whole variable segment. Only ``page_id`` and ``url`` are read; repeated rows stay.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    urls = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
    urls = urls.select(
        "*",
        F.regexp_replace(F.regexp_replace("path", "^/+|/+$", ""), "[0-9]+", "*").alias("form"),
        rule_for(F.col("host"), F.col("path"), rules).alias("found"),
    ).select("page_id", "host", "path", "form", "found.rule", "found.verdict")
    forms = judged_forms(urls).checkpoint()
    return urls.join(sent_if_small(forms), ["host", "form"]).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", F.when(F.col("blocked_share") > 0.5, "block").otherwise("allow")).alias("verdict"),
        "template",
        "blocked_share",
    )
