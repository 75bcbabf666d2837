"""Judges web addresses by rules and, where none fits, by the paths that rules reject.

The paths of a host form a tree. At each level, path parts that few of the pages share, such
as article numbers, become one wildcard. Of the parts that remain, those are merged whose
pages the rules judge and block in shares that do not differ significantly. The resulting path templates are rejected when enough of their judged pages are
blocked, after smoothing towards the share of all pages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.llm.lineage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Host of an address, A-Z in lower case; empty without a ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Path of an address up to its query or fragment; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules ``host/path`` that fits: the host or a subdomain, and the path's start."""
    chain = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        chain = F.when(fits, F.lit(rule)).otherwise(chain)
    return chain


def _alike(count: Column, n: Column, z: float) -> Column:
    """A class of shares ``count / n``: those of similar parts in one class do not differ significantly.

    On the scale of the arcsine, the error of a share depends on ``n`` alone. Parts are therefore
    classed by the power of four of their ``n``, and shares by steps of ``z`` errors of their class.
    """
    power = F.floor(F.log(4.0, n))
    return F.concat_ws(".", power, F.floor(F.asin(F.sqrt(count / n)) * F.sqrt(2 * F.pow(F.lit(4.0), power)) / z))


def path_templates(pages: DataFrame, min_pages: int, min_share: float, z: float) -> DataFrame:
    """Adds ``template`` to pages with ``host``, ``path`` and ``label`` (1 blocked, 0 allowed, or null).

    A path part stays when at least ``min_pages`` pages and ``min_share`` of its branch have
    it, or when rules judge ``min_pages`` of its pages: the wildcard would carry their verdict
    over to parts that no rule judges. Parts that stay and are judged alike are merged, and
    named by the first of them and the number of others.

    A branch is divided further while it has both judged pages and others, since otherwise
    nothing can pass from one to the other, and while ``min_pages`` of its paths go on. So the
    tree is as deep as the rules' evidence needs. Each level reads counts per part, summed
    within tasks first, and no row lists the parts of a branch.
    """
    parts = F.filter(F.split("path", "/"), lambda x: x != "")
    branch = ["host", "template"]
    state, level, finished = pages.withColumn("parts", parts).withColumn("template", F.lit("")), 0, []
    while True:
        state = stored(state.withColumn("part", F.get("parts", F.lit(level))), "url-templates")
        sums = state.groupBy(*branch).agg(F.count("*").alias("all"), F.count("label").alias("judged"), F.count("part").alias("deeper"))
        divided = (F.col("judged") > 0) & (F.col("judged") < F.col("all")) & (F.col("deeper") >= min_pages)
        divided = stored(sums.where(divided).select(*branch, "all"), "url-branches")
        rest = state.join(divided, branch, "left_anti")
        finished.append(rest.withColumn("template", F.concat("template", F.when(F.col("part").isNotNull(), "/**").otherwise(""))))
        if divided.isEmpty():
            break
        counts = state.where("part IS NOT NULL").groupBy(*branch, "part").agg(
            F.count("*").alias("n"), F.count("label").alias("judged"), F.sum(F.coalesce("label", F.lit(0))).alias("blocked")
        )
        fixed = counts.join(divided, branch).where(
            (F.col("judged") >= min_pages) | (F.col("n") >= min_pages) & (F.col("n") >= min_share * F.col("all"))
        )
        fixed = fixed.select(*branch, "part", F.concat_ws("/", _alike(F.col("blocked"), F.col("n"), z), _alike(F.col("judged"), F.col("n"), z)).alias("alike"))
        merged = fixed.groupBy(*branch, "alike").agg(F.min("part").alias("first"), F.count("*").alias("size"))
        name = F.concat("first", F.when(F.col("size") > 1, F.concat(F.lit("|+"), F.col("size") - 1)).otherwise(""))
        names = fixed.join(merged, [*branch, "alike"]).select(*branch, "part", name.alias("name"))
        # A path that ends here is told from those that go on.
        name = F.when(F.col("part").isNull(), F.lit("/.")).otherwise(F.concat(F.lit("/"), F.coalesce("name", F.lit("*"))))
        inner = state.join(divided.select(*branch), branch, "left_semi").join(names, [*branch, "part"], "left")
        state, level = inner.withColumn("template", F.concat("template", name)).drop("part", "name"), level + 1
    return reduce(DataFrame.unionByName, finished).drop("parts", "part")


def judge_urls(
    pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url",
    min_pages: int = 5, min_share: float = 0.05, z: float = 2.6, prior_pages: float = 5.0, reject_at: float = 0.8,
) -> DataFrame:
    """One row per page: its id, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; the longest fitting rule decides.
    Other pages are blocked when the smoothed share of blocked pages in their template,
    ``purity``, is at least ``reject_at``. A template without judged pages has the share of
    blocked pages among all pages, so it is rejected only if rules block nearly everything.

    Addresses that are null or lack ``://`` have an empty host and path and are judged like
    any other. Repeated rows each keep their row. An empty table gives no rows.
    """
    url = F.col(url_col)
    known = pages.select(F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    known = known.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    said = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        said = F.when(F.col("rule") == rule, verdict).otherwise(said)
    known = known.withColumn("said", said).withColumn("label", (F.col("said") == "block").cast("int"))
    placed = stored(path_templates(known, min_pages, min_share, z), "url-templates")
    overall = placed.agg(F.avg(F.coalesce("label", F.lit(0))).alias("overall"))
    purity = (F.sum(F.coalesce("label", F.lit(0))) + prior_pages * F.first("overall")) / (F.count("label") + prior_pages)
    judged = placed.join(F.broadcast(overall)).groupBy("host", "template").agg(purity.alias("purity"))
    found = F.when(F.col("purity") >= reject_at, "block").otherwise("allow")
    return placed.join(judged, ["host", "template"]).select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("said", found).alias("verdict"), "template", "purity"
    )
