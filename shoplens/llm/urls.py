"""Judging URLs by rules, and by what the rules say about similar URLs.

The rules decide the URLs that they name, and so label part of the web.  For
the others, each host's paths form a tree of templates, in which segments that
vary are wildcards; a template is rejected if enough of the labelled URLs like
it are blocked.  Only DataFrame expressions are used.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.work import saved

#: Host and path prefix, and what happens to the URLs below; the longest wins.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def host_of(url: Column) -> Column:
    """What lies between the first ``://`` and the path, in lower case; empty
    for a null or a URL without it."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))
    return F.translate(F.coalesce(rest, F.lit("")), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """The path up to a query or fragment; empty where ``host_of`` has no URL."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1))
    return F.coalesce(rest, F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that names the host or a parent domain and begins the
    path; null if none does."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, _, below = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{below}")
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def with_templates(paths: DataFrame, least_paths: int = 5) -> DataFrame:
    """Add ``template``, the path with wildcards for its variable segments, and
    ``branch``, its first segment.

    ``paths`` has each ``host`` and ``path`` once.  A segment stays if at least
    ``least_paths`` paths of its host have it at that depth.  Other sections of
    the host don't matter, so a section is treated alike on hosts of any size.
    """
    segments = F.split(F.regexp_replace("path", "^/", ""), "/")
    each = paths.select("host", "path", F.posexplode(segments).alias("depth", "segment"))
    place = ["host", "depth", "segment"]
    fixed = each.groupBy(*place).agg(F.count("*").alias("n")).where(F.col("n") >= least_paths)
    # A saved side lets Spark split a section that has a large share of all paths.
    fixed = saved(fixed.select(*place, F.col("segment").alias("kept")), "url-segments")
    step = F.struct("depth", F.coalesce("kept", F.lit("*")).alias("kept"))
    kept = each.join(fixed, place, "left").groupBy("host", "path").agg(F.array_sort(F.collect_list(step)).alias("steps"))
    kept = kept.select("host", "path", F.col("steps.kept").alias("kept"))
    kept = kept.select("host", "path", F.concat_ws("/", "kept").alias("template"), F.col("kept")[0].alias("branch"))
    return paths.join(kept, ["host", "path"])


def _smoothed(blocked: str, labelled: str, above: Column, weight: float) -> Column:
    """Blocked share of labelled URLs, drawn towards that of the node above."""
    return (F.coalesce(blocked, F.lit(0)) + weight * above) / (F.coalesce(labelled, F.lit(0)) + weight)


def template_purity(labelled: DataFrame, weight: float = 4.0) -> DataFrame:
    """The smoothed blocked share of every template of every host.

    A template that can't be told from its branch (two standard errors) is
    merged with it.  Shares are smoothed from all URLs over the same template on
    any host and the host's branch down to the template itself.
    """
    blocked, known = F.sum(F.col("verdict").eqNullSafe("block").cast("long")), F.count("verdict")
    leaves = labelled.groupBy("host", "branch", "template").agg(blocked.alias("blocked"), known.alias("labelled"))
    def sums(name: str) -> list[Column]:
        return [F.sum("blocked").alias(f"{name}_blocked"), F.sum("labelled").alias(f"{name}_labelled")]
    leaves = saved(leaves, "url-templates")
    anywhere = saved(leaves.groupBy("template").agg(*sums("like")), "url-templates")
    branches = saved(leaves.groupBy("host", "branch").agg(*sums("branch")), "url-branches")
    overall = leaves.agg(*sums("all")).select(
        ((F.coalesce("all_blocked", F.lit(0)) + 1) / (F.coalesce("all_labelled", F.lit(0)) + 4)).alias("share")
    )
    tree = leaves.join(anywhere, "template").join(branches, ["host", "branch"])
    like = _smoothed("like_blocked", "like_labelled", overall.scalar(), weight)
    branch = _smoothed("branch_blocked", "branch_labelled", like, weight)
    own = _smoothed("blocked", "labelled", F.col("branch_share"), weight)
    error = F.sqrt(F.col("branch_share") * (1 - F.col("branch_share")) / F.greatest("labelled", F.lit(1)))
    merged = F.abs(own - F.col("branch_share")) <= 2 * error
    tree = tree.withColumn("branch_share", branch)
    return tree.select("host", "template", F.when(merged, F.col("branch_share")).otherwise(own).alias("blocked_share"))


def judge(pages: DataFrame, rules: dict[str, str] = RULES, most_blocked: float = 0.5) -> DataFrame:
    """Allow or block each page's URL.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored.  Returns
    ``page_id``, ``host``, ``path``, the ``rule`` that decided (null if none),
    the ``verdict``, and the ``template`` with its ``blocked_share``.  A null URL
    has an empty host and path and is judged like any other; repeated rows are
    judged alike and count once, and an empty table gives no rows.
    """
    url = F.col("url")
    parsed = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    paths = parsed.select("host", "path").distinct().withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    said = F.coalesce(*(F.when(F.col("rule") == rule, F.lit(what)) for rule, what in rules.items()))
    known = saved(with_templates(saved(paths.withColumn("verdict", said), "url-paths")), "url-paths")
    learned = F.when(F.col("blocked_share") > most_blocked, "block").otherwise("allow")
    judged = known.join(template_purity(known), ["host", "template"]).withColumn("verdict", F.coalesce("verdict", learned))
    return parsed.join(judged, ["host", "path"]).select(
        "page_id", "host", "path", "rule", "verdict", "template", "blocked_share"
    )
