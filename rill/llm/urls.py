"""Judge URLs by rules and by a tree of path templates per host.

Rules decide the URLs they fit.  For all others a tree is grown per host: its levels are the
path's segments, where numbers and other variable segments become the wildcard ``*``.  URLs
that a rule decides are the labels.  A branch whose share of blocked URLs does not differ
significantly from that of its parent is merged into it, so it is judged by the parent's
counts; a branch that differs keeps its own.  Branches grow over whole paths, as long as they
hold both blocked and other URLs; below that, all URLs share one verdict anyway.  A URL is rejected if the smoothed share of
blocked URLs in its template is high.  URLs that no rule decides count as ordinary.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

# A segment seen in a smaller share of its parent's URLs than this is variable.
RARE = 0.05
# Standard errors that a branch's share must differ by to stand on its own.
DIFFERENT = 2.0
# URLs' worth of the parent's share that is mixed into a template's own.
PRIOR = 5.0
REJECT = 0.5


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null where none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
        name = F.when(fits, domain + start).otherwise(name)
        verdict = F.when(fits, decision).otherwise(verdict)
    return name, verdict


def _segments(path: Column) -> Column:
    """The path's segments; those with digits only, or long ones with digits, are variable."""
    parts = F.filter(F.split(path, "/"), lambda s: s != "")
    variable = r"\A[0-9]+(\.[a-z]+)?\z|\A(?=.*[0-9]).{12,}\z"
    return F.transform(parts, lambda s: F.when(s.rlike(variable), "*").otherwise(s))


def template_verdicts(urls: DataFrame) -> DataFrame:
    """Blocked share per template: ``host, segments, share``.

    ``urls`` has one row per host and segments, with ``total`` and ``blocked`` URL counts.
    """
    nodes = urls.groupBy("host").agg(F.sum("total").alias("total"), F.sum("blocked").alias("blocked"))
    level = urls.join(nodes.select("host", F.col("total").alias("up_total"), F.col("blocked").alias("up_blocked"),
                                   (F.col("blocked") / F.col("total")).alias("share")), "host")
    level = level.withColumn("node", F.array().cast("array<string>"))
    grown, depth = [], 0
    while True:
        segment = F.get("segments", F.lit(depth))
        counts = (level.withColumn("segment", segment).where("segment is not null").groupBy("host", "node", "segment")
                  .agg(F.sum("total").alias("seen"), F.first("up_total").alias("of")))
        named = counts.select("host", "node", "segment", F.when(F.col("seen") < RARE * F.col("of"), "*")
                              .otherwise(F.col("segment")).alias("named"))
        joined = level.withColumn("segment", segment).join(named, ["host", "node", "segment"], "left")
        joined = joined.withColumn("node", F.when(F.col("named").isNull(), F.concat("node", F.array(F.lit("."))))
                                   .otherwise(F.concat("node", F.array("named")))).drop("segment", "named")
        branch = joined.groupBy("host", "node").agg(
            F.sum("total").alias("own_total"), F.sum("blocked").alias("own_blocked"), F.first("share").alias("up_share"),
            F.first("up_total").alias("old_total"), F.first("up_blocked").alias("old_blocked"))
        pooled = F.col("old_blocked") / F.col("old_total")
        error = F.sqrt(F.greatest(pooled * (1 - pooled), F.lit(1e-4)) / F.col("own_total"))
        differs = F.abs(F.col("own_blocked") / F.col("own_total") - pooled) > DIFFERENT * error
        smoothed = (F.col("own_blocked") + PRIOR * F.col("up_share")) / (F.col("own_total") + PRIOR)
        branch = branch.select(
            "host", "node", F.when(differs, smoothed).otherwise(F.col("up_share")).alias("share"),
            F.when(differs, F.col("own_total")).otherwise(F.col("old_total")).alias("up_total"),
            F.when(differs, F.col("own_blocked")).otherwise(F.col("old_blocked")).alias("up_blocked"),
            ((F.col("own_blocked") > 0) & (F.col("own_blocked") < F.col("own_total"))).alias("mixed"))
        level = joined.select("host", "segments", "total", "blocked", "node").join(branch, ["host", "node"]).checkpoint()
        depth += 1
        if level.where(F.col("mixed") & (F.size("segments") > depth)).isEmpty():
            break
        grown.append(level.where("not mixed"))
        level = level.where("mixed").drop("mixed")
    return reduce(DataFrame.unionByName, [g.drop("mixed") for g in [*grown, level]]).select("host", "segments", "share", F.concat(F.lit("/"), F.array_join("node", "/")).alias("template"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """All columns of ``pages`` and ``host``, ``path``, ``rule``, ``verdict`` of the column ``url``.

    The verdict is allow or block: the longest fitting rule's, or else that of the URL's
    template.  A null URL and one without ``://`` have an empty host and path.  Input columns
    with the new names are replaced; rows, repeated ones included, are kept one to one.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    parsed = pages.withColumns({"host": host, "path": path})
    rule, decided = matching_rule(F.col("host"), F.col("path"), RULES if rules is None else rules)
    parsed = parsed.withColumns({"rule": rule, "_decided": decided, "_segments": _segments(F.col("path"))})
    counts = parsed.groupBy("host", F.col("_segments").alias("segments")).agg(
        F.count("*").alias("total"), F.count_if(F.col("_decided") == "block").alias("blocked"))
    shares = template_verdicts(counts.checkpoint()).select(
        F.col("host").alias("_host"), F.col("segments").alias("_path"), F.col("share").alias("_share"))
    judged = parsed.join(shares, (F.col("host") == F.col("_host")) & (F.col("_segments") == F.col("_path")), "left")
    by_template = F.when(F.col("_share") >= REJECT, "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce("_decided", by_template)).drop(
        "_decided", "_segments", "_host", "_path", "_share")


def judge_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the URL of every web page."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
