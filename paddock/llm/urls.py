"""Judge URLs by rules, and by what rules say about similar URLs.

Hosts and paths decide. Where no rule fits, a host's paths form a tree whose
rare segments become wildcards. A branch whose share of blocked URLs does not
differ significantly from the same branch on other hosts is merged with it, and
that one with all URLs. A page is rejected when the smoothed share of the
branch that remains is almost all blocked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .store import written

# (verdict, host and path): the host with its subdomains, paths that start so.
RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)
# URLs that a segment needs, judged or not, to become a branch of its own.
SUPPORT = 10
# A segment in this share of all URLs is a branch on every host, however small.
COMMON = 0.01
# Weight of the wider group in a smoothed share, in URLs.
SMOOTHING = 5.0
REJECT = 0.8
# Standard errors between the blocked shares of branches that stay apart.
APART = 2.6

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host (in lower case) and path; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), path


def fitting_rule(host: F.Column, path: F.Column, rules=RULES) -> F.Column:
    """(length, rule, verdict) of the longest rule that fits, or null."""
    fits = []
    for verdict, rule in rules:
        domain, slash, start = rule.partition("/")
        here = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        fits.append(F.when(here, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fits))


def _with_branch(pages: DataFrame, level: int) -> DataFrame:
    """Extend each page's template by one segment, or by a wildcard."""
    segment = f"get(segments, {level})"
    named = pages.where(f"{segment} is not null").select("host", "template", F.expr(segment).alias("branch"))
    branches = written(named.groupBy("host", "template", "branch").agg(F.count(F.lit(1)).alias("n")), "branches")
    total = branches.agg(F.sum("n").alias("total"))
    common = branches.groupBy("branch").agg(F.sum("n").alias("everywhere")).crossJoin(total)
    common = common.where((F.col("everywhere") >= SUPPORT) & (F.col("everywhere") >= COMMON * F.col("total")))
    own = branches.join(common, "branch", "left").where((F.col("n") >= SUPPORT) | F.col("everywhere").isNotNull())
    own = own.select("host", "template", "branch")
    at = pages.withColumn("branch", F.expr(segment))
    marked = at.join(own.withColumn("own", F.lit(True)), ["host", "template", "branch"], "left")
    step = F.when(F.col("branch").isNull(), "").when(F.col("own"), F.concat(F.lit("/"), "branch")).otherwise("/*")
    return written(marked.withColumn("template", F.concat("template", step)).drop("branch", "own"), "templates")


def _depth(pages: DataFrame) -> int:
    """Segments that enough URLs have for a branch; deeper ones are all variable."""
    sizes = pages.groupBy(F.size("segments").alias("size")).count().orderBy(F.desc("size"))
    deeper = F.sum("count").over(Window.orderBy(F.desc("size")))  # one row per path length
    return sizes.withColumn("deeper", deeper).where(F.col("deeper") >= SUPPORT).agg(F.max("size")).first()[0] or 0


def _apart(n: str, bad: str, other_n: F.Column, other_bad: F.Column) -> F.Column:
    """Whether two groups' blocked shares differ significantly. An empty group differs from none,
    and nothing can be merged with one."""
    pooled = (F.col(bad) + other_bad) / (F.col(n) + other_n)
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col(n) + 1 / other_n))
    gap = F.abs(F.col(bad) / F.col(n) - other_bad / other_n)
    return F.when(F.col(n) == 0, False).when(other_n == 0, True).otherwise(gap > APART * error)


def branch_shares(found: DataFrame) -> DataFrame:
    """(host, template, blocked_share) from the judged URLs of similar branches."""
    own = found.groupBy("host", "template").agg(F.count("blocked").alias("n"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad"))
    own = written(own, "branch-shares")
    total = own.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")).first()
    everything, blocked = F.lit(total["n"]), F.lit(total["bad"])
    usual = F.lit(total["bad"] / total["n"] if total["n"] else 0.0)
    # Wildcards alone say nothing about URLs of other hosts.
    alike = own.where(F.col("template").rlike("/[^*]")).groupBy("template").agg(F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"))
    smoothed = (F.col("all_bad") + SMOOTHING * usual) / (F.col("all_n") + SMOOTHING)
    differs = _apart("all_n", "all_bad", everything - F.col("all_n"), blocked - F.col("all_bad"))
    alike = alike.withColumn("all_share", F.when(differs, smoothed).otherwise(usual))
    wider_n, wider_bad = F.coalesce("all_n", everything) - F.col("n"), F.coalesce("all_bad", blocked) - F.col("bad")
    wider_share = F.coalesce("all_share", usual)
    share = (F.col("bad") + SMOOTHING * wider_share) / (F.col("n") + SMOOTHING)
    return own.join(alike, "template", "left").select(
        "host", "template", F.when(_apart("n", "bad", wider_n, wider_bad), share).otherwise(wider_share).alias("blocked_share")
    )


def judged_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, template and
    blocked_share, the smoothed share of blocked URLs that decided.

    Null urls and those without ``://`` have an empty host and path and are
    judged together. Repeated rows are judged alike. An empty table gives no rows.
    """
    host, path = split_url(F.coalesce("url", F.lit("")))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    parsed = parsed.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    found = parsed.select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.col("fit.verdict").alias("ruled"),
        (F.col("fit.verdict") == "block").cast("int").alias("blocked"),
        F.lit("").alias("template"),
        F.expr("filter(split(path, '/'), s -> s <> '')").alias("segments"),
    )
    found = written(found, "urls")
    for level in range(_depth(found)):
        found = _with_branch(found, level)
    shares = branch_shares(found)
    return found.join(shares, ["host", "template"]).select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("blocked_share") >= REJECT, "block").otherwise("allow")).alias("verdict"),
        "template", "blocked_share",
    )
