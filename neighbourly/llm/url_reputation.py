"""Filter pages by address rules and by the reputation of their host.

Reputation comes from pages whose quality was judged. Judged pages are few
per host, so rates are shrunk level by level (empirical Bayes): a suffix
towards the overall rate, a registered domain towards its suffix, a host
towards its domain. How strongly a level pulls is itself estimated from how
much its members differ. A host without judged pages has the rate of its
domain, else of its suffix, else the overall one. A host is blocked when even the lower posterior
bound of its share of bad pages is high.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from neighbourly.sources.tables import read_table

#: (action, host, path): a rule covers its host, all subdomains, and paths
#: that start with its path. The longest fitting rule decides.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
#: Block a host when its share of bad pages exceeds this with 95% certainty.
BAD_SHARE = 0.5
BOUND_Z = 1.645
LEVELS = ("suffix", "domain", "host")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of an address; both empty without ``://``."""
    text = F.coalesce(url.cast("string"), F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(text, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(text, pattern, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """Struct (size, rule, action) of the longest rule that fits, or null."""
    fits = [
        F.when(
            ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path),
            F.struct(F.lit(len(rule_host + rule_path)).alias("size"), F.lit(rule_host + rule_path).alias("rule"), F.lit(action).alias("action")),
        )
        for action, rule_host, rule_path in rules
    ]
    return F.greatest(*fits, F.lit(None).cast("struct<size:int,rule:string,action:string>"))


def with_levels(pages: DataFrame) -> DataFrame:
    """Add the registered domain (last two labels) and suffix of ``host``."""
    return pages.withColumns({"domain": F.substring_index("host", ".", -2), "suffix": F.substring_index("host", ".", -1)})


def prior_strength(groups: DataFrame) -> float:
    """Pseudo-observations of the beta prior over the rates of ``groups``
    (n, bad): the beta-binomial moment estimate from the variance between
    groups and within them."""
    n, bad = F.col("n").cast("double"), F.col("bad").cast("double")
    sums = groups.agg(
        F.count("*").alias("k"), F.sum(n).alias("n"), F.sum(bad).alias("bad"), F.sum(n * n).alias("nn"), F.sum(bad * bad / n).alias("bb")
    ).first()
    k, total = sums["k"], sums["n"] or 0.0
    if k < 2 or total <= k:
        return 1.0
    between = max(0.0, sums["bb"] - sums["bad"] ** 2 / total) / (k - 1)
    within = max(1e-9, sums["bad"] - sums["bb"]) / (total - k)
    size = (total - sums["nn"] / total) / (k - 1)
    correlation = (between - within) / (between + (size - 1) * within)
    correlation = min(0.99, max(0.001, correlation))
    return (1 - correlation) / correlation


def host_reputation(judged: DataFrame, wanted: DataFrame) -> DataFrame:
    """One row per host of ``wanted`` (host, domain, suffix): its posterior
    share of bad pages ``rate``, the lower bound ``at_least`` and the evidence
    n, which is 0 for hosts without judged pages. ``judged`` has the same
    columns and bad (0 or 1)."""
    hosts = judged.groupBy(*LEVELS).agg(F.count("*").alias("n"), F.sum("bad").alias("bad"))
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    overall = suffixes.agg((F.sum("bad") + 1) / (F.sum("n") + 2)).first()[0] or 0.5

    def shrunk(prior: Column, strength: float) -> Column:
        return (prior * strength + F.col("bad")) / (F.col("n") + strength)

    by_suffix = suffixes.select("suffix", shrunk(F.lit(overall), prior_strength(suffixes)).alias("prior"))
    by_domain = domains.join(by_suffix, "suffix").select("suffix", "domain", shrunk(F.col("prior"), prior_strength(domains)).alias("prior"))
    strength = prior_strength(hosts)
    known = wanted.select(*LEVELS).distinct().join(hosts, list(LEVELS), "left").na.fill(0, ["n", "bad"])
    known = known.join(by_domain.withColumnRenamed("prior", "of_domain"), ["suffix", "domain"], "left").join(by_suffix, "suffix", "left")
    rates = known.select("host", "n", shrunk(F.coalesce("of_domain", "prior", F.lit(overall)), strength).alias("rate"))
    spread = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("n") + strength + 1))
    return rates.withColumn("at_least", F.col("rate") - BOUND_Z * spread)


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Every page (page_id, url) with host, path, the rule that fits (or
    null), the host's reputation and a verdict: the rule's, else ``block``
    for hosts of bad repute and ``allow`` for all others.

    ``outcomes`` has url and bad (0, 1; null is ignored) of judged pages. A
    null or malformed url has an empty host and path, and is allowed.
    """
    host, path = url_parts(F.col("url"))
    judged = with_levels(outcomes.where(F.col("bad").isNotNull()).select(host.alias("host"), "bad"))
    located = pages.select("page_id", host.alias("host"), path.alias("path"))
    located = located.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    known = host_reputation(judged, with_levels(located.where("host != ''"))).select("host", "rate", "at_least")
    by_repute = F.when(F.col("at_least") > BAD_SHARE, "block").otherwise("allow")
    return located.join(known, "host", "left").select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce(F.col("match.action"), by_repute).alias("verdict"), "rate", "at_least",
    )


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts for the pages table. A page was judged when the document its
    address ends in has a quality label."""
    pages = read_table(spark, data_dir, "pages")
    labels = read_table(spark, data_dir, "labels").select(F.col("doc_id").alias("document"), (1 - F.col("quality")).alias("bad"))
    document = F.regexp_extract(url_parts(F.col("url"))[1], r"/(\d{1,18})(?:\D[^/]*)?/?$", 1)
    outcomes = pages.select("url", F.when(document != "", document).cast("long").alias("document")).join(labels, "document")
    return judge_pages(pages, outcomes)
