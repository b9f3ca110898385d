"""Judge page addresses by rules and by the reputation of their host.

A host's share of bad pages is estimated by empirical Bayes.  Hosts with few
labelled pages lean on their registered domain, domains on their suffix, and
suffixes on the whole crawl: each level's posterior mean is the next level's
prior, and the strength of every prior is estimated from how much the units of
that level really differ (a beta-binomial moment estimate).  A host is blocked
only if the lower posterior bound of its share of bad pages is above a limit.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm.staging import stage

# (verdict, host, path): a rule fits the host and its subdomains where the path starts so.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# Public suffixes of two labels under which names are registered; others have one label.
LONG_SUFFIXES = ("ac.uk", "co.jp", "co.nz", "co.uk", "com.au", "com.br", "com.cn", "gov.uk", "org.uk")

# Share of bad pages above which a host is blocked, and how many standard
# deviations of the posterior the bound lies below the mean.
MAX_BAD_SHARE = 0.5
BOUND_DEVIATIONS = 1.645


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty if null or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest fitting rule, written ``host/path``, and its verdict; null if none fits."""
    name = verdict = F.lit(None).cast("string")
    for decision, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        name = F.when(fits, F.lit(rule_host + rule_path)).otherwise(name)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return name, verdict


def _with_domain(counts: DataFrame) -> DataFrame:
    labels = F.split("host", r"\.")
    two = F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), ".")
    long = two.isin(*LONG_SUFFIXES)
    size = F.when(long, 3).otherwise(2)
    domain = F.array_join(F.slice(labels, F.greatest(F.size(labels) - size + 1, F.lit(1)), size), ".")
    return counts.select("host", domain.alias("domain"),
                         F.when(long, two).otherwise(F.element_at(labels, -1)).alias("suffix"), "bad", "pages")


def _shrunk(units: DataFrame) -> DataFrame:
    """Posterior ``alpha`` and ``beta`` of units (bad, pages, prior), with a fitted prior strength."""
    spread = F.col("prior") * (1 - F.col("prior"))
    excess = F.pow(F.col("bad") - F.col("pages") * F.col("prior"), 2) - F.col("pages") * spread
    # No unit may have two labelled pages; then nothing is known about differences between units.
    fit = units.agg(F.try_divide(F.sum(excess), F.sum(F.col("pages") * (F.col("pages") - 1) * spread)).alias("share")).first()
    # The share of variance between units; kept inside (0, 1) so that the strength is finite.
    share = min(max(fit["share"] or 0.0, 1e-3), 0.9)
    strength = 1 / share - 1
    return (units.withColumn("alpha", strength * F.col("prior") + F.col("bad"))
            .withColumn("beta", strength * (1 - F.col("prior")) + F.col("pages") - F.col("bad")))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior share of bad pages per host from ``outcomes`` (host, bad 0/1 or null).

    Returns host, labelled pages, posterior mean and lower bound.  Hosts whose
    pages have no outcome get their domain's estimate.
    """
    bad = F.col("bad").cast("double")
    hosts = stage(_with_domain(outcomes.groupBy("host").agg(
        F.coalesce(F.sum(bad), F.lit(0.0)).alias("bad"), F.count("bad").alias("pages"))), "host_counts")
    total = hosts.agg(F.sum("bad").alias("bad"), F.sum("pages").alias("pages")).first()
    # One imaginary page of each kind keeps the overall share inside (0, 1).
    prior = ((total["bad"] or 0) + 1) / ((total["pages"] or 0) + 2)

    def level(key: str, priors: DataFrame | None) -> DataFrame:
        up = {"domain": "suffix", "suffix": None}[key]
        units = hosts.groupBy(key, *([up] if up else [])).agg(F.sum("bad").alias("bad"), F.sum("pages").alias("pages"))
        units = units.join(priors, up) if up else units.withColumn("prior", F.lit(prior))
        return _shrunk(units).select(key, (F.col("alpha") / (F.col("alpha") + F.col("beta"))).alias("prior"))

    domains = level("domain", level("suffix", None))
    weight = F.col("alpha") + F.col("beta")
    mean = F.col("alpha") / weight
    return _shrunk(hosts.join(domains, "domain")).select(
        "host", F.col("pages").alias("labelled_pages"), mean.alias("bad_share"),
        (mean - BOUND_DEVIATIONS * F.sqrt(mean * (1 - mean) / (weight + 1))).alias("bad_share_bound"))


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules=RULES) -> DataFrame:
    """Allow or block every page of ``pages`` (page_id, url).

    ``outcomes`` (page_id, bad) holds the labelled pages, one row each.  A
    fitting rule decides; otherwise the host's reputation does.  Returns
    page_id, host, path, rule, verdict, labelled_pages, bad_share and
    bad_share_bound.  Null or malformed addresses have an empty host and path
    and are judged together as one host.
    """
    host, path = url_parts(F.col("url").cast("string"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    labelled = parts.select("page_id", "host").join(outcomes.select("page_id", "bad"), "page_id", "left")
    reputation = stage(host_reputation(labelled), "host_reputation")
    rule, decision = rule_for(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("bad_share_bound") > MAX_BAD_SHARE, "block").otherwise("allow")
    return parts.join(reputation, "host", "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(decision, by_host).alias("verdict"),
        "labelled_pages", "bad_share", "bad_share_bound")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every page of ``pages``.

    A page's address ends in the number of the document taken from it; the
    page is bad if that document is labelled toxic or of low quality.
    """
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    document = F.regexp_extract(url_parts(F.col("url"))[1], r"^/[^/]+/(\d{1,18})", 1)
    bad = ((F.col("toxic") == 1) | (F.col("quality") == 0)).cast("int")
    outcomes = pages.select("page_id", document.try_cast("long").alias("doc_id"))
    return judge_pages(pages, outcomes.join(labels.select("doc_id", bad.alias("bad")), "doc_id").drop("doc_id"))
