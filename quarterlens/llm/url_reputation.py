"""URL filter: explicit rules first, then the reputation of host, domain and suffix."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlens.llm.common import stored

# (verdict, host, start of the path)
Rule = tuple[str, str, str]

# Suffixes of two labels under which names are registered.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.nz", "com.br", "co.in", "co.za")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(url, pattern, 2)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule whose host is ``host`` or above it and whose path starts ``path``, as a struct; else null."""
    cases = [
        F.when(
            ((host == name) | host.endswith(f".{name}")) & path.startswith(start),
            F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, name, start in sorted(rules, key=lambda r: -len(r[1] + r[2]))
    ]
    return F.coalesce(*cases) if cases else F.lit(None).cast("struct<rule:string,verdict:string>")


def prior_strength(rows: DataFrame) -> float:
    """How many outcomes a prior is worth, by the method of moments.

    Rates (``bad`` of ``n``) vary around their ``prior`` by chance and by their
    own nature: Var = p(1-p)/n * (1 + (n-1) * rho), and the strength of a beta
    prior that explains rho is 1/rho - 1. It is kept between 1 and 1,000.
    """
    by_chance = F.col("prior") * (1 - F.col("prior"))
    seen, chance, most = (
        rows.where("n > 1")
        .agg(
            F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - F.col("prior"), 2)),
            F.sum(by_chance),
            F.sum(F.col("n") * by_chance),
        )
        .first()
    )
    if not most or most <= chance or seen <= chance:
        return 1e3
    return min(max((most - chance) / (seen - chance) - 1, 1.0), 1e3)


def shrink(rows: DataFrame) -> DataFrame:
    """Posterior ``mean`` and ``sd`` of the rate of ``bad`` in ``n`` outcomes, drawn towards ``prior``."""
    strength = prior_strength(rows)
    return rows.withColumn("mean", (F.col("bad") + strength * F.col("prior")) / (F.col("n") + strength)).withColumn(
        "sd", F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("n") + strength + 1))
    )


def host_reputation(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every host of ``pages`` (``page_id``, ``host``) with its posterior rate of bad pages.

    ``outcomes`` (``page_id``, ``bad``) covers some pages. The rate of a host is
    drawn towards that of its registered domain, that towards its suffix and
    that towards the overall rate, so a host without outcomes gets its domain's.
    """
    labels = F.split("host", r"\.")
    two_label_suffix = F.array_join(F.slice(labels, -2, 2), ".").isin(*TWO_LABEL_SUFFIXES)
    depth = F.when(two_label_suffix, 2).otherwise(1)
    tail = lambda n: F.array_join(F.slice(labels, -F.least(n, F.size(labels)), n), ".")
    told = outcomes.where("bad is not null").select(F.col("page_id").alias("told"), F.col("bad").cast("int").alias("bad"))
    hosts = (
        pages.join(told, F.col("page_id") == F.col("told"), "left")
        .groupBy("host")
        .agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
        .withColumn("suffix", F.when(F.size(labels) > 1, tail(depth)).otherwise(F.col("host")))
        .withColumn("domain", tail(depth + 1))
    )
    hosts = stored(hosts)
    n, bad = hosts.agg(F.sum("n"), F.sum("bad")).first()
    sums = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    suffixes = shrink(hosts.groupBy("suffix").agg(*sums).withColumn("prior", F.lit((bad or 0) / (n or 1))))
    domains = hosts.groupBy("suffix", "domain").agg(*sums)
    domains = shrink(domains.join(suffixes.select("suffix", F.col("mean").alias("prior")), "suffix"))
    return shrink(hosts.join(domains.select("suffix", "domain", F.col("mean").alias("prior")), ["suffix", "domain"]))


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: list[Rule], max_bad_rate: float = 0.5, deviations: float = 1.645
) -> DataFrame:
    """Allow or block each page of ``pages`` (``page_id``, ``url``).

    The longest matching rule decides. Without one, a page is blocked if its
    host's rate of bad pages lies above ``max_bad_rate`` by ``deviations``
    posterior standard deviations, so a host needs evidence, its own or its
    domain's, to be blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and
    ``bad_rate``, one row per input row. A null URL or one without ``://`` has
    an empty host and path; null outcomes are left out; repeated pages are each
    judged; other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = judged.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    known = host_reputation(judged.select("page_id", "host"), outcomes)
    known = known.select(F.col("host").alias("known_host"), "mean", (F.col("mean") - deviations * F.col("sd")).alias("bound"))
    by_method = F.when(F.col("bound") > max_bad_rate, "block").otherwise("allow")
    return judged.join(known, F.col("host") == F.col("known_host"), "left").select(
        "page_id",
        "host",
        "path",
        F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", by_method).alias("verdict"),
        F.col("mean").alias("bad_rate"),
    )
