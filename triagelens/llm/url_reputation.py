"""URL filtering by written rules and, where none fits, by reputation.

Labelled pages give each host a rate of bad pages.  Hosts with few of them say
little, so the rate is shrunk: a host's towards its registered domain's, the
domain's towards its suffix's, the suffix's towards all pages', each time by a
beta prior.  A page is blocked if even the lower bound of that rate is high.  A
host without labelled pages is judged by the nearest level that has some.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagelens.llm.batches import column, stored
from triagelens.session import join_small


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, its A-Z lower-cased, and ``path``; both empty without ``://``."""
    parts = "(?s)^.*?://([^/?#]*)([^?#]*)"
    body = F.coalesce(column(url), F.lit(""))
    host = F.translate(F.regexp_extract(body, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumn("host", host).withColumn("path", F.regexp_extract(body, parts, 2))


def rule_column(rules: list[UrlRule], field: str):
    """``field`` of the longest rule that fits ``host`` and ``path``, or null."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(
            rule.path
        )
        chosen = F.when(fits, F.lit(getattr(rule, field))).otherwise(chosen)
    return chosen


# Suffixes such as co.uk: a general label below a country's.
COUNTRY_SUFFIX = r"(?:^|\.)((?:ac|co|com|edu|gov|net|org)\.[a-z]{2})$"


def _levels(host):
    """Registered domain and suffix of a host; a numeric address belongs to neither but its own."""
    name = F.regexp_replace(host, ":[0-9]*$", "")
    numeric = name.rlike("^[0-9.]+$|^\\[")
    country = F.regexp_extract(name, COUNTRY_SUFFIX, 1)
    suffix = F.when(country != "", country).otherwise(F.substring_index(name, ".", -1))
    labels = F.when(country != "", 3).otherwise(2)
    parts = F.split(name, "\\.")
    domain = F.array_join(F.slice(parts, F.greatest(-F.size(parts), -labels), labels), ".")
    return F.when(numeric, name).otherwise(domain), F.when(numeric, name).otherwise(suffix)


def prior_strength(level: DataFrame, least: float = 2.0, most: float = 1000.0) -> float:
    """The weight, in pages, of the beta prior that the spread of ``k`` bad among ``n`` pages points to.

    By the method of moments: the more the rates differ beyond what chance
    explains, the less a group is drawn to the others.  Rates that do not, or a
    single group, give ``most``.
    """
    n, k = F.col("n").cast("double"), F.col("k").cast("double")
    row = level.agg(
        F.count("*").alias("groups"), F.sum(n).alias("n"), F.sum(k).alias("k"),
        F.sum(k * k / n).alias("squares"), F.sum(n * n).alias("sizes"),
    ).first()
    if row["groups"] < 2:
        return most
    total, rate = row["n"], row["k"] / row["n"]
    chance = rate * (1 - rate)
    spread = row["squares"] / total - rate * rate
    by_chance = (row["groups"] - 1) / total
    if chance <= 0 or spread <= chance * by_chance:
        return most
    alike = (spread / chance - by_chance) / (1 - row["sizes"] / total**2 - by_chance)
    return min(most, max(least, (1 - alike) / alike))


def reputations(
    outcomes: DataFrame, bound: float = 1.645
) -> tuple[DataFrame, DataFrame, DataFrame, float]:
    """Lower bounds of the shrunk rates of bad pages in ``outcomes`` (``host``, ``bad``).

    Returns them by ``host``, ``domain`` and ``suffix``, each with ``above``, the
    bound one level up, and the bound of all pages.  Each level's prior weighs as
    much as :func:`prior_strength` finds; ``bound`` is the number of standard
    deviations below the posterior mean.  The suffix is a host's last label, or
    two as in co.uk, and the registered domain has one label more.
    """
    domain, suffix = _levels(F.col("host"))
    counted = (
        outcomes.where("host <> '' and bad is not null")
        .groupBy("host")
        .agg(F.count("*").alias("n"), F.sum(F.col("bad").cast("long")).alias("k"))
        .select("host", domain.alias("domain"), suffix.alias("suffix"), "n", "k")
    )
    hosts = stored(counted, "url_reputation")
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    total = hosts.agg(F.sum("n").alias("n"), F.sum("k").alias("k")).first()
    n = total["n"] or 0
    overall = (total["k"] or 0) / max(n, 1)
    overall_lower = overall - bound * (overall * (1 - overall) / (n + 1)) ** 0.5

    def shrunk(level, towards, above, strength):
        rate = (F.col("k") + strength * towards) / (F.col("n") + strength)
        spread = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("n") + strength + 1))
        return level.withColumn("rate", rate).withColumn("lower", F.col("rate") - bound * spread).withColumn("above", above)

    def below(level, upper, key):
        rates = upper.select(key, F.col("rate").alias("upper_rate"), F.col("lower").alias("upper_lower"))
        joined = join_small(level, rates, [key])
        return shrunk(joined, F.col("upper_rate"), F.col("upper_lower"), prior_strength(level))

    by_suffix = shrunk(suffixes, F.lit(overall), F.lit(overall_lower), prior_strength(suffixes))
    by_domain = below(domains, by_suffix, "suffix")
    by_host = below(hosts, by_domain, "domain")
    levels = (("host", by_host), ("domain", by_domain), ("suffix", by_suffix))
    return *(level.select(key, "n", "rate", "lower", "above") for key, level in levels), overall_lower


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: list[UrlRule], max_lower: float = 0.5, url: str = "url"
) -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that fits and a ``verdict``.

    Without a rule, hosts whose lower bound exceeds ``max_lower`` are blocked.  A
    host without labelled pages has its domain's bound, a domain without them its
    suffix's, and a suffix without them that of all pages.  URLs without a host
    are allowed.
    """
    *levels, overall = reputations(outcomes)
    domain, suffix = _levels(F.col("host"))
    judged = with_host_and_path(pages, url).withColumn("rule", rule_column(rules, "name"))
    found = []
    for name, key, level in zip(("host", "domain", "suffix"), (F.col("host"), domain, suffix), levels):
        # Only those judged unlike the level above need a row; all others share its verdict.
        is_bad = F.col("lower") > max_lower
        unlike = level.where(is_bad != (F.col("above") > max_lower)).select(
            F.col(name).alias(f"_{name}"), is_bad.alias(f"_{name}_bad")
        )
        judged = join_small(judged, unlike, key == F.col(f"_{name}"))
        found += [f"_{name}", f"_{name}_bad"]
    bad = F.coalesce(*[F.col(c) for c in found[1::2]], F.lit(overall > max_lower)) & (F.col("host") != "")
    by_reputation = F.when(bad, "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce(rule_column(rules, "verdict"), by_reputation)).drop(*found)
