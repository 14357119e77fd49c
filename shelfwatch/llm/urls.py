"""URL filter: fixed rules first, then the reputation of the host.

Reputation is the share of bad pages, estimated with empirical Bayes.  Few labelled pages say little
about a host, so its share is drawn towards that of its registered domain, the domain's towards that
of its suffix, and the suffix's towards the share of all pages.  How strongly is itself estimated at
each level, from how much more the shares differ than chance would have them.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.session import ensure_checkpoint_dir

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Suffixes of more than one label under which anyone can register a domain.
SHARED_SUFFIXES = ("ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "co.nz", "co.za", "co.in", "co.jp", "ne.jp", "or.jp", "co.kr", "com.br", "com.mx", "com.ar", "com.cn", "com.tr", "com.tw", "github.io", "blogspot.com")
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """A verdict on pages of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z as a-z) and path of a URL; both empty for null or without ``://``."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    return F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER), F.regexp_extract(url, _URL, 2)


def _first_rule(rules: Sequence[Rule], value: str) -> Column:
    """``value`` of the longest rule that fits; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found = F.when(fits, getattr(rule, value)).otherwise(found)
    return found


def _drawn(groups: DataFrame, least: float = 0.01) -> DataFrame:
    """Posterior of each group's share of bad pages, given ``n``, ``bad`` and its prior ``mean``."""
    chance = F.col("n") * F.col("mean") * (1 - F.col("mean"))
    more = F.sum((F.col("bad") - F.col("n") * F.col("mean")) ** 2 - chance)
    row = groups.agg((more / F.nullif(F.sum((F.col("n") - 1) * chance), F.lit(0.0))).alias("alike")).first()
    alike = min(max(row.alike or 0.0, least), 1 - least)  # correlation of two pages of one group
    weight = (1 - alike) / alike
    return groups.withColumn("a", F.col("bad") + weight * F.col("mean")).withColumn("b", F.col("n") - F.col("bad") + weight * (1 - F.col("mean")))


def domain_parts(host: Column, suffixes: Sequence[str] = SHARED_SUFFIXES) -> tuple[Column, Column]:
    """Registered domain and suffix of a host: the longest of ``suffixes`` that fits, or the last label.

    The domain is the suffix with one more label, or the host itself if it has none.
    """
    labels = F.lit(1)
    for size in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        listed = [suffix for suffix in suffixes if suffix.count(".") + 1 == size]
        labels = F.when(F.substring_index(host, ".", -size).isin(listed), size).otherwise(labels)
    parts = F.split(host, r"\.")

    def last(n: Column) -> Column:
        return F.array_join(F.slice(parts, F.greatest(F.size(parts) - n + 1, F.lit(1)), n), ".")

    return last(labels + 1), last(labels)


def host_reputation(outcomes: DataFrame, suffixes: Sequence[str] = SHARED_SUFFIXES) -> DataFrame:
    """Beta posterior of the share of bad pages of every host.

    ``outcomes`` has ``host`` and ``bad`` (boolean; null for a page without label).  ``suffixes`` are
    those of more than one label, such as co.uk.

    Returns ``host``, ``n`` and ``bad`` (labelled pages), ``mean`` and ``low``, the bound that the
    share exceeds with a probability of about 95 %.
    """
    ensure_checkpoint_dir(outcomes.sparkSession)
    counts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("bigint")), F.lit(0)).alias("bad"))
    domain, suffix = domain_parts(F.col("host"), suffixes)
    hosts = counts.withColumn("domain", domain).withColumn("suffix", suffix).checkpoint()
    every = hosts.agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).first()
    mean = ((every.bad or 0) + 1) / ((every.n or 0) + 2)
    share = (F.col("a") / (F.col("a") + F.col("b"))).alias("mean")
    sums = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    of_suffix = _drawn(hosts.groupBy("suffix").agg(*sums).withColumn("mean", F.lit(mean))).select("suffix", share)
    domains = _drawn(hosts.groupBy("domain", "suffix").agg(*sums).join(of_suffix, "suffix")).select("domain", share)
    total = F.col("a") + F.col("b")
    spread = F.sqrt(F.col("a") * F.col("b") / (total * total * (total + 1)))
    return _drawn(hosts.join(domains, "domain")).select("host", "n", "bad", share, (F.col("a") / total - 1.645 * spread).alias("low"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], max_bad: float = 0.5) -> DataFrame:
    """A verdict, allow or block, on the URL of every page.

    The longest rule that fits decides.  Without one, a page is blocked if the share of bad pages of
    its host is above ``max_bad`` with a probability of about 95 %.  ``pages`` needs ``page_id``,
    ``url`` and ``bad`` (boolean, null for pages without label); other columns are ignored.  Rows
    stay as they are, repeated ones too; null URLs share one empty host.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``reputation`` (the bound).
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), F.col("bad").cast("boolean").alias("bad"))
    known = host_reputation(parts.select("host", "bad")).select("host", F.col("low").alias("reputation"))
    method = F.when(F.col("reputation") > max_bad, "block").otherwise("allow")
    return parts.join(known, "host", "left").select(
        "page_id", "host", "path", _first_rule(rules, "text").alias("rule"), F.coalesce(_first_rule(rules, "verdict"), method).alias("verdict"), "reputation"
    )
