"""Web pages let through or turned away by curated rules and, where none fits, by their host's reputation.

Pages that a rule judges are outcomes from which hosts get their reputation.  A host with few
outcomes says little by itself, so its share of blocked pages is drawn towards that of its
registered domain, the domain's towards that of its public suffix, and the suffix's towards that of all
pages: beta-binomial shrinkage whose strength comes from how far siblings differ (Kleinman, 1973).
A host is blocked if even the lower bound of its posterior share is above a limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.llm.hosts import public_suffix, registered_domain, url_parts, with_host_columns
from tablelab.session import stored


class Rule(NamedTuple):
    """A verdict (``allow`` or ``block``) on pages of a host and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` (host and path) and ``verdict``; null if none does."""
    ordered = sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host)), reverse=True)
    # The null keeps the expression valid without rules.
    found = [F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
                    F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ordered]
    return F.coalesce(*found, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _strength(groups: DataFrame) -> float:
    """Outcomes that a prior of these groups is worth, from the spread of their shares around it.

    With the correlation r of outcomes within a group, n(share - prior)² is expected to be
    prior(1 - prior)(1 + (n - 1)r), and the prior is worth 1/r - 1 outcomes, one at least.
    """
    n, prior = F.col("n"), F.col("prior")
    spread = prior * (1 - prior)
    excess, room = groups.filter("n > 1").agg(
        F.sum(n * F.pow(F.col("blocked") / n - prior, 2) - spread), F.sum(spread * (n - 1))).first()
    r = min(0.5, max(0.001, excess / room)) if room else 0.1
    return 1 / r - 1


def host_reputations(outcomes: DataFrame, deviations: float = 1.645) -> DataFrame:
    """``host``, ``share`` (posterior mean of its blocked share), ``bound`` and ``n`` for every host.

    ``outcomes`` has host and blocked (boolean, null if unknown).  Hosts without known outcomes have the
    posterior of their domain as prior.  ``bound`` lies ``deviations`` standard deviations below the mean.
    Empty and null hosts have no reputation.
    """
    hosts = stored(outcomes.filter("host != ''").groupBy("host")
                   .agg(F.count("blocked").alias("n"), F.count_if("blocked").alias("blocked"))
                   .withColumn("domain", registered_domain(F.col("host")))
                   .withColumn("suffix", public_suffix(F.col("host"))), "host-outcomes")
    n, blocked = hosts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("blocked"), F.lit(0))).first()
    above = None
    for level, parent in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        keys = [level, parent] if parent else [level]
        groups = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked"))
        groups = groups.join(above, parent) if parent else groups.select(
            "*", F.lit((blocked + 1) / (n + 2)).alias("prior"), F.lit(n + 2.0).alias("behind"))
        # A prior is worth no more than the outcomes behind it.
        worth = F.least(F.lit(_strength(groups)), "behind")
        share = (F.col("blocked") + worth * F.col("prior")) / (F.col("n") + worth)
        known = groups.withColumn("share", share).withColumn("worth", F.col("n") + worth)
        above = known.select(level, F.col("share").alias("prior"), F.col("worth").alias("behind"))
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("worth") + 1))
    return known.select("host", "share", (F.col("share") - deviations * deviation).alias("bound"), "n")


def judge_pages(pages: DataFrame, rules: Sequence[Rule], most_blocked: float = 0.5,
                broadcast_bytes: int = 16 << 20) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages`` (``page_id``, ``url``).

    The longest fitting rule decides, among equally long ones that with the longer host.  Where none fits,
    the page is blocked if the bound of its host's blocked share is above ``most_blocked``.  Null URLs and those
    without ``://`` have an empty host and path and are allowed.  Repeated rows stay; other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    judged = (pages.select("page_id", host.alias("host"), path.alias("path"))
              .select("*", fitting_rule(F.col("host"), F.col("path"), rules).alias("found")))
    reputations = host_reputations(judged.select("host", (F.col("found.verdict") == "block").alias("blocked")))
    bad = stored(reputations.filter(F.col("bound") > most_blocked).select("host", F.lit("block").alias("by_host")), "bad-hosts")
    return (with_host_columns(judged, bad, ["page_id", "path"], broadcast_bytes)
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", "by_host", F.lit("allow")).alias("verdict")))
