"""URL filter by rules and by the reputation of hosts.

Pages with a known outcome (good or bad) tell about their host, but few hosts
have many.  Empirical Bayes fills the gap: a host's share of good pages starts
from that of its registered domain, the domain's from its suffix's, the suffix's
from that of all pages.  How much each prior weighs is estimated from how far the
shares of its members differ (beta-binomial, by moments).  A host is blocked only
if even the upper bound of its posterior share is too low, so hosts about which
little is known stay.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, where the path starts with ``path``."""
    host: str
    path: str
    verdict: str


@dataclass(frozen=True)
class ReputationSettings:
    """``least_share``: a host is blocked if the upper bound of its share of good
    pages, ``deviations`` above the mean, is lower.  ``long_suffixes``: suffixes of
    more than one label, below which domains are registered."""
    least_share: float = 0.5
    deviations: float = 2.0
    long_suffixes: Sequence[str] = ("co.uk", "com.au", "co.jp", "com.br")


def url_host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower
    case; empty if there is no ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """From after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct (size, rule, verdict) of the longest rule that fits, or null.  The rules are
    part of the plan: meant for lists kept by hand."""
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(len(r.host + r.path)).alias("size"), F.lit(r.host + r.path).alias("rule"),
                            F.lit(r.verdict).alias("verdict"))) for r in rules]
    none = F.lit(None).cast("struct<size:int,rule:string,verdict:string>")
    return F.array_max(F.array(none, *fits))


def _domains(hosts: DataFrame, long_suffixes: Sequence[str]) -> DataFrame:
    labels = F.split("host", r"\.")
    last = lambda n: F.when(F.size(labels) <= n, F.col("host")).otherwise(F.array_join(F.slice(labels, -n, n), "."))
    long = last(2).isin(*long_suffixes)
    return hosts.withColumn("suffix", F.when(long, last(2)).otherwise(last(1))) \
        .withColumn("domain", F.when(long, last(3)).otherwise(last(2)))


def _prior_weight(units: DataFrame, parent: Sequence[str]) -> float:
    """How many pages the parent's share is worth for its members: the beta-binomial
    precision that explains how much the members' shares differ from their parent's."""
    good_n = F.col("good") * F.col("good") / F.col("n")
    total = units.groupBy(*parent).agg(F.sum("n").alias("all_n"), F.sum("good").alias("all_good"), F.sum(good_n).alias("good_n"),
                                       F.sum(F.col("n") * F.col("n")).alias("squares"), F.count("*").alias("members"))
    share = F.col("all_good") / F.col("all_n")
    chance = share * (1 - share)
    row = total.agg(F.sum(F.col("good_n") - F.col("all_good") * share).alias("spread"),
                    F.sum(chance * (F.col("members") - 1)).alias("by_chance"),
                    F.sum(chance * (F.col("all_n") - F.col("squares") / F.col("all_n") - F.col("members") + 1)).alias("scale")).first()
    if not row.scale or row.scale <= 0:
        return 10.0  # one member at most: nothing to estimate from
    related = min(max((row.spread - row.by_chance) / row.scale, 0.001), 0.5)
    return 1 / related - 1


def host_reputation(outcomes: DataFrame, settings: ReputationSettings = ReputationSettings()) -> DataFrame:
    """Per ``host`` of ``outcomes`` (``host``, ``good`` boolean; nulls left out): ``labelled``
    pages, the posterior ``good_share`` and its ``upper_share``."""
    counts = _domains(outcomes.where("host <> '' and good is not null").groupBy("host")
                      .agg(F.count("*").alias("n"), F.sum(F.col("good").cast("long")).alias("good")), settings.long_suffixes)
    summed = lambda *keys: counts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    shrunk = lambda good, n, weight, prior: (F.col(good) + weight * prior) / (F.col(n) + weight)
    whole = summed().first()
    if not whole.n:
        return counts.select("host", F.col("n").alias("labelled"), F.lit(1.0).alias("good_share"), F.lit(1.0).alias("upper_share"))
    of_suffix = _prior_weight(summed("suffix"), [])
    of_domain = _prior_weight(summed("suffix", "domain"), ["suffix"])
    of_host = _prior_weight(counts, ["suffix", "domain"])
    suffixes = summed("suffix").select("suffix", shrunk("good", "n", of_suffix, whole.good / whole.n).alias("suffix_share"))
    domains = (summed("suffix", "domain").join(suffixes, "suffix")
               .select("suffix", "domain", shrunk("good", "n", of_domain, F.col("suffix_share")).alias("domain_share")))
    share = shrunk("good", "n", of_host, F.col("domain_share"))
    return (counts.join(domains, ["suffix", "domain"])
            .select("host", F.col("n").alias("labelled"), share.alias("good_share"), (F.col("n") + of_host + 1).alias("weight"))
            .withColumn("upper_share", F.col("good_share") + settings.deviations
                        * F.sqrt(F.col("good_share") * (1 - F.col("good_share")) / F.col("weight")))
            .drop("weight"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule] = (),
               settings: ReputationSettings = ReputationSettings()) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block), ``labelled`` and
    ``upper_share`` of every row of ``pages`` (``page_id``, ``url``).

    The longest rule that fits decides, else the host's reputation from
    ``outcomes`` (``url``, ``good``).  Hosts without outcomes are allowed, as are
    urls that are null or have no ``://``, whose host and path are empty.
    """
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = judged.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
    known = host_reputation(outcomes.select(url_host(F.col("url")).alias("host"), "good"), settings)
    by_share = F.when(F.col("upper_share") < settings.least_share, "block").otherwise("allow")
    return (judged.join(known, "host", "left")
            .select("page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", by_share).alias("verdict"),
                    "labelled", "upper_share"))
