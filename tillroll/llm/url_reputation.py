"""Judge page addresses by host rules and by the shrunken record of their hosts."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# A host is blocked when its share of bad pages is above this with the stated certainty.
MOST_BAD = 0.5
DEVIATIONS = 1.645

# Common suffixes of more than one label; pass those of a public suffix list to tell all sites apart.
SECOND_LEVEL = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.nz", "com.br", "co.in", "co.za", "com.cn")

NUMERIC = r"^(?:[0-9]+(?:\.[0-9]+){3}|\[.*\])$"


class Rule(NamedTuple):
    """Allow or block a host, its subdomains and the paths that begin with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def split_url(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host (A-Z lower-cased) and path; both empty for a null or an address without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url.cast("string"), F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER), F.regexp_extract(url, parts, 2)


def matching_rule(host: F.Column, path: F.Column, rules: tuple[Rule, ...]) -> tuple[F.Column, F.Column]:
    """The text and the verdict of the longest rule that fits; null if none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name = F.when(fits, rule.host + rule.path).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def public_suffixes(path: str) -> list[str]:
    """The rules of a public suffix list file, international names in both spellings."""
    lines = Path(path).read_text("utf-8").splitlines()
    rules = [line.split()[0] for line in lines if line.strip() and not line.startswith("//")]
    return sorted({*rules, *(rule.encode("idna").decode() for rule in rules)})


def registered_domains(hosts: DataFrame, suffixes: Iterable[str]) -> DataFrame:
    """Add ``suffix``, under which names are registered, and the registered ``domain`` to distinct hosts.

    ``suffixes`` are rules of the public suffix list: ``co.uk``, ``*.ck`` for
    every name below ``ck``, ``!www.ck`` for an exception. The longest that
    fits counts; without one, the last label is the suffix. A port is no part
    of a name, and a numeric address is a site of its own.
    """
    more = {"*": 1, "!": -1}
    rules = [(rule.lstrip("*!."), more.get(rule[0], 0)) for rule in suffixes if "." in rule]
    table = hosts.sparkSession.createDataFrame(rules, "tail string, more int")
    deepest = max((tail.count(".") + 1 for tail, _ in rules), default=1)
    name = F.regexp_replace("host", ":[0-9]*$", "")
    labels = F.when(name.rlike(NUMERIC), F.array(name)).otherwise(F.split(name, r"\."))

    def last(n: F.Column) -> F.Column:
        return F.array_join(F.slice(labels, -n, n), ".")

    tails = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(deepest))),
                        lambda n: F.struct(n.alias("n"), last(n).alias("tail")))
    taken = F.col("n") + F.col("more")
    found = (hosts.select("host", F.size(labels).alias("size"), F.inline(tails)).join(F.broadcast(table), "tail")
             .where(taken <= F.col("size")).groupBy("host")
             .agg(F.max(F.struct(F.col("more") < 0, taken.alias("taken")))["taken"].alias("taken")))
    taken = F.coalesce("taken", F.lit(1))
    return (hosts.join(found, "host", "left").withColumn("suffix", last(taken))
            .withColumn("domain", F.when(F.size(labels) > taken, last(taken + 1)).otherwise(name)).drop("taken"))


def _shrink(groups: DataFrame, parents: DataFrame, parent: str) -> DataFrame:
    """Give each group the beta posterior of its bad share, with its parent's mean as the prior's.

    The prior's weight is fitted to all groups of the level by moments: the
    less their shares differ beyond chance, the more a group follows its parent.
    """
    known = groups.join(parents.select(parent, F.col("mean").alias("prior")), parent)
    chance = F.greatest(F.col("prior") * (1 - F.col("prior")), F.lit(1e-6))
    fit = known.where("pages > 0").agg(
        F.sum(F.col("pages") * F.pow(F.col("bad") / F.col("pages") - F.col("prior"), 2) / chance).alias("spread"),
        F.count("*").alias("groups"), F.sum("pages").alias("pages"),
        F.sum(F.col("pages").cast("double") * F.col("pages")).alias("squares")).first()
    likeness = 1e-3
    if fit["groups"] and (room := fit["pages"] - fit["squares"] / fit["pages"] - fit["groups"] + 1) > 0:
        likeness = min(max((fit["spread"] - fit["groups"] + 1) / room, 1e-3), 0.5)
    weight = 1 / likeness - 1
    return known.withColumn("mean", (F.col("bad") + weight * F.col("prior")) / (F.col("pages") + weight)) \
        .withColumn("weight", F.col("pages") + weight).drop("prior")


def host_reputation(hosts: DataFrame, suffixes: Iterable[str]) -> DataFrame:
    """The posterior of each host's share of bad pages.

    ``hosts`` has ``host``, ``pages`` (labelled ones) and ``bad``. Evidence is
    shared downwards: from all pages to suffixes, registered domains and
    hosts, so that a host without labelled pages has its domain's record.
    Returns ``host``, ``bad_share`` and ``bad_share_low``, its lower bound.
    """
    hosts = materialize(registered_domains(hosts, suffixes).withColumn("every", F.lit(1)))
    sums = (F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
    domains = hosts.groupBy("domain", "suffix", "every").agg(*sums)
    suffixes = domains.groupBy("suffix", "every").agg(*sums)
    every = suffixes.groupBy("every").agg(((F.sum("bad") + 0.5) / (F.sum("pages") + 1)).alias("mean"))
    suffixes = materialize(_shrink(suffixes, every, "every"))
    domains = materialize(_shrink(domains, suffixes, "suffix"))
    spread = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return _shrink(hosts, domains, "domain").select(
        "host", F.col("mean").alias("bad_share"),
        F.greatest(F.col("mean") - DEVIATIONS * spread, F.lit(0.0)).alias("bad_share_low"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: tuple[Rule, ...] = RULES,
               most_bad: float = MOST_BAD, suffixes: Iterable[str] = SECOND_LEVEL) -> DataFrame:
    """Allow or block every page by its address.

    ``pages`` has ``page_id`` and ``url``; ``outcomes`` has ``page_id`` and a
    boolean ``bad`` for the pages that were labelled (nulls are ignored; a
    page with several outcomes is bad if one of them is). The longest rule
    that fits decides. Without one, a page is blocked if the lower bound of
    its host's share of bad pages is above ``most_bad``. ``suffixes`` are the
    public suffixes that part one site from another, such as those of
    ``public_suffixes``, by default a few common ones.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``,
    ``bad_share`` and ``bad_share_low``. Each row of ``pages`` gives one row,
    repeated ones too. Addresses without ``://`` share the empty host. An
    empty ``pages`` gives no rows; empty ``outcomes`` leave the rules and
    allow the rest.
    """
    host, path = split_url(F.col("url"))
    parts = pages.select(F.col("page_id"), host.alias("host"), path.alias("path"))
    outcomes = (outcomes.where("page_id IS NOT NULL AND bad IS NOT NULL")
                .groupBy("page_id").agg(F.max(F.col("bad").cast("int")).alias("bad")))
    hosts = materialize(parts.select("page_id", "host").join(outcomes, "page_id", "left").groupBy("host")
                        .agg(F.count("bad").alias("pages"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")))
    known = materialize(host_reputation(hosts, suffixes))
    name, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("bad_share_low") > most_bad, "block").otherwise("allow")
    return parts.join(known, "host", "left").select("page_id", "host", "path", name.alias("rule"),
                                                    F.coalesce(verdict, learned).alias("verdict"),
                                                    "bad_share", "bad_share_low")
