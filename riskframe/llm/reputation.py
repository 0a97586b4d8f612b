"""URL filtering by rules and by the reputation of hosts.

Page outcomes (good or bad) are counted by host.  A host with few labelled pages borrows from
its registered domain, that from its public suffix, and that from all pages:
each level's share of bad pages is shrunk towards the level above with a beta-binomial prior, whose
strength is estimated from how much the shares at that level really vary.
A host is blocked when even the lower bound of its posterior share is too high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVELS = ("suffix", "domain", "host")


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add `host` (lower-cased) and `path`; both are empty for a null url or one without `://`."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    lower = F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumn("host", F.coalesce(lower, F.lit(""))).withColumn("path", F.coalesce(path, F.lit("")))


def _levels(host: Column, two_part_suffixes: tuple[str, ...]) -> list[Column]:
    """Public suffix and registered domain of a host."""
    last_two = F.substring_index(host, ".", -2)
    long = last_two.isin(*two_part_suffixes) if two_part_suffixes else F.lit(False)
    return [F.when(long, last_two).otherwise(F.substring_index(host, ".", -1)), F.when(long, F.substring_index(host, ".", -3)).otherwise(last_two)]


def host_reputation(outcomes: DataFrame, two_part_suffixes: tuple[str, ...] = ("co.uk", "com.au", "co.jp")) -> dict[str, DataFrame]:
    """For each level a table of its name, `bad_share` and `weight`: the mean and strength of its posterior.

    `outcomes` has `host` and `bad` (1 or 0; null rows are left out).  The level `all` has one row.
    """
    suffix, domain = _levels(F.col("host"), two_part_suffixes)
    counts = outcomes.where("bad is not null").groupBy("host").agg(F.count("*").alias("n"), F.sum("bad").alias("k"))
    counts = counts.withColumn("suffix", suffix).withColumn("domain", domain)
    above = counts.agg((F.coalesce(F.sum("k"), F.lit(0)) + 0.5).alias("k"), (F.coalesce(F.sum("n"), F.lit(0)) + 1.0).alias("n"))
    above = above.select(F.lit(1).alias("all"), (F.col("k") / F.col("n")).alias("bad_share"), F.col("n").alias("weight"))
    found, parent = {"all": above}, "all"
    for level in LEVELS:
        upper = found[parent].select(F.col(parent).alias("parent"), F.col("bad_share").alias("prior"))
        rows = counts.groupBy(level, *([parent] if parent != "all" else [])).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        rows = rows.withColumn("parent", F.col(parent) if parent != "all" else F.lit(1)).join(upper, "parent")
        # method of moments: spread of the shares beyond what chance gives, as 1 / (strength + 1)
        chance = F.col("prior") * (1 - F.col("prior"))
        spread = F.sum(F.pow(F.col("k") - F.col("n") * F.col("prior"), 2) / chance - F.col("n")) / F.sum(F.col("n") * (F.col("n") - 1))
        spread = rows.where("n > 1").agg(spread).first()[0]
        strength = F.lit(10.0 if spread is None else min(max(1 / max(spread, 1e-4) - 1, 2.0), 1000.0))
        weight = F.col("n") + strength
        found[level] = rows.select(level, ((F.col("k") + F.col("prior") * strength) / weight).alias("bad_share"), weight.alias("weight"))
        parent = level
    return found


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str, str]], url: str = "url", most_bad: float = 0.3, deviations: float = 1.64,
    two_part_suffixes: tuple[str, ...] = ("co.uk", "com.au", "co.jp"),
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` (allow or block), `bad_share` and `bad_share_low` to each page.

    `rules` is a short list of (verdict, host, path).  A rule fits its host and all subdomains where the
    path begins with the rule's; the longest wins.  Without a rule a page is blocked when the
    lower bound of its host's bad share, `deviations` standard deviations under the mean, is over `most_bad`.
    A host without labelled pages has the share of its domain, suffix or of all pages.
    Columns of the added names are replaced.
    """
    added = ("host", "path", "rule", "verdict", "bad_share", "bad_share_low")
    rows = with_host_and_path(pages.drop(*(c for c in added if c != url)), url)
    ordered = sorted(rules, key=lambda r: -len(r[1] + r[2]))

    def fits(rule):
        return ((F.col("host") == rule[1]) | F.col("host").endswith("." + rule[1])) & F.col("path").startswith(rule[2])

    rule = F.coalesce(*(F.when(fits(r), F.lit(r[1] + r[2])) for r in ordered), F.lit(None).cast("string"))
    verdict = F.coalesce(*(F.when(fits(r), F.lit(r[0])) for r in ordered), F.lit(None).cast("string"))
    # one row for each host of the pages, so that a host with very many pages is looked up once
    suffix, domain = _levels(F.col("host"), two_part_suffixes)
    hosts = rows.select("host").distinct().withColumn("suffix", suffix).withColumn("domain", domain).withColumn("all", F.lit(1))
    shares, weights = [], []
    for level, table in host_reputation(outcomes, two_part_suffixes).items():
        hosts = hosts.join(table.withColumnsRenamed({"bad_share": f"{level} share", "weight": f"{level} weight"}), level, "left")
        shares.insert(0, F.col(f"{level} share"))
        weights.insert(0, F.col(f"{level} weight"))
    share = F.coalesce(*shares)
    low = share - deviations * F.sqrt(share * (1 - share) / (F.coalesce(*weights) + 1))
    hosts = hosts.select("host", share.alias("bad_share"), F.greatest(low, F.lit(0.0)).alias("bad_share_low"))
    judged = rows.join(hosts, "host", "left")
    own = F.when(F.col("bad_share_low") > most_bad, "block").otherwise("allow")
    return judged.withColumn("rule", rule).withColumn("verdict", F.coalesce(verdict, own))
