"""Judge web pages by rules, and by the reputation of their hosts where no rule fits.

Listed rules decide first. Where pages are labelled good or bad, the labels are the
evidence about their hosts. Without labels a page counts as bad if a rule blocks it or its
address holds an unwanted word, and else as good: rules that can only block some paths of a
host say nothing against its other pages, so leaving those out would condemn every host such a rule touches. Bad
shares are shrunk through beta-binomial priors, from suffix to registered domain to host, with
prior strengths estimated from the spread of each level. A page without a rule is
blocked if its host's share of bad pages lies above ``limit`` with the wanted
certainty, and bad pages are known of its registered domain, not just of its suffix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowvec.llm.common import ascii_lower, free_names

Rule = tuple[str, str]  # (pattern such as "example.com/en/", "allow" or "block")

# Words in addresses that announce gambling, adult content, sales of drugs or spam.
UNWANTED = ("adult", "adults", "bet", "bets", "betting", "casino", "casinos", "escort", "escorts", "gambling", "nude", "nudes", "pill", "pills",
            "poker", "porn", "porno", "sex", "sexy", "slots", "spam", "viagra", "xxx")


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, lower-cased; empty without ``://``."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """The path up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct of ``rule`` and ``verdict`` for the longest rule that fits, else null.

    A rule fits its host and all subdomains where the path starts with its path.
    Rules become one expression, which suits curated lists of some thousand entries.
    """
    choice = F.lit(None).cast("struct<rule:string,verdict:string>")
    for pattern, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = pattern.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        choice = F.when(fits, F.struct(F.lit(pattern).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(choice)
    return choice


def has_word(host: Column, path: Column, words: Sequence[str]) -> Column:
    """Whether an address holds one of ``words`` (lower case, a to z) as a whole word."""
    return F.arrays_overlap(F.split(ascii_lower(F.concat_ws("/", host, path)), "[^a-z]+"), F.array(*map(F.lit, words)).cast("array<string>"))


def _strength(level: DataFrame, parent: Column) -> float:
    """Strength of a beta prior, from how far shares spread around their parent's share."""
    n, k = F.col("n"), F.col("bad")
    p = F.least(F.greatest(parent, F.lit(1e-3)), F.lit(1 - 1e-3))
    facts = level.where("n > 0").agg(
        F.sum(n * (k / n - p) ** 2 / (p * (1 - p))).alias("spread"), F.count(F.lit(1)).alias("groups"),
        F.sum("n").alias("n"), F.sum(n * n).alias("squares")).first()
    if not facts.groups or facts.groups < 2:
        return 2.0
    room = facts.n - facts.squares / facts.n
    between = (facts.spread - (facts.groups - 1)) / room if room > 0 else 0.0
    return min(max(1 / max(between, 1e-6) - 1, 0.5), 1000.0)


def host_reputation(outcomes: DataFrame, host: str = "host", bad: str = "bad",
                    long_suffixes: Sequence[str] = ("co.uk", "com.au", "co.jp")) -> DataFrame:
    """Posterior share of bad pages per host: ``host``, ``n``, ``share``, ``deviation``, ``domain_bad``.

    ``domain_bad`` counts the bad pages of the host's registered domain. Deviations
    include the uncertainty of the levels above.

    ``bad`` is 1, 0 or null (no label) for each page. Suffixes are the last part of
    a host, or the last two where those are in ``long_suffixes``.
    """
    label = F.col("host")
    parts = F.when(F.substring_index(label, ".", -2).isin(*long_suffixes), 2).otherwise(1)
    last = lambda n: F.array_join(F.slice(F.reverse(F.split(label, r"\.")), 1, n), ".")  # reversed, used as a key only
    hosts = (
        outcomes.groupBy(F.col(host).alias("host"))
        .agg(F.count(bad).alias("n"), F.coalesce(F.sum(F.col(bad).cast("double")), F.lit(0.0)).alias("bad"))
        .withColumns({"suffix": last(parts), "domain": last(parts + 1)})
    )
    sums = (F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    domains = hosts.groupBy("suffix", "domain").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    whole = suffixes.agg(*sums).first()
    mean = F.lit((float(whole.bad or 0) + 0.5) / (float(whole.n or 0) + 1))

    def shrink(level: DataFrame, parent: Column, doubt: Column) -> DataFrame:
        s = F.lit(_strength(level, parent))
        a, b = s * parent + F.col("bad"), s * (1 - parent) + F.col("n") - F.col("bad")
        own = a * b / ((a + b) ** 2 * (a + b + 1))
        return level.withColumns({"share": a / (a + b), "deviation": F.sqrt(own + (s / (a + b) * doubt) ** 2)})

    above = lambda df, key: df.select(key, F.col("share").alias("parent"), F.col("deviation").alias("doubt"), F.col("bad").alias("above_bad"))
    suffixes = shrink(suffixes, mean, F.lit(0.0))
    domains = shrink(domains.join(above(suffixes, "suffix"), "suffix").drop("above_bad"), F.col("parent"), F.col("doubt")).drop("parent", "doubt")
    hosts = shrink(hosts.join(above(domains, "domain"), "domain"), F.col("parent"), F.col("doubt"))
    return hosts.select("host", "n", "share", "deviation", F.col("above_bad").alias("domain_bad"))


def judge_pages(pages: DataFrame, rules: Sequence[Rule], url: str = "url", limit: float = 0.5, z: float = 1.64,
                bad: str | None = None, unwanted: Sequence[str] = UNWANTED) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``bad_share`` to every page.

    ``rule`` is null and the verdict is the method's where no rule fits; it is
    "block" if the share of bad pages exceeds ``limit`` even ``z`` standard
    deviations below its estimate. ``bad`` names a column of labels: 1 for a bad page, 0
    for a good one, null where unknown; without it the rules and the ``unwanted`` words stand in. Pages without a host (null urls too) share one
    reputation. Input columns of the added names are replaced.
    """
    h, p, r, known = free_names(pages, "_host", "_path", "_rule", "_reputation")
    placed = (pages.withColumn(h, host_of(F.col(url))).withColumn(p, path_of(F.col(url)))
              .withColumn(r, longest_rule(F.col(h), F.col(p), rules)))
    blocked = F.coalesce(F.col(r)["verdict"] == "block", F.lit(False))
    label = F.col(bad) if bad else (blocked | has_word(F.col(h), F.col(p), unwanted)).cast("int")
    hosts = host_reputation(placed.select(F.col(h).alias("host"), label.alias("bad")))
    hosts = hosts.select(F.col("host").alias(h), F.struct("share", "deviation", "domain_bad").alias(known))
    share, deviation = F.col(known)["share"], F.col(known)["deviation"]
    own = F.when((share - z * deviation > limit) & (F.col(known)["domain_bad"] > 0), "block").otherwise("allow")
    added = ("host", "path", "rule", "verdict", "bad_share")
    return placed.join(hosts, h).select(
        *[c for c in pages.columns if c.lower() not in added], F.col(h).alias("host"), F.col(p).alias("path"),
        F.col(r)["rule"].alias("rule"), F.coalesce(F.col(r)["verdict"], own).alias("verdict"), share.alias("bad_share"))
