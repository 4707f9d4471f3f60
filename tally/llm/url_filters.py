"""Judge URLs by pattern rules that are looked up by their rarest word.

Every rule is a regular expression over a URL's host and path, with the words that any
matching URL must contain.  A rule is filed under the one of its words that the fewest URLs
have.  Each URL's words fetch the rules filed under them, and only those expressions run.
A rule that asks for no whole word in small ASCII letters or digits is tried on every URL.

Site rules name a host, with all its subdomains, and the start of a path; the longest that
fits a URL decides.  Where none fits, a phrase rule on the host name may block the URL;
otherwise it is allowed.  A null URL, or one without ``://``, has empty host and path and
is allowed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.sinks.staging import saved

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``words``: small ASCII letters and digits that stand as whole words in every matching URL."""

    verdict: str
    pattern: str
    words: tuple[str, ...]
    site: str | None = None


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for a host, its subdomains and the start of their paths, written like ``example.com/en/``.

    Without a slash it fits every path, none included.
    """
    host, slash, path = site.partition("/")
    host = host.translate(str.maketrans(_CAPITALS, _SMALL))
    if not slash:
        return Rule(verdict, rf"^(?:[^/]*\.)?\Q{host}\E(?:/|$)", tuple(re.findall("[a-z0-9]+", host)), site)
    # The last run of letters may go on in the URL, unless the rule itself ends it.
    whole = re.findall(r"[a-z0-9]+(?=[^a-z0-9])", (host + slash + path).translate(str.maketrans(_CAPITALS, _SMALL)))
    return Rule(verdict, rf"^(?:[^/]*\.)?\Q{host}{slash}{path}\E", tuple(whole), site)


def phrase_rule(verdict: str, phrase: str) -> Rule:
    """A rule for host names that hold the words of ``phrase`` next to each other."""
    words = phrase.split()
    joined = "[^a-z0-9/]+".join(words)
    return Rule(verdict, rf"^(?:[^/]*[^a-z0-9/])?{joined}(?:[^a-z0-9]|$)", tuple(words))


#: Host name phrases of advertising, gambling, pharmacy and link-farm sites.
UNWANTED_HOSTS = tuple(
    phrase_rule("block", phrase)
    for phrase in (
        "ads track", "ad server", "casino", "cheap pills", "cheap meds", "free bets", "free spins", "link farm",
        "online poker", "payday loans", "porn", "replica watches", "spam farm", "viagra", "xxx",
    )
)


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, ASCII capitals lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), _CAPITALS, _SMALL)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def _rule_table(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    rows = [
        F.struct(
            F.lit(r.verdict).alias("verdict"),
            F.lit(r.pattern).alias("pattern"),
            F.lit(r.site).cast("string").alias("rule"),
            F.array(*map(F.lit, r.words)).alias("words"),
        )
        for r in rules
    ]
    return spark.range(1).select(F.inline(F.array(*rows)))


def rule_index(words: DataFrame, rules: DataFrame) -> DataFrame:
    """File each rule under the one of its words that occurs in the fewest URLs (``word`` rows).

    Rules without words are filed under the empty word, which every URL has.
    """
    needed = rules.select("pattern", F.explode(F.when(F.size("words") > 0, F.col("words")).otherwise(F.array(F.lit("")))).alias("word"))
    counts = words.join(needed.select("word").distinct(), "word", "left_semi").groupBy("word").count()
    rarest = F.min_by("word", F.struct(F.coalesce("count", F.lit(0)), "word")).alias("word")
    filed = needed.join(counts, "word", "left").groupBy("pattern").agg(rarest)
    return saved(rules.drop("words").join(filed, "pattern"), "rules")


def judge_urls(df: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the deciding site rule) and ``verdict`` to every row.

    Columns of ``df`` with these names are replaced.
    """
    new = ("host", "path", "rule", "verdict")
    given = df.drop(*new).select("*", host_of(df[url]).alias("host"), path_of(df[url]).alias("path"))
    address = F.concat("host", "path").alias("address")
    words = F.filter(F.array_distinct(F.split(F.translate(address, _CAPITALS, _SMALL), "[^a-z0-9]+")), lambda w: w != "")
    if not all(r.words for r in rules):
        words = F.array_append(words, "")
    worded = given.select(address, F.explode(words).alias("word"))
    index = rule_index(worded, _rule_table(df.sparkSession, rules))
    fitting = worded.join(index, "word").where("address RLIKE pattern")
    # Site rules before others, then the longest; at equal length a block wins.
    order = F.struct(F.col("rule").isNotNull(), F.length(F.coalesce("rule", "pattern")), "verdict", "rule")
    judged = fitting.groupBy("address").agg(F.max_by(F.struct("rule", "verdict"), order).alias("found"))
    judged = judged.select(F.col("address").alias("__address"), F.col("found").alias("__found"))
    found = F.col("__found")
    return given.join(judged, address == F.col("__address"), "left").select(
        *given.columns, found["rule"].alias("rule"), F.coalesce(found["verdict"], F.lit("allow")).alias("verdict")
    )
