"""Allow and block rules for URLs, looked up by their rarest word.

A long rule list can't be tried on every URL. Each rule is filed under the one
of its words that the fewest URLs hold. The words of a URL fetch the rules filed
under them, and only those run their regular expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words of a URL: letters, digits and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

#: Rules of up to this many characters in all are sent to every task.
MOST_BROADCAST = 32_000_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``pattern`` is tried on host and path; every address that it fits holds all of ``words``.

    Of the rules that fit, the highest ``rank`` decides, then the longest name.
    """

    name: str
    pattern: str
    words: list[str]
    action: str
    rank: int


def site_rule(site: str, action: str) -> Rule:
    """A host with all its subdomains, and the start of a path, as in ``example.com/en/``."""
    host, _, path = site.partition("/")
    # The last word of a path may go on in a URL, so it only counts if something ends it.
    words = re.findall(f"{WORD}+(?={BREAK})", site.translate(str.maketrans(UPPER, LOWER)))
    return Rule(site, rf"^([^/]*\.)?{re.escape(host)}/{re.escape(path)}", words, action, 1)


def word_rule(phrase: str, action: str) -> Rule:
    """Whole words in a row, in any part of host or path and in any case."""
    words = re.findall(f"{WORD}+", phrase.translate(str.maketrans(UPPER, LOWER)))
    inner = f"{BREAK}+".join(re.escape(w) for w in words)
    return Rule(phrase, f"(?i)(?<!{WORD}){inner}(?!{WORD})", words, action, 0)


def rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    return spark.createDataFrame(
        list(rules), "name string, pattern string, words array<string>, action string, rank int"
    )


def _address_parts(url: Column) -> tuple[Column, Column]:
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, part), F.lit("")) for part in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def _index(rules: DataFrame, words: DataFrame) -> DataFrame:
    """File each rule under its rarest word; rules without a word go under the empty one, which all URLs hold."""
    rule_words = rules.select("name", "pattern", F.explode_outer("words").alias("word")).fillna("", ["word"])
    counts = words.join(rule_words.select("word").distinct(), "word", "left_semi").groupBy("word").count()
    rarest = (
        rule_words.join(counts, "word", "left")
        .groupBy("name", "pattern")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "word"))["word"].alias("word"))
    )
    return rules.drop("words").join(rarest, ["name", "pattern"])


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The rule that decides over each URL of ``pages``, and its action.

    ``pages`` has ``page_id`` and ``url``; other columns are not read. ``rules``
    has the columns of :class:`Rule`. Returns one row per row of ``pages``:
    ``page_id``, ``host`` (between the first ``://`` and the path, A-Z in lower
    case), ``path`` (up to a query or fragment), ``name`` and ``rank`` of the
    deciding rule, or nulls, and ``action``, which is ``default`` if no rule
    fits. A null URL or one without ``://`` has an empty host and path; only
    rules that fit the empty text decide over it.
    """
    host, path = _address_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    address = F.concat("host", "path").alias("address")
    split = F.split(F.translate("address", UPPER, LOWER), f"{BREAK}+")
    words = urls.select(address).distinct().select(
        "address", F.explode(F.array_union(F.array(F.lit("")), split)).alias("word")
    )
    index = _index(rules, words)
    size = rules.agg(F.sum(F.length("pattern") + F.length("name"))).first()[0] or 0
    if size <= MOST_BROADCAST:
        index = F.broadcast(index)
    best = F.max(F.struct("rank", F.length("name").alias("length"), "name", "action")).alias("best")
    fitting = words.join(index, "word").where(F.expr("address rlike pattern")).groupBy("address").agg(best)
    return urls.withColumn("address", address).join(fitting, "address", "left").select(
        "page_id", "host", "path", "best.name", "best.rank", F.coalesce("best.action", F.lit(default)).alias("action")
    )
