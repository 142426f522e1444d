"""Judge urls by allow and block rules that are found through an index of their rarest word.

A rule applies to a host and its subdomains from a path on (``example.org/ads/``), or is a phrase of
words that may stand anywhere between delimiters (``casino``, ``free-money``). Every rule becomes a regular
expression and is filed under the one of its literal words that the fewest urls contain. The words
of a url fetch the rules filed under them, and only those expressions run on it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_WORDS = "[^a-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """``action`` is ``allow`` or ``block``; a ``phrase`` yields to any host rule that fits."""
    text: str
    action: str
    phrase: bool = False

    def expression(self) -> str:
        """Regular expression over the lower-cased host followed by the path."""
        if self.phrase:
            return f"(?i)(?:^|[^a-z0-9]){re.escape(self.text)}(?:[^a-z0-9]|$)"
        host, slash, path = self.text.partition("/")
        end = re.escape(slash + path) if slash else "(?:/|$)"
        return rf"^(?:[^/]*\.)?{re.escape(host)}{end}"

    def words(self) -> list[str]:
        """Words that every fitting url contains whole; a word cut off by the rule's end may go on there."""
        found = re.split(_WORDS, self.text.lower())
        open_end = not self.phrase and "/" in self.text and re.search("[a-z0-9]$", self.text.lower())
        return sorted(set(found[:-1] if open_end else found) - {""}) or [""]


SITE_RULES = [Rule("net/", "block"), Rule("example.net/en/", "allow"), Rule("example.com/de/", "block"),
              Rule("org/fr/", "allow")]
#: Words that addresses of unwanted sites are built from: gambling, adult content, medicine and software
#: sold by spam, and ad servers.
UNWANTED_WORDS = ("ads", "adserver", "adult", "bets", "betting", "casino", "cialis", "cracked", "escorts", "jackpot", "keygen", "pills",
                  "poker", "porn", "roulette", "sex", "spam", "torrents", "viagra", "warez", "xxx")
SPAM_PHRASES = [Rule(word, "block", phrase=True) for word in UNWANTED_WORDS]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased (A-Z) host and the path of a url; both empty without ``://`` or for null."""
    text = F.coalesce(url.cast("string"), F.lit(""))
    part = lambda i: F.regexp_extract(text, r"(?s)^.*?://([^/?#]*)([^?#]*)", i)
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def rule_index(spark: SparkSession, rules: list[Rule], addresses: DataFrame) -> DataFrame:
    """Each rule with the word it is filed under: the one that the fewest ``addresses`` contain."""
    rows = [(i, word, r.text, r.action, r.phrase, r.expression()) for i, r in enumerate(rules) for word in r.words()]
    filed = spark.createDataFrame(rows, "number int, word string, rule string, action string, phrase boolean, "
                                        "expression string")
    seen = addresses.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("urls"))
    common = filed.join(seen, "word", "left").fillna(0, ["urls"])
    return common.groupBy("number").agg(*[F.min_by(c, F.struct("urls", "word")).alias(c)
                                          for c in ("word", "rule", "action", "phrase", "expression")])


def judge_urls(pages: DataFrame, rules: list[Rule], otherwise: str = "allow", url_column: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``phrase`` of every url.

    The longest fitting host rule wins and is named in ``rule``; without one the longest fitting
    phrase decides and is named in ``phrase``; without either the verdict is ``otherwise``. Null urls
    and urls without ``://`` have an empty host and path. Columns of ``pages`` with one of the new
    names are replaced. Repeated rows are judged alike, and no rows give none.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col(url_column))
    judged = pages.withColumns({"host": host, "path": path})
    addresses = (judged.select("host", "path").distinct()
                 .withColumn("words", F.array_distinct(F.concat(
                     F.array(F.lit("")), F.split(F.lower(F.concat("host", "path")), _WORDS)))))
    index = rule_index(spark, rules, addresses)
    # The index has one row per rule given by the caller.
    candidates = (addresses.select("host", "path", F.explode("words").alias("word"))
                  .join(F.broadcast(index), "word")
                  .where(F.expr("concat(host, path) rlike expression")))
    rank = F.struct(~F.col("phrase"), F.length("rule"), F.col("rule"))
    decided = candidates.groupBy("host", "path").agg(F.max_by(F.struct("rule", "action", "phrase"), rank).alias("_best"))
    best = F.col("_best")
    return (judged.drop("rule", "verdict", "phrase").join(decided, ["host", "path"], "left")
            .withColumns({"rule": F.when(~best["phrase"], best["rule"]),
                          "verdict": F.coalesce(best["action"], F.lit(otherwise)),
                          "phrase": F.when(best["phrase"], best["rule"])}).drop("_best"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every url of ``pages`` under the site rules and the spam phrases."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, SITE_RULES + SPAM_PHRASES).select("page_id", "host", "path", "rule", "verdict", "phrase")
