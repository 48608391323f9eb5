"""Verdicts on URLs by pattern rules, of which only the likely ones are tried.

A rule is a pattern over a URL's host (lower-case) and path:

* ``||`` at the start stands for the start of the host or of any of its parent domains;
* ``^`` stands for the edge of a run of ASCII letters and digits;
* ``*`` stands for any characters but ``/``;
* everything else stands for itself, and without ``||`` a pattern may begin anywhere.

A whole run of letters and digits in a pattern is a token that every matching URL must hold too.
Each rule is indexed by that token of it that the fewest URLs hold, and each URL looks up its
own tokens; the regular expressions run on these pairs alone.  A rule without such a token is
indexed by the empty token, which all URLs look up.  Both sides may be of any size: Spark
broadcasts the index where it is small, and splits tokens that very many URLs hold otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.storage import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words of host names whose pages are no use as training text: gambling, adult, pharmacy, link spam and advertising.
UNWANTED_HOST_WORDS = (
    "ad", "ads", "adserver", "adult", "bet", "bets", "betting", "casino", "doubleclick", "escort", "gambling", "jackpot",
    "payday", "pharmacy", "pills", "poker", "porn", "sex", "slots", "spam", "torrent", "viagra", "warez", "xxx",
)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, _UPPER, _LOWER)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, lower-cased; empty without ``://``."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def site_rules(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Rules (verdict, host/path) for a host with its subdomains and the paths that begin with the given one."""
    rows = [(site, "||" + site, verdict, True) for verdict, site in rules]
    return spark.createDataFrame(rows, "rule string, pattern string, verdict string, named boolean")


def host_word_rules(spark: SparkSession, words: Iterable[str] = UNWANTED_HOST_WORDS) -> DataFrame:
    """Rules that block hosts with one of the words between dots or hyphens."""
    rows = [(word, f"||*^{word}^", "block", False) for word in words]
    return spark.createDataFrame(rows, "rule string, pattern string, verdict string, named boolean")


def _tokens(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(lower_ascii(text), F.lit("[a-z0-9]+"), F.lit(0)))


def _regex(pattern: Column) -> Column:
    """A pattern as a regular expression: its signs get their meaning, all others stand for themselves."""
    anchored = pattern.startswith("||")
    body = F.when(anchored, F.substr(pattern, F.lit(3))).otherwise(pattern)
    body = F.regexp_replace(body, r"[^A-Za-z0-9*^/]", r"\\$0")
    body = F.regexp_replace(body, r"\^", "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))")
    # the edge sign has no star, so stars are still those of the pattern
    body = F.regexp_replace(body, r"\*", "[^/]*")
    return F.concat(F.when(anchored, F.lit(r"(?s)^(?:[^/]*\.)?")).otherwise(F.lit("(?s)")), body)


def rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """The rules with their regular expression and the token (of ``url_tokens``, one row per URL and token) that indexes them."""
    # a token counts only where the pattern fixes both of its edges
    whole = F.regexp_extract_all(lower_ascii(F.col("pattern")), F.lit(r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"), F.lit(0))
    listed = rules.distinct().withColumn("regex", _regex(F.col("pattern")))
    choices = listed.select("*", F.explode(F.when(F.size(whole) > 0, whole).otherwise(F.array(F.lit("")))).alias("token"))
    used = url_tokens.join(choices.select("token").distinct(), "token", "left_semi").groupBy("token").agg(F.count(F.lit(1)).alias("urls"))
    rarity = F.struct(F.when(F.col("token") == "", F.lit(2**62)).otherwise(F.coalesce("urls", F.lit(0))), "token")
    return choices.join(used, "token", "left").groupBy(*listed.columns).agg(F.min_by("token", rarity).alias("token"))


def judge_urls(pages: DataFrame, url_column: str, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has the columns rule, pattern, verdict and named.  Among the rules that match a URL,
    named ones win over others, then the longest pattern, then ``block``, then the rule that is
    first in alphabetical order.  ``rule`` is filled for named rules only.  A URL that no rule
    matches gets ``default``.  A null URL and one without ``://`` have an empty host and path, and are judged as such.
    Repeated rows are kept.  Columns with the new names are replaced.
    """
    added = {"host", "path", "rule", "verdict"}
    judged = pages.withColumns({"__host": url_host(F.col(url_column)), "__path": url_path(F.col(url_column))})
    places = judged.select("__host", "__path").distinct().withColumn("place", F.concat("__host", "__path"))
    url_tokens = places.select("*", F.explode(F.array_append(_tokens(F.col("place")), F.lit(""))).alias("token"))
    index = stored(rule_index(rules, url_tokens), "url-rules")
    matches = url_tokens.join(index, "token").filter(F.regexp_like("place", F.col("regex")))
    rank = F.struct("named", F.length("pattern").alias("length"), (F.col("verdict") == "block").alias("blocks"))
    order = F.struct((~F.col("named")).alias("n"), (-rank["length"]).alias("l"), (~rank["blocks"]).alias("b"), F.col("rule").alias("r"))
    best = matches.groupBy("__host", "__path").agg(F.min_by(F.struct("named", "rule", "verdict"), order).alias("__best"))
    rest = [c for c in pages.columns if c not in added]
    return judged.join(best, ["__host", "__path"], "left").select(
        *rest,
        F.col("__host").alias("host"),
        F.col("__path").alias("path"),
        F.when(F.col("__best.named"), F.col("__best.rule")).alias("rule"),
        F.coalesce("__best.verdict", F.lit(default)).alias("verdict"),
    )
