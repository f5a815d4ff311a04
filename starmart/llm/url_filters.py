"""URL filters: block or allow pages by many patterns, few of which are tried on any URL.

Every rule names whole tokens (runs of letters and digits) that each URL it fits must hold.  A rule is
indexed by the one of them that fewest URLs hold.  URLs look up their tokens in that index, and only
the rules found there run their regular expression.  The best rule that fits decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.joins import join_small

SEPARATORS = "[^0-9A-Za-z]+"
RULE_COLUMNS = ["rule", "verdict", "pattern", "is_site", "tokens"]


def host(url: Column) -> Column:
    """The part between the first ``://`` and the path, lower-cased from A to Z; empty if none."""
    found = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(found, upper, upper.lower()), F.lit(""))


def path(url: Column) -> Column:
    """The part from the host up to ``?``, ``#`` or the end; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _table(spark: SparkSession, rows: Sequence[tuple], names: Sequence[str]) -> DataFrame:
    """A table of the strings in ``rows``, as literals of the plan."""
    cells = [F.struct(*(F.lit(v).cast("string").alias(n) for n, v in zip(names, row))) for row in rows]
    schema = ", ".join(f"{n}: string" for n in names)
    return spark.range(1).select(F.inline(F.array(*cells).cast(f"array<struct<{schema}>>")))


def site_rules(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Rules for sites, given as verdict, host and path.

    A rule fits its host and all subdomains if the URL's path starts with the rule's.
    """
    quoted = F.concat(F.lit(r"(?s)\A([^/]*\.)?\Q"), "host", "path", F.lit(r"\E"))
    # A path without a slash fits hosts alone, and the last token may go on in the URL.
    until_host_ends = F.when(F.col("path") == "", r"(/|\z)").otherwise("")
    whole = F.split(F.concat("host", F.regexp_replace("path", r"[0-9A-Za-z]+\z", "")), SEPARATORS)
    return _table(spark, rules, ["verdict", "host", "path"]).select(
        F.concat("host", "path").alias("rule"), "verdict", F.concat(quoted, until_host_ends).alias("pattern"),
        F.lit(True).alias("is_site"), F.array_remove(whole, "").alias("tokens"))


def word_rules(spark: SparkSession, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Rules for hosts that hold a word, or several joined by hyphens, given as verdict and words."""
    return _table(spark, rules, ["verdict", "rule"]).select(
        "rule", "verdict", F.concat(F.lit(r"\A([^/]*[.-])?\Q"), "rule", F.lit(r"\E([.-]|/|\z)")).alias("pattern"),
        F.lit(False).alias("is_site"), F.split("rule", "-").alias("tokens"))


def _tokens(url: Column) -> Column:
    """Distinct tokens of a URL's host and path, and the empty one, which stands for the URL itself."""
    return F.array_distinct(F.concat(F.array(F.lit("")), F.split(F.concat_ws("/", host(url), path(url)),
                                                                 SEPARATORS)))


def indexed_rules(pages: DataFrame, rules: DataFrame, count: int) -> DataFrame:
    """``rules`` with their ``rank`` and the ``token`` of theirs that fewest of the ``pages`` hold.

    A rule without tokens has the empty one.  Of the rules that fit a URL the highest rank wins: a site
    before a word, then the longer rule.
    """
    wanted = rules.select(F.explode("tokens").alias("token")).distinct()
    held = pages.select(F.explode(_tokens(F.col("url"))).alias("token"))
    urls = join_small(held, wanted, ["token"], small_rows=count).groupBy("token").agg(
        F.count(F.lit(1)).alias("urls"))
    rarest = F.min_by("token", F.struct(F.coalesce("urls", F.lit(0)), "token"))
    ranked = rules.select(*RULE_COLUMNS[:-1], F.explode_outer("tokens").alias("token")).join(
        urls, "token", "left").groupBy(RULE_COLUMNS[:-1]).agg(F.coalesce(rarest, F.lit("")).alias("token"))
    order = Window.orderBy("is_site", F.length("rule"), "rule", "verdict", "pattern")
    return ranked.withColumn("rank", F.row_number().over(order))


def judged(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``page_id``, ``url``, ``host`` and ``path`` of every page, and the best rule that fits it.

    ``rules`` are those of ``site_rules`` and ``word_rules``.  Where none fits, ``verdict`` is
    ``otherwise``, and ``rule`` and ``is_site`` are null.  A null URL, or one without ``://``, has an
    empty host and path.  Repeated rows are judged each, a null ``page_id`` stays, and other columns are
    ignored.
    """
    count = rules.count()
    ranked = indexed_rules(pages, rules, count)
    index = ranked.groupBy("token").agg(F.collect_list(F.struct("rank", "pattern")).alias("found"))
    tokens = pages.select("page_id", "url", F.posexplode(_tokens(F.col("url"))).alias("place", "token"))
    address = F.concat(host(F.col("url")), path(F.col("url")))
    fits = F.filter("found", lambda rule: F.rlike(address, rule["pattern"]))
    # Tasks add up their rows before the shuffle, so that equal rows are one; each has one first token.
    best = join_small(tokens, index, ["token"], "left", small_rows=count).groupBy("page_id", "url").agg(
        F.max(F.array_max(F.transform(fits, lambda rule: rule["rank"]))).alias("rank"),
        F.count_if(F.col("place") == 0).alias("copies"))
    rows = join_small(best, ranked.select("rank", "rule", "verdict", "is_site"), ["rank"], "left",
                      small_rows=count)
    return rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), "rule",
        F.coalesce("verdict", F.lit(otherwise)).alias("verdict"), "is_site")
