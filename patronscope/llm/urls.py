"""URL filter: explicit rules first, then combinations of URL tokens that usually lead to a block.

FP-growth finds token combinations that are frequent among the URLs and counts
how often each comes with a label. Combinations that are almost always
labelled become rules. Before that, tokens are dropped that no longer rule
needs, and tokens of exactly the same URLs become one, so URLs of any depth can
be searched whole. An inverted index files each rule under its rarest
token, so a URL is compared only with rules that share that token.

Defined results: a null URL or one without ``://`` has an empty host and path,
fits no rule and is allowed; of several fitting explicit rules the longest
wins; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import string
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronscope.session import scratch_path
from patronscope.sources.tables import write_table

#: Share of the URLs in which a combination and its label occur.
MIN_SUPPORT = 0.005
#: Share of the URLs with the combination that have the label.
MIN_CONFIDENCE = 0.9
#: The item that marks a labelled URL; tokens have a colon in third place.
_LABEL = "blocked"


class Rule(NamedTuple):
    """Applies to a host and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Column ``struct<length, rule, verdict>`` of the longest fitting rule, or null."""
    fits = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in rules
    ]
    return F.greatest(*fits, *fits[:1])


def tokens(url: Column) -> Column:
    """All host labels, path segments and parameter names, digits as ``#``."""

    def named(kind: str, parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda t: t != ""), lambda t: F.concat(F.lit(kind + ":"), F.regexp_replace(t, "[0-9]+", "#")))

    return F.array_distinct(
        F.concat(
            named("ho", F.split(host_of(url), r"\.")),
            named("pa", F.split(path_of(url), "/")),
            named("pn", F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)"), F.lit(1))),
        )
    )


def telling_tokens(urls: DataFrame, least: int) -> DataFrame:
    """Tokens of at least ``least`` blocked URLs: ``(token, name, alone)`` from ``(url, tokens, blocked)``.

    No other token can be part of a rule. Tokens of exactly the same URLs share
    a name. ``alone`` says that the token is a rule by itself.
    """
    each = urls.select(F.xxhash64("url").alias("id"), "blocked", F.explode("tokens").alias("token"))
    counts = each.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.count_if("blocked").alias("n_blocked"), F.bit_xor("id").alias("same"))
    name = F.min("token").over(Window.partitionBy("n", "same"))
    return counts.where(F.col("n_blocked") >= least).select("token", name.alias("name"), (F.col("n_blocked") / F.col("n") >= MIN_CONFIDENCE).alias("alone"))


def mine_rules(urls: DataFrame, telling: DataFrame, least: int) -> DataFrame:
    """Combinations of token names that lead to a block, as ``antecedent``.

    A URL with a token that is a rule by itself needs no longer rule with it, so
    only the other tokens are combined.
    """
    each = urls.select("url", "blocked", F.explode("tokens").alias("token")).join(F.broadcast(telling.where("not alone")), "token")
    rest = each.groupBy("url", "blocked").agg(F.collect_set("name").alias("names"))
    items = rest.select(F.when(F.col("blocked"), F.array_append("names", F.lit(_LABEL))).otherwise(F.col("names")).alias("items"))
    single = telling.where("alone").select(F.array("name").alias("antecedent")).distinct()
    n = items.count()
    if not n:
        return single
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / n, minConfidence=MIN_CONFIDENCE).fit(items)
    return single.union(model.associationRules.where(F.col("consequent")[0] == _LABEL).select("antecedent"))


def matches(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The ``url`` of every row of ``(url, tokens)`` that has all tokens of a rule."""
    frequency = urls.select(F.explode("tokens").alias("token")).groupBy("token").count()
    filed = rules.withColumn("id", F.md5(F.array_join("antecedent", "\n"))).select("id", "antecedent", F.explode("antecedent").alias("token")).join(frequency, "token")
    index = filed.groupBy("id").agg(F.min_by("token", F.struct("count", "token")).alias("token"), F.first("antecedent").alias("antecedent"))
    near = urls.select("url", "tokens", F.explode("tokens").alias("token")).join(index, "token")
    return near.where(F.size(F.array_except("antecedent", "tokens")) == 0).select("url").distinct()


def judge(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Per page its host, path, fitting explicit rule and verdict; the explicit rules label the URLs to learn from."""
    url = F.col("url")
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    fit = longest_rule(host_of(url), path_of(url), rules)
    distinct = rows.where("url is not null").select("url").distinct().select("url", tokens(url).alias("tokens"), fit.alias("fit"))
    known = distinct.select("url", "tokens", F.coalesce(F.col("fit.verdict") == "block", F.lit(False)).alias("blocked"))
    least = max(1, math.ceil(MIN_SUPPORT * known.count()))
    telling = write_table(telling_tokens(known, least), scratch_path(pages.sparkSession, "tokens"))
    open_urls = distinct.where("fit is null").select("url", F.explode("tokens").alias("token")).join(F.broadcast(telling), "token")
    named = open_urls.groupBy("url").agg(F.collect_set("name").alias("tokens"))
    blocked = matches(named, mine_rules(known, telling, least)).withColumn("learned", F.lit("block"))
    found = rows.join(blocked, "url", "left").withColumn("fit", fit)
    return found.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), "fit.rule", F.coalesce("fit.verdict", "learned", F.lit("allow")).alias("verdict"))
