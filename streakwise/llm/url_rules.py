"""Judge URLs by given host and path rules, and by association rules mined from labelled pages.

FP-growth finds the combinations of URL tokens that labelled pages share, and
combinations that point to unwanted pages with enough support and confidence
become rules.  A rule rests on a minimum number of pages, and its confidence must lie
clearly above the share of unwanted pages, so labels that have nothing to do with
URLs give no rules.  Tokens that always occur together are mined as one, so long URLs
that were fetched many times don't multiply the combinations.  Rules are looked up through an inverted index: each is filed under
its rarest part, so only URLs with a token of that part are compared with it.
Everything runs on DataFrame functions.

A URL that is null or has no ``://`` has an empty host and path.  Without labelled
pages there are no mined rules, and what the given rules don't block is allowed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streakwise.llm.text import column, with_results

ALLOW, BLOCK = "allow", "block"
#: Least share of labelled pages with a rule's tokens that are unwanted pages, and of those, that are unwanted.
MIN_SUPPORT, MIN_CONFIDENCE = 0.002, 0.6
#: Least number of unwanted pages behind a rule.
MIN_PAGES = 20
#: Standard errors by which a rule's confidence must exceed the share of unwanted pages among all.
CERTAINTY = 4.0
UNWANTED = "label:unwanted"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path, both as text and never null."""
    begin = F.instr(url, "://")
    rest = F.when(begin > 0, F.substr(url, begin + 3)).otherwise("")
    host = F.regexp_extract(rest, r"\A([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(rest, r"\A([^/?#]*)([^?#]*)", 2)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def url_tokens(url: Column) -> Column:
    """Distinct tokens: host labels, path words and the names of query parameters, each marked with its place."""
    host, path = host_and_path(url)
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1)
    names = F.transform(F.split(query, "&"), lambda p: F.regexp_extract(p, r"\A([^=]*)", 1))

    def marked(parts: Column, place: str) -> Column:
        return F.transform(F.filter(parts, lambda t: t != ""), lambda t: F.concat(F.lit(place), t))

    return F.array_distinct(
        F.concat(
            marked(F.split(host, r"\."), "host:"), marked(F.split(F.lower(path), r"[^\p{L}\p{N}]+"), "path:"),
            marked(names, "query:"),
        )
    )


def given_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest of ``rules`` (``host/path``, verdict) that fits, and its verdict; null where none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, judged in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, rest = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, judged).otherwise(verdict)
    return rule, verdict


def surely(share: Column, count: Column, errors: float = CERTAINTY) -> Column:
    """The lower end of a share's confidence interval (Wilson) after ``count`` observations."""
    spread = F.sqrt(share * (1 - share) / count + errors**2 / (4 * count * count))
    return (share + errors**2 / (2 * count) - errors * spread) / (1 + errors**2 / count)


def mine_rules(
    labelled: DataFrame, url_col: str, unwanted: Column, min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE, min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Rules (``tokens``, ``confidence``, ``support``) that mark unwanted pages.

    ``tokens`` has a list for each part of the rule.  A URL fits if it has a token of every
    list; tokens that always occur together are alternatives in one list.
    """
    pages = labelled.select(url_tokens(column(url_col)).alias("tokens"), F.coalesce(unwanted, F.lit(False)).alias("unwanted"))
    pages = pages.where((F.size("tokens") > 0) | F.col("unwanted"))
    total, bad = pages.agg(F.count("*"), F.count_if("unwanted")).first()
    least = max(min_pages, math.ceil(min_support * total))

    # no rule can hold a token that is on fewer unwanted pages; at most (tokens of a URL / min_support) are left
    each = pages.select("unwanted", F.xxhash64("tokens").cast("decimal(20,0)").alias("page"), F.explode("tokens").alias("token"))
    used = each.groupBy("token").agg(F.count_if("unwanted").alias("n"), F.count("*").alias("all"), F.sum("page").alias("pages"))
    together = Window.partitionBy("all", "pages")
    frequent = used.where(F.col("n") >= least).select("token", F.min("token").over(together).alias("item")).checkpoint()

    numbered = pages.withColumn("page", F.monotonically_increasing_id())
    each = numbered.select("page", "unwanted", F.explode_outer("tokens").alias("token"))
    baskets = each.join(F.broadcast(frequent), "token", "left").groupBy("page", "unwanted").agg(F.collect_set("item").alias("items"))
    label = F.when(F.col("unwanted"), F.array(F.lit(UNWANTED))).otherwise(F.array().cast("array<string>"))
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(1, total)), minConfidence=min_confidence).fit(
        baskets.select(F.concat("items", label).alias("items"))
    )
    fitting = F.col("support") * total / F.col("confidence")
    found = model.associationRules.where(F.col("consequent")[0] == UNWANTED)
    found = found.where(surely(F.col("confidence"), fitting) > bad / max(1, total)).select("antecedent", "confidence", "support")

    alike = frequent.groupBy("item").agg(F.collect_list("token").alias("alike"))
    parts = found.withColumn("item", F.explode("antecedent")).join(F.broadcast(alike), "item")
    rules = parts.groupBy("antecedent", "confidence", "support").agg(F.collect_list("alike").alias("tokens"))
    return rules.select("tokens", "confidence", "support")


def rule_index(rules: DataFrame) -> DataFrame:
    """File each rule under all tokens of the part that fewest rules use: (``token``, ``tokens``, ``confidence``)."""
    parts = rules.select("tokens", "confidence", F.explode("tokens").alias("part"))
    used = parts.groupBy("part").agg(F.count("*").alias("used"))
    rarest = parts.join(used, "part").groupBy("tokens", "confidence").agg(F.min(F.struct("used", "part")).alias("key"))
    return rarest.select(F.explode("key.part").alias("token"), "tokens", "confidence")


def judge_urls(df: DataFrame, index: DataFrame, rules: Sequence[tuple[str, str]], url_col: str = "url") -> DataFrame:
    """Append ``host``, ``path``, ``rule``, ``verdict`` and ``confidence`` (of the mined rule that fits best, or null)."""
    url = column(url_col)
    urls = df.select(url.alias("__url")).distinct().withColumn("__tokens", url_tokens(F.col("__url")))
    each = urls.select("__url", "__tokens", F.explode("__tokens").alias("token"))
    fitting = each.join(index, "token").where(
        F.forall("tokens", lambda part: F.arrays_overlap(part, F.col("__tokens")))
    )
    mined = fitting.groupBy("__url").agg(F.max("confidence").alias("__confidence"))
    matched = df.join(mined, url == F.col("__url"), "left")
    host, path = host_and_path(url)
    rule, verdict = given_rule(host, path, rules)
    learned = F.when(F.col("__confidence").isNotNull(), BLOCK).otherwise(ALLOW)
    names = ["host", "path", "rule", "verdict", "confidence"]
    values = (host, path, rule, F.coalesce(verdict, learned), F.col("__confidence"))
    judged = F.struct(*(v.alias(n) for v, n in zip(values, names, strict=True)))
    return with_results(matched, judged, names).drop("__url", "__confidence")
