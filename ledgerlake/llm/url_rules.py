"""URL filtering by hand-written rules, and by rules mined from what those say.

URLs that a hand-written rule covers are labelled by it. Spark's FP-growth finds
combinations of URL tokens that mostly carry one label, and these judge the rest.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (host, path, verdict): the first two as in a URL, so "/" is any path.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
#: A mined rule holds for this share of the labelled URLs that it fits,
MIN_CONFIDENCE = 0.95
#: fits this share of all labelled URLs,
MIN_SUPPORT = 0.01
#: and has at most this many tokens. A URL of t tokens has under t**3 / 6 + t**2
#: such combinations, and each rule needs its share of URLs, so the number of
#: rules is bounded whatever the size of the table.
MAX_TOKENS = 3

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def written_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """(rule, verdict, tokens) of the longest rule that fits the host or a domain
    above it and the start of the path, else null."""
    found = F.lit(None)
    for domain, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"),
                                      tokens(F.lit(domain), F.lit(start)).alias("tokens"))).otherwise(found)
    return found


def tokens(host: Column, path: Column) -> Column:
    """What a URL is made of, each once: its domains' labels and the folders of
    its path, numbers and file names without their digits."""
    labels = F.transform(F.split(host, r"\."), lambda t: F.concat(F.lit("host:"), t))
    folders = F.transform(F.split(path, "/"), lambda t: F.concat(F.lit("path:"), F.regexp_replace(t, "[0-9]+", "0")))
    return F.array_distinct(F.filter(F.concat(labels, folders), lambda t: ~t.endswith(":")))


def _one_for_all(labelled: DataFrame) -> DataFrame:
    """``labelled`` (tokens, verdict) where of tokens that always occur together
    only one is left, the first in the alphabet. A site's long common path would
    otherwise give a combination for each subset of its folders."""
    rows = labelled.withColumn("row", F.xxhash64(F.monotonically_increasing_id()).cast("decimal(38,0)"))
    uses = (rows.select("row", F.explode("tokens").alias("token")).groupBy("token")
            .agg(F.count("*").alias("n"), F.sum("row").alias("rows")))
    kept = uses.groupBy("n", "rows").agg(F.min("token").alias("token")).select("token")
    # Rows without any such token count as well, for the support.
    return (rows.select("row", "verdict", F.explode_outer("tokens").alias("token"))
            .join(kept.withColumn("kept", F.lit(True)), "token", "left").groupBy("row", "verdict")
            .agg(F.collect_list(F.when(F.col("kept"), F.col("token"))).alias("tokens")).select("tokens", "verdict"))


def mine(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE,
         max_tokens: int = MAX_TOKENS) -> list[tuple[frozenset[str], str, float]]:
    """(tokens, verdict, confidence) of the combinations that predict a verdict,
    from rows of (tokens, verdict). Tokens that always occur together are named by
    one of them. A combination goes if a part of it predicts the same at least as
    surely. No rows or no sure combinations: no rules."""
    items = _one_for_all(labelled).select(F.concat("tokens", F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    rules = model.associationRules.where(F.col("consequent")[0].startswith("verdict:")
                                         & (F.size("antecedent") <= max_tokens))
    found = [(frozenset(r.antecedent), r.consequent[0].removeprefix("verdict:"), r.confidence)
             for r in rules.select("antecedent", "consequent", "confidence").collect()]
    sure = {(own, verdict): confidence for own, verdict, confidence in found}
    return [(own, verdict, confidence) for own, verdict, confidence in found
            if not any(sure.get((own - {t}, verdict), 0) >= confidence for t in own)]


class RuleIndex:
    """Rules by one of their tokens: only rules listed under a URL's own tokens
    are compared with it. A rule is listed under the token that fewest share."""

    def __init__(self, rules: list[tuple[frozenset[str], str, float]]):
        uses: dict[str, int] = defaultdict(int)
        for own, *_ in rules:
            for t in own:
                uses[t] += 1
        self._rules: dict[str, list] = defaultdict(list)
        for rule in rules:
            self._rules[min(rule[0], key=lambda t: (uses[t], t))].append(rule)

    def verdict(self, own: Sequence[str]) -> str:
        """The surest fitting rule's verdict, block if two tie; allow without any."""
        held = set(own)
        fitting = [(c, v == "block") for t in held for needs, v, c in self._rules.get(t, ()) if needs <= held]
        return "block" if max(fitting, default=(0, False))[1] else "allow"


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every page.

    A hand-written rule decides where one fits; elsewhere ``rule`` is null and
    the mined rules decide. Null URLs and URLs without ``://`` have an empty
    host and path and no tokens, so they are allowed. Repeated rows are judged
    alike.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    parts = parts.withColumn("_found", written_rule(F.col("host"), F.col("path"), rules))
    parts = parts.withColumn("_tokens", tokens(F.col("host"), F.col("path")))
    # A rule's own tokens would only restate it, so they are left out.
    labelled = parts.where("_found IS NOT NULL").select(
        F.array_except("_tokens", "_found.tokens").alias("tokens"), F.col("_found.verdict").alias("verdict"))
    index = pages.sparkSession.sparkContext.broadcast(RuleIndex(mine(labelled)))

    @F.pandas_udf("string")
    def mined(own: pd.Series) -> pd.Series:
        return own.map(index.value.verdict)

    return parts.select("page_id", "host", "path", F.col("_found.rule").alias("rule"),
                        F.coalesce("_found.verdict", mined("_tokens")).alias("verdict"))
