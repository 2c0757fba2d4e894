"""URL filtering by listed rules and by rules mined from labelled pages."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rules of host and path prefix, each with its verdict.
LISTED_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)

MIN_SUPPORT = 0.001
MIN_COUNT = 20  # bad URLs behind a rule, however few are labelled
MIN_CONFIDENCE = 0.6
BAD = "label=bad"


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(url, "://", 1))
    host = F.regexp_extract(F.substr(url, F.length(rest) + 4), "^[^/?#]*", 0)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(url, "://", 1))
    return F.coalesce(F.regexp_extract(F.substr(url, F.length(rest) + 4), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule as ``(rule, verdict)``, or null.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    out = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        name, _, prefix = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{prefix}")
        out.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*out) if out else F.lit(None).cast("struct<rule:string,verdict:string>")


def url_tokens(host: Column, path: Column) -> Column:
    """The distinct tokens of a URL: each domain level of its host, and the words of its path (numbers as ``path=#``)."""
    labels = F.split(host, r"\.")
    domains = F.transform(labels, lambda x, i: F.concat(F.lit("host="), F.concat_ws(".", F.slice(labels, i + 1, F.size(labels)))))
    parts = F.filter(F.split(path, r"[/._\-]+"), lambda x: x != "")
    parts = F.transform(parts, lambda x: F.concat(F.lit("path="), F.regexp_replace(x, "^[0-9]+$", "#")))
    return F.array_sort(F.array_distinct(F.concat(domains, parts)))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations that mark bad URLs: ``(tokens, confidence, support)``.

    ``labelled`` has ``tokens`` and ``bad`` of every labelled URL; rows with a
    null label are ignored. A combination is kept if at least ``min_support``
    of the labelled URLs, and ``MIN_COUNT`` of them, hold it and are bad, and at
    least ``min_confidence`` of those that hold it are. A table without labelled rows gives no rules.
    """
    baskets = labelled.where(F.col("bad").isNotNull() & F.col("tokens").isNotNull())
    items = F.when(F.col("bad"), F.concat("tokens", F.array(F.lit(BAD)))).otherwise(F.col("tokens"))
    share = min(1.0, max(min_support, MIN_COUNT / max(1, baskets.count())))
    model = FPGrowth(itemsCol="items", minSupport=share).fit(baskets.select(items.alias("items")))
    sets = model.freqItemsets
    marked = sets.where(F.array_contains("items", BAD)).select(
        F.array_sort(F.array_remove("items", BAD)).alias("tokens"), F.col("freq").alias("n_bad"))
    plain = sets.where(~F.array_contains("items", BAD)).select(F.array_sort("items").alias("tokens"), F.col("freq").alias("n"))
    rules = marked.join(plain, "tokens").select("tokens", (F.col("n_bad") / F.col("n")).alias("confidence"), F.col("n_bad").alias("support"))
    return rules.where((F.size("tokens") > 0) & (F.col("support") >= MIN_COUNT) & (F.col("confidence") >= min_confidence))


def matched_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``(tokens, confidence)`` of each distinct token set of ``urls`` that holds all tokens of a rule.

    Every rule stands in the inverted index under one of its tokens only, so
    an URL meets it at most once; the rest of the rule is then checked.
    """
    index = rules.select(F.try_element_at("tokens", F.lit(-1)).alias("token"), F.col("tokens").alias("needed"), "confidence")
    sets = urls.select("tokens").distinct()
    met = sets.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
    met = met.where(F.size(F.array_except("needed", "tokens")) == 0)
    return met.groupBy("tokens").agg(F.max("confidence").alias("confidence"))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str]] = LISTED_RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict, confidence)`` of every page.

    The listed rule decides where one fits. Elsewhere a URL is blocked if it
    matches a rule mined from ``labelled`` (``url``, ``bad``), else allowed.
    Null URLs and those without ``://`` have an empty host and path and are
    allowed. Repeated rows are judged each time.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = split.withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    known = labelled.select(url_tokens(host, path).alias("tokens"), "bad")
    hits = matched_rules(urls, mine_rules(known))
    out = urls.join(hits, "tokens", "left").withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules))
    mined = F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")
    return out.select("page_id", "host", "path", "listed.rule", F.coalesce("listed.verdict", mined).alias("verdict"), "confidence")
