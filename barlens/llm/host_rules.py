"""Quality rules for documents, with a verdict on whole hosts.

Document rules count defects with SQL functions. A host whose documents fail
them too often is rejected as a whole; its failure rate is first shrunk
towards the rate of all hosts, so a host with few documents is not judged by
one or two of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlens.llm.graph import saved

WHITE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_HOST_RATE = 0.5
MAX_PRIOR_DOCUMENTS = 1000.0


def text_measures(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and the counts that the rules use; a null text has no words.

    ``n_repeat_words`` counts the words inside three-word windows that occur
    more than once in the text. Windows are compared by a hash of 64 bits.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITE)) != "")
    trimmed = F.btrim(text, F.lit(WHITE))
    rows = docs.select(
        *keep,
        F.length(F.translate(text, WHITE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("_lines"),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")).alias("_words"),
    )

    def window(i: Column) -> Column:
        return F.struct(F.xxhash64(*(F.get("_words", i + k) for k in range(3))).alias("hash"), i.alias("at"))

    rows = rows.select(
        *keep, "word_chars", "n_symbols", "_words", F.size("_words").cast("long").alias("n_words"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
    )
    counts = [*keep, "n_words", "word_chars", "n_symbols", "n_dup_lines"]
    windows = F.when(F.size("_words") >= 3, F.transform(F.sequence(F.lit(0), F.size("_words") - 3), window))
    rows = rows.select(*counts, F.sort_array(F.coalesce(windows, F.array().cast("array<struct<hash:bigint,at:int>>"))).alias("_windows"))

    def repeated(x: Column, i: Column) -> Column:
        before, after = (x["hash"].eqNullSafe(F.get("_windows", i + k)["hash"]) for k in (-1, 1))
        return before | after

    rows = rows.select(*counts, F.sort_array(F.transform(F.filter("_windows", repeated), lambda x: x["at"].cast("long"))).alias("_at"))
    covered = F.transform("_at", lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get("_at", i + 1) - x, F.lit(3).cast("long"))))
    return rows.select(*counts, F.aggregate(covered, F.lit(0).cast("long"), lambda total, x: total + x).alias("n_repeat_words"))


def host_verdicts(rows: DataFrame, host: str = "host", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """``(host, n_docs, failure_rate, host_failed)`` from one row per document with ``base_failed``.

    The rate is (failures + a) / (documents + a + b). The beta prior (a, b) has
    the mean and the variance of the hosts' rates, less the variance that
    their document counts explain, and weighs ``MAX_PRIOR_DOCUMENTS`` at most.
    """
    hosts = rows.groupBy(host).agg(F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    moments = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("spread"), F.avg(1 / F.col("n_docs")).alias("noise"))
    unit = F.col("mean") * (1 - F.col("mean"))
    excess = F.greatest(F.col("spread") - unit * F.col("noise"), unit / (MAX_PRIOR_DOCUMENTS + 1))
    prior = moments.select("mean", F.coalesce(F.greatest(F.try_divide(unit, excess) - 1, F.lit(0.0)), F.lit(0.0)).alias("weight"))
    packed = hosts.withColumn("prior", prior.select(F.struct("mean", "weight")).scalar())
    shrunk = (F.col("n_failed") + F.col("prior.mean") * F.col("prior.weight")) / (F.col("n_docs") + F.col("prior.weight"))
    return packed.select(host, "n_docs", shrunk.alias("failure_rate"), (shrunk > max_rate).alias("host_failed"))


def judge_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The measures, ``base_failed`` and ``kept`` of every document.

    A document fails by itself with fewer than ``MIN_WORDS`` words or more than
    ``MAX_REPEATED_PERCENT`` percent repeated words; it is also dropped if its
    host fails. Documents with a null host are judged as one host. Repeated
    rows count each time; an empty table gives no rows.
    """
    rows = text_measures(docs.select("doc_id", "text", F.col(host).alias("host")), ["doc_id", "host"])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rows = saved(rows.withColumn("base_failed", failed))
    hosts = host_verdicts(rows).withColumnRenamed("host", "_host")
    joined = rows.join(hosts, F.col("host").eqNullSafe(F.col("_host")), "left")
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~F.col("host_failed")).alias("kept"), "host", "failure_rate",
    )
