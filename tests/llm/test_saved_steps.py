"""What long jobs leave on disk and send between tasks. All texts here are made up for the test."""

import os
import random
import time

from pyspark.sql import functions as F

from barlens.llm import jaccard_join
from barlens.llm.graph import saved


def shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {name for top in folders for _, _, names in os.walk(top.getPath()) for name in names if name.startswith("shuffle_") and name.endswith(".data")}


def test_a_saved_step_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    rows = saved(spark.range(5000).groupBy((F.col("id") % 100).alias("k")).count())
    end = time.time() + 20
    while (left := shuffle_files(spark) - before) and time.time() < end:
        time.sleep(0.1)
    assert not left
    assert rows.count() == 100


def long_texts():
    """Texts of 2,000 words: each shares some 60 percent of its shingles with the others, and every fifth is a near copy of the one before."""
    rng = random.Random(4)
    model = [f"w{rng.random()}" for _ in range(2000)]
    texts = []
    for i in range(20):
        words = list(texts[-1]) if i % 5 == 4 else [*model[:1500], *(f"x{rng.random()}" for _ in range(500))]
        words[7] = f"y{i}"
        texts.append(words)
    return [" ".join(words) for words in texts]


def test_pairs_of_large_sets_take_turns(spark, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(long_texts())), "doc_id long, text string")
    sets = jaccard_join.describe_sets(docs)
    first = saved(sets.select("set", "doc_id", "n"))
    pairs = first.alias("x").join(first.alias("y"), F.col("x.doc_id") < F.col("y.doc_id")).select(F.col("x.set").alias("a"), F.col("y.set").alias("b"))
    compared, compare = [], jaccard_join.compared_pairs
    monkeypatch.setattr(jaccard_join, "compared_pairs", lambda rows, first, part: compared.append(part.count()) or compare(rows, first, part))
    monkeypatch.setattr(jaccard_join, "TURN_SHARE", 0.1)
    found = jaccard_join.similar_pairs(docs, first, pairs)
    ids = {r.set: r.doc_id for r in first.collect()}
    assert sorted((ids[r.a], ids[r.b]) for r in found.collect()) == [(3, 4), (8, 9), (13, 14), (18, 19)]
    assert len(compared) > 1 and sum(compared) < 20  # of 190 pairs
