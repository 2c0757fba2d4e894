"""Connected components of a link table, found by Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlens.session import freed_shuffles, shared_dir


SMALL_ROWS = 1 << 20  # of two longs; a table of up to so many is broadcast


def few(rows: DataFrame) -> DataFrame:
    """The rows, marked for a broadcast if they are counted and few."""
    return F.broadcast(rows) if rows.count() <= SMALL_ROWS else rows


def saved(df: DataFrame) -> DataFrame:
    """The rows as written to the shared checkpoint folder, so that a lost executor costs no recomputation.

    The shuffles that led to them are deleted.
    """
    shared_dir(df.sparkSession)
    with freed_shuffles(df.sparkSession):
        return df.select("*").checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` of every linked id; the component is its smallest id.

    ``links`` has two columns of ids in any order; nulls and self-links are
    ignored. Every round links the neighbours of each id to their smallest
    one (first the larger neighbours, then the smaller ones), which keeps the
    number of links and at least halves long chains. It ends when all links
    point at the smallest ids. No group of neighbours is ever gathered.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = saved(links.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("to")).where((a != b)).distinct())
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("id", "to").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = edges.union(edges.select("to", "id"))
        low = both.groupBy("id").agg(F.least(F.min("to"), F.col("id")).alias("low"))
        large = both.join(low, "id").where("to > id").select(F.col("to").alias("id"), F.col("low").alias("to"))
        low = large.groupBy("id").agg(F.min("to").alias("low"))
        small = large.join(low, "id").where("to > low").select(F.col("to").alias("id"), F.col("low").alias("to"))
        edges = saved(small.union(low).distinct())
    roots = edges.select("to", "to").distinct()
    return edges.union(roots).toDF("id", "component")
