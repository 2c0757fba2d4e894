"""A Merkle tree over the rows of a table, with a proof for every row.

Each row is hashed into a leaf. The leaves of one group, in order, form a tree
of ``FANOUT`` children a node; the groups' roots form another, whose root
stands for the whole table. Trees are rolled up in blocks of bounded size: the
digits of a node's rank are grouped away one by one, which nests the children
in the struct of their parent. The roots of the blocks form the next tier. Its
nested structs are then unfolded from the top, so each row gets the siblings on
its way to the root without a join with the tree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barlens.llm.graph import saved

FANOUT = 3
DIGITS = 5  # levels of a block, which has FANOUT ** DIGITS nodes at most
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PATH = "array<struct<left:string,right:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values, each with its length in bytes before it; a null is ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """The rows with ``rank``, their place from 0 within their ``tree``, nulls first.

    Rows are sorted in ranges, so a tree may spread over many tasks. The places
    follow from the number of its rows in each range.
    """
    placed = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("_at", F.monotonically_increasing_id())
    placed = saved(placed.withColumn("_range", F.shiftright("_at", 33)))
    spans = placed.groupBy("_range", "tree").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("tree").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # a row for each range
    spans = spans.select(F.col("_range").alias("_r"), F.col("tree").alias("_tree"), (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    same = (F.col("_range") == F.col("_r")) & F.col("tree").eqNullSafe(F.col("_tree"))
    return placed.join(spans, same).withColumn("rank", F.col("_at") + F.col("_shift")).drop("_at", "_range", "_r", "_tree", "_shift")


def roll_up(nodes: DataFrame, digits: int = DIGITS) -> DataFrame:
    """``(tree, block, node)`` from ``(tree, rank, digest, item)``: the nodes of each block, nested by parent.

    A first node without siblings is the tree's only node of its level, so it
    takes the place of its parent unhashed.
    """
    names = [f"digit{i}" for i in range(digits)]
    places = [F.floor(F.col("rank") / F.lit(FANOUT**i)) % FANOUT for i in range(digits)]
    rows = nodes.select("tree", F.floor(F.col("rank") / F.lit(FANOUT**digits)).alias("block"), *(p.alias(n) for p, n in zip(places, names, strict=True)),
                        F.struct("digest", "item").alias("node")).repartition("tree", "block")
    for i, name in enumerate(names):
        left = names[i + 1 :]
        rows = rows.groupBy("tree", "block", *left).agg(F.array_sort(F.collect_list(F.struct(name, "node"))).alias("_kids"))
        kids = F.transform("_kids", lambda kid: kid["node"])
        lone = (F.size("_kids") == 1) & reduce(lambda a, b: a & b, (F.col(c) == 0 for c in ["block", *left]))
        digest = F.when(lone, kids[0]["digest"]).otherwise(F.sha2(F.array_join(F.transform(kids, lambda kid: kid["digest"]), ""), 256))
        rows = rows.select("tree", "block", *left, F.struct(digest.alias("digest"), kids.alias("kids")).alias("node"))
    return rows


def tiers(nodes: DataFrame, digits: int = DIGITS) -> list[DataFrame]:
    """The blocks of every tier from the nodes up, until each tree has one block."""
    out = []
    while True:
        out.append(saved(roll_up(nodes, digits)))
        if out[-1].where("block > 0").isEmpty():
            return out
        nodes = out[-1].select("tree", F.col("block").alias("rank"), F.col("node.digest").alias("digest"), F.struct("block").alias("item"))


def _unfold(node: Column, path: Column, levels: int) -> Column:
    """All items below a node, each with the siblings on its way up."""
    if not levels:
        return F.array(F.struct(node["item"].alias("item"), node["digest"].alias("digest"), path.alias("path")))
    kids = node["kids"]

    def below(kid: Column, i: Column) -> Column:
        def joined(start: Column, n: Column) -> Column:
            return F.array_join(F.transform(F.slice(kids, start, n), lambda k: k["digest"]), "")

        step = F.array(F.struct(joined(F.lit(1), i).alias("left"), joined(i + 2, F.size(kids)).alias("right")))
        return _unfold(kid, F.concat(F.when(kid["digest"] != node["digest"], step).otherwise(F.array().cast(_PATH)), path), levels - 1)

    return F.flatten(F.transform(kids, below))


def unfold(blocks: list[DataFrame], above: DataFrame, digits: int = DIGITS) -> DataFrame:
    """``(tree, item, digest, path, top)`` of every node that was rolled up.

    ``above`` has ``(tree, path, top)`` of each tree: the siblings on the way
    from its root on, and whatever its nodes shall take over. A block and the
    path above it meet in a group of two rows.
    """
    above = above.withColumn("block", F.lit(0).cast("long"))
    for tier in reversed(blocks):
        way = above.select("tree", "block", F.struct("path", "top").alias("way"))
        both = tier.withColumn("way", F.lit(None).cast(way.schema["way"].dataType)).unionByName(way.withColumn("node", F.lit(None).cast(tier.schema["node"].dataType)))
        met = both.groupBy("tree", "block").agg(F.first("node", True).alias("node"), F.first("way", True).alias("way"))
        rows = met.select("tree", "way.top", F.explode(_unfold(F.col("node"), F.col("way.path"), digits)).alias("one")).select("tree", "top", "one.*")
        above = rows if tier is blocks[0] else rows.select("tree", "item.block", "path", "top")
    return above


def merkle_proofs(docs: DataFrame, claimed: Column | None = None, fields: tuple[str, ...] = FIELDS, digits: int = DIGITS) -> DataFrame:
    """``(doc_id, leaf, subroot, root, proof, folded_root)`` of every row.

    Leaves are grouped by ``source`` and ordered by ``doc_id``, nulls first in
    both, equal ids by their leaf; a repeated row is a leaf of its own. ``proof``
    lists the siblings from the leaf up as ``left`` and ``right`` digests.
    ``folded_root`` is what the proof makes of ``claimed``, the digest of a copy
    of the row; by default that is the leaf. An empty table gives no rows.
    Texts are hashed whole where they are read and never shuffled.
    """
    leaf = row_digest(*(F.col(f"`{c}`") for c in fields))
    leaves = docs.select(F.col("source").alias("tree"), "doc_id", leaf.alias("digest"), (leaf if claimed is None else claimed).alias("claimed"))
    rows = ranked(leaves, ["doc_id", "digest"])
    sources = tiers(rows.select("tree", "rank", "digest", F.struct("doc_id", "claimed").alias("item")), digits)
    subroots = sources[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("source"), F.col("node.digest").alias("digest"))
    table = tiers(ranked(subroots, ["source"]).select("tree", "rank", "digest", F.struct("source").alias("item")), digits)
    start = table[-1].select("tree", F.array().cast(_PATH).alias("path"), F.col("node.digest").alias("top"))
    groups = unfold(table, start, digits)
    above = groups.select(F.col("item.source").alias("tree"), "path", F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root")).alias("top"))
    out = unfold(sources, above, digits)
    folded = F.aggregate("path", F.col("item.claimed"), lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))
    return out.select("item.doc_id", F.col("digest").alias("leaf"), "top.subroot", "top.root", F.col("path").alias("proof"), folded.alias("folded_root"))
