"""Exact Jaccard join of documents on word shingles.

Every set is indexed under its rarest tokens only: two similar sets share one
of them. The index lists are cut into blocks by position; a block is skipped
if the tokens that remain after its positions can't give the needed overlap.
Sets related to one another share their answers: equal sets count once, and a
set that is similar to a representative takes over its component, so members
of one component are never compared with each other again.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlens.llm.filters import in_filter, key_filter
from barlens.llm.graph import connected_components, saved
from barlens.llm.hashing import mixed, ngrams, pieces, words

WORDS = 5
MIN_PERCENT = 80
TOKEN_BITS = 47
SIGNATURE = 8  # longs of 64 parity bits
LONG_SIGNATURE = 64  # the same for pairs of large sets
COMMON_PIECE = 16 << 20
SET_PIECE = 1 << 20  # text whose sets are built at once; each word takes some 200 bytes on the way
COMMON_COUNT, COMMON_SHARE = 8, 1 / 512  # a token in that many texts of a piece comes last in every set
TURN_SHARE = 0.5  # of the tokens of all distinct sets
POPULAR = 8  # sets that hold a token which counts as popular
BLOCK_RATIO = 4  # largest to smallest number of remaining tokens in a block of an index list


def shingle_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's shingles as ``(text number, token)``, repeated ones included; a text of fewer words is one shingle."""
    hashes, first = words(texts, lower=True)
    grams, gram_first = ngrams(hashes, first, WORDS)
    size = np.diff(first)
    text = np.repeat(np.arange(len(size)), np.diff(gram_first))
    short = np.flatnonzero((size > 0) & (size < WORDS))
    whole = [mixed(np.array([hash_run(hashes[first[i] : first[i + 1]])], np.uint64))[0] for i in short]
    tokens = np.concatenate((grams, np.array(whole, np.uint64)))
    return np.concatenate((text, short)).astype(np.uint64), tokens >> np.uint64(64 - TOKEN_BITS)


def hash_run(values: np.ndarray) -> int:
    out = len(values)
    for value in values.tolist():
        out = (out * 0xD6E8FEB86659FD93 + value) % (1 << 64)
    return out


def token_sets(texts: pa.Array, common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct tokens of all texts, in the index order within each text, and each text's offset.

    Tokens in the ``common`` filter come last; otherwise the order is that of the hashes.
    """
    text, tokens = shingle_tokens(texts)
    keys = text << np.uint64(TOKEN_BITS + 1) | tokens
    if common is not None:
        keys |= in_filter(common, tokens).astype(np.uint64) << np.uint64(TOKEN_BITS)
    keys = np.sort(keys)
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))[: len(keys)]]
    first = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(TOKEN_BITS + 1))
    return keys & np.uint64((1 << TOKEN_BITS) - 1), first


def _near(a: str, b: str) -> Column:
    """Whether sizes and signatures allow the similarity.

    Every token flips one bit of its set's signature, so the number of
    different bits is at most that of the tokens in only one of the sets.
    """
    n_a, n_b = F.col(f"{a}n"), F.col(f"{b}n")
    bits = sum((F.bit_count(F.col(f"{a}s{i}").bitwiseXOR(F.col(f"{b}s{i}"))) for i in range(1, SIGNATURE)), F.bit_count(F.col(f"{a}s0").bitwiseXOR(F.col(f"{b}s0"))))
    sizes = (100 * n_a >= MIN_PERCENT * n_b) & (100 * n_b >= MIN_PERCENT * n_a)
    return sizes & ((100 + MIN_PERCENT) * bits <= (100 - MIN_PERCENT) * (n_a + n_b))


def _renamed(df: DataFrame, prefix: str, columns: list[str]) -> DataFrame:
    return df.select(*(F.col(c).alias(f"{prefix}{c}") for c in columns))


SIGNED = [f"s{i}" for i in range(SIGNATURE)]


def describe_sets(rows: DataFrame) -> DataFrame:
    """Of each document its set's size, key, signature, MinHash keys and prefix (the tokens it is indexed under)."""

    def heavy(batches):
        for piece in pieces(batches, limit=COMMON_PIECE):
            sets = [token_sets(part.column("text"))[0] for part in pieces([piece], limit=SET_PIECE)]
            keys, n = np.unique(np.concatenate(sets), return_counts=True)
            keys = keys[n >= max(COMMON_COUNT, COMMON_SHARE * piece.num_rows)]
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], ["token"])

    common = rows.sparkSession.sparkContext.broadcast(key_filter(rows.select("text").mapInArrow(heavy, "token long").distinct()))

    def describe(batches):
        for piece in pieces(batches, limit=SET_PIECE):
            tokens, first = token_sets(piece.column("text"), common.value)
            n = np.diff(first)
            rows = np.flatnonzero(n)
            starts = first[rows]
            text = np.repeat(np.arange(len(n)), n)
            spread = mixed(tokens)
            size = 64 * SIGNATURE
            odd = np.bincount(text * size + (spread % np.uint64(size)).astype(np.int64), minlength=len(n) * size) & 1
            signature = np.packbits(odd.astype(bool), bitorder="little").view(np.int64).reshape(len(n), SIGNATURE)
            made = {"set": np.add.reduceat(mixed(spread + np.uint64(1)), starts) if len(rows) else tokens, "k0": None, "k1": None, "k2": None, "k3": None}
            for i, values in enumerate((tokens, mixed(spread))):
                for j, pick in enumerate((np.minimum, np.maximum)):
                    made[f"k{2 * i + j}"] = pick.reduceat(values, starts) ^ np.uint64(2 * i + j) if len(rows) else tokens
            columns = {"doc_id": piece.column("doc_id"), "n": pa.array(n)}
            for name, values in made.items():
                whole = np.zeros(len(n), np.uint64)
                whole[rows] = values
                columns[name] = pa.array(whole.view(np.int64))
            columns |= {f"s{i}": pa.array(signature[:, i]) for i in range(SIGNATURE)}
            length = np.where(n > 0, n - -(-MIN_PERCENT * n // 100) + 1, 0)
            at = np.arange(length.sum()) + np.repeat(first[:-1] - (np.cumsum(length) - length), length)
            ends = np.concatenate(([0], np.cumsum(length))).astype(np.int32)
            columns["prefix"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens[at].view(np.int64)))
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    longs = ", ".join(f"{c} long" for c in ("doc_id", "n", "set", "k0", "k1", "k2", "k3", *SIGNED))
    return rows.mapInArrow(describe, f"{longs}, prefix array<long>")


def read_sets(rows: DataFrame, first: DataFrame, pairs: DataFrame, signed: bool = False) -> DataFrame:
    """``(set, n, tokens)`` of the sets in ``pairs`` and some others, read again from the texts.

    ``signed`` gives ``LONG_SIGNATURE`` longs of parity bits in place of the tokens.
    """
    needed = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "set")
    ids = rows.sparkSession.sparkContext.broadcast(key_filter(first.join(needed, "set").select("doc_id")))

    def gather(batches):
        for batch in batches:
            wanted = in_filter(ids.value, batch.column("doc_id").to_numpy().view(np.uint64))
            for piece in pieces([batch.filter(pa.array(wanted))], limit=SET_PIECE):
                tokens, first = token_sets(piece.column("text"))
                full = np.flatnonzero(np.diff(first))
                n = np.diff(first)[full]
                spread = mixed(tokens)
                keys = np.add.reduceat(mixed(spread + np.uint64(1)), first[full]) if len(full) else tokens
                ends = np.append(first[full], first[-1])
                if signed:
                    slot = spread % np.uint64(64 * LONG_SIGNATURE)
                    tokens = np.zeros(len(full) * LONG_SIGNATURE, np.uint64)
                    at = np.repeat(np.arange(len(full)) * LONG_SIGNATURE, n) + (slot >> np.uint64(6)).astype(np.int64)
                    np.bitwise_xor.at(tokens, at, np.uint64(1) << (slot & np.uint64(63)))
                    ends = np.arange(len(full) + 1) * LONG_SIGNATURE
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(tokens.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n), lists], ["set", "n", "tokens"])

    return rows.mapInArrow(gather, "set long, n long, tokens array<long>")


def with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs with size and tokens of both sets."""
    columns = ["set", "n", "tokens"]
    both = pairs.join(_renamed(sets, "a_", columns), F.col("a") == F.col("a_set"))
    return both.join(_renamed(sets, "b_", columns), F.col("b") == F.col("b_set"))


def likely_pairs(rows: DataFrame, first: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs that long signatures leave possible; the short ones can't tell sets of many tokens apart."""
    both = with_sets(pairs, read_sets(rows, first, pairs, signed=True))
    differing = F.zip_with("a_tokens", "b_tokens", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    bits = F.aggregate(differing, F.lit(0), lambda total, x: total + x)
    return both.where((100 + MIN_PERCENT) * bits <= (100 - MIN_PERCENT) * (F.col("a_n") + F.col("b_n"))).select("a", "b").distinct()


def compared_pairs(rows: DataFrame, first: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the pairs that are similar by their whole sets, all compared at once."""
    both = with_sets(pairs, read_sets(rows, first, pairs))
    common = both.select("a", "b", F.size(F.array_intersect("a_tokens", "b_tokens")).alias("n"), (F.col("a_n") + F.col("b_n")).alias("total"))
    return common.where(100 * F.col("n") >= MIN_PERCENT * (F.col("total") - F.col("n"))).select("a", "b").distinct()


def count_turns(first: DataFrame, pairs: DataFrame) -> int:
    """In how many turns the pairs are compared, so that each carries about ``TURN_SHARE`` of all tokens."""
    held = first.agg(F.sum("n")).first()[0] or 1
    carried = pairs.join(first.select(F.col("set").alias("a"), "n"), "a").agg(F.sum("n")).first()[0] or 0
    return max(1, ceil(carried / (TURN_SHARE * held)))


def similar_pairs(rows: DataFrame, first: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of set keys whose tokens have the similarity, by comparing the whole sets.

    ``first`` names one document for each set and its size. Every pair carries
    the tokens of one set to the other, so many pairs may take far more space
    than the documents. Long signatures then rule out most of them, and the
    rest take turns; the space of a turn is free again before the next.
    """
    pairs = saved(pairs.distinct())
    turns = count_turns(first, pairs)
    if turns > 1:
        pairs = saved(likely_pairs(rows, first, pairs))
        turns = count_turns(first, pairs)
    parts = [pairs.where(F.pmod(F.xxhash64("a", "b"), F.lit(turns)) == turn) for turn in range(turns)]
    return reduce(DataFrame.union, [saved(compared_pairs(rows, first, part)) for part in parts])


def bridging_pairs(sets: DataFrame) -> DataFrame:
    """For each MinHash key one pair of sets from different components (``group``), if its sets belong to several."""
    columns = ["group", "set", "n", *SIGNED]
    keyed = sets.select(F.explode(F.array("k0", "k1", "k2", "k3")).alias("key"), F.struct(*columns).alias("one"))
    ends = keyed.groupBy("key").agg(F.min("one").alias("low"), F.max("one").alias("high")).where("low.group <> high.group")
    ends = ends.select(*(F.col(f"low.{c}").alias(f"l_{c}") for c in columns), *(F.col(f"high.{c}").alias(f"h_{c}") for c in columns))
    return ends.where(_near("l_", "h_")).select(F.col("l_set").alias("a"), F.col("h_set").alias("b"))


def with_rarity(sets: DataFrame) -> DataFrame:
    """The sets with ``rare``: how many of their prefix tokens few other sets hold.

    Among near copies the set with the fewest of its own changes has the fewest
    rare tokens, so it is similar to the most others.
    """
    sampled = sets.select(F.explode("prefix").alias("token")).where("token % 2 = 0").groupBy("token").count()
    popular = sets.sparkSession.sparkContext.broadcast(key_filter(sampled.where(F.col("count") >= POPULAR).select("token")))

    def count(batches):
        for batch in batches:
            size = pa.compute.list_value_length(batch.column("prefix")).to_numpy()
            tokens = batch.column("prefix").flatten().to_numpy().view(np.uint64)
            rare = (tokens % np.uint64(2) == 0) & ~in_filter(popular.value, tokens)
            n = np.bincount(np.repeat(np.arange(len(size)), size), rare, len(size)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.select(columns).columns, pa.array(n)], [*columns, "rare"])

    columns = [c for c in sets.columns if c != "prefix"]
    return sets.mapInArrow(count, ", ".join(f"{c} long" for c in [*columns, "rare"]))


def representative_pairs(sets: DataFrame) -> DataFrame:
    """Each set with the least altered set of the same MinHash key, for two keys."""
    columns = ["set", "n", *SIGNED]
    keyed = with_rarity(sets).select(F.explode(F.array("k0", "k2")).alias("key"), "rare", *columns)
    heads = keyed.groupBy("key").agg(F.min(F.struct("rare", *columns)).alias("head"))
    heads = heads.select(F.col("key").alias("h_key"), *(F.col(f"head.{c}").alias(f"h_{c}") for c in columns))
    both = keyed.join(heads, F.col("key") == F.col("h_key")).where((F.col("set") != F.col("h_set")) & _near("", "h_"))
    return both.select(F.col("h_set").alias("a"), F.col("set").alias("b"))


def index_pairs(sets: DataFrame) -> DataFrame:
    """Pairs of sets from different components (``group``) that meet in an index list and may be similar."""
    lists = sets.select("group", F.explode("prefix").alias("token")).groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high"))
    mixed_lists = sets.sparkSession.sparkContext.broadcast(key_filter(lists.where("low < high").select("token")))

    def post(batches):
        for batch in batches:
            prefix = batch.column("prefix")
            size = pa.compute.list_value_length(prefix).to_numpy()
            row = np.repeat(np.arange(len(size)), size)
            tokens = prefix.flatten().to_numpy()
            rest = batch.column("n").to_numpy()[row] - (np.arange(len(row)) - (np.cumsum(size) - size)[row])
            keep = np.flatnonzero(in_filter(mixed_lists.value, tokens.view(np.uint64)))
            kept = batch.select(columns).take(pa.array(row[keep]))
            yield pa.RecordBatch.from_arrays([pa.array(tokens[keep]), pa.array(rest[keep]), *kept.columns], ["token", "rest", *columns])

    columns = ["set", "group", "n", *SIGNED]
    posted = sets.select("prefix", *columns).mapInArrow(post, ", ".join(f"{c} long" for c in ("token", "rest", *columns)))

    def block(rest: Column) -> Column:
        return F.floor(F.log(rest) / F.log(F.lit(BLOCK_RATIO)))

    # The longer rest is at most 100 / MIN_PERCENT times the shorter one, so its block is that of either bound.
    names = ["token", "rest", *columns]
    more = _renamed(posted, "a_", names).withColumn("a_block", block(F.col("a_rest")))
    bounds = F.array(block(F.col("b_rest")), block(100 * F.col("b_rest") / MIN_PERCENT))
    less = _renamed(posted, "b_", names).withColumn("b_block", F.explode(F.array_distinct(bounds)))
    order = F.struct("a_rest", "a_set") > F.struct("b_rest", "b_set")
    enough = (100 + MIN_PERCENT) * F.col("b_rest") >= MIN_PERCENT * (F.col("a_n") + F.col("b_n"))
    same = (F.col("a_token") == F.col("b_token")) & (F.col("a_block") == F.col("b_block"))
    both = more.join(less, same & (F.col("a_group") != F.col("b_group")) & order & enough & _near("a_", "b_"))
    return both.select(F.least("a_set", "b_set").alias("a"), F.greatest("a_set", "b_set").alias("b"))


def split_rows(sets: DataFrame, column: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``column`` is among the keys, with few others, and the rest: split by a filter, without a shuffle."""
    bitmap = sets.sparkSession.sparkContext.broadcast(key_filter(keys))

    def part(inside):
        def keep(batches):
            for batch in batches:
                yield batch.filter(pa.array(in_filter(bitmap.value, batch.column(column).to_numpy().view(np.uint64)) == inside))

        return sets.mapInArrow(keep, sets.schema)

    return part(True), part(False)


def with_groups(sets: DataFrame, links: DataFrame) -> DataFrame:
    """The sets with ``group``, their component so far; only linked sets are shuffled."""
    groups = connected_components(links).select(F.col("id").alias("set"), F.col("component").alias("_component"))
    linked, single = split_rows(sets, "set", groups.select("set"))
    linked = linked.join(groups, "set", "left").withColumn("group", F.coalesce("_component", "set")).drop("_component")
    return linked.unionByName(single.withColumn("group", F.col("set")))


def similar_components(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of every document.

    Two documents are linked if their sets of lower-cased ``WORDS``-word
    shingles have a Jaccard similarity of ``MIN_PERCENT`` percent or more; the
    component is the smallest id that links reach. Empty and null texts have
    no shingles and no links. Rows without id are left out. Shingles are compared
    by 47-bit hashes.
    """
    rows = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    described = saved(describe_sets(rows))
    full = described.where("n > 0")
    first = saved(full.groupBy("set").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n")))
    sets = saved(split_rows(full, "doc_id", first.select("doc_id"))[0])  # or every later task would run one more Python worker
    links = saved(similar_pairs(rows, first, representative_pairs(sets)))
    for candidates in (bridging_pairs, index_pairs):
        links = saved(links.union(similar_pairs(rows, first, candidates(with_groups(sets, links)))))
    groups = connected_components(links).withColumnRenamed("id", "set")
    whole = first.drop("n").join(groups, "set", "left").withColumn("component", F.coalesce("component", "set"))
    heads = whole.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    heads = whole.join(heads, "component").select("set", "component_id")
    out = described.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("set")).alias("set")).join(heads, "set", "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
