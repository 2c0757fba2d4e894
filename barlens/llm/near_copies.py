"""Near copies of documents by fast similarity sketching.

The shingles of a text are thrown into ``BINS`` bins, round after round with a
new hash, until every bin holds one; from round ``BINS`` on all of them go to
one bin each, so none stays empty. A bin keeps the smallest hash of the first
round that reached it. Two texts agree in a bin as often as their sets are
similar, and the share of equal bins is concentrated around the similarity for
short texts, too.

Texts that agree in a whole band of bins are candidates, and every link is
confirmed on the full sets. A band may hold thousands of texts, so each is first
compared with the text that most others resemble. Where texts of a band are
still unconnected after that, they are compared if they share one of the rarest
of their shingles, as sufficiently similar sets do.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlens.llm.graph import connected_components, few, saved
from barlens.llm.hashing import mixed, ngrams, pieces, words

WORDS = 2
MIN_PERCENT = 80
BINS, BAND = 96, 4  # two sets at the limit share none of the 24 bands once in 300,000 times
GROUP = 500  # texts compared with one other in a task's group

_EMPTY = np.uint64(2**64 - 1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts, sorted within each, and each text's offset; a shorter text is one shingle."""
    hashes, first = words(texts, lower=True)
    grams, at = ngrams(hashes, first, WORDS)
    size = np.diff(first)
    sets = [np.unique(grams[at[i] : at[i + 1]]) for i in range(len(size))]
    for i in np.flatnonzero((size > 0) & (size < WORDS)):
        sets[i] = ngrams(hashes[first[i] : first[i + 1]], np.array([0, size[i]]), size[i])[0]
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.cumsum([0, *map(len, sets)])


def sketches(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The bins of every set, one row each; those of an empty set stay empty."""
    size = np.diff(first)
    out = np.full((len(size), BINS), _EMPTY)
    left = np.flatnonzero(size)
    for turn in range(2 * BINS):
        if not len(left):
            break
        n = size[left]
        at = np.arange(n.sum()) + np.repeat(first[left] - (np.cumsum(n) - n), n)
        values = mixed(tokens[at] + np.uint64(turn << 40 | 1))
        place = values % np.uint64(BINS) if turn < BINS else np.full(len(values), turn - BINS, np.uint64)
        found = np.full(len(left) * BINS, _EMPTY)
        np.minimum.at(found, np.repeat(np.arange(len(left)), n) * BINS + place.astype(np.int64), values)
        rows = np.where(out[left] == _EMPTY, found.reshape(-1, BINS), out[left])
        out[left] = rows
        left = left[(rows == _EMPTY).any(axis=1)]
    return out


def set_keys(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash for each whole set; equal sets have equal keys, that of an empty one is 0."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(tokens + np.uint64(1)))))
    return (sums[first[1:]] - sums[first[:-1]]).view(np.int64)


def describe_sets(rows: DataFrame) -> DataFrame:
    """``(doc_id, n, set, bands)`` of every text: its number of shingles, its set's key and a hash of each band."""

    def describe(batches):
        for piece in pieces(batches):
            tokens, first = shingle_sets(piece.column("text"))
            bins = sketches(tokens, first).reshape(-1, BINS // BAND, BAND)
            bands = np.arange(BINS // BAND, dtype=np.uint64)[None, :]
            for i in range(BAND):
                bands = mixed(bands * np.uint64(31) + bins[:, :, i])
            ends = np.arange(piece.num_rows + 1, dtype=np.int32) * (BINS // BAND)
            yield pa.RecordBatch.from_arrays([
                piece.column("doc_id"), pa.array(np.diff(first)), pa.array(set_keys(tokens, first)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.reshape(-1).view(np.int64)))], ["doc_id", "n", "set", "bands"])

    return rows.mapInArrow(describe, "doc_id long, n long, set long, bands array<long>")


def set_tokens(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(set, tokens)`` of the ``wanted`` sets, read again from the document ``doc_id`` that has each."""
    texts = docs.join(few(wanted.select("doc_id", "set")), "doc_id").select("set", "text")

    def read(batches):
        for piece in pieces(batches):
            tokens, first = shingle_sets(piece.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(tokens.view(np.int64)))
            own = set_keys(tokens, first) == piece.column("set").to_numpy()  # rows of one id may differ
            yield pa.RecordBatch.from_arrays([piece.column("set"), lists], ["set", "tokens"]).filter(pa.array(own))

    return texts.mapInArrow(read, "set long, tokens array<long>")


def confirmed(docs: DataFrame, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``pairs`` ``(a, b)`` of set keys that are similar enough by their full sets.

    All partners of a set stream past it in groups of about ``GROUP``, so a set
    with many of them is sent once for each group.
    """
    pairs = saved(pairs.distinct())
    needed = saved(pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "set").join(sets.select("set", "doc_id"), "set"))
    tokens = saved(set_tokens(docs, needed))
    groups = pairs.groupBy("a").agg((1 + F.floor(F.count("*") / GROUP)).alias("groups"))
    dealt = pairs.join(groups, "a").select("a", "b", F.pmod(F.xxhash64("b"), "groups").alias("part"))
    heads = dealt.select("a", "part").distinct().join(tokens, F.col("a") == F.col("set")).select("a", "part", F.lit(None).cast("long").alias("b"), "tokens")
    others = dealt.join(tokens, F.col("b") == F.col("set")).select("a", "part", "b", "tokens")
    rows = heads.union(others).repartition("a", "part").sortWithinPartitions("a", "part", F.col("b").asc_nulls_first())

    def compare(batches):
        head = np.zeros(0, np.int64)
        for batch in batches:
            ends = batch.column("tokens").offsets.to_numpy()
            flat = batch.column("tokens").values.to_numpy().view(np.uint64)
            kept = []
            for i, b in enumerate(batch.column("b").to_pylist()):
                own = flat[ends[i] : ends[i + 1]]
                if b is None:
                    head = own.copy()
                    continue
                n = int(np.count_nonzero(head[np.minimum(np.searchsorted(head, own), len(head) - 1)] == own))
                if 100 * n >= MIN_PERCENT * (len(head) + len(own) - n):
                    kept.append(i)
            yield batch.select(["a", "b"]).take(pa.array(kept, pa.int64()))

    return rows.mapInArrow(compare, "a long, b long")


def leading_pairs(bands: DataFrame) -> DataFrame:
    """Each set with the leader of each of its bands: the set that shares bands with the most others."""
    sizes = bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = saved(bands.join(sizes, "band"))
    weights = shared.groupBy("set").agg(F.sum("size").alias("weight"))
    leaders = shared.join(weights, "set").groupBy("band").agg(F.max_by("set", F.struct("weight", "set")).alias("leader"))
    return shared.join(leaders, "band").where("set <> leader").select(F.col("leader").alias("a"), F.col("set").alias("b"))


def remaining_pairs(docs: DataFrame, sets: DataFrame, bands: DataFrame, links: DataFrame) -> DataFrame:
    """Pairs of sets from bands with several components that share a rare shingle, and may be similar by its place.

    With the shingles of each set ordered by frequency, two similar sets share
    one of the first ``n - MIN_PERCENT * n / 100 + 1``.
    """
    groups = connected_components(links).toDF("set", "component")
    placed = bands.join(groups, "set", "left").select("band", "set", F.coalesce("component", "set").alias("group"))
    split = placed.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    left = saved(placed.join(split, "band", "left_semi").select("set", "group").distinct().join(sets.select("set", "doc_id", "n"), "set"))
    tokens = saved(set_tokens(docs, left).dropDuplicates(["set"]).select("set", F.explode("tokens").alias("token")))
    shared = tokens.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1")
    ordered = tokens.join(shared, "token").groupBy("set").agg(F.array_sort(F.collect_list(F.struct("sets", "token"))).alias("common"))
    rows = left.join(ordered, "set").select("set", "group", "n", F.size("common").alias("size"), F.posexplode("common").alias("place", "one"))
    # Shingles of no other set come before the common ones, so these end the order.
    rows = rows.select("set", "group", "n", "one.token", (F.col("size") - F.col("place")).alias("rest")).where(100 * F.col("rest") >= MIN_PERCENT * F.col("n"))
    more = rows.toDF("b", "b_group", "b_n", "token", "b_rest")
    enough = (100 + MIN_PERCENT) * F.least("rest", "b_rest") >= MIN_PERCENT * (F.col("n") + F.col("b_n"))
    both = rows.join(more, "token").where((F.col("set") < F.col("b")) & (F.col("group") != F.col("b_group")) & enough)
    return both.select(F.col("set").alias("a"), "b")


def near_copies(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of every document.

    Two documents are linked if their sets of lower-cased ``WORDS``-word
    shingles have a Jaccard similarity of ``MIN_PERCENT`` percent or more; the
    component is the smallest id that links reach. Texts without words, empty
    and null ones have no shingles and no links. Rows without id are left out;
    repeated rows each get their answer. Whole texts are read, a long one alone
    in its piece. Shingles are compared by 64-bit hashes.
    """
    rows = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    described = saved(describe_sets(rows))
    full = described.where("n > 0")
    sets = saved(full.groupBy("set").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("bands").alias("bands")))
    bands = sets.select("set", F.explode("bands").alias("band"))
    links = saved(confirmed(rows, sets, leading_pairs(bands)))
    links = links.union(confirmed(rows, sets, remaining_pairs(rows, sets, bands, links)))
    groups = connected_components(links).toDF("set", "component")
    whole = sets.select("set", "doc_id").join(groups, "set", "left").withColumn("component", F.coalesce("component", "set"))
    heads = whole.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    heads = whole.join(heads, "component").select("set", "component_id")
    out = described.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("set")).alias("set")).join(heads, "set", "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
