"""Removal of lines that repeat, exactly or nearly, anywhere in the corpus.

Lines are compared as sets of character shingles. The MinHash sketch of each
line is cut into bands, and lines with a common band are candidates. They are
first compared with the most frequent line of their band; then all lines of a
band that this hasn't linked are compared with each other. Pairs whose sets
differ too much in size, or in the parity of their shingles, are ruled out
before any text is fetched. Similar
lines form components by distributed union-find, and the first line of each
component stays. The sketches are made from whole Arrow columns; the rest are SQL
functions.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barlens.llm.graph import connected_components, saved
from barlens.llm.hashing import mixed, ngrams, pieces
from barlens.llm.host_rules import WHITE

SHINGLE = 5  # characters
MIN_PERCENT = 80  # similarity of two lines
BANDS, BAND_VALUES = 12, 4  # of the MinHash values; 99.8 % of the pairs at the limit share a band, and 99.99 % of those at 90 percent
MIN_EQUAL = 30  # of the 48 one-bit marks of two lines worth comparing; pairs at the limit have 43 on average, but short lines vary more
LONG, LONG_EQUAL = 64, 35  # lines of so many shingles vary less: one in 2,000 pairs at the limit has fewer equal marks
SIZE_STEPS = 512  # of the logarithm of a line's number of shingles, for each doubling
PARITY_WORDS = 8  # of 64 bits; enough to rule out most pairs of lines with up to a thousand shingles
LINE_BYTES = 1 << 18  # lines hashed at once: their shingles stay in the processor's cache
BROADCAST_PAIRS = 1 << 20  # at 16 bytes each; more pairs are shuffled


def line_rows(docs: DataFrame) -> DataFrame:
    """``(doc_id, line_no, line)`` of every line with a word, trimmed; numbers start at 0."""
    rows = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return rows.withColumn("line", F.btrim("line", F.lit(WHITE))).where("line <> ''")


def shingle_hashes(wide: Column) -> Column:
    """Short hashes of all runs of ``SHINGLE`` characters of a UTF-16 text; one of all of a shorter text."""
    last = F.greatest((F.octet_length(wide) / 2).cast("int") - SHINGLE, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.hash(F.substring(wide, i * 2 + 1, F.lit(2 * SHINGLE))))


def packed_shingles(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``SHINGLE`` UTF-16 units of each line, and the offset of each line's first; a shorter line is one run."""
    wide = [x.decode("utf-8", "replace").encode("utf-16-le").ljust(2 * SHINGLE, b"\0") for x in lines.cast(pa.binary()).to_pylist()]
    first = np.concatenate(([0], np.cumsum([len(x) // 2 for x in wide], dtype=np.int64)))
    return ngrams(np.frombuffer(b"".join(wide), np.uint16).astype(np.uint64), first, SHINGLE)


def distinct_shingles(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of each line in order, cut to 49 bits below the line's number, and how many each line has."""
    lines = np.arange(len(first) - 1, dtype=np.uint64) << np.uint64(49)
    found = np.sort(np.repeat(lines, np.diff(first)) | hashes >> np.uint64(15))
    found = found[np.concatenate((np.ones(1, bool), found[1:] != found[:-1]))[: len(found)]]
    return found, np.bincount((found >> np.uint64(49)).astype(np.int64), minlength=len(lines))


def line_sketches(rows: DataFrame) -> DataFrame:
    """``(key, n, mark, band)``: the bands of the MinHash sketch of each line of ``(key, line)``, one in each row.

    Value j is the shingle hash nearest to point j, so one hash serves all
    values. ``mark`` has one bit of every value, one more for a ``LONG`` line, and
    above these the logarithm of the number of distinct shingles. Equal lines of a piece are
    merged and counted in ``n``. Lines are sketched where they are read.
    """
    size = BANDS * BAND_VALUES
    points = np.arange(size, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def sketch(batches):
        for piece in pieces(batches, "line", LINE_BYTES):
            keys, at, n = np.unique(piece.column("key").to_numpy(), return_index=True, return_counts=True)
            hashes, first = packed_shingles(piece.column("line").take(pa.array(at)))
            values = np.stack([np.minimum.reduceat(hashes ^ point, first[:-1]) for point in points])
            mark = np.bitwise_or.reduce((values & np.uint64(1)) << np.arange(size, dtype=np.uint64)[:, None])
            mark |= (np.diff(first) >= LONG).astype(np.uint64) << np.uint64(size)
            mark |= (np.log2(distinct_shingles(hashes, first)[1]) * SIZE_STEPS).astype(np.uint64) << np.uint64(size + 1)
            band = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(keys), 1)
            for i in range(BAND_VALUES):
                band = mixed(band + values[i::BAND_VALUES])
            columns = (np.tile(keys, BANDS), np.tile(n, BANDS), np.tile(mark, BANDS).view(np.int64), band.ravel().view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "n", "mark", "band"])

    return rows.mapInArrow(sketch, "key long, n long, mark long, band long")


def shared_bands(sketches: DataFrame) -> DataFrame:
    """``(key, mark, band, lead)``: every line in each band that it shares, with the most frequent line of the band."""
    rows = sketches.repartition("band").groupBy("band", "key", "mark").agg(F.sum("n").alias("n"))
    band = Window.partitionBy("band")
    rows = rows.select("key", "mark", "band", F.max(F.struct("n", "key", "mark")).over(band).alias("lead"), F.count("*").over(band).alias("size"))
    return rows.where("size > 1").select("key", "mark", "band", F.struct("lead.key", "lead.mark").alias("lead"))


def _alike(a: str, b: str) -> Column:
    """Whether two marks agree in ``MIN_EQUAL`` bits, or those of two long lines in ``LONG_EQUAL``, and the sets' sizes allow the similarity."""
    size = BANDS * BAND_VALUES
    needed = F.when(F.col(a).bitwiseAND(F.col(b)).bitwiseAND(1 << size) != 0, LONG_EQUAL).otherwise(MIN_EQUAL)
    steps = F.abs(F.shiftright(a, size + 1) - F.shiftright(b, size + 1))
    fits = steps <= math.ceil(math.log2(100 / MIN_PERCENT) * SIZE_STEPS)
    return fits & (F.bit_count(F.col(a).bitwiseXOR(F.col(b)).bitwiseAND((1 << size) - 1)) <= size - needed)


def leading_pairs(shared: DataFrame) -> DataFrame:
    """Each line with the most frequent line of each of its bands: the one that altered copies most likely stem from."""
    near = shared.where((F.col("key") != F.col("lead.key")) & _alike("mark", "lead.mark"))
    return near.select(F.least("key", "lead.key").alias("a"), F.greatest("key", "lead.key").alias("b")).distinct()


def remaining_pairs(shared: DataFrame, links: DataFrame) -> DataFrame:
    """All pairs of lines that share a band and that the links don't connect yet, but for those already compared."""
    groups = connected_components(links).toDF("key", "component")
    rows = shared.join(groups, "key", "left").select("key", "mark", "band", F.col("lead.key").alias("lead"), F.coalesce("component", "key").alias("group"))
    more = rows.select(F.col("key").alias("b"), F.col("mark").alias("b_mark"), "band", F.col("group").alias("b_group"))
    both = rows.join(more, "band").where((F.col("group") < F.col("b_group")) & (F.col("key") != F.col("lead")) & (F.col("b") != F.col("lead")) & _alike("mark", "b_mark"))
    return both.select(F.col("key").alias("a"), "b").distinct()


def lines_of(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rows of ``(key, line)`` whose key is in one of the saved pairs."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    if pairs.count() <= BROADCAST_PAIRS:
        needed = F.broadcast(needed)
    return rows.join(needed, "key", "left_semi")


def shingle_parities(rows: DataFrame) -> DataFrame:
    """``(key, n, w0, w1, ...)`` of each line of ``(key, line)``: its number of distinct shingles, and their parity sketch.

    Every distinct shingle flips one bit of the sketch. Two sketches therefore
    differ in no more bits than there are shingles in only one of the two sets.
    """
    names = [f"w{i}" for i in range(PARITY_WORDS)]

    def sketch(batches):
        for piece in pieces(batches, "line", LINE_BYTES):
            keys, at = np.unique(piece.column("key").to_numpy(), return_index=True)
            found, n = distinct_shingles(*packed_shingles(piece.column("line").take(pa.array(at))))
            bit = np.uint64(1) << (found & np.uint64(63))
            word = (found >> np.uint64(6)) % np.uint64(PARITY_WORDS)
            words = [np.bitwise_xor.reduceat(bit * (word == i), np.cumsum(n) - n).view(np.int64) for i in range(PARITY_WORDS)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (keys, n, *words)], ["key", "n", *names])

    found = rows.mapInArrow(sketch, "key long, n long, " + ", ".join(f"{c} long" for c in names))
    return found.groupBy("key").agg(*(F.max(c).alias(c) for c in ("n", *names)))


def possible_pairs(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """The saved pairs but for those whose parity sketches prove that they are less similar than ``MIN_PERCENT`` percent."""
    parities = shingle_parities(lines_of(rows, pairs))
    a, b = (parities.select(F.col("key").alias(x), *(F.col(c).alias(f"{x}_{c}") for c in parities.columns[1:])) for x in ("a", "b"))
    differ = sum((F.bit_count(F.col(f"a_w{i}").bitwiseXOR(F.col(f"b_w{i}"))) for i in range(PARITY_WORDS)), F.lit(0))
    possible = (100 + MIN_PERCENT) * differ <= (100 - MIN_PERCENT) * (F.col("a_n") + F.col("b_n"))
    return pairs.join(a, "a").join(b, "b").where(possible).select("a", "b")


def similar_pairs(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs of keys whose lines in ``(key, line)`` have shingle sets with a Jaccard similarity of ``MIN_PERCENT`` percent or more."""
    pairs = saved(possible_pairs(rows, saved(pairs)))
    texts = lines_of(rows, pairs).groupBy("key").agg(F.first("line").alias("line"))
    both = pairs.join(texts.toDF("a", "line_a"), "a").join(texts.toDF("b", "line_b"), "b")
    # Lambda variables hold the lines and the sets: a column would be copied for every shingle, and a set built for every use.
    lines = F.array(F.struct(*(F.encode(f"line_{c}", "UTF-16BE").alias(c) for c in ("a", "b"))))
    sets = F.transform(lines, lambda x: F.struct(*(F.array_distinct(shingle_hashes(x[c])).alias(c) for c in ("a", "b"))))
    alike = F.exists(sets, lambda x: (100 + MIN_PERCENT) * F.size(F.array_intersect(x["a"], x["b"])) >= MIN_PERCENT * (F.size(x["a"]) + F.size(x["b"])))
    return both.where(alike).select("a", "b")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, removed)``: the numbers of each document's lines that repeat an earlier line.

    Lines are ordered by document and number. Rows without id or text, and
    lines without a word, repeat nothing. Documents that keep all lines are
    left out. A repeated row is the same document, not a repeat of it.
    """
    rows = line_rows(docs).withColumn("key", F.xxhash64("line"))
    texts = rows.select("key", "line")
    shared = saved(shared_bands(line_sketches(texts)))
    links = saved(similar_pairs(texts, leading_pairs(shared)))
    groups = connected_components(links.union(similar_pairs(texts, remaining_pairs(shared, links))))
    lines = rows.groupBy("key").agg(F.min(F.struct("doc_id", "line_no")).alias("place"))
    joined = groups.join(lines.select(F.col("key").alias("id"), "place"), "id")
    heads = joined.groupBy("component").agg(F.min("place").alias("head"))
    moved = groups.join(heads, "component").select(F.col("id").alias("key"), "head")
    heads = lines.join(moved, "key", "left").select("key", F.coalesce("head", "place").alias("head"))
    places = rows.select("doc_id", "line_no", "key").join(heads, "key")
    later = places.where(F.struct("doc_id", "line_no") != F.col("head"))
    return later.groupBy("doc_id").agg(F.array_sort(F.collect_set("line_no")).alias("removed"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the repeated lines; documents that lose all their lines go, too.

    Other columns stay as they are. Texts without repeated lines are unchanged.
    """
    cut = repeated_lines(docs).select(F.col("doc_id").alias("_cut_id"), F.col("removed").alias("_removed"))
    rows = docs.join(cut, F.col("doc_id") == F.col("_cut_id"), "left").withColumn("_lines", F.split("text", "\n"))
    numbers = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_removed")
    rest = F.array_join(F.transform(numbers, lambda i: F.get("_lines", i)), "\n")
    rows = rows.withColumn("text", F.when(F.col("_removed").isNull(), F.col("text")).otherwise(rest))
    empty = F.col("_removed").isNotNull() & (F.btrim("text", F.lit(WHITE)) == "")
    return rows.where(~empty).select(*(F.col(f"`{c}`") for c in docs.columns))
