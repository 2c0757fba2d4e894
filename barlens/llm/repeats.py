"""Removal of long word sequences that occur earlier in the corpus.

A window is a run of ``WINDOW`` words. Consecutive windows that share their
minimiser (the smallest hash among their short word runs) travel together as
one packed string to the bucket of that minimiser, where sorting shows which
windows occur more than once, and where first. Equal windows have the same
minimiser, so every repeat meets its first occurrence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlens.llm.filters import in_filter, key_filter
from barlens.llm.hashing import ngrams, pieces, words

WINDOW = 20
SEED_WORDS = 5
PIECE = 8 << 20
SORTED_AT_ONCE = 1 << 21  # words of packed strings that a bucket task sorts together, one minimiser at least


def window_runs(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one minimiser: ``(minimiser, text, start word, windows)``."""
    seeds, seed_first = ngrams(hashes, first, SEED_WORDS)
    width = WINDOW - SEED_WORDS + 1
    low, span = seeds, 1
    while span < width:
        step = min(span, width - span)
        low = np.minimum(low[: len(low) - step], low[step:]) if len(low) > step else low[:0]
        span += step
    count = np.maximum(np.diff(first) - WINDOW + 1, 0)
    text = np.repeat(np.arange(len(count)), count)
    start = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    low = low[seed_first[text] + start] if len(text) else np.zeros(0, np.uint64)
    new = np.flatnonzero(np.concatenate(([True], (low[1:] != low[:-1]) | (text[1:] != text[:-1])))[: len(low)])
    return low[new], text[new], start[new], np.diff(np.append(new, len(low)))


def repeated_windows(seeds: np.ndarray, docs: np.ndarray, starts: np.ndarray, packed: list[bytes]) -> tuple[np.ndarray, ...]:
    """Word ranges ``(doc, begin, end)`` of the windows that also start earlier, among the packed strings of whole buckets."""
    hashes = np.frombuffer(b"".join(packed), np.uint64)
    first = np.cumsum([0, *(len(x) // 8 for x in packed)])
    keys, key_first = ngrams(hashes, first, WINDOW)
    count = np.diff(key_first)
    run = np.repeat(np.arange(len(count)), count)
    begin = np.arange(len(keys)) - key_first[run] + starts[run]
    doc = docs[run]
    order = np.lexsort((begin, doc, keys))
    k, d, b = keys[order], doc[order], begin[order]
    head = np.maximum.accumulate(np.where(np.concatenate(([True], k[1:] != k[:-1])), np.arange(len(k)), 0))
    later = np.zeros(len(keys), bool)
    later[order] = (d != d[head]) | (b != b[head])
    edge = np.flatnonzero(later & np.concatenate(([True], ~later[:-1] | (run[1:] != run[:-1]))))
    last = np.flatnonzero(later & np.concatenate((~later[1:] | (run[1:] != run[:-1]), [True])))
    return doc[edge], begin[edge], begin[last] + WINDOW


def find_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, ranges)``: the word ranges of each document that repeat an earlier window.

    Documents are ordered by ``doc_id``. Texts are compared by 64-bit hashes of
    their words. Rows without id or text have no repeats; a repeated row is
    the same document, not a repeat of it.
    """
    rows = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(F.col("doc_id").cast("long"), "text")

    def seeds(batches):
        """How often the word run behind each minimiser occurs; a window that repeats has one that does."""
        for piece in pieces(batches, limit=PIECE):
            hashes, first = words(piece.column("text"))
            keys, places = np.unique(window_runs(hashes, first)[0]), ngrams(hashes, first, SEED_WORDS)[0]
            at = np.minimum(np.searchsorted(keys, places), max(len(keys) - 1, 0))
            n = np.bincount(at[keys[at] == places], minlength=len(keys)) if len(keys) else at[:0]
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["seed", "n"])

    seen = rows.mapInArrow(seeds, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n"))
    repeated = rows.sparkSession.sparkContext.broadcast(key_filter(seen.where("n > 1").select("seed")))

    def pack(batches):
        """Packed runs; a run that the same piece holds earlier is reported at once and doesn't travel."""
        for piece in pieces(batches, limit=PIECE):
            piece = piece.take(pa.compute.sort_indices(piece.column("doc_id")))
            ids = piece.column("doc_id").to_numpy()
            hashes, first = words(piece.column("text"))
            seed, text, start, n = (x for x in window_runs(hashes, first))
            keep = np.flatnonzero(in_filter(repeated.value, seed))
            at = first[text[keep]] + start[keep]
            packed, known = [], {}
            for i, (a, b) in enumerate(zip(at.tolist(), (at + n[keep] + WINDOW - 1).tolist(), strict=True)):
                run = hashes[a:b].tobytes()
                place = (ids[text[keep[i]]], start[keep[i]])
                packed.append(run if known.setdefault(run, place) == place else None)
            yield pa.RecordBatch.from_arrays(
                [pa.array(seed[keep].view(np.int64)), pa.array(ids[text[keep]]), pa.array(start[keep]), pa.array(n[keep]), pa.array(packed, pa.binary())],
                ["seed", "doc_id", "start", "n", "packed"])

    def compare(batches):
        """Sort the windows of whole buckets; the rows come ordered by minimiser."""
        def ranges(tables):
            table = pa.concat_tables(tables)
            seed, doc, start = (table.column(c).to_numpy() for c in ("seed", "doc_id", "start"))
            found = repeated_windows(seed, doc, start, table.column("packed").to_pylist())
            return pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["doc_id", "begin", "end"])

        waiting, size = [], 0
        for batch in batches:
            table = pa.Table.from_batches([batch])
            sizes = np.cumsum(pa.compute.binary_length(table.column("packed")).to_numpy()) // 8
            seed, done = table.column("seed").to_numpy(), 0
            cuts = np.flatnonzero(seed[1:] != seed[:-1]) + 1
            if waiting and len(seed) and waiting[-1].column("seed")[-1].as_py() != seed[0]:
                cuts = np.concatenate(([0], cuts))
            for cut in cuts.tolist():
                if size + (sizes[cut - 1] if cut else 0) - (sizes[done - 1] if done else 0) >= SORTED_AT_ONCE:
                    yield ranges([*waiting, table.slice(done, cut - done)])
                    waiting, size, done = [], 0, cut
            if done < len(seed):
                waiting.append(table.slice(done))
                size += int(sizes[-1] - (sizes[done - 1] if done else 0))
        if waiting:
            yield ranges(waiting)

    runs = rows.mapInArrow(pack, "seed long, doc_id long, start long, n long, packed binary")
    spread = F.when(F.col("packed").isNull(), F.xxhash64("doc_id", "start")).otherwise(F.col("seed"))
    runs = runs.withColumn("seed", spread).repartition("seed").sortWithinPartitions("seed")

    def settle(batches):
        """Ranges of the runs known to repeat, and those found by comparing the others."""
        known = []

        def packed():
            for batch in batches:
                whole = batch.column("packed").is_null()
                if pa.compute.any(whole).as_py():
                    done = batch.filter(whole)
                    end = pa.compute.add(pa.compute.add(done.column("start"), done.column("n")), WINDOW - 1)
                    known.append(pa.RecordBatch.from_arrays([done.column("doc_id"), done.column("start"), end], ["doc_id", "begin", "end"]))
                rest = batch.filter(pa.compute.invert(whole))
                if rest.num_rows:
                    yield rest

        for found in compare(packed()):
            yield found
            while known:
                yield known.pop()
        yield from known

    found = runs.mapInArrow(settle, "doc_id long, begin long, end long").distinct()
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("ranges"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` of every row; ``kept`` is the rest of the words, joined by single spaces.

    All windows are judged on the input. Null and empty texts have no words.
    """
    ranges = find_repeats(docs).withColumnRenamed("doc_id", "_doc")
    rows = docs.select("doc_id", "text").join(ranges, F.col("doc_id") == F.col("_doc"), "left").select("doc_id", "text", "ranges")

    def cut(batches):
        for piece in pieces(batches, limit=PIECE):
            total, removed, kept = [], [], []
            for text, found in zip(piece.column("text"), piece.column("ranges"), strict=True):
                parts = (text.as_py() or "").encode().split()
                total.append(len(parts))
                if spans := found.as_py():
                    change = np.zeros(len(parts) + 1, np.int64)
                    np.add.at(change, [s["begin"] for s in spans], 1)
                    np.add.at(change, [s["end"] for s in spans], -1)
                    parts = [parts[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                removed.append(total[-1] - len(parts))
                kept.append(b" ".join(parts).decode())
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, kept string")
