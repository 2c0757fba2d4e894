"""Search for benchmark items in training documents.

The items stand in a BM25 inverted index whose posting lists are cut into
blocks with their largest impact. Every passage of every document is a query;
block-max WAND finds all items above the score threshold and skips blocks that
cannot reach it. What it finds is then verified by the word overlap with both
the item's question and its answer, or with nearly the whole item: one altered
word can spoil all triples of a short answer.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from math import log

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlens.llm.graph import saved
from barlens.llm.hashing import pieces, words

K1, B = 1.2, 0.75
MIN_SCORE = 0.5  # of the score that the item itself gets
MIN_OVERLAP = 0.5  # of the word triples of the question, and of the answer
MIN_WHOLE = 0.75  # of the word triples of the whole item, if the answer differs
TRIPLE = 3
BLOCK = 16  # items in a block of a posting list
INDEX_BYTES = 32 << 20  # benchmark text in one broadcast index; more items are searched in turns


def question_and_answer(text: str) -> tuple[str, str]:
    """The last sentence or line of an item is its answer; one of a single sentence is cut in half."""
    parts = [p for p in re.split(r"(?<=[.!?])\s+|\n+", text.strip()) if p.strip()]
    if len(parts) < 2:
        parts = text.split()
        return " ".join(parts[: len(parts) // 2]), " ".join(parts[len(parts) // 2 :])
    return " ".join(parts[:-1]), parts[-1]


def hashed(text: str) -> list[int]:
    return words(pa.array([text]), lower=True)[0].tolist()


def triples(terms: list[int]) -> set[tuple[int, ...]]:
    """All runs of three words, or the whole of a shorter text."""
    n = min(TRIPLE, len(terms))
    return {tuple(terms[i : i + n]) for i in range(len(terms) - n + 1)} if n else set()


@dataclass
class ItemStatistics:
    """What the scores take from all items, however many indexes hold them."""

    items: int
    words: int
    longest: int
    frequency: Mapping[int, int]  # items with each term


class ItemIndex:
    """An inverted index of benchmark items; an item's impacts add up to 1.

    ``known`` has the statistics of all items if these are only some of them.
    """

    def __init__(self, items: list[tuple[int, str]], known: ItemStatistics | None = None):
        self.ids, self.parts, bags = [], [], []
        for item, text in sorted({(i, t) for i, t in items if i is not None and t and hashed(t)}):
            self.ids.append(item)
            self.parts.append([triples(hashed(x)) for x in (*question_and_answer(text), text)])
            bags.append(Counter(hashed(text)))
        sizes = [sum(bag.values()) for bag in bags]
        known = known or ItemStatistics(len(bags), sum(sizes), max(sizes, default=0), Counter(t for bag in bags for t in bag))
        df, mean, self.longest = known.frequency, known.words / max(1, known.items), known.longest
        self.postings: dict[int, list[tuple[int, float]]] = defaultdict(list)
        needed = set()
        for number, bag in enumerate(bags):
            norm = K1 * (1 - B + B * sizes[number] / mean)
            impact = {t: log(1 + (known.items - df[t] + 0.5) / (df[t] + 0.5)) * n * (K1 + 1) / (n + norm) for t, n in bag.items()}
            total, rest = sum(impact.values()), 0.0
            for t in sorted(impact, key=lambda t: (-df[t], t)):
                self.postings[t].append((number, impact[t] / total))
                rest += impact[t] / total
                if rest >= MIN_SCORE / 2:
                    needed.add(t)
        # A passage above the threshold holds at least half of it in these terms.
        self.needed = np.array(sorted(needed), np.uint64)
        lists = [self.postings[t] for t in self.needed.tolist()]
        self.first = np.cumsum([0, *map(len, lists)])
        self.numbers = np.array([i for rows in lists for i, _ in rows], np.int64)
        self.impacts = np.array([w for rows in lists for _, w in rows], np.float64)
        self.blocks = {t: [(rows[at][0], rows[min(at + BLOCK, len(rows)) - 1][0], max(i for _, i in rows[at : at + BLOCK]))
                           for at in range(0, len(rows), BLOCK)] for t, rows in self.postings.items()}
        self.most = {t: max(b[2] for b in blocks) for t, blocks in self.blocks.items()}

    def search(self, terms: set[int], threshold: float = MIN_SCORE) -> list[tuple[int, float]]:
        """All items whose impacts for the terms add up to the threshold, by block-max WAND."""
        lists = [[0, t, self.postings[t]] for t in sorted(terms & self.postings.keys())]
        out = []
        while True:
            lists = sorted((x for x in lists if x[0] < len(x[2])), key=lambda x: x[2][x[0]][0])
            bound = 0.0
            for pivot, (at, term, rows) in enumerate(lists):
                bound += self.most[term]
                if bound >= threshold - 1e-9:
                    break
            else:
                return out
            item = lists[pivot][2][lists[pivot][0]][0]
            while pivot + 1 < len(lists) and lists[pivot + 1][2][lists[pivot + 1][0]][0] == item:
                pivot += 1
            near, skip = 0.0, lists[pivot + 1][2][lists[pivot + 1][0]][0] if pivot + 1 < len(lists) else len(self.ids)
            for at, term, rows in lists[: pivot + 1]:
                block = next((b for b in self.blocks[term][at // BLOCK :] if b[1] >= item), None)
                if block and block[0] <= item:
                    near += block[2]
                    skip = min(skip, block[1] + 1)
                elif block:
                    skip = min(skip, block[0])
            if near >= threshold - 1e-9:
                score, skip = 0.0, item + 1
                for x in lists[: pivot + 1]:
                    while x[0] < len(x[2]) and x[2][x[0]][0] < item:
                        x[0] += 1
                    if x[0] < len(x[2]) and x[2][x[0]][0] == item:
                        score += x[2][x[0]][1]
                if score >= threshold - 1e-9:
                    out.append((item, score))
            for x in lists[: pivot + 1]:
                while x[0] < len(x[2]) and x[2][x[0]][0] < skip:
                    x[0] += 1

    def promising(self, hashes: np.ndarray, half: np.ndarray) -> np.ndarray:
        """The passages (by their first half) in which the rarer terms of some item are frequent enough.

        ``half`` has the number of the half passage of each word, over all texts.
        """
        if not len(self.needed) or not len(hashes):
            return np.zeros(0, np.int64)
        term = np.minimum(np.searchsorted(self.needed, hashes), len(self.needed) - 1)
        hits = np.flatnonzero(self.needed[term] == hashes)
        pairs = np.unique(half[hits] * len(self.needed) + term[hits])
        place, term = np.divmod(pairs, len(self.needed))
        n = self.first[term + 1] - self.first[term]
        at = np.arange(n.sum()) + np.repeat(self.first[term] - (np.cumsum(n) - n), n)
        place = np.repeat(place, n)
        both = np.concatenate((place, place - 1)) * len(self.ids) + np.tile(self.numbers[at], 2)
        keys, group = np.unique(both, return_inverse=True)
        mass = np.bincount(group, np.tile(self.impacts[at], 2))
        return np.unique(keys[mass >= MIN_SCORE / 2 - 1e-9] // len(self.ids))

    def overlaps(self, item: int, passage: list[int]) -> tuple[float, float, float]:
        """The shares of the question's, the answer's and the whole item's word triples in the passage."""
        held = {n: {tuple(passage[i : i + n]) for i in range(len(passage) - n + 1)} for n in range(1, TRIPLE + 1)}
        shares = [sum(x in held[len(x)] for x in part) / len(part) if part else 1.0 for part in self.parts[item]]
        return shares[0], shares[1], shares[2]


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, item_id, score, question_overlap, answer_overlap)`` of every item found in a document.

    A passage has twice as many words as the longest item and starts half a
    passage after the one before, so each item lies within a passage. The best
    passage counts. Items and documents without id or text are ignored, and a
    repeated row of an item counts once. Items beyond one index are searched in
    turns, with scores by the statistics of all of them.
    """
    items = items.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select("item_id", "text")
    turns = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // INDEX_BYTES
    if turns == 1:
        return _search(docs, items, None)
    terms = saved(item_terms(items))
    frequency = terms.groupBy("term").agg(F.count("*").alias("items"))
    sizes = terms.groupBy("item_id", "text_id").agg(F.sum("n").alias("n")).agg(F.count("*"), F.sum("n"), F.max("n")).first()
    found = []
    for turn in range(turns):
        part = F.pmod(F.col("text_id"), F.lit(turns)) == turn
        own = terms.where(part).select("term").distinct().join(frequency, "term").toArrow()  # at most INDEX_BYTES of terms
        df = dict(zip(own.column("term").to_numpy().view(np.uint64).tolist(), own.column("items").to_pylist(), strict=True))
        rows = items.withColumn("text_id", F.xxhash64("item_id", "text")).where(part).select("item_id", "text")
        found.append(_search(docs, rows, ItemStatistics(*(int(n or 0) for n in sizes), df)))
    return reduce(DataFrame.union, found)


def item_terms(items: DataFrame) -> DataFrame:
    """``(item_id, text_id, term, n)``: how often each item has each of its terms; a repeated row counts once."""

    def count(batches):
        for piece in pieces(batches):
            hashes, first = words(piece.column("text"), lower=True)
            for i in range(piece.num_rows):
                found, n = np.unique(hashes[first[i] : first[i + 1]], return_counts=True)
                same = [pa.array([piece.column(c)[i].as_py()] * len(n), pa.int64()) for c in ("item_id", "text_id")]
                yield pa.RecordBatch.from_arrays([*same, pa.array(found.view(np.int64)), pa.array(n)], ["item_id", "text_id", "term", "n"])

    rows = items.distinct().select(F.col("item_id").cast("long"), F.xxhash64("item_id", "text").alias("text_id"), "text")
    return rows.mapInArrow(count, "item_id long, text_id long, term long, n long")


def _search(docs: DataFrame, items: DataFrame, known: ItemStatistics | None) -> DataFrame:
    index = ItemIndex([tuple(r) for r in items.collect()], known)
    shared = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(index))  # with its class, which executors lack

    def search(batches):
        index = cloudpickle.loads(shared.value)
        half = max(1, index.longest)
        for piece in pieces(batches):
            hashes, first = words(piece.column("text"), lower=True)
            size = np.diff(first)
            doc = np.repeat(np.arange(len(size)), size)
            halves = np.cumsum(-(-size // half)) - -(-size // half)  # before each text
            place = halves[doc] + (np.arange(len(hashes)) - first[doc]) // half
            best: dict[tuple[int, int], tuple] = {}
            for at in index.promising(hashes, place).tolist():
                start = int(np.searchsorted(place, at))
                if start == len(place) or place[start] != at:
                    continue  # the half before the first of all texts
                text = int(doc[start])
                passage = hashes[start : min(start + 2 * half, first[text + 1])].tolist()
                for item, score in index.search(set(passage)):
                    *shares, whole = index.overlaps(item, passage)
                    if min(shares) >= MIN_OVERLAP or whole >= MIN_WHOLE:
                        best[text, item] = max(best.get((text, item), (0.0,)), (min(1.0, score), *shares))
            ids = piece.column("doc_id")
            yield pa.RecordBatch.from_arrays([
                ids.take(pa.array([d for d, _ in best], pa.int64())), pa.array([index.ids[i] for _, i in best], pa.int64()),
                *(pa.array([x[i] for x in best.values()], pa.float64()) for i in range(3)),
            ], ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text")
    return rows.mapInArrow(search, f"doc_id {kind}, item_id long, score double, question_overlap double, answer_overlap double")
