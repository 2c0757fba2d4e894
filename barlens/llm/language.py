"""Language identification by bit-sliced Bloom filters of character n-grams.

Every slot of the filter holds one bit per language. The slots of an n-gram,
combined with AND, give all languages that contain it at once. A text takes
the language that contains most of its n-grams, after subtracting the hits
that the filter's false positives explain.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barlens.llm.hashing import mixed, pieces

UNKNOWN = "und"
SLOTS = 1 << 20
PROBES = 3
MIN_SHARE = 1e-5  # of a language's n-grams; bounds the n-grams kept for a language to 1 / MIN_SHARE
MIN_RELATIVE = 0.25  # of the n-gram's largest share in any language
WORD = 63  # languages in one filter word
PIECE_BYTES = 1 << 19  # text handled at once; each letter takes some 100 bytes on the way


@dataclass
class LanguageFilter:
    """Languages in bit order and the filter words of every slot."""

    languages: list[str]
    slots: np.ndarray  # (filter words, SLOTS)

    def false_positives(self) -> np.ndarray:
        """The chance that an n-gram not in a language seems to be in it."""
        fill = [np.mean((self.slots[i // WORD] >> np.uint64(i % WORD)) & np.uint64(1)) for i in range(len(self.languages))]
        return np.array(fill) ** PROBES


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all three-letter windows with a letter in the middle, and the offset of each text's first.

    Letters are lower case; everything else counts as a space.
    """
    lowered = [t.lower() for t in texts]
    points = np.frombuffer((" " + " ".join(lowered) + " ").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    letter = np.fromiter((chr(i).isalpha() for i in range(1 << 16)), bool, 1 << 16)
    is_letter = letter[np.minimum(points, 0xFFFF)]
    high = np.flatnonzero(points >= 1 << 16)
    if len(high):
        kinds, at = np.unique(points[high], return_inverse=True)
        is_letter[high] = np.array([chr(i).isalpha() for i in kinds.tolist()])[at]
    points = np.where(is_letter, points, np.uint64(32))
    middle = np.flatnonzero(is_letter[1:-1])
    codes = (points[:-2] << np.uint64(42) | points[1:-1] << np.uint64(21) | points[2:])[middle]
    starts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in lowered])))
    return codes, np.searchsorted(middle, starts)


def probe(codes: np.ndarray, i: int) -> np.ndarray:
    """The slot of each n-gram for probe ``i``."""
    return (mixed(codes + np.uint64(i << 60)) % np.uint64(SLOTS)).astype(np.int64)


def learn_filter(docs: DataFrame) -> LanguageFilter:
    """The filter learned from ``text`` and ``lang`` of all rows that have both.

    An n-gram belongs to a language if it makes up at least ``MIN_SHARE`` of
    the language's n-grams, and at least ``MIN_RELATIVE`` of its largest share
    in any language; a few mislabelled or quoting documents thus don't matter.
    """

    def count(batches):
        for piece in pieces(batches, limit=PIECE_BYTES):
            langs = np.array(piece.column("lang").to_pylist(), object)
            texts = np.array(piece.column("text").to_pylist(), object)
            for lang in sorted(set(langs)):
                codes, n = np.unique(trigrams(list(texts[langs == lang]))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(codes.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    rows = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    counts = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counts.join(totals, "lang").withColumn("share", F.col("n") / F.col("total"))
    shares = shares.where(F.col("share") >= MIN_SHARE)
    shares = shares.withColumn("most", F.max("share").over(Window.partitionBy("gram")))
    shares = shares.where(F.col("share") >= MIN_RELATIVE * F.col("most"))
    kept = shares.select("lang", "gram").toArrow()
    languages = sorted(set(kept.column("lang").to_pylist()))
    slots = np.zeros((max(1, -(-len(languages) // WORD)), SLOTS), np.uint64)
    bit = {lang: i for i, lang in enumerate(languages)}
    bits = np.array([bit[x] for x in kept.column("lang").to_pylist()], np.int64)
    codes = kept.column("gram").to_numpy().view(np.uint64)
    for i in range(PROBES):
        np.bitwise_or.at(slots, (bits // WORD, probe(codes, i)), np.uint64(1) << (bits % WORD).astype(np.uint64))
    return LanguageFilter(languages, slots)


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every row of ``docs``, judged by its whole text.

    ``score`` is the corrected share of the text's n-grams that the language
    contains. A null text, a text without letters or an empty model gives
    ``und`` and 0. Ties go to the first language in order.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.slots, model.false_positives()))

    def judge(batches):
        languages, slots, chance = shared.value
        for piece in pieces(batches, limit=PIECE_BYTES):
            codes, first = trigrams([t or "" for t in piece.column("text").to_pylist()])
            at = [probe(codes, i) for i in range(PROBES)]
            n = np.diff(first)
            held = np.zeros((len(languages), len(n)))
            for word in range(len(slots)):
                found = slots[word][at[0]]
                for x in at[1:]:
                    found &= slots[word][x]
                for i in range(word * WORD, min(len(languages), (word + 1) * WORD)):
                    sums = np.concatenate(([0], np.cumsum((found >> np.uint64(i % WORD)) & np.uint64(1))))
                    held[i] = sums[first[1:]].astype(float) - sums[first[:-1]]
            if languages:
                share = np.clip((held / np.maximum(n, 1) - chance[:, None]) / (1 - chance[:, None]), 0, 1)
                best = share.argmax(0)
                names = [languages[b] if k else UNKNOWN for b, k in zip(best, n, strict=True)]
                score = np.where(n > 0, share[best, np.arange(len(n))], 0.0)
            else:
                names, score = [UNKNOWN] * len(n), np.zeros(len(n))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {kind}, lang_pred string, score double")
