"""Text scores by prediction by partial matching over byte contexts.

The model is a trie of byte contexts up to ``ORDER`` bytes. A symbol is
predicted by the longest known context; if it has not followed that context, an
escape is paid and the next shorter context predicts it among the symbols that
are still possible.

Every chunk of documents sends its distinct n-grams and their counts to the part
of the model that holds all n-grams with the same last bytes before the symbol.
There all longer contexts are complete, so one pass finds the probabilities and
sends them back to the chunks. Only the counts of short n-grams are known everywhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlens.llm.hashing import mixed, pieces, text_bytes, words
from barlens.session import freed_shuffles

ORDER = 5
SHORT = 2  # the longest contexts whose counts are sent to every task: at most 2 ** 24 n-grams, far fewer in real text
START, END = 0xFE, 0xFF  # bytes that no UTF-8 text holds
CHUNK_BYTES = 16 << 20
PIECE = 2 << 20
LAST_WORD = 1 << 63  # the code of the token that ends a text


def byte_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code of every byte with the ``ORDER`` bytes before it, an end symbol per text included, and each text's offset."""
    raw, offsets = text_bytes(texts)
    size = np.diff(offsets)
    padded = np.full(len(raw) + len(size) * (ORDER + 1), START, np.uint64)
    text = np.repeat(np.arange(len(size)), size)
    padded[np.arange(len(raw)) + text * (ORDER + 1) + ORDER] = raw
    ends = offsets[1:] + np.arange(len(size)) * (ORDER + 1) + ORDER
    padded[ends] = END
    codes = np.zeros(max(len(padded) - ORDER, 0), np.uint64)
    for i in range(ORDER + 1):
        codes = codes << np.uint64(8) | padded[i : len(padded) - ORDER + i]
    first = np.concatenate(([0], np.cumsum(size + 1)))
    return codes[np.arange(first[-1]) + np.repeat(np.arange(len(size)) * ORDER, size + 1)], first


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A code of every lower-cased word and one of each text's end, all above the byte codes, and each text's offset."""
    hashes, first = words(texts, lower=True)
    hashes = hashes | np.uint64(LAST_WORD)
    return np.insert(hashes, first[1:], np.uint64(LAST_WORD)), first + np.arange(len(first))


def distinct_codes(batches, find=(byte_codes, word_codes)) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes of the texts, ascending, and how often they occur in those with ``train``."""
    found = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for piece in pieces(batches, limit=PIECE):
        for train in (True, False):
            texts = piece.filter(pc.equal(piece.column("train"), train)).column("text")
            for codes in (f(texts)[0] for f in find if len(texts)):
                keys, n = np.unique(codes, return_counts=True)
                found[0].append(keys)
                found[1].append(n * train)
    keys, at = np.unique(np.concatenate(found[0]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate(found[1]), len(keys)).astype(np.int64)


def _last(codes: np.ndarray, order: int) -> np.ndarray:
    """The last ``order`` + 1 bytes of the codes."""
    return codes & np.uint64((1 << 8 * (order + 1)) - 1)


def short_counts(rows: DataFrame) -> tuple[np.ndarray, np.ndarray, int, int]:
    """The n-grams of the order ``SHORT`` and their counts, then the number of words and of distinct ones, all in the texts with ``train``."""

    def short_codes(texts):
        return _last(byte_codes(texts)[0], SHORT), None

    def count(batches):
        keys, n = distinct_codes(batches, (short_codes, word_codes))
        for at in range(0, len(keys), 1 << 16):
            yield pa.RecordBatch.from_arrays([pa.array(keys[at : at + (1 << 16)].view(np.int64)), pa.array(n[at : at + (1 << 16)])], ["code", "n"])

    counts = rows.select("text", "train").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    with freed_shuffles(rows.sparkSession):
        table = counts.groupBy(F.greatest("code", F.lit(-1)).alias("code")).agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("kinds")).toArrow()
    code, n, kinds = (table.column(c).to_numpy() for c in ("code", "n", "kinds"))
    order = np.argsort(code)[(code < 0).sum() :]
    return code[order].view(np.uint64), n[order], int(n[code < 0].sum()), int(kinds[code < 0].sum())


def context_counts(codes: np.ndarray, counts: np.ndarray, order: int, shorter: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each code how often its n-gram of the order occurs, then ``total``, ``kinds`` and ``lower`` of the context in it.

    ``kinds`` is the number of different symbols seen after the context, and
    ``lower`` what the next shorter context counts for these symbols: the part
    of its predictions that an escape excludes. ``shorter`` is the count of each
    code's n-gram of the order before. All codes with the same context must be there.
    """
    grams, first, at = np.unique(_last(codes, order), return_index=True, return_inverse=True)
    n = np.bincount(at, counts, len(grams))
    new = np.diff(grams >> np.uint64(8), prepend=np.uint64(2**64 - 1)) != 0
    start, context = np.flatnonzero(new), (np.cumsum(new) - 1)[at]
    seen = (n > 0).astype(float)
    return n[at], *(np.add.reduceat(x, start)[context] for x in (n, seen, seen * shorter[first]))


def _predicted(value: np.ndarray, n: np.ndarray, total: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """The log10 probability of symbols seen ``n`` times after a context; ``value`` is that after an escape."""
    total = np.maximum(total, 0.5)
    escape = np.where(kinds > 0, np.log10(np.maximum(kinds, 0.5) * 0.5 / total), 0.0)
    return np.where(n > 0, np.log10(np.maximum(n - 0.5, 0.5) / total), escape + value)


def longer_contexts(codes: np.ndarray, counts: np.ndarray, orders: range, value: np.ndarray, known: tuple[np.ndarray, ...]) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Go on from the order before ``orders`` to their last: what an escape from it leads to, and its ``n``, ``total`` and ``kinds``.

    A context of T symbols of q kinds gives a symbol seen n times (n - 1/2) / T
    and an escape q / 2T. After an escape the counts and the kinds of the
    excluded symbols are subtracted first.
    """
    for order in orders:
        n, total, kinds = known
        *known, lower = context_counts(codes, counts, order, n)
        value = _predicted(value, n, total - lower, kinds - known[2])
    return value, tuple(known)


def score_texts(docs: DataFrame, train: Column) -> DataFrame:
    """``(doc_id, train, n_tokens, n_known, train_tokens, base_score, score)`` of every row.

    The model learns from the rows where ``train`` is true. ``score`` is its
    log10 probability of the whole text and its end. ``base_score`` is that of
    a smoothed count of single words, as a yardstick. A null text is empty: it
    has only its end. Without rows to learn from all symbols are equally likely.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // CHUNK_BYTES
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int")
    rows = docs.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias("train")).withColumn("chunk", chunk)
    grams, counts, n_words, kinds = short_counts(rows)
    *known, _ = context_counts(grams, counts, 0, np.zeros(len(grams))) if len(grams) else [np.zeros(0)] * 4
    value = -np.log10(np.maximum(1, 256 - known[2]))  # below order 0 all symbols without a count are equally likely
    value, known = longer_contexts(grams, counts, range(1, SHORT + 1), value, tuple(known)) if len(grams) else (value, known)
    short = docs.sparkSession.sparkContext.broadcast((grams, value, *known))

    def need(key, texts):
        keys, n = distinct_codes(texts.to_batches())
        word = keys >= LAST_WORD
        part = mixed(np.where(word, keys, _last(keys >> np.uint64(8), SHORT))) % np.uint64(parts) + word * np.uint64(parts)
        order = np.argsort(part, kind="stable")
        found, size = np.unique(part, return_counts=True)
        ends = pa.array(np.concatenate(([0], np.cumsum(size))).astype(np.int32))
        lists = [pa.ListArray.from_arrays(ends, pa.array(x[order])) for x in (keys.view(np.int64), n)]
        return pa.table([pa.array(np.full(len(found), key[0].as_py(), np.int32)), pa.array(found.astype(np.int32)), *lists], ["chunk", "part", "codes", "n"])

    def predict(key, needed):
        lists = needed.column("codes").combine_chunks()
        codes, at = np.unique(lists.flatten().to_numpy().view(np.uint64), return_inverse=True)
        value = counts = np.bincount(at, needed.column("n").combine_chunks().flatten().to_numpy(), len(codes))
        if key[0].as_py() < parts:
            grams, *table = short.value
            place = np.searchsorted(grams, _last(codes, SHORT))
            value, *known = (x[place] for x in table)
            value, known = longer_contexts(codes, counts, range(SHORT + 1, ORDER + 1), value, tuple(known))
            value = _predicted(value, *known)
        sizes = pc.list_value_length(lists).to_numpy()
        ends = pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32))
        return pa.table([needed.column("chunk"), lists, pa.ListArray.from_arrays(ends, pa.array(value[at]))], ["chunk", "codes", "value"])

    needed = rows.groupBy("chunk").applyInArrow(need, "chunk int, part int, codes array<long>, n array<long>")
    wanted = needed.groupBy("part").applyInArrow(predict, "chunk int, codes array<long>, value array<double>")

    def score(key, texts, model):
        codes, value = (pc.list_flatten(model.column(c)).to_numpy() for c in ("codes", "value"))
        order = np.argsort(codes.view(np.uint64))
        codes, value = codes.view(np.uint64)[order], value[order]
        base = np.log10((np.where(codes >= LAST_WORD, value, 0) + 0.5) / (n_words + 0.5 * (kinds + 1)))
        out = []
        for piece in pieces(texts.to_batches(), limit=PIECE):
            grams, first = byte_codes(piece.column("text"))
            tokens, word_first = word_codes(piece.column("text"))
            at = np.searchsorted(codes, tokens)
            text, token_text = (np.repeat(np.arange(len(f) - 1), np.diff(f)) for f in (first, word_first))
            order = np.argsort(grams)  # neighbours are found faster in a large table
            rows = piece.num_rows
            out.append(pa.RecordBatch.from_arrays([
                piece.column("doc_id"), piece.column("train"), pa.array(np.diff(word_first)),
                pa.array(np.bincount(token_text, value[at] > 0, rows).astype(np.int64)), pa.array(np.full(rows, n_words)),
                pa.array(np.bincount(token_text, base[at], rows)),
                pa.array(np.bincount(text[order], value[np.searchsorted(codes, grams[order])], rows)),
            ], names))
        return pa.Table.from_batches(out)

    names = ["doc_id", "train", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return rows.groupBy("chunk").cogroup(wanted.groupBy("chunk")).applyInArrow(score, schema)
