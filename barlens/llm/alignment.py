"""Alignment of two tokenizers' tokens over the same texts.

A byte-level vocabulary (A) and a sentencepiece model (B) cover the same bytes,
so tokens correspond where they end at the same byte. Each task works on Arrow
arrays: token lists are flattened with the index of their text, running sums of
the tokens' bytes give each token's end, and a merge by text and end finds the
links. Links are counted by text with ``group_by``; Spark merges the counts
of the corpus. Each chunk of texts then gets the counts of its own pairs only.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlens.llm.byte_bpe import byte_characters, cut_words
from barlens.llm.graph import saved
from barlens.llm.hashing import pieces

PIECE = 2 << 20  # bytes of text aligned at once
CHUNK = 8  # pieces of one chunk

_B = (1 << 32) - 1  # the bits of a pair that hold the id of B
_END = 40  # bits of a key that hold the end


def byte_level_tokens(source: str) -> list[bytes]:
    """The bytes of each id of a byte-level tokenizer, given as its JSON text."""
    byte = {c: b for b, c in enumerate(byte_characters())}
    vocab = json.loads(source)["model"]["vocab"]
    out = [b""] * (1 + max(vocab.values()))
    for name, i in vocab.items():
        out[i] = bytes(byte[c] for c in name) if all(c in byte for c in name) else name.encode()
    return out


def piece_tokens(model) -> list[bytes]:
    """The bytes of each id of a sentencepiece model."""
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(n[3:-1], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]


def _lists(found: list[list[int]], code: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """The ids of each text, whose parts up to ``ends`` have the numbers ``code`` in ``found``."""
    size = np.array([len(x) for x in found], np.int64)
    flat = np.fromiter((i for x in found for i in x), np.int32, size.sum())
    n = size[code]
    at = np.arange(n.sum()) + np.repeat((np.cumsum(size) - size)[code] - (np.cumsum(n) - n), n)
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(n)))[ends].astype(np.int32)), pa.array(flat[at]))


def encode_both(a, b, texts: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
    """The ids of a space and each text by both tokenizers.

    Both start a new token before a single space between two words, so each
    distinct part between such spaces is encoded once.
    """
    parts = [[x[1:] if i else x for i, x in enumerate(cut_words(t))] if t else [] for t in texts]
    index: dict[str, int] = {}
    code = np.array([index.setdefault(x, len(index)) for row in parts for x in row], np.int64)
    ends = np.cumsum([0, *map(len, parts)])
    found = a.encode_batch_fast([f" {x}" for x in index], add_special_tokens=False)
    return _lists([e.ids for e in found], code, ends), _lists(b.encode(list(index), num_threads=1), code, ends)


def token_ends(lists: pa.ListArray, sizes: np.ndarray, name: str) -> pa.Table:
    """``(key, name)`` of every token: its text's number with the byte where it ends, and its id."""
    text, ids = pc.list_parent_indices(lists).to_numpy(), lists.flatten().to_numpy()
    total = np.concatenate(([0], np.cumsum(sizes[ids])))
    ends = total[1:] - total[lists.offsets.to_numpy()[:-1]][text]
    return pa.table({"key": text.astype(np.int64) << _END | ends, name: ids.astype(np.int64)})


def link_tokens(a: pa.Table, b: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The key of each link, ascending, and its pair of ids (A in the upper half). Both tables are in the order of their keys."""
    keys, other = (x.column("key").to_numpy() for x in (a, b))
    low = np.searchsorted(other, keys)
    n = np.searchsorted(other, keys, "right") - low
    at = np.arange(n.sum()) + np.repeat(low - (np.cumsum(n) - n), n)
    return np.repeat(keys, n), np.repeat(a.column("a").to_numpy(), n) << 32 | b.column("b").to_numpy()[at]


def group_texts(a: pa.Table, b: pa.Table, common: np.ndarray, texts: int, names: pa.Array) -> pa.Array:
    """The groups of each text as ``a1,a2|b1;a3|b2``. ``names`` has every number bare, then after ``,``, ``;`` and ``|``."""
    keys, order, shown = [], [], []
    for side, table in enumerate((a, b)):
        key, ids = table.column(0).to_numpy(), table.column(1).to_numpy()
        group = np.searchsorted(common, key)
        new = np.diff(group, prepend=-1) != 0
        first = np.diff(key >> _END, prepend=-1) != 0
        mark = np.where(new, 3 if side else np.where(first, 0, 2), 1)
        keys.append(key >> _END)
        order.append(2 * group + side)
        shown.append(mark * (len(names) // 4) + ids)
    ends = np.concatenate(([0], np.cumsum(np.bincount(np.concatenate(keys), minlength=texts))))
    words = names.take(pa.array(np.concatenate(shown)[np.argsort(np.concatenate(order), kind="stable")]))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), words), "")


def align_piece(a: pa.ListArray, b: pa.ListArray, bytes_a: pa.Array, bytes_b: pa.Array, names: pa.Array) -> list[pa.Array]:
    """``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups``, ``pairs`` and ``counts`` of texts that both tokenizers cover."""
    left, right = (token_ends(x, pc.binary_length(t).to_numpy().astype(np.int64), n) for x, t, n in ((a, bytes_a, "a"), (b, bytes_b, "b")))
    key, linked = link_tokens(left, right)
    common = key[np.diff(key, prepend=-1) != 0]
    pairs = pa.table({"text": key >> _END, "pair": linked})
    counted = pairs.group_by(["text", "pair"], use_threads=False).aggregate([([], "count_all")]).sort_by("text")
    ends = pa.array(np.searchsorted(counted.column("text").to_numpy(), np.arange(len(a) + 1)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(ends, pa.array(counted.column(c).to_numpy())) for c in ("pair", "count_all")]
    sizes = [pc.list_value_length(x).cast(pa.int64()) for x in (a, b)]
    per_text = [pa.array(np.bincount(x >> _END, minlength=len(a))) for x in (common, key)]
    return [*sizes, *per_text, group_texts(left, right, common, len(a), names), *lists]


def align_texts(docs: DataFrame, byte_level: str, piece_model: str) -> DataFrame:
    """The aligned tokens of every text by the tokenizers in the two files.

    Returns ``doc_id``, the numbers ``n_a`` and ``n_b`` of tokens, ``n_groups``
    and ``n_links``, ``groups`` as text, the distinct ``pairs`` of linked ids (A
    in the upper half) with their ``counts``, and the ``chunk`` of the text. A
    text that is null or empty, or that one of the tokenizers doesn't keep byte
    by byte, has no tokens. Strings of special tokens are plain text. Whole texts
    are aligned; a long one is alone in its piece. Repeated rows are kept.
    """
    context = docs.sparkSession.sparkContext
    with open(byte_level, encoding="utf-8") as source, open(piece_model, "rb") as model:
        shared = context.broadcast((source.read(), model.read()))
    columns = ["chunk", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "counts"]

    def align(batches):
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        source, model = shared.value
        a, b = Tokenizer.from_str(source), SentencePieceProcessor(model_proto=model)
        a.encode_special_tokens = True
        bytes_a, bytes_b = (pa.array(x, pa.binary()) for x in (byte_level_tokens(source), piece_tokens(b)))
        names = pa.array([f"{mark}{i}" for mark in ("", ",", ";", "|") for i in range(max(len(bytes_a), len(bytes_b)))])
        start = TaskContext.get().partitionId() << 32
        for number, piece in enumerate(pieces(batches, limit=PIECE)):
            texts = piece.column("text").fill_null("")
            ids = encode_both(a, b, texts.to_pylist())
            whole = pc.binary_join_element_wise(pa.scalar(b" "), texts.cast(pa.binary()), pa.scalar(b""))
            held = pc.greater(pc.binary_length(texts), 0)
            for lists, table in zip(ids, (bytes_a, bytes_b), strict=True):
                joined = pc.binary_join(pa.ListArray.from_arrays(lists.offsets, table.take(lists.flatten())), b"")
                held = pc.and_(held, pc.equal(joined, whole))
            found = align_piece(*(x.filter(held) for x in ids), bytes_a, bytes_b, names)
            rest = piece.column("doc_id").filter(pc.invert(held))
            none = [pa.array([empty] * len(rest), x.type) for x, empty in zip(found, [0, 0, 0, 0, "", [], []], strict=True)]
            for doc, values in ((piece.column("doc_id").filter(held), found), (rest, none)):
                chunk = pa.array(np.full(len(doc), start + number // CHUNK))
                yield pa.RecordBatch.from_arrays([chunk, doc, *values], columns)

    longs = "n_a long, n_b long, n_groups long, n_links long"
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(align, f"chunk long, doc_id {kind}, {longs}, groups string, pairs array<long>, counts array<long>")


def weigh_links(aligned: DataFrame) -> DataFrame:
    """The aligned texts with ``n_best`` and ``count_sum`` in place of their pairs.

    The count of a pair is the number of links between its ids in all texts.
    ``count_sum`` adds it up over the links of a text; ``n_best`` is the number
    of links whose pair has the highest count of its id of B.
    """
    aligned = saved(aligned)

    def count(batches):
        for batch in batches:
            rows = batch.column("pairs")
            chunk = batch.column("chunk").take(pc.list_parent_indices(rows))
            table = pa.table({"chunk": chunk, "pair": rows.flatten(), "n": batch.column("counts").flatten()})
            merged = table.group_by(["chunk", "pair"], use_threads=False).aggregate([("n", "sum")])
            yield from merged.select(["chunk", "pair", "n_sum"]).rename_columns(["chunk", "pair", "n"]).to_batches()

    partial = saved(aligned.select("chunk", "pairs", "counts").mapInArrow(count, "chunk long, pair long, n long"))
    total = partial.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("b", F.col("pair").bitwiseAND(F.lit(_B)))
    most = total.groupBy("b").agg(F.max("total").alias("most"))
    values = total.join(most, "b").select("pair", "total", (F.col("total") == F.col("most")).cast("long").alias("best"))
    wanted = partial.select("chunk", "pair").distinct().join(values, "pair").select("chunk", "pair", "total", "best")
    kept = [c for c in aligned.columns if c not in ("chunk", "pairs", "counts")]

    def weigh(key, texts, values):
        texts = texts.combine_chunks()
        rows = pa.chunked_array(texts.column("pairs")).combine_chunks() if texts.num_rows else pa.array([], pa.list_(pa.int64()))
        n = pa.chunked_array(texts.column("counts")).combine_chunks().flatten() if texts.num_rows else pa.array([], pa.int64())
        links = pa.table({"text": pc.list_parent_indices(rows).cast(pa.int64()), "pair": rows.flatten(), "n": n})
        links = links.join(values.select(["pair", "total", "best"]), "pair", join_type="inner", use_threads=False)
        sums = []
        for name in ("best", "total"):
            product = pc.multiply(links.column("n"), links.column(name))
            added = pa.table({"text": links.column("text"), "x": product}).group_by("text", use_threads=False).aggregate([("x", "sum")])
            whole = np.zeros(texts.num_rows, np.int64)
            whole[added.column("text").to_numpy()] = added.column("x_sum").to_numpy()
            sums.append(pa.array(whole))
        return pa.table([*texts.select(kept).columns, *sums], [*kept, "n_best", "count_sum"])

    schema = ", ".join(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in kept)
    return aligned.groupBy("chunk").cogroup(wanted.groupBy("chunk")).applyInArrow(weigh, f"{schema}, n_best long, count_sum long")
