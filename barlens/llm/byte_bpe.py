"""Byte-level BPE encoding and decoding with character offsets.

The ``tokenizers`` library encodes Arrow batches. Byte-level vocabularies
write each byte as one printable character, so a token may end inside a
character; decoding therefore joins the bytes of all tokens before it reads
them as UTF-8.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barlens.llm.hashing import pieces

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WHITE = [chr(i) for i in range(0x3001) if chr(i).isspace()]
PIECE = 1 << 20  # bytes of text whose distinct parts are encoded once
BATCH = 1 << 14  # parts or tokens that are held as objects or long indexes at once
DECODED = "n_tokens long, packed binary, bytes binary"

Steps = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to ids from a rank file on the driver (lines of ``base64 rank``)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def build_tokenizer(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
    """A tokenizer that merges the neighbours whose joint token has the lowest rank."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    char = byte_characters()
    name = {token: "".join(char[b] for b in token) for token in ranks}
    merges = []
    for token, _ in sorted(ranks.items(), key=lambda x: x[1]):
        halves = [(token[:i], token[i:]) for i in range(1, len(token))]
        merges += [(name[a], name[b]) for a, b in halves if a in ranks and b in ranks]
    out = Tokenizer(models.BPE({name[t]: r for t, r in ranks.items()}, merges, ignore_merges=True))
    out.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(pattern), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return out


def _encoder(spark: SparkSession, ranks: dict[bytes, int], offsets: bool) -> Steps:
    """The step from batches of ``(doc_id, text)`` to batches of ids."""
    table = spark.sparkContext.broadcast(build_tokenizer(ranks).to_str())

    def encode(batches):
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(table.value)
        for piece in pieces(batches, limit=PIECE):
            columns = [piece.column("doc_id"), *encode_piece(tokenizer, [t or "" for t in piece.column("text").to_pylist()], offsets)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "starts", "ends"][: len(columns)])

    return encode


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], offsets: bool = True) -> DataFrame:
    """``(doc_id, ids, starts, ends)`` of every row, for its whole text.

    ``starts`` and ``ends`` are character positions; tokens that share a
    character have the same or overlapping spans. They are left out where
    ``offsets`` is false. A null or empty text has no tokens. Strings of
    special tokens are encoded as ordinary text.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, ids array<int>" + ", starts array<int>, ends array<int>" * offsets
    return docs.select("doc_id", "text").mapInArrow(_encoder(docs.sparkSession, ranks, offsets), schema)


def cut_words(text: str) -> list[str]:
    """The text cut before each single space that stands between two words."""
    near = [c for c in WHITE if c in text]
    if "\0" in text or text[:1] == " " or text[-1:] == " " or any(f"{c} " in text or f" {c}" in text for c in near):
        return re.split(r"(?<=\S)(?= \S)", text)
    return text.replace(" ", "\0 ").split("\0")


def encode_piece(tokenizer, texts: list[str], offsets: bool) -> list[pa.Array]:
    """The ids of each text, and the character offsets if asked for.

    Texts are cut before each single space between two words, where the split
    pattern always starts a new match. Each distinct part is encoded once.
    """
    parts = [cut_words(t) for t in texts]
    index: dict[str, int] = {}
    code = np.array([index.setdefault(x, len(index)) for row in parts for x in row], np.int64)
    encode = tokenizer.encode_batch if offsets else tokenizer.encode_batch_fast
    distinct = list(index)
    sizes, ids, spans = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros((0, 2), np.int64)]
    for i in range(0, len(distinct), BATCH):
        found = encode(distinct[i : i + BATCH], add_special_tokens=False)
        sizes.append(np.array([len(e) for e in found], np.int64))
        ids.append(np.fromiter(chain.from_iterable(e.ids for e in found), np.int32))
        if offsets:
            spans.append(np.array([s for e in found for s in e.offsets], np.int64).reshape(-1, 2))
    size = np.concatenate(sizes)
    first = np.cumsum(size) - size
    n = size[code]
    at = np.arange(n.sum()) + np.repeat(first[code] - (np.cumsum(n) - n), n)
    ends = np.concatenate(([0], np.cumsum(n)))[np.cumsum([0, *map(len, parts)])].astype(np.int32)
    flat = [np.concatenate(ids)[at]]
    if offsets:
        long = np.array([len(x) for x in index], np.int64)[code]
        text_start = np.repeat(np.cumsum([0, *map(len, texts)])[:-1], [len(p) for p in parts])
        start = np.repeat(np.cumsum(long) - long - text_start, n)
        span = np.concatenate(spans)[at]
        flat += [(span[:, i] + start).astype(np.int32) for i in (0, 1)]
    return [pa.ListArray.from_arrays(pa.array(ends), pa.array(x)) for x in flat]


def _decoder(spark: SparkSession, ranks: dict[bytes, int]) -> Steps:
    """The step from batches of ids to batches of packed ids and decoded bytes."""
    longest = max(ranks.values(), default=-1) + 1
    table = [b""] * longest
    for token, rank in ranks.items():
        table[rank] = token
    shared = spark.sparkContext.broadcast(table)
    block = BATCH

    def decode(batches):
        size = np.array([len(x) for x in shared.value], np.int64)
        first, flat = np.cumsum(size) - size, np.frombuffer(b"".join(shared.value), np.uint8)
        for batch in batches:
            for at in range(0, batch.num_rows, 32):
                part = batch.slice(at, 32)
                n = pa.compute.list_value_length(part.column("ids")).fill_null(0).to_numpy().astype(np.int64)
                ids = part.column("ids").flatten().to_numpy()
                if len(ids) and (ids.min() < 0 or not size[ids].all()):
                    raise ValueError("an id is not in the vocabulary")
                ends = np.concatenate(([0], np.cumsum(size[ids])))
                text = np.empty(ends[-1], np.uint8)
                for i in range(0, len(ids), block):
                    one, start = ids[i : i + block], ends[i : i + block + 1]
                    text[start[0] : start[-1]] = flat[np.arange(start[0], start[-1]) + np.repeat(first[one] - start[: len(one)], size[one])]
                places = np.concatenate(([0], np.cumsum(n)))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(n), _binary(ids.astype("<u4").view(np.uint8), places * 4), _binary(text, ends[places]),
                ], ["doc_id", "n_tokens", "packed", "bytes"])

    return decode


def decode_ids(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``(doc_id, n_tokens, packed, bytes)`` of every row of ``ids``.

    ``packed`` holds the ids as little-endian unsigned 32-bit integers, the
    form in which training shards store them. ``bytes`` is the decoded text:
    it is joined over all tokens, so characters that were split between tokens
    are whole again. Null ids count as none; an id outside the vocabulary is
    an error.
    """
    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "ids").mapInArrow(_decoder(tokens.sparkSession, ranks), f"doc_id {kind}, {DECODED}")


def encode_and_decode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """What ``decode_ids`` returns for the ids of ``encode_texts``, with both steps in one Python worker.

    Apart, they need two workers for each core at the same time.
    """
    encode, decode = _encoder(docs.sparkSession, ranks, False), _decoder(docs.sparkSession, ranks)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(lambda batches: decode(encode(batches)), f"doc_id {kind}, {DECODED}")


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column of consecutive slices of ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(pa.binary())
