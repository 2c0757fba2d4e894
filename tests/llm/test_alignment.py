"""Aligned tokens against token-by-token Python. All texts here are made up for the test."""

import os
import random
from collections import Counter, defaultdict

import pyarrow as pa

from barlens.llm import alignment

SCHEMA = "doc_id long, text string, chunk string, `a.b` string"
FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def tokenizers():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=FILES[1])


def expected(texts):
    a, b = tokenizers()
    with open(FILES[0], encoding="utf-8") as source:
        tables = alignment.byte_level_tokens(source.read()), alignment.piece_tokens(b)
    rows, pairs = {}, Counter()
    for i, text in texts.items():
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        if any(b"".join(t[x] for x in side) != (" " + (text or "")).encode() for t, side in zip(tables, ids, strict=True)):
            ids = ([], [])
        ends = []
        for table, side in zip(tables, ids, strict=True):
            at, found = 0, {}
            for x in side:
                at += len(table[x])
                found[at] = x
            ends.append(found)
        common = sorted(ends[0].keys() & ends[1].keys())
        links = [(ends[0][e], ends[1][e]) for e in common]
        pairs.update(links)
        groups = ["|".join(",".join(str(x) for e, x in side.items() if low < e <= high) for side in ends) for low, high in zip([0, *common], common, strict=False)]
        rows[i] = len(ids[0]), len(ids[1]), len(common), links, ";".join(groups)
    most = defaultdict(int)
    for (_, y), n in pairs.items():
        most[y] = max(most[y], n)
    return {i: (n_a, n_b, n, len(links), sum(pairs[x] == most[x[1]] for x in links), sum(pairs[x] for x in links), groups)
            for i, (n_a, n_b, n, links, groups) in rows.items()}


def test_links_and_groups(spark, monkeypatch):
    rng = random.Random(9)
    signs = [*"abcdeABC .,'!?0123\n\t", "  ", " the", " and", "ing", "é", "日本", "▁", "ﬁ", "👍🏽", " ", "　", "<|endoftext|>", "<s>", "\0", "\x1c"]
    texts = ["".join(rng.choices(signs, k=rng.choice([1, 3, 20, 200]))) for _ in range(300)]
    texts += ["".join(rng.choices(signs[:24], k=60)) for _ in range(200)]
    texts += [None, "", " ", "  a", "a ", "the cat's mat", "the cat's mat", "x" * 500, "word " * 400, " \n a b"]
    texts = dict(enumerate(texts))
    monkeypatch.setattr(alignment, "PIECE", 4000)  # many pieces and chunks
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in texts.items()], SCHEMA).repartition(2)
    got = alignment.weigh_links(alignment.align_texts(docs, *FILES)).collect()
    want = expected(texts)
    assert sum(row[0] > 0 for row in want.values()) > 200
    assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in got} == want


def test_tokens_without_bytes_are_linked_in_order():
    a = pa.table({"key": [2, 5, 5, 9, 12], "a": [10, 11, 12, 13, 14]})
    b = pa.table({"key": [1, 5, 5, 12], "b": [20, 21, 22, 23]})
    key, pairs = alignment.link_tokens(a, b)
    assert key.tolist() == [5, 5, 5, 5, 12]
    assert [(x >> 32, x & (1 << 32) - 1) for x in pairs.tolist()] == [(11, 21), (11, 22), (12, 21), (12, 22), (14, 23)]


def test_no_tokens_at_all(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert alignment.weigh_links(alignment.align_texts(none, *FILES)).count() == 0
    blank = spark.createDataFrame([(1, None, None, None), (1, "", None, None)], SCHEMA)
    assert [tuple(r)[1:] for r in alignment.weigh_links(alignment.align_texts(blank, *FILES)).collect()] == [(0, 0, 0, 0, "", 0, 0)] * 2
