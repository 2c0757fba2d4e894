"""Sketches and groups of near copies against plain Python. All texts here are made up for the test."""

import random

import numpy as np
import pyarrow as pa

from barlens.llm import near_copies as near

SCHEMA = "doc_id long, text string, `set` string, `a.b` string"


def shingles(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i : i + near.WORDS]) for i in range(max(1, len(words) - near.WORDS + 1))} if words else set()


def components(texts):
    sets, root = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= near.MIN_PERCENT * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {i: (len(s), top(i)) for i, s in sets.items()}


def altered(rng, words, n):
    words = list(words)
    for at in rng.sample(range(len(words)), n):
        words[at] = f"x{rng.random()}"
    return " ".join(words)


def test_components_equal_all_pairs(spark):
    rng = random.Random(3)
    pool = [f"w{i}" for i in range(400)] + ["É", "日本", "The"]
    texts = [" ".join(rng.choices(pool, k=rng.choice([1, 2, 3, 5, 6, 12, 90]))) for _ in range(90)]
    model = rng.choices(pool, k=100)
    texts += [altered(rng, model, rng.choice([0, 1, 3, 5, 6, 8, 12, 20])) for _ in range(160)]  # a group around one text
    for text in texts[:40]:
        texts.append(altered(rng, text.split(), 1))
    chain = rng.choices(pool, k=80)
    for i in range(12):  # each is near the one before only
        chain[i * 4] = f"y{i}"
        texts.append(" ".join(chain))
    texts += [texts[3], texts[3].upper(), None, "", " \t\n", "a", "A", "b a", "no " * 400, "x\x0by"]
    numbered = dict(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "s", None) for i, t in numbered.items()], SCHEMA).repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near.near_copies(docs).collect()}
    assert got == components(numbered)


def test_repeated_rows_and_an_empty_table(spark):
    rows = [(1, "a b c d", None, None)] * 2 + [(2, "a b c d", None, None), (None, "a b", None, None)]
    got = near.near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(r) for r in got) == [(1, 3, 1), (1, 3, 1), (2, 3, 1)]
    assert near.near_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_equal_bins_estimate_the_similarity():
    rng = random.Random(5)
    for size in (1, 4, 30, 2000):
        shared, own = [f"s{i}" for i in range(size)], [f"o{i}" for i in range(size // 4)]
        errors = []
        for _ in range(30):
            salt = str(rng.random())
            tokens = [near.shingle_sets(pa.array([w + salt for w in words]))[0] for words in (shared, shared + own)]
            bins = near.sketches(np.concatenate(tokens), np.cumsum([0, *map(len, tokens)]))
            assert (bins != 2**64 - 1).all()
            errors.append(np.mean(bins[0] == bins[1]) - size / (size + size // 4))
        assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.06
