"""Merkle trees against a tree built by plain Python. All texts here are made up for the test."""

import hashlib

import pytest
from pyspark.sql import functions as F

from barlens.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, rank long, `node.item` string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def build(digests):
    """The root and each node's siblings, by whole levels."""
    proofs, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        runs = [digests[i : i + 3] for i in range(0, len(digests), 3)]
        for proof, place in zip(proofs, at, strict=True):
            run, own = runs[place // 3], place % 3
            proof.append(("".join(run[:own]), "".join(run[own + 1 :])))
        digests, at = [sha("".join(run)) for run in runs], [place // 3 for place in at]
    return digests[0], proofs


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[1], []).append(row)
    trees = [build([leaf(r) for r in group]) for group in groups.values()]
    root, above = build([t[0] for t in trees])
    return sorted((r[0] or -1, leaf(r), top, root, proof + way) for group, (top, proofs), way in zip(groups.values(), trees, above, strict=True)
                  for r, proof in zip(group, proofs, strict=True))


def made_rows(sizes):
    rows = []
    for source, n in sizes.items():
        for i in range(n):
            doc = len(rows) * 7 % 1009
            rows.append((doc, source, None if i % 4 else "en", i, [None, "", "a\nb", "é" * i][i % 4], "x", 5, "y"))
    return rows


@pytest.mark.parametrize("digits", [1, 2, merkle.DIGITS])
def test_proofs_equal_a_plain_tree(spark, digits):
    rows = made_rows({None: 4, "": 1, "a": 2, "ab": 3, "b": 41, "é": 10, "日": 9, "z": 28})
    rows += [rows[0], rows[20], (None, "a", None, None, None, None, None, None)]
    got = merkle.merkle_proofs(spark.createDataFrame(rows, SCHEMA).repartition(5), digits=digits).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id or -1, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in got) == expected(rows)
    assert all(r.folded_root == r.root for r in got)


def test_a_changed_copy_breaks_its_proof(spark):
    docs = spark.createDataFrame(made_rows({"a": 7, "b": 1}), SCHEMA)
    text = F.replace("text", F.lit("\n"), F.lit(""))
    copy = merkle.row_digest(*(F.col(c) for c in merkle.FIELDS[:-1]), text)
    got = merkle.merkle_proofs(docs, copy).join(docs.select("doc_id", "text"), "doc_id").collect()
    assert len(got) == 8
    assert all((r.folded_root == r.root) == ("\n" not in (r.text or "")) for r in got)


def test_one_row_and_no_rows(spark):
    row = (1, None, None, None, None, None, None, None)
    (got,) = merkle.merkle_proofs(spark.createDataFrame([row], SCHEMA)).collect()
    assert (got.leaf, got.subroot, got.root, got.proof) == (leaf(row), leaf(row), leaf(row), [])
    assert merkle.merkle_proofs(spark.createDataFrame([], SCHEMA)).count() == 0
