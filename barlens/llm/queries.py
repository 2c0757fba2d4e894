"""The corpus operators applied to a folder of tables: one function per job.

Every function takes ``(spark, root)`` and returns its rows lazily.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlens.llm import alignment, byte_bpe, decontaminate, fuzzy_lines, host_rules, html_text, jaccard_join, language, merkle, near_copies, ppm, repeats, url_rules
from barlens.session import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"


def _remainder(n: int) -> Column:
    """The fold of a document, out of ``n``: its id's checksum modulo ``n``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def _page_number(pages: DataFrame) -> Column:
    """The number of the document that a page shows: the end of its path, if that is one."""
    number = F.regexp_extract(url_rules.url_path(pages["url"]), r"/([0-9]{1,18})(?:\.html|/)?$", 1)
    return F.try_to_number(number, F.lit("9" * 18)).cast("long")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """A verdict on every page's URL, from the listed rules and those mined from toxic or poor pages.

    A page shows the document whose number ends its path, so it takes that document's labels.
    """
    pages, labels = read_table(spark, root, "pages"), read_table(spark, root, "labels")
    bad = (F.coalesce("toxic", F.lit(0)) == 1) | (F.coalesce("quality", F.lit(1)) == 0)
    known = pages.select("url", _page_number(pages).alias("doc_id"))
    labelled = known.join(labels.select("doc_id", bad.alias("bad")), "doc_id").select("url", "bad")
    return url_rules.judge_urls(pages, labelled)


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text decoded from them."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    tokens = byte_bpe.encode_texts(read_table(spark, root, "documents"), ranks, offsets=False)
    decoded = byte_bpe.decode_ids(tokens, ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("packed", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out of the training."""
    docs = read_table(spark, root, "documents")
    model = language.learn_filter(docs.where(_remainder(4) != 2))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and the verdict of every document, with its source as the host."""
    return host_rules.judge_documents(read_table(spark, root, "documents"))


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, by a classifier fitted on pages whose document is known."""
    pages = read_table(spark, root, "pages")
    known = pages.select("html", _page_number(pages).alias("doc_id")).where("doc_id IS NOT NULL")
    sample = known.orderBy(F.xxhash64("doc_id"), "html").limit(html_text.SAMPLE_PAGES)
    texts = read_table(spark, root, "documents").select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return html_text.extract_main_text(pages, html_text.fit_weights(texts))


def unrepeated_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the long passages that an earlier one holds, as counts and a digest of the rest."""
    cut = repeats.remove_repeats(read_table(spark, root, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is under a model of four fifths of them."""
    scores = ppm.score_texts(read_table(spark, root, "documents"), _remainder(5) != 1)
    return scores.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds."""
    return decontaminate.find_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def unrepeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Which lines of every document repeat an earlier line of the corpus, exactly or nearly."""
    docs = read_table(spark, root, "documents")
    found = fuzzy_lines.repeated_lines(docs).withColumnRenamed("doc_id", "_doc")
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    rows = docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines")).join(found, F.col("doc_id") == F.col("_doc"), "left")
    return rows.select("doc_id", "n_lines", F.size(removed).alias("n_removed"), removed.alias("removed_lines"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of similar documents that every document belongs to."""
    return jaccard_join.similar_components(read_table(spark, root, "documents"))


def row_proofs(spark: SparkSession, root: str) -> DataFrame:
    """A Merkle proof of every document, tried on copies of which half have lost their line breaks."""
    text = F.when(_remainder(2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    copy = merkle.row_digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars")), text)
    proofs = merkle.merkle_proofs(read_table(spark, root, "documents"), copy)
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))


def first_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that every document belongs to; the first of each group is kept."""
    found = near_copies.near_copies(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary and a sentencepiece model correspond in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = alignment.align_texts(read_table(spark, root, "documents"), os.path.join(folder, BYTE_LEVEL_FILE), os.path.join(folder, PIECE_FILE))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = alignment.weigh_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
