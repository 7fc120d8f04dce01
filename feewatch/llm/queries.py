"""The operators applied to whole tables of a folder, one function per query.

Every function takes ``(spark, folder)`` and reads ``<folder>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feewatch.llm.alignment import align_tokenizers
from feewatch.llm.decontamination import find_items
from feewatch.llm.jaccard_join import near_copies
from feewatch.llm.line_dedup import drop_shared_lines
from feewatch.llm.packing import pack_documents
from feewatch.llm.quality_attention import AttentionModel, score_quality
from feewatch.llm.quality_rules import fit_rules, judge_quality
from feewatch.llm.samples import in_fold, labelled_texts
from feewatch.llm.token_counts import count_tokens
from feewatch.llm.token_store import read_tokens, write_tokens
from feewatch.llm.toxicity import ToxicityModel, score_toxicity
from feewatch.llm.url_filter import UrlModel, judge_urls
from feewatch.llm.warc import read_warc, resolve_revisits, write_warc
from feewatch.llm.whitening import whiten
from feewatch.session import fresh_dir
from feewatch.sources.tables import read_table, read_tables

LINE_BATCHES = 4
LABELLED_ROWS = 5000  # the most labelled documents that a classifier learns from

URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"),
             ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"),
             ("block", "net", "/fr/")]


def tokenizer_file(name: str) -> str:
    """A file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to block by their address: ``page_id, host, path, rule, verdict, score``."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES, UrlModel.fit(spark))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, whether it fails the fixed limits, and whether it stays."""
    docs, labels = read_tables(spark, folder, "documents", "labels")
    return judge_quality(docs, fit_rules(docs, labels)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten or more of them share, as line counts and a digest.

    The files of the table arrive as up to ``LINE_BATCHES`` batches.
    """
    docs = read_table(spark, folder, "documents")
    files = sorted(docs.inputFiles())
    batches = [spark.read.schema(docs.schema).parquet(*part) for part in
               (files[i::LINE_BATCHES] for i in range(LINE_BATCHES)) if part]
    return drop_shared_lines(docs, batches).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files, read them back and give a digest of each."""
    path = fresh_dir(spark, "tokens")
    write_tokens(read_table(spark, folder, "documents"), path,
                 tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens",
                                           F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"),
                          tokenizer_file("byte_bpe_50k.json"), end_id=0).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
        "sequence_id", "offset")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of unigram tokens of every document."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item, its place and the edits in between."""
    return find_items(*read_tables(spark, folder, "documents", "benchmark"))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the least id of its group of near copies and its number of links."""
    return near_copies(read_table(spark, folder, "documents")).select("doc_id", "class_id", "n_links")


def _scored(spark: SparkSession, folder: str, label: str, folds: int, fold: int, fit,
            score) -> DataFrame:
    """Learn ``label`` outside one fold of the documents and score all of them."""
    docs, labels = read_tables(spark, folder, "documents", "labels")
    sample = labelled_texts(docs, labels, label, LABELLED_ROWS, ~in_fold(F.col("doc_id"), folds, fold))
    rows = sorted((r.text, r.label) for r in sample.collect())
    return score(docs, fit(rows)).select(
        "doc_id", in_fold(F.col("doc_id"), folds, fold).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; a fifth of them is held out from learning."""
    return _scored(spark, folder, "toxic", 5, 0, ToxicityModel.fit, score_toxicity)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality; a third of them is held out from learning."""
    return _scored(spark, folder, "quality", 3, 1, AttentionModel.fit, score_quality)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, read the archives back and give a digest of each page."""
    path = fresh_dir(spark, "warc")
    write_warc(read_table(spark, folder, "pages"), path)
    page = F.regexp_extract("record_id", "^<urn:page:([^:]*):", 1)
    first = F.regexp_extract("refers_to", "^<urn:page:([^:]*):", 1)
    return resolve_revisits(read_warc(spark, path)).select(
        page.try_cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        first.try_cast("long").alias("refers_to"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All usable embeddings on the 32 main axes of their covariance, scaled to variance 1."""
    return whiten(read_table(spark, folder, "embeddings"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document."""
    return align_tokenizers(read_table(spark, folder, "documents"),
                            tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
