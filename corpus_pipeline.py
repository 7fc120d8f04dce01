"""Prepare a text corpus for training: filter, clean, deduplicate, decontaminate and pack it.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written as Parquet and
read again as the next stage's documents.  All stages but the last return the columns of the
documents, whatever these are; ``doc_id`` and ``text`` must be among them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feewatch.llm.decontamination import drop_leaks
from feewatch.llm.jaccard_join import drop_near_copies
from feewatch.llm.line_dedup import drop_shared_lines
from feewatch.llm.packing import pack_documents
from feewatch.llm.quality_rules import drop_poor, fit_rules
from feewatch.llm.queries import tokenizer_file
from feewatch.session import fresh_dir
from feewatch.sources.tables import read_table


def _apart(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with the whole row in one column so that no names can clash."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"))


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the fixed limits or a learned rule."""
    rules = fit_rules(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return drop_poor(docs, rules)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that ten or more documents share; ``n_chars`` follows the text."""
    cleaned = drop_shared_lines(_apart(docs))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(*[new.get(c, F.col("_doc")[c]).alias(c) for c in docs.columns])


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(_apart(docs)).select("_doc.*")


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also with small changes."""
    return drop_leaks(_apart(docs), read_table(spark, folder, "benchmark")).select("_doc.*")


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all documents in training sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)


STAGES = [("quality_rules", quality_rules), ("line_dedup", line_dedup),
          ("near_copies", near_copies), ("decontamination", decontamination),
          ("packing", packing)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, "corpus", name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
