"""Bounded labelled samples for the operators that learn from labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the id written as text leaves the remainder ``fold``; null ids count as 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int,
                   usable: Column | None = None) -> DataFrame:
    """At most ``rows`` distinct labelled texts: columns ``text`` and ``label`` (0 or 1).

    The labels are cut first, in the order of a hash of their ids, so the sample is the same in
    every run, is no prefix of the table, and the documents meet only a small broadcast table.
    Rows without a label, an id or a text are left out, and of equal texts one stays, because many
    copies of one document would teach its words instead of the label.
    """
    picked = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    if usable is not None:
        picked = picked.where(usable)
    picked = (picked.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("_id"), "_id", "label").limit(rows))
    texts = docs.where(F.col("text").isNotNull()).select(F.col("doc_id").alias("_id"), "text")
    return (texts.join(F.broadcast(picked), "_id")
            .groupBy("text").agg(F.max("label").alias("label")))
