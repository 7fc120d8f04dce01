"""Token ids on disk: one zstandard frame per document, with a shared dictionary and an index.

Documents are range-partitioned by id and written in ascending order as shards of a few megabytes.
A shard is one Parquet row: the frames in a row, the byte offset, token count and id of each
document, and the hash of the dictionary that the frames need.  The dictionary is trained on a
bounded sample of serialized id arrays, which is what makes short documents compress well alone.
Spark's writer commits the shards, so a lost executor costs only its own tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feewatch.llm.encoding import encoder

SHARD_BYTES = 4 << 20
SHARD = ("part int, shard int, dictionary string, first_doc long, last_doc long, n_tokens long, "
         "doc_ids array<long>, offsets array<long>, counts array<long>, frames binary")


def train_dictionary(docs: DataFrame, tokenizer: str, spaced: bool, end: bytes,
                     sample_rows: int = 500, size: int = 64 << 10) -> bytes:
    """A dictionary from at most ``sample_rows`` documents; empty where they are too few to learn.

    Ids are picked first, so that only the picked texts reach the driver.
    """
    picked = (docs.where(F.col("doc_id").isNotNull()).select("doc_id")
              .orderBy(F.xxhash64("doc_id")).limit(sample_rows).distinct())
    rows = (docs.where(F.length("text") > 0).select("doc_id", "text")
            .join(F.broadcast(picked), "doc_id").dropDuplicates(["doc_id"]).collect())
    samples = [ids + end for ids in encoder(tokenizer, spaced).encode([r.text for r in rows])]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _codec(kind, dictionary: bytes):
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return kind(dict_data=shared)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                 spaced: bool = False) -> None:
    """Encode every text (null: empty), append ``end_id`` and write shards and dictionary.

    Rows may repeat ids or have none; null ids come first.
    """
    end = end_id.to_bytes(4, "little")
    dictionary = train_dictionary(docs, tokenizer, spaced, end)
    digest = hashlib.sha256(dictionary).hexdigest()

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, pack = encoder(tokenizer, spaced).encode, _codec(zstandard.ZstdCompressor, dictionary)
        part, shard = TaskContext.get().partitionId(), 0
        ids, offsets, counts, frames, size = [], [], [], [], 0

        def row() -> pd.DataFrame:
            known = [i for i in ids if i is not None]
            return pd.DataFrame([(part, shard, digest, min(known, default=None),
                                  max(known, default=None), sum(counts), ids, offsets, counts,
                                  b"".join(frames))], columns=columns)

        for batch in (b.iloc[at:at + 500] for b in batches for at in range(0, len(b), 500)):
            texts = batch["text"].fillna("").tolist()
            for doc_id, has_id, data in zip(batch["doc_id"].tolist(), batch["doc_id"].notna(),
                                            encode(texts)):
                frame = pack.compress(data + end)
                ids.append(int(doc_id) if has_id else None)
                offsets.append(size)
                counts.append(len(data) // 4 + 1)
                frames.append(frame)
                size += len(frame)
                if size >= SHARD_BYTES:
                    yield row()
                    shard += 1
                    ids, offsets, counts, frames, size = [], [], [], [], 0
        if ids:
            yield row()

    columns = [c.split()[0] for c in SHARD.split(", ")]
    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInPandas(shards, SHARD).write.parquet(path + "/shards"))
    (docs.sparkSession.createDataFrame([(digest, bytearray(dictionary))],
                                       "dictionary string, data binary")
     .write.parquet(path + "/dictionary"))


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of the stored documents, or only of ``doc_ids``.

    ``ids`` are little-endian unsigned 32-bit integers; ``start`` counts the ids of all documents
    before.  For single documents only the shards whose range holds them are read, and only their
    own frames are decompressed.
    """
    stored = spark.read.parquet(path + "/dictionary").first()
    dictionary, digest = bytes(stored.data), stored.dictionary
    shards = spark.read.schema(SHARD).parquet(path + "/shards")
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("_sum"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = (shards.select("part", "shard", "n_tokens").join(parts, "part")
              .select("part", "shard", (F.col("_before") + F.coalesce(
                  F.sum("n_tokens").over(inside), F.lit(0))).alias("start")))
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        hit = F.lit(False)
        for i in wanted:
            hit = hit | ((F.col("first_doc") <= i) & (F.col("last_doc") >= i))
        shards = shards.where(hit)

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = _codec(zstandard.ZstdDecompressor, dictionary)
        for batch in batches:
            for row in batch.itertuples():
                if row.dictionary != digest:
                    raise ValueError("a shard needs another dictionary than the stored one")
                out, start = [], row.start
                ends = [*row.offsets[1:], len(row.frames)]
                for doc_id, at, end, count in zip(row.doc_ids, row.offsets, ends, row.counts):
                    known = None if doc_id is None or doc_id != doc_id else int(doc_id)
                    if wanted is None or known in wanted:
                        data = unpack.decompress(row.frames[int(at):int(end)])
                        out.append((known, start, len(data) // 4, data))
                    start += int(count)
                frame = pd.DataFrame(out, columns=["doc_id", "start", "n_tokens", "ids"])
                yield frame.astype({"doc_id": "Int64"})

    return shards.join(starts, ["part", "shard"]).mapInPandas(
        documents, "doc_id long, start long, n_tokens long, ids binary")
