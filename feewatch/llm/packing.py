"""Pack tokenized documents into fixed-length training sequences by best-fit decreasing.

Best fit puts the next-longest piece into the open sequence with the least room that still fits.
Which piece of a given length goes where makes no difference, so the placement needs only how many
pieces of each length there are: at most one count per length, however large the corpus.  A segment
tree over the remaining capacities finds the tightest open sequences.  The plan, a small table of
ranges, is then joined to the pieces by length and rank, in parallel.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feewatch.llm.encoding import encoder
from feewatch.session import fresh_dir

BLOCK = 1000  # the most pieces that share a join key
PIECE = "doc_id long, piece int, start long, length int, ids binary, part int, place long"
PLAN = "length int, first long, last long, per_sequence long, sequence long, room long"


class CapacityTree:
    """A segment tree over capacities 0..size that knows which of them open sequences have."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.open = [0] * (2 * self.leaves)

    def set(self, capacity: int, is_open: bool) -> None:
        node = self.leaves + capacity
        self.open[node] = int(is_open)
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] | self.open[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The least open capacity of at least ``length``."""
        node = self.leaves + length
        if self.open[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.open[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node + (not self.open[2 * node])
                return node - self.leaves
            node //= 2
        return None


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple]:
    """Where best-fit decreasing puts ``counts[length]`` pieces of each length.

    A row ``(length, first, last, per_sequence, sequence, room)`` places the pieces ranked
    ``first`` to ``last`` among those of their length, ``per_sequence`` after each other in every
    sequence from ``sequence`` on, each of which had ``room`` left.
    """
    tree, groups = CapacityTree(size), {}  # capacity -> [(first sequence, how many)]
    plan, made = [], 0

    def put_back(room: int, first: int, number: int) -> None:
        if number and room:
            groups.setdefault(room, []).append((first, number))
            tree.set(room, True)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, each = size, size // length
                first, number = made, -(-left // each)
                made += number
            else:
                each = room // length
                first, number = groups[room].pop()
                if not groups[room]:
                    tree.set(room, False)
            full = min(number, left // each)
            rest = min(left - full * each, each) if full < number else 0
            placed = full * each + rest
            plan.append((length, rank, rank + placed - 1, each, first, room))
            put_back(room - each * length, first, full)
            if rest:
                put_back(room - rest * length, first + full, 1)
            put_back(room, first + full + bool(rest), number - full - bool(rest))
            rank, left = rank + placed, left - placed
    return plan


def cut_lengths(length: int, size: int) -> list[int]:
    """Piece lengths of a document: whole sequences, with the shorter rest first."""
    return [length % size] * (length % size > 0) + [size] * (length // size)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048,
                   spaced: bool = True) -> DataFrame:
    """Pack all texts (null: empty), each ended by ``end_id``, into sequences of ``size`` ids.

    Returns a row per piece: ``doc_id, piece, start, length, ids, sequence_id, offset``.  Only
    documents longer than a sequence are cut.  The pieces are written to the shared folder once,
    so ranks stay fixed when executors are lost.
    """
    spark, end = docs.sparkSession, end_id.to_bytes(4, "little")

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part, seen = encoder(tokenizer, spaced).encode, TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for at in range(0, len(batch), 500):
                some, out = batch.iloc[at:at + 500], []
                for doc_id, data in zip(some["doc_id"].astype("Int64"),
                                        encode(some["text"].fillna("").tolist())):
                    data, start = data + end, 0
                    for i, length in enumerate(cut_lengths(len(data) // 4, size)):
                        ids = data[4 * start:4 * (start + length)]
                        out.append((doc_id, i, start, length, ids, part, seen[length]))
                        seen[length] += 1
                        start += length
                yield pd.DataFrame(out, columns=[c.split()[0] for c in PIECE.split(", ")]).astype(
                    {"doc_id": "Int64", "piece": np.int32, "length": np.int32, "part": np.int32})

    path = fresh_dir(spark, "packing")
    (docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(pieces, PIECE)
     .write.option("compression", "zstd").parquet(path))
    stored = spark.read.schema(PIECE).parquet(path)

    by_part = stored.groupBy("length", "part").agg(F.count(F.lit(1)).alias("pieces"))
    before = (Window.partitionBy("length").orderBy("part")
              .rowsBetween(Window.unboundedPreceding, -1))
    ranks = (by_part.withColumn("before", F.coalesce(F.sum("pieces").over(before), F.lit(0)))
             .select("length", "part", "before", F.explode(F.sequence(
                 F.lit(0).cast("long"), F.floor((F.col("pieces") - 1) / BLOCK))).alias("block")))
    counts = {r.length: r.n for r in by_part.groupBy("length").agg(F.sum("pieces").alias("n"))
              .collect()}  # a row per length, so at most ``size`` rows
    plan = spark.createDataFrame(plan_sequences(counts, size), PLAN)
    rank = F.col("before") + F.col("place")
    order = rank - F.col("first")
    return (stored.withColumn("block", F.floor(F.col("place") / BLOCK))
            .join(ranks, ["length", "part", "block"])
            .join(F.broadcast(plan), "length")  # ranges: about a dozen per length at most
            .where((rank >= F.col("first")) & (rank <= F.col("last")))
            .select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids",
                    (F.col("sequence") + F.floor(order / F.col("per_sequence"))).alias("sequence_id"),
                    (size - F.col("room") + order % F.col("per_sequence") * F.col("length"))
                    .alias("offset")))
