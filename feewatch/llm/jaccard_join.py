"""Near copies: all texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

The join follows chosen paths.  A text's set is first embedded into 128 min-hash values.  Every run
splits all texts by one sampled value, and splits buckets that are still large by further sampled
values; texts in one bucket share the tokens on its path.  Small buckets are compared by brute
force on the embedding, and runs are repeated until the target recall.  What they link forms loose
groups, in which the real shingle sets are compared, so every reported link is exact.

Equal sets are one vertex from the start.  Buckets and groups that stay large, such as thousands of
near copies, are cut into blocks and every pair of blocks is a task of its own.  A task returns one
row per text (its number of links and one neighbour), never the pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feewatch.llm.components import components, stored

VALUES = 128
BLOCK = 500
SHARES = 1000
DEPTH = 3
_MULTIPLIERS = np.random.default_rng(5).integers(0, 2**31, VALUES, dtype=np.uint32) * 2 + 1
_MASKS = np.random.default_rng(6).integers(0, 2**32, VALUES, dtype=np.uint32)


def shingles(text: str, words: int = 5) -> np.ndarray:
    """Sorted 64-bit hashes of the different word n-grams; of all words if they are fewer.

    Words are separated by blanks and A-Z counts as a-z.  A blank text has none.
    """
    parts = text.encode().lower().split()
    codes = np.fromiter(map(crc32, parts), np.uint64, len(parts))
    if not len(codes):
        return codes
    size = min(words, len(codes))
    mixed = np.full(len(codes) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ codes[i:len(codes) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def embed(tokens: np.ndarray) -> np.ndarray:
    """The 128 min-hash values of a set; two sets agree in each with their Jaccard similarity."""
    low, least = tokens.astype(np.uint32)[:, None], np.full(VALUES, 2**32 - 1, np.uint32)
    for i in range(0, len(low), 1024):
        np.minimum(least, ((low[i:i + 1024] ^ _MASKS) * _MULTIPLIERS).min(0), out=least)
    return least


def runs_for(recall: float, similarity: float) -> int:
    """Runs until a pair of that similarity shares a bucket, even one at full depth."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** DEPTH))


def _embedded(docs: DataFrame, runs: int) -> DataFrame:
    """``_row, doc_id, vertex, sketch, buckets`` per row; equal sets have equal vertices."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row, text in zip(batch["_row"].tolist(), batch["text"].fillna("")):
                tokens = shingles(text)
                if len(tokens):
                    digest = hashlib.blake2b(tokens.tobytes(), digest_size=8).digest()
                    values = embed(tokens)
                    keys = [(int(v) << 31 | r) for r, v in enumerate(values[:runs].tolist())]
                    out.append((int.from_bytes(digest, "little", signed=True),
                                values.astype(np.uint8).tobytes(), keys))
                else:
                    out.append((row, None, []))
            yield pd.DataFrame({"_row": batch["_row"], "doc_id": batch["doc_id"].astype("Int64"),
                                "vertex": [o[0] for o in out], "sketch": [o[1] for o in out],
                                "buckets": [o[2] for o in out]})

    return (docs.select("_row", F.col("doc_id").cast("long"), "text").mapInPandas(
        rows, "_row long, doc_id long, vertex long, sketch binary, buckets array<long>"))


def _split(members: DataFrame, depth: int) -> DataFrame:
    """Give the members of large buckets new buckets by one more sampled value."""
    large = stored(members.groupBy("bucket").agg(F.count(F.lit(1)).alias("_n"))
                   .where(F.col("_n") > BLOCK).select("bucket", F.lit(True).alias("_large")), "large")
    place = F.pmod(F.xxhash64("bucket", F.lit(depth)), F.lit(VALUES)).cast("int") + 1
    child = F.xxhash64("bucket", F.col("sketch").substr(place, F.lit(1)))
    return members.join(large, "bucket", "left").select(
        F.when(F.col("_large"), child).otherwise(F.col("bucket")).alias("bucket"), "vertex", "sketch")


def _compare(members: DataFrame, group: str, value: str,
             compare: Callable[[list, np.ndarray, np.ndarray, bool], tuple]) -> DataFrame:
    """``vertex, links, other``: compare all members of each group by ``compare``.

    Groups over ``BLOCK`` members are cut into blocks; a member goes to one task per block of its
    group, and a pair is compared in exactly one of them.
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("vertex"), blocks).cast("int")
    tiles = (members.join(sizes, group).withColumn("_own", own)
             .withColumn("_with", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select(F.xxhash64(group, F.least("_own", "_with"), F.greatest("_own", "_with"))
                     .alias("_tile"), (F.col("_own") == F.col("_with")).alias("_inner"),
                     F.col("_own").alias("_own"), "vertex", "copies", F.col(value).alias("_value")))
    # In the tile of a block with itself every row has _inner; elsewhere no row has.

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left = None
        for batch in batches:
            batch = batch if left is None else pd.concat([left, batch], ignore_index=True)
            tiles = batch["_tile"].to_numpy()
            ends = np.flatnonzero(tiles[1:] != tiles[:-1]) + 1
            cut = int(ends[-1]) if len(ends) else 0
            if cut:
                yield from some(batch.iloc[:cut], [0, *ends.tolist()])
            left = batch.iloc[cut:]
        if left is not None and len(left):
            yield from some(left, [0, len(left)])

    def some(rows: pd.DataFrame, bounds: list[int]) -> Iterator[pd.DataFrame]:
        vertex, copies = rows["vertex"].to_numpy(), rows["copies"].to_numpy()
        own, inner, values = rows["_own"].to_numpy(), rows["_inner"].to_numpy(), rows["_value"].tolist()
        out = []
        for a, b in zip(bounds, bounds[1:]):
            if b - a > 1:
                links, other = compare(values[a:b], copies[a:b], own[a:b], bool(inner[a]))
                for i in np.flatnonzero(links).tolist():
                    out.append((vertex[a + i], links[i], vertex[a + other[i]]))
        if out:
            yield pd.DataFrame(out, columns=["vertex", "links", "other"])

    return (tiles.repartition("_tile").sortWithinPartitions("_tile")
            .mapInPandas(found, "vertex long, links long, other long"))


def _linked(similar: Callable[[int], np.ndarray], copies: np.ndarray, own: np.ndarray,
            inner: bool) -> tuple[np.ndarray, np.ndarray]:
    """Links of every member, and a neighbour nearer to the first member of its component.

    Walks each component from its first member, so the neighbours span it.
    """
    size = len(copies)
    links, other = np.zeros(size, np.int64), np.arange(size)
    seen = np.zeros(size, bool)
    for first in range(size):
        if seen[first]:
            continue
        seen[first], waiting = True, [first]
        while waiting:
            i = waiting.pop()
            near = similar(i)
            near[i] = False
            if not inner:
                near &= own != own[i]
            links[i] = copies[near].sum()
            new = np.flatnonzero(near & ~seen)
            seen[new], other[new] = True, i
            waiting.extend(new.tolist())
    return links, other


def _by_sketch(least: float, sketches: list, copies, own, inner):
    table = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), VALUES)
    return _linked(lambda i: (table == table[i]).sum(1) >= least * VALUES, copies, own, inner)


def _by_shingles(similarity: float, sets: list, copies, own, inner):
    arrays = [np.frombuffer(s, np.uint64) for s in sets]
    sizes = np.array([len(a) for a in arrays])
    names, places = np.unique(np.concatenate(arrays), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    # The members that hold each shingle, one after the other.
    owners = np.repeat(np.arange(len(arrays)), sizes)[np.argsort(places, kind="stable")]
    held = np.bincount(places, minlength=len(names))
    firsts = np.concatenate(([0], np.cumsum(held)))

    def similar(i: int) -> np.ndarray:
        own_places = places[starts[i]:starts[i + 1]]
        counts = held[own_places]
        steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        shared = np.bincount(owners[np.repeat(firsts[own_places], counts) + steps],
                             minlength=len(arrays))
        return shared >= similarity * (sizes + sizes[i] - shared) - 1e-9

    return _linked(similar, copies, own, inner)


def _shingle_sets(texts: DataFrame) -> DataFrame:
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="text").assign(
                tokens=[shingles(t).tobytes() for t in batch["text"]])
    return texts.mapInPandas(rows, "loose long, vertex long, copies long, tokens binary")


def _join_common(rows: DataFrame, unique: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` left-joined with ``unique``, which has one row per key and its number of rows as ``size``.

    Keys with more than a thousandth of all rows are broadcast, and there are fewer than ``SHARES`` of
    them.  So no task gets all rows of a common key.
    """
    share = (unique.agg(F.sum(size)).first()[0] or 0) // SHARES
    common = F.broadcast(unique.where(F.col(size) > share).drop(size))
    others = rows.join(common.select(key), key, "left_anti")
    return rows.join(common, key).unionByName(
        others.join(unique.where(F.col(size) <= share).drop(size), key, "left"))


def near_copies(docs: DataFrame, similarity: float = 0.8, recall: float = 0.99) -> DataFrame:
    """``_row, doc_id, class, class_id, n_links`` for every row of ``docs``.

    ``class`` names the connected group of near copies, ``class_id`` is the least ``doc_id`` in it and
    ``n_links`` counts the other rows at ``similarity`` or more.  Equal sets of shingles are always linked.  Texts without words are
    linked to nothing.  ``_row`` is a hash of id and text.
    """
    docs = docs.select(F.xxhash64("doc_id", "text").alias("_row"), "doc_id", "text")
    rows = stored(_embedded(docs, runs_for(recall, similarity)), "embedded")
    vertices = (rows.where(F.col("sketch").isNotNull()).groupBy("vertex")
                .agg(F.count(F.lit(1)).alias("copies"), F.min("_row").alias("_row"),
                     F.min("doc_id").alias("first_id"),
                     F.first("sketch").alias("sketch"), F.first("buckets").alias("buckets")))
    vertices = stored(vertices, "vertices")

    members = vertices.select(F.explode("buckets").alias("bucket"), "vertex", "sketch")
    for depth in range(1, DEPTH):
        members = _split(members, depth)
    margin = 2.5 * math.sqrt(similarity * (1 - similarity) / VALUES)
    near = _compare(members.withColumn("copies", F.lit(1)), "bucket", "sketch",
                    partial(_by_sketch, similarity - margin))
    loose = components(near.select(F.col("vertex").alias("a"), F.col("other").alias("b")))

    groups = (loose.withColumnRenamed("component", "loose")
              .join(vertices.select("vertex", "copies", "_row"), "vertex"))
    texts = (docs.select("_row", "text").join(groups, "_row").dropDuplicates(["vertex"])
             .select("loose", "vertex", "copies", "text"))
    exact = stored(_compare(_shingle_sets(texts), "loose", "tokens",
                            partial(_by_shingles, similarity)), "links")
    classes = components(exact.select(F.col("vertex").alias("a"), F.col("other").alias("b")))
    links = exact.groupBy("vertex").agg(F.sum("links").alias("links"))
    placed = stored(
        vertices.select("vertex", "copies", "first_id").join(classes, "vertex", "left")
        .join(links, "vertex", "left")
        .select("vertex", "copies", "first_id", F.coalesce("component", "vertex").alias("class"),
                (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "placed")
    sizes = placed.groupBy("class").agg(F.count(F.lit(1)).alias("_size"),
                                        F.min("first_id").alias("class_id"))
    named = stored(_join_common(placed.drop("first_id"), sizes, "class", "_size"), "named")
    found = _join_common(rows.select("_row", "doc_id", "vertex"), named, "vertex", "copies")
    alone = F.col("class").isNull()  # a text without words
    return found.select("_row", "doc_id", F.coalesce("class", "vertex").alias("class"),
                        F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
                        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def drop_near_copies(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one row of each group of near copies, the one with the least id."""
    found = near_copies(docs, similarity)
    keep = found.groupBy("class").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("_first"))
    return (docs.withColumn("_row", F.xxhash64("doc_id", "text"))
            .join(keep.select("_first._row"), "_row", "left_semi")
            .dropDuplicates(["_row"]).drop("_row"))
