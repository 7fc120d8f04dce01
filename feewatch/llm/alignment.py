"""How two tokenizers cut the same texts: tokens that end together, and ids that share bytes.

Copies of a text are handled once: the documents are shuffled by their full text, every distinct text
is tokenized and aligned, and its pairs of ids count as often as the text occurs.  What was measured
for a text then joins the ids of all its documents.

Both tokenizers cover every byte once, so where their tokens end decides everything.  Between two
neighbouring ends lies part of one token of each, and that is one link.  Tasks work this out for many
texts at once on arrays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from feewatch.llm.encoding import byte_level_encoding
from feewatch.sources.tables import stored

MOST_PAIRS = 4_000_000
BATCH_TEXTS, BATCH_CHARS = 500, 2 << 20
ID_BITS = 20
B_MASK = (1 << ID_BITS) - 1
MEASURES = ["n_a", "n_b", "n_groups", "n_links"]
ALIGNED = ("text_key string, copies long, n_a long, n_b long, n_groups long, n_links long, "
           "groups_sha256 string, pairs array<long>, times array<int>")


def _written(count: int, *ends: str) -> np.ndarray:
    """The decimal ids below ``count``, each followed by one of ``ends``: entry ``id * 2 + which``."""
    return np.array([f"{i}{end}".encode() for i in range(count) for end in ends], dtype=object)


class Aligner:
    """Both tokenizers.  A sees a space before the text; B adds its own."""

    def __init__(self, path_a: str, path_b: str):
        self.a, self.b = byte_level_encoding(path_a), SentencePieceProcessor(model_file=path_b)
        tokens = {self.a.encode_single_token(t): len(t) for t in self.a.token_byte_values()}
        self.length_a = np.array([tokens.get(i, 0) for i in range(max(tokens) + 1)])
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i)
                        else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.length_b = np.array([len(p) for p in self.bytes_b])
        self.written_a = _written(len(self.length_a), ",", "|")
        self.written_b = _written(len(pieces), ",", ";")

    def measure(self, texts: list[str]) -> list[tuple]:
        """For each text ``n_a, n_b, n_groups, n_links, groups_sha256, pairs, times``."""
        cuts_b, found = self.b.encode(texts, num_threads=1), [(0, 0, 0, 0, "", [], [])] * len(texts)
        # A restores every text, for it merges the text's own bytes.
        kept = [i for i, (text, cut) in enumerate(zip(texts, cuts_b))
                if b"".join(map(self.bytes_b.__getitem__, cut)) == b" " + text.encode()]
        if not kept:
            return found
        cuts = [[self.a.encode_ordinary(" " + texts[i]) for i in kept], [cuts_b[i] for i in kept]]
        a, b = (np.fromiter(chain.from_iterable(cut), np.int64) for cut in cuts)
        ends_a, ends_b = self.length_a[a].cumsum(), self.length_b[b].cumsum()
        mark = np.zeros(ends_a[-1] + 1, dtype=np.int8)
        mark[ends_a] += 1
        mark[ends_b] += 2
        where = np.flatnonzero(mark)  # one link ends at each of these bytes
        ends = mark[where]
        last_a, last_b = mark[ends_a] == 3, mark[ends_b] == 3
        at_a, at_b = (np.cumsum(ends & bit != 0) - (ends & bit != 0) for bit in (1, 2))

        # Each group is written as its A tokens, then its B tokens.
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        upto_a, upto_b = (np.append(0, np.flatnonzero(last) + 1) for last in (last_a, last_b))
        written = np.empty(len(a) + len(b), dtype=object)
        written[np.arange(len(a)) + upto_b[group_a]] = self.written_a[a * 2 + last_a]
        written[np.arange(len(b)) + upto_a[group_b + 1]] = self.written_b[b * 2 + last_b]

        sizes = np.array([[len(cut) for cut in part] for part in cuts])
        stop_a, stop_b = sizes.cumsum(axis=1)
        stop = np.searchsorted(where, ends_a[stop_a - 1], side="right")
        n_links = np.diff(stop, prepend=0)
        n_groups = np.diff(np.cumsum(ends == 3)[stop - 1], prepend=0)
        text = np.repeat(np.arange(len(kept)), n_links)
        keys, times = np.unique(text << 2 * ID_BITS | a[at_a] << ID_BITS | b[at_b], return_counts=True)
        cut = np.searchsorted(keys, np.arange(len(kept) + 1) << 2 * ID_BITS)
        pairs = keys & (1 << 2 * ID_BITS) - 1
        for k, i in enumerate(kept):
            first = stop_a[k] + stop_b[k] - sizes[0, k] - sizes[1, k]
            groups = b"".join(written[first:stop_a[k] + stop_b[k]].tolist())[:-1]
            found[i] = (*sizes[:, k].tolist(), n_groups[k], n_links[k], hashlib.sha256(groups).hexdigest(),
                        pairs[cut[k]:cut[k + 1]], times[cut[k]:cut[k + 1]])
        return found


@lru_cache(maxsize=1)
def aligner_of(path_a: str, path_b: str) -> Aligner:
    """The worker process's aligner for two tokenizer files."""
    return Aligner(path_a, path_b)


def _portions(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """A batch in parts of bounded length, so that very long texts come few at a time."""
    chars = batch["text"].str.len().cumsum() // BATCH_CHARS
    for _, part in batch.groupby(chars.to_numpy() * len(batch) + np.arange(len(batch)) // BATCH_TEXTS):
        yield part


def align_texts(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """One row per distinct text that is not empty, with its measures and how often it occurs."""
    distinct = (docs.where(F.length("text") > 0).groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
                .select(F.sha2("text", 256).alias("text_key"), "copies", "text"))
    columns = [c.split()[0] for c in ALIGNED.split(", ")]

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = aligner_of(path_a, path_b)
        for part in chain.from_iterable(map(_portions, batches)):
            rows = zip(part["text_key"], part["copies"], aligner.measure(part["text"].tolist()))
            yield pd.DataFrame([(key, copies, *found) for key, copies, found in rows], columns=columns)

    return stored(distinct.mapInPandas(aligned, ALIGNED), "aligned_texts")


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``pair, links``: how many links of the whole corpus hold each pair of ids."""
    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["pairs"].map(len)
            if sizes.sum():
                pairs, where = np.unique(np.concatenate(batch["pairs"].tolist()), return_inverse=True)
                links = np.zeros(len(pairs), dtype=np.int64)
                np.add.at(links, where, np.concatenate(batch["times"].tolist())
                          * np.repeat(batch["copies"].to_numpy(), sizes))
                yield pd.DataFrame({"pair": pairs, "links": links})

    return stored(aligned.select("copies", "pairs", "times").mapInPandas(summed, "pair long, links long")
                  .groupBy("pair").agg(F.sum("links").alias("links")), "id_pairs")


def _score_links(aligned: DataFrame, table: pd.DataFrame) -> DataFrame:
    """``text_key, n_best, count_sum`` over the links whose pair is in ``table``.

    ``table`` holds all pairs of its B ids, so it also tells each B id's highest count.
    """
    table = table.sort_values("pair")
    partner = table["pair"] & B_MASK
    best = (table["links"] == table["links"].groupby(partner).transform("max")).to_numpy()
    shared = aligned.sparkSession.sparkContext.broadcast(
        (table["pair"].to_numpy(), table["links"].to_numpy(), best))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, links, best = shared.value
        for batch in batches:
            ends = np.cumsum([0, *batch["pairs"].map(len)])
            pairs = np.concatenate([np.zeros(0, np.int64), *batch["pairs"]])
            times = np.concatenate([np.zeros(0, np.int64), *batch["times"]])
            at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
            times = times * (known[at] == pairs)
            sums = [np.concatenate([[0], np.cumsum(times * factor[at])]) for factor in (best, links)]
            yield pd.DataFrame({"text_key": batch["text_key"], "n_best": sums[0][ends[1:]] - sums[0][ends[:-1]],
                                "count_sum": sums[1][ends[1:]] - sums[1][ends[:-1]]})

    return aligned.select("text_key", "pairs", "times").mapInPandas(
        scored, "text_key string, n_best long, count_sum long")


def align_tokenizers(docs: DataFrame, path_a: str, path_b: str, most_pairs: int = MOST_PAIRS) -> DataFrame:
    """How tokenizer A (byte-level BPE) and B (sentencepiece) cut each document's text.

    Returns ``doc_id`` with ``n_a`` and ``n_b`` tokens, ``n_groups`` of tokens between places where both
    end, ``n_links`` overlapping pairs, ``n_best`` links that are the commonest of their B id,
    ``count_sum`` of the links' corpus-wide counts, and ``groups_sha256``, a digest of the groups.
    Texts that are null, empty or not restored by either tokenizer have zeros and an empty digest.
    One row per input row, also for null or repeated ids.  The table of pairs is sent to the tasks in
    blocks of about ``most_pairs`` rows, each holding all pairs of its B ids.
    """
    aligned = align_texts(docs, path_a, path_b)
    counts = count_pairs(aligned)
    blocks = -(-counts.count() // most_pairs)
    block = F.pmod(F.hash(F.col("pair").bitwiseAND(B_MASK)), F.lit(max(blocks, 1)))
    measures = aligned.drop("copies", "pairs", "times")
    if blocks:
        scores = reduce(DataFrame.unionByName, [
            _score_links(aligned, counts.where(block == i).toPandas()) for i in range(blocks)])
        scores = scores.groupBy("text_key").agg(*[F.sum(c).alias(c) for c in ("n_best", "count_sum")])
        measures = measures.join(scores, "text_key")
    else:
        measures = measures.withColumns({"n_best": F.lit(0), "count_sum": F.lit(0)})
    found = docs.select("doc_id", F.sha2("text", 256).alias("text_key")).join(measures, "text_key", "left")
    return found.select(
        "doc_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                    for c in [*MEASURES, "n_best", "count_sum"]],
        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
