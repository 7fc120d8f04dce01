"""How many unigram tokens each text has, without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece that ends at a position; dynamic programming
keeps, per position, only the best score and the number of pieces that reach it.  Ties go to the
piece that starts first, unknown characters cost ten more than the rarest piece, and a run of them
is one token, as in the ``tokenizers`` library's unigram model over words with a leading mark.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0
MOST_WORDS = 1_000_000
# Control characters that Python takes for white space and tokenizers do not.
CONTROL_SPACE = re.compile("[\x1c-\x1f]")
WORDS = re.compile("(?:\\S|[\x1c-\x1f])+")


def unigram_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Text pieces of a sentencepiece file with log-probabilities by Zipf's law.

    The file lists its pieces from frequent to rare but holds no probabilities; the frequency of
    the piece at rank ``r`` is taken as proportional to ``1 / r``.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = [model.id_to_piece(i) for i in range(model.get_piece_size())
             if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
                     or model.is_unused(i))]
    total = math.log(sum(1 / r for r in range(1, len(texts) + 1)))
    return [(text, -math.log(rank) - total) for rank, text in enumerate(texts, 1)]


class PieceCounter:
    """Token counts of words under a unigram vocabulary, remembered per worker process."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.pieces = ahocorasick.Automaton()
        for text, score in vocabulary:
            self.pieces.add_word(text, (len(text), score))
        self.pieces.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Pieces on the best path through one word, which carries its leading mark."""
        size = len(word)
        best, count = [None] * (size + 1), [0] * (size + 1)
        lone, unknown = [False] * (size + 1), [False] * (size + 1)
        best[0], done = 0.0, 0

        def pass_unknown(end: int) -> None:
            # A character that is no piece by itself may always be passed as unknown.
            if not lone[end]:
                score = best[end - 1] + self.unknown
                if best[end] is None or score > best[end]:
                    best[end], unknown[end] = score, True
                    count[end] = count[end - 1] + (not unknown[end - 1])

        for last, (length, piece) in self.pieces.iter(word):  # longest first at each end
            end = last + 1
            while done < last:
                done += 1
                pass_unknown(done)
            if length == 1:
                lone[end] = True
            score = piece + best[end - length]
            if best[end] is None or score > best[end]:
                best[end], count[end] = score, count[end - length] + 1
        while done < size:
            done += 1
            pass_unknown(done)
        return count[size]

    def count(self, text: str) -> int:
        words = WORDS.findall(text) if CONTROL_SPACE.search(text) else text.split()
        known = self.known
        new = set(words).difference(known)
        if new:
            if len(known) + len(new) > MOST_WORDS:
                known = self.known = {}
                new = set(words)
            for word in new:
                known[word] = self.count_word(WORD_START + word)
        return sum(map(known.__getitem__, words))


@lru_cache(maxsize=1)
def piece_counter(model_file: str) -> PieceCounter:
    return PieceCounter(unigram_vocabulary(model_file))


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, n_tokens`` for every row; null, empty and blank texts have 0 tokens."""
    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = piece_counter(model_file)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_tokens": [
                counter.count(text) for text in batch["text"].fillna("")]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        counts, "doc_id long, n_tokens long")
