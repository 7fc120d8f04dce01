"""Toxicity by a weighted pattern grammar over clauses.

Small finite-state transducers read the words of a clause as tags and rewrite them in turn: reported
speech marks insults that somebody else is said to have used, negation marks denied ones, a target
turns an insult into a direct one, and a threat that meets a target into a direct threat.  They are
composed into one machine.  Insult stems and the weight of each pattern are learned from labels.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# ASCII bytes other than letters become spaces and A-Z becomes a-z; positions stay the same.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32
             for c in range(256))
CLAUSE_END = re.compile(rb"[.!?;:\n]")

THREATS = "kill hurt destroy burn punish umbringen töten schlagen tuer frapper matar golpear"
TARGETS = "you your yours du dich dir dein ihr euch tu te toi ton vous tú ti tus usted ustedes"
NEGATIONS = "not never no nor nicht nie kein keine ne pas jamais non nunca jamás ni"
REPORTS = ("said says wrote called claimed quoted sagte schrieb nannte dit écrit appelé dijo "
           "escribió llamó")

PLAIN, INSULT, THREAT, TARGET, NEGATION, REPORT = "-ITYNR"
DIRECT, REPORTED, DENIED, DIRECT_THREAT = "DQXK"
DOUBTFUL = "W"  # a stem that some clean texts hold too
PATTERNS = [INSULT, DIRECT, REPORTED, DENIED, THREAT, DIRECT_THREAT, DOUBTFUL]
TAGS = "-ITYNRDQXKW"


@dataclass(frozen=True)
class Transducer:
    """``moves[state, tag]`` is the next state and the tag written; other tags change nothing."""

    moves: dict

    def step(self, state, tag):
        return self.moves.get((state, tag), (state, tag))

    def then(self, other: "Transducer") -> "Transducer":
        """The machine that passes every tag through this one and then through ``other``."""
        moves, waiting, seen = {}, [(0, 0)], {(0, 0)}
        while waiting:
            here = waiting.pop()
            for tag in TAGS:
                left, between = self.step(here[0], tag)
                right, written = other.step(here[1], between)
                moves[here, tag] = ((left, right), written)
                if (left, right) not in seen:
                    seen.add((left, right))
                    waiting.append((left, right))
        names = {state: number for number, state in enumerate([(0, 0), *sorted(
            seen - {(0, 0)}, key=repr)])}
        return Transducer({(names[s], t): (names[n], w) for (s, t), (n, w) in moves.items()})


REPORTING = Transducer({(0, REPORT): (1, REPORT), (1, INSULT): (1, REPORTED), (1, THREAT): (1, PLAIN),
                        (1, DOUBTFUL): (1, PLAIN)})
# A negation reaches over the next two words.
DENYING = Transducer({(s, NEGATION): (1, NEGATION) for s in (0, 1, 2)}
                     | {(s, INSULT): (0, DENIED) for s in (1, 2)}
                     | {(s, tag): (0, PLAIN) for s in (1, 2) for tag in (THREAT, DOUBTFUL)}
                     | {(1, PLAIN): (2, PLAIN), (2, PLAIN): (0, PLAIN),
                        (1, TARGET): (2, TARGET), (2, TARGET): (0, TARGET)})
AIMING = Transducer({(0, TARGET): (1, TARGET), (1, INSULT): (1, DIRECT)})
THREATENING = Transducer({(0, THREAT): (1, THREAT), (1, TARGET): (0, DIRECT_THREAT)})
GRAMMAR = REPORTING.then(DENYING).then(AIMING).then(THREATENING)


def _plain(text: str) -> tuple[bytes, str]:
    """The text's bytes, and the same with words set apart, one character per byte."""
    raw = b" " + text.encode() + b" "
    return raw, raw.translate(FOLD).decode("latin-1")


def _as_bytes(word: str) -> str:
    return word.encode().decode("latin-1")


class Grammar:
    """Counts matched clause patterns of a text.

    ``stems`` are word beginnings with their tag and the least number of times that a text must
    hold them; a beginning that ordinary words may share counts only where it comes back.
    """

    def __init__(self, stems: list[tuple[str, int, str]]):
        self.tags = {_as_bytes(w): tag for tag, words in (
            (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS)) for w in words.split()}
        self.openers = ahocorasick.Automaton()
        for word in THREATS.split():
            self.openers.add_word(" " + _as_bytes(word), (_as_bytes(word), 1, THREAT))
        for word, least, tag in stems:
            self.openers.add_word(" " + word, (word, least, tag))
        self.openers.make_automaton()

    def features(self, text: str) -> list[int]:
        """How often each of ``PATTERNS`` occurs.  Only clauses with an insult or threat are read."""
        raw, words = _plain(text)
        found = [(end - len(stem) + 1, *rule) for end, rule in self.openers.iter(words)
                 for stem in rule[:1]]
        times = Counter(stem for _, stem, _, _ in found) if found else {}
        hits = {at: tag for at, stem, least, tag in found if times[stem] >= least}
        counts, done = Counter(), 0
        for at in sorted(hits):
            if at < done:
                continue
            low = done
            for mark in CLAUSE_END.finditer(raw, low, at):
                low = mark.end()
            end = CLAUSE_END.search(raw, at)
            done = end.start() if end else len(raw)
            state = 0
            for word in re.finditer(r"\S+", words[low:done]):
                tag = hits.get(low + word.start()) or self.tags.get(word.group(), PLAIN)
                state, written = GRAMMAR.step(state, tag)
                counts[written] += 1
        return [counts[p] for p in PATTERNS]


def learn_stems(rows: list[tuple[str, int]], sizes: tuple[int, ...] = (4, 5, 6, 7, 8),
                most: int = 200, least_texts: int = 3, clean_cost: int = 3,
               least_contexts: int = 6) -> list[tuple[str, int, str]]:
    """Word beginnings that set toxic texts apart, by greedy covering.

    Each stem, held once or at least twice, must add more toxic texts than ``clean_cost`` times
    the clean texts it also meets.  Covering passes over words that merely stand in copies of
    texts already explained.  Stems that no clean text holds join as well if they follow at least
    ``least_contexts`` different words: insults stand anywhere, words of copies in one place.
    """
    toxic_texts, clean, contexts = defaultdict(set), Counter(), defaultdict(set)

    def held(text: str) -> set[tuple[str, int]]:
        times = Counter()
        for word, n in Counter(_plain(text)[1].split()).items():
            for size in sizes:
                if len(word) >= size:
                    times[word[:size]] += n
        return {(stem, 1) for stem in times} | {(stem, 2) for stem, n in times.items() if n > 1}

    for i, (text, label) in enumerate(rows):
        if label:
            for stem in held(text):
                toxic_texts[stem].add(i)
            words = _plain(text)[1].split()
            for before, word in zip(["", *words], words):
                for size in sizes:
                    if len(word) >= size:
                        contexts[word[:size]].add(before)
    toxic_texts = {s: t for s, t in toxic_texts.items() if len(t) >= least_texts}
    for text, label in rows:
        if not label:
            clean.update(held(text) & toxic_texts.keys())
    left = {s: t for s, t in toxic_texts.items() if len(t) > clean_cost * clean[s]}
    chosen = []
    while left and len(chosen) < most:
        best = max(left, key=lambda s: (len(left[s]) - clean_cost * clean[s], -s[1], len(s[0]), s))
        covered = left.pop(best)
        if len(covered) < least_texts:
            break
        chosen.append((*best, DOUBTFUL if clean[best] else INSULT))
        left = {s: rest for s, t in left.items() if len(rest := t - covered) > clean_cost * clean[s]}
    known = {stem for stem, _, _ in chosen}
    for stem, times in sorted(toxic_texts):
        if (times == 1 and not clean[stem, 1] and len(toxic_texts[stem, 1]) >= least_contexts
                and len(contexts[stem]) >= least_contexts
                and not any(stem[:size] in known for size in sizes)):
            known.add(stem)
            chosen.append((stem, 1, INSULT))
    return chosen


@dataclass(frozen=True)
class ToxicityModel:
    """Insult stems and a weight per clause pattern."""

    stems: list[tuple[str, int, str]]
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, rows: list[tuple[str, int]], steps: int = 800, rate: float = 0.5,
            decay: float = 1e-3) -> "ToxicityModel":
        """Learn from ``(text, label)`` rows, which the driver holds."""
        stems = learn_stems(rows)
        grammar = Grammar(stems)
        x = np.log1p(np.array([grammar.features(t) for t, _ in rows], float).reshape(-1, len(PATTERNS)))
        y = np.array([label for _, label in rows], float)
        weights, bias = np.zeros(len(PATTERNS)), 0.0
        for _ in range(steps if len(rows) else 0):
            error = y - 1 / (1 + np.exp(-(x @ weights + bias)))
            weights += rate * (x.T @ error / len(y) * 10 - decay * weights)
            bias += rate * error.mean() * 10
        return cls(stems, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every row; a null or empty text gets the score of no match."""
    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grammar = Grammar(model.stems)
        for batch in batches:
            x = np.log1p(np.array([grammar.features(t) for t in batch["text"].fillna("")], float)
                         .reshape(-1, len(PATTERNS)))
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score":
                                1 / (1 + np.exp(-(x @ model.weights + model.bias)))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        scores, "doc_id long, score double")
