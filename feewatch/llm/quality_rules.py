"""Quality rules: text statistics, two fixed limits and a learned decision list.

The statistics are built-in column expressions over whole texts.  The decision list is learned by
sequential covering: grow a conjunction of thresholds that separates labelled poor documents, prune
it on rows held back, keep it if it is precise there, take away what it covers, and go on.  The
result is an ordered Spark conditional that anyone can read.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feewatch.llm.samples import labelled_texts

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
FEATURES = ["n_words", "symbol_share", "upper_share", "mark_share", "mean_word", "distinct_share",
            "dup_line_share", "repeat_share"]


def _count_of(text: Column, chars: str) -> Column:
    return F.length(text) - F.length(F.translate(text, chars, ""))


def with_statistics(docs: DataFrame) -> DataFrame:
    """Per row ``doc_id`` and the statistics of ``text`` (null counts as empty).

    ``n_repeat_words`` counts the words inside windows of eight words that the text holds twice or
    more.  Windows are compared by 64-bit hashes; positions are sorted only for texts that repeat
    a window at all.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    out = docs.select("doc_id", text.alias("_text"))
    out = out.withColumn("_hash", F.transform(
        F.filter(F.split("_text", SPACE), lambda w: w != ""), lambda w: F.xxhash64(w)))
    h = F.col("_hash")
    last = F.size(h) - WINDOW
    out = out.withColumn("_windows", F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))))
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(WORD))
    out = (out.withColumn("_lines", lines)
           .withColumn("_repeats", F.size(F.array_distinct("_windows")) < F.size("_windows")))
    out = out.withColumn("_sorted", F.when(F.col("_repeats"), F.sort_array(F.transform(
        "_windows", lambda x, i: F.struct(x.alias("x"), i.alias("i"))))))
    s = F.col("_sorted")
    out = out.withColumn("_at", F.sort_array(F.transform(F.filter(s, lambda e, i: (
        F.coalesce(F.get(s, i - 1)["x"] == e["x"], F.lit(False))
        | F.coalesce(F.get(s, i + 1)["x"] == e["x"], F.lit(False)))), lambda e: e["i"])))
    at = F.col("_at")
    covered = F.aggregate(
        F.transform(at, lambda p, i: F.least(F.lit(WINDOW),
                                             F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda acc, x: acc + x)
    text = F.col("_text")
    out = out.select(
        "doc_id", F.size("_hash").cast("long").alias("n_words"),
        F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        _count_of(text, SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("_lines").alias("_n_lines"), F.size(F.array_distinct("_hash")).alias("_distinct"),
        _count_of(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("_upper"),
        _count_of(text, "!?").alias("_marks"))
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return out.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("n_symbols") / chars).alias("symbol_share"),
        (F.col("_upper") / chars).alias("upper_share"),
        (F.col("_marks") / chars).alias("mark_share"),
        (F.col("word_chars") / words).alias("mean_word"),
        (F.col("_distinct") / words).alias("distinct_share"),
        (F.col("n_dup_lines") / F.greatest("_n_lines", F.lit(1))).alias("dup_line_share"),
        (F.col("n_repeat_words") / words).alias("repeat_share"))


@dataclass(frozen=True)
class Rule:
    """Reject a document where all ``(feature, above, threshold)`` tests hold."""

    tests: tuple[tuple[str, bool, float], ...]

    def covers(self, row) -> bool:
        return all((row[f] > t) == above for f, above, t in self.tests)

    def column(self) -> Column:
        hit = F.lit(True)
        for feature, above, threshold in self.tests:
            hit = hit & (F.col(feature) > threshold if above else F.col(feature) <= threshold)
        return hit


def _precision(rule: Rule, rows: list) -> tuple[float, int]:
    hit = [r["label"] for r in rows if rule.covers(r)]
    poor = sum(1 for x in hit if x == 0)
    return (poor + 1) / (len(hit) + 2), poor


def _grow(rows: list, cuts: dict[str, list[float]], most_tests: int) -> Rule:
    """Add the test with the largest information gain until only poor rows are covered."""
    tests, left = (), rows
    while len(tests) < most_tests:
        poor = sum(1 for r in left if r["label"] == 0)
        if not poor or poor == len(left):
            break
        before, best = math.log2(poor / len(left)), (0.0, None, left)
        for feature, thresholds in cuts.items():
            ordered = sorted((r[feature], r["label"]) for r in left)
            for above in (True, False):
                run = ordered[::-1] if above else ordered
                k = hits = 0
                for t in (thresholds[::-1] if above else thresholds):
                    while k < len(run) and (run[k][0] > t if above else run[k][0] <= t):
                        hits += run[k][1] == 0
                        k += 1
                    gain = hits * (math.log2(hits / k) - before) if hits else 0.0
                    if gain > best[0] + 1e-9:
                        best = (gain, (feature, above, t), None)
        if best[1] is None:
            break
        tests += (best[1],)
        left = [r for r in left if Rule(tests[-1:]).covers(r)]
    return Rule(tests)


def learn_rules(rows: list, most_rules: int = 12, most_tests: int = 3,
                least_precision: float = 0.9, least_hits: int = 3) -> list[Rule]:
    """An ordered list of rejecting rules from rows with the features and ``label`` (0: poor)."""
    cuts = {}
    for f in FEATURES:
        values = sorted({r[f] for r in rows})
        picks = sorted({values[len(values) * k // 64] for k in range(64)}) if values else []
        cuts[f] = [(a + b) / 2 for a, b in zip(picks, picks[1:])]
    grow = [r for i, r in enumerate(rows) if i % 3]
    prune = [r for i, r in enumerate(rows) if not i % 3]
    found: list[Rule] = []
    while len(found) < most_rules:
        rule = _grow(grow, cuts, most_tests)
        if not rule.tests:
            break
        while len(rule.tests) > 1:
            shorter = Rule(rule.tests[:-1])
            if _precision(shorter, prune)[0] < _precision(rule, prune)[0]:
                break
            rule = shorter
        share, hits = _precision(rule, grow + prune)
        if share < least_precision or hits < least_hits:
            break
        found.append(rule)
        grow = [r for r in grow if not rule.covers(r)]
        prune = [r for r in prune if not rule.covers(r)]
    return found


def fit_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000) -> list[Rule]:
    """Learn the list from at most ``sample_rows`` labelled documents (``labels.quality``)."""
    sample = labelled_texts(docs, labels, "quality", sample_rows)
    rows = with_statistics(sample.select(F.struct("label", F.xxhash64("text").alias("h"))
                                         .alias("doc_id"), "text"))
    rows = rows.select(F.col("doc_id.label").alias("label"), F.col("doc_id.h").alias("h"), *FEATURES)
    return learn_rules(sorted((r.asDict() for r in rows.collect()), key=lambda r: r["h"]))


def judge_quality(docs: DataFrame, rules: list[Rule], least_words: int = 20,
                  most_repeated: int = 30) -> DataFrame:
    """Statistics per document with ``base_failed`` and ``kept``.

    A document fails the base with fewer than ``least_words`` words or more than
    ``most_repeated`` percent repeated words; it is kept if it passes and no rule rejects it.
    """
    base = ((F.col("n_words") < least_words)
            | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")))
    keep = F.when(F.col("base_failed"), False)
    for rule in rules:
        keep = keep.when(rule.column(), False)
    return (with_statistics(docs).withColumn("base_failed", base)
            .withColumn("kept", keep.otherwise(True)))


def drop_poor(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows of ``docs`` that are kept, with their own columns."""
    carried = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc_id"), "text")
    # The row number keeps Spark from copying the statistics into the filter, where it would
    # compute them anew for every word.
    judged = judge_quality(carried, rules).select("doc_id", "kept",
                                                  F.monotonically_increasing_id().alias("_number"))
    return judged.where("kept and _number >= 0").select("doc_id.*")
