"""Two tokenizers' cuts against whole-text encodings and all pairs of tokens."""

import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feewatch.llm.alignment import align_tokenizers
from feewatch.llm.encoding import BYTE_CHARS, PRINTED

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], name)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
TEXTS = ["The quick brown fox.", "The quick brown fox.", "The quick brown fox.", None, "", " ", "  two  spaces ",
         "line\nline\n\n next\r\nfoo;\r bar\t\tx", "tokens <s> </s> <|endoftext|>", "mark ▁ here", "éá ﬁ ½ 漢字かな",
         "\x00\x1c nul", "no break 　wide", "x" * 3000, "word " * 2000, "😀 family 👨‍👩‍👧", "it's we'll 12345 6.7"]


def brute_force(texts):
    """``n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` of every text."""
    a, b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    byte_of = {chr(c): x for x, c in BYTE_CHARS.items()} | {chr(x): x for x in PRINTED}
    cuts = []
    for text in texts:
        ids_a, ids_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        parts_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
        parts_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                   else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        raw = (" " + (text or "")).encode()
        if not text or b"".join(parts_a) != raw or b"".join(parts_b) != raw:
            cuts.append(None)
            continue
        spans = [[(len(b"".join(p[:i])), len(b"".join(p[:i + 1]))) for i in range(len(p))] if len(p) < 3000
                 else None for p in (parts_a, parts_b)]
        links = [(x, y) for x, (s, e) in zip(ids_a, spans[0]) for y, (t, f) in zip(ids_b, spans[1]) if s < f and t < e]
        ends = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups = [",".join(str(i) for i, (s, e) in zip(ids_a, spans[0]) if start <= s < end) + "|"
                  + ",".join(str(i) for i, (s, e) in zip(ids_b, spans[1]) if start <= s < end)
                  for start, end in zip([0, *ends], ends)]
        cuts.append((len(ids_a), len(ids_b), groups, links))
    counts = Counter(link for cut in cuts if cut for link in cut[3])
    best = {}
    for (_, y), times in counts.items():
        best[y] = max(best.get(y, 0), times)
    return [(0, 0, 0, 0, 0, 0, "") if cut is None else (
        cut[0], cut[1], len(cut[2]), len(cut[3]), sum(counts[k] == best[k[1]] for k in cut[3]),
        sum(counts[k] for k in cut[3]), hashlib.sha256(";".join(cut[2]).encode()).hexdigest())
        for cut in cuts]


@pytest.mark.parametrize("most_pairs", [4_000_000, 40])
def test_alignment_matches_brute_force(spark, most_pairs):
    docs = spark.createDataFrame([(i if i != 2 else None, t, "x") for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, pairs string")
    got = {r.doc_id: tuple(r)[1:] for r in align_tokenizers(docs, A, B, most_pairs).collect()}
    want = {i if i != 2 else None: row for i, row in enumerate(brute_force(TEXTS))}
    assert got == want
    assert got[9][0] == 0 and got[8][0] > 0  # the mark stands for a space, so that text is not restored


def test_no_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert {tuple(r) for r in align_tokenizers(docs, A, B).collect()} == {(i, 0, 0, 0, 0, 0, 0, "") for i in (1, 2)}
    assert align_tokenizers(docs.limit(0), A, B).count() == 0
