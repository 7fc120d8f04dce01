"""Exact token ids of whole texts, by two kinds of tokenizer.

Byte-level BPE is run by a faster library with the same merges.  The other kind drops white space and
never merges across words, so the ids of a text are the ids of its words in a row: each worker process
keeps the ids of the words it has met (up to a fixed number) and asks the tokenizer only for new ones,
many at a time.  Texts whose white space makes words ambiguous, and those that hold the name of a special
token, go to the tokenizer whole, so the ids are those of the plain call in every case.
"""

from __future__ import annotations

import json
import re
import struct
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Control characters that Python takes for white space and tokenizers do not.
ODD_SPACE = re.compile("[\x1c-\x1f]")
# Words that could join the digit put between words, or that need care with letter categories.
NEEDS_OWN_CALL = re.compile("[\\d\xb2\xb3\xb9\xbc-\xbe]|[^\x00-ɏ]|^$")
# Words of letters alone, and with one mark after them: letters and marks are never merged.
LETTERS = re.compile("[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+")
MARKED = re.compile("([A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+)([.,])")
# Byte-level vocabularies write a byte as its Latin-1 character where that can be printed, and the
# others in order from character 256 on.
PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTED)}
# How byte-level tokenizers of this kind split a text before merging.
BYTE_LEVEL_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
MOST_WORDS = 1_000_000


def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizers file, without special tokens.

    Its ids must follow the order of its merges, as ids that are given while learning do.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    byte_of = {chr(c): b for b, c in BYTE_CHARS.items()} | {chr(b): b for b in PRINTED}
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    ids = [model["vocab"][token] for token in merged]
    if ids != sorted(ids):
        raise ValueError(f"the ids of {path} do not follow its merges")
    ranks = {bytes([b]): model["vocab"][c] for c, b in byte_of.items()}
    ranks |= {bytes(map(byte_of.__getitem__, token)): i for token, i in zip(merged, ids)}
    return tiktoken.Encoding(path, pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})


class ByteLevelEncoder:
    """Ids of a byte-level BPE as little-endian 32-bit integers."""

    def __init__(self, path: str):
        self.path, self.fast, self.whole = path, byte_level_encoding(path), None
        with open(path, encoding="utf-8") as file:
            self.special = [token["content"] for token in json.load(file)["added_tokens"]]

    def _encode(self, text: str) -> bytes:
        if any(name in text for name in self.special):
            self.whole = self.whole or Tokenizer.from_file(self.path)
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return self.fast.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text, in order."""
        return list(map(self._encode, texts))


class WordEncoder:
    """The same for a tokenizer that drops white space, word by word."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        # Special tokens may begin or end inside a word.
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known = {}
        self.mark = self._ids("0")
        self.marks = {m: self._ids(m) for m in ".,"}

    def _ids(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def _words(self, text: str) -> list[str] | None:
        if any(name in text for name in self.special):
            return None
        return None if ODD_SPACE.search(text) else text.split()

    def _learn(self, words: set[str]) -> None:
        """Remember new words; those that end in a mark are put together from word and mark."""
        known, marked = self.known, []
        for word in words:
            parts = MARKED.fullmatch(word)
            if parts:
                marked.append((word, *parts.groups()))
        alone = words.difference(w for w, _, _ in marked)
        alone.update(base for _, base, _ in marked)
        alone = alone.difference(known)
        letters = [w for w in alone if LETTERS.fullmatch(w)]
        self._ask_model(letters)
        self._ask(alone.difference(letters))
        for word, base, mark in marked:
            known[word] = known[base] + self.marks[mark]

    def _ask(self, words: set[str]) -> None:
        plain = [w for w in words if not NEEDS_OWN_CALL.search(w)]
        mark = np.frombuffer(self.mark, "<u4")[0]
        for i in range(0, len(plain), 400):
            group = plain[i:i + 400]
            ids = np.frombuffer(self._ids(" 0 ".join(group) + " 0 "), "<u4")
            ends = np.flatnonzero(ids == mark)
            if len(ends) == len(group):
                start = 0
                for word, end in zip(group, ends.tolist()):
                    self.known[word] = ids[start:end].tobytes()
                    start = end + 1
        for word in words:
            if word not in self.known:
                self.known[word] = self._ids(word)

    def _ask_model(self, words: list[str]) -> None:
        """Words of letters are single pieces, so the merges apply to them directly."""
        merge, known = self.tokenizer.model.tokenize, self.known
        for word in words:
            text = word.lower()
            if not text.isascii():
                text = text.encode().decode("latin-1").translate(BYTE_CHARS)
            ids = [t.id for t in merge(text)]
            known[word] = struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text, in order."""
        words = [self._words(text) for text in texts]
        new = set().union(*(w for w in words if w)).difference(self.known)
        if len(self.known) + len(new) > MOST_WORDS:
            self.known, new = {}, set().union(*(w for w in words if w))
        self._learn(new)
        known = self.known.__getitem__
        return [self._ids(text) if some is None else b"".join(map(known, some))
                for text, some in zip(texts, words)]


@lru_cache(maxsize=2)
def encoder(path: str, spaced: bool) -> ByteLevelEncoder | WordEncoder:
    """The worker process's encoder for a tokenizer file; ``spaced`` if its tokens hold white space."""
    return ByteLevelEncoder(path) if spaced else WordEncoder(path)
