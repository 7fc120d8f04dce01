"""Find benchmark items inside documents, also where up to a fifth of their bytes were changed.

The search misses nothing within the allowed edits.  An item with ``k`` of them is cut into
``k // 2 + 1`` groups, so at least one group has one edit or none, and two of its three parts are
whole.  These pairs of parts are looked up at every byte of the documents.  A place found is then
checked in growing surroundings, first the group and then runs of three and six groups: runs of
``n`` groups with ``2n`` edits or more each would exceed ``k`` together, so one of them has fewer,
and so has a shorter run within it.  What is left is checked by its exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 32  # bytes of an item that is also found with changes
PAD = b"\n" * 192  # more than any check reads beyond a text
FACTORS = np.array([0x9E3779B1, 0x85EBCA77], np.uint32)
SPAN = 1 << 17  # bytes of text
CHUNK = 1 << 13  # rows handled at a time, so that they stay in the processor's cache
FOLD = bytes(32 if c in b" \t\n\x0b\x0c\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))
WORD = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])  # of a word, in UTF-8
FOUND = "doc_id long, item_id long, start long, length long, edits int"


class Patterns:
    """Strings whose edit distance to many places of a text is computed at once.

    Myers' bit-parallel dynamic programming with one machine word per place.  A string fills the
    upper bits of its word; the bits below match everything.  Only the lower five bits of a byte are
    compared, which tells all letters apart and can only lessen the distance.
    """

    def __init__(self, strings: list[bytes], edits: list[int], word: type):
        self.word, self.bits = word, np.dtype(word).itemsize * 8
        strings = [s[:self.bits] for s in strings]
        self.edits = np.array(edits, np.int8)
        self.sizes = np.array([len(s) for s in strings], np.int8)
        self.steps = int((self.sizes + 2 * self.edits.astype(int)).max())
        free = np.array([(1 << self.bits - len(s)) - 1 for s in strings], np.uint64)
        self.ups = (~free).astype(word)
        table = np.repeat(free[:, None], 32, axis=1)
        owner = np.repeat(np.arange(len(strings)), self.sizes)
        place = np.concatenate([np.arange(self.bits - len(s), self.bits) for s in strings])
        classes = np.frombuffer(b"".join(strings), np.uint8) & 31
        np.bitwise_or.at(table, (owner, classes), np.uint64(1) << place.astype(np.uint64))
        self.table = table.astype(word).ravel()

    def near(self, which: np.ndarray, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Rows whose string stands about ``starts`` with no more than its edits.

        ``text`` holds the lower five bits of each byte.
        """
        kept = [np.zeros(0, int)]
        for low in range(0, len(which), CHUNK):
            some = which[low:low + CHUNK]
            kept.append(low + np.flatnonzero(self._least(some, text, starts[low:low + CHUNK])
                                             <= self.edits[some]))
        return np.concatenate(kept)

    def _least(self, which: np.ndarray, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        windows = np.lib.stride_tricks.sliding_window_view(text, self.steps)
        seen = np.ascontiguousarray(windows[np.maximum(starts - self.edits[which], 0)].T)
        row = which.astype(np.int64) * 32
        up, score = self.ups[which], self.sizes[which]
        down, best, top = np.zeros_like(up), score.copy(), self.word(self.bits - 1)
        one = self.word(1)
        for step in range(self.steps):
            same = self.table.take(row + seen[step], mode="clip")
            flat = same | down
            across = (((same & up) + up) ^ up) | same
            more, less = down | ~(across | up), up & across
            score += (more >> top).astype(np.int8) - (less >> top).astype(np.int8)
            np.minimum(best, score, out=best)
            more, less = more << one, less << one
            up, down = less | ~(flat | more), more & flat
        return best


class Pairs:
    """Places in strings, looked up by two whole parts that lie a fixed distance apart.

    Each entry is ``(first part, second part, group, place in the group, next bytes, their
    distance)``.  The next bytes are three that adjoin a whole part; those before it are reversed and
    have a negative distance.  Where fewer adjoin, the part itself is named, which always fits.
    """

    def __init__(self, distance: int, sizes: tuple[int, int], entries: list[tuple]):
        self.distance, self.sizes = distance, sizes
        self.shift = np.uint32(32 - min(26, max(16, len(entries).bit_length() + 4)))
        first, second, following = (np.array([int.from_bytes(e[i], "little") for e in entries],
                                             np.uint32) for i in (0, 1, 4))
        slots = (first * FACTORS[0] ^ second * FACTORS[1]) >> self.shift
        order = np.argsort(slots, kind="stable")
        self.group, self.inside, self.beyond = (np.array([e[i] for e in entries])[order]
                                                for i in (2, 3, 5))
        self.following = following[order]
        times = np.bincount(slots, minlength=1 << 32 - int(self.shift))
        self.bounds = np.concatenate(([0], np.cumsum(times)))
        self.used = np.zeros(len(times), bool)
        self.used[slots] = True

    def places(self, fours: np.ndarray, low: int,
               mixed: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group, its supposed start and the place that matched, for ``SPAN`` places from ``low``.

        ``fours`` has the 4 bytes from each place; ``mixed`` keeps what other pairs can use again.
        """
        for key in enumerate(self.sizes):
            if key not in mixed:
                mixed[key] = (fours[low:low + SPAN + 16] & np.uint32((1 << 8 * key[1]) - 1)
                              ) * FACTORS[key[0]]
        first, second = (mixed[key] for key in enumerate(self.sizes))
        slots = (first[:-self.distance] ^ second[self.distance:])[:SPAN] >> self.shift
        slots = slots.astype(np.intp)
        at = np.flatnonzero(self.used[slots])
        slots = slots[at]
        begins = self.bounds[slots]
        times = self.bounds[slots + 1] - begins
        row = np.repeat(np.arange(len(at)), times)
        entry = (begins - np.cumsum(times) + times)[row] + np.arange(len(row))
        at = at[row] + low
        beyond = self.beyond[entry]
        text = fours[at + beyond]
        text = np.where(beyond < 0, text.byteswap(), text)
        keep = np.flatnonzero(_one_edit(self.following[entry], text))
        at, entry = at[keep], entry[keep]
        return self.group[entry], at - self.inside[entry], at


def _one_edit(three: np.ndarray, four: np.ndarray) -> np.ndarray:
    """Whether three bytes can begin four others with one edit or none; it may err towards yes."""
    low, byte = np.uint32(0xFFFF), np.uint32(8)
    apart, late = three ^ four, three >> byte
    return ((apart & low == 0) | (apart & np.uint32(0xFF00FF) == 0)  # the last or middle one changed
            | (apart & np.uint32(0xFFFF00) == 0) | ((late ^ four) & low == 0)  # the first one
            | ((late ^ four >> np.uint32(16)) & low == 0)  # one more byte in the text
            | (((late ^ four) & np.uint32(0xFF00) | apart & np.uint32(0xFF)) == 0))  # middle missing


def closest(pattern: bytes, text: bytes) -> tuple[int, int]:
    """Least edit distance of ``pattern`` to any part of ``text`` and where the first such part ends.

    Myers' bit-parallel dynamic programming, one column per byte of the text.
    """
    size, places = len(pattern), {}
    for i, c in enumerate(pattern):
        places[c] = places.get(c, 0) | 1 << i
    full, top = (1 << size) - 1, 1 << size - 1
    up, down, score, best = full, 0, size, (size, 0)
    for end, c in enumerate(text, 1):
        same = places.get(c, 0)
        flat = same | down
        across = (((same & up) + up) ^ up) | same
        more, less = down | ~(across | up) & full, up & across
        score += bool(more & top) - bool(less & top)
        more, less = more << 1 & full, less << 1 & full
        up, down = less | ~(flat | more) & full, more & flat
        if score < best[0]:
            best = (score, end)
    return best


class ShortItems:
    """Items that count as found only unchanged and as whole words, looked up by rolling hashes."""

    FACTOR = 0x9E3779B97F4A7C15
    INVERSE = pow(FACTOR, -1, 1 << 64)

    def __init__(self, items: list[tuple[int, bytes]]):
        self.ids: dict[bytes, list[int]] = {}
        for item_id, text in items:
            self.ids.setdefault(text, []).append(item_id)
        self.texts: dict[int, list[bytes]] = {}
        for text in self.ids:
            self.texts.setdefault(len(text), []).append(text)
        self.keys = {size: np.sort(np.concatenate([
            self._hashes(np.frombuffer(t, np.uint8), np.zeros(1, int), size) for t in texts]))
            for size, texts in self.texts.items()}

    def _sums(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Running sums of the bytes times rising powers, and what takes a place's power out."""
        powers = np.full((2, len(text) + 1), [[self.FACTOR], [self.INVERSE]], np.uint64)
        powers[:, 0] = 1
        rising, falling = np.cumprod(powers, axis=1, dtype=np.uint64)
        sums = np.cumsum((text + np.uint64(1)) * rising[:-1], dtype=np.uint64)
        return np.concatenate((np.zeros(1, np.uint64), sums)), falling

    def _hashes(self, text: np.ndarray, starts: np.ndarray, size: int, sums=None) -> np.ndarray:
        total, falling = sums or self._sums(text)
        return (total[starts + size] - total[starts]) * falling[starts]

    def matches(self, joined: bytes, first: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """``(text number, item id, start, length, 0)``, the first place of each item in a text."""
        if not self.ids:
            return
        text = np.frombuffer(joined, np.uint8)
        word = WORD[text]
        edge = np.concatenate(([True], ~(word[1:] & word[:-1]), [True]))
        sums = self._sums(text)
        for size, keys in self.keys.items():
            starts = np.flatnonzero(edge[:-size] & edge[size:])
            found = self._hashes(text, starts, size, sums)
            near = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
            hit = np.flatnonzero(keys[near] == found)
            number = np.searchsorted(first, starts[hit], "right") - 1
            _, once = np.unique(number * len(keys) + near[hit], return_index=True)
            for k in once.tolist():
                at, n = int(starts[hit[k]]), int(number[k])
                for item_id in self.ids.get(joined[at:at + size], ()):
                    yield n, item_id, at - int(first[n]), size, 0


def _runs(start: int, stop: int, most: int) -> list[tuple[int, int]]:
    """Cut a range into even runs of at most ``most``."""
    count = -(-(stop - start) // most)
    cuts = [start + (stop - start) * i // count for i in range(count + 1)]
    return list(zip(cuts, cuts[1:]))


class ItemIndex:
    """A block of benchmark items, prepared for the search in texts."""

    def __init__(self, items: list[tuple[int, bytes]], most_edits: float):
        self.short = ShortItems([x for x in items if len(x[1]) < SHORTEST])
        self.items = [x for x in items if len(x[1]) >= SHORTEST]
        self.most_edits = most_edits
        groups, threes, sixes = [], [], []  # item, start, end, groups and the run around it
        for item, (_, text) in enumerate(self.items):
            count = int(most_edits * len(text)) // 2 + 1
            cuts = [len(text) * i // count for i in range(count + 1)]
            for six in _runs(0, count, 6):
                sixes.append((item, cuts[six[0]], cuts[six[1]], six[1] - six[0], 0))
                for three in _runs(*six, 3):
                    threes.append((item, cuts[three[0]], cuts[three[1]], three[1] - three[0],
                                   len(sixes) - 1))
                    groups += [(item, cuts[i], cuts[i + 1], 1, len(threes) - 1)
                               for i in range(*three)]
        self.levels = []
        for runs, word in ((groups, np.uint16), (threes, np.uint32), (sixes, np.uint64)):
            if runs:
                item, start, _, _, outer = np.array(runs).T
                strings = [self.items[i][1][a:b] for i, a, b, _, _ in runs]
                self.levels.append((Patterns(strings, [2 * r[3] - 1 for r in runs], word),
                                    item, start, outer))
        self.pairs = self._pairs(groups)

    def _pairs(self, groups: list[tuple]) -> list[Pairs]:
        found: dict[tuple[int, int], list] = {}
        for number, (item, start, end, _, _) in enumerate(groups):
            text = self.items[item][1][start:min(end, start + 10)]
            side = min(3, (len(text) + 1) // 3)
            left, middle, right = text[:side], text[side:-side], text[-side:]
            add = found.setdefault
            for part, inside in ((left + middle, 0), (middle + right, side)):  # an end was changed
                half = len(part) // 2
                beyond = (left[::-1], -4) if inside else (right, len(part))
                beyond = beyond if side == 3 else (part[:3], 0)
                add((half, half, len(part) - half), []).append(
                    (part[:half], part[half:], number, inside, *beyond))
            beyond = (middle[:3], side) if len(middle) >= 3 else (left, 0)
            for moved in (-1, 0, 1):  # the middle was changed
                add((len(text) - side + moved, side, side), []).append(
                    (left, right, number, 0, *beyond))
        return [Pairs(key[0], key[1:], entries) for key, entries in found.items()]

    def candidates(self, text: np.ndarray, first: np.ndarray) -> dict[tuple[int, int], list[int]]:
        """The sorted supposed starts by text number and item.

        The number is that of the text that holds the matching part, as the item may start before it.
        """
        wide, classes, found = text.astype(np.uint32), text & 31, {}
        pairwise = wide[:-1] | wide[1:] << np.uint32(8)
        fours = pairwise[:-2] | pairwise[2:] << np.uint32(16)
        if not self.items:
            return found
        rows = []
        for low in range(0, len(fours) - 16, SPAN):
            mixed = {}
            for pairs in self.pairs:
                rows.append(pairs.places(fours, low, mixed))
        which, start, at = map(np.concatenate, zip(*rows))
        keep = self.levels[0][0].near(which, classes, start)
        which, start, at = which[keep], start[keep], at[keep]
        start = start - self.levels[0][2][which]  # from here on that of the whole item
        which = self.levels[0][3][which]
        width = len(text) + max(len(t) for _, t in self.items)  # no start lies further off
        for patterns, item, inside, outer in self.levels[1:]:
            _, once = np.unique(which * (2 * width) + start + width,
                                return_index=True)
            which, start, at = which[once], start[once], at[once]
            keep = patterns.near(which, classes, start + inside[which])
            which, start, at = which[keep], start[keep], at[keep]
            owner, which = item[which], outer[which]
        number = np.searchsorted(first, at, "right") - 1
        for n, i, a in sorted(set(zip(number.tolist(), owner.tolist(), start.tolist()))):
            found.setdefault((n, i), []).append(a - int(first[n]))
        return found

    def matches(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, int, int]]:
        """``(text number, item id, start, length, edits)``, the closest place of each item."""
        joined = PAD + b"\n".join(texts) + PAD
        first = np.cumsum([len(PAD)] + [len(t) + 1 for t in texts])[:-1]
        yield from self.short.matches(joined, first)
        for (number, item), starts in self.candidates(np.frombuffer(joined, np.uint8), first).items():
            item_id, pattern = self.items[item]
            slack, text, best = int(self.most_edits * len(pattern)), texts[number], None
            place = text.find(pattern)
            if place >= 0:
                yield number, item_id, place, len(pattern), 0
                continue
            breaks = [i for i in range(1, len(starts)) if starts[i] - starts[i - 1] > len(pattern)]
            for a, b in zip([0, *breaks], [*breaks, len(starts)]):
                low = max(0, starts[a] - slack)
                part = text[low:max(0, starts[b - 1] + len(pattern) + slack)]
                edits, end = closest(pattern, part)
                if edits <= slack and (best is None or edits < best[2]):
                    length = closest(pattern[::-1], part[:end][::-1])[1]
                    best = low + end - length, length, edits
            if best:
                yield number, item_id, *best


def find_items(docs: DataFrame, benchmark: DataFrame, most_edits: float = 0.2,
               block: int = 20_000) -> DataFrame:
    """``doc_id, item_id, start, length, edits``: a row per document and item found in it.

    Texts are compared with A-Z lower-cased and every blank as a space; an item is found where at
    most the share ``most_edits`` (up to 0.3) of its bytes differs, wherever that is.
    ``start`` and ``length`` count UTF-8 bytes.
    The items are a query set against all documents: each ``block`` of them makes one pass, so the
    index that is sent to the tasks stays bounded.  Items of fewer than 32 bytes are found only
    unchanged and as whole words, since something like so short a text also occurs by chance; null
    and blank texts match nothing.
    """
    if not 0 <= most_edits <= 0.3:
        raise ValueError("most_edits must be between 0 and 0.3")
    items = (benchmark.where(F.col("text").isNotNull())
             .select(F.col("item_id").cast("long"), "text").toLocalIterator())
    found, ready = None, []

    def search(some: list[tuple[int, bytes]]) -> DataFrame:
        def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index = ItemIndex(some, most_edits)
            for batch in batches:
                for at in range(0, len(batch), 200):
                    ids = batch["doc_id"].iloc[at:at + 200].astype("Int64").tolist()
                    texts = [t.encode().translate(FOLD)
                             for t in batch["text"].iloc[at:at + 200].fillna("")]
                    out = [(ids[n], *rest) for n, *rest in index.matches(texts)]
                    if out:
                        yield pd.DataFrame(out, columns=[c.split()[0] for c in FOUND.split(", ")]
                                           ).astype({"doc_id": "Int64", "item_id": "Int64"})
        return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(parts, FOUND)

    for row in items:
        text = row.text.encode().translate(FOLD).strip()
        if text:
            ready.append((row.item_id, text))
        if len(ready) == block:
            found, ready = search(ready) if found is None else found.union(search(ready)), []
    if ready or found is None:
        last = search(ready) if ready else docs.sparkSession.createDataFrame([], FOUND)
        found = last if found is None else found.union(last)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, most_edits: float = 0.2) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found."""
    row = F.xxhash64("doc_id", "text")
    found = find_items(docs.select(row.alias("doc_id"), "text"), benchmark, most_edits)
    leaks = found.select(F.col("doc_id").alias("_row")).distinct()
    return docs.withColumn("_row", row).join(leaks, "_row", "left_anti").drop("_row")
