"""Byte-pair encoding over arrays: many short symbol sequences are merged at the same time.

Sequences of similar length share a matrix. Every step finds each row's pair of lowest rank
(the leftmost of equals) and merges it, in all rows at once; linked lists of positions keep a
step's cost independent of the symbols already merged. Very long sequences, which are rare,
take an ordinary priority queue with the same order of merges.

Vocabulary files are read once, where the job starts, and travel to the tasks as arrays.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable

import numpy as np

NO_PAIR = np.int32(2**31 - 1)
# Symbols that stand for a character outside the vocabulary are UNKNOWN plus its code point.
UNKNOWN = 1 << 20
_SPAN = 1 << 22
_LONG = 512
_WIDTHS = (4, 6, 8, 10, 12, 16, 20, 26, 34, 48, 80, 160, _LONG)

Skip = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``start, start + 1, ...`` of every range, one range after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class PairMerges:
    """Which neighbouring symbols merge, in which order of rank, into which symbol."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, merged: np.ndarray):
        self.pairs = left.astype(np.int64) * _SPAN + right
        # The last entry stands for "no such pair".
        self.ranks = np.append(rank, NO_PAIR).astype(np.int32)
        self.merged = np.append(merged, -1).astype(np.int32)
        # A hash table with linear probing: slot -> pair and its entry.
        self.bits = int(np.ceil(np.log2(len(left) + 1))) + 2
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.entry = np.full(1 << self.bits, len(left), np.int32)
        rest, slots = np.arange(len(left)), self._slots(self.pairs)
        while len(rest):
            free = np.flatnonzero(self.keys[slots] < 0)
            free = free[np.unique(slots[free], return_index=True)[1]]
            self.keys[slots[free]], self.entry[slots[free]] = self.pairs[rest[free]], rest[free]
            rest, slots = np.delete(rest, free), np.delete(slots, free)
            slots = (slots + 1) & (len(self.keys) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).view(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (``NO_PAIR`` if none) and merged symbol of each pair."""
        keys = np.where(right < 0, np.int64(-2), left.astype(np.int64) * _SPAN + right)
        slots = self._slots(keys)
        held, entry = self.keys[slots], self.entry[slots]
        other = np.flatnonzero((held != keys) & (held != -1))
        entry[other] = len(self.pairs)
        while len(other):
            slots[other] = (slots[other] + 1) & (len(self.keys) - 1)
            held = self.keys[slots[other]]
            hit = held == keys[other]
            entry[other[hit]] = self.entry[slots[other[hit]]]
            other = other[~hit & (held != -1)]
        return self.ranks[entry], self.merged[entry]

    def apply(self, symbols: np.ndarray, lengths: np.ndarray, skip: Skip | None = None) -> np.ndarray:
        """Merge the sequences laid out one after another in ``symbols``.

        Returns an array of the same layout, where symbols merged into one before them are -1.
        ``skip`` is asked about every candidate merge, by sequence, position, left and right
        symbol; a skipped candidate comes back only if one of its symbols changes.
        """
        out, starts = symbols.astype(np.int32), np.cumsum(lengths) - lengths
        shortest = 2
        for width in _WIDTHS:
            rows = np.flatnonzero((lengths >= shortest) & (lengths <= width))
            shortest = width + 1
            for part in range(0, len(rows), 1 << 15):
                some = rows[part : part + (1 << 15)]
                if len(some):
                    self._merge_rows(out, some, starts[some], lengths[some], width, skip)
        for row in np.flatnonzero(lengths > _LONG):
            span = slice(starts[row], starts[row] + lengths[row])
            out[span] = self._merge_long(out[span], row, skip)
        return out

    def _merge_rows(self, out, rows, starts, lengths, width, skip) -> None:
        columns = width + 2  # a guard on either side
        inside = np.arange(1, width + 1) <= lengths[:, None]
        symbol = np.full((len(rows), columns), -1, np.int32)
        source = (starts[:, None] + np.arange(width))[inside]
        symbol[:, 1:-1][inside] = out[source]
        rank = np.full((len(rows), columns), NO_PAIR, np.int32)
        target = np.zeros((len(rows), columns), np.int32)
        pairs = inside[:, 1:]
        found = self.find(symbol[:, 1:-2][pairs], symbol[:, 2:-1][pairs])
        rank[:, 1:-2][pairs], target[:, 1:-2][pairs] = found
        after = np.arange(1, symbol.size + 1, dtype=np.int32)
        before = after - np.int32(2)
        s, r, t = symbol.ravel(), rank.ravel(), target.ravel()
        live = np.arange(len(rows))
        while len(live):
            best = (rank if len(live) == len(rows) else rank[live]).argmin(1)
            at = live * columns + best
            more = r[at] != NO_PAIR
            live, at = live[more], at[more]
            if skip is not None and len(live):
                drop = skip(rows[live], best[more], s[at], s[after[at]])
                r[at[drop]] = NO_PAIR
                at = at[~drop]
            gone = after[at]
            following, previous = after[gone], before[at]
            s[at] = t[at]
            s[gone], r[gone] = -1, NO_PAIR
            after[at], before[following] = following, at
            r[at], t[at] = self.find(s[at], s[following])
            r[previous], t[previous] = self.find(s[previous], s[at])
        out[source] = symbol[:, 1:-1][inside]

    def _merge_long(self, symbols, row, skip) -> np.ndarray:
        s = symbols.tolist()
        if "_known" not in self.__dict__:  # made once, where the first long word turns up
            self._known = dict(zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.merged.tolist())))
        known = self._known
        after, before = list(range(1, len(s) + 1)), list(range(-1, len(s) - 1))
        agenda: list[tuple[int, int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(s) and (pair := known.get(s[i] * _SPAN + s[after[i]])):
                heapq.heappush(agenda, (pair[0], i, s[i], s[after[i]], pair[1]))

        for i in range(len(s)):
            offer(i)
        while agenda:
            _, i, left, right, merged = heapq.heappop(agenda)
            j = after[i]
            if s[i] != left or j >= len(s) or s[j] != right:
                continue
            if skip is not None and skip(*(np.array([x]) for x in (row, i + 1, left, right)))[0]:
                continue
            s[i], s[j], after[i] = merged, -1, after[j]
            if after[j] < len(s):
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return np.array(s, np.int32)


class PieceVocabulary:
    """A SentencePiece BPE model with byte fallback and no text normalisation but the leading space."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(n)]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        special = {i for i in range(n) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.silent = [i for i in special if not model.is_byte(i)]
        ids = {piece: i for i, piece in enumerate(self.pieces) if i not in special}
        scores = np.array([model.get_score(i) for i in range(n)])
        ranks = np.unique(-scores, return_inverse=True)[1]
        self.symbol = np.arange(0x110000, dtype=np.int32) + UNKNOWN
        # Where a text can be cut: no piece has the first kind after another character, or the second before one.
        self.opens, self.closes = np.ones(0x110000, bool), np.ones(0x110000, bool)
        pairs = []
        for piece, i in ids.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
            elif set(piece) != {"▁"}:
                self.opens[[ord(c) for c in piece[1:]]] = False
                self.closes[[ord(c) for c in piece[:-1]]] = False
        part = lambda text: ids.get(text, UNKNOWN + ord(text) if len(text) == 1 else None)
        for piece, i in ids.items():
            for k in range(1, len(piece)):
                left, right = part(piece[:k]), part(piece[k:])
                if left is not None and right is not None:
                    pairs.append((left, right, ranks[i], i))
        self.merges = PairMerges(*np.array(pairs).T)
        self.symbol[32] = self.symbol[0x2581]

    def cuts(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of independent segments of the texts ``points[start:end]``: no piece crosses their borders."""
        space = (points == 32) | (points == 0x2581)
        cut = self.opens[points]
        cut[1:] |= self.closes[points[:-1]]
        cut[1:] &= ~(space[1:] & space[:-1])
        cut[1:] |= space[1:] & ~space[:-1]
        # A run of spaces stays with the word after it.
        cut[1:] &= ~(space[:-1] & ~space[1:])
        cut[starts[starts < ends]] = True
        cut[ends] = False
        at = np.flatnonzero(cut)
        row = np.searchsorted(starts, at, "right") - 1
        return at, np.minimum(np.append(at[1:], len(points)), ends[row])


class ByteVocabulary:
    """A byte-level BPE tokenizer file whose text is first split into words, numbers and signs."""

    WORD, NUMBER, SPACE, OTHER, END = range(5)
    # White space outside ASCII, as regular expressions define it.
    WHITE = [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids = content["model"]["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"]]
        self.merges = PairMerges(
            *np.array([(ids[a], ids[b], k, ids[a + b]) for k, (a, b) in enumerate(pairs)]).T
        )
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        # Bytes without a printable form are written as the characters from U+0100 on, in order.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = iter(range(256, 512))
        self.byte_ids = np.array([ids[chr(b if b in plain else next(rest))] for b in range(256)], np.int32)
        self._kinds: np.ndarray | None = None

    @property
    def kinds(self) -> np.ndarray:
        if self._kinds is None:
            import unicodedata

            kind = {"L": self.WORD, "N": self.NUMBER}
            self._kinds = np.array([kind.get(unicodedata.category(chr(c))[0], self.OTHER) for c in range(0x110000)], np.int8)
            self._kinds[self.WHITE] = self.SPACE
        return self._kinds

    def words(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the units that merges stay within.

        Runs of letters, digits or signs take one space before them; other white space stands
        alone; English endings such as 's and 'll are units of their own.
        """
        kind = self.kinds[points]
        kind[ends] = self.END
        cut = np.ones(len(points) + 1, bool)
        cut[1:-1] = kind[1:] != kind[:-1]
        cut[:-1][kind == self.END] = False
        cut[starts] = True
        first = np.flatnonzero(cut[:-1])
        first = first[(kind[first] != self.SPACE) & (kind[first] != self.END)]
        inner = first[~np.isin(first, starts, assume_unique=True)] if len(first) else first
        spaced = inner[kind[inner - 1] == self.SPACE]
        # The last white space before a unit starts a unit; a plain space takes the unit along.
        cut[spaced - 1] = True
        joined = spaced[points[spaced - 1] == 32]
        cut[joined] = False
        mark = first[(points[first] == 39) & cut[first]]
        padded = np.append(points, [0, 0, 0])
        one, two = padded[mark + 1], padded[mark + 2]
        single = np.isin(one, [ord(c) for c in "stmd"])
        double = ((one == 114) | (one == 118)) & (two == 101) | (one == 108) & (two == 108)
        for ending, size in ((mark[single], 2), (mark[double], 3)):
            cut[ending + 1] = False
            following = ending + size
            cut[following[kind[np.minimum(following, len(kind) - 1)] == self.WORD]] = True
        cut[ends] = False
        at = np.flatnonzero(cut[:-1])
        row = np.searchsorted(starts, at, "right") - 1
        return at, np.minimum(np.append(at[1:], len(points)), ends[row])
