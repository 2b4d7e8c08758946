"""A compact n-gram trie with Elias-Fano coded levels.

Level n holds the n-grams as children of their first n-1 words.  The children of
a node are stored next to each other, sorted by word; a monotone sequence of
pointers says where each node's children begin.  Words are made monotone over a
whole level by adding a base per parent, so both sequences are Elias-Fano coded.
A look-up searches the successor of a word relative to its context's base.
Smoothed log probabilities and back-off weights are quantised to 16 bits.

All levels lie in one memory map.
"""

from __future__ import annotations

import mmap

import numpy as np

# Steps per unit of log10; codes reach down to 10 to the power -16.
STEPS = 4096
_POPCOUNT = np.array([bin(b).count("1") for b in range(256)], np.uint8)
# Place of the k-th set bit of a byte, counted from the high end.
_PLACE = np.array([[([i for i in range(8) if b >> (7 - i) & 1] + [0] * 8)[k] for k in range(8)]
                   for b in range(256)], np.uint8)


def to_codes(log_values: np.ndarray) -> np.ndarray:
    """Quantise log10 values of at most 0."""
    return np.clip(np.rint(-log_values * STEPS), 0, 65535).astype(np.uint16)


def from_codes(codes: np.ndarray) -> np.ndarray:
    return codes.astype(np.float64) / -STEPS


class EliasFano:
    """A sorted sequence in about 3 + log2(largest / length) bits per element.

    The low bits of all elements are packed; the high parts are written in unary.
    One sparse directory says in which byte every eighth element lies.  Two others say
    how many elements come before every eighth high part, and how many more before each.
    """

    def __init__(self, size: int, shift: int, low: np.ndarray, high: np.ndarray, ranks: np.ndarray,
                 bytes_: np.ndarray, heads: np.ndarray, steps: np.ndarray):
        self.size, self.shift, self.high, self.ranks = size, shift, high, ranks
        self.bytes, self.heads, self.steps = bytes_, heads, steps
        # the eight bytes from each byte on, as one number
        self.low = np.ndarray(len(low) - 7, np.dtype("<u8"), low, strides=(1,))

    @staticmethod
    def arrays(values: np.ndarray) -> tuple[int, int, list[np.ndarray]]:
        """(length, low bits per element, the six arrays of the constructor)."""
        values = values.astype(np.int64)
        size, top = len(values), int(values[-1]) + 1 if len(values) else 1
        shift = max(0, (top // max(size, 1)).bit_length() - 1)
        bits = np.empty((size, shift), np.uint8)
        for k in range(shift):
            bits[:, k] = values >> k & 1
        low = np.concatenate([np.packbits(bits.ravel(), bitorder="little"), np.zeros(8, np.uint8)])
        parts = values >> shift
        ones = parts + np.arange(size)
        unary = np.zeros(int(ones[-1]) + 1 if size else 0, np.uint8)
        unary[ones] = 1
        high = np.packbits(unary)
        ranks = np.concatenate([[0], np.cumsum(_POPCOUNT[high], dtype=np.int64)]).astype(np.uint32)
        before = np.searchsorted(parts, np.arange((int(parts[-1]) + 1 if size else 0) + 1))
        heads = before[::8]
        steps = before - np.repeat(heads, 8)[:len(before)]
        small = np.min_scalar_type(int(steps.max()))
        return size, shift, [low, high, ranks, (ones[::8] >> 3).astype(np.uint32), heads.astype(np.uint32),
                             steps.astype(small)]

    def at(self, index: np.ndarray) -> np.ndarray:
        """Elements at the given places."""
        byte = self.bytes[index >> 3].astype(np.int64)
        behind = np.flatnonzero(self.ranks[byte + 1] <= index)
        for _ in range(4):
            if not len(behind):
                break
            byte[behind] += 1
            behind = behind[self.ranks[byte[behind] + 1] <= index[behind]]
        byte[behind] = np.searchsorted(self.ranks, index[behind], "right") - 1  # after a wide gap
        place = byte * 8 + _PLACE[self.high[byte], index - self.ranks[byte]]
        return (place - index) << self.shift | self._low_bits(index)

    def _low_bits(self, index: np.ndarray) -> np.ndarray:
        start = index * self.shift
        word = self.low[start >> 3] >> (start & 7).astype(np.uint64)
        return (word & np.uint64((1 << self.shift) - 1)).astype(np.int64)

    def _before(self, part: np.ndarray) -> np.ndarray:
        """How many elements have a smaller high part."""
        return self.heads[part >> 3].astype(np.int64) + self.steps[part]

    def successor(self, wanted: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First places in [begin, end) whose element is at least ``wanted``, else ``end``; whether it is equal.

        Elements with the high part of ``wanted`` lie together, and few share one; only
        their low bits are compared.
        """
        part = np.minimum(wanted >> self.shift, len(self.steps) - 2)
        rest = wanted - (part << self.shift)
        low = np.clip(self._before(part), begin, end)
        last = np.clip(self._before(part + 1), begin, end)
        high, open_ = last.copy(), np.flatnonzero(low < last)
        while len(open_):
            middle = (low[open_] + high[open_]) >> 1
            less = self._low_bits(middle) < rest[open_]
            low[open_[less]] = middle[less] + 1
            high[open_[~less]] = middle[~less]
            open_ = open_[low[open_] < high[open_]]
        equal = low < last
        equal[equal] = self._low_bits(low[equal]) == rest[equal]
        return low, equal


class NgramTrie:
    """Levels are added from the shortest n-grams to the longest."""

    def __init__(self, vocabulary: int):
        self.vocabulary = vocabulary
        self.levels: list[dict] = []
        self._maps: list[mmap.mmap] = []

    def _mapped(self, arrays: list[np.ndarray]) -> list[np.ndarray]:
        starts, size = [], 0
        for a in arrays:
            starts.append(size)
            size += -(-a.nbytes // 8) * 8
        block = mmap.mmap(-1, max(size, 1))
        self._maps.append(block)
        out = []
        for a, start in zip(arrays, starts, strict=True):
            view = np.frombuffer(block, a.dtype, a.size, start)
            view[:] = a
            out.append(view)
        return out

    def add_level(self, parents: np.ndarray, words: np.ndarray, probabilities: np.ndarray,
                  backoffs: np.ndarray) -> None:
        """Add n-grams sorted by (parent, word), with log10 probabilities and back-off weights.

        ``parents`` are places in the level above; the first level has none and holds
        every word of the vocabulary in order.
        """
        codes = [to_codes(probabilities), to_codes(backoffs)]
        if not self.levels:
            mapped = self._mapped(codes)
            self.levels.append({"size": len(words), "codes": mapped})
            return
        above = self.levels[-1]["size"]
        pointers = np.searchsorted(parents, np.arange(above + 1))
        size_p, shift_p, arrays_p = EliasFano.arrays(pointers)
        size_w, shift_w, arrays_w = EliasFano.arrays(parents.astype(np.int64) * self.vocabulary + words)
        mapped = self._mapped([*codes, *arrays_p, *arrays_w])
        self.levels.append({
            "size": len(words), "codes": mapped[:2], "pointers": EliasFano(size_p, shift_p, *mapped[2:8]),
            "words": EliasFano(size_w, shift_w, *mapped[8:14])})

    def find(self, level: int, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Places of the given children in a level (from 1), or -1."""
        found = np.full(len(words), -1, np.int64)
        rows, store = np.flatnonzero(parents >= 0), self.levels[level]
        if len(rows) and store["size"]:
            above = parents[rows]
            place, hit = store["words"].successor(
                above * self.vocabulary + words[rows], store["pointers"].at(above), store["pointers"].at(above + 1))
            found[rows[hit]] = place[hit]
        return found

    def log_probabilities_at(self, level: int, place: np.ndarray) -> np.ndarray:
        """Stored log10 probabilities of n-grams, by their places in a level."""
        return from_codes(self.levels[level]["codes"][0][place])

    def log_probabilities(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """log10 probability of each word given the words before it in its text.

        ``first`` marks where a text begins; contexts never reach across.
        """
        place = words.astype(np.int64)
        result = from_codes(self.levels[0]["codes"][0][place])
        for level in range(1, len(self.levels)):
            context = np.full(len(words), -1, np.int64)
            context[1:] = place[:-1]
            context[first] = -1
            place = self.find(level, context, words)
            hit, known = place >= 0, context >= 0
            missed = known & ~hit
            result[missed] += from_codes(self.levels[level - 1]["codes"][1][context[missed]])
            result[hit] = from_codes(self.levels[level]["codes"][0][place[hit]])
        return result
