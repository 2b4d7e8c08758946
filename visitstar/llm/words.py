"""Word splitting shared by the text operators.

Two kinds of words are used.  *Plain words* are runs of characters other than
ASCII white space.  *Letter words* are runs of ASCII letters, ASCII digits and
any non-ASCII characters.  Both work on UTF-8 bytes and lower-case only A-Z, so
every language is treated alike and no text is cut.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_KEEP = set(range(0x30, 0x3A)) | set(range(0x61, 0x7B)) | set(range(0x80, 0x100))
_LETTER_TABLE = bytes(
    (b + 32 if 0x41 <= b <= 0x5A else b if b in _KEEP else 0x20) for b in range(256)
)
_LETTER_WORD = re.compile(rb"[^ ]+")


def text_bytes(value: str | None) -> bytes:
    """UTF-8 bytes of a text; a NULL text has none."""
    return value.encode("utf-8", "surrogatepass") if value else b""


def plain_words(data: bytes) -> list[bytes]:
    """Lower-cased runs of characters other than ASCII white space."""
    return data.lower().split()


def letter_words(data: bytes) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return data.translate(_LETTER_TABLE).split()


def letter_word_spans(data: bytes) -> list[tuple[int, int]]:
    """Byte offsets (start, end) of the letter words, in order."""
    return [m.span() for m in _LETTER_WORD.finditer(data.translate(_LETTER_TABLE))]


class CodePoints:
    """Turns byte offsets of one text into code-point offsets."""

    def __init__(self, data: bytes):
        self._starts = None
        if not data.isascii():
            raw = np.frombuffer(data, np.uint8)
            self._starts = np.cumsum((raw & 0xC0) != 0x80)

    def at(self, offset: int) -> int:
        if self._starts is None or offset == 0:
            return offset
        return int(self._starts[offset - 1])


class WordHashes(dict):
    """64-bit hashes of words, remembered for the words seen last.

    The memory is emptied when it reaches ``limit`` words, so a task's memory
    does not grow with the vocabulary; hashes do not depend on it.
    """

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


_MIX1, _MIX2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def scramble(x: np.ndarray) -> np.ndarray:
    """A fixed one-to-one mixing of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * _MIX1
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive words, in order."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for k in range(width):
        out = scramble(out * _STEP + hashes[k:k + count] + _STEP)
    return out


_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LETTERS = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_LOWER_LETTERS = _LETTERS[np.frombuffer(bytes(range(256)).lower(), np.uint8)]
_BASE = 0xD1342543DE82EF95


class Powers:
    """Powers of an odd number modulo 2^64 and of its inverse, as many as were needed so far."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def runs(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each run of ``values``, wherever it stands."""
        if len(self.up) <= len(values):
            size = 1 << int(len(values)).bit_length()
            self.up, self.down = (
                np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, base, np.uint64)])
                for base in (_BASE, pow(_BASE, -1, 1 << 64)))
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[:len(values)], out=sums[1:])
        return scramble((sums[ends] - sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


class ColumnWords:
    """The words of a column of texts: runs of anything but ASCII white space.

    ``starts`` and ``ends`` are their bytes in ``data``, where all texts stand in turn;
    ``bounds`` says which words are each text's.  A NULL text has none.
    """

    def __init__(self, column: pa.Array):
        column = column.fill_null("").cast(pa.large_binary())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        # an empty array may come without data
        whole = column.buffers()[2] if offsets[-1] > offsets[0] else b""
        self.data = np.frombuffer(whole, np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        filled = np.r_[False, ~_BLANK[self.data], False]
        first, last = filled[1:] & ~filled[:-1], filled[:-1] & ~filled[1:]
        # neighbouring texts are apart even without a blank between them
        first[offsets] |= filled[1:][offsets]
        last[offsets] |= filled[:-1][offsets]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last)
        self.bounds = np.searchsorted(self.starts, offsets)

    def hashes(self, powers: Powers, lower: bool = False) -> np.ndarray:
        """One hash for each word; with ``lower``, A-Z count as a-z."""
        return powers.runs((_LOWER_LETTERS if lower else _LETTERS)[self.data], self.starts, self.ends)


def sliced(batches: Iterable[pa.RecordBatch], column: str,
           max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Record batches cut so that ``column`` holds about ``max_bytes`` at most.

    Rows are never split or dropped; a single longer text forms its own batch.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop
