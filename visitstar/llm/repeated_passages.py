"""Remove passages that an earlier document already holds.

Documents are dealt into shards of bounded size.  Each shard gets a suffix automaton of
the passages that its documents share with any other document, or repeat themselves, each
taken from the first document that holds it.  Every document then streams through its
shard's automaton once, and stretches that reach the least length are removed unless the
document itself owns them.

Which passages these are is found by counting windows of the least length:

1. Every window holds a *marker*, the smallest hash among its half-length runs of words.
   A window can only repeat if its marker does, so a fixed-size filter of the repeated
   markers leaves out most windows before anything is shuffled.
2. The other windows are counted by hash, with the first document of each.  A second
   filter, of those that do repeat, picks what is joined with that document.
3. That document cuts the passages out and sends each to the shards that hold it.

Every step sums before it shuffles, so a passage of any frequency is one row per task.
A passage reaches a shard once, so an automaton is never larger than its shard's texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitstar.llm.suffix_automaton import SuffixAutomaton
from visitstar.llm.words import ColumnWords, Powers, scramble, sliced, text_bytes
from visitstar.session import stored_copy

# Bytes of text of a shard, and those hashed at once.
SHARD_BYTES = 4 << 20
SLICE_BYTES = 1 << 20
# Bits of the filters of repeated markers and windows, and of a marker's hash.  A full filter
# or two markers with the same hash only mean that more windows are counted.
FILTER_BITS = 1 << 26
MARKER_BITS = 40
# Order of documents without an id: last.
NO_ID = (1 << 63) - 1


class Windows:
    """The windows of ``width`` words of some texts, none across two of them.

    ``text`` and ``word`` say where each begins, ``value`` is its hash and ``marker`` the
    smallest hash of its half-length runs.  ``starts`` and ``ends`` are the words' bytes in
    ``data``, where all texts stand in turn.
    """

    def __init__(self, column: pa.Array, width: int, powers: Powers):
        words = ColumnWords(column)
        self.data, self.starts, self.ends, bounds = words.data, words.starts, words.ends, words.bounds
        self.words = words.hashes(powers)
        count, half = max(len(self.words) - width + 1, 0), max(width // 2, 1)
        text = np.repeat(np.arange(len(column)), np.diff(bounds))
        at = np.arange(count)
        whole = at + width <= bounds[1:][text[:count]]
        self.word, self.text = at[whole], text[:count][whole]
        self.value = powers.runs(self.words, self.word, self.word + width)
        places = np.arange(max(len(self.words) - half + 1, 0))
        self.runs, self.spread = powers.runs(self.words, places, places + half), width - half + 1
        least = self.runs[:count].copy()
        for k in range(1, self.spread):
            np.minimum(least, self.runs[k:k + count], out=least)
        self.marker = least[whole]

    def marked(self) -> np.ndarray:
        """The hash of every run that is some window's marker, once for each place."""
        chosen = np.zeros(len(self.runs), bool)
        for k in range(self.spread):
            chosen[self.word[self.runs[self.word + k] == self.marker] + k] = True
        return self.runs[chosen]


def _filter_of(values: DataFrame, column: str) -> np.ndarray:
    """A fixed number of bits, one set for each value; others may seem to be in it by chance."""
    slot = F.pmod(column, F.lit(FILTER_BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))
    parts = values.groupBy(F.floor(slot / 64).alias("part")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[parts["part"].to_numpy()] = parts["bits"].to_numpy()
    return bits


def _in_filter(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    slot = (values % np.uint64(FILTER_BITS)).astype(np.int64)
    return (bits[slot // 64] >> (slot % 64) & 1).astype(bool)


def _repeated_markers(texts: DataFrame, width: int) -> DataFrame:
    """The markers that stand in two places or more, by MARKER_BITS of their hash."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in sliced(batches, "text", SLICE_BYTES):
            marked = Windows(batch.column("text"), width, powers).marked() % np.uint64(1 << MARKER_BITS)
            values, counts = np.unique(marked.view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(np.minimum(counts, 2))], names=["marker", "n"])

    return texts.select("text").mapInArrow(count, "marker long, n long").groupBy("marker").agg(
        F.sum("n").alias("n")).where("n > 1")


def _windows_in(texts: DataFrame, width: int, bits: np.ndarray, feature: str, once: bool = False) -> DataFrame:
    """(window, doc) for all windows whose ``feature``, their marker or value, is in a filter.

    A window that repeats within a document is returned each time, or ``once``.
    """
    shared = texts.sparkSession.sparkContext.broadcast(bits)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in sliced(batches, "text", SLICE_BYTES):
            windows = Windows(batch.column("text"), width, powers)
            keep = np.flatnonzero(_in_filter(shared.value, getattr(windows, feature)))
            if once:
                keys = windows.value[keep] ^ scramble(windows.text[keep].astype(np.uint64) + np.uint64(1))
                keep = keep[np.unique(keys, return_index=True)[1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(windows.value[keep].view(np.int64)), batch.column("doc").take(pa.array(windows.text[keep]))],
                names=["window", "doc"])

    return texts.select("doc", "text").mapInArrow(pick, "window long, doc long")


def _passages(texts: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """(target, doc, passage): the passages of each first document for each shard that wants them."""
    def cut(documents: pa.Table, wanted: pa.Table) -> pa.Table:
        targets, owners, passages = [], [], []
        if documents.num_rows and wanted.num_rows:
            powers, docs = Powers(), wanted["doc"].to_numpy()
            order = np.lexsort((wanted["window"].to_numpy(), docs))
            docs, values, goals = (wanted[c].to_numpy()[order] for c in ("doc", "window", "target"))
            for batch in sliced(documents.select(["doc", "text"]).to_batches(), "text", SLICE_BYTES):
                windows = Windows(batch.column("text"), width, powers)
                for row, doc in enumerate(batch.column("doc").to_pylist()):
                    low, high = np.searchsorted(docs, [doc, doc + 1]) if doc < NO_ID else (
                        np.searchsorted(docs, doc), len(docs))
                    if low == high:
                        continue
                    own = slice(*np.searchsorted(windows.text, [row, row + 1]))
                    found, first = np.unique(windows.value[own].view(np.int64), return_index=True)
                    at = np.minimum(np.searchsorted(found, values[low:high]), max(len(found) - 1, 0))
                    hit = found[at] == values[low:high] if len(found) else np.zeros(high - low, bool)
                    places, goal = windows.word[own][first[at[hit]]] if len(found) else at[hit], goals[low:high][hit]
                    order = np.lexsort((places, goal))
                    places, goal = places[order], goal[order]
                    breaks = np.flatnonzero((np.diff(places) != 1) | (np.diff(goal) != 0)) + 1
                    for a, b in zip(np.r_[0, breaks], np.r_[breaks, len(places)], strict=True):
                        if a < b:
                            span = slice(windows.starts[places[a]], windows.ends[places[b - 1] + width - 1])
                            targets.append(goal[a])
                            owners.append(doc)
                            passages.append(windows.data[span].tobytes())
        return pa.table([pa.array(targets, pa.int64()), pa.array(owners, pa.int64()), pa.array(passages, pa.binary())],
                        names=["target", "doc", "passage"])

    return texts.groupBy("shard").cogroup(wanted.groupBy("home")).applyInArrow(
        cut, "target long, doc long, passage binary")


def removed_spans(words: list[bytes], doc: int, automaton: SuffixAutomaton, width: int) -> list[tuple[int, int]]:
    """Spans of words, in order and apart, that windows with an earlier occurrence cover."""
    spans, seen = [], set()
    for end, place in automaton.matches(words, width):
        if automaton.owner[place] == doc and place not in seen:
            seen.add(place)
        elif spans and spans[-1][1] >= end - width:
            spans[-1] = (spans[-1][0], end)
        else:
            spans.append((end - width, end))
    return spans


def remove_repeated_passages(documents: DataFrame, width: int = 20) -> DataFrame:
    """Documents without the words that repeat an earlier passage of ``width`` words or more.

    Reads ``doc_id`` and ``text``; other columns are ignored.  A word goes if a run of
    ``width`` words that covers it also starts earlier: in a document with a smaller id, or
    before in the same one.  Runs are judged on the texts as they were.  Returns doc_id,
    n_words, n_removed and kept_text, the kept words joined by one space.

    Words are separated by ASCII white space and compared as they stand.  A NULL text has
    none.  Rows without an id come last.  Rows that share an id, or have none, keep their own
    first occurrence each; they don't remove each other's words.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // SHARD_BYTES + 1

    def shard_of(column: str):
        return F.pmod(F.xxhash64(column), F.lit(shards))

    texts = documents.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), "text")
    markers = _filter_of(_repeated_markers(texts, width), "marker")
    first = stored_copy(_windows_in(texts, width, markers, "marker").groupBy("window").agg(
        F.min("doc").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "windows")
    held = _windows_in(texts, width, _filter_of(first, "window"), "value", once=True)
    wanted = held.select("window", shard_of("doc").alias("target")).join(first, "window").select(
        shard_of("first").alias("home"), F.col("first").alias("doc"), "window", "target").distinct()
    dealt = texts.withColumn("shard", shard_of("doc"))

    def remove(documents: pa.Table, passages: pa.Table) -> pa.Table:
        automaton = SuffixAutomaton(
            (doc, passage.split()) for doc, passage in
            zip(passages["doc"].to_pylist(), passages["passage"].to_pylist(), strict=True)) if passages.num_rows else None
        sizes, removed, kept = [], [], []
        for batch in documents.to_batches(max_chunksize=256):
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text").to_pylist(), strict=True):
                words = text_bytes(text).split()
                spans = removed_spans(words, doc, automaton, width) if automaton and len(words) >= width else []
                sizes.append(len(words))
                removed.append(sum(end - start for start, end in spans))
                for start, end in reversed(spans):
                    del words[start:end]
                kept.append(b" ".join(words).decode())
        return pa.table([documents["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                         pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "kept_text"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("shard").cogroup(_passages(dealt, wanted, width).groupBy("target")).applyInArrow(
        remove, f"doc_id {id_type}, n_words long, n_removed long, kept_text string")
