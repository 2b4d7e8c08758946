"""Find benchmark passages in documents with an Aho-Corasick automaton.

Questions and answers of a benchmark are normalised to letter words and cut
into windows of ``width`` consecutive words (a shorter item is one window).  All
windows go into one automaton whose alphabet is the benchmark's vocabulary, so
a document is scanned once, a step per word, however many items there are.
Word numbers of the hits are mapped back to character offsets of the original
text.

The benchmark is the fixed query set.  It is read in blocks of bounded size:
no automaton holds more than ``block_words`` words, and a benchmark of several
blocks is scanned block by block inside the same task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitstar.llm.words import CodePoints, letter_word_spans, letter_words, sliced, text_bytes

WINDOW_WORDS = 10
BLOCK_WORDS = 200_000


class PassageIndex:
    """Automaton over the word windows of benchmark items."""

    def __init__(self, items: list[tuple[str, bytes]], width: int = WINDOW_WORDS):
        self.ids: dict[bytes, int] = {}
        self.names = sorted({name for name, _ in items})
        number = {name: i for i, name in enumerate(self.names)}
        windows: dict[tuple[int, ...], set[int]] = {}
        for name, data in items:
            words = [self.ids.setdefault(w, len(self.ids) + 1) for w in letter_words(data)]
            for start in range(max(1, len(words) - width + 1) if words else 0):
                windows.setdefault(tuple(words[start:start + width]), set()).add(number[name])
        self.automaton = None
        if windows:
            self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
            for window, owners in windows.items():
                self.automaton.add_word(window, (len(window), tuple(sorted(owners))))
            self.automaton.make_automaton()

    def scan(self, words: list[bytes]) -> list[tuple[int, int, tuple[int, ...]]]:
        """(first word, end word, items) of every occurrence of a window."""
        if self.automaton is None or not words:
            return []
        get = self.ids.get
        coded = tuple([get(w, 0) for w in words])
        return [(end + 1 - size, end + 1, owners)
                for end, (size, owners) in self.automaton.iter(coded)]


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, block_words: int):
    """The benchmark in blocks of at most ``block_words`` words (or one item)."""
    rows = benchmark.select(F.col(id_col).cast("string"), F.col(text_col)).toLocalIterator()
    block, size = [], 0
    for name, text in rows:
        data = text_bytes(text)
        words = len(letter_words(data))
        if name is None or not words:
            continue
        if block and size + words > block_words:
            yield block
            block, size = [], 0
        block.append((name, data))
        size += words
    if block:
        yield block


def _merged(hits: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(hits):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", width: int = WINDOW_WORDS,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """Benchmark passages in each document: one row per row of ``docs``.

    Returns the document's id, ``n_words``, ``n_hit`` (words inside an occurrence
    of a window), ``items`` (sorted ids of the items with occurring windows, as
    text) and ``spans`` (merged hits as ``start``/``end`` in code points of the
    original text, end exclusive).

    A NULL or empty text has no words and no hits.  Items that are NULL, or have
    a NULL id or no words, match nothing; items that share an id count as one.
    Repeated documents get equal rows; other columns of either table are ignored.
    """
    spark = docs.sparkSession
    blocks = [spark.sparkContext.broadcast(block)
              for block in _blocks(benchmark, item_col, item_text_col, block_words)]
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    schema = (f"id {id_type}, n_words long, n_hit long, items array<string>, "
              "spans array<struct<start:long,end:long>>")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = [PassageIndex(block.value, width) for block in blocks]
        target = None
        for batch in sliced(batches, "text"):
            n_words, n_hit, items, spans = [], [], [], []
            for text in batch.column("text").to_pylist():
                data = text_bytes(text)
                words = letter_words(data)
                hits, owners = [], set()
                for index in indexes:
                    for start, end, found in index.scan(words):
                        hits.append((start, end))
                        owners.update(index.names[i] for i in found)
                merged = _merged(hits)
                n_words.append(len(words))
                n_hit.append(sum(end - start for start, end in merged))
                items.append(sorted(owners))
                if merged:
                    at, places = CodePoints(data), letter_word_spans(data)
                    merged = [{"start": at.at(places[a][0]), "end": at.at(places[b - 1][1])}
                              for a, b in merged]
                spans.append(merged)
            if target is None:
                span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
                target = pa.schema([("id", batch.schema.field("id").type), ("n_words", pa.int64()),
                                    ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                                    ("spans", pa.list_(span))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.array(n_words, np.int64)),
                 pa.array(np.array(n_hit, np.int64)), pa.array(items, target.field("items").type),
                 pa.array(spans, target.field("spans").type)], schema=target)

    return source.mapInArrow(scan, schema).withColumnRenamed("id", id_col)


def digest(items: list[str]) -> str:
    """SHA-256 of comma-joined item ids, as the contamination report states it."""
    return hashlib.sha256(",".join(items).encode()).hexdigest()


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words hit, items found with their digest, and the verdict."""
    found = find_passages(docs, benchmark)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "spans")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, all columns kept.

    The verdict is taken row by row, so rows with a NULL or repeated id are
    judged on their own text.
    """
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    found = find_passages(keyed.select("row", F.col("row.text").alias("text")), benchmark,
                          id_col="row")
    return found.where("n_hit = 0").select("row.*")
