"""Train an n-gram language model on a corpus and score its documents.

Documents are cut into blocks of bounded size.  Each block asks for the corpus
counts of its own n-grams only, one length after the other; the requests are dealt to
shards by n-gram, so a frequent context is spread over all shards, and every shard adds
up the counts it is asked for and answers.  With the answers a block builds its part of the model as
an Elias-Fano coded trie and scores its documents there.  Memory is bounded by the
block size, and the work grows with the corpus.

Probabilities are smoothed by shorter contexts: after a context seen n times, the
counts weigh n / (n + a) and the next shorter context a / (n + a).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitstar.llm.ngram_trie import NgramTrie
from visitstar.llm.words import ColumnWords, Powers, WordHashes, sliced, window_hashes
from visitstar.session import brief_shuffles, shared_folder

ORDER = 3
# Weight "a" of the shorter context, in counts.
PRIOR_COUNTS = 100.0
BLOCK_BYTES = 4 << 20
# Bytes of text hashed at once.
SLICE_BYTES = 1 << 20
# Added to every count of the unigram model.
LEAST_COUNT = 0.1

# Marks around each text; no word equals them, as words hold no white space.
START, END = WordHashes().of([b" start", b" end"])


def pack(values: np.ndarray) -> bytes:
    """Whole numbers from 0 with equal-valued bytes side by side, which compresses well.

    The first byte says how many bytes each number has.
    """
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    parts = np.ascontiguousarray(values.astype(np.int64)).view(np.uint8).reshape(-1, 8)[:, :width]
    return bytes([width]) + parts.T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    parts = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    values = np.zeros((parts.shape[1], 8), np.uint8)
    values[:, :data[0]] = parts.T
    return values.view(np.int64).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys as steps from one to the next, whose high bytes are mostly zero."""
    steps = np.diff(keys, prepend=np.uint64(0))
    return np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack_keys(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
    return np.cumsum(steps, dtype=np.uint64)


class Block:
    """The words of some documents as places in the block's own vocabulary."""

    def __init__(self, vocabulary: np.ndarray, words: np.ndarray, lengths: np.ndarray, training: np.ndarray):
        self.vocabulary, self.words, self.lengths, self.training = vocabulary, words, lengths, training
        self.text = np.repeat(np.arange(len(lengths)), lengths)
        self.first = np.zeros(len(words), bool)
        self.first[np.cumsum(lengths) - lengths] = True

    def grams(self, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct n-grams: sorted keys, a place where each occurs, training counts.

        Last comes the number of the n-gram that begins at each place, where one does.
        """
        keys = window_hashes(self.vocabulary[self.words], order)
        starts = np.flatnonzero(self.text[:len(keys)] == self.text[order - 1:])
        starts = starts[np.argsort(keys[starts])]
        keys = keys[starts]
        differs = np.concatenate([keys[:1] == keys[:1], keys[1:] != keys[:-1]])
        new, numbers = np.flatnonzero(differs), np.zeros(len(self.words), np.int64)
        numbers[starts] = np.cumsum(differs) - 1
        trained = np.concatenate([[0], np.cumsum(self.training[self.text[starts]], dtype=np.int64)])
        return keys[new] ^ np.uint64(order), starts[new], np.diff(trained[np.append(new, len(keys))]), numbers


def _shard_ends(keys: np.ndarray, shards: int) -> np.ndarray:
    """The end of each shard's keys; shards are equal ranges of the sorted keys' high halves."""
    shard = (keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
    return np.cumsum(np.bincount(shard.astype(np.int64), minlength=shards))


def _marked_words(texts: pa.Array, powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, each between two marks, and each text's number of them."""
    found = ColumnWords(texts)
    lengths = np.diff(found.bounds) + 2
    ends = np.cumsum(lengths)
    words, real = np.empty(int(lengths.sum()), np.uint64), np.ones(int(lengths.sum()), bool)
    words[ends - lengths], words[ends - 1] = START, END
    real[ends - lengths] = real[ends - 1] = False
    words[real] = found.hashes(powers, lower=True)
    return words, lengths


def _blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, number = Powers(), TaskContext.get().partitionId() << 32
        waiting: list[tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]] = []
        held_bytes = 0

        def flush() -> pa.RecordBatch:
            nonlocal number
            ids, held, words, lengths = zip(*waiting, strict=True)
            waiting.clear()
            vocabulary, words = np.unique(np.concatenate(words), return_inverse=True)
            ids, held = pa.concat_arrays(ids), pa.concat_arrays(held)
            number += 1
            return pa.RecordBatch.from_arrays([
                pa.array([number], pa.int64()), pa.ListArray.from_arrays([0, len(ids)], ids),
                pa.ListArray.from_arrays([0, len(held)], held), pa.array([pack(np.concatenate(lengths))], pa.binary()),
                pa.array([pack_keys(vocabulary)], pa.binary()), pa.array([pack(words)], pa.binary()),
            ], names=["block", "ids", "held_out", "lengths", "vocabulary", "words"])

        for batch in sliced(batches, "text", block_bytes):
            size = batch.column("text").nbytes
            if waiting and held_bytes + size > block_bytes:
                yield flush()
                held_bytes = 0
            held_bytes += size
            for part in sliced([batch], "text", SLICE_BYTES):
                waiting.append((part.column("id"), part.column("held_out"), *_marked_words(part.column("text"), powers)))
        if waiting:
            yield flush()

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(build, f"block long, ids array<{id_type}>, held_out array<boolean>, "
                                  "lengths binary, vocabulary binary, words binary")


def _read_block(row: dict) -> Block:
    held = np.array(row["held_out"], bool)
    return Block(unpack_keys(row["vocabulary"]), unpack(row["words"]),
                 unpack(row["lengths"]), ~held)


def _asked_counts(blocks: DataFrame, n: int, shards: int) -> DataFrame:
    """Corpus counts of every block's n-grams of ``n`` words, one row per block and shard."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in range(batch.num_rows):
                row = batch.slice(place, 1).to_pylist()[0]
                keys, _, counts, _ = _read_block(row).grams(n)
                ends = _shard_ends(keys, shards)
                keys, counts = np.split(keys, ends[:-1]), np.split(counts, ends[:-1])
                used = [s for s in range(shards) if len(keys[s])]
                yield pa.RecordBatch.from_arrays([
                    pa.array(used, pa.int64()), pa.array([row["block"]] * len(used), pa.int64()),
                    pa.array([pack_keys(keys[s]) for s in used], pa.binary()),
                    pa.array([pack(counts[s]) for s in used], pa.binary()),
                ], names=["shard", "block", "keys", "counts"])

    start = window_hashes(np.array([START]), 1) ^ np.uint64(1)

    def answer(table: pa.Table) -> pa.Table:
        keys = [unpack_keys(k) for k in table["keys"].to_pylist()]
        unique, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        asked = np.concatenate([unpack(c) for c in table["counts"].to_pylist()])
        total = np.bincount(inverse, asked, len(unique)).astype(np.int64)
        # the distinct n-grams and all places of the training texts, noted once per shard
        seen = total[(total > 0) & (unique != start[0])]
        answers = np.split(total[inverse], np.cumsum([len(k) for k in keys])[:-1])
        once = np.zeros(len(keys), np.int64)
        once[0] = 1
        return pa.table({
            "block": table["block"], "n": pa.array(np.full(len(keys), n, np.int32)), "shard": table["shard"],
            "counts": pa.array([pack(a) for a in answers], pa.binary()),
            "types": pa.array(once * len(seen)), "tokens": pa.array(once * int(seen.sum()))})

    return blocks.drop("ids").mapInArrow(ask, "shard long, block long, keys binary, counts binary").groupBy(
        "shard").applyInArrow(answer, "block long, n int, shard long, counts binary, types long, tokens long")


def build_trie(block: Block, counts: list[np.ndarray], places: list[np.ndarray], numbers: list[np.ndarray],
               unigram: np.ndarray, prior: float = PRIOR_COUNTS) -> NgramTrie:
    """The block's part of the model; the lists go by n-gram length, see ``Block.grams``."""
    trie = NgramTrie(len(block.vocabulary))
    held = counts[0].astype(np.float64)
    trie.add_level(np.empty(0), np.arange(len(held)), unigram, np.log10(prior / (held + prior)))
    # the node in the level above of the n-gram that begins at each place
    node = block.words
    for n in range(2, len(counts) + 1):
        seen = np.flatnonzero(counts[n - 1] > 0)
        start = places[n - 1][seen]
        parents, last, own = node[start], block.words[start + n - 1], counts[n - 1][seen].astype(np.float64)
        lower = unigram[last] if n == 2 else trie.log_probabilities_at(n - 2, node[start + 1])
        share = np.log10((own + prior * 10.0 ** lower) / (held[parents] + prior))
        order = np.argsort(parents * len(block.vocabulary) + last)
        held = own[order]
        trie.add_level(parents[order], last[order], share[order], np.log10(prior / (held + prior)))
        if n < len(counts):
            by_number = np.full(len(counts[n - 1]), -1, np.int64)
            by_number[seen[order]] = np.arange(len(order))
            node = by_number[numbers[n - 1]]
    return trie


def score_documents(docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text",
                    order: int = ORDER, prior: float = PRIOR_COUNTS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Log probability of every document under a model of the documents not held out.

    ``held_out`` is a boolean column over ``docs``; NULL counts as false.  Tokens are
    lower-cased words (runs of anything but ASCII white space) and one end per text.
    Returns the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by single words) and ``score``
    (log10 probability by the n-gram model); one row per row of ``docs``.

    A NULL or empty text has its end as only token.  Repeated rows count as often as
    they occur and get equal scores; NULL ids stay NULL; other columns are ignored.
    With every document held out, all words are equally unlikely.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                         F.coalesce(held_out, F.lit(False)).alias("held_out"))
    spark = source.sparkSession
    folder = shared_folder(spark, "language-model")
    _blocks(source, block_bytes).write.parquet(f"{folder}/blocks")
    # a block is one large row: read few of them per task
    blocks = spark.read.parquet(f"{folder}/blocks")
    shards = max(1, blocks.count())
    # one length at a time: its requests are deleted before the next are made
    with brief_shuffles(spark):
        for n in range(1, order + 1):
            _asked_counts(blocks, n, shards).write.mode("append").parquet(f"{folder}/counts")
        answers = spark.read.parquet(f"{folder}/counts")
        types, tokens = answers.where("n = 1").agg(
            F.coalesce(F.sum("types"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        block, replies = _read_block(row), right.sort_by([("n", "ascending"), ("shard", "ascending")])
        counts, places, numbers = [], [], []
        for n in range(1, order + 1):
            _, first, _, number = block.grams(n)
            mine = replies.filter(pc.equal(replies["n"], n))["counts"].to_pylist()
            # sorted keys lie in the order of their shards
            counts.append(np.concatenate([np.empty(0, np.int64), *map(unpack, mine)]))
            places.append(first)
            numbers.append(number)
        by_word = np.empty(len(block.vocabulary), np.int64)
        by_word[block.words[places[0]]] = counts[0]
        counts[0] = by_word
        unigram = np.log10((by_word + LEAST_COUNT) / (tokens + LEAST_COUNT * (types + 1)))
        trie = build_trie(block, counts, places, numbers, unigram, prior)
        real = ~block.first
        starts = np.cumsum(block.lengths) - block.lengths

        def total(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(np.where(real, values, 0), starts)

        return pa.table({
            "id": left["ids"].combine_chunks().flatten(), "held_out": pa.array(row["held_out"], pa.bool_()),
            "n_tokens": pa.array(block.lengths - 1),
            "n_known": pa.array(total((by_word[block.words] > 0).astype(np.int64))),
            "train_tokens": pa.array(np.full(len(starts), tokens, np.int64)),
            "base_score": pa.array(total(unigram[block.words])),
            "score": pa.array(total(trie.log_probabilities(block.words, block.first)))})

    id_type = source.schema["id"].dataType.simpleString()
    return blocks.groupBy("block").cogroup(answers.select("block", "n", "shard", "counts").groupBy("block")).applyInArrow(
        score, f"id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double").withColumnRenamed("id", id_col)


def held_out_tenth(id_col: str = "doc_id"):
    """True for the tenth of documents whose id's CRC-32 ends in 0."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 10 == 0


def score_report(docs: DataFrame) -> DataFrame:
    """Scores of all documents, learned from nine tenths of them."""
    return score_documents(docs, held_out_tenth())
