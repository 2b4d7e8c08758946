"""Join documents by the Jaccard similarity of their word shingles.

Two documents link when their shingle sets share at least ``percent`` per cent of
their union.  All links between different texts count, yet copies are never
expanded into pairs.  The join is a grouped prefix join:

1. Exact copies (equal sets) become one *set*.
2. Shingles are put in one order, rare ones first.  Two sets can only link if
   their prefixes - the first shingles in that order - share one.
3. Sets with the same size and prefix become one *group*, and groups that share a
   prefix shingle are compared by size and place of the shingle.
4. Surviving groups are expanded to their members.  A parity bitmap bounds the
   difference of two sets from below and rejects most pairs; the rest is verified
   on the full sets.

Large families of near copies share their prefixes.  They are first linked to one
member per shingle (a star).  After that only pairs that could still connect two
components are compared, so a family costs about as much as its number of members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitstar.llm.components import connected_components
from visitstar.llm.words import WordHashes, plain_words, sliced, text_bytes, window_hashes
from visitstar.session import cut_lineage, shared_folder

# Counters of the shingle frequency sketch (4 bytes each, the only broadcast table) and
# the number of pieces it is summed in.
COUNTERS = 1 << 20
PIECES = 64
# Bytes of text that a task shingles at once, and words whose hashes it remembers.
SLICE_BYTES = 2 << 20
REMEMBERED = 200_000
# Bits of the filters that tell which shingles are shared and which texts are needed.
FILTER_BITS = 1 << 24


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit hash of a whole set."""
    with np.errstate(over="ignore"):
        mixed = window_hashes(shingles, 1)
        total = np.uint64(len(shingles)) * np.uint64(0x9E3779B97F4A7C15) + mixed.sum(dtype=np.uint64)
        return int(window_hashes(np.array([total ^ np.bitwise_xor.reduce(mixed)]), 1).view(np.int64)[0])


def parity_bits(shingles: np.ndarray) -> bytes:
    """One bit per shingle or more; each is the parity of the shingles that fall on it."""
    bits = max(64, 1 << int(len(shingles) - 1).bit_length())
    parity = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(parity.astype(np.uint8), bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """A lower bound of the number of shingles in exactly one of two sets."""
    x, y = int.from_bytes(a, "little"), int.from_bytes(b, "little")
    size_x, size_y = len(a) * 8, len(b) * 8
    while size_x > size_y:
        size_x //= 2
        x = (x >> size_x) ^ (x & ((1 << size_x) - 1))
    while size_y > size_x:
        size_y //= 2
        y = (y >> size_y) ^ (y & ((1 << size_y) - 1))
    return (x ^ y).bit_count()


def _shingled(texts: list[str | None], width: int, hashes: WordHashes):
    """All shingles of some texts in one array, and the texts' sets in turn."""
    words, sizes = [], []
    for text in texts:
        own = plain_words(text_bytes(text))
        words += own
        sizes.append(len(own))
    hashed = hashes.of(words)
    shingles = window_hashes(hashed, width)

    def sets() -> Iterator[np.ndarray]:
        at = 0
        for size in sizes:
            if size >= width:
                yield np.unique(shingles[at:at + size - width + 1])
            else:
                yield window_hashes(hashed[at:at + size], size) if size else np.empty(0, np.uint64)
            at += size

    return shingles, sets()


def shingle_frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """A count sketch of how often each shingle occurs, over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, hashes = np.zeros(COUNTERS, np.int64), WordHashes(REMEMBERED)
        for batch in sliced(batches, "text", SLICE_BYTES):
            shingles, _ = _shingled(batch.column("text").to_pylist(), width, hashes)
            counts += np.bincount((shingles % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        pieces = np.minimum(counts, 0xFFFFFFFF).astype(np.uint32).reshape(PIECES, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(PIECES), pa.int32()), pa.array([p.tobytes() for p in pieces], pa.binary())],
            names=["piece", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(COUNTERS // PIECES, np.uint64)
        for counts in table["counts"]:
            total += np.frombuffer(counts.as_buffer(), np.uint32)
        total = np.minimum(total, 0xFFFFFFFF).astype(np.uint32)
        return pa.table({"piece": table["piece"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    rows = texts.select("text").mapInArrow(count, "piece int, counts binary").groupBy("piece").applyInArrow(
        add, "piece int, counts binary").collect()
    parts = {row.piece: np.frombuffer(row.counts, np.uint32) for row in rows}
    return np.concatenate([parts[k] for k in range(PIECES)]) if parts else np.zeros(COUNTERS, np.uint32)


def shingle_order(shingles: np.ndarray, counts: np.ndarray, noise: float) -> np.ndarray:
    """Sort keys of shingles: rarer classes of frequency first, then by hash."""
    frequency = counts[(shingles % np.uint64(len(counts))).astype(np.int64)]
    level = np.log2(np.maximum(frequency / noise, 1.0)).astype(np.uint64)
    return np.sort((level << np.uint64(57)) | (shingles >> np.uint64(7))).view(np.int64)


def _described(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Every document with its set's id, size, prefix and parity bits."""
    counts = shingle_frequencies(texts, width)
    noise = 2.0 * (float(counts.mean()) + 1)
    shared = texts.sparkSession.sparkContext.broadcast(counts)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes(REMEMBERED)
        for batch in sliced(batches, "text", SLICE_BYTES):
            sets = list(_shingled(batch.column("text").to_pylist(), width, hashes)[1])
            sizes = [len(s) for s in sets]
            prefixes = [shingle_order(s, shared.value, noise)[:n - -(-n * percent // 100) + 1] if n else []
                        for s, n in zip(sets, sizes, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_hash"), pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array(sizes, pa.int64()), pa.array(prefixes, pa.list_(pa.int64())),
                 pa.array([parity_bits(s) if len(s) else None for s in sets], pa.binary())],
                names=["id", "text_hash", "node", "size", "prefix", "bits"])

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(describe, f"id {id_type}, text_hash long, node long, size long, "
                                      "prefix array<long>, bits binary")


def _similar_sizes(a: str, b: str, percent: int):
    return (F.col(a) * 100 >= F.col(b) * percent) & (F.col(b) * 100 >= F.col(a) * percent)


def _enough_left(size_a: str, place_a: str, size_b: str, place_b: str, percent: int):
    """Could sets whose first common shingle is at these places still be similar?"""
    most = F.least(F.col(size_a) - F.col(place_a), F.col(size_b) - F.col(place_b))
    return most * (100 + percent) >= (F.col(size_a) + F.col(size_b)) * percent


def _close_bits(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes that sizes and parity bits don't rule out."""
    for end in ("a", "b"):
        side = sets.select(F.col("node").alias(end), F.col("size").alias(f"size_{end}"),
                           F.col("bits").alias(f"bits_{end}"))
        pairs = pairs.join(side, end)

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("size_a", "size_b", "bits_a", "bits_b")), strict=True)
            # similar sets differ in at most (100 - p) / (100 + p) of the sum of their sizes
            keep = [least_difference(x, y) * (100 + percent) <= (n + m) * (100 - percent) for n, m, x, y in rows]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.where(_similar_sizes("size_a", "size_b", percent)).mapInArrow(close, "a long, b long")


def _filter_of(values: DataFrame, column: str) -> np.ndarray:
    """A set of hashes as a fixed number of bits; a value may seem to be in it by chance."""
    slot = F.pmod(column, F.lit(FILTER_BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))
    words = values.groupBy(F.floor(slot / 64).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out


def _in_filter(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    slot = values % FILTER_BITS
    return (bits[slot // 64] >> (slot % 64) & 1).astype(bool)


def _shared_entries(groups: DataFrame) -> DataFrame:
    """(grp, size, place, shingle, held) for prefix shingles that several sets may hold.

    Most prefix shingles occur in one group only.  They are counted by themselves, and
    a filter of the others drops them before whole entries are shuffled; a full filter
    only means a larger shuffle.  The first shingle of a group of several sets always
    stays: there its members meet.  ``held`` counts them at that place and is 1 elsewhere.
    """
    counted = groups.select(F.explode("prefix").alias("shingle")).groupBy("shingle").count()
    bits = groups.sparkSession.sparkContext.broadcast(_filter_of(counted.where("count > 1"), "shingle"))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix = batch.column("prefix")
            shingles, sizes = prefix.flatten().to_numpy(), prefix.value_lengths().to_numpy()
            row = np.repeat(np.arange(len(sizes)), sizes)
            place = np.arange(len(shingles)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            held = np.where(place == 0, batch.column("held").to_numpy()[row], 1)
            keep = _in_filter(bits.value, shingles) | (held > 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("grp").take(pa.array(row[keep])), batch.column("size").take(pa.array(row[keep])),
                 pa.array(place[keep]), pa.array(shingles[keep]), pa.array(held[keep])],
                names=["grp", "size", "place", "shingle", "held"])

    return groups.mapInArrow(pick, "grp long, size long, place long, shingle long, held long")


def _verified(pairs: DataFrame, sets: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes whose full sets are similar."""
    pairs = cut_lineage(pairs)
    # a fixed number of bits tells which texts are needed; a full filter only means more reading
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    shared = texts.sparkSession.sparkContext.broadcast(
        _filter_of(sets.join(nodes, "node", "left_semi").select("text_hash"), "text_hash"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes(REMEMBERED)
        for batch in sliced(batches, "text", SLICE_BYTES):
            chosen = batch.filter(pa.array(_in_filter(shared.value, batch.column("text_hash").to_numpy())))
            found = [s for s in _shingled(chosen.column("text").to_pylist(), width, hashes)[1] if len(s)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_id(s) for s in found], pa.int64()),
                 pa.array([s.tobytes() for s in found], pa.binary())], names=["node", "shingles"])

    full = texts.select("text", "text_hash").mapInArrow(read, "node long, shingles binary").dropDuplicates(["node"])
    joined = pairs.join(full.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a").join(
        full.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return joined.mapInArrow(similar, "a long, b long")


def _set_components(texts: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """(node, root) of every set that links with another one."""
    sets = sets.withColumn("prefix_hash", F.xxhash64("prefix"))
    grouped = sets.groupBy("size", "prefix_hash").agg(
        F.min("node").alias("grp"), F.count(F.lit(1)).alias("held"))
    members = cut_lineage(sets.join(grouped, ["size", "prefix_hash"]).drop("prefix_hash"))
    entries = _shared_entries(members.where("node = grp").select("grp", "size", "prefix", "held"))
    members = members.drop("prefix", "held")
    # the member that holds the shingle earliest has the fewest rarer ones: the least edited copy
    shared = cut_lineage(entries.groupBy("shingle").agg(
        F.sum("held").alias("n"), F.min(F.struct("place", "grp", "size")).alias("hub")).where("n > 1").drop("n"))
    entries = cut_lineage(entries.drop("held").join(shared, "shingle"))

    star = entries.where(F.col("grp") != F.col("hub.grp")).withColumns({
        "hub_place": F.col("hub.place"), "hub_size": F.col("hub.size")}).where(
        _similar_sizes("size", "hub_size", percent)
        & _enough_left("size", "place", "hub_size", "hub_place", percent)).select(
        F.col("grp").alias("a"), F.col("hub.grp").alias("b"))
    same_group = members.where("node != grp").select(F.col("node").alias("a"), F.col("grp").alias("b"))
    links = cut_lineage(_verified(
        _close_bits(star.distinct().unionByName(same_group), members, percent), members, texts, width, percent))
    roots = connected_components(links)

    # pairs that could still connect two components, of one group or of two
    members = cut_lineage(members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    parts = cut_lineage(entries.select("shingle", "place", "size", "grp").join(
        members.select("grp", "root").distinct(), "grp"))
    most = parts.groupBy("shingle", "root").count().groupBy("shingle").agg(
        F.max_by("root", F.struct("count", "root")).alias("most"), F.count(F.lit(1)).alias("roots"))
    most = cut_lineage(most.where("roots > 1").select("shingle", "most"))
    rest = parts.join(most, "shingle")
    outside = rest.where("root != most").select(
        "shingle", F.col("place").alias("place_a"), F.col("size").alias("size_a"),
        F.col("grp").alias("grp_a"), F.col("root").alias("root_a"))
    inside = rest.select("shingle", F.col("place").alias("place_b"), F.col("size").alias("size_b"),
                         F.col("grp").alias("grp_b"), F.col("root").alias("root_b"),
                         (F.col("root") == F.col("most")).alias("is_most"))
    pairs = outside.join(inside, "shingle").where(
        (F.col("is_most") | (F.col("root_a") < F.col("root_b"))) & (F.col("root_a") != F.col("root_b"))
        & _similar_sizes("size_a", "size_b", percent)
        & _enough_left("size_a", "place_a", "size_b", "place_b", percent)
    ).select("grp_a", "root_a", "grp_b", "root_b").distinct()
    for end in ("a", "b"):
        side = members.select(F.col("grp").alias(f"grp_{end}"), F.col("root").alias(f"root_{end}"),
                              F.col("node").alias(end))
        pairs = pairs.join(side, [f"grp_{end}", f"root_{end}"])
    more = _verified(_close_bits(pairs.select("a", "b").distinct(), members, percent), members, texts, width, percent)
    return connected_components(links.unionByName(more))


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   width: int = 5, percent: int = 80) -> DataFrame:
    """The class of similar documents that each document belongs to.

    Returns the id, ``n_shingles`` (size of the document's set) and
    ``component_id``: the smallest id reachable over links, its own included; one
    row per row of ``docs``.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A text
    of fewer than ``width`` words is one shingle.  A NULL text or one without words
    has an empty set and links with nothing.  Rows that share an id are judged by
    their own texts.  NULL ids take part in links but never name a class that has
    other ids.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.xxhash64(text_col).alias("text_hash"))
    folder = shared_folder(texts.sparkSession, "shingle-sets")
    _described(texts, width, percent).write.parquet(folder)
    described = texts.sparkSession.read.parquet(folder)

    sets = described.where("node is not null").groupBy("node").agg(
        F.min("id").alias("least"), F.min("text_hash").alias("text_hash"), F.first("size").alias("size"),
        F.first("prefix").alias("prefix"), F.first("bits").alias("bits"))
    sets = cut_lineage(sets)
    roots = _set_components(texts, sets.drop("least"), width, percent)
    named = sets.select("node", "least").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = named.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = cut_lineage(named.join(classes, "root").select("node", "component_id"))
    return described.select("id", "node", "size").join(classes, "node", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each class of similar documents.

    The document with the smallest id stays.  Rows are told apart by id and text, so
    NULL and repeated ids do no harm; of rows equal in both, one stays.  Texts without
    words all stay.
    """
    def key(name: str):
        return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash")).alias(name)

    classes = link_documents(docs.select(key("key"), "text"), id_col="key", width=width, percent=percent)
    # compared with the few documents that go, not with the many that stay
    gone = classes.where("n_shingles > 0 and not (key <=> component_id)").select(
        F.col("key.doc_id").alias("gone_id"), F.col("key.text_hash").alias("gone_hash")).distinct()
    again = cut_lineage(classes.where("n_shingles > 0 and key <=> component_id").groupBy("key").count().where(
        "count > 1").select(F.col("key.doc_id").alias("again_id"), F.col("key.text_hash").alias("again_hash")))

    # columns are taken from their own side, as documents may have some of these names too
    def same(rows: DataFrame, other: DataFrame, name: str):
        return rows["doc_id"].eqNullSafe(other[f"{name}_id"]) & (F.xxhash64(rows["text"]) == other[f"{name}_hash"])

    kept = docs.join(gone, same(docs, gone, "gone"), "left_anti")
    if again.isEmpty():
        return kept
    return kept.join(again, same(kept, again, "again"), "left_anti").unionByName(
        docs.join(again, same(docs, again, "again"), "left_semi").dropDuplicates(["doc_id", "text"]))
