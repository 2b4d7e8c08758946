"""A trie of conversations that share their first turns.

It is built by the van Emde Boas recursion.  Sequences of turns are cut at half their
depth, and every different first half is named.  The first halves form one upper trie;
the second halves form a forest, one lower trie below each name.  All tries of a level
are cut in the same Spark job, so a trie of depth h takes about log2(h) jobs.  Totals
are then grafted upward, from 1, 2, 4 ... levels below.

A node is named by its depth and the smallest conversation id below it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitstar.session import cut_lineage

NO_ENDS = hashlib.sha256(b"").hexdigest()


def _coded_turn(turn: Column) -> Column:
    """A turn as a digest of its role and text, with the length of the text."""
    role, text = (F.coalesce(turn[name].cast("string"), F.lit("")) for name in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    return F.struct(F.unhex(digest).alias("id"), F.char_length(text).alias("chars"))


def _end_hashes(conversations: DataFrame) -> DataFrame:
    """(ender, ends_sha256) of each different sequence, from the sorted ids of its conversations.

    The ids stream through the hash in order, so no group is held in memory.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            enders, hashes = [], []
            for ender, number in zip(*(batch.column(c).to_pylist() for c in ("ender", "conv_id")), strict=True):
                if ender == current:
                    state.update(b",%d" % number)
                    continue
                if state:
                    enders.append(current)
                    hashes.append(state.hexdigest())
                current, state = ender, hashlib.sha256(b"%d" % number)
            yield pa.RecordBatch.from_arrays([pa.array(enders, pa.string()), pa.array(hashes, pa.string())],
                                             names=["ender", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([state.hexdigest()])],
                                             names=["ender", "ends_sha256"])

    return conversations.select("ender", "conv_id").repartition("ender").sortWithinPartitions(
        "ender", "conv_id").mapInArrow(digest, "ender string, ends_sha256 string")


def _cut(tries: DataFrame, half: int) -> DataFrame:
    """Cut every trie at ``half`` its height into an upper trie and the tries below it.

    A row is one sequence of a trie: the node the trie hangs from (``depth``, ``top``), the
    turns, the smallest conversation id, the number of conversations, and the key of the
    whole sequence where it ends in this trie.
    """
    tries = tries.withColumn("head", F.slice("turns", 1, half))
    is_end = F.size("turns") <= half
    upper = cut_lineage(tries.groupBy("depth", "top", "head").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n").alias("n"), F.max(F.when(is_end, F.col("ender"))).alias("ender")))
    names = upper.select("depth", "top", "head", F.col("conv_id").alias("name"))
    lower = tries.where(~is_end).join(names, ["depth", "top", "head"]).select(
        (F.col("depth") + half).alias("depth"), F.col("name").alias("top"),
        F.slice("turns", half + 1, half).alias("turns"), "conv_id", "n", "ender")
    return cut_lineage(upper.withColumnRenamed("head", "turns").unionByName(lower))


def _grafted(nodes: DataFrame, height: int) -> DataFrame:
    """``n_leaves`` and ``saved_tokens`` of every node summed over its subtree."""
    state, step = nodes.select("depth", "conv_id", F.col("parent_conv_id").alias("above"),
                               "n_leaves", "saved_tokens"), 1
    while step <= height:
        # each node holds the totals of the step - 1 levels below it; the next ones hang step below
        gains = state.where(F.col("depth") >= step).groupBy(
            (F.col("depth") - step).alias("depth"), F.col("above").alias("conv_id")).agg(
            F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
        jumps = state.where(F.col("depth") >= step).select(
            (F.col("depth") + step).alias("depth"), F.col("conv_id").alias("above"), F.col("above").alias("next"))
        state = cut_lineage(state.join(gains, ["depth", "conv_id"], "left").join(
            jumps, ["depth", "above"], "left").select(
            "depth", "conv_id", F.col("next").alias("above"),
            (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens")))
        step *= 2
    return state.drop("above")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per different sequence of first turns.

    Reads ``conv_id`` and ``turns``, an array of (role, text) in order; other columns are
    ignored.  Returns, all but the last as long: conv_id (smallest conversation that starts
    with the sequence), depth (its turns), parent_conv_id (NULL for the root), n_convs,
    n_children, n_leaves (childless nodes of the subtree), saved_tokens (code points that
    the subtree stores once instead of once per conversation) and ends_sha256 (hash of the
    ascending, comma-joined ids of the conversations that end there).

    A NULL role or text counts as empty.  A conversation without turns belongs to the root
    alone.  Rows that share an id count one by one; rows without an id are left out.  An
    empty table has no root.
    """
    coded = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.transform(F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType)),
                    _coded_turn).alias("turns"))
    coded = cut_lineage(coded.withColumn("ender", F.md5(F.array_join(F.transform("turns", lambda t: F.hex(t["id"])), ""))))
    whole = coded.agg(F.min("conv_id").alias("root"), F.count(F.lit(1)).alias("n"),
                      F.max(F.size("turns")).alias("height")).first()
    root, height = whole["root"], whole["height"] or 0

    tries = coded.where(F.size("turns") > 0).groupBy("ender", "turns").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n")).withColumns(
        {"depth": F.lit(0), "top": F.lit(root).cast("long")})
    width = 1 << max(height - 1, 0).bit_length()
    while width > 1:
        width //= 2
        tries = _cut(tries, width)
    nodes = tries.groupBy("depth", "top", "turns").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n").alias("n_convs"), F.max("ender").alias("ender")).select(
        (F.col("depth") + 1).cast("long").alias("depth"), "conv_id", F.col("top").alias("parent_conv_id"), "n_convs",
        "ender", ((F.col("n_convs") - 1) * F.col("turns")[0]["chars"]).alias("saved_tokens"))
    nodes = nodes.unionByName(coded.sparkSession.createDataFrame(
        [(0, root, None, whole["n"], hashlib.md5(b"").hexdigest(), 0)] if whole["n"] else [],
        "depth long, conv_id long, parent_conv_id long, n_convs long, ender string, saved_tokens long"))
    children = nodes.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("parent_conv_id").alias("conv_id")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = cut_lineage(nodes.join(children, ["depth", "conv_id"], "left").withColumn(
        "n_children", F.coalesce("n_children", F.lit(0))).withColumn(
        "n_leaves", (F.col("n_children") == 0).cast("long")))
    totals = _grafted(nodes, height)
    return nodes.drop("n_leaves", "saved_tokens").join(totals, ["depth", "conv_id"]).join(
        _end_hashes(coded), "ender", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
