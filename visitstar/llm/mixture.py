"""Mix sources to target weights with Sainte-Lague quotas of equal-word blocks.

Every source gets a target number of words: its share by weight of all words,
at most ``max_repeats`` times its own size; what a full source cannot take is
shared again among the others.  The mix is then handed out in blocks of
``block_words`` words.  Blocks go to sources by highest quotients (target divided
by 1, 3, 5, ...), which gives whole numbers without favouring large or small
sources.  Each source is cut into shards of bounded size; the same rule deals its
quota to them, so that theirs add up to it, and each shard takes that many blocks
from its documents in an order drawn from a seed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitstar.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCK_WORDS = 16
SHARD_WORDS = 200_000
SHARD_ROWS = 500
# A shard has this many blocks' words at least, or else the source has one shard.
SHARD_BLOCKS = 64
# Shards whose quotas are found together.
CELL_SHARDS = 4096


def capped_targets(sizes: np.ndarray, weights: np.ndarray, max_repeats: float) -> np.ndarray:
    """Share all words by weight; no source gets over ``max_repeats`` times its size."""
    targets = np.zeros(len(sizes))
    limits = sizes * float(max_repeats)
    # sources fill up in the order of limit per weight
    left, weight_left = float(sizes.sum()), float(weights.sum())
    for i in np.argsort(limits / weights, kind="stable"):
        targets[i] = min(limits[i], left * weights[i] / weight_left)
        left -= targets[i]
        weight_left -= weights[i]
    return targets


def highest_quotients(votes: np.ndarray, seats: int) -> np.ndarray:
    """Sainte-Lague: each seat goes to the highest of votes / (2 * seats held + 1)."""
    total = float(votes.sum())
    if total <= 0 or seats <= 0:
        return np.zeros(len(votes), np.int64)
    # start just below the result, then hand out the last seats one by one
    divisor = total / seats
    held = np.maximum(0, np.floor(votes / divisor - 0.5)).astype(np.int64)
    heap = [(-v / (2 * int(s) + 1), i) for i, (v, s) in enumerate(zip(votes, held, strict=True)) if v > 0]
    heapq.heapify(heap)
    for _ in range(seats - int(held.sum())):
        _, i = heap[0]
        held[i] += 1
        heapq.heapreplace(heap, (-votes[i] / (2 * int(held[i]) + 1), i))
    return held


def source_quotas(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                  max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per source: its size, rows, target words and quota of blocks.

    Weights repeat over the sources in the order of their names' code points, NULL
    last.  Only the totals, one row per source, meet in one task.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                         F.count(F.lit(1)).alias("source_rows"))

    def allot(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(frames), ignore_index=True) if frames else pd.DataFrame()
        if rows.empty:
            return
        order = sorted(range(len(rows)), key=lambda i: (rows.source[i] is None, rows.source[i] or ""))
        rows = rows.iloc[order].reset_index(drop=True)
        sizes = rows.source_size.to_numpy(np.float64)
        share = np.array([weights[i % len(weights)] for i in range(len(rows))])
        rows["target"] = capped_targets(sizes, share, max_repeats)
        rows["number"] = np.arange(len(rows))
        rows["quota"] = highest_quotients(rows.target.to_numpy(), round(sizes.sum() / block_words))
        yield rows

    return totals.repartition(1).mapInPandas(
        allot, "source string, source_size long, source_rows long, target double, number long, quota long")


def shard_quotas(shards: DataFrame) -> DataFrame:
    """Deal each source's ``quota`` of blocks to its shards by their sizes.

    A source of many shards first deals it to cells of CELL_SHARDS, so no task sees them all.
    """
    def deal(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(rows.columns[1], ignore_index=True)
        rows["quota"] = highest_quotients(rows.shard_size.to_numpy(np.float64), int(rows.quota.iloc[0]))
        return rows

    shards = shards.withColumn("cell", F.floor(F.col("shard") / CELL_SHARDS))
    cells = shards.groupBy("number", "cell").agg(
        F.sum("shard_size").alias("shard_size"), F.first("quota").alias("quota")).groupBy("number").applyInPandas(
        deal, "number long, cell long, shard_size long, quota long")
    return shards.drop("quota").join(cells.drop("shard_size"), ["number", "cell"]).select(
        "number", "shard", "shard_size", "quota", "cell").groupBy("number", "cell").applyInPandas(
        deal, "number long, shard long, shard_size long, quota long, cell long").drop("cell")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: tuple[float, ...] = WEIGHTS,
                max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS,
                seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes: one row per row of ``docs``.

    Returns the id, ``size`` (words), ``source``, ``source_size``, ``target`` (words,
    of the source) and ``taken`` (words taken, repeats counted, at most
    ``max_repeats`` times ``size``).  The same rows and seed give the same mix,
    however the input is partitioned.

    A NULL or empty text has size 0 and is never taken.  Documents without a
    source form a source of their own.  Repeated rows and NULL ids are mixed like
    any other row; an empty table gives an empty mix; other columns are ignored.
    """
    # sizes are read several times below; the texts are read once
    sized = cut_lineage(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).withColumn("draw", F.xxhash64(F.lit(seed), "id", "source", "size")))
    quotas = cut_lineage(source_quotas(sized, weights, max_repeats, block_words))

    shards = F.greatest(F.lit(1), F.ceil(F.col("source_size") / SHARD_WORDS), F.least(
        F.ceil(F.col("source_rows") / SHARD_ROWS), F.floor(F.col("source_size") / (SHARD_BLOCKS * block_words))))
    named = quotas.select(F.col("source").alias("name"), "source_size", "target", "number", "quota",
                          shards.alias("shards"), F.ceil(F.col("source_rows") / SHARD_ROWS).alias("empty_shards"))
    # documents without words have shards of their own, numbered below 0, since nothing is taken from them
    placed = sized.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name").withColumn(
        "shard", F.when(F.col("size") > 0, F.pmod(F.xxhash64(F.lit(seed + 1), "draw"), F.col("shards"))).otherwise(
            -1 - F.pmod("draw", F.col("empty_shards"))))
    dealt = shard_quotas(placed.where("size > 0").groupBy("number", "shard").agg(
        F.sum("size").alias("shard_size"), F.first("quota").alias("quota")))

    before = Window.partitionBy("number", "shard").orderBy("draw", "id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    in_shard = placed.drop("quota").withColumn("start", F.sum("size").over(before) - F.col("size")).join(
        dealt, ["number", "shard"], "left").fillna(0, ["shard_size", "quota"])
    words = F.least(F.col("quota") * block_words, F.col("shard_size") * max_repeats)
    rounds = F.floor(F.col("words") / F.greatest(F.col("shard_size"), F.lit(1)))
    rest = F.col("words") - rounds * F.col("shard_size") - F.col("start")
    return in_shard.withColumn("words", words.cast("long")).select(
        F.col("id").alias(id_col), "size", "source", "source_size", "target",
        (rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest)))
        .cast("long").alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, each as often as the mix takes it.

    ``copy`` numbers a document's copies from 1, and ``taken`` is the number of words
    that the mix takes of the copy: all of them, or fewer in the last one, whose text
    stays whole.  Rows are told apart by id and text; rows equal in both are each taken as
    often as on average.  Columns of ``docs`` with these two names are replaced.
    """
    key = F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))
    plan = mix_sources(docs.select(key.alias("key"), "text", "source"), id_col="key").groupBy("key", "size").agg(
        F.floor(F.avg("taken")).cast("long").alias("words")).where("words > 0").select(
        F.col("key.doc_id").alias("mix_id"), F.col("key.text_hash").alias("mix_hash"), "size", "words",
        F.explode(F.sequence(F.lit(1), F.ceil(F.col("words") / F.col("size")).cast("int"))).alias("copy"))
    taken = F.least(plan["size"], plan["words"] - (plan["copy"] - 1) * plan["size"])
    # columns are taken from their own side, as documents may have some of these names too
    same = docs["doc_id"].eqNullSafe(plan["mix_id"]) & (F.xxhash64(docs["text"]) == plan["mix_hash"])
    return docs.join(plan, same).select(*[docs[c] for c in docs.columns if c not in ("copy", "taken")],
                                        plan["copy"], taken.alias("taken"))
