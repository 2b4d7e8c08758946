"""Find secrets in text with DataFrame functions only.

Three fixed forms are always reported: an assignment to a credential-like name,
an access-key id and a long lower-case hexadecimal string.  Besides these, long
unbroken strings are judged by how random they look: a window slides over each
candidate and its Shannon entropy is kept up from character counts that change
by one when the window moves.  Each character class (hexadecimal, Base64) has
its own threshold.  Placeholders and other well-known harmless strings are on an
allow list.

Everything runs inside Spark's own expressions; texts without a candidate are
never taken apart.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
ASSIGN_MIN, ACCESS_MIN, HEX_MIN = 6, 20, 24

# Strings that may hold a random key: long, unbroken, with letters and digits.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
# Matches whose offsets are added up together.
GATHERED = 256
# Mean bits per character a window must reach, by character class.
HEX_BITS = 3.0
BASE64_BITS = 3.8
HEX_CLASS = r"^[0-9A-Fa-f]+$"
# Harmless strings: placeholders, version-4 style identifiers, runs, dates, paths.
ALLOWED = (r"(?i)example|sample|placeholder|changeme|dummy|x{6,}|0{8,}|"
           r"0123456789|abcdefgh|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-|"
           r"^[0-9/_=+-]+$|/[A-Za-z]+/[A-Za-z]+/")


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _places(text: Column, pattern: str, group: int = 0) -> Column:
    """Matches as (start, end, group text): the pieces between them give the offsets."""
    pattern_col = F.lit(pattern)
    matches = F.regexp_extract_all(text, pattern_col, F.lit(0))
    groups = F.regexp_extract_all(text, pattern_col, F.lit(group)) if group else matches
    rows = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("hit"),
                        groups.alias("part"))
    empty = F.array().cast("array<struct<start:bigint,end:bigint,part:string>>")

    def step(state: Column, row: Column) -> Column:
        start = state["at"] + F.char_length(row["gap"])
        end = start + F.coalesce(F.char_length(row["hit"]), F.lit(0))
        found = F.struct(start.cast("bigint").alias("start"), end.cast("bigint").alias("end"),
                         row["part"].alias("part"))
        return F.struct(
            end.cast("bigint").alias("at"),
            F.when(row["hit"].isNull(), state["found"])
            .otherwise(F.concat(state["found"], F.array(found))).alias("found"))

    # every step copies what was found so far, so offsets are added up in blocks of matches
    def length(block: Column) -> Column:
        return F.aggregate(block, F.lit(0).cast("bigint"), lambda n, row: (
            n + F.char_length(row["gap"]) + F.coalesce(F.char_length(row["hit"]), F.lit(0))).cast("bigint"))

    def located(blocks: Column) -> Column:
        starts = F.aggregate(blocks, F.array(F.lit(0).cast("bigint")), lambda at, block: F.concat(
            at, F.array(F.element_at(at, -1) + length(block))))
        return _named(starts, lambda at: F.flatten(F.transform(blocks, lambda block, i: F.aggregate(
            block, F.struct(F.get(at, i).alias("at"), empty.alias("found")), step, lambda s: s["found"]))))

    return _named(rows, lambda r: _named(F.transform(
        F.sequence(F.lit(0), F.floor((F.size(r) - 1) / GATHERED).cast("int")),
        lambda b: F.slice(r, b * GATHERED + 1, GATHERED)), located))


def _spans(text: Column, kind: str, order: int, pattern: str, minimum: int, group: int = 0) -> Column:
    size = F.char_length if group else None
    found = F.filter(_places(text, pattern, group), lambda m: (
        size(m["part"]) if size else m["end"] - m["start"]) >= minimum)
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(order).alias("order"), m["end"].alias("end"),
        F.lit(kind).alias("kind")))


def _entropy_table(window: int) -> Column:
    """c * log2(c) for the counts 0 to ``window``."""
    return F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 1)])


def peak_entropy(part: Column, window: int = WINDOW) -> Column:
    """Largest Shannon entropy, in bits per character, of any ``window`` characters.

    The state holds a count for each ASCII character and the sum of c * log2(c);
    moving the window by one changes two counts and two terms of the sum.
    """
    codes = F.transform(F.split(part, ""), lambda c: F.ascii(c))
    table = _entropy_table(window)

    def moved(state: Column, code: Column, change: int) -> tuple[Column, Column]:
        count = F.element_at(state["counts"], code + 1)
        counts = F.concat(F.slice(state["counts"], F.lit(1), code), F.array(count + change),
                          F.slice(state["counts"], code + 2, F.lit(128)))
        total = state["total"] - F.get(table, count) + F.get(table, count + change)
        return counts, total

    def step(state: Column, pair: Column) -> Column:
        counts, total = moved(state, pair["enters"], 1)
        entered = F.struct(counts.alias("counts"), total.alias("total"), state["least"].alias("least"))

        def leave(s: Column) -> Column:
            counts, total = moved(s, pair["leaves"], -1)
            return F.struct(counts.alias("counts"), total.alias("total"), s["least"].alias("least"))

        # a one-element array names the state, so that it is computed once
        moved_on = F.transform(F.array(entered), lambda s: F.when(
            pair["leaves"].isNull(), s).otherwise(leave(s)))
        return F.element_at(F.transform(moved_on, lambda s: F.struct(
            s["counts"].alias("counts"), s["total"].alias("total"),
            F.when(pair["full"], F.least(s["least"], s["total"])).otherwise(s["least"]).alias("least"))), 1)

    start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(float("inf")).alias("least"))
    pairs = F.transform(codes, lambda c, i: F.struct(
        c.alias("enters"), F.when(i >= window, F.get(codes, i - window)).alias("leaves"),
        (i >= window - 1).alias("full")))
    least = F.aggregate(pairs, start, step, lambda s: s["least"])
    return F.lit(math.log2(window)) - least / window


def _random_strings(text: Column) -> Column:
    """Candidates whose peak entropy is high for their character class."""
    def looks_random(m: Column) -> Column:
        part = m["part"]
        mixed = part.rlike("[0-9]") & part.rlike("[A-Za-z]")
        floor = F.when(part.rlike(HEX_CLASS), F.lit(HEX_BITS)).otherwise(F.lit(BASE64_BITS))
        return F.when(~mixed | part.rlike(ALLOWED), F.lit(False)).otherwise(peak_entropy(part) >= floor)

    found = F.filter(_places(text, CANDIDATE), looks_random)
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(3).alias("order"), m["end"].alias("end"),
        F.lit("entropy").alias("kind")))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of each document: one row per row of ``docs``.

    Returns the id, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` (digest of
    the fixed forms' spans) and ``spans`` (all spans as ``kind:start:end``, by start,
    in code points, end exclusive).  ``entropy`` spans are added only where no fixed
    form overlaps them.

    A NULL or empty text has no spans.  Repeated rows get equal results, NULL ids
    stay NULL, other columns are ignored.
    """
    none = F.array().cast("array<struct<start:bigint,order:int,end:bigint,kind:string>>")
    text = F.col("text")

    def where(pattern: str, spans: Column) -> Column:
        return F.when(text.rlike(pattern), spans).otherwise(none)

    found = docs.select(F.col(id_col).alias("id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text")).select(
        "id",
        where(ASSIGN, _spans(text, "assign", 0, ASSIGN, ASSIGN_MIN, 1)).alias("assign"),
        where(r"AKIA[A-Z0-9]{16}", _spans(text, "access", 1, ACCESS, ACCESS_MIN)).alias("access"),
        where(r"[0-9a-f]{24}", _spans(text, "hex", 2, r"[0-9a-f]{24,}", HEX_MIN)).alias("hex"),
        F.when(text.rlike("[0-9]"), where(CANDIDATE, _random_strings(text))).otherwise(none).alias("random"))
    base = F.array_sort(F.concat("assign", "access", "hex"))
    return found.withColumn("base", base).select(
        F.col("id").alias(id_col), F.size("assign").cast("long").alias("n_assign"),
        F.size("access").cast("long").alias("n_access"), F.size("hex").cast("long").alias("n_hex"),
        F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
        _joined(F.array_sort(F.concat("base", F.filter("random", lambda r: ~F.exists(
            "base", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"]))))))
        .alias("spans"))
