"""Reject documents whose text statistics are outliers for their language and source.

Each text is reduced to a vector of transformed statistics.  For every language
and source a minimum-covariance-determinant estimate gives the centre and spread
of the bulk of its documents: starting from medians, each step keeps the
``SUPPORT`` share of documents nearest to the current centre and estimates mean
and covariance from them again, which never raises the determinant.  A document
is rejected when its squared Mahalanobis distance exceeds ``CUT``.  Two fixed
rules reject very short and very repetitive texts first.

Only DataFrame functions are used: distances come from a Cholesky factor written
out as column expressions, so neither rows nor groups leave Spark's executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitstar.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
# Classes of characters whose share of a text is looked at.
SYMBOLS = r"#*$%&|<>"
CAPITALS = r"A-Z"
MARKS = r"!?;:(){}=_/~^@\[\]\\"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

SUPPORT = 0.75
STEPS = 4
# Rows that the estimate of all documents counts for within each group.
PRIOR_ROWS = 50
# Squared distance beyond which a document is rejected; the squared distance of a
# normal vector of six statistics exceeds 100 less than once in 10 to the 15th power.
CUT = 100.0
# Median of the squared distance of a normal vector of six statistics.
MEDIAN_DISTANCE = 5.348

# The statistics with the least spread each may have, in its transformed unit.  Most
# texts repeat nothing, and one repeated line must not make an outlier of a text.
LEAST_SPREAD = {"word_length": 0.02, "symbols": 0.02, "capitals": 0.02, "marks": 0.02,
                "same_lines": 0.15, "same_words": 0.15}
VECTOR = list(LEAST_SPREAD)


def _windows(words: Column) -> Column:
    """Hash and place of each three-word window, sorted."""
    last = F.greatest(F.size(words) - 2, F.lit(0))
    return F.sort_array(F.transform(F.slice(words, F.lit(1), last), lambda w, i: F.struct(
        F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("window"), i.alias("at"))))


def _repeated_words(windows: Column) -> Column:
    """Words that lie inside windows found at least twice."""
    def same(row: Column, other: Column) -> Column:
        return row["window"] == F.get(windows, other)["window"]

    twice = F.filter(windows, lambda row, k: same(row, k + 1) | same(row, k - 1))
    places = F.sort_array(F.transform(twice, lambda row: row["at"]))
    start = F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last"))
    return F.aggregate(places, start, lambda s, at: F.struct(
        (s["words"] + F.least(F.lit(3), at - s["last"])).alias("words"), at.alias("last")),
        lambda s: s["words"].cast("long"))


def _count_of(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are in a regular-expression class."""
    rest = F.regexp_replace(text, f"[{characters}]+", "")
    return (F.char_length(text) - F.char_length(rest)).cast("long")


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with the counts that the rules look at.

    A NULL text counts as empty: it has no words, symbols or lines.
    """
    text = F.col("rules_text")
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    kept = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    found = docs.select(*kept, F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("rules_text")).select(
        *kept, F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("rules_words"),
        lines.alias("rules_lines"), _count_of(text, SYMBOLS).alias("n_symbols"),
        _count_of(text, CAPITALS).alias("n_capitals"), _count_of(text, MARKS).alias("n_marks"))
    # each step names what the next one uses more than once
    counts = ["n_symbols", "n_capitals", "n_marks", "n_words", "word_chars", "n_lines", "n_dup_lines"]
    return found.select(
        *kept, "rules_words", "n_symbols", "n_capitals", "n_marks",
        F.size("rules_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("rules_words", "")).cast("long").alias("word_chars"),
        F.size("rules_lines").cast("long").alias("n_lines"),
        (F.size("rules_lines") - F.size(F.array_distinct("rules_lines"))).cast("long").alias("n_dup_lines")).select(
        *kept, *counts, _windows(F.col("rules_words")).alias("rules_windows")).select(
        *kept, *counts, _repeated_words(F.col("rules_windows")).alias("n_repeat_words"))


def _vector() -> dict[str, Column]:
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    words, lines = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("n_lines"), F.lit(1))
    return {
        "word_length": F.log(chars / words),
        "symbols": F.sqrt(F.col("n_symbols") / chars),
        "capitals": F.sqrt(F.col("n_capitals") / chars),
        "marks": F.sqrt(F.col("n_marks") / chars),
        "same_lines": F.sqrt(F.col("n_dup_lines") / lines),
        "same_words": F.sqrt(F.col("n_repeat_words") / words),
    }


def _factor(cov: dict[tuple[int, int], Column], frame: DataFrame, keep: list[str]) -> DataFrame:
    """Adds the Cholesky factor of a covariance as columns ``l_i_j``."""
    size = len(VECTOR)
    frame = frame.select(*keep, *[c.alias(f"c_{i}_{j}") for (i, j), c in cov.items()])
    for i in range(size):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            value = F.sqrt(F.greatest(rest, F.lit(LEAST_SPREAD[VECTOR[i]] ** 2))) if i == j else rest / F.col(f"l_{j}_{j}")
            frame = frame.withColumn(f"l_{i}_{j}", value)
    return frame.drop(*[f"c_{i}_{j}" for i, j in cov])


def _distances(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Squared Mahalanobis distance of each row from its group's estimate."""
    named = groups.withColumnsRenamed({"rules_lang": "g_lang", "rules_source": "g_source"})
    joined = rows.join(named, F.col("rules_lang").eqNullSafe(F.col("g_lang"))
                       & F.col("rules_source").eqNullSafe(F.col("g_source")), "left")
    for i, name in enumerate(VECTOR):
        rest = F.col(name) - F.col(f"m_{i}")
        for k in range(i):
            rest = rest - F.col(f"l_{i}_{k}") * F.col(f"y_{k}")
        joined = joined.withColumn(f"y_{i}", rest / F.col(f"l_{i}_{i}"))
    distance = sum((F.col(f"y_{i}") * F.col(f"y_{i}") for i in range(len(VECTOR))), F.lit(0.0))
    return joined.withColumn("raw_distance", distance).select(*rows.columns, "raw_distance")


def _scaled(distances: DataFrame) -> DataFrame:
    """Distances divided so that the median of all documents is that of a normal bulk."""
    middle = distances.agg(F.percentile_approx("raw_distance", 0.5, 1000)).first()[0] or MEDIAN_DISTANCE
    return distances.withColumn("distance", F.col("raw_distance") * min(1.0, MEDIAN_DISTANCE / max(middle, 1e-9)))


def robust_distances(rows: DataFrame, support: float = SUPPORT, steps: int = STEPS) -> DataFrame:
    """``rows`` with ``distance``: squared, from the bulk of their language and source.

    ``rows`` holds the columns of ``VECTOR``, ``rules_lang`` and ``rules_source``.
    Small groups lean on the estimate of all documents, which counts for
    ``PRIOR_ROWS`` rows in each group.
    """
    size, keys = len(VECTOR), ["rules_lang", "rules_source"]
    quartiles = rows.agg(*[F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(c) for c in VECTOR]).first()
    if quartiles[VECTOR[0]] is None:  # no rows
        return rows.withColumn("distance", F.lit(None).cast("double"))
    centre = [quartiles[c][1] for c in VECTOR]
    spread = [max((quartiles[c][2] - quartiles[c][0]) / 1.349, LEAST_SPREAD[c]) for c in VECTOR]

    def leaning(count: Column, own: Column, overall: float) -> Column:
        return (count * own + PRIOR_ROWS * overall) / (count + PRIOR_ROWS)

    start = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.percentile_approx(c, 0.5, 1000).alias(f"o_{i}") for i, c in enumerate(VECTOR)])
    start = start.select(*keys, *[leaning(F.col("n"), F.col(f"o_{i}"), centre[i]).alias(f"m_{i}")
                                  for i in range(size)])
    cov = {(i, j): F.lit(spread[i] ** 2 if i == j else 0.0) for i in range(size) for j in range(i + 1)}
    groups = cut_lineage(_factor(cov, start, [*keys, *[f"m_{i}" for i in range(size)]]))

    for _ in range(steps):
        near = _distances(rows, groups)
        edge = near.groupBy(*keys).agg(F.percentile_approx("raw_distance", support, 1000).alias("edge"))
        edge = edge.withColumnsRenamed({"rules_lang": "e_lang", "rules_source": "e_source"})
        bulk = near.join(edge, F.col("rules_lang").eqNullSafe(F.col("e_lang"))
                         & F.col("rules_source").eqNullSafe(F.col("e_source"))).where("raw_distance <= edge")
        moments = bulk.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"o_{i}") for i, c in enumerate(VECTOR)],
            *[F.covar_pop(VECTOR[i], VECTOR[j]).alias(f"v_{i}_{j}") for i in range(size) for j in range(i + 1)])
        moments = moments.select("*", *[leaning(F.col("n"), F.col(f"o_{i}"), centre[i]).alias(f"m_{i}")
                                        for i in range(size)])
        cov = {(i, j): leaning(F.col("n"), F.col(f"v_{i}_{j}"), spread[i] ** 2 if i == j else 0.0)
               for i in range(size) for j in range(i + 1)}
        groups = cut_lineage(_factor(cov, moments, [*keys, *[f"m_{i}" for i in range(size)]]))
    return _scaled(_distances(rows, groups))


def judge_quality(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source", cut: float = CUT) -> DataFrame:
    """``docs`` without its text, with statistics, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` holds for texts of fewer than ``MIN_WORDS`` words or with over
    ``MAX_REPEATED_PERCENT`` per cent of their words in repeated three-word windows;
    these take no part in the estimates.  ``kept`` is false for them and for outliers.

    A NULL or empty text fails the fixed rules.  A NULL language or source is a
    group of its own.  Repeated rows get equal verdicts; an empty table gives an
    empty result.  Columns of ``docs`` must not be named like the added ones.
    """
    vector = _vector()
    judged = text_statistics(
        docs.withColumns({"rules_lang": F.col(lang_col), "rules_source": F.col(source_col)}), text_col
    ).withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                 | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    rows = cut_lineage(judged.withColumns(vector))
    names = [c for c in rows.columns if c not in (*VECTOR, "rules_lang", "rules_source")]
    passed = robust_distances(rows.where("not base_failed")).select(*names, "distance")
    failed = rows.where("base_failed").select(*names, F.lit(None).cast("double").alias("distance"))
    return passed.unionByName(failed).withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cut))


def quality_report(docs: DataFrame) -> DataFrame:
    """Per document: the counted statistics, the fixed rules' verdict and the final one."""
    return judge_quality(docs.select("doc_id", "text", "lang", "source")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "distance")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns; verdicts are per row."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    judged = judge_quality(docs.select(whole, "text", "lang", "source"))
    return judged.where("kept").select("row.*")
