"""Profiles count distinct values exactly and mark whole numbers in bitmaps."""

import math

from pyspark.sql import functions as F

from visitstar.operators.quality import profile_many

ODD_NUMBERS = [0.0, -0.0, 1.0, 63.0, 64.0, -1.0, -64.0, -65.0, 0.5, -0.5, 2.0**53, 2.0**60, 1e300, math.inf, -math.inf,
               math.nan, None]


def test_distinct_values_of_odd_numbers_and_texts(spark):
    rows = [(x, None if x is None or not abs(x) < 2.0**62 else int(x), "" if x is None else str(x).upper())
            for x in ODD_NUMBERS * 3] + [(None, -(1 << 63), None), (None, (1 << 63) - 1, "nan")]
    table = spark.createDataFrame(rows, "`a b` double, n bigint, t string")
    got = {r.column_name: (r.rows, r.nulls, r.distinct) for r in profile_many({"odd": table}).collect()}
    numbers = {"nan" if x != x else x for x in ODD_NUMBERS if x is not None}
    assert got == {
        "a b": (len(rows), 5, len(numbers)),
        "n": (len(rows), sum(r[1] is None for r in rows), len({r[1] for r in rows} - {None})),
        "t": (len(rows), 1, len({r[2] for r in rows} - {None}))}


def test_dense_numbers_shuffle_a_row_per_64(spark):
    table = spark.range(0, 64_000, 1, 4).select(F.col("id").cast("double").alias("x"))
    profile = profile_many({"dense": table})
    assert [r.distinct for r in profile.collect()] == [64_000]
    blocks = table.select(F.floor(F.col("x") / 64)).distinct().count()
    plan = profile._jdf.queryExecution().executedPlan()
    sent = []

    def visit(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return visit(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return visit(node.plan())
        if node.nodeName() == "Exchange":
            sent.append(node.metrics().apply("shuffleRecordsWritten").value())
        children = node.children()
        for i in range(children.size()):
            visit(children.apply(i))
    visit(plan)
    assert sent and max(sent) == blocks == 1000
