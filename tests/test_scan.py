"""The chunked ordered scan against a plain loop over the same rows."""

import random

from visitstar.operators.scan import carry_forward


def _brute(rows):
    out, last = {}, None
    for order, value in sorted(rows):
        out[order] = last
        if value is not None:
            last = value
    return out


def test_carry_forward_matches_a_loop(spark):
    rng = random.Random(7)
    orders = rng.sample(range(1, 400), 150)  # gaps in the order column
    rows = [(o, rng.choice([None, None, None, "a", "b", "", "c"])) for o in orders]
    df = spark.createDataFrame(rows, "o long, v string")
    expected = _brute(rows)
    for chunk_rows in [1, 3, 50, 1 << 16]:
        got = {r["o"]: r["prev"] for r in carry_forward(df, "o", "v", "prev", chunk_rows).collect()}
        assert got == expected, chunk_rows


def test_carry_forward_keeps_columns_and_rows(spark):
    df = spark.createDataFrame([(1, True, "x"), (2, None, "y"), (5, False, "z"), (9, None, "w")],
                               "o long, v boolean, other string")
    out = carry_forward(df, "o", "v", "prev", chunk_rows=2)
    assert out.columns == ["o", "v", "other", "prev"]
    got = sorted((r["o"], r["other"], r["prev"]) for r in out.collect())
    assert got == [(1, "x", None), (2, "y", True), (5, "z", True), (9, "w", False)]
