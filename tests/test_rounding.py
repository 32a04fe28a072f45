"""The two rounding rules against exact arithmetic, including ties."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from contrail.functions.expressions import exact_pct_half_up, kpi_ratio


def _half_up_pct(num: int, den: int) -> float:
    exact = Fraction(100 * num, den)
    sign = -1 if exact < 0 else 1
    q = (abs(exact) * 100 + Fraction(1, 2)).__floor__()
    return float(Decimal(sign * q) / Decimal(100))


@settings(max_examples=3, deadline=None)
@given(pairs=st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**9)),
                      min_size=50, max_size=200))
def test_exact_pct_half_up(spark, pairs):
    # Made-up counts, plus pairs whose percentage ends exactly in a half cent.
    ties = [(1, 8), (-1, 8), (3, 400), (-5, 400), (1, 200000)]
    rows = pairs + ties + [(0, 7), (5, 0)]
    df = spark.createDataFrame(rows, "num long, den long")
    got = [r.p for r in df.select(exact_pct_half_up("num", "den").alias("p")).collect()]
    for (num, den), p in zip(rows, got):
        if den == 0:
            assert p is None
        else:
            assert p == _half_up_pct(num, den), (num, den, p)


def test_kpi_ratio_half_even(spark):
    # Made-up sums: 0.125 -> 0.12, 0.545 -> 0.55, 1.015 -> 1.01, 2.675 -> 2.68 as the
    # double products round; zero denominators give 0.0 and no negative zero remains.
    rows = [(0.125, 1), (0.545, 1), (1.015, 1), (2.675, 1), (-0.001, 1), (5.0, 0), (38.0, 3)]
    df = spark.createDataFrame(rows, "s double, n long")
    got = [r.v for r in df.select(kpi_ratio(F.col("s"), F.col("n")).alias("v")).collect()]
    want = [float(np.rint(s / n * 100) / 100) + 0.0 if n else 0.0 for s, n in rows]
    assert got == want
    assert got[:4] == [0.12, 0.55, 1.01, 2.68]
    assert str(got[4]) == "0.0"
