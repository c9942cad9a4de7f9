"""Column functions against plain-Python statements of their rules, on
generated inputs (one Spark job per example batch)."""

import math
import re
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from urbanheat.functions import numeric

DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")

# Text shaped like export fields: numbers, padded numbers and junk tokens.
number_text = st.one_of(
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(lambda v: f"{v:.7g}"),
    st.floats(min_value=-500, max_value=500).map(lambda v: f"  {v:.2f} "),
    st.sampled_from(["NaN", "n/a", "--", "#N/A", "", "  ", "null", "inf", "-Infinity", "1e40", "1.5d", "0x10", ".5", "5.", "+3", "1e-3"]),
    st.text(alphabet="0123456789.eE+- ", max_size=8),
)


def expected_float32(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\x0b\x0c")
    if not DECIMAL.fullmatch(t):
        return None
    with np.errstate(over="ignore"):  # values beyond float32 become inf, i.e. not finite
        v = np.float32(float(t))
    return None if not math.isfinite(v) else float(v)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(number_text, min_size=1, max_size=60))
def test_measure_parser_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(numeric.parse_float32(F.col("s"))).collect()]
    want = [expected_float32(t) for t in texts]
    assert got == want


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.integers(min_value=-6000, max_value=6000), min_size=1, max_size=9), min_size=1, max_size=20))
def test_exact_mean_rounds_half_up(spark, groups):
    rows = [(g, v / 100) for g, values in enumerate(groups) for v in values]
    df = spark.createDataFrame(rows, "g int, v double")
    got = dict(df.groupBy("g").agg(numeric.mean_of_decimals(F.col("v"), 2).alias("m")).collect())
    for g, values in enumerate(groups):
        exact = Fraction(sum(values), len(values))  # in hundredths
        rounded = Decimal(exact.numerator) / Decimal(exact.denominator)
        want = float(rounded.quantize(Decimal(1), rounding=ROUND_HALF_UP)) / 100
        assert got[g] == want
