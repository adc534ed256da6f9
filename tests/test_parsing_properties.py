"""Lenient text-to-number parsing against a plain-Python statement of the rule,
over many generated strings (digits, signs, dots, spaces and junk)."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from estatelake.functions.parsing import int_from_text, number_from_text

INT_MAX = 2**31 - 1
DECIMAL = re.compile(r"^\s*([+-]?(\d+(\.\d*)?|\.\d+))\s*$", re.ASCII)


def expected_int(text):
    if text is None:
        return None
    m = DECIMAL.match(text)
    if not m:
        return None
    whole = m.group(1).split(".")[0]
    value = int(whole) if whole not in ("", "+", "-") else 0
    return value if -INT_MAX - 1 <= value <= INT_MAX else None


def expected_double(text):
    if text is None:
        return None
    m = DECIMAL.match(text)
    return float(m.group(1)) if m else None


texts = st.one_of(
    st.none(),
    st.from_regex(r"\A[ \t]{0,2}[+-]?[0-9]{0,12}(\.[0-9]{0,4})?[ \t]{0,2}\Z", fullmatch=True),
    st.text(alphabet="0123456789 .,-+$e−n/a", max_size=10),
)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=300, max_size=300))
def test_parsing_matches_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    out = df.select("i", int_from_text(F.col("s")).alias("n"), number_from_text(F.col("s")).alias("d")).collect()
    for row in out:
        text = values[row["i"]]
        assert row["n"] == expected_int(text), text
        d = expected_double(text)
        assert (row["d"] is None and d is None) or math.isclose(row["d"], d, rel_tol=1e-15), text
