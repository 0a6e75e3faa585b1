"""Profiling operators against pandas on small generated tables with odd values."""

from __future__ import annotations

import math

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoplake.operators import profiling as prof

_values = st.one_of(st.none(), st.just(float("nan")), st.just(0.0), st.integers(-5, 5).map(float),
                    st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False))
_texts = st.one_of(st.none(), st.sampled_from(["", " a", "a", "A", "é", "b"]))
_rows = st.lists(st.tuples(_values, _texts), min_size=0, max_size=25)

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows):
    return spark.createDataFrame(rows, "x double, s string")


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@SETTINGS
@given(_rows)
def test_numeric_summary_matches_pandas(spark, rows):
    got = prof.numeric_summary(_frame(spark, rows), ["x"]).first()
    x = pd.Series([r[0] for r in rows], dtype="float64").dropna()
    assert got["count"] == len(x)
    if len(x) == 0:
        assert got["mean"] is None and got["q50"] is None
        return
    assert _close(got["mean"], float(x.mean()))
    assert _close(got["std"], float(x.std()) if len(x) > 1 else None)
    assert _close(got["min"], float(x.min())) and _close(got["max"], float(x.max()))
    for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
        assert _close(got[name], float(x.quantile(q)))


@SETTINGS
@given(_rows)
def test_missing_and_duplicates_match_pandas(spark, rows):
    df = _frame(spark, rows)
    pdf = pd.DataFrame(rows, columns=["x", "s"], dtype="object").astype({"x": "float64"})
    missing = {r.column_name: r.missing for r in prof.missing_values({"t": df}).collect()}
    want = {c: int(n) for c, n in pdf.isnull().sum().items() if n > 0}
    assert missing == want
    # pandas cannot tell null from NaN in a float column, so duplicates are
    # counted by brute force with null and NaN as two distinct values
    def key(v):
        if v is None:
            return ("null",)
        if isinstance(v, float) and math.isnan(v):
            return ("nan",)
        return ("v", v + 0.0 if isinstance(v, float) else v)
    keys = [tuple(key(v) for v in r) for r in rows]
    dup = prof.duplicate_rows({"t": df}).first().duplicate_rows
    assert dup == len(keys) - len(set(keys))


@SETTINGS
@given(_rows)
def test_text_frequencies_match_pandas(spark, rows):
    df = _frame(spark, rows)
    counts = {r.value: r["count"] for r in prof.value_counts({"t": df}).collect()}
    want = pd.Series([r[1] for r in rows], dtype="object").dropna().value_counts().to_dict()
    assert counts == want
    distinct = prof.distinct_counts(df, ["s"]).first().distinct_count
    assert distinct == len(want)
