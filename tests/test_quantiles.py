"""Exact quantiles agree with numpy's linear interpolation on arbitrary inputs."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from vitrine.operators.quantiles import exact_quantiles

values = st.lists(
    st.one_of(
        st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
        st.sampled_from([0.0, 1.0, 2.0, 2.0, 1e-300, -1.5]),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=12, deadline=None)
@given(groups=st.lists(values, min_size=1, max_size=3))
def test_grouped_quantiles_match_numpy(spark, groups):
    rows = [(g, float(v)) for g, vals in enumerate(groups) for v in vals]
    df = spark.createDataFrame(rows, "g int, v double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {r["g"]: r for r in exact_quantiles(df, "v", probs, ["g"], mantissa_bits=3).collect()}
    for g, vals in enumerate(groups):
        expected = np.quantile(np.array(vals, dtype=float), probs)
        for name, e in zip([f"q_{str(p).replace('.', '_')}" for p in probs], expected):
            assert abs(got[g][name] - e) <= 1e-9 * max(1.0, abs(e))


def test_values_are_counted_once(spark):
    df = spark.range(1000).selectExpr("cast(id % 97 as double) v")
    found = exact_quantiles(df, "v", [0.5], names=["median"])
    assert found.collect()[0]["median"] == 46.5  # 30 values occur 11 times, the others 10 times
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()
