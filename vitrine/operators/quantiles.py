"""Exact quantiles with linear interpolation, computed without a single-task bottleneck.

``percentile`` holds every distinct value of a group in one hash map in one task,
which does not survive a hot group or a high-cardinality column.  Here the work
is spread instead:

1. every value gets an order-preserving piece number: its sign and its binary
   logarithm in steps of ``2**-mantissa_bits``, so each piece covers a narrow
   value range (1/1024 of a power of two by default) and holds a bounded share
   of the distinct values;
2. rows are counted per (group, piece, value), a partial-plus-final aggregate,
   so repeated values collapse before the shuffle;
3. a running count inside each (group, piece) window, plus the total of the
   group's earlier pieces (from a small per-piece table), gives every distinct
   value its global 0-based rank range;
4. the values whose rank range covers ``floor(h)`` or ``ceil(h)``, with
   ``h = p * (n - 1)``, are kept and interpolated.

The result equals pandas' default ``quantile`` and Spark's ``percentile``.  No
sketch pass, join with a constant key or subquery is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_V = "__v"
_N = "__n"
_B = "__piece"
# Offset that keeps the binary logarithm of every finite double (-1074..1024) positive.
_EXP_OFFSET = 1100


def _suffix(p: float) -> str:
    return str(p).replace(".", "_")


def order_preserving_piece(v: Column, mantissa_bits: int = 10) -> Column:
    """A long that orders like ``v``: its sign and the binary logarithm of its size in steps of 2**-mantissa_bits.

    Values in the same piece differ by less than 2**-mantissa_bits of their
    magnitude.  The logarithm never falls as its argument grows, so neither does the key; one
    logarithm per row is all that it costs.
    """
    steps = float(1 << mantissa_bits)
    magnitude = F.floor((F.log2(F.abs(v)) + F.lit(float(_EXP_OFFSET))) * F.lit(steps))
    return F.when(v == 0, F.lit(0)).otherwise(F.signum(v).cast("long") * magnitude).cast("long")


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    names: Sequence[str] | None = None,
    mantissa_bits: int = 10,
    weight_col: str | None = None,
) -> DataFrame:
    """One row per group (one row overall without groups) with the exact quantiles.

    Nulls and NaN are ignored.  A group without values gives no row when
    grouped and a row of nulls when not grouped.  ``names`` name the output
    columns (``q_<p>`` by default).  ``weight_col`` gives each row a whole
    number of repeats (for inputs that are already value counts).
    """
    probs = list(probs)
    names = list(names) if names is not None else [f"q_{_suffix(p)}" for p in probs]
    g = list(group_cols)
    v = F.col(value_col).cast("double")
    weight = F.col(weight_col).cast("long") if weight_col else F.lit(1).cast("long")
    values = df.select(*g, v.alias(_V), weight.alias("__w")).filter(F.col(_V).isNotNull() & ~F.isnan(_V))

    # 1-2. rows per (group, piece, value)
    # a piece is never null; saying so keeps both readers of the counts alike, so that Spark counts once for both
    pieces = values.withColumn(_B, F.coalesce(order_preserving_piece(F.col(_V), mantissa_bits), F.lit(0).cast("long")))
    counts = pieces.groupBy(*g, _B, _V).agg(F.sum("__w").alias(_N)).filter(F.col(_N) > 0)

    # 3. rank range of each distinct value within its piece, then across pieces
    within = Window.partitionBy(*g, _B)
    running = within.orderBy(_V).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(
        *g, _B, _V, _N, F.sum(_N).over(running).alias("__cum"), F.sum(_N).over(within).alias("__piece_rows")
    )
    per_piece = ranked.groupBy(*g, _B).agg(F.max("__piece_rows").alias("__piece_rows"))
    earlier = Window.partitionBy(*g).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_piece.select(
        *g,
        _B,
        F.coalesce(F.sum("__piece_rows").over(earlier), F.lit(0)).alias("__offset"),
        F.sum("__piece_rows").over(Window.partitionBy(*g)).alias("__total"),
    )
    spans = ranked.join(offsets, [*g, _B], "inner").select(
        *g,
        _V,
        (F.col("__offset") + F.col("__cum") - F.col(_N)).alias("__first"),
        (F.col("__offset") + F.col("__cum") - F.lit(1)).alias("__last"),
        "__total",
    )

    # 4. values at the two neighbouring ranks of each requested position
    def covers(rank: Column) -> Column:
        return (F.col("__first") <= rank) & (rank <= F.col("__last"))

    cond = F.lit(False)
    aggs = []
    for p, name in zip(probs, names):
        h = F.lit(float(p)) * (F.col("__total") - 1).cast("double")
        lo, hi = F.floor(h), F.ceil(h)
        cond = cond | covers(lo) | covers(hi)
        aggs += [
            F.max(F.when(covers(lo), F.col(_V))).alias(f"__lo_{name}"),
            F.max(F.when(covers(hi), F.col(_V))).alias(f"__hi_{name}"),
            F.max(h - lo).alias(f"__frac_{name}"),
        ]
    picked = spans.filter(cond)
    summary = picked.groupBy(*g).agg(*aggs) if g else picked.agg(*aggs)
    out = [
        (F.col(f"__lo_{n}") + F.col(f"__frac_{n}") * (F.col(f"__hi_{n}") - F.col(f"__lo_{n}"))).alias(n)
        for n in names
    ]
    return summary.select(*g, *out)


def iqr_fences(df: DataFrame, col: str, k: float = 3.0, mantissa_bits: int = 10) -> DataFrame:
    """One row: q1, q3, iqr, lower = q1 - k*iqr and upper = q3 + k*iqr of ``col``."""
    q = exact_quantiles(df, col, [0.25, 0.75], names=["q1", "q3"], mantissa_bits=mantissa_bits)
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        "q1",
        "q3",
        iqr.alias("iqr"),
        (F.col("q1") - F.lit(k) * iqr).alias("lower"),
        (F.col("q3") + F.lit(k) * iqr).alias("upper"),
    )
