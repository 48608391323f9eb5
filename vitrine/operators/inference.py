"""Column type inference for text tables without a declared schema, as a CSV reader does it."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.parsing import is_integer_literal, parse_number, parse_timestamp
from vitrine.functions.text import NA_TOKENS, na_to_null, strip_text


def infer_types(df: DataFrame, table_name: str, cols: Sequence[str], tokens: Iterable[str] = NA_TOKENS) -> DataFrame:
    """(table_name, column_name, inferred_type) per column in one aggregate pass.

    After missing-value tokens become null, a column is 'bigint' when every
    non-null cell is a 64-bit integer literal, else 'double' when every one is a
    number, else 'timestamp' when every one is an ISO timestamp, else 'string'.
    A column without values is 'string'.
    """
    tokens = tuple(tokens)
    aggs = []
    for i, c in enumerate(cols):
        v = na_to_null(c, tokens)
        present = v.isNotNull()
        aggs += [
            F.count_if(present).alias(f"n{i}"),
            F.count_if(present & is_integer_literal(v)).alias(f"i{i}"),
            F.count_if(present & parse_number(v).isNotNull()).alias(f"d{i}"),
            F.count_if(present & parse_timestamp(v).isNotNull()).alias(f"t{i}"),
        ]
    counts = df.agg(*aggs)
    rows = []
    for i, c in enumerate(cols):
        n = F.col(f"n{i}")
        kind = (
            F.when(n == 0, "string")
            .when(F.col(f"i{i}") == n, "bigint")
            .when(F.col(f"d{i}") == n, "double")
            .when(F.col(f"t{i}") == n, "timestamp")
            .otherwise("string")
        )
        rows.append(F.struct(F.lit(c).alias("column_name"), kind.alias("inferred_type")))
    return counts.select(F.inline(F.array(*rows))).select(F.lit(table_name).alias("table_name"), "column_name", "inferred_type")


def apply_type(cell: Column, inferred_type: str) -> Column:
    """A text cell as a value of the type that :func:`infer_types` gave its column."""
    if inferred_type == "bigint":
        return strip_text(cell).cast("bigint")
    parsers = {"double": parse_number, "timestamp": parse_timestamp}
    return parsers[inferred_type](cell) if inferred_type in parsers else cell
