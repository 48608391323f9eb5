"""Data-quality and freshness reports: null counts, stage audits, duplicates, newest writes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_profile(df: DataFrame, table_name: str, cols: Sequence[str] | None = None) -> DataFrame:
    """(table_name, column_name, nulls) for each column, in one aggregate pass."""
    cols = list(cols) if cols else df.columns
    counts = df.agg(*(F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)))
    pairs = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("nulls")) for i, c in enumerate(cols)))
    return counts.select(F.inline(pairs)).select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("nulls").cast("bigint")
    )


def stage_audit(reasons: DataFrame, stages: Sequence[tuple[str, str]], reason_col: str = "reason") -> DataFrame:
    """Rows before, after and removed per cleaning stage, from one row per input line and its drop reason.

    ``stages`` lists (stage name, reason that stage assigns) in pipeline order;
    kept lines have a null reason.  One aggregate pass.
    """
    counts = reasons.agg(
        F.count(F.lit(1)).alias("total"),
        *(F.count_if(F.col(reason_col) == r).alias(f"r{i}") for i, (_, r) in enumerate(stages)),
    )
    rows = []
    before = F.col("total")
    for i, (name, _) in enumerate(stages):
        after = before - F.col(f"r{i}")
        rows.append(F.struct(F.lit(name).alias("stage"), before.alias("rows_before"), after.alias("rows_after"), F.col(f"r{i}").alias("rows_removed")))
        before = after
    return counts.select(F.inline(F.array(*rows))).select(
        "stage", *(F.col(c).cast("bigint") for c in ("rows_before", "rows_after", "rows_removed"))
    )


def latest_write(tables: Mapping[str, DataFrame], column: str = "_written_at") -> DataFrame:
    """(table_name, latest_written_at) per table; null for an empty table."""
    parts = [df.agg(F.max(column).alias("latest_written_at")).select(F.lit(name).alias("table_name"), "latest_written_at") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(collection, rows, distinct_rows, duplicate_rows) per table, nulls equal; one shuffle per table."""
    parts = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__c"))
        parts.append(
            groups.agg(
                F.coalesce(F.sum("__c"), F.lit(0)).cast("bigint").alias("rows"),
                F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
            ).select(F.lit(name).alias("collection"), "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lateness_by_file(
    lines: DataFrame, event_time: str, file_col: str = "source_file", late_days: int = 2
) -> DataFrame:
    """Per landed file: lines, dated lines, lines at least ``late_days`` after their event, worst lateness.

    The file's drop date is the first ``YYYY-MM-DD`` in its name; lateness is the
    number of days from the event's calendar date to the drop date.
    """
    stamp = F.regexp_extract(F.col(file_col), r"(\d{4}-\d{2}-\d{2})", 1)
    drop = F.when(stamp != "", stamp.try_cast("date"))
    days = F.datediff(F.col("__drop"), F.to_date(F.col(event_time)))
    return (
        lines.select(F.col(file_col), drop.alias("__drop"), F.col(event_time))
        .groupBy(file_col)
        .agg(
            F.first("__drop").alias("drop_date"),
            F.count(F.lit(1)).alias("lines"),
            F.count(event_time).alias("dated_lines"),
            F.count_if(days >= late_days).alias("late_lines"),
            F.max(days).alias("max_days_late"),
        )
    )


def reasons_by_file(rejects: DataFrame, file_col: str = "source_file", reason_col: str = "reason") -> DataFrame:
    """Rejected lines per file and reason."""
    return rejects.groupBy(file_col, reason_col).agg(F.count(F.lit(1)).alias("lines"))
