"""Preparing tables for serving and merging them into serving collections.

A serving collection is either keyed (one row per ``_id``; new data is merged
in by upsert) or unkeyed (rows only accumulate by append).  Each document
carries ``_written_at``, the load time of the run that wrote it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.parsing import parse_id, parse_number, parse_timestamp
from vitrine.functions.text import strip_text
from vitrine.operators.cleaning import keep_first

KEY = "_id"
WRITTEN_AT = "_written_at"
# Column names (compared lower-case) that serving coerces to numbers.
MEASURE_NAMES = ("montant", "amount", "revenue", "transactions", "count", "mean", "std")

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def strip_all_strings(df: DataFrame) -> DataFrame:
    """Strip surrounding white space from every text column."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: strip_text(c) for c in cols}) if cols else df


def coerce_by_name(df: DataFrame, overrides: Mapping[str, str] | None = None) -> DataFrame:
    """Cast columns by name: names containing 'date' become timestamps, measure names numbers.

    Text parses leniently (unparsable values become null); dates become midnight
    timestamps; numeric measures keep their type.  ``overrides`` maps a column
    to 'timestamp', 'number' or 'keep' and wins over the name rules.
    """
    overrides = dict(overrides or {})
    changes: dict[str, Column] = {}
    for f in df.schema.fields:
        rule = overrides.get(f.name)
        if rule is None:
            lower = f.name.lower()
            rule = "timestamp" if "date" in lower else "number" if lower in MEASURE_NAMES else "keep"
        if rule == "timestamp":
            if isinstance(f.dataType, T.StringType):
                changes[f.name] = parse_timestamp(f.name)
            elif not isinstance(f.dataType, T.TimestampNTZType):
                changes[f.name] = F.col(f.name).cast("timestamp_ntz")
        elif rule == "number":
            if isinstance(f.dataType, T.StringType):
                changes[f.name] = parse_number(f.name)
            elif not isinstance(f.dataType, _NUMERIC):
                changes[f.name] = F.col(f.name).cast("double")
    return df.withColumns(changes) if changes else df


def key_candidates(columns: Iterable[str]) -> list[str]:
    """Columns whose lower-cased name ends in 'id' or starts with 'id_'."""
    return [c for c in columns if c.lower().endswith("id") or c.lower().startswith("id_")]


def find_key(columns: Sequence[str]) -> str | None:
    """The serving key: the only id-like column, else an existing '_id', else none."""
    candidates = key_candidates(columns)
    if len(candidates) == 1:
        return candidates[0]
    if KEY in columns:
        return KEY
    return None


def promote_key(df: DataFrame, key: str | None = None) -> tuple[DataFrame, str | None]:
    """Rename the serving key to '_id' as a 64-bit integer; returns the frame and the source name."""
    source = key if key is not None else find_key(df.columns)
    if source is None:
        return df, None
    field = df.schema[source]
    value = parse_id(source) if isinstance(field.dataType, T.StringType) else F.col(source).try_cast("bigint")
    renamed = [value.alias(KEY) if c == source else F.col(c) for c in df.columns if not (c == KEY and source != KEY)]
    return df.select(*renamed), source


def normalize_missing(df: DataFrame) -> DataFrame:
    """Turn NaN into null in floating-point columns, so every missing value is null."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))]
    return df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in cols}) if cols else df


def stamp_load_time(df: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Add the run's load time as ``_written_at``."""
    return df.withColumn(WRITTEN_AT, F.lit(as_of).cast("timestamp_ntz"))


def prepare_serving(df: DataFrame, key: str | None = None) -> tuple[DataFrame, str | None]:
    """Strip text, coerce by name, promote the key and null every missing value."""
    prepared = coerce_by_name(strip_all_strings(df))
    prepared, source = promote_key(prepared, key)
    return normalize_missing(prepared), source


def last_per_key(
    batch: DataFrame, key: str = KEY, order_cols: Sequence[str] | None = None, sequence_col: str | None = None
) -> DataFrame:
    """One row per key: the last one.

    ``sequence_col`` names a column that numbers the batch rows in arrival order
    (it is dropped afterwards); otherwise the greatest row under ``order_cols``
    (all columns by default) is taken, so the choice is deterministic.
    """
    if sequence_col is not None:
        return keep_first(batch, [key], [F.col(sequence_col).desc_nulls_last()]).drop(sequence_col)
    cols = list(order_cols) if order_cols else [c for c in batch.columns if c != key]
    return keep_first(batch, [key], [F.col(c).desc_nulls_last() for c in cols])


def upsert(
    target: DataFrame,
    batch: DataFrame,
    as_of: dt.datetime | str,
    key: str = KEY,
    order_cols: Sequence[str] | None = None,
    sequence_col: str | None = None,
) -> DataFrame:
    """Merge ``batch`` into ``target`` by ``key``.

    Matched keys take every batch column, nulls included; target-only columns
    keep their value; new keys are inserted; nothing is deleted.  Rows with a
    null key are rejected, a key repeated in the batch keeps its last row, and
    merged rows get ``_written_at = as_of``.  One full outer join, no rewrite of
    values that did not change.
    """
    b = last_per_key(batch.filter(F.col(key).isNotNull()), key, order_cols, sequence_col)
    b = stamp_load_time(b.drop(WRITTEN_AT), as_of)
    batch_cols = [c for c in b.columns if c != key]
    target_cols = [c for c in target.columns if c != key]
    t = target.select(F.col(key).alias("__k"), *(F.col(c).alias(f"__t_{c}") for c in target_cols), F.lit(True).alias("__in_t"))
    n = b.select(F.col(key).alias("__k"), *(F.col(c).alias(f"__b_{c}") for c in batch_cols), F.lit(True).alias("__in_b"))
    joined = t.join(n, "__k", "full_outer")
    in_b = F.col("__in_b").isNotNull()
    out = [F.col("__k").alias(key)]
    for c in target_cols:
        out.append((F.when(in_b, F.col(f"__b_{c}")).otherwise(F.col(f"__t_{c}")) if c in batch_cols else F.col(f"__t_{c}")).alias(c))
    for c in batch_cols:
        if c not in target_cols:
            out.append(F.col(f"__b_{c}").alias(c))
    return joined.select(*out)


def upsert_actions(target: DataFrame, batch: DataFrame, key: str = KEY, compare: Sequence[str] | None = None) -> DataFrame:
    """Per key, the upsert action: insert, update, unchanged or untouched (nulls equal only nulls)."""
    b = last_per_key(batch.filter(F.col(key).isNotNull()), key)
    cols = list(compare) if compare else [c for c in b.columns if c not in (key, WRITTEN_AT) and c in target.columns]
    t = target.select(F.col(key).alias("__k"), *(F.col(c).alias(f"__t_{c}") for c in cols), F.lit(True).alias("__in_t"))
    n = b.select(F.col(key).alias("__k"), *(F.col(c).alias(f"__b_{c}") for c in cols), F.lit(True).alias("__in_b"))
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"__t_{c}").eqNullSafe(F.col(f"__b_{c}"))
    action = (
        F.when(F.col("__in_t").isNull(), "insert")
        .when(F.col("__in_b").isNull(), "untouched")
        .when(same, "unchanged")
        .otherwise("update")
    )
    return t.join(n, "__k", "full_outer").select(F.col("__k").alias(key), action.alias("action"))


def upsert_summary(target: DataFrame, batch: DataFrame, key: str = KEY) -> DataFrame:
    """Counts of inserted, updated, unchanged and untouched keys; all four actions always present."""
    counts = upsert_actions(target, batch, key).groupBy("action").agg(F.count(F.lit(1)).alias("rows"))
    found = counts.agg(F.map_from_entries(F.collect_list(F.struct("action", "rows"))).alias("m"))
    labels = F.array(*(F.lit(a) for a in ("insert", "update", "unchanged", "untouched")))
    return found.select(F.explode(labels).alias("action"), "m").select(
        "action", F.coalesce(F.col("m")[F.col("action")], F.lit(0)).cast("bigint").alias("rows")
    )


def read_served(collection: DataFrame, keep_key: bool = False) -> DataFrame:
    """A served collection as the API returns it: without the load time (and the key by default)."""
    drop = [WRITTEN_AT] if keep_key else [KEY, WRITTEN_AT]
    return collection.drop(*drop)


def as_json(df: DataFrame) -> Column:
    """A row as one JSON object with explicit nulls, ISO-8601 timestamps, and null for numbers that are not finite."""
    from vitrine.functions.formatting import iso_timestamp

    fields = []
    for f in df.schema.fields:
        value = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            value = iso_timestamp(value)
        elif isinstance(f.dataType, T.DateType):
            value = F.date_format(value, "yyyy-MM-dd'T'00:00:00")
        elif isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            value = F.when(F.abs(value) < float("inf"), value)
        fields.append(value.alias(f.name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def rows_to_json(df: DataFrame, key: str = KEY) -> DataFrame:
    """Each row as one JSON object (see :func:`as_json`) beside its key."""
    return df.select(F.col(key), as_json(df).alias("json"))


def api_answer(collection: DataFrame, api_time: dt.datetime | str) -> tuple[DataFrame, DataFrame]:
    """What an API endpoint answers for a collection: a JSON object per document, and one with the metadata.

    Documents come without key and load time, repeated ones included.  The metadata, one row also for
    an empty collection, is the newest load time (null if there is none) and the time of the answer.
    """
    documents = read_served(collection)
    newest = collection.agg(F.max(WRITTEN_AT).alias("latest_written_at"), F.lit(api_time).cast("timestamp_ntz").alias("api_time"))
    return documents.select(as_json(documents).alias("json")), newest.select(as_json(newest).alias("json"))


def field_drift(target: DataFrame, batch: DataFrame, key: str = KEY, compare: Sequence[str] | None = None) -> DataFrame:
    """(key, field, served, incoming) for every compared field whose value an upsert of ``batch`` would change.

    Only keys present on both sides are compared; nulls equal only nulls.  Values
    are shown as text.
    """
    b = last_per_key(batch.filter(F.col(key).isNotNull()), key)
    cols = list(compare) if compare else [c for c in b.columns if c not in (key, WRITTEN_AT) and c in target.columns]
    t = target.select(F.col(key).alias("__k"), *(F.col(c).alias(f"__t_{c}") for c in cols))
    n = b.select(F.col(key).alias("__k"), *(F.col(c).alias(f"__b_{c}") for c in cols))
    changes = F.array(
        *(
            F.when(
                ~F.col(f"__t_{c}").eqNullSafe(F.col(f"__b_{c}")),
                F.struct(
                    F.lit(c).alias("field"),
                    F.col(f"__t_{c}").cast("string").alias("served"),
                    F.col(f"__b_{c}").cast("string").alias("incoming"),
                ),
            )
            for c in cols
        )
    )
    joined = t.join(n, "__k", "inner").select(F.col("__k").alias(key), F.filter(changes, lambda x: x.isNotNull()).alias("__c"))
    return joined.select(key, F.inline("__c"))
