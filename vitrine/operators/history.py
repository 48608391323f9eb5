"""Tables that keep their history: versions of a row with the time from and to which each was valid."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FROM, TO, CURRENT = "valid_from", "valid_to", "is_current"


def open_history(rows: DataFrame, since: str) -> DataFrame:
    """A history in which every row is the current version, valid from the time in its column ``since``."""
    return rows.withColumnRenamed(since, FROM).withColumns({TO: F.lit(None).cast("timestamp_ntz"), CURRENT: F.lit(True)})


def keep_history(history: DataFrame, batch: DataFrame, as_of: dt.datetime | str, key: str, compare: Sequence[str]) -> DataFrame:
    """Merge a batch of current values: a changed version is closed at ``as_of`` and a new one opened.

    ``batch`` has one row per key; rows without a key are ignored.  Values compare exactly, and null
    equals only null.  Equal values, keys that the batch lacks, and closed versions stay as they are, so the
    same batch merged again changes nothing.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    columns = [key, *compare, FROM, TO, CURRENT]
    old = history.filter(CURRENT).select(F.col(key).alias("__k"), F.struct(*columns).alias("__old"))
    new = batch.filter(F.col(key).isNotNull()).select(F.col(key).alias("__n"), F.struct(*compare).alias("__new"))
    joined = old.join(new, F.col("__k") == F.col("__n"), "full_outer")
    same = F.lit(True)
    for c in compare:
        same = same & F.col(f"__old.{c}").eqNullSafe(F.col(f"__new.{c}"))

    def version(source: str, start: Column, end: Column, current: bool) -> Column:
        values = (F.col(f"{source}.{c}").alias(c) for c in compare)
        return F.struct(F.coalesce("__k", "__n").alias(key), *values, start.alias(FROM), end.alias(TO), F.lit(current).alias(CURRENT))

    no_end = F.lit(None).cast("timestamp_ntz")
    kept, opened = version("__old", F.col(f"__old.{FROM}"), no_end, True), version("__new", now, no_end, True)
    closed = version("__old", F.col(f"__old.{FROM}"), now, False)
    versions = (
        F.when(F.col("__k").isNull(), F.array(opened)).when(F.col("__n").isNull() | same, F.array(kept)).otherwise(F.array(closed, opened))
    )
    return history.filter(~F.col(CURRENT)).select(*columns).unionByName(joined.select(F.inline(versions)))


def add_value_at(
    facts: DataFrame, versions: DataFrame, key: str, time: str, value: str, then: str, now: str, since: str = FROM
) -> DataFrame:
    """Add to each fact the ``value`` its key had at the fact's time, and the one it has now.

    ``versions`` has one row per key and start time ``since``; a version lasts until the next one begins.
    A fact before the first version takes the first; a key without versions gives nulls.  The
    versions of a key, which are few, become one sorted list, so the join is on the key alone:
    no fact is repeated, and a key with very many facts can be split.
    """
    listed = versions.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(F.col(since).alias("since"), F.col(value).alias("value")))).alias("__v"))
    joined = facts.join(listed, key, "left")
    begun = F.filter("__v", lambda v: v["since"] <= F.col(time))
    valid = F.when(F.size(begun) > 0, F.element_at(begun, -1)).otherwise(F.get("__v", F.lit(0)))
    return joined.select(*facts.columns, valid["value"].alias(then), F.get("__v", F.size("__v") - 1)["value"].alias(now))
