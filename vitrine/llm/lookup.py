"""Find the rows that a long list may name, without a shuffle of all rows.

A join with a list that is too long to broadcast moves every row, whole texts included.  One bit
per hash of the list is short enough to broadcast; only rows whose bit is set need the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits per row of the list: about one in 16 of the other rows is taken for a listed one.
BITS_PER_KEY = 16
#: Longer lists share this many bits (half a million words), so more rows than needed go on to the join.
MOST_BITS = 1 << 25


def split_by_list(rows: DataFrame, key: Column, listed: DataFrame, listed_key: Column) -> tuple[DataFrame, DataFrame]:
    """Rows that ``listed`` may name, and rows that it surely does not.

    Both keys are 64-bit hashes that are never null.  ``listed`` is read twice, so it should be
    a stored table; its keys may repeat.
    """
    bits = min(MOST_BITS, max(64, listed.count() * BITS_PER_KEY))

    def word(hashed: Column) -> Column:
        return F.shiftright(F.pmod(hashed, F.lit(bits)), 6)

    def bit(hashed: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(hashed, F.lit(bits)).bitwiseAND(63).cast("int"))

    words = listed.groupBy(word(listed_key).alias("_word")).agg(F.bit_or(bit(listed_key)).alias("_bits"))
    found = rows.withColumn("_word", word(key)).join(F.broadcast(words), "_word", "left")
    named = F.coalesce(F.col("_bits"), F.lit(0).cast("long")).bitwiseAND(bit(key)) != 0
    return found.filter(named).select(rows.columns), found.filter(~named).select(rows.columns)
