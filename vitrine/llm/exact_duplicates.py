"""Exact duplicate texts, found in stages that no group of copies can overload.

Texts whose digest occurs once are settled by a count of digests.  For the others, each task
first merges equal texts of its own rows, then the copies of a digest are merged in salted
parts, and then the winners of the parts.  Every stage groups by the full text beside the
digest, so a digest shared by different texts never joins them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.lookup import split_by_list
from vitrine.llm.storage import stored

#: Parts in which the copies of one digest are merged before they meet.
SALTS = 32


def exact_duplicates(docs: DataFrame, id_column: str, text_column: str, digest: Column | None = None) -> DataFrame:
    """For every row, the row that stays of all that have the same text: the one with the largest id.

    Returns the id column, ``keep_id``, ``group_size`` (rows with that text), ``kept`` and
    ``text_sha256``.  Null counts as the empty text.  Rows that repeat both id and text all
    count in ``group_size`` and are all marked as kept; rows without an id are kept only where
    their whole group has none.  Other columns are ignored.  ``digest`` replaces the 64-bit
    hash of the column ``text`` as the key that texts are compared under.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    sha = F.sha2("text", 256)
    rows = rows.select("id", "text", sha.alias("sha"), (F.xxhash64("text") if digest is None else digest).alias("digest"))

    repeated = stored(rows.groupBy("digest").agg(F.count("*").alias("n")).filter("n > 1").select("digest"), "repeated-digests")
    candidates, _ = split_by_list(rows, F.xxhash64("digest"), repeated, F.xxhash64("digest"))
    salt = F.pmod(F.xxhash64("id"), F.lit(SALTS))
    parts = (
        candidates.join(repeated, "digest", "left_semi")
        .groupBy("digest", "text", salt.alias("salt"))
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("n"))
    )
    groups = parts.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    texts = F.count("*").over(Window.partitionBy("digest"))
    groups = groups.withColumn("texts", texts).select("digest", F.when(F.col("texts") > 1, F.col("text")).alias("own_text"), "keep_id", "group_size")
    groups = stored(groups, "repeated-texts")

    # Members of a digest that has one text need no further look at it; the rest are matched by text.
    shared = groups.filter("own_text is not null")
    plain = (
        rows.select("id", "sha", "digest")
        .join(shared.select("digest").distinct(), "digest", "left_anti")
        .join(groups.filter("own_text is null").drop("own_text"), "digest", "left")
    )
    mixed = rows.join(shared.withColumnRenamed("own_text", "text"), ["digest", "text"])
    columns = ["id", "sha", "keep_id", "group_size"]
    every = plain.select(columns).union(mixed.select(columns))
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return every.select(
        F.col("id").alias(id_column),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )
