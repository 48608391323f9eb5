"""Rows that a list may name are parted from the others without losing any."""

from pyspark.sql import functions as F

from vitrine.llm.lookup import split_by_list


def test_every_listed_row_is_found_and_few_others(spark):
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 7 > 0, F.col("id")).alias("key"))
    key = F.xxhash64("key")
    listed = rows.filter("id % 10 = 0").select("key")
    named, others = (part.select("id").collect() for part in split_by_list(rows, key, listed, key))
    named, others = {r.id for r in named}, {r.id for r in others}
    assert len(named) + len(others) == 20_000 and not named & others
    # null is a key like any other
    assert all(i in named for i in range(20_000) if i % 10 == 0 or i % 7 == 0)
    assert len(named) < 7_000


def test_an_empty_list_names_nothing(spark):
    rows = spark.range(10)
    named, others = split_by_list(rows, F.xxhash64("id"), rows.limit(0), F.xxhash64("id"))
    assert named.count() == 0 and others.count() == 10
