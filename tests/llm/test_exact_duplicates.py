"""Exact duplicates against reference SQL, and with made-up rows whose digests collide."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

import vitrine.llm
from vitrine.llm import jobs
from vitrine.llm.exact_duplicates import exact_duplicates

SQL = (Path(vitrine.llm.__file__).parent / "documents_exact_duplicates.sql").read_text()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, tables, name):
    folder = tables(name)
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
    expected = sorted(connection.execute(SQL).fetchall(), key=str)
    assert sorted(map(tuple, jobs.exact_copies(spark, folder).collect()), key=str) == expected


def test_colliding_digests_keep_different_texts_apart(spark):
    rows = [(i, t, "q") for i, t in enumerate(["aa", "ab", "aa", "b", None, "", "ab", "aa", "c"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id string")
    got = exact_duplicates(docs, "doc_id", "text", digest=F.substring("text", 1, 1)).drop("text_sha256").collect()
    assert sorted(map(tuple, got)) == [
        (0, 7, 3, False), (1, 6, 2, False), (2, 7, 3, False), (3, 3, 1, True), (4, 5, 2, False),
        (5, 5, 2, True), (6, 6, 2, True), (7, 7, 3, True), (8, 8, 1, True),
    ]


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string"), "doc_id", "text").count() == 0
