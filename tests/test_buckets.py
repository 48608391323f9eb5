"""Bucketed tables: merges touch few buckets, stopped merges stay unseen, the last row of a key counts."""

import datetime as dt

import pytest

from vitrine.sources.buckets import BucketedTable

FIRST, SECOND = dt.datetime(2027, 1, 1), dt.datetime(2027, 1, 2)


def rows(table):
    return {r["_id"]: (r["name"], r["_written_at"]) for r in table.collect()}


@pytest.fixture
def table(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "clients"), buckets=8)
    table.merge(spark.createDataFrame([(i, f"n{i}") for i in range(100)], "_id long, name string"), FIRST)
    return table


def test_one_row_rewrites_one_bucket(spark, table, tmp_path):
    _, before = table.manifest()
    got = rows(table.merge(spark.createDataFrame([(7, None)], "_id long, name string"), SECOND))
    assert got == {i: (f"n{i}", FIRST) for i in range(100)} | {7: (None, SECOND)}
    _, after = table.manifest()
    assert len(before) == 8 and sum(before[b] != after[b] for b in before) == 1
    assert len(list((tmp_path / "clients/data/v=2").glob("__bucket=*"))) == 1


def test_last_row_of_a_repeated_key_and_rows_without_key(spark, table):
    batch = spark.createDataFrame([(1, 5, "z"), (3, 5, "a"), (2, 5, "m"), (4, None, "x"), (5, 500, "new")], "seq int, _id long, name string")
    for _ in range(2):
        got = rows(table.merge(batch, SECOND, sequence_col="seq"))
        assert len(got) == 101 and got[5] == ("a", SECOND) and got[500] == ("new", SECOND)


def test_stopped_merge_is_not_seen_and_can_run_again(spark, table, monkeypatch):
    before, batch = rows(table.read()), spark.createDataFrame([(7, "seven")], "_id long, name string")
    with monkeypatch.context() as patch:
        patch.setattr(spark, "createDataFrame", lambda *_: (_ for _ in ()).throw(OSError("stopped before the manifest")))
        with pytest.raises(OSError):
            table.merge(batch, SECOND)
    assert rows(table.read()) == before
    assert rows(table.merge(batch, SECOND)) == before | {7: ("seven", SECOND)}


def test_empty_table_and_empty_batch(spark, table, tmp_path):
    nothing = spark.createDataFrame([], "_id long, name string")
    assert BucketedTable(spark, str(tmp_path / "none")).merge(nothing, FIRST) is None
    _, before = table.manifest()
    table.merge(nothing, SECOND)
    assert table.manifest()[1] == before
