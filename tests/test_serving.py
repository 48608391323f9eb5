"""Serving: upsert and append semantics, captured responses, freshness."""

import datetime as dt

from vitrine.operators.payloads import freshness_report, payload_meta, unpack_payloads
from vitrine.operators.serving import upsert, upsert_summary

AS_OF = dt.datetime(2027, 1, 2, 2, 0, 0)


def test_upsert_last_row_wins_and_nulls_overwrite(spark):
    target = spark.createDataFrame([(1, "x", "p"), (2, "y", "q")], "_id bigint, a string, b string")
    batch = spark.createDataFrame([(2, "z", 1), (2, None, 2), (3, "w", 3), (None, "v", 4)], "_id bigint, a string, seq int")
    out = upsert(target, batch, AS_OF, sequence_col="seq")
    got = sorted((r["_id"], r["a"], r["b"]) for r in out.collect())
    assert got == [(1, "x", "p"), (2, None, "q"), (3, "w", None)]
    written = {r["_id"]: r["_written_at"] for r in out.collect()}
    assert written[2] == AS_OF and written[3] == AS_OF


def test_upsert_summary_counts(spark):
    target = spark.createDataFrame([(1, "x"), (2, "y"), (3, None)], "_id bigint, a string")
    batch = spark.createDataFrame([(1, "x"), (2, "changed"), (3, None), (4, "new")], "_id bigint, a string")
    got = {r["action"]: r["rows"] for r in upsert_summary(target, batch).collect()}
    assert got == {"insert": 1, "update": 1, "unchanged": 2, "untouched": 0}


# Captured response bodies below are made up for the test.
BODIES = [
    (1, '[{"a": 1}]'),
    (2, '{"data": [{"a": 1}], "latest_written_at": null}'),
    (3, "oops"),
    (4, '  {"data": [{"a": 2}, {"a": 3}], "latest_written_at": "2027-01-01T12:00:00", "api_time": "2027-01-01T12:00:01.5"} '),
    (5, "{}"),
    (6, None),
    (7, '{"data": [{"a": 1}, {"a'),
    (8, "[1, 2]"),
]


def payloads(spark):
    rows = [(i, "/x", dt.datetime(2027, 1, 1, 12, 0, i), b) for i, b in BODIES]
    return spark.createDataFrame(rows, "payload_id bigint, endpoint string, requested_at timestamp_ntz, body string")


def test_unpack_payloads(spark):
    got = sorted((r["payload_id"], r["pos"], r["a"]) for r in unpack_payloads(payloads(spark), "a bigint").collect())
    assert got == [(1, 0, 1), (2, 0, 1), (4, 0, 2), (4, 1, 3), (8, 0, None), (8, 1, None)]


def test_payload_meta(spark):
    meta = {r["payload_id"]: (r["ok"], r["n_rows"], r["latest_written_at"], r["api_time"]) for r in payload_meta(payloads(spark)).collect()}
    assert meta[1] == (True, 1, None, None)
    assert meta[3] == (False, 0, None, None) and meta[5] == (False, 0, None, None) and meta[7] == (False, 0, None, None)
    assert meta[4] == (True, 2, dt.datetime(2027, 1, 1, 12), dt.datetime(2027, 1, 1, 12, 0, 1, 500000))


def test_freshness_lags(spark):
    rows = [
        (1, "/kpis", dt.datetime(2027, 1, 1, 12, 0, 2), '{"data": [], "latest_written_at": "2027-01-01T12:00:00", "api_time": "2027-01-01T12:00:01.5"}'),
        (2, "/kpis", dt.datetime(2027, 1, 1, 11, 0, 0), '{"data": [], "latest_written_at": "2027-01-01T11:00:00", "api_time": null}'),
        (3, "/empty", dt.datetime(2027, 1, 1, 12, 0, 0), "junk"),
    ]
    df = spark.createDataFrame(rows, "payload_id bigint, endpoint string, requested_at timestamp_ntz, body string")
    got = {r["endpoint"]: (r["server_lag_s"], r["client_lag_s"]) for r in freshness_report(df, dt.datetime(2027, 1, 1, 12, 1, 0)).collect()}
    assert got == {"/kpis": (1.5, 60.0), "/empty": (None, None)}


def test_field_drift_lists_changed_fields_only(spark):
    target = spark.createDataFrame([(1, "x", "p"), (2, "y", None), (3, "z", "r")], "_id bigint, a string, b string")
    batch = spark.createDataFrame([(1, "x", "p"), (2, "y", "q"), (3, None, "r"), (4, "new", "s")], "_id bigint, a string, b string")
    from vitrine.operators.serving import field_drift

    got = sorted(tuple(r) for r in field_drift(target, batch).collect())
    assert got == [(2, "b", None, "q"), (3, "a", "z", None)]
