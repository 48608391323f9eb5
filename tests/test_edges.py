"""Edge cases of the column functions and operators."""

import datetime as dt

from pyspark.sql import functions as F

from vitrine.functions import (
    NA_TOKENS,
    format_money,
    iso_timestamp,
    na_to_null,
    normalize_email,
    parse_id,
    parse_number,
    parse_timestamp,
    strip_text,
)
from vitrine.operators.cleaning import filter_iqr
from vitrine.operators.reports import filter_selection, recent_transactions
from vitrine.operators.serving import find_key, promote_key


def one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_missing_value_tokens(spark):
    got = one_col(spark, list(NA_TOKENS) + [" NA", "na", "x"], na_to_null)
    assert got == [None] * len(NA_TOKENS) + [" NA", "na", "x"]


def test_strip_all_unicode_white_space(spark):
    got = one_col(spark, [" \t Ana Roy\n　", "a  b", None, " "], strip_text)
    assert got == ["Ana Roy", "a  b", None, ""]
    assert one_col(spark, ["  MiXed@Example.COM\t"], normalize_email) == ["mixed@example.com"]


def test_parse_number(spark):
    got = one_col(spark, ["1.5", "1e3", "12d", "12,5", "NaN", "inf", " -5.20 ", ".5", "1.2.3", "-", "1e400", None], parse_number)
    assert got == [1.5, 1000.0, None, None, None, None, -5.2, 0.5, None, None, None, None]


def test_parse_id(spark):
    got = one_col(spark, ["7", "7.0", "7.5", "abc", " 12 ", "1e3", "12a", "9223372036854775808", "-3"], parse_id)
    assert got == [7, 7, None, None, 12, 1000, None, None, -3]


def test_parse_timestamp(spark):
    got = one_col(
        spark,
        ["2026-01-05", "2026-01-05 10:00", "2026-01-05T10:00:01.123456", "2026-02-30 10:00:00", "05/01/2026 10:00",
         "2026-01-05 24:00:00", "2026-1-05", "2026-01-05 10:00:01Z", " 2026-01-05 10:00:00 "],
        parse_timestamp,
    )
    assert got == [
        dt.datetime(2026, 1, 5), dt.datetime(2026, 1, 5, 10), dt.datetime(2026, 1, 5, 10, 0, 1, 123456),
        None, None, None, None, None, dt.datetime(2026, 1, 5, 10),
    ]


def test_money_and_iso_formats(spark):
    df = spark.createDataFrame([(2.675,), (-2.5,), (1234567.891,)], "v double")
    assert [r[0] for r in df.select(format_money("v")).collect()] == ["2.68 €", "-2.50 €", "1234567.89 €"]
    ts = spark.createDataFrame([(dt.datetime(2026, 1, 1, 10, 0, 0),), (dt.datetime(2026, 1, 1, 10, 0, 0, 500000),)], "t timestamp_ntz")
    assert [r[0] for r in ts.select(iso_timestamp("t")).collect()] == ["2026-01-01T10:00:00", "2026-01-01T10:00:00.500000"]


def test_iqr_zero_keeps_only_the_quartile_value(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (5.0,), (5.0,), (6.0,)], "v double")
    assert sorted(r[0] for r in filter_iqr(df, "v").collect()) == [5.0] * 4


def test_empty_selection_keeps_all(spark):
    df = spark.createDataFrame([("a",), ("b",)], "pays string")
    assert filter_selection(df, "pays", []).count() == 2
    assert filter_selection(df, "pays", ["b"]).count() == 1


def test_key_promotion_rules(spark):
    assert find_key(["id_client", "nom"]) == "id_client"
    assert find_key(["id_achat", "id_client", "montant"]) is None
    assert find_key(["_id", "id_client"]) == "_id"
    assert find_key(["PAID", "x"]) == "PAID"
    assert find_key(["date", "day"]) is None
    df = spark.createDataFrame([("7.0", "x")], "ID_Client string, nom string")
    out, source = promote_key(df)
    assert source == "ID_Client" and out.columns == ["_id", "nom"] and out.collect()[0]["_id"] == 7


def test_recent_transactions_orders_nulls_last_and_ties_by_id(spark):
    rows = [(1, dt.datetime(2026, 1, 1)), (2, dt.datetime(2026, 1, 2)), (3, dt.datetime(2026, 1, 2)), (4, None)]
    fact = spark.createDataFrame(
        [(i, 1, t, 1.0, "p", "c") for i, t in rows],
        "id_achat bigint, id_client bigint, date_achat timestamp_ntz, montant double, produit string, pays string",
    )
    out = [(r["rank"], r["id_achat"]) for r in recent_transactions(fact, 3).collect()]
    assert sorted(out) == [(1, 3), (2, 2), (3, 1)]
