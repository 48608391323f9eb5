"""Exact values: ids with long fractions, and bodies that only look like JSON.  All input is made up."""

from vitrine.functions.parsing import parse_id, parse_number, parse_timestamp
from vitrine.operators.payloads import parse_body


def test_ids_are_whole_by_their_exact_value(spark):
    cases = {"7": 7, "7.0": 7, "7.": 7, "7.0000000000000000001": None, "1e-20": None, "1.5e1": 15, "1.55e1": None, "100e-2": 1,
             "10e-2": None, "0e-5": 0, "-3.00": -3, ".0": 0, ".5": None, "1e30": None, "x": None}
    rows = spark.createDataFrame([(k,) for k in cases], "id string").select("id", parse_id("id").alias("value")).collect()
    assert {r.id: r.value for r in rows} == cases


def test_only_one_valid_json_value_is_a_usable_body(spark):
    good = ['{"data": [{"a": 1}]}', '[{"a": 1}, {"a": 2}]', ' {"data": []} ']
    bad = ['{"data": [{"a": 1}]}{"data": [{"a": 1}]}', "{'data': [{'a': 1}]}", '{"data": [{"a": 1}]} oops}', '[1][2]', '{"data": [1]}, {"data": [1]}']
    rows = parse_body(spark.createDataFrame([(b,) for b in good + bad], "body string")).collect()
    assert [r.ok for r in rows] == [True] * len(good) + [False] * len(bad)


def test_cells_with_white_space_parse_like_clean_ones(spark):
    for space in ("", " ", "\n", "\r\n", "\u2028", "\xa0"):
        cells = spark.createDataFrame([(f"12{space}", f"{space}7.50{space}", f"2026-01-02 03:04{space}")], "id string, n string, t string")
        row = cells.select(parse_id("id"), parse_number("n"), parse_timestamp("t").cast("string")).first()
        assert tuple(row) == (12, 7.5, "2026-01-02 03:04:00")
