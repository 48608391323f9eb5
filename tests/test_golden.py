"""Hand-derived results on a small dirty fixture, landed from CSV text like real client files.

The client and purchase lines below are made up for the test.
"""

import datetime as dt

import pytest

from vitrine.operators import metrics
from vitrine.plans import retail

CLIENTS_CSV = """id_client,nom,email,date_inscription,pays
1," Ana Roy "," ANA@Example.COM ",2023-01-10,France
2,Bo Lee,bo@example.com,2023-02-01,Spain
2,Bo Lee,bo@example.com,2023-06-01,UK
3,Cy Dam,cy@example.com,2023-03-01,Italy
3,Cy Dam,cy@example.com,not-a-date,"Netherland "
4,Di Fox,di@example.com,2023-04-01,
,No Key,nokey@example.com,2023-05-01,Canada
"""

PURCHASES_CSV = """id_achat,id_client,date_achat,montant,produit
1,1,2024-09-05 10:00:00,0,Mouse
2,1,2024-10-05 10:00:00,100,Laptop
3,2,2024-10-05 18:00:00,50,Mouse
4,2,2024-10-20 09:00:00,80,Phone
4,2,2024-12-30 09:00:00,120,Phone
5,3,2024-12-30 12:00:00,200,Laptop
6,9,2025-01-02 08:00:00,60,Laptop
7,4,2025-01-02 09:00:00,20,
8,1,2025-01-03 09:00:00,10000,Laptop
9,1,2025-01-04 09:00:00,-5,Mouse
10,1,2025-01-05 09:00:00,abc,Mouse
11,1,not-a-date,30,Mouse
12,,2025-01-06 09:00:00,30,Mouse
"""


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()] if order else [tuple(r) for r in df.collect()]


def test_routing(spark):
    df = spark.createDataFrame([("achats_clients.csv",), ("ACHATS.csv",), ("stock.csv",)], "source_file string")
    got = {r[0]: r[1] for r in df.select("source_file", retail.cleaner_for(df.source_file)).collect()}
    assert got == {"achats_clients.csv": "clients", "ACHATS.csv": "achats", "stock.csv": "generic"}


def test_kpis_of_empty_fact(spark):
    empty = spark.createDataFrame([], "montant double")
    assert tuple(metrics.kpis(empty).collect()[0]) == (0.0, 0, 0.0)


def test_generic_tables_are_routed_to_the_generic_cleaner(spark, tmp_path):
    # made-up stock lines: a blank line and an exact repeat
    raw = spark.createDataFrame(
        [("a", "1", "f", 2), (None, None, "f", 3), ("a", "1", "f", 4), ("b", "NA", "f", 5)],
        "item string, qty string, source_file string, line_no bigint",
    )
    stored = retail.clean_table(spark, raw, "stock.csv", str(tmp_path / "lake"))
    assert sorted(tuple(r) for r in stored.collect()) == [("a", "1"), ("b", None)]
