"""Jobs over arriving CSV files against plain Python over the same files, and by hand-derived results."""

import csv
import datetime as dt
import io
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vitrine.operators.history import CURRENT, add_value_at, keep_history, open_history
from vitrine.plans import inbox, retail
from vitrine.session import workspace

FILES = "file_id long, path string, arrived_at timestamp_ntz, content string"
DAY = dt.datetime(2026, 12, 1)


def day(n, hour=0):
    return DAY + dt.timedelta(days=n, hours=hour)


def folder_of(spark, tmp_path, files):
    """A folder with made-up files as its csv_files table."""
    rows = [(i, path, at, text) for i, (path, at, text) in enumerate(files)]
    spark.createDataFrame(rows, FILES).write.parquet(f"{tmp_path}/csv_files.parquet")
    return str(tmp_path)


def read_plainly(content):
    """Header and records by Python's reader; blank lines are left out."""
    text = (content or "").removeprefix("﻿")
    rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r and not (len(r) == 1 and not r[0].strip(" \t"))]
    return (rows[0], rows[1:]) if rows else ([], [])


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_every_record_of_the_given_files_is_landed(spark, tables, name):
    files = spark.read.parquet(f"{tables(name)}/csv_files.parquet").collect()
    expected = Counter((f.file_id, i, tuple(cells)) for f in files for i, cells in enumerate(read_plainly(f.content)[1], 1))
    landed = inbox.land_csv_files(spark, tables(name))
    assert Counter((r.file_id, r.record_no, tuple(r.cells)) for r in landed.collect()) == expected


def test_undeclared_files_become_typed_tables(spark, tmp_path):
    root = folder_of(spark, tmp_path, [
        ("a/stock.csv", DAY, "﻿id,Qty,qty,when\n1,7,x,2026-01-01\n2,7.0,,NA\n2,7.0,,NA\n,,,\n"),
        ("b/stock.csv", DAY, "qty,id,id\n\"y\nz\",3,9,extra\n"),
        ("b/stock.csv", DAY, "only header\n"),
        ("STOCK.csv", DAY, "id\n1\n"),
        ("c/CLIENTS.csv", DAY, "id\n1\n"),
        ("d/none.csv", DAY, None),
    ])
    got = {tuple(r) for r in inbox.load_undeclared_csv(spark, root).collect()}
    assert got == {
        ("stock.csv", "id", "bigint", 3, 0, 3),
        ("stock.csv", "Qty", "double", 3, 1, 1),
        ("stock.csv", "qty", "string", 3, 1, 2),
        ("stock.csv", "when", "timestamp", 3, 2, 1),
        ("stock.csv", "only header", "string", 3, 3, 0),
        ("STOCK.csv", "id", "bigint", 1, 0, 1),
    }


def test_country_at_purchase_equals_a_search_of_all_versions(spark, tables):
    root = tables("sf0.001")
    files = spark.read.parquet(f"{root}/csv_files.parquet")
    batches = {}
    for at in [r[0] for r in files.filter(F.lower("path").contains("client")).select("arrived_at").distinct().collect()]:
        lines = inbox.lines_of(files.filter(F.col("arrived_at") == F.lit(at)), "clients")
        batches[at] = {r.id_client: r.pays for r in retail.silver_clients(lines).collect()}
    purchases = {r.id_achat: r for r in retail.silver_purchases(inbox.lines_of(files, "achats")).collect()}
    rows = inbox.country_at_purchase(spark, root).collect()
    assert len(rows) == len(purchases) > 0
    for r in rows:
        versions = [(at, clients[r.id_client]) for at, clients in sorted(batches.items()) if r.id_client in clients]
        begun = [v for v in versions if v[0] <= purchases[r.id_achat].date_achat] or versions[:1]
        assert (r.pays_then, r.pays_now) == ((begun[-1][1], versions[-1][1]) if versions else (None, None))


def test_a_version_counts_from_the_moment_it_begins(spark):
    facts = spark.createDataFrame([(1, day(0)), (1, day(1)), (1, day(2)), (1, day(9)), (2, day(1)), (None, day(1))], "k int, at timestamp_ntz")
    versions = spark.createDataFrame([(1, day(1), "b"), (1, day(2), None), (1, day(3), "d")], "k int, valid_from timestamp_ntz, v string")
    rows = add_value_at(facts, versions, "k", "at", "v", "then", "now").collect()
    assert sorted([r.then, r.now] for r in rows if r.k == 1 and r.then) == [["b", "d"], ["b", "d"], ["d", "d"]]
    assert [r.now for r in rows if r.k == 1 and r.then is None] == ["d"]
    assert all(r.then is None and r.now is None for r in rows if r.k != 1) and len(rows) == 6


def test_history_closes_changed_versions_once(spark):
    served = spark.createDataFrame([(1, "a", day(0)), (2, None, day(0)), (3, "c", day(0))], "_id long, pays string, _written_at timestamp_ntz")
    batch = spark.createDataFrame([(1, "b"), (2, None), (4, "d"), (None, "x")], "_id long, pays string")
    once = keep_history(open_history(served, "_written_at"), batch, day(1), "_id", ["pays"])
    expected = {
        (1, "a", day(0), day(1), False), (1, "b", day(1), None, True), (2, None, day(0), None, True),
        (3, "c", day(0), None, True), (4, "d", day(1), None, True),
    }
    assert {tuple(r) for r in once.collect()} == expected
    assert {tuple(r) for r in keep_history(once, batch, day(2), "_id", ["pays"]).collect()} == expected
    later = keep_history(once, batch.filter("_id = 1").withColumn("pays", F.lit("a")), day(3), "_id", ["pays"])
    assert later.filter(CURRENT).count() == 4 and later.filter("_id = 1").count() == 3


def test_stock_is_the_last_count_less_later_sales(spark, tmp_path):
    sales = "id_achat,id_client,date_achat,montant,produit\n" + "".join(f"{i},1,2026-12-0{d} 10:00:00,{10 + i},Lamp\n" for i, d in enumerate([1, 2, 3, 4]))
    root = folder_of(spark, tmp_path, [
        ("inbox/d1/s1/STOCK.csv", day(1), "produit,quantite,compte_le\nLamp,9,2026-12-01\nlamp,1,2026-12-01\nNA,5,2026-12-01\nPen,x,2026-12-01\n"),
        ("inbox/d2/s1/stock.csv", day(2), "produit,quantite,compte_le\nLamp,2,2026-12-02\nLamp,3,2026-12-02\n"),
        ("inbox/d2/s2/stock.csv", day(2), "produit,quantite,compte_le\nLamp,8,2026-12-02\n"),
        ("inbox/d4/s1/achats.csv", day(5), sales),
        # the same purchases from another store: the first store in order keeps them
        ("inbox/d4/s2/achats.csv", day(6), sales + "9,1,2026-12-09 10:00:00,12,Lamp\n"),
        ("stock.csv", day(5), "produit,quantite,compte_le\nLamp,70,2026-12-09\n"),
    ])
    rows = {(r.store, r.produit): (r.counted, r.sold, r.stock_left) for r in inbox.store_stock(spark, root).collect()}
    assert rows == {("s1", "Lamp"): (3.0, 2, 1.0), ("s1", "lamp"): (1.0, 0, 1.0), ("s2", "Lamp"): (8.0, 1, 7.0)}


def test_restatements_equal_cleaning_everything_again_each_night(spark, tables):
    root = tables("sf0.001")
    files = spark.read.parquet(f"{root}/csv_files.parquet")
    bounds = files.agg(F.min("arrived_at"), F.max("arrived_at")).first()
    as_of, before, expected = bounds[0].replace(hour=2, minute=0, second=0, microsecond=0), {}, {}
    as_of += dt.timedelta(days=as_of < bounds[0])
    lines = inbox.lines_of(files, "achats").cache()
    while True:
        now = {r.id_achat: (r.date_achat.date(), r.montant) for r in retail.silver_purchases(lines.filter(F.col("arrived_at") <= F.lit(as_of))).collect()}
        for date in {d for d, _ in before.values()}:
            old = {i: m for i, (d, m) in before.items() if d == date}
            new = {i: m for i, (d, m) in now.items() if d == date}
            counts = len(new.keys() - old.keys()), len(old.keys() - new.keys()), sum(new[i] != old[i] for i in new.keys() & old.keys())
            if any(counts):
                expected[as_of, date] = (*counts, pytest.approx(sum(old.values())), pytest.approx(sum(new.values())))
        before = now
        if as_of >= bounds[1]:
            break
        as_of += dt.timedelta(days=1)
    got = {(r.as_of, r.date): tuple(r)[2:] for r in inbox.revenue_restatements(spark, root).collect()}
    assert got == expected and len(got) > 10


def test_files_of_one_row_group_are_cut_by_several_tasks(spark, tmp_path):
    files = spark.range(200).selectExpr("id file_id", "'a/achats.csv' path", "timestamp_ntz'2026-12-01' arrived_at", "repeat(uuid(), 20) content")
    files.coalesce(1).write.parquet(f"{tmp_path}/csv_files.parquet")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")  # many splits, of which one holds the row group
    try:
        tasks = inbox._inbox(spark, str(tmp_path)).select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert tasks > 1


def test_nightly_runs_cut_the_files_once(spark, tables, monkeypatch):
    cut = []
    lines_of = inbox.lines_of
    monkeypatch.setattr(inbox, "lines_of", lambda files, kind: cut.append(kind) or lines_of(files, kind))
    monkeypatch.setattr(inbox, "ensure_checkpoint_dir", lambda session: workspace(session, "nights"))
    assert inbox.nightly_refreshes(spark, tables("sf0.001"), inbox.NIGHTS[:2]).count() == 2
    assert sorted(cut) == ["achats", "clients"]
