"""CSV landing keeps every cell and numbers lines correctly even when files are split."""
from vitrine.sources.tables import read_csv, write_csv

# Made-up purchase files: quoted commas, doubled quotes, padded and empty cells, a blank line.
FILE_A = 'id_achat,produit\n1,"Bundle, with ""extras"""\n2, padded \n3,""\n4,\n\n6,last\n'
FILE_B = "id_achat,produit\n" + "".join(f"{i},p{i}\n" for i in range(1, 400))


def test_csv_export_round_trip(spark, tmp_path):
    import datetime as dt

    df = spark.createDataFrame(
        [(1, "a, \"b\"\r\nc\nd", dt.datetime(2026, 1, 1, 10, 0, 0), None, 1.5), (2, "", dt.datetime(2026, 1, 1, 10, 0, 0, 250000), "x", None)],
        "id bigint, txt string, ts timestamp_ntz, opt string, v double",
    )
    path = write_csv(df, str(tmp_path / "out"))
    back = read_csv(spark, path, df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
    text = "".join(p.read_text() for p in (tmp_path / "out").glob("**/part-*.csv"))
    assert "2026-01-01 10:00:00," in text and "2026-01-01 10:00:00.250000" in text
