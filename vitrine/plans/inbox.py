"""Jobs over the inbox of arriving CSV files (``csv_files``: file_id, path, arrived_at, content).

Each job takes a session and the folder holding the input tables.  Client and purchase files are
told apart by their name and cleaned by the rules of :mod:`vitrine.plans.retail`; a record's
cells find their columns through the header of its own file.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.parsing import parse_number, parse_timestamp
from vitrine.functions.text import na_to_null
from vitrine.operators.cleaning import all_null, drop_missing, evaluate_once, keep_first
from vitrine.operators.history import add_value_at
from vitrine.operators.inference import apply_type, infer_types
from vitrine.operators.restatements import restated_days
from vitrine.plans import retail
from vitrine.session import ensure_checkpoint_dir, job_folder
from vitrine.sources import fs
from vitrine.sources.csv_text import file_header, file_records, named_cell
from vitrine.sources.store import ServingStore
from vitrine.sources.tables import latest_version, store, write_version

#: Times of the nightly runs.
NIGHTS = [dt.datetime(2026, 12, 30, 2), dt.datetime(2026, 12, 31, 2), dt.datetime(2027, 1, 1, 2), dt.datetime(2027, 1, 2, 2)]


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _inbox(spark: SparkSession, root: str) -> DataFrame:
    """The arrived files, dealt over the cluster."""
    return deal_files(_read(spark, root, "csv_files"))


def deal_files(files: DataFrame) -> DataFrame:
    """Deal files over the cores before their texts are cut.

    Thousands of texts fit one row group, which a single task reads however many splits the scan
    has; moving a text costs little beside cutting it.
    """
    return files.repartition(4 * files.sparkSession.sparkContext.defaultParallelism, "file_id")


def base_name(path: Column | str) -> Column:
    """The last part of a path."""
    return F.substring_index(path, "/", -1)


def lines_of(files: DataFrame, kind: str) -> DataFrame:
    """Records of the files that the cleaner ``kind`` ('clients' or 'achats') is for, as landed lines with their arrival time.

    A column that a file lacks is null.  ``source_file`` is the path with the file's id, because
    a path may come twice.
    """
    columns = retail.CLIENT_COLUMNS if kind == "clients" else retail.PURCHASE_COLUMNS
    chosen = files.filter(retail.cleaner_for(base_name("path")) == kind)
    return file_records(chosen, "content").select(
        *(named_cell(c).alias(c) for c in columns),
        F.concat_ws("#", "path", "file_id").alias("source_file"),
        F.col("record_no").alias("line_no"),
        "arrived_at",
    )


def land_csv_files(spark: SparkSession, root: str) -> DataFrame:
    """Land every record of the arrived files in bronze, with its file's path, arrival time and header."""
    records = file_records(_inbox(spark, root), "content")
    folder = write_version(records, f"{job_folder(spark, 'inbox', root)}/bronze/csv_records")
    return spark.read.parquet(folder).select("file_id", "record_no", "cells")


def _stored_names(names: list[str]) -> list[str]:
    """Column names that a stored table can have: not empty, and different in more than case."""
    taken: set[str] = set()
    out = []
    for place, name in enumerate(names, 1):
        free = name or f"column_{place}"
        while free.lower() in taken:
            free += f"_{place}"
        taken.add(free.lower())
        out.append(free)
    return out


def load_undeclared_csv(spark: SparkSession, root: str) -> DataFrame:
    """Load files without a declared schema into typed tables, one per file name; a profile of every column.

    Types are inferred from all cells of a table and applied; records without a value and repeated records are dropped.
    """
    name = base_name("path")
    files = _inbox(spark, root).filter(retail.cleaner_for(name) == "generic")
    lake = job_folder(spark, "undeclared", root)
    named_files = files.select(name.alias("table_name"), "content")
    records = spark.read.parquet(write_version(file_records(named_files, "content"), f"{lake}/records"))
    # headers come from the files, so that columns without any record count too
    named = named_files.select("table_name", F.explode(file_header(F.col("content"))).alias("column_name")).distinct()
    columns: dict[str, list[str]] = {}
    for row in named.orderBy("table_name", "column_name").collect():  # as many rows as the tables have columns
        columns.setdefault(row.table_name, []).append(row.column_name)
    profiles = [_load_table(records, table, names, f"{lake}/tables/{quote(table, safe='')}") for table, names in columns.items()]
    out = spark.createDataFrame(
        [], "table_name string, column_name string, inferred_type string, rows bigint, nulls bigint, distinct_values bigint"
    )
    for profile in profiles:
        out = out.unionByName(profile)
    return out


def _load_table(records: DataFrame, table: str, names: list[str], path: str) -> DataFrame:
    """Store one table with its inferred types and profile its columns."""
    spark = records.sparkSession
    cells = records.filter(F.col("table_name") == table).select(*(named_cell(c).alias(f"c{i}") for i, c in enumerate(names)))
    keys = cells.columns
    types = {r.column_name: r.inferred_type for r in infer_types(cells, table, keys).collect()}
    typed = cells.select(*(apply_type(na_to_null(c), types[c]).alias(c) for c in keys))
    rows = evaluate_once(typed).filter(~all_null(keys)).distinct()
    stored = spark.read.parquet(write_version(rows.toDF(*_stored_names(names)), path)).toDF(*keys)
    counts = stored.agg(
        F.count(F.lit(1)).alias("rows"),
        *(F.count(c).alias(f"n_{c}") for c in keys),
        *(F.count_distinct(c).alias(f"d_{c}") for c in keys),
    )
    profile = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(types[c]).alias("inferred_type"),
            F.col("rows"),
            (F.col("rows") - F.col(f"n_{c}")).alias("nulls"),
            F.col(f"d_{c}").alias("distinct_values"),
        )
        for c, name in zip(keys, names)
    ]
    return counts.select(F.lit(table).alias("table_name"), F.inline(F.array(*profile)))


def country_at_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Each purchase with the country its client had at that time, and the one it has now.

    Client files that arrived together are one batch; each of its clients is a version from then on.
    """
    files = _inbox(spark, root)
    clients = lines_of(files, "clients")
    parsed = retail.parse_clients(clients, keep_landed=True).filter(F.col("id_client").isNotNull())
    parsed = parsed.withColumn("arrived_at", F.col("__landed.arrived_at")).drop("__landed")
    versions = keep_first(parsed, ["id_client", "arrived_at"], retail.client_order())
    purchases = retail.silver_purchases(lines_of(files, "achats"))
    return add_value_at(purchases, versions, "id_client", "date_achat", "pays", "pays_then", "pays_now", since="arrived_at").select(
        *retail.PURCHASE_COLUMNS[:4], "pays_then", "pays_now"
    )


def store_stock(spark: SparkSession, root: str) -> DataFrame:
    """Per store and product: the last count of the stock, the units sold on later days, and what is left."""
    files = _inbox(spark, root)
    shop = F.get(F.split("path", "/"), F.lit(2))
    counts = file_records(files.filter(F.lower(base_name("path")) == "stock.csv"), "content").select(
        shop.alias("store"),
        na_to_null(named_cell("produit")).alias("produit"),
        parse_timestamp(na_to_null(named_cell("compte_le"))).alias("counted_at"),
        parse_number(na_to_null(named_cell("quantite"))).alias("counted"),
        "arrived_at",
    )
    order = [F.col(c).desc() for c in ("counted_at", "arrived_at", "counted")]
    last = keep_first(drop_missing(counts, ["store", "produit", "counted_at", "counted"]), ["store", "produit"], order).drop("arrived_at")
    # a purchase belongs to the store whose file holds the line that was kept
    parsed = store(retail.parse_purchases(lines_of(files, "achats")), f"{job_folder(spark, 'stock', root)}/parsed/achats")
    lines = retail.stages_of_parsed(parsed).filter(F.col("reason").isNull())
    by_store = lines.withColumn("store", F.get(F.split("source_file", "/"), F.lit(2)))
    order = [*retail.purchase_order()[:3], F.col("store").asc_nulls_last(), *retail.purchase_order()[3:]]
    sales = keep_first(by_store, ["id_achat"], order).groupBy("store", "produit", F.to_date("date_achat").alias("day")).agg(F.count(F.lit(1)).alias("units"))
    later = F.when(F.col("day") > F.to_date("counted_at"), F.col("units"))
    stock = last.join(sales, ["store", "produit"], "left").groupBy(*last.columns).agg(F.coalesce(F.sum(later), F.lit(0)).alias("sold"))
    return stock.select("store", "produit", "counted_at", "counted", "sold", (F.col("counted") - F.col("sold")).alias("stock_left"))


def nightly_refreshes(spark: SparkSession, root: str, nights: list[dt.datetime] = NIGHTS) -> DataFrame:
    """Refresh everything each night from the files that have arrived by then; the headline figures of each run.

    All runs share one lake, which belongs to the input files: a run that stopped is resumed when it is
    started again, and one that has published does not publish again.  The files are cut into lines once for all runs.
    """
    names = ("csv_files", "served_dim_client", "served_kpis")
    key = fs.fingerprint(spark, [f"{root.rstrip('/')}/{name}.parquet" for name in names])
    lake = f"{ensure_checkpoint_dir(spark).rstrip('/')}/vitrine/nightly-{key}"
    served = {name: _read(spark, root, name) for name in names[1:]}
    files = _inbox(spark, root)

    def landed(kind: str) -> DataFrame:
        path = f"{lake}/inbox/{kind}"
        return spark.read.parquet(latest_version(spark, path) or write_version(lines_of(files, kind), path))

    clients, purchases = landed("clients"), landed("achats")
    out = None
    for as_of in nights:
        arrived = F.col("arrived_at") <= F.lit(as_of).cast("timestamp_ntz")
        retail.full_refresh(spark, clients.filter(arrived), purchases.filter(arrived), lake, as_of, served)
        published = ServingStore(spark, f"{lake}/serving").read_batch("served_kpis", retail.run_id(as_of))
        figures = published.select(F.col("_written_at").alias("as_of"), "total_revenue", "total_transactions", "avg_order_value")
        out = figures if out is None else out.unionByName(figures)
    return out


def revenue_restatements(spark: SparkSession, root: str, hour: int = 2) -> DataFrame:
    """Which published days each nightly run restated, and by how much; a run takes place every day at ``hour``."""

    def night(arrived_at: str) -> Column:
        return F.to_date(F.col(arrived_at) - F.expr(f"INTERVAL '{hour}' HOUR") + F.expr("INTERVAL '1' DAY - INTERVAL '1' MICROSECOND"))

    first, last = _read(spark, root, "csv_files").agg(F.min(night("arrived_at")), F.max(night("arrived_at"))).first()
    if first is None:
        first = last = dt.date(1970, 1, 1)
    parsed = retail.parse_purchases(lines_of(_inbox(spark, root), "achats"), keep_landed=True)
    complete = drop_missing(parsed, ["id_achat", "id_client", "date_achat", "montant"]).filter("montant >= 0")
    seen = complete.withColumn("first_run", F.date_diff(night("__landed.arrived_at"), F.lit(first)))
    lines = store(seen.drop("__landed"), f"{job_folder(spark, 'restatements', root)}/lines")
    days = restated_days(lines, (last - first).days + 1)
    as_of = F.lit(dt.datetime.combine(first, dt.time(hour))).cast("timestamp_ntz") + F.make_dt_interval(F.col("run"))
    return days.select(as_of.alias("as_of"), "date", "added", "removed", "changed", "revenue_before", "revenue_after")
