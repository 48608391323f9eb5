"""Retail preset: the client and purchase tables, their cleaning rules and the layer jobs.

Silver cleaning is expressed as one annotated plan per table: every landed
line gets the reason it is dropped (or none), so the silver table, the
quarantine report and the per-stage audit all come from the same rules.

Purchases, in order: a required field missing after parsing, a negative amount,
an amount outside the 3-IQR fences (computed once over the complete,
non-negative lines, repeats included), then all but the latest version per
purchase id.  Clients: a missing id, then all but the latest version per
client id, where an undated line counts as the latest.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.parsing import parse_id, parse_number, parse_timestamp
from vitrine.functions.text import COUNTRY_FIXES, blank_to_null, map_values, normalize_email, strip_text
from vitrine.operators import metrics, modeling
from vitrine.operators.cleaning import drop_missing, evaluate_once, keep_first, nulls_from_tokens
from vitrine.operators.quality import null_profile, stage_audit
from vitrine.operators.quantiles import iqr_fences
from vitrine.operators.serving import prepare_serving, stamp_load_time
from vitrine.sources import fs
from vitrine.sources.store import ServingStore
from vitrine.sources.tables import read_latest, side_by_side, store, write_tables

PURCHASE_COLUMNS = ["id_achat", "id_client", "date_achat", "montant", "produit"]
CLIENT_COLUMNS = ["id_client", "nom", "email", "date_inscription", "pays"]
LINEAGE = ["source_file", "line_no"]
GOLD_TABLES = [
    "dim_client",
    "dim_date",
    "fact_purchases",
    "agg_daily",
    "agg_monthly",
    "revenue_by_country",
    "stats_by_product",
    "kpis",
]
PURCHASE_STAGES = [
    ("complete", "missing"),
    ("non_negative", "negative"),
    ("within_fences", "outlier"),
    ("latest", "superseded"),
]
CLIENT_STAGES = [("with_id", "missing_id"), ("latest", "superseded")]


# ---------------------------------------------------------------- purchases
def parse_purchases(raw: DataFrame, keep_landed: bool = False) -> DataFrame:
    """Landed purchase lines with NA tokens nulled and ids, time and amount parsed."""
    landed = [F.struct(*(raw[c] for c in raw.columns)).alias("__landed")] if keep_landed else []
    base = raw.select(*raw.columns, *landed) if keep_landed else raw
    cells = nulls_from_tokens(base, PURCHASE_COLUMNS)
    parsed = cells.select(
        "source_file",
        "line_no",
        parse_id("id_achat").alias("id_achat"),
        parse_id("id_client").alias("id_client"),
        parse_timestamp("date_achat").alias("date_achat"),
        parse_number("montant").alias("montant"),
        F.col("produit"),
        *(["__landed"] if keep_landed else []),
    )
    return evaluate_once(parsed)


def complete_purchases(raw: DataFrame) -> DataFrame:
    """Parsed lines with both ids, the time and the amount present."""
    return drop_missing(parse_purchases(raw), ["id_achat", "id_client", "date_achat", "montant"])


def non_negative_purchases(raw: DataFrame) -> DataFrame:
    """Complete lines with an amount >= 0."""
    return complete_purchases(raw).filter(F.col("montant") >= 0)


def purchase_fences(raw: DataFrame, k: float = 3.0) -> DataFrame:
    """The IQR fences silver cleaning applies, over complete non-negative lines."""
    return iqr_fences(non_negative_purchases(raw), "montant", k)


def fence_counts(raw: DataFrame, k: float = 3.0) -> DataFrame:
    """The fences with how many lines fall below, inside and above them."""
    return fence_counts_of(non_negative_purchases(raw), k)


def fence_counts_of(rows: DataFrame, k: float = 3.0) -> DataFrame:
    """:func:`fence_counts` over complete, non-negative parsed lines."""
    fences = iqr_fences(rows, "montant", k).select(F.struct("q1", "q3", "iqr", "lower", "upper")).scalar()
    rows = rows.withColumn("__fences", fences)
    f = F.col("__fences")
    m = F.col("montant")
    counts = rows.agg(
        F.count_if(m < f["lower"]).alias("rows_below"),
        F.count_if(m.between(f["lower"], f["upper"])).alias("rows_inside"),
        F.count_if(m > f["upper"]).alias("rows_above"),
        F.first("__fences").alias("__fences"),
    )
    return counts.select(
        *(f[c].alias(c) for c in ("q1", "q3", "iqr", "lower", "upper")),
        *(F.col(c).cast("bigint") for c in ("rows_below", "rows_inside", "rows_above")),
    )


def purchase_stages(raw: DataFrame, k: float = 3.0, keep_landed: bool = False) -> DataFrame:
    """Parsed lines with ``reason``: 'missing', 'negative', 'outlier', or null when they pass."""
    return stages_of_parsed(parse_purchases(raw, keep_landed), k)


def fences_of_counts(counts: DataFrame, k: float = 3.0) -> DataFrame:
    """The IQR fences from (montant, lines) counts of complete, non-negative lines."""
    from vitrine.operators.quantiles import exact_quantiles

    q = exact_quantiles(counts, "montant", [0.25, 0.75], names=["q1", "q3"], weight_col="lines")
    iqr = F.col("q3") - F.col("q1")
    return q.select("q1", "q3", (F.col("q1") - F.lit(k) * iqr).alias("lower"), (F.col("q3") + F.lit(k) * iqr).alias("upper"))


def fences_of_parsed(parsed: DataFrame, k: float = 3.0) -> DataFrame:
    """:func:`purchase_fences` for lines already parsed by :func:`parse_purchases`."""
    complete = drop_missing(parsed, ["id_achat", "id_client", "date_achat", "montant"]).filter(F.col("montant") >= 0)
    return iqr_fences(complete, "montant", k)


def stages_of_parsed(parsed: DataFrame, k: float = 3.0, fences: DataFrame | None = None) -> DataFrame:
    """:func:`purchase_stages` for lines already parsed by :func:`parse_purchases`; ``fences`` are theirs, if known."""
    missing = (
        F.col("id_achat").isNull() | F.col("id_client").isNull() | F.col("date_achat").isNull() | F.col("montant").isNull()
    )
    negative = F.col("montant") < 0
    fences = fences_of_parsed(parsed, k) if fences is None else fences
    bounds = fences.select(F.struct("lower", "upper")).scalar()
    inside = F.col("montant").between(F.col("__fences.lower"), F.col("__fences.upper"))
    reason = F.when(missing, "missing").when(negative, "negative").when(~F.coalesce(inside, F.lit(False)), "outlier")
    return parsed.withColumn("__fences", bounds).withColumn("reason", reason).drop("__fences")


def purchase_order() -> list[Column]:
    """Latest time first, then the greatest amount and product (null product lowest), then lineage."""
    return [
        F.col("date_achat").desc_nulls_first(),
        F.col("montant").desc_nulls_last(),
        F.col("produit").desc_nulls_last(),
        F.col("source_file").desc_nulls_last(),
        F.col("line_no").desc_nulls_last(),
    ]


def latest_purchases(kept: DataFrame) -> DataFrame:
    """One line per purchase id under :func:`purchase_order`."""
    return keep_first(kept, ["id_achat"], purchase_order())


def silver_purchases(raw: DataFrame, k: float = 3.0) -> DataFrame:
    """Clean purchases, one row per purchase id."""
    return silver_of_parsed(parse_purchases(raw), k)


def silver_of_parsed(parsed: DataFrame, k: float = 3.0) -> DataFrame:
    """:func:`silver_purchases` for lines already parsed by :func:`parse_purchases`."""
    kept = stages_of_parsed(parsed, k).filter(F.col("reason").isNull())
    return latest_purchases(kept).select(*PURCHASE_COLUMNS)


def purchase_reasons(raw: DataFrame, k: float = 3.0, keep_landed: bool = False) -> DataFrame:
    """Every landed line with the first rule that drops it (null when it reaches silver)."""
    return reasons_of_parsed(parse_purchases(raw, keep_landed), k)


def reasons_of_parsed(parsed: DataFrame, k: float = 3.0) -> DataFrame:
    """:func:`purchase_reasons` for lines already parsed by :func:`parse_purchases`."""
    stages = stages_of_parsed(parsed, k)
    winners = latest_purchases(stages.filter(F.col("reason").isNull())).select(*LINEAGE, F.lit(True).alias("__won"))
    joined = stages.join(winners, LINEAGE, "left")
    reason = F.coalesce(F.col("reason"), F.when(F.col("__won").isNull(), F.lit("superseded")))
    return joined.withColumn("reason", reason).drop("__won")


def purchase_rejects(raw: DataFrame, k: float = 3.0, keep_landed: bool = False) -> DataFrame:
    """Landed lines dropped by silver cleaning, with their reason."""
    cols = [*LINEAGE, "reason", *(["__landed"] if keep_landed else [])]
    return purchase_reasons(raw, k, keep_landed).filter(F.col("reason").isNotNull()).select(*cols)


def purchase_audit(raw: DataFrame, k: float = 3.0) -> DataFrame:
    """Rows before, after and removed per purchase cleaning stage."""
    return stage_audit(purchase_reasons(raw, k), PURCHASE_STAGES)


# ---------------------------------------------------------------- clients
def parse_clients(raw: DataFrame, keep_landed: bool = False) -> DataFrame:
    """Landed client lines with NA tokens nulled, text normalised, id and date parsed."""
    landed = [F.struct(*(raw[c] for c in raw.columns)).alias("__landed")] if keep_landed else []
    base = raw.select(*raw.columns, *landed) if keep_landed else raw
    cells = nulls_from_tokens(base, CLIENT_COLUMNS)
    return evaluate_once(cells.select(
        "source_file",
        "line_no",
        parse_id("id_client").alias("id_client"),
        blank_to_null(strip_text("nom")).alias("nom"),
        blank_to_null(normalize_email("email")).alias("email"),
        parse_timestamp("date_inscription").alias("date_inscription"),
        blank_to_null(map_values(strip_text("pays"), COUNTRY_FIXES)).alias("pays"),
        *(["__landed"] if keep_landed else []),
    ))


def client_order() -> list[Column]:
    """Latest sign-up first (undated counts as latest), then greatest name, email, country, lineage."""
    return [
        F.col("date_inscription").desc_nulls_first(),
        F.col("nom").desc_nulls_last(),
        F.col("email").desc_nulls_last(),
        F.col("pays").desc_nulls_last(),
        F.col("source_file").desc_nulls_last(),
        F.col("line_no").desc_nulls_last(),
    ]


def silver_clients(raw: DataFrame) -> DataFrame:
    """Clean clients, one row per client id."""
    parsed = parse_clients(raw).filter(F.col("id_client").isNotNull())
    return keep_first(parsed, ["id_client"], client_order()).select(*CLIENT_COLUMNS)


def client_reasons(raw: DataFrame, keep_landed: bool = False) -> DataFrame:
    """Every landed client line with 'missing_id', 'superseded' or null when it supplies its silver row."""
    return client_reasons_of_parsed(parse_clients(raw, keep_landed))


def client_reasons_of_parsed(parsed: DataFrame) -> DataFrame:
    """:func:`client_reasons` for lines already parsed by :func:`parse_clients`."""
    with_id = parsed.filter(F.col("id_client").isNotNull())
    winners = keep_first(with_id, ["id_client"], client_order()).select(*LINEAGE, F.lit(True).alias("__won"))
    joined = parsed.join(winners, LINEAGE, "left")
    reason = F.when(F.col("id_client").isNull(), "missing_id").when(F.col("__won").isNull(), "superseded")
    return joined.withColumn("reason", reason).drop("__won")


def client_rejects(raw: DataFrame, keep_landed: bool = False) -> DataFrame:
    cols = [*LINEAGE, "reason", *(["__landed"] if keep_landed else [])]
    return client_reasons(raw, keep_landed).filter(F.col("reason").isNotNull()).select(*cols)


# ---------------------------------------------------------------- routing
def cleaner_for(name: Column) -> Column:
    """'clients' if the lower-cased name contains 'client', else 'achats' if 'achat', else 'generic'."""
    lower = F.lower(name)
    return F.when(lower.contains("client"), "clients").when(lower.contains("achat"), "achats").otherwise("generic")


def cleaner_for_name(name: str) -> str:
    """:func:`cleaner_for` for one table name."""
    lower = name.lower()
    return "clients" if "client" in lower else "achats" if "achat" in lower else "generic"


def clean_generic(df: DataFrame, data_cols: list[str]) -> DataFrame:
    """Generic cleaner: NA tokens null, all-empty lines dropped, then exact repeats."""
    cells = nulls_from_tokens(df.select(*data_cols), data_cols)
    non_blank = F.lit(False)
    for c in data_cols:
        non_blank = non_blank | F.col(c).isNotNull()
    return cells.filter(non_blank).distinct()


# ---------------------------------------------------------------- gold
def build_gold(clients: DataFrame, purchases: DataFrame, clients_unique: bool = False) -> dict[str, DataFrame]:
    """The eight gold tables from silver clients and purchases.

    ``clients_unique`` says the clients already hold one row per id (as stored
    silver does); the dimension then skips its deduplication window, and the fact
    join reads only the id and country columns.
    """
    dim_c = clients.select(*modeling.DIM_CLIENT_COLUMNS) if clients_unique else modeling.dim_client(clients)
    fact = modeling.fact_purchases(purchases, dim_c)
    return {
        "dim_client": dim_c,
        "dim_date": modeling.dim_date(purchases),
        "fact_purchases": fact,
        **aggregates(fact, modeling.dated_purchases(purchases)),
    }


def aggregates(fact: DataFrame, sales: DataFrame | None = None) -> dict[str, DataFrame]:
    """The five aggregates of the purchases.

    Only the revenue by country needs the fact table with its client join; ``sales``, the dated
    purchases, serves the others where the fact table is not stored.
    """
    sales = fact if sales is None else sales
    return {
        "agg_daily": metrics.agg_daily(sales),
        "agg_monthly": metrics.agg_monthly(sales),
        "revenue_by_country": metrics.revenue_by_country(fact),
        "stats_by_product": metrics.stats_by_product(sales),
        "kpis": metrics.kpis(sales),
    }


# ---------------------------------------------------------------- layer jobs
def _count_report(spark: SparkSession, tables: Mapping[str, DataFrame], label: str) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias(label), "rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_bronze(spark: SparkSession, raw_clients: DataFrame, raw_purchases: DataFrame, lake: str) -> DataFrame:
    """Land both tables in bronze as text, replacing the previous copy; (target, source_file, rows)."""
    from vitrine.sources.landing import land_table

    def land(target: str, raw: DataFrame, cols: list[str]) -> DataFrame:
        return land_table(raw, f"{lake}/bronze/{target}", cols).select(F.lit(target).alias("target"), "source_file", "rows")

    landed = [partial(land, "clients", raw_clients, CLIENT_COLUMNS), partial(land, "achats", raw_purchases, PURCHASE_COLUMNS)]
    return reduce(DataFrame.unionByName, side_by_side(landed))


def store_silver(
    spark: SparkSession, raw: DataFrame, lake: str, table: str, k: float = 3.0
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Clean landed lines into the stored silver table, quarantine, stage audit and null profile.

    ``table`` is 'clients' or 'achats'.  The lines are read and parsed once into a stored table, and the fences
    are worked out once from it.  The latest version of each id makes up silver; lines that a rule drops go to the
    quarantine with their landed cells and without a join, and older versions are those whose file and line did not win.
    Returns (silver, quarantine, audit), each read back from storage.
    """
    if table == "clients":
        cols, order, stages = CLIENT_COLUMNS, client_order(), CLIENT_STAGES
        parsed = store(parse_clients(raw, keep_landed=True), f"{lake}/parsed/{table}")
        judged = parsed.withColumn("reason", F.when(F.col("id_client").isNull(), "missing_id"))
    else:
        cols, order, stages = PURCHASE_COLUMNS, purchase_order(), PURCHASE_STAGES
        parsed = store(parse_purchases(raw, keep_landed=True), f"{lake}/parsed/{table}")
        judged = stages_of_parsed(parsed, k, store(fences_of_parsed(parsed, k), f"{lake}/fences/{table}"))
    passed = judged.filter(F.col("reason").isNull())
    winners = store(keep_first(passed.select(*cols, *LINEAGE), [cols[0]], order), f"{lake}/winners/{table}")
    silver = store(winners.select(*cols), f"{lake}/silver/{table}")
    older = drop_missing(passed.select("__landed.*"), LINEAGE).join(winners.select(*LINEAGE), LINEAGE, "left_anti")
    dropped = judged.filter(F.col("reason").isNotNull()).select("reason", "__landed.*")
    superseded = older.select(F.lit("superseded").alias("reason"), *(c for c in dropped.columns if c != "reason"))
    quarantine = store(dropped.unionByName(superseded), f"{lake}/quarantine/{table}")
    reasons = quarantine.select("reason").unionByName(silver.select(F.lit(None).cast("string").alias("reason")))
    audit = store(stage_audit(reasons, stages), f"{lake}/silver/_audit_{table}")
    store(null_profile(silver, table), f"{lake}/silver/_null_profile_{table}")
    return silver, quarantine, audit


def clean_table(spark: SparkSession, raw: DataFrame, name: str, lake: str, k: float = 3.0) -> DataFrame:
    """Clean one landed table with the cleaner its name selects and store it; returns the stored table.

    Client and purchase tables go through :func:`store_silver` (stored under the
    cleaner's name); any other table gets the generic cleaner and its own null
    profile, stored under ``name``.
    """
    kind = cleaner_for_name(name)
    if kind != "generic":
        silver, _, _ = store_silver(spark, raw, lake, kind, k)
        return silver
    data_cols = [c for c in raw.columns if c not in LINEAGE]
    silver = store(clean_generic(raw, data_cols), f"{lake}/silver/{name}")
    store(null_profile(silver, name), f"{lake}/silver/_null_profile_{name}")
    return silver


def run_silver(spark: SparkSession, bronze_clients: DataFrame, bronze_purchases: DataFrame, lake: str, k: float = 3.0) -> DataFrame:
    """Route each landed table to its cleaner by name and store the results; rows before, after and removed.

    The tables are cleaned side by side.  One that fails is tried a second time; what its first
    attempt left unfinished is never read.
    """

    def clean(name: str, raw: DataFrame) -> DataFrame:
        stored = clean_table(spark, raw, name, lake, k)
        counts = raw.agg(F.count(F.lit(1)).alias("rows_before"))
        after = stored.agg(F.count(F.lit(1)).alias("rows_after")).scalar()
        return counts.select(F.lit(name).alias("table_name"), "rows_before", after.alias("rows_after"))

    tables = {"clients": bronze_clients, "achats": bronze_purchases}
    reports = side_by_side([partial(clean, name, raw) for name, raw in tables.items()], attempts=2)
    return reduce(DataFrame.unionByName, reports).withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))


def run_gold(
    spark: SparkSession, clients: DataFrame, purchases: DataFrame, lake: str, clients_unique: bool = False
) -> DataFrame:
    """Build and store the eight gold tables; the fact is written once and the aggregates read it back."""
    root = f"{lake}/gold"
    dim_c = clients.select(*modeling.DIM_CLIENT_COLUMNS) if clients_unique else modeling.dim_client(clients)
    written = write_tables({"dim_client": dim_c, "dim_date": modeling.dim_date(purchases)}, root)
    stored_dim = spark.read.parquet(written["dim_client"])
    written.update(write_tables({"fact_purchases": modeling.fact_purchases(purchases, stored_dim)}, root))
    fact = spark.read.parquet(written["fact_purchases"])
    written.update(write_tables(aggregates(fact), root))
    stored = {name: spark.read.parquet(written[name]) for name in GOLD_TABLES}
    return _count_report(spark, stored, "table_name")


def read_gold(spark: SparkSession, lake: str) -> tuple[dict[str, DataFrame], list[str]]:
    from vitrine.sources.tables import open_tables

    return open_tables(spark, f"{lake}/gold", GOLD_TABLES, suffix="", versioned=True)


def publish(
    spark: SparkSession,
    gold: Mapping[str, DataFrame],
    collections: ServingStore,
    as_of: dt.datetime | str,
    run_id: str,
) -> DataFrame:
    """Load gold tables into serving: upsert keyed ones, append the rest, stamp ``_written_at``.

    Appends are written under ``run_id``, so publishing the same run again
    replaces its own batch instead of adding it twice.  A gold table that is not
    in ``gold`` is skipped and reported with the mode 'missing'.
    """
    def load(name: str) -> DataFrame:
        if name not in gold:
            skipped = [(f"served_{name}", None, "missing", 0)]
            return spark.createDataFrame(skipped, "collection string, key_column string, mode string, rows_written bigint")
        prepared, key = prepare_serving(gold[name])
        if key is not None:
            collections.upsert(f"served_{name}", prepared, as_of)
        else:
            collections.append(f"served_{name}", stamp_load_time(prepared, as_of), batch_id=run_id)
        written = gold[name].agg(F.count(F.lit(1)).alias("rows_written"))
        labels = {"collection": name, "key_column": key, "mode": "append" if key is None else "upsert"}
        return written.select(*(F.lit(v).cast("string").alias(c) for c, v in labels.items()), "rows_written")

    return reduce(DataFrame.unionByName, side_by_side([partial(load, name) for name in GOLD_TABLES]))


def run_id(as_of: dt.datetime | str) -> str:
    """The name of the run of a time."""
    return "run-" + str(as_of).replace(" ", "T").replace(":", "")


def full_refresh(
    spark: SparkSession,
    raw_clients: DataFrame,
    raw_purchases: DataFrame,
    lake: str,
    as_of: dt.datetime | str,
    served: Mapping[str, DataFrame] | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Run bronze, silver, gold and publish in order, skipping layers a previous attempt finished.

    A run is named by its ``as_of``.  Each layer it finishes leaves a marker under
    ``<lake>/_layers/<run>``; the same run started again resumes after its last
    marker, and a run with a later ``as_of`` works on the new input from the start.
    Unkeyed collections get the rows of each run once.  ``served`` seeds
    empty serving collections (name -> rows).  ``stop_after`` ends the run after
    the named layer (to exercise restarts).  Returns this run's KPI row.
    """
    run = run_id(as_of)
    marks = f"{lake}/_layers/{run}"
    collections = ServingStore(spark, f"{lake}/serving")
    for name, rows in (served or {}).items():
        if name == "served_dim_client":
            collections.seed_keyed(name, rows)
        else:
            collections.seed_unkeyed(name, rows)

    def done(layer: str) -> bool:
        return fs.exists(spark, f"{marks}/{layer}")

    def finish(layer: str) -> bool:
        fs.touch(spark, f"{marks}/{layer}")
        return stop_after == layer

    if not done("bronze"):
        run_bronze(spark, raw_clients, raw_purchases, lake).collect()
        if finish("bronze"):
            return read_latest(spark, f"{lake}/bronze/achats").limit(0)
    if not done("silver"):
        run_silver(spark, read_latest(spark, f"{lake}/bronze/clients"), read_latest(spark, f"{lake}/bronze/achats"), lake).collect()
        if finish("silver"):
            return read_latest(spark, f"{lake}/silver/achats").limit(0)
    if not done("gold"):
        run_gold(spark, read_latest(spark, f"{lake}/silver/clients"), read_latest(spark, f"{lake}/silver/achats"), lake, True).collect()
        if finish("gold"):
            return read_latest(spark, f"{lake}/gold/kpis")
    if not done("publish"):
        gold, _ = read_gold(spark, lake)
        publish(spark, gold, collections, as_of, run).collect()
        finish("publish")
    return read_latest(spark, f"{lake}/gold/kpis")
