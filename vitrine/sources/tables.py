"""Stored tables: open a set by name, write a set, export as CSV."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.formatting import csv_timestamp
from vitrine.sources import fs

log = logging.getLogger(__name__)
Result = TypeVar("Result")

#: Stored tables are written once and read a few times, so smaller files are worth a little more work.
COMPRESSION = "zstd"


def table_path(root: str, name: str, suffix: str = ".parquet") -> str:
    return f"{root.rstrip('/')}/{name}{suffix}"


# Stored tables are versioned: each write goes to a new ``v=NNNNNN`` folder and
# readers take the newest one whose write finished.  A new version replaces the
# previous copy for every reader without deleting anything.


def _versions(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(d[2:]) for d in fs.list_dirs(spark, path) if d.startswith("v=") and d[2:].isdigit())


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest finished version of the table at ``path``, if any."""
    for n in reversed(_versions(spark, path)):
        folder = f"{path.rstrip('/')}/v={n:06d}"
        if fs.is_complete(spark, folder):
            return folder
    return None


def write_version(df: DataFrame, path: str, fmt: str = "parquet", options: Mapping[str, str] | None = None) -> str:
    """Write ``df`` as the next version of the table at ``path``; returns the version folder."""
    spark = df.sparkSession
    existing = _versions(spark, path)
    folder = f"{path.rstrip('/')}/v={(existing[-1] + 1) if existing else 0:06d}"
    packed = {"compression": COMPRESSION} if fmt == "parquet" else {}
    df.write.mode("errorifexists").format(fmt).options(**{**packed, **(options or {})}).save(folder)
    return folder


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest finished version of the Parquet table at ``path``."""
    folder = latest_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no finished version of {path}")
    return spark.read.parquet(folder)


def open_tables(
    spark: SparkSession, root: str, names: Sequence[str], suffix: str = ".parquet", versioned: bool = False
) -> tuple[dict[str, DataFrame], list[str]]:
    """Open each named table that exists; returns the open tables and the missing names.

    A missing table is skipped and reported; any other read failure raises.
    With ``versioned`` the newest finished version of each table is opened.
    """
    found: dict[str, DataFrame] = {}
    missing: list[str] = []
    for name in names:
        path = table_path(root, name, suffix)
        folder = latest_version(spark, path) if versioned else (path if fs.exists(spark, path) else None)
        if folder is not None:
            found[name] = spark.read.parquet(folder)
        else:
            missing.append(name)
    return found, missing


def scan_report(spark: SparkSession, root: str, names: Sequence[str], suffix: str = ".parquet") -> DataFrame:
    """(table_name, found, rows) per name; rows is null for a missing table."""
    found, missing = open_tables(spark, root, names, suffix)
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(True).alias("found"), F.col("rows").cast("bigint")
        )
        for name, df in found.items()
    ]
    schema = "table_name string, found boolean, rows bigint"
    absent = spark.createDataFrame([(n, False, None) for n in missing], schema)
    out = absent
    for p in parts:
        out = out.unionByName(p)
    return out


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next version of the table at ``path`` and read it back."""
    return df.sparkSession.read.parquet(write_version(df, path))


def side_by_side(tasks: Sequence[Callable[[], Result]], attempts: int = 1) -> list[Result]:
    """Run independent Spark work at the same time, so that small tables do not wait for each other.

    A task that fails is run again until it has had ``attempts``; then its error is raised, after the others have ended.
    """

    def run(task: Callable[[], Result]) -> Result:
        for _ in range(attempts - 1):
            try:
                return task()
            except Exception:
                log.warning("a task failed and is tried again", exc_info=True)
        return task()

    with ThreadPoolExecutor(max(len(tasks), 1)) as pool:
        return list(pool.map(run, tasks))


def write_tables(tables: Mapping[str, DataFrame], root: str) -> dict[str, str]:
    """Write each table as a new version under ``root``, side by side; returns name -> version folder."""
    folders = side_by_side([partial(write_version, df, table_path(root, name, "")) for name, df in tables.items()])
    return dict(zip(tables, folders))


def csv_ready(df: DataFrame) -> DataFrame:
    """Format timestamps for CSV ('YYYY-MM-DD HH:MM:SS', fraction only when non-zero)."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(csv_timestamp(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> str:
    """Write a header CSV dataset (a folder of part files) as the next version at ``path``, null as empty.

    Returns the version folder; :func:`latest_version` finds the newest export.
    """
    return write_version(csv_ready(df), path, "csv", CSV_OPTIONS)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a CSV dataset written by :func:`write_csv` back with a declared schema."""
    options = dict(CSV_OPTIONS)
    # An unquoted empty field is null; a quoted empty field ("") is the empty text.
    options["nullValue"] = "\u0000"
    options["emptyValue"] = ""
    # exported texts may hold line breaks
    options["multiLine"] = "true"
    options["timestampNTZFormat"] = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
    return spark.read.options(**options).schema(schema).csv(path)
