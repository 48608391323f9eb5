"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vitrine.session import workspace


def stored(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write a table under ``spark.checkpoint.dir`` and read it back, which cuts its lineage.

    The files are in a shared folder, so a lost executor costs no recomputation.  They stay
    there as long as results may still read them; empty the folder between runs.
    """
    spark = df.sparkSession
    path = workspace(spark, label)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
