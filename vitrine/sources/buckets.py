"""Keyed tables cut into buckets, so that a merge rewrites only the buckets its keys fall into.

A table is a folder of data versions, each with the buckets that one merge wrote, and of manifests.
A manifest names the version of every bucket and is written last: readers use the newest finished
one, so they see all of a merge or nothing of it, and a merge that stopped leaves no trace in results.
One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.serving import KEY, stamp_load_time, upsert
from vitrine.sources import fs

_BUCKET = "__bucket"


class BucketedTable:
    """A keyed table under ``root``.

    ``buckets`` counts when the table is first written and stays as it was then.  Choose it so that a
    bucket fits one task: 1 TB of rows in 8192 buckets makes 128 MB each.
    """

    def __init__(self, spark: SparkSession, root: str, key: str = KEY, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.buckets = buckets

    def _folders(self, kind: str) -> list[int]:
        return sorted(int(name[2:]) for name in fs.list_dirs(self.spark, f"{self.root}/{kind}") if name.startswith("v="))

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(F.col(self.key).cast("string")), F.lit(buckets)).cast("int")

    def manifest(self) -> tuple[int, dict[int, int]]:
        """The number of buckets, and the version that holds each bucket with rows."""
        for version in reversed(self._folders("manifests")):
            path = f"{self.root}/manifests/v={version}"
            if fs.is_complete(self.spark, path):
                rows = self.spark.read.parquet(path).collect()
                return rows[0]["buckets"], {r["bucket"]: r["version"] for r in rows}
        return self.buckets, {}

    def _open(self, places: dict[int, int]) -> DataFrame:
        paths = [f"{self.root}/data/v={version}/{_BUCKET}={bucket}" for bucket, version in sorted(places.items())]
        return self.spark.read.option("mergeSchema", "true").parquet(*paths)

    def read(self) -> DataFrame | None:
        """All rows after the last finished merge, or None for a table without rows."""
        _, places = self.manifest()
        return self._open(places) if places else None

    def _write(self, rows: DataFrame, buckets: int, touched: list[int], places: dict[int, int]) -> None:
        version = max([0, *self._folders("data"), *self._folders("manifests")]) + 1
        placed = rows.withColumn(_BUCKET, self._bucket(buckets)).repartition(_BUCKET)
        placed.write.partitionBy(_BUCKET).parquet(f"{self.root}/data/v={version}")
        lines = [(buckets, bucket, at) for bucket, at in (places | dict.fromkeys(touched, version)).items()]
        manifest = self.spark.createDataFrame(lines, "buckets int, bucket int, version int")
        manifest.coalesce(1).write.parquet(f"{self.root}/manifests/v={version}")

    def _touched(self, rows: DataFrame, buckets: int) -> list[int]:
        """Buckets that the keys of ``rows`` fall into; at most one number per bucket reaches the driver."""
        return [r[0] for r in rows.filter(F.col(self.key).isNotNull()).select(self._bucket(buckets)).distinct().collect()]

    def seed(self, rows: DataFrame) -> None:
        """Store ``rows``, which have one row per key, as they are when the table has none yet."""
        _, places = self.manifest()
        touched = [] if places else self._touched(rows, self.buckets)
        if touched:
            self._write(rows.filter(F.col(self.key).isNotNull()), self.buckets, touched, {})

    def merge(self, batch: DataFrame, as_of: dt.datetime | str, sequence_col: str | None = None) -> DataFrame | None:
        """Upsert ``batch`` and return the whole table.

        ``sequence_col`` numbers the rows in order of arrival: the last row of a repeated key counts.
        Rows without a key are ignored, and a batch without any other rows changes nothing.
        """
        buckets, places = self.manifest()
        touched = self._touched(batch, buckets)
        if touched:
            old = {bucket: places[bucket] for bucket in touched if bucket in places}
            none_yet = stamp_load_time(batch.drop(*([sequence_col] if sequence_col else [])), as_of).limit(0)
            current = self._open(old) if old else none_yet
            self._write(upsert(current, batch, as_of, self.key, sequence_col=sequence_col), buckets, touched, places)
        return self.read()
