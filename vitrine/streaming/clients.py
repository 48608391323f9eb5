"""Keep the served client collection current while client files stream in, in whatever order they arrive.

The stream keeps the best line of each client so far, under the total order of the cleaning rules.
The best of two bests is the best of all their lines, so neither the order of arrival nor the
cut into batches matters.  Each batch upserts only clients whose best line it brought.  State and collection
are written as versions of the batch's epoch, so a batch that runs again starts from the epochs
before it and gives the same clients.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.operators.cleaning import keep_first
from vitrine.operators.modeling import DIM_CLIENT_COLUMNS
from vitrine.operators.serving import prepare_serving, upsert
from vitrine.plans.inbox import deal_files, lines_of
from vitrine.plans.retail import client_order, parse_clients
from vitrine.sources.store import ServingStore

COLLECTION = "served_dim_client"


def upsert_clients(epoch: int, files: DataFrame, served: DataFrame, state: ServingStore, collections: ServingStore, as_of: dt.datetime) -> None:
    """Merge the client files of one batch; ``served`` is the collection as it was before the stream."""
    arrived = parse_clients(lines_of(deal_files(files), "clients")).filter(F.col("id_client").isNotNull()).withColumn("arrived", F.lit(True))
    earlier = state.read_before("best_client_lines", epoch)
    lines = arrived if earlier is None else arrived.unionByName(earlier.withColumn("arrived", F.lit(False)))
    best = state.write_epoch("best_client_lines", epoch, keep_first(lines, ["id_client"], client_order()))
    batch, _ = prepare_serving(best.filter("arrived").select(*DIM_CLIENT_COLUMNS))
    before = collections.read_before(COLLECTION, epoch)
    collections.write_epoch(COLLECTION, epoch, upsert(served if before is None else before, batch, as_of))


def client_stream(files: DataFrame, served: DataFrame, lake: str, checkpoint: str) -> StreamingQuery:
    """Start merging a stream of CSV files (file_id, path, arrived_at, content) and stop when all that arrived are merged."""

    def merge(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        upsert_clients(epoch, batch, served, ServingStore(spark, f"{lake}/state"), ServingStore(spark, f"{lake}/serving"), now)

    return files.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def current_clients(spark: SparkSession, lake: str) -> DataFrame | None:
    """The newest collection of the stream, if it has merged anything."""
    return ServingStore(spark, f"{lake}/serving").read_keyed(COLLECTION)
