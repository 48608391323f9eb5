"""Captured API responses: unpack their rows and read their freshness metadata.

A response body is either a bare JSON list of rows or an object
``{"data": [...], "latest_written_at": ..., "api_time": ...}``.  Anything else
(junk, truncated text, ``null``, ``{}``, empty) is unusable and yields no rows.
Bodies are parsed with ``from_json`` in two steps: first the outer shape with the
elements kept as raw JSON text, then each element against the caller's row
schema, so one odd element never hides the others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.formatting import seconds_between
from vitrine.functions.parsing import parse_timestamp
from vitrine.functions.text import strip_text

_STRICT = {"allowSingleQuotes": "false"}
_OBJECT = "struct<data: array<string>, latest_written_at: string, api_time: string>"


def _shape(body: Column) -> tuple[Column, Column, Column]:
    """(is_list, is_object, trimmed) by the first and last non-blank characters."""
    trimmed = strip_text(body)
    first, last = F.substring(trimmed, 1, 1), F.substring(trimmed, -1, 1)
    is_list = (first == "[") & (last == "]")
    is_object = (first == "{") & (last == "}")
    return is_list, is_object, trimmed


def parse_body(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``ok``, ``elements`` (raw JSON texts), ``latest_written_at`` and ``api_time``."""
    is_list, is_object, trimmed = _shape(F.col(body))
    # The parser ignores text after a value; inside a list the same text is an error or a second element.
    alone = F.size(F.from_json(F.concat(F.lit("["), trimmed, F.lit("]")), "array<string>", _STRICT)) == 1
    as_list = F.when(is_list & alone, F.from_json(trimmed, "array<string>", _STRICT))
    as_object = F.when(is_object & alone, F.from_json(trimmed, _OBJECT, _STRICT))
    elements = F.coalesce(as_list, as_object["data"])
    return (
        df.withColumn("__obj", as_object)
        .withColumn("elements", elements)
        .withColumn("ok", F.col("elements").isNotNull())
        .withColumn("latest_written_at", F.when(F.col("ok"), parse_timestamp(F.col("__obj")["latest_written_at"])))
        .withColumn("api_time", F.when(F.col("ok"), parse_timestamp(F.col("__obj")["api_time"])))
        .drop("__obj")
    )


def payload_meta(payloads: DataFrame) -> DataFrame:
    """Per response: usable or not, its row count, and its newest-write and server times."""
    parsed = parse_body(payloads)
    return parsed.select(
        "payload_id",
        "endpoint",
        "ok",
        F.coalesce(F.size("elements"), F.lit(0)).cast("int").alias("n_rows"),
        "latest_written_at",
        "api_time",
    )


def unpack_payloads(
    payloads: DataFrame, row_schema: T.StructType | str, endpoint: str | None = None
) -> DataFrame:
    """One row per element of each usable body: payload_id, pos (0-based) and the schema's fields.

    A field that is missing, null or of another type gives null.
    """
    schema = T._parse_datatype_string(row_schema) if isinstance(row_schema, str) else row_schema
    rows = payloads if endpoint is None else payloads.filter(F.col("endpoint") == endpoint)
    parsed = parse_body(rows).filter("ok")
    exploded = parsed.select("payload_id", F.posexplode("elements").alias("pos", "__elem"))
    fields = [F.col("__row")[f.name].alias(f.name) for f in schema.fields]
    return exploded.select(
        "payload_id", F.col("pos").cast("int"), F.from_json("__elem", schema).alias("__row")
    ).select("payload_id", "pos", *fields)


def freshness_report(payloads: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Per endpoint, from its newest usable response: newest write, server lag and client lag (s).

    The newest response is the one with the greatest request time, then id; an
    endpoint without a usable response keeps its row with nulls.
    """
    meta = payload_meta(payloads).join(payloads.select("payload_id", "requested_at"), "payload_id")
    pick = F.max_by(
        F.struct("latest_written_at", "api_time"),
        F.when(F.col("ok"), F.struct("requested_at", "payload_id")),
    )
    newest = meta.groupBy("endpoint").agg(pick.alias("s"))
    now = F.lit(as_of).cast("timestamp_ntz")
    latest = F.col("s.latest_written_at")
    return newest.select(
        "endpoint",
        latest.alias("latest_written_at"),
        F.col("s.api_time").alias("api_time"),
        seconds_between(latest, F.col("s.api_time")).alias("server_lag_s"),
        seconds_between(latest, now).alias("client_lag_s"),
    )
