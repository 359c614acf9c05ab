"""Gridded-weather responses: JSON objects of parallel hourly arrays.

A response's ``hourly`` member holds ``time`` (``yyyy-MM-ddTHH:mm`` strings)
and one numeric array per variable, all of one length.  Error responses have
no ``hourly`` member and yield no rows.  Parsing is ``from_json`` with a
declared schema and ``posexplode`` of the zipped arrays, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

# Hourly variables of the gridded-weather service, in response order.
GRID_VARIABLES = [
    "snowfall", "snow_depth", "cloud_cover", "soil_temperature_0_to_7cm",
    "soil_moisture_0_to_7cm", "terrestrial_radiation",
]

LANDED_TYPE = T.DecimalType(14, 5)


def payload_schema(value_type: T.DataType) -> T.StructType:
    fields = [T.StructField("time", T.ArrayType(T.StringType()))]
    fields += [T.StructField(v, T.ArrayType(value_type)) for v in GRID_VARIABLES]
    return T.StructType([T.StructField("hourly", T.StructType(fields))])


def flatten_payloads(payloads: DataFrame, value_type: T.DataType = T.DoubleType(),
                     keep=("district", "requested_on")) -> DataFrame:
    """One row per hour position of every response that has an ``hourly`` member.

    Output: the ``keep`` columns, ``hour_index`` (0-based), ``time_text``,
    ``time`` (zone-less timestamp, NULL when empty or impossible) and the six
    variables typed as ``value_type`` (JSON null gives NULL).
    """
    parsed = payloads.select(*keep, F.from_json("payload", payload_schema(value_type)).alias("_p"))
    arrays = [F.col("_p.hourly.time").alias("time")] + [F.col(f"_p.hourly.{v}").alias(v) for v in GRID_VARIABLES]
    zipped = parsed.select(*keep, F.posexplode(F.arrays_zip(*arrays)).alias("hour_index", "_h"))
    return zipped.select(
        *keep,
        F.col("hour_index").cast("int").alias("hour_index"),
        F.col("_h.time").alias("time_text"),
        F.col("_h.time").try_cast("timestamp_ntz").alias("time"),
        *[F.col(f"_h.{v}").alias(v) for v in GRID_VARIABLES],
    )


def first_observation_day(payload_col: str = "payload"):
    """Calendar day of a response's first time string, read without a full parse."""
    first = F.get_json_object(F.col(payload_col), "$.hourly.time[0]")
    return F.to_date(first.try_cast("timestamp_ntz"))
