"""Declared schemas of every stored and landed table.

Readers always pass these, so a ``timestamp_ntz`` column never comes back as a
session-zoned ``timestamp`` and a missing column fails loudly.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Columns that identify one forecast track: one member of one storm in one run.
TRACK_KEY = ["basetime", "storm_id", "ensemble_no", "is_ensemble"]

RAW_TRACKS = _schema(
    ("basetime", TimestampNTZType()),
    ("storm_id", StringType()),
    ("storm_name", StringType()),
    ("ensemble_no", IntegerType()),
    ("is_ensemble", BooleanType()),
    ("basin", StringType()),
    ("category", StringType()),
    ("ts", TimestampNTZType()),
    ("lon", DoubleType()),
    ("lat", DoubleType()),
    ("p_centre", DoubleType()),
    ("p_env", DoubleType()),
    ("rmw_km", DoubleType()),
    ("landed_at", TimestampNTZType()),
)

TRACKS = _schema(
    ("track_id", LongType()),
    ("basetime", TimestampNTZType()),
    ("storm_id", StringType()),
    ("storm_name", StringType()),
    ("ensemble_no", IntegerType()),
    ("is_ensemble", BooleanType()),
    ("basin", StringType()),
    ("category", StringType()),
    ("insert_time", TimestampNTZType()),
)

TRACK_POINTS = _schema(
    ("track_id", LongType()),
    ("ts", TimestampNTZType()),
    ("lon", DoubleType()),
    ("lat", DoubleType()),
    ("basetime", TimestampNTZType()),
    ("storm_id", StringType()),
)

SERIES = _schema(
    ("cell_id", LongType()),
    ("track_id", LongType()),
    ("type_id", IntegerType()),
    ("value", DoubleType()),
    ("ts", TimestampNTZType()),
    ("basetime", TimestampNTZType()),
    ("storm_id", StringType()),
)

SERIES_TYPES = _schema(
    ("type_id", IntegerType()),
    ("kind", StringType()),
    ("description", StringType()),
)

CELLS = _schema(
    ("cell_id", LongType()),
    ("lon", DoubleType()),
    ("lat", DoubleType()),
    ("dist_coast", DoubleType()),
)

EXPOSURE = _schema(
    ("cell_id", LongType()),
    ("exposure", DoubleType()),
)

REGIONS = _schema(
    ("region_key", IntegerType()),
    ("iso_a3", StringType()),
    ("iso_n3", StringType()),
    ("name", StringType()),
    ("geometry", ArrayType(ArrayType(ArrayType(ArrayType(DoubleType()))))),
)

ASSET_PIXELS = _schema(
    ("row", IntegerType()),
    ("col", IntegerType()),
    ("value", DoubleType()),
)

CELL_CODES = _schema(("idx", StringType()))

ANALYSES = _schema(
    ("basetime", TimestampNTZType()),
    ("storm_id", StringType()),
    ("first_basetime", TimestampNTZType()),
    ("lon", DoubleType()),
    ("lat", DoubleType()),
)

MANIFESTS = _schema(
    ("manifest_id", LongType()),
    ("basetime", TimestampNTZType()),
    ("storm_id", StringType()),
    ("n_points", IntegerType()),
    ("sent_at", TimestampNTZType()),
)

HEX_CELLS = _schema(("hex_id", LongType()), ("lon", DoubleType()), ("lat", DoubleType()))

CELL_REGIONS = _schema(("cell_id", LongType()), ("region_key", IntegerType()))

TABLES: dict[str, StructType] = {
    "raw_tracks": RAW_TRACKS,
    "tracks": TRACKS,
    "track_points": TRACK_POINTS,
    "series": SERIES,
    "series_types": SERIES_TYPES,
    "cells": CELLS,
    "exposure": EXPOSURE,
    "regions": REGIONS,
    "asset_pixels": ASSET_PIXELS,
    "cell_codes": CELL_CODES,
    "analyses": ANALYSES,
    "manifests": MANIFESTS,
    "hex_cells": HEX_CELLS,
    "cell_regions": CELL_REGIONS,
}
