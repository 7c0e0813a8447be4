"""Spherical and planar geometry as column expressions (degrees in, km/m out)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Kilometres per degree of latitude on the 6371 km sphere.
KM_PER_DEG = EARTH_RADIUS_KM * math.pi / 180.0


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def wrap_lon(lon) -> Column:
    """Longitude brought into [-180, 180)."""
    return F.pmod(_c(lon) + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)


def short_dlon(dlon) -> Column:
    """Longitude difference taken the short way round, in [-180, 180)."""
    return wrap_lon(dlon)


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    p1 = F.radians(_c(lat1))
    p2 = F.radians(_c(lat2))
    dp = p2 - p1
    dl = F.radians(_c(lon2) - _c(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def bearing_deg(lat1, lon1, lat2, lon2) -> Column:
    """Initial bearing from point 1 to point 2, degrees clockwise from north in [0, 360)."""
    p1 = F.radians(_c(lat1))
    p2 = F.radians(_c(lat2))
    dl = F.radians(_c(lon2) - _c(lon1))
    y = F.sin(dl) * F.cos(p2)
    x = F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(dl)
    return F.pmod(F.degrees(F.atan2(y, x)), F.lit(360.0))


def with_segment_terms(df, x1: str = "x1", y1: str = "y1", x2: str = "x2", y2: str = "y2"):
    """Add per-segment terms (_bx, _by, _seg2) used by ``with_segment_distance``."""
    bx = short_dlon(F.col(x2) - F.col(x1))
    return (df.withColumn("_bx", bx).withColumn("_by", F.col(y2) - F.col(y1))
            .withColumn("_seg2", F.col("_bx") * F.col("_bx") + F.col("_by") * F.col("_by")))


def with_segment_distance(df, px, py, out: str, x1: str = "x1", y1: str = "y1"):
    """Add column ``out``: planar distance in degrees from (px, py) to the segment.

    Needs the terms of ``with_segment_terms``.  Each step is its own column so
    generated code stays small and common terms are computed once.
    """
    t = F.when(F.col("_seg2") > 0, F.least(F.greatest(
        (F.col("_ax") * F.col("_bx") + F.col("_ay") * F.col("_by")) / F.when(F.col("_seg2") > 0, F.col("_seg2")),
        F.lit(0.0)), F.lit(1.0))).otherwise(F.lit(0.0))
    dx = F.col("_ax") - F.col("_t") * F.col("_bx")
    dy = F.col("_ay") - F.col("_t") * F.col("_by")
    return (
        df.withColumn("_ax", short_dlon(_c(px) - F.col(x1)))
        .withColumn("_ay", _c(py) - F.col(y1))
        .withColumn("_t", t)
        .withColumn(out, F.sqrt(dx * dx + dy * dy))
        .drop("_ax", "_ay", "_t")
    )


def planar_segment_distance(px, py, x1, y1, x2, y2) -> Column:
    """Euclidean distance in degrees from a point to a segment.

    Longitude differences are taken the short way round, relative to the
    segment's first point; a zero-length segment is its point.
    """
    ax = short_dlon(_c(px) - _c(x1))
    ay = _c(py) - _c(y1)
    bx = short_dlon(_c(x2) - _c(x1))
    by = _c(y2) - _c(y1)
    seg2 = bx * bx + by * by
    t = F.when(seg2 > 0, F.least(F.greatest((ax * bx + ay * by) / F.when(seg2 > 0, seg2), F.lit(0.0)), F.lit(1.0))) \
        .otherwise(F.lit(0.0))
    dx = ax - t * bx
    dy = ay - t * by
    return F.sqrt(dx * dx + dy * dy)
