"""The registry of series kinds (hazard or impact) and its persisted table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormgrid import schemas
from stormgrid.operators.quality import ALLOWED_KINDS
from stormgrid.plans.store import Warehouse


def with_series_type(types: DataFrame, kind: str, description: str) -> DataFrame:
    """The registry with (kind, description) added under the next id, unless already present.

    Existing rows are never changed; matching is exact (case and spaces matter).
    """
    if kind not in ALLOWED_KINDS:
        raise ValueError(f"series kind must be one of {ALLOWED_KINDS}, got {kind!r}")
    spark = types.sparkSession
    new = spark.createDataFrame([(kind, description)], "kind string, description string")
    missing = new.join(types, (new.kind == types.kind) & (new.description == types.description), "left_anti")
    top = types.agg(F.max("type_id").alias("m")).first()
    next_id = 1 if top is None or top["m"] is None else int(top["m"]) + 1
    added = missing.select(F.lit(next_id).cast("int").alias("type_id"), "kind", "description")
    return types.unionByName(added)


def register_series_type(wh: Warehouse, kind: str, description: str) -> DataFrame:
    """Add a series kind to the persisted registry and return the whole registry."""
    current = wh.read("series_types")
    updated = with_series_type(current, kind, description)
    added = updated.join(current.select("type_id"), "type_id", "left_anti")
    if added.limit(1).count() > 0:
        added.select(*[f.name for f in schemas.SERIES_TYPES.fields]).write.mode("append").parquet(
            wh.path("series_types"))
    return wh.read("series_types")
