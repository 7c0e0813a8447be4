"""Data-quality reports over the stored tables: constraints, reruns, names, completeness."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormgrid.schemas import TRACK_KEY

ALLOWED_KINDS = ("hazard", "impact")


def _rule(table: str, rule: str, violations: DataFrame) -> DataFrame:
    """One report row from a single-column frame holding the violation count."""
    return violations.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                             F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("violations"))


def _repeated_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count of rows whose non-null key value occurs in another row."""
    keyed = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    return keyed.groupBy(*cols).count().where(F.col("count") > 1).agg(F.sum("count").alias("v"))


def _orphans(child: DataFrame, key: str, parent: DataFrame) -> DataFrame:
    """Count of child rows whose non-null key is missing from the parent."""
    keys = parent.select(key).where(F.col(key).isNotNull()).distinct()
    return child.where(F.col(key).isNotNull()).join(keys, key, "left_anti").agg(F.count(F.lit(1)).alias("v"))


def constraint_report(tracks: DataFrame, series: DataFrame, series_types: DataFrame, cells: DataFrame,
                      exposure: DataFrame) -> DataFrame:
    """Violation counts of the key, foreign-key, not-null, unique and allowed-value rules (nine rows)."""
    kind = F.col("kind")
    parts = [
        _rule("tracks", "track_id_unique", _repeated_rows(tracks, ["track_id"])),
        _rule("tracks", "storm_id_not_null", tracks.agg(F.count(F.when(F.col("storm_id").isNull(), 1)).alias("v"))),
        _rule("series", "track_fk", _orphans(series, "track_id", tracks)),
        _rule("series", "cell_fk", _orphans(series, "cell_id", cells)),
        _rule("series", "type_fk", _orphans(series, "type_id", series_types)),
        _rule("series_types", "type_id_unique", _repeated_rows(series_types, ["type_id"])),
        _rule("series_types", "kind_allowed", series_types.agg(
            F.count(F.when(kind.isNotNull() & ~kind.isin(*ALLOWED_KINDS), 1)).alias("v"))),
        _rule("series_types", "kind_description_unique", _repeated_rows(series_types, ["kind", "description"])),
        _rule("exposure", "cell_fk", _orphans(exposure, "cell_id", cells)),
    ]
    return reduce(DataFrame.unionByName, parts)


def duplicate_loads(tracks: DataFrame) -> DataFrame:
    """Track keys stored under more than one track id, with the id to keep (the smallest)."""
    g = tracks.groupBy(*TRACK_KEY).agg(
        F.count_distinct("track_id").alias("n_ids"),
        F.min("track_id").alias("kept_id"),
        F.array_sort(F.collect_set("track_id")).alias("_ids"),
    )
    return g.where(F.col("n_ids") >= 2).select(
        *TRACK_KEY, "n_ids", "kept_id", F.filter("_ids", lambda x: x != F.col("kept_id")).alias("dropped_ids"))


def members_per_run(tracks: DataFrame, n: int = 50) -> DataFrame:
    """Per stored run: storms, distinct track keys, stored ids and storms with all n members."""
    member = F.col("is_ensemble") & (F.col("ensemble_no") >= 1) & (F.col("ensemble_no") <= n)
    per_storm = tracks.groupBy("basetime", "storm_id").agg(
        F.count_distinct(F.struct("ensemble_no", "is_ensemble")).alias("_keys"),
        F.count(F.lit(1)).alias("_ids"),
        F.count_distinct(F.when(member, F.col("ensemble_no"))).alias("_members"),
    )
    return per_storm.groupBy("basetime").agg(
        F.count(F.lit(1)).alias("n_storms"),
        F.sum("_keys").alias("n_tracks"),
        F.sum("_ids").alias("n_track_ids"),
        F.count(F.when(F.col("_members") == n, 1)).alias("complete_storms"),
    )


def storm_name_variants(tracks: DataFrame, raw: DataFrame) -> DataFrame:
    """Spellings of storm names that differ only in case or surrounding spaces, per code and season."""
    cols = ["storm_id", F.year("basetime").alias("season"), "storm_name"]
    names = tracks.select(*cols).unionByName(raw.select(*cols))
    key = F.lower(F.regexp_replace("storm_name", r"(?U)^\s+|\s+$", ""))
    keyed = names.where(F.col("storm_name").isNotNull()).withColumn("name_key", key).where(F.col("name_key") != "")
    return keyed.groupBy("storm_id", "season", "name_key").agg(
        F.array_sort(F.collect_set("storm_name")).alias("spellings")
    ).select("storm_id", "season", "name_key", F.size("spellings").alias("n_spellings"), "spellings")
