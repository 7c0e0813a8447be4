"""The forecast job: landed tracks in, track metadata, points and wind series out.

One plan covers every storm of every landed run; Spark spreads it by track
and by tile instead of one task per storm.  Order of steps:

1. Clean and resample the landed tracks to 3-hourly points.
2. Find storms whose 6-degree corridor holds any grid cell; others are skipped
   and write nothing, not even metadata.
3. Compute motion, then Holland wind for every point and cell within 300 km,
   keeping values above gale force inside the storm's corridor.
4. Number the tracks (known keys keep their stored id), store metadata and
   points, stage the series and publish it.
"""

from __future__ import annotations

import datetime as _dt
import math
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormgrid import schemas
from stormgrid.functions import geo
from stormgrid.functions.codes import ntz_literal
from stormgrid.operators import tracks as trk
from stormgrid.operators import wind
from stormgrid.plans.store import PublishResult, Warehouse, publish_series, replace_runs, stage_series
from stormgrid.schemas import TRACK_KEY
from stormgrid.session import cut_lineage, work_path
from stormgrid.sources.sinks import append_table

_KEY = ["basetime", "storm_id", "ensemble_no", "_ie"]


def _ie():
    """Sort and join key for is_ensemble: false 0, true 1, null 2 (a null flag is a key value of its own)."""
    return F.coalesce(F.col("is_ensemble").cast("int"), F.lit(2)).alias("_ie")


def landed_tracks(raw: DataFrame) -> DataFrame:
    """One metadata row per landed track key with at least two distinct times."""
    pts = trk.kept_points(raw)
    return pts.groupBy(*TRACK_KEY).agg(
        F.min("storm_name").alias("storm_name"), F.min("basin").alias("basin"), F.min("category").alias("category"))


def assign_track_ids(landed: DataFrame, stored: DataFrame, insert_time: _dt.datetime,
                     run_order: DataFrame | None = None) -> DataFrame:
    """Give each landed track key its id.

    A key already stored keeps its smallest stored id.  New keys get M+1, M+2,
    ... in order of (basetime, storm_id, ensemble_no, is_ensemble false, true,
    null), M being the largest stored id.  With ``run_order`` (basetime, place),
    runs are taken by place instead.  Numbering is distributed: counts per
    (run, storm), summed over ranges of them, give each group its offset, and a
    window inside each group (at most a few dozen members) numbers the keys.
    """
    known = stored.select(*TRACK_KEY[:3], _ie(), "track_id").groupBy(*_KEY).agg(F.min("track_id").alias("track_id"))
    max_row = stored.agg(F.max("track_id").alias("m")).first()
    base = int(max_row["m"]) if max_row is not None and max_row["m"] is not None else 0
    keyed = landed.withColumn("_ie", _ie())
    matched = keyed.join(known, _KEY, "left")
    old = matched.where(F.col("track_id").isNotNull())
    new = matched.where(F.col("track_id").isNull()).drop("track_id")
    groups, by = new.groupBy("basetime", "storm_id").agg(F.count(F.lit(1)).alias("_n")), ["basetime", "storm_id"]
    if run_order is not None:
        groups, by = groups.join(F.broadcast(run_order), "basetime"), ["place", *by]
    groups = groups.repartitionByRange(*by)
    # Stored with their partition: sampling could draw other borders when the plan runs again.
    groups = cut_lineage(groups.withColumn("_part", F.spark_partition_id()), "track-groups")
    # One number per partition goes through here; sums inside the partitions do the rest.
    before, total = {}, base
    for part, n in groups.groupBy("_part").agg(F.sum("_n")).orderBy("_part").collect():
        before[part], total = total, total + n
    start = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[F.col("_part")] if before else F.lit(base)
    inside = F.sum("_n").over(Window.partitionBy("_part").orderBy(*by).rowsBetween(Window.unboundedPreceding, -1))
    offsets = groups.select("basetime", "storm_id", (start + F.coalesce(inside, F.lit(0))).alias("_off"))
    numbered = new.join(offsets, ["basetime", "storm_id"]).withColumn(
        "track_id",
        F.col("_off") + F.row_number().over(Window.partitionBy("basetime", "storm_id").orderBy("ensemble_no", "_ie")),
    ).drop("_off")
    cols = [f.name for f in schemas.TRACKS.fields if f.name != "insert_time"]
    return (
        old.select(*cols).unionByName(numbered.select(*cols))
        .withColumn("track_id", F.col("track_id").cast("long"))
        .withColumn("insert_time", ntz_literal(insert_time))
    )


def storms_with_corridor(raw: DataFrame, cells: DataFrame, buffer_deg: float = 6.0,
                         tile_deg: float = wind.DEFAULT_TILE_DEG, scratch: str | None = None) -> DataFrame:
    """(basetime, storm_id) of storms whose corridor holds at least one cell.

    A storm with a wholly covered tile that holds a cell qualifies at once (a
    join with the small set of occupied tiles); only the rest are tested cell
    by cell on the buffer's edge tiles.
    """
    st = wind.corridor_tiles(raw, buffer_deg, tile_deg, cells=cells,
                             materialize=f"{scratch}/corridor_tiles" if scratch else True)
    by_full = st.where("_full").select("basetime", "storm_id").distinct()
    rest = st.where(~F.col("_full")).join(by_full, ["basetime", "storm_id"], "left_anti")
    by_edge = (
        geo.with_segment_distance(wind.join_cells_by_tile(rest, wind.cell_tiles(cells, tile_deg), rest.columns),
                                  F.col("lon"), F.col("lat"), "_d")
        .where(F.col("_d") <= F.lit(buffer_deg))
        .select("basetime", "storm_id").distinct()
    )
    return by_full.unionByName(by_edge).distinct()


def latitude_within_buffer(max_km: float, buffer_deg: float) -> float:
    """The latitude up to which all places within ``max_km`` are within ``buffer_deg`` planar degrees; -1 if none is."""
    reach = math.degrees(max_km / geo.EARTH_RADIUS_KM)
    if reach >= min(buffer_deg, 90.0):
        return -1.0
    widest = math.radians(min(math.sqrt(buffer_deg ** 2 - reach ** 2), 90.0))
    ratio = math.sin(math.radians(reach)) / math.sin(widest)
    return math.degrees(math.acos(ratio)) if ratio <= 1 else -1.0


class ForecastOutput(NamedTuple):
    tracks: DataFrame   # metadata of every track of a storm that was not skipped, with its id
    points: DataFrame   # resampled 3-hourly points with track_id
    series: DataFrame   # wind above the threshold, in the stored series schema
    scratch: str | None = None  # folder of this run's intermediate tables, removed once stored


def run_forecast(raw: DataFrame, cells: DataFrame, stored_tracks: DataFrame, insert_time: _dt.datetime,
                 buffer_deg: float = 6.0, max_km: float = 300.0, threshold: float = wind.GALE_MS,
                 type_id: int = 1, tile_deg: float = wind.DEFAULT_TILE_DEG,
                 materialize: bool = True, run_order: DataFrame | None = None) -> ForecastOutput:
    """The whole forecast transformation; ``run_order`` is that of ``assign_track_ids``.

    With ``materialize`` the three results every later step reuses (storms
    that are not skipped, track ids, and the resampled points with their ids)
    are checkpointed to the shared folder once, so writing metadata, points
    and series does not recompute the corridor and resampling each time.
    """
    scratch = work_path(raw.sparkSession, "forecast-stage") if materialize else None

    def keep(df: DataFrame, name: str) -> DataFrame:
        return cut_lineage(df, path=f"{scratch}/{name}") if scratch else df

    ok = keep(storms_with_corridor(raw, cells, buffer_deg, tile_deg, scratch), "storms")
    # All landed tracks are numbered, also those of skipped storms, so that ids equal those of a plain load.
    meta = keep(assign_track_ids(landed_tracks(raw), stored_tracks, insert_time, run_order)
                .join(ok, ["basetime", "storm_id"], "left_semi"), "tracks")
    ids = meta.select(*TRACK_KEY[:3], _ie(), "track_id")
    pts = keep(
        trk.resample_tracks(raw).join(ok, ["basetime", "storm_id"], "left_semi")
        .withColumn("_ie", _ie()).join(ids, _KEY).drop("_ie"),
        "points",
    )
    def gales(motion: DataFrame) -> DataFrame:
        return wind.to_series(wind.wind_vectors(motion, cells, max_km, tile_deg), type_id, threshold)

    # Points lie on their track, so a cell within buffer_deg of one is in the corridor.  Up to some
    # latitude that holds for every cell in reach; only points beyond it need the corridor's cells.
    polar = F.abs("lat") > F.lit(latitude_within_buffer(max_km, buffer_deg))
    motion = trk.track_motion(pts)
    series = gales(motion.where(~polar))
    polar_storms = pts.where(polar).select("basetime", "storm_id").distinct()
    if polar_storms.head(1):
        corridor = wind.corridor_cells(raw.join(polar_storms, ["basetime", "storm_id"], "left_semi"), cells,
                                       buffer_deg, tile_deg)
        series = wind.union_series(
            series, gales(motion.where(polar)).join(corridor, ["basetime", "storm_id", "cell_id"], "left_semi"))
    points = pts.select("track_id", "ts", "lon", "lat", "basetime", "storm_id")
    return ForecastOutput(meta, points, series, scratch)


def stage_new_tracks(wh: Warehouse, tracks: DataFrame) -> str:
    """Write the metadata of tracks whose key is not yet stored to a folder of its own, and return its path."""
    stored_keys = wh.read("tracks").select(*TRACK_KEY[:3], _ie()).distinct()
    new = tracks.withColumn("_ie", _ie()).join(stored_keys, _KEY, "left_anti").select(*schemas.TRACKS.names)
    path = wh.path(f"staging/tracks-{uuid.uuid4().hex[:12]}")
    new.write.mode("overwrite").parquet(path)
    return path


def publish_with_tracks(wh: Warehouse, tracks: DataFrame, series: DataFrame, cells: DataFrame,
                        series_types: DataFrame, type_id: int) -> PublishResult:
    """Store the series of some tracks, then their metadata.

    New metadata is staged first, so a failed write stops the series, and is added to the stored
    tracks last, so readers never see a track without its series.
    """
    staged = stage_new_tracks(wh, tracks)
    new = wh.spark.read.schema(schemas.TRACKS).parquet(staged)
    computed = cut_lineage(tracks.select("basetime", "track_id", F.lit(type_id).alias("type_id")), "computed-tracks")
    result = publish_series(wh, stage_series(wh, series), wh.read("tracks").unionByName(new), cells, series_types, only=computed)
    append_table(new, wh.path("tracks"))
    wh.remove_own(staged)
    return result


def store_points(wh: Warehouse, points: DataFrame) -> None:
    """Store the 3-hourly points of some tracks; points of other tracks stay."""
    runs = sorted(r["basetime"] for r in points.select("basetime").distinct().collect())
    together = points.select(*schemas.TRACK_POINTS.names).repartition("basetime", "storm_id")  # one file per run and storm
    replace_runs(wh, "track_points", together, runs, points.select("track_id").distinct())


def store_forecast(wh: Warehouse, out: ForecastOutput, cells: DataFrame, series_types: DataFrame,
                   type_id: int = 1) -> PublishResult:
    """Persist a forecast: points first, then the series, then new track metadata.

    Only tracks whose key is not yet stored are appended, and only the rows of tracks in ``out`` are
    replaced.  So running the same tracks again adds nothing, and tracks that did not land again lose nothing.
    """
    store_points(wh, out.points)
    result = publish_with_tracks(wh, out.tracks, out.series, cells, series_types, type_id)
    if out.scratch:
        wh.remove_own(out.scratch)
    return result
