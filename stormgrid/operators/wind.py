"""Wind field, storm corridor and sparse-series operators.

Distance joins are written as an equi-join on coarse tiles followed by an
exact filter, because a bare distance predicate plans as a nested-loop join.
Each grid cell gets exactly one tile; only the (much smaller) track side is
exploded to the tiles it can reach, so no cell-point pair appears twice.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormgrid.functions import geo
from stormgrid.operators import tracks as trk
from stormgrid.schemas import TRACK_KEY
from stormgrid.session import cut_lineage

GALE_MS = 17.5
OMEGA = 7.292e-5
DEFAULT_TILE_DEG = 2.0
BLOCK_ROWS = 20_000  # track rows of one tile that stay together when they meet its cells
TILE = ["tile_r", "tile_c"]


def gale_filter(value: Column, threshold: float = GALE_MS) -> Column:
    """Strictly above the threshold; null and NaN never pass."""
    return value.isNotNull() & ~F.isnan(value) & (value > F.lit(threshold))


def threshold_series(series: DataFrame, threshold: float = GALE_MS) -> DataFrame:
    """Stored rows whose value is a number strictly above ``threshold``."""
    return series.where(gale_filter(F.col("value"), threshold))


def wind_speed(u, v) -> Column:
    return F.hypot(u, v)


def _tile_count(tile_deg: float) -> int:
    n = 360.0 / tile_deg
    if abs(n - round(n)) > 1e-9:
        raise ValueError("tile size must divide 360 degrees")
    return int(round(n))


def cell_tiles(cells: DataFrame, tile_deg: float) -> DataFrame:
    """Each cell with its one tile (row, col) of ``tile_deg`` degrees."""
    return cells.select(
        "cell_id", "lon", "lat",
        F.floor((F.col("lat") + F.lit(90.0)) / F.lit(tile_deg)).cast("int").alias("tile_r"),
        F.pmod(F.floor((F.col("lon") + F.lit(180.0)) / F.lit(tile_deg)), F.lit(_tile_count(tile_deg))).cast("int")
        .alias("tile_c"),
    )


def join_cells_by_tile(rows: DataFrame, tiled_cells: DataFrame, key: list[str]) -> DataFrame:
    """Track rows with all cells of their tile, both partitioned so that no task gets a whole busy basin.

    ``key`` tells the rows of a tile apart.  Rows of a crowded tile are dealt out in blocks by their key, and
    the tile's cells, which are few, go to every block.  The list of counts has at most one entry per
    tile of the globe.  As both sides are partitioned, the work per pair is spread whichever is broadcast.
    """
    counts = rows.groupBy(*TILE).count().collect()
    # Cells are small but each meets many rows: the number of tasks follows the rows, not the cells' bytes.
    # A task gets several blocks, so that chance does not make some tasks much larger than others.
    n_tasks = max(2 * rows.sparkSession.sparkContext.defaultParallelism, sum(r["count"] for r in counts) // (8 * BLOCK_ROWS))
    crowded = [(*r[:2], -(-r["count"] // BLOCK_ROWS)) for r in counts if r["count"] > BLOCK_ROWS]
    if not crowded:
        return rows.repartition(n_tasks, *TILE).join(tiled_cells.repartition(n_tasks, *TILE), TILE)
    blocks = F.broadcast(rows.sparkSession.createDataFrame(crowded, "tile_r int, tile_c int, _blocks int"))
    own = F.pmod(F.xxhash64(*key), F.coalesce("_blocks", F.lit(1)).cast("long")).cast("int")
    dealt = rows.join(blocks, TILE, "left").withColumn("_block", own).drop("_blocks")
    every = F.explode(F.sequence(F.lit(0), F.coalesce("_blocks", F.lit(1)) - 1))
    cells = tiled_cells.join(blocks, TILE, "left").withColumn("_block", every).drop("_blocks")
    parts = [*TILE, "_block"]
    return dealt.repartition(n_tasks, *parts).join(cells.repartition(n_tasks, *parts), parts).drop("_block")


def _with_tile_cols(df: DataFrame, lon_lo: Column, lon_hi: Column, tile_deg: float) -> DataFrame:
    """Explode rows to the wrapped tile columns spanning [lon_lo, lon_hi] (the whole circle if wider).

    The span is exploded first and wrapped afterwards, so no lambda runs per row.
    """
    n = _tile_count(tile_deg)
    c0 = F.floor((lon_lo + F.lit(180.0)) / F.lit(tile_deg)).cast("int")
    c1 = F.floor((lon_hi + F.lit(180.0)) / F.lit(tile_deg)).cast("int")
    full = (c1 - c0) >= F.lit(n - 1)
    lo = F.when(full, F.lit(0)).otherwise(c0)
    hi = F.when(full, F.lit(n - 1)).otherwise(c1)
    return df.withColumn("tile_c", F.explode(F.sequence(lo, hi))).withColumn(
        "tile_c", F.pmod(F.col("tile_c"), F.lit(n)))


def _tile_rows(lat_lo: Column, lat_hi: Column, tile_deg: float) -> Column:
    top = int(math.ceil(180.0 / tile_deg)) - 1
    r0 = F.greatest(F.floor((lat_lo + F.lit(90.0)) / F.lit(tile_deg)).cast("int"), F.lit(0))
    r1 = F.least(F.floor((lat_hi + F.lit(90.0)) / F.lit(tile_deg)).cast("int"), F.lit(top))
    return F.sequence(r0, F.greatest(r0, r1))


def holland_inputs(points: DataFrame) -> DataFrame:
    """Per-point model terms that do not depend on the cell: dp and the shape b."""
    dp = F.greatest(F.col("p_env") - F.col("p_centre"), F.lit(0.0))
    x = F.lit(0.6) * (F.lit(1.0) - dp / F.lit(215.0))
    vt = F.coalesce(F.col("vt"), F.lit(0.0))
    dpdt = F.coalesce(F.col("dpdt"), F.lit(0.0))
    b_raw = (F.lit(-4.4e-5) * dp * dp + F.lit(0.01) * dp + F.lit(0.03) * dpdt
             - F.lit(0.014) * F.abs(F.col("lat")) + F.lit(0.15) * F.pow(vt, x) + F.lit(1.0))
    b = F.least(F.greatest(b_raw, F.lit(1.0)), F.lit(2.5))
    return points.withColumn("_dp", dp).withColumn("_b", b)


def near_cells(points: DataFrame, cells: DataFrame, max_km: float, tile_deg: float = DEFAULT_TILE_DEG) -> DataFrame:
    """Point-cell pairs with the cell centre within ``max_km`` of the point (haversine)."""
    reach = math.degrees(max_km / geo.EARTH_RADIUS_KM)
    lat_lo = F.col("lat") - F.lit(reach)
    lat_hi = F.col("lat") + F.lit(reach)
    worst = F.greatest(F.abs(lat_lo), F.abs(lat_hi))
    # Longitude reach widens with latitude; at or near a pole it is the whole circle.
    half = F.when(worst >= F.lit(89.0), F.lit(360.0)).otherwise(F.lit(reach) / F.cos(F.radians(worst)))
    tiled = _with_tile_cols(points.withColumn("tile_r", F.explode(_tile_rows(lat_lo, lat_hi, tile_deg))),
                            F.col("lon") - half, F.col("lon") + half, tile_deg)
    ct = cell_tiles(cells, tile_deg).select("cell_id", F.col("lon").alias("_clon"), F.col("lat").alias("_clat"),
                                            "tile_r", "tile_c")
    pairs = join_cells_by_tile(tiled, ct, points.columns).drop(*TILE)
    # The latitude alone rules out many pairs, at far less cost than the distance.
    pairs = pairs.where(F.abs(F.col("_clat") - F.col("lat")) <= F.lit(reach + 1e-6))
    r_km = geo.haversine_km(F.col("lat"), F.col("lon"), F.col("_clat"), F.col("_clon"))
    return pairs.withColumn("_r_km", r_km).where(F.col("_r_km") <= F.lit(max_km))


def wind_vectors(points: DataFrame, cells: DataFrame, max_km: float = 300.0,
                 tile_deg: float = DEFAULT_TILE_DEG) -> DataFrame:
    """Holland-type wind (u east, v north, m/s) for each point and each cell within ``max_km``.

    ``points`` carries lon, lat, p_centre, p_env, rmw_km, vt, heading and dpdt.
    Points with a null pressure or radius give no rows.  Returns the point
    columns plus cell_id, _clon, _clat, u, v and wind.
    """
    usable = points.where(F.col("p_centre").isNotNull() & F.col("p_env").isNotNull() & F.col("rmw_km").isNotNull())
    pairs = near_cells(holland_inputs(usable), cells, max_km, tile_deg)
    r = F.col("_r_km") * F.lit(1000.0)
    rm = F.col("rmw_km") * F.lit(1000.0)
    at_eye = r <= F.lit(0.0)
    safe_r = F.when(at_eye, F.lit(1.0)).otherwise(r)
    y = F.pow(rm / safe_r, F.col("_b"))
    h = safe_r * F.lit(OMEGA) * F.sin(F.radians(F.abs(F.col("lat"))))
    s = F.when(at_eye, F.lit(0.0)).otherwise(
        F.sqrt(F.col("_b") / F.lit(1.15) * F.lit(100.0) * F.col("_dp") * y * F.exp(-y) + h * h) - h)
    brg = geo.bearing_deg(F.col("lat"), F.col("lon"), F.col("_clat"), F.col("_clon"))
    direction = F.radians(F.when(F.col("lat") >= 0, brg - F.lit(90.0)).otherwise(brg + F.lit(90.0)))
    scale = F.when(at_eye, F.lit(1.0)).otherwise(F.least(F.lit(1.0), rm / safe_r))
    heading = F.radians(F.col("heading"))
    vt = F.when(F.col("heading").isNotNull(), F.coalesce(F.col("vt"), F.lit(0.0))).otherwise(F.lit(0.0))
    mu = F.when(F.col("heading").isNotNull(), vt * F.sin(heading)).otherwise(F.lit(0.0)) * scale
    mv = F.when(F.col("heading").isNotNull(), vt * F.cos(heading)).otherwise(F.lit(0.0)) * scale
    u = F.col("_s") * F.sin(F.col("_dir")) + F.col("_mu")
    v = F.col("_s") * F.cos(F.col("_dir")) + F.col("_mv")
    # A filter on the wind does not pass the inline(), so Spark never copies the model into its condition:
    # the copies would make the generated code too long to compile.
    return (
        pairs.withColumn("_s", s).withColumn("_dir", direction).withColumn("_mu", mu).withColumn("_mv", mv)
        .select("*", F.inline(F.array(F.struct(u.alias("u"), v.alias("v")))))
        .withColumn("wind", F.sqrt(F.col("u") * F.col("u") + F.col("v") * F.col("v")))
    )


def wind_field(raw: DataFrame, cells: DataFrame, max_km: float = 300.0,
               tile_deg: float = DEFAULT_TILE_DEG, max_coast_km: float | None = None) -> DataFrame:
    """Wind vector for every landed point of every kept track and every cell within ``max_km``.

    With ``max_coast_km``, cells farther from the coast, or at an unknown
    distance, are left out before they meet any track.
    """
    if max_coast_km is not None:
        cells = cells.where(F.col("dist_coast") <= F.lit(max_coast_km))
    pts = trk.track_motion(trk.kept_points(raw))
    out = wind_vectors(pts, cells, max_km, tile_deg)
    return out.select(*TRACK_KEY, "ts", "cell_id", "u", "v", "wind")


def track_segments(raw: DataFrame) -> DataFrame:
    """Segments joining consecutive points of each kept track, per storm and run."""
    pts = trk.kept_points(raw)
    w = Window.partitionBy(*TRACK_KEY).orderBy("ts")
    return (
        pts.select("basetime", "storm_id", *TRACK_KEY[2:], "ts",
                   F.col("lon").alias("x1"), F.col("lat").alias("y1"),
                   F.lead("lon").over(w).alias("x2"), F.lead("lat").over(w).alias("y2"))
        .where(F.col("x2").isNotNull())
        .select("basetime", "storm_id", "x1", "y1", "x2", "y2")
    )


def occupied_tiles(cells: DataFrame, tile_deg: float = DEFAULT_TILE_DEG) -> DataFrame:
    """Distinct tiles holding at least one cell: at most 360*180/tile_deg^2 rows."""
    return cell_tiles(cells, tile_deg).select("tile_r", "tile_c").distinct()


def corridor_tiles(raw: DataFrame, buffer_deg: float = 6.0, tile_deg: float = DEFAULT_TILE_DEG,
                   cells: DataFrame | None = None, materialize: bool | str = False) -> DataFrame:
    """Segment-tile rows with ``_full``: the tile lies wholly inside some segment's buffer of that storm.

    Segments are exploded to the tiles their buffered box touches; with
    ``cells`` only tiles that hold a cell are kept (a broadcast of the small
    occupied-tile set).  Distance to a segment is convex, so a tile is inside
    one segment's buffer when its four corners are.  ``materialize`` (True, or
    a folder path) stores the result once for callers that read it more than
    once.
    """
    # Segments are few and small but each explodes to dozens of tiles: spread them
    # round-robin so the tile and distance work runs on every core.
    segs = track_segments(raw).dropDuplicates(["basetime", "storm_id", "x1", "y1", "x2", "y2"])
    seg = geo.with_segment_terms(segs.repartition(raw.sparkSession.sparkContext.defaultParallelism))
    xmin = F.least(F.col("x1"), F.col("x1") + F.col("_bx")) - F.lit(buffer_deg)
    xmax = F.greatest(F.col("x1"), F.col("x1") + F.col("_bx")) + F.lit(buffer_deg)
    ymin = F.least(F.col("y1"), F.col("y2")) - F.lit(buffer_deg)
    ymax = F.greatest(F.col("y1"), F.col("y2")) + F.lit(buffer_deg)
    st = (
        _with_tile_cols(seg.withColumn("tile_r", F.explode(_tile_rows(ymin, ymax, tile_deg))), xmin, xmax, tile_deg)
        .withColumn("_w", F.lit(-180.0) + F.col("tile_c") * F.lit(tile_deg))
        .withColumn("_s", F.lit(-90.0) + F.col("tile_r") * F.lit(tile_deg))
        .withColumn("_e", F.col("_w") + F.lit(tile_deg))
        .withColumn("_n", F.col("_s") + F.lit(tile_deg))
    )
    for i, (cx, cy) in enumerate([("_w", "_s"), ("_e", "_s"), ("_w", "_n"), ("_e", "_n")]):
        st = geo.with_segment_distance(st, F.col(cx), F.col(cy), f"_d{i}")
    if cells is not None:
        occupied = occupied_tiles(cells, tile_deg)
        st = st.join(occupied, ["tile_r", "tile_c"], "left_semi")
    tile_key = ["basetime", "storm_id", "tile_r", "tile_c"]
    full_here = F.greatest("_d0", "_d1", "_d2", "_d3") <= F.lit(buffer_deg)
    out = st.withColumn("_full", F.max(full_here.cast("int")).over(Window.partitionBy(*tile_key)) == 1).select(
        *tile_key, "x1", "y1", "_bx", "_by", "_seg2", "_full")
    if isinstance(materialize, str):
        return cut_lineage(out, path=materialize)
    return cut_lineage(out, "corridor-tiles") if materialize else out


def corridor_cells(raw: DataFrame, cells: DataFrame, buffer_deg: float = 6.0,
                   tile_deg: float = DEFAULT_TILE_DEG) -> DataFrame:
    """Per storm and run, the cells whose centre is within ``buffer_deg`` planar degrees of a track.

    Wholly covered tiles take all their cells without a per-cell test; only
    tiles on the buffer's edge test each cell against each nearby segment.
    """
    st = corridor_tiles(raw, buffer_deg, tile_deg, cells=cells, materialize=True)
    tile_key = ["basetime", "storm_id", "tile_r", "tile_c"]
    ct = cell_tiles(cells, tile_deg)
    inside_full = (
        join_cells_by_tile(st.where("_full").select(*tile_key).distinct(), ct, tile_key)
        .select("basetime", "storm_id", "cell_id")
    )
    edge = st.where(~F.col("_full"))
    inside_edge = (
        geo.with_segment_distance(join_cells_by_tile(edge, ct, edge.columns), F.col("lon"), F.col("lat"), "_d")
        .where(F.col("_d") <= F.lit(buffer_deg))
        .select("basetime", "storm_id", "cell_id")
        .distinct()
    )
    return inside_full.unionByName(inside_edge)


def unroll_wind_arrays(arrays: DataFrame, cell_order: DataFrame) -> DataFrame:
    """Dense per-step arrays to one row per step and cell.

    ``arrays`` has (track_id, step, uv) with ``uv`` holding u and v of each cell
    in turn (step-major, the two components adjacent); ``cell_order`` maps each
    track's positions to cells as (track_id, pos, cell_id).  Output has u, v and
    the speed.
    """
    # The cells of a track travel as one list, so that only arrays are joined and no unrolled row is shuffled.
    order = cell_order.groupBy("track_id").agg(F.collect_list(F.struct("pos", "cell_id")).alias("_cells"))
    steps = arrays.where(F.size("uv") >= 2).join(order.hint("shuffle_hash"), "track_id")
    per_cell = steps.select("track_id", "step", "uv", F.inline("_cells"))
    return (
        per_cell.where((F.col("pos") >= 0) & (F.col("pos") < F.floor(F.size("uv") / 2)))
        .select("track_id", "step", "cell_id", F.get("uv", (F.col("pos") * 2).cast("int")).alias("u"),
                F.get("uv", (F.col("pos") * 2 + 1).cast("int")).alias("v"))
        .withColumn("speed", wind_speed(F.col("u"), F.col("v")))
    )


def to_series(wind: DataFrame, type_id: int = 1, threshold: float = GALE_MS) -> DataFrame:
    """Shape wind rows to the stored series schema, keeping values above the threshold."""
    return wind.where(gale_filter(F.col("wind"), threshold)).select(
        "cell_id", "track_id", F.lit(type_id).cast("int").alias("type_id"), F.col("wind").alias("value"),
        "ts", "basetime", "storm_id")


def union_series(*frames: DataFrame) -> DataFrame:
    """Bag union of per-track series frames, matched by column name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
