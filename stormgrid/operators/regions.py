"""Country geometry on the grid: containment, fills, compacted covers.

Geometry arrives as nested arrays: polygons, each a list of rings (outline
first, then holes), each ring a list of [lon, lat].  Containment uses the
even-odd rule over all rings of one polygon, which is "inside the outline and
not inside a hole"; a multipolygon is the union of its polygons.

Two strategies, both plain joins and windows:

* ``fill_cells`` rasterises polygons onto a regular grid by scanlines: every
  edge is exploded to the grid rows whose centre latitude it crosses, crossings
  are paired in x order, and the columns between a pair are emitted.  Work is
  proportional to edges x rows spanned plus the cells inside, independent of
  how many cells the grid table holds.
* ``points_in_regions`` looks arbitrary points (track positions) up in a coarse
  cover: most cells lie wholly inside a polygon, and only in border cells a point
  is tested against the few edges that pass there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormgrid.functions import geo, grid

def region_edges(regions: DataFrame, flat: bool = False) -> DataFrame:
    """One row per polygon edge: (region_key, poly, x1, y1, x2, y2), rings closed implicitly.

    Edges along a parallel are only listed with ``flat``, as no ray to the east crosses them.
    """
    rings = (
        regions.select("region_key", F.posexplode("geometry").alias("poly", "rings"))
        .select("region_key", "poly", F.posexplode("rings").alias("ring", "pts"))
        .where(F.size("pts") >= 2)
    )
    n = F.size("pts")
    edges = rings.select(
        "region_key", "poly", "ring", "pts",
        F.posexplode("pts").alias("i", "a"),
    ).select(
        "region_key", "poly",
        F.element_at("a", 1).alias("x1"), F.element_at("a", 2).alias("y1"),
        F.element_at(F.element_at("pts", F.pmod(F.col("i") + 1, n) + 1), 1).alias("x2"),
        F.element_at(F.element_at("pts", F.pmod(F.col("i") + 1, n) + 1), 2).alias("y2"),
    )
    return edges.where(
        F.col("x1").isNotNull() & F.col("y1").isNotNull() & F.col("x2").isNotNull() & F.col("y2").isNotNull()
        & ((F.col("y1") != F.col("y2")) | (F.lit(flat) & (F.col("x1") != F.col("x2"))))
    )


def fill_cells(regions: DataFrame, level: int) -> DataFrame:
    """(region_key, cell_id) for every level-``level`` cell whose centre lies in the region."""
    d = 4.0 / (2 ** level)
    nrows = int(round(180.0 / d))
    ncols = int(round(360.0 / d))
    e = region_edges(regions)
    ymin = F.least("y1", "y2")
    ymax = F.greatest("y1", "y2")
    # Rows whose centre latitude yc satisfies ymin <= yc < ymax.
    r0 = F.greatest(F.ceil((ymin + F.lit(90.0)) / F.lit(d) - F.lit(0.5)), F.lit(0)).cast("long")
    r1 = F.least(F.ceil((ymax + F.lit(90.0)) / F.lit(d) - F.lit(0.5)) - 1, F.lit(nrows - 1)).cast("long")
    rows = e.where(r0 <= r1).withColumn("row", F.explode(F.sequence(r0, r1)))
    yc = F.lit(-90.0) + (F.col("row") + F.lit(0.5)) * F.lit(d)
    crossings = rows.withColumn("_yc", yc).where(
        (F.least("y1", "y2") <= F.col("_yc")) & (F.col("_yc") < F.greatest("y1", "y2"))
    ).select(
        "region_key", "poly", "row",
        (F.col("x1") + (F.col("_yc") - F.col("y1")) * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1")))
        .alias("x"),
    )
    w = Window.partitionBy("region_key", "poly", "row").orderBy("x")
    spans = (
        crossings.withColumn("_k", F.row_number().over(w)).withColumn("_xb", F.lead("x").over(w))
        .where((F.col("_k") % 2 == 1) & F.col("_xb").isNotNull())
    )
    c0 = F.greatest(F.ceil((F.col("x") + F.lit(180.0)) / F.lit(d) - F.lit(0.5)), F.lit(0)).cast("long")
    c1 = F.least(F.ceil((F.col("_xb") + F.lit(180.0)) / F.lit(d) - F.lit(0.5)) - 1, F.lit(ncols - 1)).cast("long")
    cells = spans.where(c0 <= c1).select("region_key", "row", F.explode(F.sequence(c0, c1)).alias("col"))
    return cells.select("region_key", grid.make_cell_id(F.lit(level), F.col("row"), F.col("col")).alias("cell_id")) \
        .distinct()


def cell_region(regions: DataFrame, level: int) -> DataFrame:
    """(cell_id, region_key): the smallest region containing each level-``level`` centre."""
    return fill_cells(regions, level).groupBy("cell_id").agg(F.min("region_key").alias("region_key"))


def assign_region(cells: DataFrame, regions: DataFrame, level: int) -> DataFrame:
    """Cells with the smallest region_key containing their centre (null if none)."""
    return cells.join(cell_region(regions, level), "cell_id", "left")


def lookup_cover(regions: DataFrame, level: int = 2) -> DataFrame:
    """Cells of a coarse grid that each polygon touches: (region_key, poly, cell_id, inside, edges).

    ``inside`` tells whether the cell's reference point lies in the polygon, and ``edges`` lists the polygon's
    edges that pass the cell.  Without edges the whole cell is inside or outside, and outside ones are left out.
    """
    d = 4.0 / 2 ** level
    nrows, ncols = int(round(180.0 / d)), int(round(360.0 / d))
    index = lambda x, low, n: F.least(F.greatest(F.floor((x - F.lit(low)) / F.lit(d)), F.lit(0)), F.lit(n - 1)).cast("long")
    edges = region_edges(regions, flat=True)
    south, north = F.least("y1", "y2"), F.greatest("y1", "y2")
    rows = edges.withColumn("row", F.explode(F.sequence(index(south, -90.0, nrows), index(north, -90.0, nrows))))
    # The part of an edge within a row spans few columns, however long the edge is.
    low, high = F.lit(-90.0) + F.col("row") * F.lit(d), F.lit(-90.0) + (F.col("row") + 1) * F.lit(d)
    at = lambda y: F.when(F.col("y1") == F.col("y2"), F.col("x1")).otherwise(
        F.col("x1") + (F.greatest(F.least(y, north), south) - F.col("y1")) * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1")))
    ends = [at(low), at(high), *[F.when(F.col("y1") == F.col("y2"), F.col(x)) for x in ("x1", "x2")]]
    columns = F.sequence(index(F.least(*ends) - 1e-9, -180.0, ncols), index(F.greatest(*ends) + 1e-9, -180.0, ncols))
    border = rows.withColumn("col", F.explode(columns)).groupBy("region_key", "poly", "row", "col").agg(
        F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"))
    y = reference_lat(F.col("row"), d)
    crossings = rows.where((F.col("y1") > y) != (F.col("y2") > y)).select(
        "region_key", "poly", "row", (F.col("x1") + (y - F.col("y1")) * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1"))).alias("x"))
    w = Window.partitionBy("region_key", "poly", "row").orderBy("x")
    spans = crossings.select("*", F.row_number().over(w).alias("k"), F.lead("x").over(w).alias("end")).where("k % 2 = 1 and end is not null")
    first, last = (F.ceil((F.col(x) + 180.0) / F.lit(d) - 0.5).cast("long") for x in ("x", "end"))
    inside = spans.where(first < last).select("region_key", "poly", "row", F.explode(F.sequence(first, last - 1)).alias("col")).distinct()
    cover = border.join(inside.withColumn("inside", F.lit(True)), ["region_key", "poly", "row", "col"], "full")
    return cover.select("region_key", "poly", grid.make_cell_id(F.lit(level), F.col("row"), F.col("col")).alias("cell_id"),
                        F.coalesce("inside", F.lit(False)).alias("inside"), "edges")


def reference_lat(row: Column, d: float) -> Column:
    """Latitude of the reference points of a row's cells; off the middle, where outlines have no round numbers."""
    return F.lit(-90.0) + (row + F.lit(0.5137)) * F.lit(d)


def points_in_regions(points: DataFrame, regions: DataFrame, key_cols: list[str],
                      lon: str = "lon", lat: str = "lat", level: int = 2) -> DataFrame:
    """Rows of ``points`` (identified by ``key_cols``) with each region containing the point.

    Returns key_cols + region_key, one row per containing region.  A point meets only the polygons of its
    own cell.  In a border cell, it is inside if the way to the reference point, first north or south and then
    east or west, crosses an even number of edges and that point is inside, or an odd number and it is not.
    """
    d = 4.0 / 2 ** level
    px, py = F.col("_px"), F.col("_py")
    own = grid.make_cell_id(F.lit(level), F.least(grid.point_row(py, level), F.lit(int(180 / d) - 1)), grid.point_col(geo.wrap_lon(px), level))
    pts = points.select(*key_cols, F.col(lon).alias("_px"), F.col(lat).alias("_py")).withColumn("_cell", own)
    pts = pts.withColumn("_cx", grid.centre_lon("_cell")).withColumn("_cy", reference_lat(grid.cell_row("_cell"), d))

    def crossed(e: Column) -> Column:
        up = ((e["x1"] > px) != (e["x2"] > px)) & (
            (e["y1"] + (px - e["x1"]) * (e["y2"] - e["y1"]) / F.nullif(e["x2"] - e["x1"], F.lit(0.0)) > py)
            != (e["y1"] + (px - e["x1"]) * (e["y2"] - e["y1"]) / F.nullif(e["x2"] - e["x1"], F.lit(0.0)) > F.col("_cy")))
        x = e["x1"] + (F.col("_cy") - e["y1"]) * (e["x2"] - e["x1"]) / F.nullif(e["y2"] - e["y1"], F.lit(0.0))
        along = ((e["y1"] > F.col("_cy")) != (e["y2"] > F.col("_cy"))) & ((x > px) != (x > F.col("_cx")))
        return F.when(up, 1).otherwise(0) + F.when(along, 1).otherwise(0)

    count = F.aggregate(F.coalesce("edges", F.array()), F.col("inside").cast("int"), lambda total, e: total + crossed(e))
    cover = lookup_cover(regions, level).withColumnRenamed("cell_id", "_cell")
    return pts.join(cover, "_cell").where(count % 2 == 1).select(*key_cols, "region_key").distinct()


def compact_cells(fill: DataFrame, level: int, checkpoint: bool = False) -> DataFrame:
    """Replace every complete set of four siblings by their parent, level by level.

    ``fill`` holds (region_key, cell_id) at ``level``.  Returns
    (region_key, cell_id, level).  Each level is one grouped count; groups are
    (region, parent), bounded by four rows.
    """
    from stormgrid.session import cut_lineage

    current = fill.select("region_key", "cell_id")
    done = []
    for k in range(level, 0, -1):
        par = current.withColumn("_parent", grid.ancestor(F.col("cell_id"), F.lit(k - 1)))
        counts = par.groupBy("region_key", "_parent").agg(F.count_distinct("cell_id").alias("_n"))
        complete = counts.where(F.col("_n") == 4).select("region_key", "_parent")
        stay = par.join(complete, ["region_key", "_parent"], "left_anti").select(
            "region_key", "cell_id", F.lit(k).alias("level"))
        done.append(stay)
        current = complete.select("region_key", F.col("_parent").alias("cell_id"))
        if checkpoint:
            current = cut_lineage(current)
    done.append(current.select("region_key", "cell_id", F.lit(0).alias("level")))
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def cover_arrays(covers: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Each region's cover as a sorted id array; regions without a new cover keep the previous one."""
    new = covers.groupBy("region_key").agg(F.array_sort(F.collect_set("cell_id")).alias("_new"))
    if previous is None:
        return new.withColumnRenamed("_new", "cover")
    return (
        previous.select("region_key", F.col("cover").alias("_old"))
        .join(new, "region_key", "full")
        .select("region_key", F.coalesce("_new", "_old").alias("cover"))
    )


def region_cover_sizes(regions: DataFrame, covers: DataFrame) -> DataFrame:
    """Regions in ascending order of cover size, nulls last, ties by region_key."""
    sizes = covers.groupBy("region_key").agg(F.count(F.lit(1)).alias("cover_size"))
    out = regions.select("region_key", "iso_a3").join(sizes, "region_key", "left")
    w = Window.orderBy(F.col("cover_size").asc_nulls_last(), F.col("region_key").asc())
    return out.withColumn("position", F.row_number().over(w))


def region_of_cell(probes: DataFrame, covers: DataFrame, regions: DataFrame) -> DataFrame:
    """Regions whose cover holds each probe cell or one of its ancestors."""
    lvl = grid.cell_level(F.col("cell_id"))
    anc = probes.select(
        "cell_id",
        F.explode(F.when((lvl >= 0) & (lvl <= 28), grid.self_and_ancestors(F.col("cell_id")))
                  .otherwise(F.array(F.col("cell_id")))).alias("_anc"),
    )
    cov = covers.select("region_key", F.col("cell_id").alias("_anc"))
    matched = anc.join(cov, "_anc").select("cell_id", "region_key").distinct()
    return matched.join(regions.select("region_key", "iso_a3"), "region_key").select("cell_id", "region_key", "iso_a3")


def validate_regions(regions: DataFrame) -> DataFrame:
    """Structure, closure, coordinate ranges and codes of each region's geometry."""
    g = F.col("geometry")
    n_poly = F.coalesce(F.size(g), F.lit(0))
    n_holes = F.aggregate(F.coalesce(g, F.array()), F.lit(0),
                          lambda acc, p: acc + F.greatest(F.size(p) - 1, F.lit(0)))
    n_vert = F.aggregate(F.coalesce(g, F.array()), F.lit(0),
                         lambda acc, p: acc + F.aggregate(p, F.lit(0), lambda a2, r: a2 + F.size(r)))
    closed = F.forall(F.coalesce(g, F.array()), lambda p: F.forall(
        p, lambda r: (F.size(r) >= 4) & F.coalesce(F.element_at(r, 1) == F.element_at(r, -1), F.lit(False))))
    in_range = F.forall(F.coalesce(g, F.array()), lambda p: F.forall(p, lambda r: F.forall(
        r, lambda v: F.coalesce(
            (F.size(v) == 2)
            & (F.element_at(v, 1) >= -180) & (F.element_at(v, 1) <= 180)
            & (F.element_at(v, 2) >= -90) & (F.element_at(v, 2) <= 90), F.lit(False)))))
    return regions.select(
        "region_key", "iso_a3",
        n_poly.cast("int").alias("n_polygons"),
        n_holes.cast("int").alias("n_holes"),
        n_vert.cast("int").alias("n_vertices"),
        F.coalesce(closed, F.lit(False)).alias("closed"),
        F.coalesce(in_range, F.lit(False)).alias("in_range"),
        F.coalesce(F.col("iso_n3").rlike("^[0-9]{3}$"), F.lit(False)).alias("iso_n3_valid"),
    ).withColumn("valid", F.col("closed") & F.col("in_range"))


def generate_grid(spark, level: int, bbox: tuple[float, float, float, float] | None = None) -> DataFrame:
    """Every level-``level`` cell (optionally those whose centre lies in lon/lat ``bbox``) with its centre.

    ``spark.range`` spreads the ids over tasks; nothing is listed on the driver.
    """
    d = 4.0 / (2 ** level)
    nrows, ncols = int(round(180.0 / d)), int(round(360.0 / d))
    r0, r1, c0, c1 = 0, nrows - 1, 0, ncols - 1
    if bbox is not None:
        west, south, east, north = bbox
        c0 = max(0, int(-(-((west + 180.0) / d - 0.5) // 1)))
        c1 = min(ncols - 1, int(((east + 180.0) / d - 0.5) // 1))
        r0 = max(0, int(-(-((south + 90.0) / d - 0.5) // 1)))
        r1 = min(nrows - 1, int(((north + 90.0) / d - 0.5) // 1))
    width = c1 - c0 + 1
    n = max(0, (r1 - r0 + 1) * width)
    ids = spark.range(n).select((F.col("id") / width).cast("long").alias("_r"), (F.col("id") % width).alias("_c"))
    cell = grid.make_cell_id(F.lit(level), F.col("_r") + r0, F.col("_c") + c0)
    return ids.select(cell.alias("cell_id")).select(
        "cell_id", grid.centre_lon("cell_id").alias("lon"), grid.centre_lat("cell_id").alias("lat"))


def operational_cells(cells: DataFrame) -> DataFrame:
    """The grid narrowed to id, centre and coast distance."""
    return cells.select("cell_id", "lon", "lat", "dist_coast")


def attach_cell_attributes(cells: DataFrame, attributes: DataFrame) -> DataFrame:
    """Cells joined to values on their id; cells without values drop out."""
    return cells.join(attributes, "cell_id")
