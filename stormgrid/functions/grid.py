"""Regular-grid cell ids as column expressions.

A cell at ``level`` is ``ROOT_DEG / 2^level`` degrees wide.  Its id packs the
level, row and column as ``level * 2^56 + row * 2^28 + col``, with row and
column counted from (-180, -90).  The parent halves row and column, so every
parent has four children.  All arithmetic stays in JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROOT_DEG = 4.0
FIELD_BITS = 28
MAX_LEVEL = 21  # the finest level whose 90 * 2^level columns fit a field
FIELD_MASK = (1 << FIELD_BITS) - 1


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def cell_level(cell_id) -> Column:
    return F.shiftright(_c(cell_id), 56).cast("int")


def cell_row(cell_id) -> Column:
    return F.shiftright(_c(cell_id), FIELD_BITS).bitwiseAND(F.lit(FIELD_MASK)).cast("long")


def cell_col(cell_id) -> Column:
    return _c(cell_id).bitwiseAND(F.lit(FIELD_MASK)).cast("long")


def cell_size(level) -> Column:
    """Cell width in degrees at ``level``; powers of two keep it exact."""
    return F.lit(ROOT_DEG) / F.pow(F.lit(2.0), _c(level).cast("double"))


def make_cell_id(level, row, col) -> Column:
    return (
        F.shiftleft(_c(level).cast("long"), 56)
        + F.shiftleft(_c(row).cast("long"), FIELD_BITS)
        + _c(col).cast("long")
    )


def centre_lon(cell_id) -> Column:
    return F.lit(-180.0) + (cell_col(cell_id) + F.lit(0.5)) * cell_size(cell_level(cell_id))


def centre_lat(cell_id) -> Column:
    return F.lit(-90.0) + (cell_row(cell_id) + F.lit(0.5)) * cell_size(cell_level(cell_id))


def n_rows(level) -> Column:
    """Rows of the globe at ``level``: 180 / size."""
    return F.call_function("shiftleft", F.lit(45).cast("long"), _c(level).cast("int"))


def n_cols(level) -> Column:
    """Columns of the globe at ``level``: 360 / size."""
    return F.call_function("shiftleft", F.lit(90).cast("long"), _c(level).cast("int"))


def is_valid_cell(cell_id) -> Column:
    """The level's columns fit their 28 bits, and row and column lie on the globe."""
    lvl = cell_level(cell_id)
    return (
        (_c(cell_id) >= 0)
        & (lvl <= MAX_LEVEL)
        & (cell_row(cell_id) < n_rows(lvl))
        & (cell_col(cell_id) < n_cols(lvl))
    )


def point_row(lat, level) -> Column:
    return F.floor((_c(lat) + F.lit(90.0)) / cell_size(level)).cast("long")


def point_col(lon, level) -> Column:
    return F.floor((_c(lon) + F.lit(180.0)) / cell_size(level)).cast("long")


def point_to_cell(lon, lat, level) -> Column:
    """Id of the cell holding a point; an edge point belongs to the cell east or north of it."""
    return make_cell_id(level, point_row(lat, level), point_col(lon, level))


def _shr(value: Column, bits: Column) -> Column:
    """Arithmetic right shift by a column amount."""
    return F.call_function("shiftright", value, bits)


def ancestor(cell_id, level) -> Column:
    """The ancestor of ``cell_id`` at a coarser ``level`` (itself at its own level)."""
    shift = cell_level(cell_id) - _c(level).cast("int")
    return make_cell_id(level, _shr(cell_row(cell_id), shift), _shr(cell_col(cell_id), shift))


def parent(cell_id) -> Column:
    return ancestor(cell_id, cell_level(cell_id) - 1)


def self_and_ancestors(cell_id) -> Column:
    """Array of the cell and all its ancestors down to level 0."""
    return F.transform(
        F.sequence(F.lit(0), cell_level(cell_id)),
        lambda k: ancestor(cell_id, k),
    )


def boundary_ring(cell_id) -> Column:
    """Closed ring [W,S],[E,S],[E,N],[W,N],[W,S] of a cell."""
    d = cell_size(cell_level(cell_id))
    w = F.lit(-180.0) + cell_col(cell_id) * d
    s = F.lit(-90.0) + cell_row(cell_id) * d
    e = w + d
    n = s + d
    return F.array(F.array(w, s), F.array(e, s), F.array(e, n), F.array(w, n), F.array(w, s))


def grid_level(cells: DataFrame, default: int | None = None) -> int | None:
    """The level shared by the ids of a cells table (read from one row)."""
    row = cells.select(cell_level("cell_id").alias("level")).where(F.col("level").isNotNull()).limit(1).first()
    return default if row is None else int(row["level"])
