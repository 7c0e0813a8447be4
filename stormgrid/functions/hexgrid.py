"""Hexagonal cell ids as column expressions.

An id holds its resolution in bits 52 to 55, the base cell in bits 45 to 51, and one digit of three bits for
each resolution, that of resolution r from bit ``45 - 3 r``.  Digits beyond the cell's resolution are 7.  A
cell has seven children, digits 0 to 6; a pentagon has six, without digit 1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PENTAGON_BASES = [4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117]  # base cells whose centre cells are pentagons


def resolution(hex_id: Column) -> Column:
    return F.shiftright(hex_id, 52).bitwiseAND(F.lit(15)).cast("int")


def base_cell(hex_id: Column) -> Column:
    return F.shiftright(hex_id, 45).bitwiseAND(F.lit(127)).cast("int")


def _shift(name: str, value: Column, bits: Column) -> Column:
    return F.call_function(name, value, bits.cast("int"))


def ancestor(hex_id: Column, res: Column) -> Column:
    """The ancestor at a coarser resolution, or the cell itself at its own."""
    beyond = _shift("shiftleft", F.lit(1).cast("long"), 45 - 3 * res) - 1  # the digits of finer resolutions
    levels = hex_id.bitwiseAND(F.lit(~(15 << 52))).bitwiseOR(_shift("shiftleft", res.cast("long"), F.lit(52)))
    return levels.bitwiseOR(beyond)


def is_pentagon(hex_id: Column) -> Column:
    """A cell around one of the twelve corners of the grid: all its digits are 0."""
    digits = _shift("shiftright", hex_id.bitwiseAND(F.lit((1 << 45) - 1)), 45 - 3 * resolution(hex_id))
    return base_cell(hex_id).isin(PENTAGON_BASES) & (digits == 0)


def n_children(hex_id: Column) -> Column:
    return F.when(is_pentagon(hex_id), 6).otherwise(7)


def self_and_ancestors(hex_id: Column) -> Column:
    """Array of the cell and all its ancestors, coarsest first."""
    return F.transform(F.sequence(F.lit(0), resolution(hex_id)), lambda r: ancestor(hex_id, r))
