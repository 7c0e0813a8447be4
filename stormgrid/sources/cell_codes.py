"""Cell-id lists given as hexadecimal text (one id per line, as a header CSV gives them)."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgrid import schemas
from stormgrid.functions import codes, grid


class ParsedCodes(NamedTuple):
    ids: DataFrame        # (cell_id, code): one row per distinct decoded id
    rejected: DataFrame   # (reason, n_texts): counts of texts that were refused


def read_cell_id_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV with an ``idx`` header column of hex cell ids."""
    return spark.read.schema(schemas.CELL_CODES).option("header", "true").csv(path)


def _reason(text) -> F.Column:
    clean = codes.clean_code(text)
    return (
        F.when(text.isNull() | (clean == ""), F.lit("empty"))
        .when(~clean.rlike(r"^[0-9a-f]+$"), F.lit("not_hex"))
        .when(F.length(clean) > 16, F.lit("too_long"))
    )


def parse_cell_codes(codes_df: DataFrame, column: str = "idx", require_grid: bool = False) -> ParsedCodes:
    """Decode hex texts to 64-bit ids, rejecting empty, non-hex and over-long texts.

    With ``require_grid`` an id whose row or column lies off its level's globe
    is rejected too.  Repeated ids collapse to one row.
    """
    text = F.col(column)
    reason = _reason(text)
    tagged = codes_df.select(text.alias("_t"), reason.alias("reason")).withColumn(
        "cell_id", F.when(F.col("reason").isNull(), codes.text_to_cell(F.col("_t"))))
    if require_grid:
        tagged = tagged.withColumn(
            "reason", F.when(F.col("reason").isNull() & ~grid.is_valid_cell(F.col("cell_id")), F.lit("off_grid"))
            .otherwise(F.col("reason")))
    ids = tagged.where(F.col("reason").isNull()).select("cell_id").distinct().withColumn(
        "code", codes.cell_to_text(F.col("cell_id")))
    rejected = tagged.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("n_texts"))
    return ParsedCodes(ids, rejected)
