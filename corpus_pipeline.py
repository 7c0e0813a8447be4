"""Turns raw documents into packed training sequences, stage by stage.

Each stage gets the session, the documents that the stage before kept, and the folder of tables.  It
returns a DataFrame that is stored before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgrid.llm import decontamination, exact_dedup, language_id, near_dedup, packing
from stormgrid.llm.filters import drop_rows
from stormgrid.llm.queries import PIECES, read, tokenizer_path
from stormgrid.session import cut_lineage

CLEAR = 0.5  # least share of the probability that the best language must have
END_ID = 2


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents written in one of the languages that the ``lang`` column names."""
    model = language_id.train(docs, tokenizer_path(PIECES))
    unclear = (F.col("lang_pred") == language_id.UNKNOWN) | (F.col("score") < CLEAR)
    return drop_rows(docs, lambda rows: language_id.identify(rows, model).where(unclear))


def first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares most of its word sequences."""
    return near_dedup.drop_near_copies(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that hold no passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, read(spark, folder, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences for training, one row per piece of a document."""
    return packing.pack(docs, tokenizer_path(), END_ID)


STAGES = [
    ("language", known_language),
    ("exact copies", first_copies),
    ("near copies", one_of_near_copies),
    ("benchmarks", free_of_benchmarks),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read(spark, folder, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder), "corpus")
    return docs
