"""Removes documents, by their ids or row by row.

Ids can be missing or repeated.  Then rows are numbered before they are judged, the numbers stand for the ids,
and rows are dropped by number.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormgrid.session import cut_lineage


def without(docs: DataFrame, dropped: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents whose ``key`` is not in ``dropped``, with all their columns.

    The keys are stored first, so that Spark knows their size and does not move the documents to drop a
    few.  Documents without a key stay.
    """
    keys = cut_lineage(dropped.select(key).distinct(), "dropped")
    return docs.join(keys, key, "left_anti").select(docs.columns)


def drop_rows(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents but for those that ``judge`` returns, with all their columns.

    ``judge`` gets the documents with a ``doc_id`` of their own for every row, and returns rows with the
    ``doc_id`` of those to drop.  If ids are missing or repeated, smaller ids have smaller numbers there and null
    ids the largest, so that the first row of a group is that with the smallest id.
    """
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return without(docs, judge(docs))
    row = "row"
    while row in docs.columns:
        row += "_"
    # Rows with equal ids are spread by a first number, so that no task has to sort all rows without an id.
    rows = docs.withColumn(row, F.monotonically_increasing_id()).orderBy(F.asc_nulls_last("doc_id"), row)
    rows = cut_lineage(rows.withColumn(row, F.monotonically_increasing_id()), "numbered")
    dropped = judge(rows.withColumn("doc_id", F.col(row)).drop(row))
    return without(rows, dropped.select(F.col("doc_id").alias(row)), row).drop(row)
