"""Exact deduplication of texts by a tree merge of digest runs, in DataFrame operations only.

Every partition of the input is a run of digests.  In each round, up to ``FAN_IN`` neighbouring runs
merge into one: equal digests meet, and the smallest identifier and the number of copies stay.  The
last round leaves one run, whose winners then travel back down the same tree.  However often a text
repeats, a run holds its digest once, so no task ever gathers all copies of a text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormgrid.llm.filters import drop_rows
from stormgrid.session import cut_lineage

FAN_IN = 16
DIGEST = ["sha", "check"]


def normalised(text: str = "text"):
    """The text with every run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _merged(runs: DataFrame, run) -> DataFrame:
    return runs.groupBy(run.alias("run"), *DIGEST).agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))


def mark_copies(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical after ``normalised``.  ``keep_id`` is the smallest
    ``doc_id`` of the equal texts; null ids sort last, and a group of null ids alone keeps none.  Rows
    that repeat a ``doc_id`` count as documents of their own and are all marked kept if one is.  A match of
    SHA-256 is verified by the length and a second, independent hash.  Other columns are ignored.
    """
    text = normalised()
    digests = docs.select(
        "doc_id", F.spark_partition_id().alias("run"), F.unhex(F.sha2(text, 256)).alias("sha"),
        F.xxhash64(text, F.octet_length(text)).alias("check"),
    )
    digests = cut_lineage(digests, "digests")
    runs = digests.withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")})
    levels = [cut_lineage(_merged(runs, F.col("run")), "runs")]
    last_run = digests.agg(F.max("run")).first()[0] or 0
    while last_run:
        levels.append(cut_lineage(_merged(levels[-1], F.floor(F.col("run") / FAN_IN).cast("int")), "runs"))
        last_run //= FAN_IN
    winners = levels.pop()
    while levels:
        below = levels.pop().select("run", *DIGEST, F.floor(F.col("run") / FAN_IN).cast("int").alias("above"))
        winners = below.join(winners.withColumnRenamed("run", "above"), ["above", *DIGEST]).drop("above")
    return digests.join(winners, ["run", *DIGEST]).select(
        "doc_id", "keep_id", "group_size", F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of each text, that with the smallest ``doc_id``; all columns stay as they are.

    Null and repeated ids make no difference to how many rows stay.
    """
    return drop_rows(docs, lambda rows: mark_copies(rows).where("not kept"))
