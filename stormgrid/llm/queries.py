"""The corpus jobs over a folder of tables, each as a function of the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgrid.llm import (
    decontamination, exact_dedup, language_id, near_dedup, near_vectors, packing, records, repeats, sharding, toxicity, url_filter, vector_codes,
)
from stormgrid.session import cut_lineage, work_path

TOKENIZER = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
URL_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(modulus: int) -> Column:
    """A number below ``modulus`` that depends on ``doc_id`` alone, to hold documents out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.mark_copies(read(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most pairs of neighbouring words."""
    return near_dedup.group_near_copies(read(spark, folder, "documents"), size=2)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of a document lies in training sequences of 4096 tokens."""
    pieces = packing.pack(read(spark, folder, "documents"), tokenizer_path(), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of documents with near-equal bytes."""
    placed = sharding.assign_shards(read(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labelled documents."""
    docs = read(spark, folder, "documents")
    labels = read(spark, folder, "labels").where(fold(5) != 0).select("doc_id", "toxic")
    scores = toxicity.score(docs, toxicity.train(docs.select("doc_id", "text").join(labels, "doc_id")))
    return scores.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items."""
    index = decontamination.build_index(read(spark, folder, "documents"))
    found = decontamination.find_benchmarks(index, read(spark, folder, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    hit = decontamination.words_hit()
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"), (hit > 0).alias("contaminated"), F.size("near_items").alias("n_near"),
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from about three quarters of the labelled documents."""
    docs = read(spark, folder, "documents")
    model = language_id.train(docs.where(fold(4) != 2), tokenizer_path(PIECES))
    found = language_id.identify(docs, model)
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that an earlier document has."""
    left = repeats.remove_repeats(read(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by the rules for hosts and paths."""
    return url_filter.judge_urls(read(spark, folder, "pages"), URL_RULES)


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id records, and describe what the files hold."""
    files = work_path(spark, "token-records")
    index = records.write_records(read(spark, folder, "documents"), files, tokenizer_path(), end_id=1)
    return records.read_records(index, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's code of four bytes, its error, and the error of all vectors with its label."""
    coded = cut_lineage(vector_codes.compress(read(spark, folder, "embeddings")), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("same")))
    return joined.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", "codebooks_sha256")


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with the same label and nearly the same direction."""
    return near_vectors.link_near_vectors(read(spark, folder, "embeddings"))
