"""Named text jobs over the tables in one folder: function of (spark, folder) to DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.decontaminate import benchmark_hits
from ledgerlens.llm.licenses import scan_licenses
from ledgerlens.llm.likelihood import score_texts
from ledgerlens.llm.line_dedup import drop_repeated_lines
from ledgerlens.llm.near_duplicates import near_duplicate_groups
from ledgerlens.llm.packing import cut_pieces, default_ranks_file, pack
from ledgerlens.llm.quality import rate_quality
from ledgerlens.llm.repeats import drop_repeated_passages
from ledgerlens.llm.sharding import shard_rows
from ledgerlens.llm.toxicity import score, train
from ledgerlens.llm.whitening import whiten


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items."""
    hits = benchmark_hits(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the lines that an earlier line repeats or nearly repeats."""
    return drop_repeated_lines(_table(spark, base_dir, "documents")).select("doc_id", "lines_removed", "text")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document's token pieces in training sequences of 1024 tokens."""
    return pack(cut_pieces(_table(spark, base_dir, "documents"), default_ranks_file()))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicate_groups(_table(spark, base_dir, "documents"))


def shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents dealt into 24 shards of near equal bytes."""
    return shard_rows(_table(spark, base_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has."""
    cleaned = drop_repeated_passages(_table(spark, base_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", "kept_sha256")


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that each document names."""
    return scan_licenses(_table(spark, base_dir, "documents")).select("doc_id", "licenses")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    return rate_quality(_table(spark, base_dir, "documents")).select("doc_id", "quality.*")


def _held_out(doc: Column, part: int = 0) -> Column:
    """One document in five never teaches the model, so that it can be tested on it."""
    return F.crc32(doc.cast("string").cast("binary")) % 5 == part


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for each document, learnt from the labels that are not held out."""
    documents, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    scores = score(documents, train(documents, labels.filter(~_held_out(F.col("doc_id")))))
    return scores.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def text_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log probability of each document, learnt from those that are not held out."""
    held_out = _held_out(F.col("doc_id"), 1)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scores = score_texts(_table(spark, base_dir, "documents"), vocabulary, ~held_out, F.col("lang"))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each embedding's coordinates along the 16 leading components, of unit variance; one row for each."""
    rows = whiten(_table(spark, base_dir, "embeddings").select("vec_id", "embedding"), origin=1_000_000)
    rows = rows.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        F.expr("try_cast(deviation AS bigint)").alias("deviation"),
        "c.whitened",
        "c.explained",
        "identity_error",
    )
