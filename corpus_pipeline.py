"""Clean a text corpus and pack it for training, stage by stage.

Each stage is written as Parquet and read back before the next one, so a lost
executor never sends the run back to its start. Intermediate tables are deleted as soon
as the stage that needs them is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import session
from ledgerlens.llm.decontaminate import benchmark_hits
from ledgerlens.llm.line_dedup import drop_repeated_lines
from ledgerlens.llm.near_duplicates import near_duplicate_groups
from ledgerlens.llm.packing import cut_pieces, default_ranks_file, pack
from ledgerlens.llm.quality import rate_quality
from ledgerlens.llm.stages import discarding
from ledgerlens.sources.storage import remove_scratch


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules. Each row is judged by its text; those without words go."""
    rated = rate_quality(docs.withColumnRenamed("quality", "_own_quality")).filter("quality.kept")
    return rated.drop("quality").withColumnRenamed("_own_quality", "quality").select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated lines; those with no word left go."""
    left = drop_repeated_lines(docs.withColumnRenamed("lines_removed", "_own_lines_removed"))
    left = left.drop("lines_removed").withColumnRenamed("_own_lines_removed", "lines_removed")
    left = left.filter(F.col("text").rlike("[^ \t\n\x0b\f\r]"))
    return left.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates.

    Rows that share an id are one document, so they stay or go together. Rows without an id stay.
    """
    others = near_duplicate_groups(docs).filter("component_id <> doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage. Each is judged by its text, whatever its id."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    keyed = docs.withColumn("_text_key", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)))
    leaks = benchmark_hits(keyed, benchmark, doc="_text_key").filter("n_hit > 0").select("_text_key")
    return keyed.join(leaks, "_text_key", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document's token pieces in training sequences."""
    return pack(cut_pieces(docs, default_ranks_file()))


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", drop_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", drop_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in `sf_dir`."""
    session.configure(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = session.run_folder(spark, "corpus_pipeline")
    for i, (_, stage) in enumerate(STAGES):
        with discarding(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
        if i:
            remove_scratch(spark, f"{folder}/{i - 1}")
    return docs
