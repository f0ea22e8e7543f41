"""Token registry reader: CSV or Parquet in, one normalised row per address out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import normalize_address
from ledgerlens.schemas import KNOWN_TOKENS

REGISTRY_COLUMNS = ["token_address", "symbol", "name", "decimals", "coingecko_id"]


def token_registry(known_tokens: DataFrame) -> DataFrame:
    """Normalise addresses; when two rows share an address keep the smaller symbol."""
    norm = known_tokens.select(
        normalize_address("token_address").alias("token_address"),
        "symbol",
        "name",
        F.col("decimals").cast("int").alias("decimals"),
        "coingecko_id",
    )
    w = Window.partitionBy("token_address").orderBy(
        F.col("symbol").asc_nulls_last(), F.col("name").asc_nulls_last()
    )
    return (
        norm.withColumn("_r", F.row_number().over(w))
        .filter("_r = 1")
        .drop("_r")
        .select(*REGISTRY_COLUMNS)
    )


def load_token_registry(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a registry file (Parquet, or CSV with a header row) with its declared schema."""
    reader = spark.read.schema(KNOWN_TOKENS)
    if fmt == "csv":
        raw = reader.option("header", True).csv(path)
    else:
        raw = reader.format(fmt).load(path)
    return token_registry(raw)
