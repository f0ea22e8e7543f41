"""Writers for result tables.

Each writer returns the table read back from storage, so callers continue from
what was actually written and the lineage of the computation is cut there.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerlens.sources.versions import write_version


def read_back(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at `path`. An empty one may have no file to tell its columns; then `schema` does."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.read.schema(schema).parquet(path)


def replace_snapshot(df: DataFrame, path: str, skip_empty: bool = False, by: str | None = None) -> tuple[DataFrame, bool]:
    """Replace the table at `path` in full with `df`, as its next version (stored by column `by`, if given).

    An empty result still replaces old rows, unless `skip_empty` is set, in
    which case nothing is written. Returns (table as stored, written?).
    """
    if skip_empty and df.isEmpty():
        return df, False
    return write_version(df, path, by), True


def write_partitioned(df: DataFrame, path: str, by: str = "event_date") -> DataFrame:
    """Write `df` partitioned by `by`, replacing the whole table.

    Rows are first clustered on the partition column with a rebalance, so
    each task writes few files per partition instead of one per (task, date)
    pair; adaptive execution splits a partition value that is too large for
    one task (a burst day) into several, so no date lands in a single task.
    """
    spark = df.sparkSession
    df.hint("rebalance", by).write.mode("overwrite").partitionBy(by).parquet(path)
    return read_back(spark, path, df.schema)


def overwrite_partitions(df: DataFrame, path: str, by: str = "event_date") -> DataFrame:
    """Overwrite only the partitions of `by` present in `df`; others are kept.

    Dynamic partition overwrite is set on the writer, whatever the session says.
    """
    spark = df.sparkSession
    df.hint("rebalance", by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        by
    ).parquet(path)
    return read_back(spark, path, df.schema)


def empty_partitions(df: DataFrame, path: str, values: list, by: str) -> None:
    """Leave the partitions `values` of the table at `path` without rows; `df` gives the columns.

    A dynamic overwrite only replaces partitions it has rows for.
    """
    nothing = df.drop(by).limit(0)
    for value in values:
        nothing.write.mode("overwrite").parquet(f"{path}/{by}={value}")


def export_csv(df: DataFrame, path: str, columns: list[str] | None = None) -> DataFrame:
    """Write a CSV folder with a header row; NULL is an empty field and text is quoted.

    Quotes inside text are doubled (RFC 4180) and text may span lines, so any
    spreadsheet reads it back. Returns the rows written, read back with the
    same schema and options.
    """
    out = df.select(*columns) if columns else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("quoteAll", True)
        .option("escape", '"')
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )
    spark = df.sparkSession
    return (
        spark.read.schema(out.schema)
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("escape", '"')
        .option("multiLine", True)
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


BLOCKS_PER_BUCKET = 100_000
BUCKET_COLUMN = "block_bucket"


def append_new_events(batch: DataFrame, path: str, key=("tx_hash", "log_index"),
                      loaded_at=None, block_column: str = "block_number",
                      blocks_per_bucket: int = BLOCKS_PER_BUCKET) -> DataFrame:
    """Idempotent append: only keys not yet in the table at `path` are written.

    The first write of a key wins, so replaying a batch adds nothing. New
    rows get an increasing `id` after the table's largest and `created_at`
    = loaded_at. Returns the rows this call appended.

    The table is partitioned by `block_bucket` (block number div
    `blocks_per_bucket`; -1 without a block). A key belongs to one log and so
    to one block, so the check for existing keys reads only the buckets the
    batch touches. The largest id so far is kept in a side table with one row
    per append, so no append scans the table's ids.
    """
    from ledgerlens.sources.storage import path_exists

    spark = batch.sparkSession
    key = list(key)
    ids_path = path.rstrip("/") + "_ids"
    bucket = F.lit(-1).cast("bigint")
    if block_column in batch.columns:
        bucket = F.coalesce(F.floor(F.col(block_column) / F.lit(blocks_per_bucket)), bucket).cast("bigint")
    new = batch.dropDuplicates(key).withColumn(BUCKET_COLUMN, bucket)
    start = 0
    if path_exists(spark, path):
        # The distinct buckets of one batch: at most one per 100,000 blocks it spans.
        buckets = [r[0] for r in new.select(BUCKET_COLUMN).distinct().collect()]
        # Read with the key schema: a table created by an empty first append has no files yet.
        key_schema = StructType([new.schema[k] for k in key] + [StructField(BUCKET_COLUMN, LongType())])
        existing = spark.read.schema(key_schema).parquet(path).filter(F.col(BUCKET_COLUMN).isin(buckets))
        new = new.join(existing.select(*key), key, "left_anti")
    if path_exists(spark, ids_path):
        top = spark.read.parquet(ids_path).agg(F.max("max_id")).first()[0]
        start = 0 if top is None else int(top) + 1
    stamp = F.current_timestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp")
    rows = new.select(
        (F.monotonically_increasing_id() + F.lit(start)).alias("id"), *new.columns
    ).withColumn("created_at", stamp)
    # Materialise once so the rows written and the rows returned are the same.
    rows = rows.checkpoint(eager=True)
    top = rows.agg(F.max("id")).first()[0]
    if top is not None:
        # Reserve the ids before writing the rows: a job lost in between leaves a
        # gap in the ids, never a reused one, and its replay appends the rows again.
        spark.createDataFrame([(int(top),)], "max_id bigint").write.mode("append").parquet(ids_path)
    # An empty append still creates the table folder; readers give the schema.
    rows.write.mode("append").partitionBy(BUCKET_COLUMN).parquet(path)
    return rows.drop(BUCKET_COLUMN)
