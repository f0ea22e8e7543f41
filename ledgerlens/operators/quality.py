"""Data tests. Each returns the violating rows, so an empty result is a pass."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import ts_lit

ACCEPTED_SEGMENTS = ("whale", "active_trader", "retail", "bot")


def check_unique(df: DataFrame, column: str, table: str) -> DataFrame:
    """Non-null key values that occur more than once, with their count."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(F.lit(table).alias("table_name"), "key_value", "occurrences")
    )


def check_not_null(df: DataFrame, columns: list[str], table: str) -> DataFrame:
    """One row per column with NULLs, with the number of NULL rows; one scan per table."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = counts.selectExpr(f"stack({len(columns)}, {stack}) AS (column_name, null_rows)")
    return long.filter(F.col("null_rows") > 0).select(
        F.lit(table).alias("table_name"), "column_name", F.col("null_rows").cast("bigint").alias("null_rows")
    )


def check_accepted_values(df: DataFrame, column: str, values, key: str) -> DataFrame:
    """Rows whose value is not NULL and not exactly one of `values`."""
    return df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*values)).select(key, column)


def check_no_future(df: DataFrame, as_of, key: str = "swap_id") -> DataFrame:
    return df.filter(F.col("event_timestamp") > ts_lit(as_of)).select(key, "event_timestamp")


def check_non_negative(df: DataFrame, column: str = "amount_usd", key: str = "swap_id") -> DataFrame:
    return df.filter(F.col(column) < 0).select(key, column)


def check_relationships(child: DataFrame, parent: DataFrame, key: str = "wallet_address") -> DataFrame:
    """Distinct non-null child keys missing from the parent, with their child row count."""
    missing = child.filter(F.col(key).isNotNull()).join(parent.select(key), key, "left_anti")
    return missing.groupBy(key).agg(F.count(F.lit(1)).alias("swaps"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def source_freshness(tables: dict[str, DataFrame], as_of, warn_hours: float = 1,
                     error_hours: dict[str, float] | None = None) -> DataFrame:
    """Status per table from the age of max(created_at): error beyond its error limit
    (raw_events: 6 h), else warn beyond `warn_hours`, else pass; empty is error."""
    from ledgerlens.functions import whole_seconds_between

    error_hours = {"raw_events": 6} if error_hours is None else error_hours
    frames = []
    for name, df in tables.items():
        latest = df.agg(F.max("created_at").alias("latest_loaded"))
        age = whole_seconds_between(F.col("latest_loaded"), ts_lit(as_of))
        err = error_hours.get(name)
        status = F.when(F.col("latest_loaded").isNull(), "error")
        if err is not None:
            status = status.when(F.col("age_seconds") > err * 3600, "error")
        status = status.when(F.col("age_seconds") > warn_hours * 3600, "warn").otherwise("pass")
        frames.append(
            latest.select(F.lit(name).alias("source_table"), "latest_loaded", age.alias("age_seconds"))
            .withColumn("status", status)
        )
    return union_all(frames)
