"""Physical plans keep the properties the jobs rely on at scale: filters reach the Parquet scans,
aggregates combine before their shuffle, and no join pairs every row with every row."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import ingest, ranking
from ledgerlens.plans import analyses
from ledgerlens.plans import ingest as ingest_jobs
from ledgerlens.plans.context import Inputs

import support


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def inp(spark):
    # Print scan metadata (pushed filters, read schema) in full.
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield Inputs(spark, support.data_dir("sf0.01"))
    spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_rfm_time_filter_reaches_the_scan(inp):
    plan = _plan(analyses.wallet_rfm_frame(inp))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "raw_swaps" in line)
    assert "GreaterThanOrEqual(event_timestamp" in scan
    assert "ReadSchema: struct<sender_address:string,usd_value:decimal(28,6),event_timestamp:timestamp>" in scan


def test_log_block_bounds_reach_the_scan(inp):
    ranges = inp.spark.createDataFrame([("0xabc", 22_339_100, 22_339_109)], "contract_address string, from_block long, to_block long")
    plan = _plan(ingest.logs_in_ranges(inp.table("chain_logs"), ranges, (22_339_100, 22_339_109)))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "chain_logs" in line]
    assert scans and all("GreaterThan(block_number,22339100)" in s and "LessThanOrEqual(block_number,22339109)" in s
                         for s in scans)


def test_log_data_is_checked_once(inp):
    assert _plan(ingest_jobs.ingest_rejects(inp.spark, inp.base_dir)).count("RLIKE") == 1


def test_ranks_read_their_input_once(inp):
    swaps = inp.table("raw_swaps").select(F.to_date("event_timestamp").alias("day"), "usd_value")
    median = ranking.exact_median(swaps, ["day"], "usd_value")
    median.collect()
    run = _plan(median).split("== Initial Plan ==")[0]
    assert run.count("FileScan parquet") == 1


def test_analyses_share_only_the_facts_they_read(spark):
    inp = Inputs(spark, support.data_dir("odd"))
    analyses.protocol_health_frame(inp)
    assert inp.fact_swaps.columns == ["event_timestamp", "wallet_address", "token_in_address", "amount_usd"]
