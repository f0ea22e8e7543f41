"""Small operators on rows built here: touched buckets, column sync, USD fill and the fact fallback."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.functions import to_usd
from ledgerlens.sources import facts_or_raw, read_table

import support

T1 = dt.datetime(2025, 4, 1, 10, 5)
T2 = dt.datetime(2025, 4, 2, 11, 30)
T3 = dt.datetime(2025, 4, 3, 12, 0)


def _facts(spark, rows):
    return spark.createDataFrame(rows, "swap_id string, hour_bucket timestamp, token_address string")


def test_to_usd_fill_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("-2.5"), Decimal("3")), (Decimal("1"), None), (Decimal("1"), Decimal("0")), (None, Decimal("2"))],
        "a decimal(38,18), p decimal(28,12)",
    )
    plain = [r[0] for r in df.select(to_usd("a", "p")).collect()]
    filled = [r[0] for r in df.select(to_usd("a", "p", fill_zero=True)).collect()]
    assert plain == [Decimal("7.500000"), None, Decimal("0E-6"), None]
    assert filled == [Decimal("7.500000"), Decimal("0E-6"), Decimal("0E-6"), Decimal("0E-6")]


def test_facts_or_raw_falls_back_to_raw_shape(spark):
    raw = read_table(spark, support.data_dir("odd"), "raw_swaps")
    missing = os.path.join(tempfile.mkdtemp(prefix="facts-"), "absent")
    out = facts_or_raw(spark, missing, raw)
    assert out.count() == raw.count()
    assert out.filter(F.col("amount_usd").isNull()).count() == 0
    assert {"wallet_address", "token_in_address", "amount_usd", "event_timestamp"} <= set(out.columns)


def test_facts_or_raw_prefers_stored(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="facts-"), "fact_swaps")
    stored = spark.createDataFrame([("s1", "w", Decimal("1.000000"))], "swap_id string, wallet_address string, amount_usd decimal(28,6)")
    stored.write.parquet(path)
    raw = read_table(spark, support.data_dir("odd"), "raw_swaps")
    assert facts_or_raw(spark, path, raw).columns == ["swap_id", "wallet_address", "amount_usd"]


def test_swap_pricing_fill_zero_only_touches_unpriced(spark):
    from ledgerlens.operators import ingest
    from ledgerlens.plans.context import Inputs

    inp = Inputs(spark, support.data_dir("odd"))
    routed = ingest.route_logs(inp.table("chain_logs"), inp.table("contracts"))
    decoded = ingest.decode_logs(ingest.attach_block_time(routed, inp.table("chain_blocks")))
    args = (decoded, inp.table("pools"), inp.registry, inp.table("price_quotes"))
    plain = {(r.tx_hash, r.log_index): r.usd_value for r in ingest.swaps_from_logs(*args).collect()}
    filled = {(r.tx_hash, r.log_index): r.usd_value for r in ingest.swaps_from_logs(*args, fill_zero=True).collect()}
    assert plain.keys() == filled.keys()
    assert any(v is None for v in plain.values())
    for k, v in plain.items():
        assert filled[k] == (Decimal(0) if v is None else v)
