"""What ingest, merges and refreshes leave in their stored tables."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import segments
from ledgerlens.plans import ingest
from ledgerlens.plans.context import Inputs

EARLY = "2020-01-01 00:00:00"


def test_swap_ingest_moves_only_swap_checkpoints_and_never_back(spark, sf_dir):
    run, _ = ingest._ingest_all(spark, sf_dir, ("Swap",))
    contracts = Inputs(spark, sf_dir).table("contracts")
    kind = {r[0]: r[1] for r in contracts.select(F.lower(F.trim("address")), "event_name").collect()}
    old = {r[0]: r[1] for r in Inputs(spark, sf_dir).table("block_checkpoints").select(F.lower(F.trim("contract_address")), "last_block").collect()}
    new = {r.contract_address: r.last_block for r in run.checkpoints().collect()}
    assert all(new[c] >= n for c, n in old.items())
    assert all(new[c] == old.get(c) for c in new if kind.get(c) == "Transfer")


def test_every_swap_log_is_stored_or_rejected(spark, sf_dir):
    inp = Inputs(spark, sf_dir)
    run = ingest.IngestRun(inp, inp.run_folder("ingest"))
    decoded = run.decode(inp.table("chain_logs"))
    out = run.write(decoded, ("Swap",))
    swaps = decoded.filter("event_name = 'Swap'")
    senderless = swaps.filter("reason IS NULL AND _t1 IS NULL").count()
    assert out["swaps"].count() + out["rejects"].count() + senderless == swaps.count()


def test_wallets_without_a_usable_volume_keep_a_row(spark):
    rows = [(str(i), float(i % 4), float(i % 3), float(i)) for i in range(12)] + [("odd", 0.0, 0.0, float("nan"))]
    features = spark.createDataFrame(rows, "wallet_address string, f_recency double, f_frequency double, f_volume double")
    got = {r.wallet_address: r.cluster_id for r in segments.cluster_wallets(features).collect()}
    assert len(got) == 13 and got["odd"] is None and all(v is not None for k, v in got.items() if k != "odd")


def test_logs_are_labelled_one_by_one(spark):
    # Contracts and logs made up for this test.
    contracts = spark.createDataFrame(
        [(" 0xAB", "Swap", "0x1"), ("0xab", "Transfer", "0x1"), ("0xcd", "Transfer", "0x2")],
        "address string, event_name string, topic0 string",
    )
    logs = spark.createDataFrame(
        [(1, "t", 0, a, t, "0x") for a, t in [("0xaB", ["0X1"]), ("0xab", ["0x1"]), ("0xcd", ["0x2", "z"]), ("0xcd", ["0x1"]), ("0xef", ["0x1"]), ("0xab", []), ("0xab", [None])]],
        "block_number bigint, tx_hash string, log_index int, address string, topics array<string>, data string",
    )
    from ledgerlens.operators.ingest import label_logs

    routes = sorted(r.route for r in label_logs(logs, contracts).collect())
    assert routes == ["Swap", "Swap", "Transfer"] + ["unrouted"] * 4
