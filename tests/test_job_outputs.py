"""Jobs whose result is a written table or a run report: checked by brute force or a round trip."""

import csv
import glob
import math
import os
import tempfile

from ledgerlens.operators import segments
from ledgerlens.plans import analyses, ingest
from ledgerlens.plans.context import Inputs
from ledgerlens.sources.sinks import export_csv

import support

HEAD = 22_339_200


def test_csv_export_round_trip(spark):
    # Made-up rows with the awkward cases: NULLs, an empty string, commas, quotes and a newline.
    rows = [("0xa", "retail", 1.25, 3, None), ("0xb,c", "", None, 0, 0.1), ('0x"d"', "whale\nbig", 2.0, None, 1e-7)]
    schema = "wallet_address string, segment string, rfm_recency double, rfm_frequency bigint, rfm_volume double"
    df = spark.createDataFrame(rows, schema)
    path = tempfile.mkdtemp(prefix="csv-") + "/wallets"
    back = export_csv(df.orderBy("wallet_address"), path)
    # NULL is written as an empty field, like the empty string, and both read back as NULL.
    expected = [tuple(None if v == "" else v for v in r) for r in rows]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(expected, key=str)
    files = sorted(glob.glob(os.path.join(path, "part-*.csv")))
    parsed = []
    for f in files:
        with open(f, newline="") as fh:
            parsed.extend(csv.reader(fh))
    assert parsed[0] == df.columns
    body = [r for r in parsed if r != df.columns]
    assert sorted(r[0] for r in body) == sorted(r[0] for r in rows)
    raw = "".join(open(f).read() for f in files)
    assert '"0xa","retail","1.25","3",""\n' in raw
    assert '"0xb,c","","","0","0.1"' in raw
    assert '"0x""d""","whale\nbig"' in raw


def test_apply_segments_against_brute_force(spark):
    inp = Inputs(spark, support.data_dir("odd"))
    dims = {r.wallet_address: r for r in inp.dim_wallets.collect()}
    feats = segments.rfm_features(analyses.wallet_rfm_frame(inp))
    score = {r.wallet_address: r.f_frequency + r.f_volume - r.f_recency for r in feats.collect()}
    picked = sorted(dims)[::5]
    segs = spark.createDataFrame([(w, "whale") for w in picked], "wallet_address string, segment string")
    out = {r.wallet_address: r for r in segments.apply_segments(inp.dim_wallets, segs, feats).collect()}
    assert set(out) == set(dims)
    for w, r in out.items():
        assert r.segment == ("whale" if w in picked else "retail")
        assert r.total_swaps == dims[w].total_swaps
        want = score.get(w)
        if want is None or (isinstance(want, float) and math.isnan(want)):
            assert r.rfm_score is None or math.isnan(r.rfm_score)
        else:
            assert math.isclose(r.rfm_score, want, rel_tol=1e-12, abs_tol=1e-12)


def test_backfill_equals_one_unlimited_pass(spark):
    base = support.data_dir("odd")
    got = {r.contract_address: r for r in ingest.backfill_to_head(spark, base, head=HEAD).collect()}
    con = support.duck(base)
    starts = dict(con.sql(f"""
        SELECT c.a, coalesce(k.last_block, greatest(0, {HEAD} - 200))
        FROM (SELECT DISTINCT lower(trim(address, ' \t')) a FROM contracts) c
        LEFT JOIN (SELECT lower(trim(contract_address, ' \t')) a, max(last_block) last_block
                   FROM block_checkpoints GROUP BY 1) k USING (a)""").fetchall())
    assert set(got) == set(starts)
    swaps = ingest.ingest_swap_logs(spark, base).select("pool_address", "tx_hash", "log_index", "block_number")
    transfers = ingest.ingest_transfer_logs(spark, base).select("token_address", "tx_hash", "log_index", "block_number")
    accepted = [tuple(r) for r in swaps.collect()] + [tuple(r) for r in transfers.collect()]
    for contract, start in starts.items():
        r = got[contract]
        assert r.start_block == start
        assert r.final_block == max(start, HEAD)
        assert r.passes == (math.ceil((HEAD - start) / 9) if start < HEAD else 0)
        keys = {(tx, li) for a, tx, li, b in accepted if a == contract and start < b <= HEAD}
        assert r.rows_ingested == len(keys)


def test_run_analyses_publishes_every_result(spark):
    base = support.data_dir("odd")
    report = {r.result: r for r in analyses.run_analyses(spark, base).collect()}
    assert set(report) == {"wallet_segments", "volume_anomalies", "token_flows", "protocol_health"}
    for name, r in report.items():
        assert r.published
        assert spark.table(name).count() == r.row_count
    assert report["protocol_health"].row_count == analyses.protocol_health(spark, base).count()
    assert report["token_flows"].row_count == analyses.token_flows(spark, base).count()


def test_snapshot_jobs_remove_their_intermediates(spark):
    out = tempfile.mkdtemp(prefix="outputs-")
    old = spark.conf.get("spark.ledgerlens.output.dir", None)
    spark.conf.set("spark.ledgerlens.output.dir", out)
    try:
        stored = analyses.protocol_health(spark, support.data_dir("odd"))
        assert stored.count() > 0
    finally:
        if old is None:
            spark.conf.unset("spark.ledgerlens.output.dir")
        else:
            spark.conf.set("spark.ledgerlens.output.dir", old)
    leftovers = glob.glob(os.path.join(out, "shared_fact_swaps", "*", "*.parquet"))
    assert leftovers == []
    assert glob.glob(os.path.join(out, "protocol_health", "**", "*.parquet"), recursive=True)
