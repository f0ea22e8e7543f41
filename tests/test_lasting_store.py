"""Jobs that are called again and again on one folder of tables."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import analyses, ingest
from ledgerlens.schemas import TABLES
from ledgerlens.sources import replace_snapshot, versions

LOG_TABLES = ("chain_blocks", "contracts", "pools", "known_tokens", "price_quotes", "address_labels", "block_checkpoints")


def rows(df):
    return sorted(map(str, df.collect()))


def landed(spark, source, folder, **changed):
    """A folder with the log tables of another one, some of them changed."""
    for name in (*LOG_TABLES, "chain_logs"):
        df = spark.read.schema(TABLES[name]).parquet(f"{source}/{name}.parquet")
        changed.get(name, lambda x: x)(df).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_the_last_complete_version_is_current(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")
    assert versions.read_current(spark, path) is None
    replace_snapshot(spark.range(3), path)
    replace_snapshot(versions.read_current(spark, path).filter("id > 0"), path)  # reads what it replaces
    assert versions.read_current(spark, path).count() == 2

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(versions, "create_marker", stop)
    with pytest.raises(KeyboardInterrupt):
        replace_snapshot(spark.range(9), path)
    assert versions.read_current(spark, path).count() == 2
    monkeypatch.undo()
    _, written = replace_snapshot(spark.range(0), path, skip_empty=True)
    assert not written and versions.read_current(spark, path).count() == 2
    replace_snapshot(spark.range(0), path)
    assert versions.read_current(spark, path).count() == 0


def test_prices_are_merged_in_any_order(spark, sf_dir, tmp_path):
    quotes = spark.read.schema(TABLES["price_quotes"]).parquet(f"{sf_dir}/price_quotes.parquet")
    late = F.coalesce(F.col("fetched_at") > "2025-04-01", F.lit(False))
    for name, part in (("new", late), ("old", ~late)):
        quotes.filter(part).write.parquet(str(tmp_path / name / "price_quotes.parquet"))
    want = rows(ingest.upsert_latest_prices(spark, sf_dir))
    for i, order in enumerate((("old", "new"), ("new", "old"))):
        for name in order:
            got = ingest.upsert_latest_prices(spark, str(tmp_path / name), store=str(tmp_path / f"store{i}"))
        assert rows(got) == want


def test_a_stopped_backfill_resumes(spark, sf_dir, tmp_path, monkeypatch):
    whole = {r.contract_address: r for r in ingest.backfill_to_head(spark, sf_dir).collect()}
    store, step = str(tmp_path / "store"), ingest.IngestRun.advance_checkpoints
    spread = max(ingest.HEAD_BLOCK - r.start_block for r in whole.values())
    batch = spread // 18 + 1  # two batches
    done = []

    def once(run, ranges):
        if done:
            raise KeyboardInterrupt
        done.append(1)
        return step(run, ranges)

    monkeypatch.setattr(ingest.IngestRun, "advance_checkpoints", once)
    with pytest.raises(KeyboardInterrupt):
        ingest.backfill_to_head(spark, sf_dir, passes_per_batch=batch, store=store)
    monkeypatch.undo()
    rest = ingest.backfill_to_head(spark, sf_dir, passes_per_batch=batch, store=store).collect()
    assert all(r.start_block == min(whole[r.contract_address].start_block + 9 * batch, r.final_block) for r in rest)
    stored = spark.read.parquet(f"{store}/raw_events")
    assert stored.count() == stored.select("tx_hash", "log_index").distinct().count() == sum(r.rows_ingested for r in whole.values())


def test_health_pages_read_the_published_table(spark, sf_dir, tmp_path):
    store = str(tmp_path)
    analyses.protocol_health(spark, sf_dir, store=store)
    assert rows(analyses.list_protocol_health(spark, sf_dir, store=store)) == rows(analyses.list_protocol_health(spark, sf_dir))
    plan = analyses.health_trend(spark, "no such folder", store=store)
    assert plan.count() > 0
