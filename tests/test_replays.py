"""Replays and restarts change nothing: streams, idempotent appends and merges."""

import tempfile

from pyspark.sql import functions as F
from ledgerlens.plans import ingest, streams
from ledgerlens.sources.sinks import append_new_events

import support


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_hourly_stream_restart(spark):
    base = support.data_dir("odd")
    folder = tempfile.mkdtemp(prefix="hourly-stream-")
    first = _rows(streams.stream_hourly_volume(spark, base, folder))
    again = _rows(streams.stream_hourly_volume(spark, base, folder))
    assert first == again and len(first) > 0


def test_ingest_stream_restart_matches_batch(spark):
    base = support.data_dir("odd")
    folder = tempfile.mkdtemp(prefix="ingest-stream-")
    first = streams.stream_ingest_logs(spark, base, folder)
    keys = _rows(first.select("tx_hash", "log_index"))
    assert len(keys) == len(set(keys))
    again = streams.stream_ingest_logs(spark, base, folder)
    assert _rows(again) == _rows(first)
    batch = _rows(ingest.ingest_swap_logs(spark, base).select("tx_hash", "log_index").unionByName(
        ingest.ingest_transfer_logs(spark, base).select("tx_hash", "log_index")))
    assert keys == batch


def test_append_is_idempotent(spark):
    path = tempfile.mkdtemp(prefix="append-") + "/raw"
    batch = spark.createDataFrame([("0xa", 1, 1.0), ("0xa", 1, 1.0), ("0xb", 2, 2.0)],
                                  "tx_hash string, log_index int, v double")
    assert append_new_events(batch, path).count() == 2
    later = spark.createDataFrame([("0xa", 1, 9.0), ("0xc", 3, 3.0)], "tx_hash string, log_index int, v double")
    assert _rows(append_new_events(later, path).select("tx_hash", "v")) == [("0xc", 3.0)]
    stored = {r.tx_hash: r.v for r in spark.read.parquet(path).collect()}
    assert stored == {"0xa": 1.0, "0xb": 2.0, "0xc": 3.0}  # the first write of a key wins


def _land_in_parts(spark, src_base, parts, by="id"):
    """A copy of the tables whose raw_swaps arrives as `parts` files, split on column `by`."""
    import os
    import shutil

    base = tempfile.mkdtemp(prefix="landed-")
    for f in os.listdir(src_base):
        if f.endswith(".parquet") and f != "raw_swaps.parquet":
            os.symlink(os.path.join(src_base, f), os.path.join(base, f))
    raw = spark.read.parquet(os.path.join(src_base, "raw_swaps.parquet"))
    order = F.unix_micros(by) if by == "event_timestamp" else F.col(by)
    raw = raw.withColumn("_order", order)
    cuts = raw.approxQuantile("_order", [i / parts for i in range(1, parts)], 0.0)
    bounds = [None, *cuts, None]
    staging_dir = tempfile.mkdtemp(prefix="parts-")
    files = []
    for i in range(parts):
        part = raw
        if bounds[i] is not None:
            part = part.filter(F.col("_order") > bounds[i])
        if bounds[i + 1] is not None:
            part = part.filter(F.col("_order") <= bounds[i + 1])
        part = part.drop("_order")
        out = os.path.join(staging_dir, str(i))
        part.coalesce(1).write.parquet(out)
        files.append(next(os.path.join(out, f) for f in os.listdir(out) if f.endswith(".parquet")))
    target = os.path.join(base, "raw_swaps.parquet")
    os.makedirs(target)

    def land(i):
        dest = os.path.join(target, f"part-{i:03d}.parquet")
        shutil.copy(files[i], dest)
        # The file source takes files in modification-time order; make it the landing order.
        stamp = 1_700_000_000 + 60 * i
        os.utime(dest, (stamp, stamp))

    return base, land


def test_hourly_stream_drops_only_rows_behind_lateness(spark):
    from ledgerlens.streaming import hourly

    base, land = _land_in_parts(spark, support.data_dir("odd"), 2)
    folder = tempfile.mkdtemp(prefix="hourly-late-")
    land(0)
    land(1)
    week = 7 * 86400
    hourly.stream_hourly_volume(spark, base, folder, week, max_files_per_trigger=1).awaitTermination()
    facts = spark.read.parquet(f"{folder}/fact_swaps")
    first_mark = facts.filter("batch_id = 0").agg(F.max("event_timestamp")).first()[0]
    late = facts.filter((F.col("batch_id") == 1) & (F.unix_seconds("event_timestamp") < F.unix_seconds(F.lit(first_mark)) - week))
    assert late.count() == 0
    staged_second = facts.filter("batch_id = 1").count()
    assert staged_second > 0


def test_empty_first_append_creates_a_readable_table(spark):
    path = tempfile.mkdtemp(prefix="append-empty-") + "/raw"
    schema = "tx_hash string, log_index int, block_number bigint, v double"
    assert append_new_events(spark.createDataFrame([], schema), path).count() == 0
    later = spark.createDataFrame([("0xa", 1, 150_000, 1.0), ("0xb", 2, 5, 2.0)], schema)
    assert append_new_events(later, path).count() == 2
    assert append_new_events(later, path).count() == 0
    stored = spark.read.parquet(path)
    assert sorted(r.block_bucket for r in stored.collect()) == [0, 1]
    assert stored.select("id").distinct().count() == 2
