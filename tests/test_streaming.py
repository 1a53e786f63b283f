"""The streaming refresh equals the batch merge, across a stop and a restart."""

import datetime as dt
import tempfile

import factories as fx
from pyspark.sql import functions as F

from helpers import assert_frames_match
from tickerlake.operators import history as h
from tickerlake.sources import store
from tickerlake.streaming.refresh_stream import stream_refresh_history


def _land(spark, df, landing, tag):
    # Write one round of responses, then move its files into the landing folder.
    import os
    import shutil

    stage = f"{landing}-stage-{tag}"
    df.repartition(3, "batch_seq").write.parquet(stage)
    os.makedirs(landing, exist_ok=True)
    for name in os.listdir(stage):
        if name.endswith(".parquet"):
            shutil.move(f"{stage}/{name}", f"{landing}/{tag}-{name}")


def test_stream_with_restart_equals_batch_merge(spark, sf001):
    work = tempfile.mkdtemp(prefix="tl-stream-")
    stored = spark.read.parquet(f"{sf001}/stored_bars.parquet")
    qd = spark.read.parquet(f"{sf001}/quote_deliveries.parquet")
    cut = qd.agg(F.percentile_approx("batch_seq", 0.5)).first()[0]
    landing = f"{work}/landing"
    _land(spark, qd.where(F.col("batch_seq") <= cut), landing, "a")
    args = (spark, landing, f"{work}/store", f"{work}/checkpoint", stored)
    first = stream_refresh_history(*args, max_files_per_trigger=1)
    _land(spark, qd.where(F.col("batch_seq") > cut), landing, "b")
    second = stream_refresh_history(*args, max_files_per_trigger=2)
    again = stream_refresh_history(*args)
    want = h.dedupe_bars(stored, qd).toPandas()
    assert first.count() <= len(want)
    assert_frames_match(second.toPandas(), want, ["ticker", "date"], rel=0)
    assert_frames_match(again.toPandas(), want, ["ticker", "date"], rel=0)


def test_replayed_batch_changes_nothing(spark, sf001):
    from tickerlake.streaming.refresh_stream import fold_batch, initial_store

    work = tempfile.mkdtemp(prefix="tl-replay-")
    stored = spark.read.parquet(f"{sf001}/stored_bars.parquet")
    qd = spark.read.parquet(f"{sf001}/quote_deliveries.parquet")
    initial_store(stored, spark, f"{work}/store")
    fold_batch(qd, 0, f"{work}/store", "a")
    once = store.read_latest(spark, f"{work}/store").toPandas()
    fold_batch(qd, 0, f"{work}/store", "a")
    assert store.version_numbers(spark, f"{work}/store") == [0, 1]
    fold_batch(qd, 1, f"{work}/store", "a")
    twice = store.read_latest(spark, f"{work}/store").toPandas()
    assert_frames_match(twice, once, ["ticker", "date"], rel=0)


def test_new_checkpoint_continues_an_existing_store(spark):
    work = tempfile.mkdtemp(prefix="tl-again-")
    store_path = f"{work}/store"
    # The store comes from a batch refresh, which keeps no ranks.
    store.write_version(fx.bars(spark, "A", [1.0, 2.0]), store_path)
    for n, closes in enumerate(([5.0], [6.0, 7.0])):
        fx.quotes(spark, "A", closes, start=dt.date(2000, 1, 4), batch=n + 1).write.parquet(f"{work}/landing{n}")
        found = stream_refresh_history(spark, f"{work}/landing{n}", store_path, f"{work}/checkpoint{n}")
    assert [(r.date.day, r.close) for r in found.orderBy("date").collect()] == [(3, 1.0), (4, 6.0), (5, 7.0)]


def test_first_run_needs_no_stored_history(spark):
    work = tempfile.mkdtemp(prefix="tl-first-")
    fx.quotes(spark, "A", [5.0]).write.parquet(f"{work}/landing")
    found = stream_refresh_history(spark, f"{work}/landing", f"{work}/store", f"{work}/checkpoint")
    assert [r.close for r in found.collect()] == [5.0]


def test_batch_rewrites_only_the_buckets_it_touches(spark):
    from tickerlake.streaming.refresh_stream import fold_batch

    path = tempfile.mkdtemp(prefix="tl-buckets-")
    names = [f"T{i}" for i in range(30)]
    bars = fx.bars(spark, "T0", [1.0, 2.0]).drop("ticker").crossJoin(spark.createDataFrame([(n,) for n in names], "ticker string"))
    before = store.write_version(bars, path, buckets=8)
    fold_batch(fx.quotes(spark, "T3", [5.0], start=dt.date(2000, 1, 4)), 0, path, "a")
    after = store.latest_version(spark, path)
    changed = [b for b in after.folders if after.folders[b] != before.folders.get(b)]
    assert len(before.folders) > 4 and len(changed) == 1
    one = store.read_latest(spark, path, "T3")
    assert sorted(r.close for r in one.collect()) == [1.0, 5.0]
    assert {f.split(f"{path}/")[1].rsplit("/", 1)[0] for f in one.inputFiles()} == {after.folders[changed[0]]}
    assert store.read_latest(spark, path).count() == 60
    assert store.read_latest(spark, path, "unknown").count() == 0
