"""Sync batches, upserts, skew-safe numbering and streaming restarts against brute force."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from covermark.operators.grouping import dense_rank_rows, latest_per_key, number_rows
from covermark.plans import sync
from covermark.sources.store import scratch_path

ROWS = "id long, v string, updated_at timestamp_ntz"


def _ts(i: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=i)


def test_nth_smallest_matches_sort(spark):
    rnd = random.Random(7)
    values = [rnd.randrange(0, 300) for _ in range(5000)]
    df = spark.createDataFrame([(i, "x", _ts(v)) for i, v in enumerate(values)], ROWS)
    ordered = sorted(values)
    for n in (1, 17, 2500, 4999, 5000):
        assert sync.nth_smallest(df, "updated_at", n) == _ts(ordered[n - 1])
    assert sync.nth_smallest(df, "updated_at", 5001) is None


def test_extract_keeps_ties_and_skips_watermark(spark):
    rows = [(1, "a", _ts(1)), (2, "b", _ts(2)), (3, "c", _ts(2)), (4, "d", _ts(3)), (4, "d", _ts(3))]
    src = spark.createDataFrame(rows, ROWS)
    batch = sync.incremental_extract(src, "updated_at", _ts(1), 1)
    assert sorted(r.id for r in batch.collect()) == [2, 3]
    assert sync.incremental_extract(src, "updated_at", None, None).count() == 5


def test_merge_upsert_strictly_newer(spark):
    target = spark.createDataFrame([(1, "old", _ts(5)), (2, "keep", _ts(5))], ROWS)
    staged = spark.createDataFrame([(1, "new", _ts(6)), (2, "same", _ts(5)), (3, "ins", _ts(1)), (3, "ins2", _ts(2))], ROWS)
    out = {r.id: r.v for r in sync.merge_upsert(target, staged, ["id"], "updated_at").collect()}
    assert out == {1: "new", 2: "keep", 3: "ins2"}


def test_sync_until_current_converges(spark):
    rows = [(i % 40, f"v{i}", _ts(i)) for i in range(120)]
    src = spark.createDataFrame(rows, ROWS)
    job = sync.IncrementalSync(spark, src, scratch_path(spark, "sync"), sync.SyncSpec(("id",), "updated_at", 25))
    assert job.run_until_current() > 1
    final = {r.id: r.v for r in job.read().collect()}
    assert final == {i: f"v{i + 80}" for i in range(40)}
    assert job.run_once() == 0


def test_many_small_batches_read_and_rewrite_little(spark, monkeypatch):
    """Runs read only the ranges around their batch, and the stored table is not rewritten for every few of them."""
    monkeypatch.setattr(sync, "LEAST_RANGE_ROWS", 10)
    read, extract = [], sync.incremental_extract
    monkeypatch.setattr(sync, "incremental_extract", lambda df, *rest: read.append((df.count(), rest[-1])) or extract(df, *rest))
    path = scratch_path(spark, "sync")
    old = spark.createDataFrame([(i, "old", _ts(-1)) for i in range(500)], ROWS)
    sync.KeyedTable(spark, path, ["id"], "updated_at").create(old, _ts(-1))
    # Ties of three rows, and ids that come again later.
    src = spark.createDataFrame([(i % 150, f"v{i}", _ts(i // 3)) for i in range(240)], ROWS)
    job = sync.IncrementalSync(spark, src, path, sync.SyncSpec(("id",), "updated_at", 20, max_deltas=3))
    assert job.run_until_current() == 12
    assert max(rows for rows, limit in read if limit) <= 90
    log = job.table.log().collect()
    assert [e.run for e in log if e.kind == "base"] == [0] and job.table.deltas() <= 3
    assert sum(e.rows for e in log if e.kind == "delta") <= 4 * 252
    expected = {i: "old" for i in range(500)} | {i % 150: f"v{i}" for i in range(240)}
    assert {r.id: r.v for r in job.read().collect()} == expected and job.read().count() == 500


def test_numbering_matches_window_with_hot_group(spark):
    rnd = random.Random(3)
    rows = [(0 if rnd.random() < 0.4 else rnd.randrange(1, 50), rnd.randrange(0, 30), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g long, o long, k long")
    numbered = number_rows(df, ["g"], ["o", "k"], "n", partitions=7)
    expected = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("o", "k")))
    assert numbered.select("g", "o", "k", "n").exceptAll(expected).count() == 0
    ranked = dense_rank_rows(df, ["g"], ["o"], "r")
    expected_rank = df.withColumn("r", F.dense_rank().over(Window.partitionBy("g").orderBy("o")))
    assert ranked.select("g", "o", "k", "r").exceptAll(expected_rank.select("g", "o", "k", "r")).count() == 0


def test_latest_per_key_null_order(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, 3, "b"), (2, 1, "c")], "k long, o int, v string")
    out = {r.k: r.v for r in latest_per_key(df, ["k"], [F.col("o").isNull(), F.col("o")]).collect()}
    assert out == {1: "a", 2: "c"}


def test_split_hot_join_matches_plain_join(spark):
    from covermark.operators.joins import hot_keys, split_hot_join

    rnd = random.Random(11)
    big = spark.createDataFrame(
        [(0 if rnd.random() < 0.5 else rnd.choice([None, *range(1, 40)]), i) for i in range(2000)], "k long, v long"
    )
    dim = spark.createDataFrame([(k, f"d{k}") for k in range(0, 30)], "k long, name string")
    hot = hot_keys(big, "k", min_share=0.1)
    assert hot == [0]
    for how in ("inner", "left"):
        got = split_hot_join(big, dim, "k", hot, how)
        assert got.exceptAll(big.join(dim, "k", how)).count() == 0
        assert got.count() == big.join(dim, "k", how).count()


def test_keyed_table_reads_agree_on_both_paths(spark, monkeypatch):
    rows = [(i % 30, f"v{i}", _ts(i % 50)) for i in range(150)]
    src = spark.createDataFrame(rows, ROWS)
    job = sync.IncrementalSync(
        spark, src, scratch_path(spark, "sync"), sync.SyncSpec(("id",), "updated_at", 20, max_deltas=100)
    )
    job.run_until_current()
    broadcast_read = job.read()
    monkeypatch.setattr(sync, "BROADCAST_KEYS_MAX", 0)
    shuffled_read = job.read()
    assert broadcast_read.count() == shuffled_read.count() == 30
    assert broadcast_read.exceptAll(shuffled_read).count() == 0


def test_new_rows_are_appended_and_known_ones_stay(spark, tmp_path):
    path, columns = str(tmp_path / "register"), {"key": "id", "state": "status", "at": "updated"}
    schema = "id long, status string, updated int, other string"
    first = spark.createDataFrame([(1, "open", 5, "x"), (2, None, None, "x")], schema)
    assert sync.insert_new_rows(first, path, columns, ["key"], "at") == 2
    later = spark.createDataFrame([(1, "closed", 9, "x"), (3, "late", 8, "x"), (3, "new", 7, "x"), (4, "old", 5, "x")], schema)
    assert sync.insert_new_rows(later, path, columns, ["key"], "at") == 1
    assert sync.insert_new_rows(later, path, columns, ["key"], "at") == 0
    assert {tuple(r) for r in spark.read.parquet(path).collect()} == {(1, "open", 5), (2, None, None), (3, "new", 7)}
