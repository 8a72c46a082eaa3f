"""Joins at a point in time, running values, event dates, breakdown fields and backups. All rows are made up."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from covermark import jobs
from covermark.operators.intervals import join_at_time
from covermark.operators.running import running_before
from covermark.plans import loss_reports
from covermark.plans.endorsements import premium_breakdown_fields
from covermark.plans.events import attach_event_dates
from covermark.plans.ledger_maintenance import LedgerStore
from covermark.sources.store import backup_table, checked_copy, row_fingerprint, scratch_path

DAY = dt.datetime(2024, 1, 1)


def test_points_meet_every_interval_that_holds_them(spark):
    """Lengths on both sides of every bin size, ends on bin edges, open, empty, reversed and unknown intervals."""
    rng = random.Random(2)
    intervals = [(0, "k", DAY, None), (1, "k", None, DAY), (2, "k", DAY, DAY), (3, "k", DAY, DAY - dt.timedelta(1)), (4, None, DAY, None)]
    for i in range(5, 250):
        start = DAY + dt.timedelta(days=rng.randint(-900, 900), hours=rng.choice([0, 0, 7]))
        length = rng.choice([1 / 24, 1, 3, 4, 5, 15, 16, 17, 63, 64, 65, 256, 1_024, 5_000])
        intervals.append((i, rng.choice("kl"), start, rng.choice([start + dt.timedelta(days=length)] * 5 + [None])))
    edges = [moment for _, _, *both in intervals for moment in both if moment]
    points = [(i, rng.choice(["k", "l", "m", None]), at + dt.timedelta(seconds=rng.choice([-1, 0, 0, 1]))) for i, at in enumerate(edges * 2)]
    left = spark.createDataFrame(points, "point int, key string, at timestamp_ntz")
    right = spark.createDataFrame(intervals, "interval int, key string, start_date timestamp_ntz, end_date timestamp_ntz")
    found = [(r.point, r.interval) for r in join_at_time(left, right, ["key"], "at").collect()]
    expected = [
        (p, i) for p, key, at in points for i, other, start, end in intervals
        if key and key == other and start and start <= at and (end is None or at < end)
    ]
    assert sorted(found) == sorted(expected) and expected


@pytest.mark.parametrize("partitions", [1, 7])
def test_running_values_cross_the_borders_of_ranges(spark, partitions):
    """One group holds most rows, so it spans several ranges."""
    rng = random.Random(4)
    rows = [(i, rng.choice(["hot"] * 8 + ["cold", None]), rng.randint(0, 40), rng.choice([None, 1, 2, 5])) for i in range(800)]
    df = spark.createDataFrame(rows, "id int, name string, day int, amount int")
    told = running_before(
        df, ["name"], ["day", "id"], {"held": F.col("amount")}, {"last": F.when(F.col("amount") > 1, F.col("id"))}, partitions
    )
    state: dict = {}
    for i, name, _, amount in sorted(rows, key=lambda r: (r[2], r[0])):
        held, last = state.get(name, (0, None))
        state[name] = (held + (amount or 0), i if (amount or 0) > 1 else last)
        state[i, "before"] = (held, last)
    assert all((r.held, r.last) == state[r.id, "before"] for r in told.collect()) and told.count() == len(rows)
    assert running_before(df.limit(0), ["name"], ["id"], {"held": F.col("amount")}).count() == 0


def test_dates_of_a_busy_policy_are_paired_by_many_tasks(spark):
    versions = spark.createDataFrame([(i, 1 if i < 30 else i) for i in range(34)], "id long, policy_id long")
    day = lambda i: (DAY + dt.timedelta(days=i)).date()
    events = [(1, day(i), "update") for i in range(150)] + [(1, day(i), "cancel") for i in range(20)]
    events += [(31, day(0), "cancel"), (32, day(0), "update"), (32, day(0), "new_business"), (99, day(0), "update")]
    result = attach_event_dates(versions, spark.createDataFrame(events, "policy_id long, event_date date, event_type string"))
    rows = [tuple(r) for r in result.collect()]
    assert len(rows) == len(set(rows)) == 30 * 150 * 20 + 4
    assert {r[1:] for r in rows if r[1] > 1} == {(30, None, None), (31, day(0), None), (32, None, day(0)), (33, None, None)}
    assert result.select(F.spark_partition_id()).distinct().count() > 3


def test_fields_of_breakdowns(spark):
    documents = [
        (1, '{"a": [{"b": 1.5, "B": "1"}, {"b": null}], "c": {}}'), (1, '{"a": [{"b": 2}]}'), (2, '{"a": [{"b": 2}]}'),
        (2, '{"a": [{"b": 2}]}'), (3, '{"a": ['), (4, "[]"), (5, "null"), (6, "true"), (7, ""), (8, '{"a": 1} x'), (9, "[[1], []]"), (10, None),
        (11, '{"a.b": "<", "": [{}, {"a": 1e400}], "long": 123456789012345678901234567890}'), (12, '{"a": {"b": "x"}}'),
    ]
    expected: dict = {}

    def visit(value, path, version):
        kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
        expected.setdefault((path, kind), set()).add(version)
        inner = [(f".{k}", v) for k, v in value.items()] if isinstance(value, dict) else []
        for step, v in inner + ([("[]", v) for v in value] if isinstance(value, list) else []):
            visit(v, path + step, version)

    for version, text in documents:
        try:
            visit(json.loads(text), "$", version)
        except json.JSONDecodeError:
            expected.setdefault(("$", "invalid"), set()).add(version)
        except TypeError:
            pass
    found = premium_breakdown_fields(spark.createDataFrame(documents, "policy_version_id long, premium_breakdown string"))
    assert {(r.path, r.type): r.versions for r in found.collect()} == {key: len(of) for key, of in expected.items()}


def test_types_of_breakdown_values_are_read_once(spark):
    documents = spark.createDataFrame([(1, '{"a": [1, 2]}'), (None, '{"a": [1]}')], "policy_version_id long, premium_breakdown string")
    found = premium_breakdown_fields(documents)
    assert {tuple(r) for r in found.collect()} == {("$", "object", 1), ("$.a", "array", 1), ("$.a[]", "number", 1)}
    # The result counts stored types; it doesn't look into the values again.
    plan = found._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "variant" not in plan and "value" not in plan.split("logicalrdd")[0]


def test_a_backup_with_one_changed_row_is_rejected(spark):
    rows = spark.range(50).selectExpr("id", "if(id % 3 = 0, null, id) AS x", "if(id % 3 = 1, null, id) AS y", "cast(id AS decimal(18,6)) AS amount")
    assert row_fingerprint(rows) == row_fingerprint(rows.repartition(3).select("amount", "id", "y", "x"))
    assert backup_table(spark, rows, scratch_path(spark, "copy")) == (50, 50)
    with pytest.raises(RuntimeError, match="not the same"):
        checked_copy(rows, rows.withColumn("amount", F.when(F.col("id") == 7, 0).otherwise(F.col("amount")).cast("decimal(18,6)")))
    with pytest.raises(RuntimeError, match="not the same"):
        checked_copy(rows, rows.selectExpr("id", "y AS x", "x AS y", "amount"))
    with pytest.raises(RuntimeError, match="49 rows"):
        checked_copy(rows, rows.where("id > 0"))


def test_sql_selects_the_report_of_a_period(spark, sf001):
    path = scratch_path(spark, "ledger")
    jobs.store_loss_ledger(spark, sf001, path)
    ledger = LedgerStore(spark, path).read()
    loss_reports.register_loss_report(ledger)
    period = {"start": dt.date(2023, 3, 15), "end": dt.date(2024, 2, 10)}
    selected = spark.sql("SELECT * FROM loss_report(:start, :end, array('US', 'CA'))", args=period)
    built = loss_reports.country_loss_report(ledger, period["start"], period["end"], ["US", "CA"]).select(selected.columns)
    assert selected.count() == built.count() > 0
    assert selected.exceptAll(built).count() == 0
    assert spark.sql("SELECT * FROM loss_report(DATE'1990-01-01', DATE'1990-02-01', array('US'))").count() == 0
