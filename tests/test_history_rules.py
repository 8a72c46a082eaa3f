"""Reruns of the incremental fact and the type-2 history change nothing; new versions close rows once."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from covermark import jobs
from covermark.plans import written_fact as wf
from covermark.sources.tables import Tables


def test_incremental_fact_second_run_appends_nothing(spark, sf001):
    t = Tables(spark, sf001)
    args = (t.policy_version_premiums, t.policy_versions, t.policies, t.timezones, "2025-01-01 00:00:00")
    first = wf.incremental_written_fact(None, *args).checkpoint()
    second = wf.incremental_written_fact(first, *args)
    assert second.count() == first.count()
    assert second.exceptAll(first).count() == 0
    ids = first.select("row_id")
    assert ids.filter(F.col("row_id").isNull()).count() == 0
    assert ids.distinct().count() == first.count()


def test_incremental_fact_continues_row_ids(spark, sf001):
    t = Tables(spark, sf001)
    args = (t.policy_version_premiums, t.policy_versions, t.policies, t.timezones, "2025-01-01 00:00:00")
    full = wf.incremental_written_fact(None, *args).checkpoint()
    keep = full.select("policy_version_id").distinct().orderBy("policy_version_id").limit(50)
    partial = full.join(keep, "policy_version_id", "left_semi").select(*full.columns).checkpoint()
    grown = wf.incremental_written_fact(partial, *args)
    assert grown.count() == full.count()
    assert grown.select("row_id").distinct().count() == grown.count()
    assert grown.agg(F.min("row_id")).first()[0] >= 1


def test_history_rerun_is_a_no_op(spark, sf001):
    staging = jobs.staging_written_fact(spark, sf001).checkpoint()
    now = "2025-01-01 00:00:00"
    history = wf.merge_written_history(None, staging, now).checkpoint()
    again = wf.merge_written_history(history, staging, "2025-02-01 00:00:00")
    assert again.count() == history.count()
    assert again.exceptAll(history).count() == 0
    current = history.filter("etl_current_indicator").groupBy("policy_id", "endorsement_type").count()
    assert current.filter("count > 1").count() == 0


def test_history_closes_once_and_inserts_successor(spark, tmp_path):
    schema = (
        "row_id long, policy_id long, encrypted_policy_id string, policy_version_id long, endorsement_type string, "
        "version_effective_date_from timestamp_ntz, version_effective_date_to timestamp_ntz, currency string, "
        "annual_endorsement_premium decimal(38,6), version_num_of_days int, policy_lifetime_in_days int, "
        "policy_effective_date timestamp_ntz, policy_renewal_date timestamp_ntz, endorsement_premium decimal(38,6), "
        "etl_version_from timestamp_ntz, etl_version_to timestamp_ntz"
    )
    start, end = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)

    def row(version, days):
        return (version, 7, "POL7", version, "earthquake", start, end, "USD", Decimal(30), days, 366, start, end,
                Decimal("1.0000"), None, None)

    day1 = spark.createDataFrame([row(1, 366)], schema)
    history = wf.merge_written_history(None, day1, "2024-06-01 00:00:00").checkpoint()
    assert history.first().change_amount == 0
    day2 = spark.createDataFrame([row(1, 366), row(2, 100)], schema)
    history2 = wf.merge_written_history(history, day2, "2024-07-01 00:00:00").checkpoint()
    rows = {r.policy_version_id: r for r in history2.collect()}
    assert not rows[1].etl_current_indicator and rows[1].etl_version_to == dt.datetime(2024, 7, 1)
    assert rows[2].etl_current_indicator and rows[2].etl_version_to is None
    history3 = wf.merge_written_history(history2, day2, "2024-08-01 00:00:00")
    assert history3.exceptAll(history2).count() == 0
    store = wf.WrittenHistoryStore(spark, str(tmp_path / "history"))
    assert store.update(day1, "2024-06-01 00:00:00") == (1, 0)
    assert store.update(day2, "2024-07-01 00:00:00") == (1, 1)
    assert store.update(day2, "2024-08-01 00:00:00") == (0, 0)
    assert store.read().exceptAll(history2).count() == 0


def test_load_jobs_write_and_rerun_cleanly(spark, sf001, tmp_path):
    staging = str(tmp_path / "staging")
    first = jobs.reload_staging_written_fact(spark, sf001, staging)
    assert jobs.reload_staging_written_fact(spark, sf001, staging) == first
    fact = str(tmp_path / "fact")
    appended = jobs.append_incremental_written_fact(spark, sf001, fact)
    assert appended > 0
    assert jobs.append_incremental_written_fact(spark, sf001, fact) == 0
    assert spark.read.parquet(fact).count() == appended
    history = str(tmp_path / "history")
    inserted, closed = jobs.update_written_history(spark, sf001, history)
    assert inserted > 0
    assert jobs.update_written_history(spark, sf001, history) == (0, 0)
    stored = wf.WrittenHistoryStore(spark, history).read()
    expected = wf.merge_written_history(None, jobs.staging_written_fact(spark, sf001), "2025-01-01 00:00:00")
    assert stored.count() == expected.count() and stored.exceptAll(expected).count() == 0
    ledger = str(tmp_path / "ledger")
    jobs.store_loss_ledger(spark, sf001, ledger)
    assert any(p.name.startswith("accounting_month=") for p in (tmp_path / "ledger").iterdir())


def test_history_without_successors_still_closes(spark, tmp_path):
    schema = (
        "row_id long, policy_id long, encrypted_policy_id string, policy_version_id long, endorsement_type string, "
        "version_effective_date_from timestamp_ntz, version_effective_date_to timestamp_ntz, currency string, "
        "annual_endorsement_premium decimal(38,6), version_num_of_days int, policy_lifetime_in_days int, "
        "policy_effective_date timestamp_ntz, policy_renewal_date timestamp_ntz, endorsement_premium decimal(38,6), "
        "etl_version_from timestamp_ntz, etl_version_to timestamp_ntz"
    )
    start, end = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)

    def row(version, typ="earthquake"):
        return (version, 7, "POL7", version, typ, start, end, "USD", Decimal(30), 366, 366, start, end,
                Decimal(30), None, None)

    first = wf.merge_written_history(None, spark.createDataFrame([row(1)], schema), "2024-06-01 00:00:00")
    later = spark.createDataFrame([row(1), row(2), row(2, "flood")], schema)
    out = wf.merge_written_history(first, later, "2024-07-01 00:00:00", insert_successors=False).collect()
    by_key = {(r.policy_version_id, r.endorsement_type): r for r in out}
    assert (2, "earthquake") not in by_key
    assert not by_key[(1, "earthquake")].etl_current_indicator
    assert by_key[(2, "flood")].etl_current_indicator


@pytest.mark.parametrize("basis", ["day_year", "start_year", "version_days"])
def test_daily_accrual_sums_to_monthly(spark, sf01, basis):
    from covermark.plans import accrual
    from covermark.sources.tables import Tables

    t = Tables(spark, sf01)
    base = accrual.accrual_versions(
        t.policy_version_premiums, t.policy_versions, t.policies, t.timezones, "2025-01-01 00:00:00"
    )
    daily = accrual.daily_premium_accrual(base, basis)
    monthly = accrual.monthly_premium_accrual(base, basis)
    keys = ["policy_version_id", "endorsement_type"]
    d = daily.groupBy(*keys).agg(F.sum("daily_premium").alias("d"), F.count(F.lit(1)).alias("nd"))
    m = monthly.groupBy(*keys).agg(F.sum("monthly_written").alias("m"), F.sum("days").alias("nm"))
    joined = d.join(m, keys, "full")
    assert joined.filter(F.col("d").isNull() | F.col("m").isNull()).count() == 0
    assert joined.filter((F.abs(F.col("d") - F.col("m")) > 1e-6) | (F.col("nd") != F.col("nm"))).count() == 0
    if basis == "version_days":
        whole = joined.join(base.select(*keys, "annual").distinct(), keys)
        assert whole.filter(F.abs(F.col("d") - F.col("annual")) > 1e-6).count() == 0
