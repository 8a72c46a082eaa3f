"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

Every job reads the source tables under ``root`` (``<root>/<table>.parquet``)
and returns a DataFrame; nothing is collected. Parameters such as the as-of
time have defaults here and are keyword arguments, so a scheduler can pass
the run's own clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covermark.operators.grouping import duplicate_keys
from covermark.plans import (
    accrual,
    audits,
    claim_cover,
    claim_payments,
    endorsements,
    events,
    ledger_maintenance,
    loss_reports,
    losses,
    premium_reports,
)
from covermark.plans import written_fact as wf
from covermark.sources.store import VersionedTable, append_rows, reload_table, saved, scratch_path
from covermark.sources.tables import Tables, table_path

AS_OF = "2025-01-01 00:00:00"
CHANGE_AS_OF = "2024-07-01 00:00:00"
CLOSE_AS_OF = "2025-01-15"
AUDIT_AS_OF = "2025-01-01"


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# Endorsement lines and versions


def endorsement_lines(spark: SparkSession, root: str) -> DataFrame:
    return endorsements.endorsement_lines(_t(spark, root).policy_version_premiums)


def latest_calculation(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return endorsements.latest_calculation(endorsements.endorsement_lines(t.policy_version_premiums))


def endorsement_totals(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return endorsements.endorsement_totals(
        endorsements.endorsement_lines(t.policy_version_premiums), t.policy_versions
    )


def localize_versions(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return endorsements.localize_versions(t.policy_versions, t.timezones)


def last_version_per_day(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return endorsements.last_version_per_day(
        latest_calculation(spark, root), endorsements.localize_versions(t.policy_versions, t.timezones)
    )


def last_version_per_policy(spark: SparkSession, root: str) -> DataFrame:
    return endorsements.last_version_per_policy(_t(spark, root).policy_versions)


def versions_with_optional_endorsements(spark: SparkSession, root: str) -> DataFrame:
    return endorsements.versions_with_optional_endorsements(
        latest_calculation(spark, root), _t(spark, root).policy_versions
    )


def zero_day_versions(spark: SparkSession, root: str) -> DataFrame:
    return endorsements.zero_day_versions(_t(spark, root).policy_versions)


def interval_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return endorsements.interval_anomalies(_t(spark, root).policy_versions)


def close_open_versions(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    t = _t(spark, root)
    return endorsements.close_open_versions(t.policy_versions, t.policies, as_of)


# Written facts


def staging_written_fact(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    t = _t(spark, root)
    return wf.staging_written_fact(
        t.policy_version_premiums, t.policy_versions, t.policies, t.timezones, as_of
    )


def policy_events(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return events.policy_events(t.premium_activities, t.policies, t.timezones)


def event_tagged_written_fact(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return wf.event_tagged_written_fact(
        t.policy_version_premiums,
        t.policy_versions,
        t.policies,
        t.timezones,
        policy_events(spark, root),
    )


def incremental_written_fact(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    t = _t(spark, root)
    return wf.incremental_written_fact(
        None, t.policy_version_premiums, t.policy_versions, t.policies, t.timezones, as_of
    )


def merge_written_history(spark: SparkSession, root: str, now: str = AS_OF) -> DataFrame:
    return wf.merge_written_history(None, staging_written_fact(spark, root, now), now)


def _superseded_staging(spark: SparkSession, root: str, now: str) -> tuple[DataFrame, DataFrame]:
    """Staging as of ``now``, before and after the versions that follow supersede those in force."""
    fact = staging_written_fact(spark, root)
    staging = fact.filter(F.col("version_effective_date_from") <= F.lit(now).cast("timestamp_ntz"))
    return staging, wf.supersede_version(staging, wf.version_successors(fact), now)


def supersede_version(spark: SparkSession, root: str, now: str = CHANGE_AS_OF) -> DataFrame:
    return _superseded_staging(spark, root, now)[1]


def archive_superseded(spark: SparkSession, root: str, now: str = CHANGE_AS_OF) -> DataFrame:
    staging, superseded = _superseded_staging(spark, root, now)
    return wf.archive_superseded(wf.merge_written_history(None, staging, now), superseded)


def first_version_value(spark: SparkSession, root: str) -> DataFrame:
    return wf.first_version_value(last_version_per_day(spark, root))


def prorate_by_term(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return wf.prorate_by_term(latest_calculation(spark, root), t.policy_versions, t.policies)


def active_days_amount(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    rows = wf.active_days_amount(latest_calculation(spark, root), t.policy_versions, t.policies)
    return rows.drop("start_date", "annual_premium")


def inclusive_last_day(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return wf.inclusive_last_day(
        wf.active_days_amount(latest_calculation(spark, root), t.policy_versions, t.policies)
    )


# Accrual


def _accrual_base(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    t = _t(spark, root)
    return accrual.accrual_versions(
        t.policy_version_premiums, t.policy_versions, t.policies, t.timezones, as_of
    )


def daily_premium_accrual(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return accrual.daily_premium_accrual(_accrual_base(spark, root, as_of))


def monthly_premium_accrual(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return accrual.monthly_premium_accrual(_accrual_base(spark, root, as_of))


def earned_endorsement_by_month(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return accrual.earned_endorsement_by_month(
        monthly_premium_accrual(spark, root, as_of), _t(spark, root).policy_versions
    )


# Events and activity checks


def tag_version_events(spark: SparkSession, root: str) -> DataFrame:
    return events.tag_version_events(_t(spark, root).policy_versions, policy_events(spark, root))


def attach_event_dates(spark: SparkSession, root: str) -> DataFrame:
    return events.attach_event_dates(_t(spark, root).policy_versions, policy_events(spark, root))


def untouched_policies(spark: SparkSession, root: str) -> DataFrame:
    return events.untouched_policies(_t(spark, root).premium_activities)


def staging_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_keys(
        event_tagged_written_fact(spark, root), ["policy_version_id", "endorsement_type"]
    )


def policy_timeline(spark: SparkSession, root: str) -> DataFrame:
    # A version has one policy, so the policy can be part of the key.
    repeated = duplicate_keys(event_tagged_written_fact(spark, root), ["policy_id", "policy_version_id", "endorsement_type"])
    # The timeline reads the suspects more than once.
    suspects = saved(repeated.select("policy_id").distinct())
    return events.policy_timeline(_t(spark, root).premium_activities, suspects)


def compare_written_totals(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The written fact beside the old report, which knew earthquake premium only; its repeated rows count once."""
    old = _t(spark, root).old_endorsement_report.distinct().select(
        "policy_id",
        F.lit("earthquake").alias("endorsement_type"),
        F.col("endorsement_written_premium").cast("double").alias("monthly_written"),
    )
    cohort = untouched_policies(spark, root)
    return wf.compare_written_totals(staging_written_fact(spark, root, as_of), old, cohort, "earthquake")


# Premium reports and audits


def written_vs_earned(spark: SparkSession, root: str, as_of: str = CLOSE_AS_OF) -> DataFrame:
    t = _t(spark, root)
    return premium_reports.written_vs_earned(t.premium_activities, t.daily_earned_premium, as_of)


def quarterly_premium(spark: SparkSession, root: str, as_of: str = CLOSE_AS_OF) -> DataFrame:
    return premium_reports.quarterly_premium(
        written_vs_earned(spark, root, as_of), _t(spark, root).policies
    )


def premium_report_monthly(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return premium_reports.premium_report_monthly(
        t.premium_activities, t.daily_earned_premium, t.policies
    )


def flat_cancelled_policies(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return audits.flat_cancelled_policies(t.policies, t.premium_activities)


def policy_cohorts(spark: SparkSession, root: str, as_of: str = AUDIT_AS_OF) -> DataFrame:
    t = _t(spark, root)
    return audits.policy_cohorts(t.policies, t.premium_activities, as_of)


def _audit(spark: SparkSession, root: str, profile: str, as_of: str) -> DataFrame:
    t = _t(spark, root)
    return audits.premium_audit(
        premium_reports.policy_premium_totals(t.premium_activities, t.daily_earned_premium),
        audits.policy_cohorts(t.policies, t.premium_activities, as_of),
        profile,
    )


def premium_audit(spark: SparkSession, root: str, as_of: str = AUDIT_AS_OF) -> DataFrame:
    return _audit(spark, root, "rounded", as_of)


def premium_audit_cent(spark: SparkSession, root: str, as_of: str = AUDIT_AS_OF) -> DataFrame:
    return _audit(spark, root, "cent", as_of)


def premium_audit_exact(spark: SparkSession, root: str, as_of: str = AUDIT_AS_OF) -> DataFrame:
    return _audit(spark, root, "exact", as_of)


def flat_cancelled_by_event(spark: SparkSession, root: str, prefix: str = "POL") -> DataFrame:
    t = _t(spark, root)
    return audits.flat_cancelled_by_event(
        audits.finance_events(t.premium_activities, t.policies), prefix
    )


def duplicate_activity_keys(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_activity_keys(_t(spark, root).premium_activities)


def delete_bad_load(
    spark: SparkSession,
    root: str,
    lo: str = "2024-03-01 03:00:00",
    hi: str = "2024-03-01 04:00:00",
) -> DataFrame:
    rows = _t(spark, root).premium_activities.select(
        "id", "policy_id", "activity", F.col("value").cast("decimal(38,6)").alias("value"),
        "created_at", "idempotency_key",
    )
    return audits.delete_loaded_between(rows, "created_at", lo, hi)


# Claims loss ledger


def _loss_sources(t: Tables) -> dict:
    return {
        "changes": t.reserve_changes,
        "items": t.claim_items,
        "fees": t.adjuster_fees,
        "logs": t.subrogation_logs,
        "vehicles": t.involved_vehicles,
        "claims": t.claims,
        "policies": t.policies,
    }


def reserve_entries(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return losses.reserve_entries(t.reserve_changes, t.claim_items, t.claims)


def fee_entries(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return losses.fee_entries(t.adjuster_fees, t.claims)


def subrogation_entries(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return losses.subrogation_entries(t.subrogation_logs, t.claims)


def salvage_events(spark: SparkSession, root: str) -> DataFrame:
    return losses.salvage_events(_t(spark, root).involved_vehicles)


def salvage_attribution(spark: SparkSession, root: str) -> DataFrame:
    return losses.salvage_attribution(_t(spark, root).claim_items)


def salvage_entries(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return losses.salvage_entries(t.involved_vehicles, t.claim_items, t.claims)


def claim_context(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return losses.claim_context(t.claims, t.policies)


def loss_ledger(spark: SparkSession, root: str) -> DataFrame:
    return losses.loss_ledger(**_loss_sources(_t(spark, root)))


def ledger_by_reporting_code(spark: SparkSession, root: str) -> DataFrame:
    return losses.ledger_by_reporting_code(loss_ledger(spark, root))


def transaction_totals(spark: SparkSession, root: str, cutoff: str = "2024-12-31") -> DataFrame:
    return ledger_maintenance.transaction_totals(loss_ledger(spark, root), cutoff)


def loss_ratio_by_state_month(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return loss_reports.loss_ratio_by_state_month(
        t.daily_earned_premium, t.policies, loss_ledger(spark, root)
    )


def approx_claim_incurred_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return loss_reports.claim_incurred_quantiles(loss_ledger(spark, root))


# Streaming


def _stream_paths(spark: SparkSession, label: str) -> tuple[str, str]:
    base = scratch_path(spark, label)
    return f"{base}/checkpoint", f"{base}/sink"


def streaming_written_premium(spark: SparkSession, root: str) -> DataFrame:
    from covermark.streaming import jobs as streams

    checkpoint, sink = _stream_paths(spark, "written-premium-stream")
    streams.run_to_end(
        streams.start_written_premium(spark, table_path(root, "premium_activities"), checkpoint, sink)
    )
    return streams.read_written_premium(spark, sink)


def streaming_reserve_entries(spark: SparkSession, root: str) -> DataFrame:
    from covermark.streaming import jobs as streams

    t = _t(spark, root)
    checkpoint, sink = _stream_paths(spark, "reserve-stream")
    streams.run_to_end(
        streams.start_reserve_changes(spark, table_path(root, "reserve_changes"), checkpoint, sink)
    )
    return streams.read_reserve_entries(spark, sink, t.claim_items, t.claims)


def streaming_earned_by_day(spark: SparkSession, root: str) -> DataFrame:
    from covermark.streaming import jobs as streams

    checkpoint, sink = _stream_paths(spark, "earned-stream")
    streams.run_to_end(
        streams.start_earned_by_day(spark, table_path(root, "daily_earned_premium"), checkpoint, sink)
    )
    return streams.read_earned_by_day(spark, sink)


# Activity statistics


def approx_distinct_policies(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct policies per activity and accounting month (HyperLogLog++, 1% error)."""
    a = _t(spark, root).premium_activities
    return a.groupBy("activity", F.trunc("accounting_date", "month").alias("month")).agg(
        F.approx_count_distinct("policy_id", rsd=0.01).cast("double").alias("policies")
    )


def top_activity_policies(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` policies with the most activity rows, ties to the smaller id.

    Counting is a partial aggregate; the ordered cut keeps only ``k`` rows per
    task before the final merge.
    """
    counts = _t(spark, root).premium_activities.groupBy("policy_id").agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col("policy_id").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("policy_id").asc())).cast("int").alias("rank"),
        "policy_id",
        "rows",
    )


# Loading tables


def reload_staging_written_fact(spark: SparkSession, root: str, dest: str, as_of: str = AS_OF) -> int:
    """Truncate and reload the staging written fact at ``dest`` (a versioned table); returns its row count."""
    reload_table(staging_written_fact(spark, root, as_of), dest)
    return VersionedTable(spark, dest).read().count()


def reload_event_tagged_written_fact(spark: SparkSession, root: str, dest: str) -> int:
    """Truncate and reload the event-tagged staging fact at ``dest`` (a versioned table); returns its row count."""
    reload_table(event_tagged_written_fact(spark, root), dest)
    return VersionedTable(spark, dest).read().count()


def append_incremental_written_fact(spark: SparkSession, root: str, dest: str, as_of: str = AS_OF) -> int:
    """Append to the fact at ``dest`` the versions it lacks; returns the rows appended (0 on a rerun).

    The new rows are fixed in the work folder before the append, because
    they are computed from the table they are appended to.
    """
    t = _t(spark, root)
    target = spark.read.parquet(dest) if _exists(spark, dest) else None
    if target is None:
        target = spark.createDataFrame([], wf.INCREMENTAL_FACT_SCHEMA)
    rows = wf.incremental_fact_rows(
        target, t.policy_version_premiums, t.policy_versions, t.policies, t.timezones, as_of
    )
    staged_path = scratch_path(spark, "incremental-fact")
    rows.write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    appended = staged.count()
    if appended or target.isEmpty():
        append_rows(staged, dest)
    return appended


def update_written_history(spark: SparkSession, root: str, history_root: str, now: str = AS_OF) -> tuple[int, int]:
    """Merge today's staging fact into the type-2 history at ``history_root``.

    Returns (rows inserted, rows closed). The history is append-only
    (inserted rows and closings), so a run writes only what changed and a
    rerun with unchanged staging writes nothing.
    """
    return wf.WrittenHistoryStore(spark, history_root).update(staging_written_fact(spark, root, now), now)


def store_loss_ledger(spark: SparkSession, root: str, dest: str, now: str = AS_OF) -> None:
    """Write the loss ledger at ``dest`` partitioned by accounting month, as the first stored state of ``now``."""
    from covermark.plans.ledger_maintenance import LedgerStore, NEW, STAMP_COLUMNS

    ledger = loss_ledger(spark, root)
    stamped = ledger.select(
        *ledger.columns,
        F.lit(now).cast("timestamp_ntz").alias(STAMP_COLUMNS[0]),
        F.lit(NEW).alias(STAMP_COLUMNS[1]),
        F.lit(None).cast("string").alias(STAMP_COLUMNS[2]),
    )
    LedgerStore(spark, dest).create(stamped)


def stored_staging_written_fact(spark: SparkSession, root: str) -> DataFrame:
    """Reload the staging written fact into a new table and read it."""
    dest = scratch_path(spark, "staging-written-fact")
    reload_staging_written_fact(spark, root, dest)
    return VersionedTable(spark, dest).read()


def stored_event_tagged_written_fact(spark: SparkSession, root: str) -> DataFrame:
    """Reload the event-tagged staging fact into a new table and read it."""
    dest = scratch_path(spark, "event-tagged-fact")
    reload_event_tagged_written_fact(spark, root, dest)
    return VersionedTable(spark, dest).read()


def stored_incremental_written_fact(spark: SparkSession, root: str) -> DataFrame:
    """Append the incremental written fact to a new table and read it."""
    dest = scratch_path(spark, "incremental-fact-table")
    append_incremental_written_fact(spark, root, dest)
    return spark.read.parquet(dest)


def stored_written_history(spark: SparkSession, root: str) -> DataFrame:
    """Update a new written history with the staging fact and read it."""
    dest = scratch_path(spark, "written-history")
    update_written_history(spark, root, dest)
    return wf.WrittenHistoryStore(spark, dest).read()


def stored_loss_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Write the loss ledger partitioned by accounting month and read it."""
    dest = scratch_path(spark, "loss-ledger")
    ledger = loss_ledger(spark, root)
    losses.write_ledger(ledger, dest)
    return losses.read_ledger(spark, dest).select(ledger.columns)


def _exists(spark: SparkSession, path: str) -> bool:
    from pyspark.errors import AnalysisException

    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def loss_maturity_triangle(spark: SparkSession, root: str) -> DataFrame:
    """Paid and incurred loss by accident month and months since the accident, with running totals."""
    return loss_reports.loss_maturity_triangle(loss_ledger(spark, root))


def reserve_rollforward(spark: SparkSession, root: str) -> DataFrame:
    """Opening reserve, new losses, payments and closing reserve per reporting code and month."""
    return loss_reports.reserve_rollforward(loss_ledger(spark, root))


def claim_payor(spark: SparkSession, root: str) -> DataFrame:
    """The provider of the successful payment behind each reserve entry."""
    t = _t(spark, root)
    return claim_payments.claim_payor(t.reserve_changes, t.claim_items, t.claims, t.payment_transactions)


def reconcile_claim_payments(spark: SparkSession, root: str) -> DataFrame:
    """Invoices whose booked and transferred claim payments differ."""
    t = _t(spark, root)
    return claim_payments.reconcile_claim_payments(t.reserve_changes, t.claim_items, t.payment_transactions)


def payments_over_reserve(spark: SparkSession, root: str) -> DataFrame:
    """Claim payments larger than the reserve held when they were made."""
    return claim_payments.payments_over_reserve(_t(spark, root).reserve_changes)


def claim_cover_check(spark: SparkSession, root: str) -> DataFrame:
    """The policy version in force at each claim's time of loss, and the claim's cost."""
    t = _t(spark, root)
    return claim_cover.claim_cover_check(t.claims, t.policies, t.policy_versions, loss_ledger(spark, root))


def claim_frequency_severity(spark: SparkSession, root: str, first: str = "2021-01-01", last: str = "2024-12-31") -> DataFrame:
    """Claims per policy year and cost per claim, by state and accident quarter."""
    t = _t(spark, root)
    return claim_cover.claim_frequency_severity(t.policies, t.claims, loss_ledger(spark, root), first, last)


def premium_breakdown_fields(spark: SparkSession, root: str) -> DataFrame:
    """Paths and types of the values in the premium breakdowns."""
    return endorsements.premium_breakdown_fields(_t(spark, root).policy_version_premiums)


def earned_premium_check(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Policies whose earned premium postings of a year don't match their cover."""
    t = _t(spark, root)
    return premium_reports.earned_premium_check(t.policies, t.daily_earned_premium, year)


def endorsements_in_force(spark: SparkSession, root: str, first: str = "2021-01-01", last: str = "2024-12-01") -> DataFrame:
    """Endorsement cover in force at each month end, per state and type."""
    t = _t(spark, root)
    return endorsements.endorsements_in_force(t.policy_versions, t.policies, latest_calculation(spark, root), first, last)


def late_premium_adjustments(spark: SparkSession, root: str) -> DataFrame:
    """Premium that became known after the close of its month."""
    t = _t(spark, root)
    return premium_reports.late_premium_adjustments(t.premium_activities, t.daily_earned_premium)


def legacy_endorsement_report(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The old monthly endorsement report beside the monthly accrual."""
    return accrual.legacy_endorsement_report(_t(spark, root).old_endorsement_report, monthly_premium_accrual(spark, root, as_of))


def written_premium_without_repeats(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Monthly written premium as reported and with each booking once.

    Under ``dest`` (by default a new folder in the work dir), ``clean`` takes the activity log without
    repeats and ``surplus`` the rows left out; both get a new version on every run.
    """
    dest = dest or scratch_path(spark, "premium-bookings")
    activities = _t(spark, root).premium_activities
    reload_table(premium_reports.first_bookings(activities), f"{dest}/clean")
    stored = VersionedTable(spark, f"{dest}/clean").read()
    reload_table(activities.exceptAll(stored), f"{dest}/surplus")
    return premium_reports.written_premium_without_repeats(stored, VersionedTable(spark, f"{dest}/surplus").read())


def ultimate_losses(spark: SparkSession, root: str, valuation: str = "2024-12-31") -> DataFrame:
    """Expected final cost of the losses of each accident quarter."""
    return loss_reports.ultimate_losses(loss_ledger(spark, root), valuation)


def all_lines_loss_summary(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Monthly losses of the car, home and pet lines per country.

    The rows behind it are written in the consolidated report shape to ``dest`` (by default a new folder
    in the work dir), with a partition for each line.
    """
    t = _t(spark, root)
    dest = dest or scratch_path(spark, "all-lines")
    lines = {
        "car": {"car": loss_reports.ledger_as_report(loss_ledger(spark, root))},
        "home": {"us_home": t.home_loss_report},
        "pet": {"pet": t.pet_loss_report},
    }
    for line, report in lines.items():
        loss_reports.consolidate_loss_reports(**report).write.parquet(f"{dest}/line={line}")
    return loss_reports.all_lines_loss_summary(spark.read.parquet(dest))
