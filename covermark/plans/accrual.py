"""Daily and monthly accrual of endorsement premium.

A version covers local days ``start <= d < end`` (dates in the version
state's zone). Each day accrues annual / (length of that day's year). Monthly
totals are computed from each version's overlap with each month directly,
without expanding days, so the monthly job's work grows with versions times
months, not versions times days.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermark.functions.dates import as_timestamp, days_in_year, local_time, month_label
from covermark.functions.money import MONEY
from covermark.plans.written_fact import _version_rows


def accrual_versions(
    premiums: DataFrame,
    versions: DataFrame,
    policies: DataFrame,
    zones: DataFrame,
    as_of: str | _dt.datetime,
) -> DataFrame:
    """Version and type rows after the same-day pick, with local start and end dates.

    An open version ends at the policy renewal date, or at ``as_of`` when that
    is unknown too.
    """
    rows = _version_rows(premiums, versions, policies, zones)
    end = F.coalesce(F.col("end_date"), F.col("policy_renewal_date"), as_timestamp(as_of))
    return rows.select(
        "policy_id",
        "policy_version_id",
        "endorsement_type",
        "state",
        F.col("annual_premium").cast("double").alias("annual"),
        F.to_date(local_time(F.col("start_date"), F.col("timezone"))).alias("first_day"),
        F.to_date(local_time(end, F.col("timezone"))).alias("end_day"),
    )


# How a day's share of the annual premium is found: the length of the day's own year (default), the
# length of the version's start year, or the version's own number of days (the whole amount spread over them).
BASES = ("day_year", "start_year", "version_days")


def _daily_rate(basis: str, day: F.Column) -> F.Column:
    if basis == "day_year":
        return F.col("annual") / days_in_year(day)
    if basis == "start_year":
        return F.col("annual") / days_in_year(F.col("first_day"))
    if basis == "version_days":
        return F.col("annual") / F.datediff(F.col("end_day"), F.col("first_day"))
    raise ValueError(f"unknown accrual basis {basis!r}; use one of {BASES}")


def daily_premium_accrual(base: DataFrame, basis: str = "day_year") -> DataFrame:
    """One row per version, type and covered local day with that day's premium (see ``BASES``)."""
    covered = base.filter(F.col("end_day") > F.col("first_day"))
    days = covered.select(
        "policy_id",
        "policy_version_id",
        "endorsement_type",
        "annual",
        "first_day",
        "end_day",
        F.explode(F.sequence(F.col("first_day"), F.date_sub(F.col("end_day"), 1))).alias("day"),
    )
    return days.select(
        "policy_id",
        "policy_version_id",
        "endorsement_type",
        "day",
        _daily_rate(basis, F.col("day")).alias("daily_premium"),
    )


def monthly_premium_accrual(base: DataFrame, basis: str = "day_year") -> DataFrame:
    """Written premium per version, type and month label ``'yyyy - MM'``.

    A month is within one year, so its days share one rate and the month total
    is ``days * annual / year length``; this equals the sum of the daily rows.
    """
    covered = base.filter(F.col("end_day") > F.col("first_day")).withColumn(
        "last_covered", F.date_sub(F.col("end_day"), 1)
    )
    months = covered.select(
        "policy_id",
        "policy_version_id",
        "endorsement_type",
        "annual",
        "first_day",
        "end_day",
        "last_covered",
        F.explode(
            F.sequence(
                F.trunc("first_day", "month"),
                F.trunc("last_covered", "month"),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("month_start"),
    )
    first = F.greatest(F.col("first_day"), F.col("month_start"))
    last = F.least(F.col("last_covered"), F.last_day(F.col("month_start")))
    days = F.datediff(last, first) + 1
    return months.select(
        "policy_id",
        "policy_version_id",
        "endorsement_type",
        month_label(F.col("month_start")).alias("month"),
        first.alias("first_day"),
        last.alias("last_day"),
        days.cast("int").alias("days"),
        (_daily_rate(basis, F.col("month_start")) * days).alias("monthly_written"),
    )


def earned_endorsement_by_month(monthly: DataFrame, versions: DataFrame) -> DataFrame:
    """Monthly accrued premium per endorsement type and version state, with policy counts."""
    v = versions.select(F.col("id").alias("policy_version_id"), "state")
    rows = monthly.join(v, "policy_version_id")
    return rows.groupBy("endorsement_type", "state", "month").agg(
        F.sum("monthly_written").alias("written"),
        F.countDistinct("policy_id").alias("policies"),
    )


def legacy_endorsement_report(old_report: DataFrame, monthly: DataFrame, covered: str = "earthquake") -> DataFrame:
    """The old monthly report's written premium beside the accrual's, per policy version and month.

    The old report knows only the endorsement type ``covered``. A side without a row is NULL, which
    shows months that only one of the two reports. Stacking both sides takes one shuffle.
    """
    old = old_report.select(
        "policy_id",
        "policy_version_id",
        F.trunc("month", "month").alias("month"),
        F.coalesce("endorsement_written_premium", F.lit(0)).cast(MONEY).alias("legacy"),
        F.lit(None).cast("double").alias("accrued"),
    )
    new = monthly.filter(F.col("endorsement_type") == covered).select(
        "policy_id",
        "policy_version_id",
        F.trunc("first_day", "month").alias("month"),
        F.lit(None).cast(MONEY).alias("legacy"),
        F.col("monthly_written").cast("double").alias("accrued"),
    )
    return old.unionByName(new).groupBy("policy_id", "policy_version_id", "month").agg(
        F.sum("legacy").cast(MONEY).alias("legacy_written"), F.sum("accrued").alias("accrued_written")
    )
