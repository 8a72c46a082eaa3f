"""Premium accounting audits and activity-log hygiene.

The audits test per-policy sums of written (W), earned (E) and unearned
(U = W - E) premium against accounting rules. All rules are evaluated from
one aggregate and one join: each policy row carries an array of
(label, amount, failed) checks that is exploded and filtered, instead of one
scan of the report per rule.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covermark.functions.breakdown import whole_document
from covermark.functions.dates import as_timestamp
from covermark.functions.money import MONEY

PROFILES = ("rounded", "cent", "exact")


def flat_cancelled_policies(policies: DataFrame, activities: DataFrame) -> DataFrame:
    """Policies cancelled from inception, by their flag or by a flat cancellation activity.

    The flag counts when it is set and is not the exact text ``'FALSE'`` (so
    ``'false'`` counts). An activity counts when it is a ``policy_cancelation``
    whose metadata JSON has ``flat_cancel`` true or ``'true'``.
    """
    flat_activity = (
        activities.filter(
            (F.col("activity") == "policy_cancelation")
            & (F.lower(whole_document(F.col("metadata"), "struct<flat_cancel: string>")["flat_cancel"]) == "true")
        )
        .select("policy_id")
        .distinct()
        .withColumn("by_activity", F.lit(True))
    )
    p = policies.select(
        F.col("id").alias("policy_id"),
        (F.col("flat_cancel").isNotNull() & (F.col("flat_cancel") != "FALSE")).alias("by_flag"),
    )
    rows = p.join(flat_activity, "policy_id", "left").select(
        "policy_id", "by_flag", F.coalesce(F.col("by_activity"), F.lit(False)).alias("by_activity")
    )
    return rows.filter(F.col("by_flag") | F.col("by_activity"))


def policy_cohorts(policies: DataFrame, activities: DataFrame, as_of: str | _dt.date) -> DataFrame:
    """Audit cohort flags per policy; an unknown status sets none of the status flags."""
    status = F.col("status")
    flat = flat_cancelled_policies(policies, activities).select("policy_id", F.lit(True).alias("flat"))
    p = policies.select(
        F.col("id").alias("policy_id"),
        F.coalesce(
            status.isNotNull() & (status != "canceled") & (F.col("effective_date") < as_timestamp(as_date_text(as_of))),
            F.lit(False),
        ).alias("not_cancelled"),
        F.coalesce(status == "active", F.lit(False)).alias("active"),
        F.coalesce(status.isin("expired", "canceled"), F.lit(False)).alias("inactive"),
    )
    return p.join(flat, "policy_id", "left").select(
        "policy_id", "not_cancelled", "active", "inactive", F.coalesce(F.col("flat"), F.lit(False)).alias("flat")
    )


def as_date_text(value: str | _dt.date) -> str:
    if isinstance(value, _dt.date):
        return value.isoformat()
    return value


def _r(x: Column, places: int) -> Column:
    return F.round(x, places)


def _audit_rules(profile: str) -> list[tuple[str, Column, str]]:
    """(label, failed condition, amount column) per check, for one profile."""
    w, e, u = F.col("w"), F.col("e"), F.col("u")
    nc, act, inact, flat = F.col("not_cancelled"), F.col("active"), F.col("inactive"), F.col("flat")
    diff = w - e
    if profile == "rounded":
        return [
            ("live_zero", nc & (w == 0), "w"),
            ("live_zero", nc & (e == 0), "e"),
            ("flat_cancel_nonzero", flat & (_r(w, 4) != 0), "w"),
            ("flat_cancel_nonzero", flat & (_r(e, 4) != 0), "e"),
            ("negative_unearned", _r(u, 4) < 0, "u"),
            ("negative_earned", _r(e, 4) < 0, "e"),
            ("negative_written", _r(w, 4) < 0, "w"),
            ("active_nonpositive", act & (w <= 0), "w"),
            ("active_nonpositive", act & (_r(e, 4) <= 0), "e"),
            ("inactive_mismatch", inact & (_r(diff, 4) != 0), "d"),
        ]
    if profile == "cent":
        cent = F.lit(0.01).cast("decimal(3,2)")
        return [
            ("live_zero", nc & (F.abs(w) < cent), "w"),
            ("live_zero", nc & (F.abs(e) < cent), "e"),
            ("flat_cancel_nonzero", flat & (F.abs(w) > cent), "w"),
            ("flat_cancel_nonzero", flat & (F.abs(e) > cent), "e"),
            ("negative_unearned", _r(u, 2) < -cent, "u"),
            ("negative_earned", _r(e, 2) < -cent, "e"),
            ("negative_written", _r(w, 2) < -cent, "w"),
            ("active_nonpositive", act & (w <= 0), "w"),
            ("active_nonpositive", act & (e <= 0), "e"),
            ("inactive_mismatch", inact & (_r(F.abs(diff), 2) > cent), "d"),
        ]
    if profile == "exact":
        return [
            ("live_zero", nc & (w == 0), "w"),
            ("live_zero", nc & (e == 0), "e"),
            ("flat_cancel_nonzero", flat & (w != 0), "w"),
            ("flat_cancel_nonzero", flat & (e != 0), "e"),
            ("negative_unearned", _r(u, 4) < 0, "u"),
            ("negative_earned", _r(e, 4) < 0, "e"),
            ("negative_written", _r(w, 4) < 0, "w"),
            ("active_nonpositive", act & (w <= 0), "w"),
            ("active_nonpositive", act & (e <= 0), "e"),
            ("inactive_mismatch", inact & (diff != 0), "d"),
        ]
    raise ValueError(f"unknown audit profile {profile!r}; use one of {PROFILES}")


def premium_audit(
    totals: DataFrame, cohorts: DataFrame, profile: str = "rounded", rules: tuple[str, ...] | None = None
) -> DataFrame:
    """Distinct (policy_id, err_type, sum_of_type) for every failed check.

    ``totals`` has policy_id, w, e, u (see ``policy_premium_totals``); a
    policy unknown to ``cohorts`` belongs to no cohort. ``sum_of_type`` is the
    tested amount unrounded; the written and earned checks of one rule share a
    label, so equal amounts give one row. ``rules`` keeps only those labels.
    """
    rows = totals.join(cohorts, "policy_id", "left").select(
        "policy_id",
        "w",
        "e",
        "u",
        (F.col("w") - F.col("e")).cast(MONEY).alias("d"),
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("not_cancelled", "active", "inactive", "flat")],
    )
    checks = [c for c in _audit_rules(profile) if rules is None or c[0] in rules]
    arr = F.array(
        *[
            F.struct(F.lit(label).alias("err_type"), F.col(amount).cast(MONEY).alias("sum_of_type"),
                     F.coalesce(failed, F.lit(False)).alias("failed"))
            for label, failed, amount in checks
        ]
    )
    exploded = rows.select("policy_id", F.explode(arr).alias("c")).filter(F.col("c.failed"))
    return exploded.select("policy_id", "c.err_type", "c.sum_of_type").distinct()


def finance_events(activities: DataFrame, policies: DataFrame) -> DataFrame:
    """Activity log rows as finance events keyed by the policy's public id."""
    p = policies.select(F.col("id").alias("policy_id"), F.col("encrypted_id").alias("entity_id"))
    return activities.select("policy_id", "activity", "metadata").join(p, "policy_id").select(
        "entity_id", "activity", "metadata"
    )


def flat_cancelled_by_event(
    events: DataFrame,
    prefix: str,
    activity: str = "policy_cancelation",
    flag_key: str = "flat_cancel",
) -> DataFrame:
    """Public ids with a flat cancellation event, for the product whose ids start with ``prefix``.

    An event counts when its activity matches and its metadata JSON flag is
    true or ``'true'``.
    """
    flagged = events.filter(
        (F.col("activity") == activity)
        & (F.lower(whole_document(F.col("metadata"), f"struct<`{flag_key}`: string>")[flag_key]) == "true")
        & F.col("entity_id").startswith(prefix)
    )
    return flagged.groupBy("entity_id").agg(F.count(F.lit(1)).alias("events"))


def duplicate_activity_keys(activities: DataFrame) -> DataFrame:
    """Idempotency keys and activity ids that occur on more than one row."""
    by_key = activities.groupBy("idempotency_key").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("distinct_ids")
    ).filter(F.col("rows") > 1).select(
        F.lit("idempotency_key").alias("kind"), F.col("idempotency_key").alias("value"), "rows", "distinct_ids"
    )
    by_id = activities.groupBy("id").agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1).select(
        F.lit("id").alias("kind"), F.col("id").cast("string").alias("value"), "rows",
        F.lit(1).cast("bigint").alias("distinct_ids"),
    )
    return by_key.unionByName(by_id)


def delete_loaded_between(df: DataFrame, load_col: str, lo: str, hi: str) -> DataFrame:
    """Rows except those loaded in ``[lo, hi)``; rows with unknown load time stay."""
    t = F.col(load_col)
    # Written as an OR of simple comparisons so the Parquet reader can skip row groups.
    return df.filter(t.isNull() | (t < as_timestamp(lo)) | (t >= as_timestamp(hi)))
