"""Claim payments: who paid, and whether the bank moved what the reserves booked.

A payout invoice links the two sides: claim items name it, and so do bank transactions. Only
transactions with status ``success`` moved money.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermark.functions.money import MONEY
from covermark.operators.grouping import latest_per_key
from covermark.operators.joins import hot_keys, lookup_join, split_hot_join
from covermark.operators.running import running_before
from covermark.plans.losses import real_claims

# Reserve movements that stand for money sent to a payee, or sent and returned.
PAYMENT_TYPES = ("paid", "payment_failed")


def _successful(payments: DataFrame) -> DataFrame:
    return payments.filter(F.col("status") == "success")


def claim_payor(changes: DataFrame, items: DataFrame, claims: DataFrame, payments: DataFrame) -> DataFrame:
    """The successful payment behind each reserve entry and the provider that made it.

    Of several successful payments of an invoice the one updated last counts, then the one with the
    higher id. Entries that are no payments have an empty payor; payments without a transaction or
    provider have none (NULL). Payments are attached to the items, so the reserve movements join once.
    """
    newest = latest_per_key(
        _successful(payments).filter(F.col("invoice_id").isNotNull()), ["invoice_id"], [F.col("updated_at"), F.col("id")]
    ).select(F.col("invoice_id").alias("payout_invoice_id"), F.col("id").alias("payment_transaction_id"), "provider_type")
    paid_items = lookup_join(
        items.select(F.col("public_id").alias("claim_item_id"), "payout_invoice_id"), newest, "payout_invoice_id"
    ).drop("payout_invoice_id")
    entries = split_hot_join(
        changes.withColumnRenamed("claim_id", "claim_public_id"),
        real_claims(claims).select(F.col("public_id").alias("claim_public_id")),
        "claim_public_id",
        hot_keys(changes.select("claim_id"), "claim_id"),
    )
    rows = lookup_join(entries, paid_items, "claim_item_id", hot_keys(changes.select("claim_item_id"), "claim_item_id"))
    return rows.select(
        F.col("id").alias("transaction_id"),
        "claim_public_id",
        F.col("type").alias("transaction_type"),
        F.to_date("change_date").alias("accounting_date"),
        "payment_transaction_id",
        F.when(F.col("type").isin(*PAYMENT_TYPES), F.col("provider_type")).otherwise("").alias("claim_payor"),
    )


def reconcile_claim_payments(changes: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Invoices whose booked claim payments differ from the money transferred.

    Every row counts, repeated ones included. What has no invoice on either side forms one group, so
    the differences add up to all booked minus all transferred money. Movements are summed per item
    before they meet the items.
    """
    amount = F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY)
    per_item = changes.filter(F.col("type").isin(*PAYMENT_TYPES)).groupBy("claim_item_id").agg((-amount).alias("booked"))
    invoices = items.select(F.col("public_id").alias("claim_item_id"), F.col("payout_invoice_id").alias("invoice_id"))
    nothing = F.lit(None).cast(MONEY)
    booked = lookup_join(per_item, invoices, "claim_item_id").select(
        "invoice_id", F.col("booked").cast(MONEY).alias("booked"), nothing.alias("transferred")
    )
    transferred = _successful(payments).select(
        "invoice_id", nothing.alias("booked"), F.coalesce("amount", F.lit(0)).cast(MONEY).alias("transferred")
    )
    # A side without rows sums to NULL, one with rows to a number.
    sides = booked.unionByName(transferred).groupBy("invoice_id").agg(
        F.sum("booked").alias("b"), F.sum("transferred").alias("t")
    )
    total_booked, total_transferred = (F.coalesce(side, F.lit(0)).cast(MONEY) for side in ("b", "t"))
    reason = F.when(F.col("t").isNull(), "not transferred").when(F.col("b").isNull(), "not booked").otherwise("amount")
    return sides.filter(total_booked != total_transferred).select(
        "invoice_id",
        total_booked.alias("booked"),
        total_transferred.alias("transferred"),
        (total_booked - total_transferred).cast(MONEY).alias("difference"),
        reason.alias("reason"),
    )


# Movements that set a reserve, as opposed to using it.
SETTING_TYPES = ("initial_reserve", "reserve_adjustment")


def payments_over_reserve(changes: DataFrame) -> DataFrame:
    """Payments larger than the reserve held when they were made, and when that reserve was last set.

    A claim holds one reserve for each feature; its changes follow each other by date, then id. The
    amount held is the sum of all earlier changes. ``excess`` is what the reserve didn't cover.
    """
    once = changes.select("id", "claim_id", "feature_id", "type", "amount", "change_date").dropDuplicates(["id"])
    told = running_before(
        once,
        ["claim_id", "feature_id"],
        ["change_date", "id"],
        totals={"held_reserve": F.col("amount").cast(MONEY)},
        latest={"reserve_set_at": F.when(F.col("type").isin(*SETTING_TYPES), F.col("change_date"))},
    )
    payment = -F.col("amount").cast(MONEY)
    beyond = (F.col("type") == "paid") & (payment > 0) & (payment > F.col("held_reserve"))
    return told.where(beyond).select(
        F.col("id").alias("transaction_id"),
        F.col("claim_id").alias("claim_public_id"),
        "feature_id",
        F.col("change_date").alias("paid_at"),
        payment.cast(MONEY).alias("payment"),
        F.col("held_reserve").cast(MONEY).alias("held_reserve"),
        (payment - F.greatest("held_reserve", F.lit(0))).cast(MONEY).alias("excess"),
        "reserve_set_at",
    )
