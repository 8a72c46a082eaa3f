"""Ledger entries and ledger maintenance laws on small hand-built frames."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from covermark.plans import ledger_maintenance as lm
from covermark.plans import losses
from covermark.sources.store import scratch_path

CLAIMS = (
    "id long, public_id string, status string, policy_public_id string, incident_state string, "
    "incident_country string, submitting_user_id long, incident_date timestamp_ntz, "
    "submitted_at timestamp_ntz, test boolean, updated_at timestamp_ntz"
)
ITEMS = (
    "id long, public_id string, claim_id long, involved_vehicle_id long, feature_name string, item_type string, "
    "expense_type string, expense_title string, payout_invoice_id long, updated_at timestamp_ntz"
)
CHANGES = (
    "id long, claim_id string, claim_item_id string, feature_id string, type string, amount decimal(18,6), "
    "change_date timestamp_ntz, updated_at timestamp_ntz"
)
T = dt.datetime(2024, 3, 1, 10)


def _claims(spark):
    return spark.createDataFrame(
        [
            (1, "C1", "open", "POL1", "CA", "US", 5, T, T, False, T),
            (2, "C2", "open", "POL2", "CA", "US", 5, T, T, None, T),
            (3, "C3", "open", "POL3", "CA", "US", 5, T, T, True, T),
        ],
        CLAIMS,
    )


def test_reserve_example_and_test_claims(spark):
    items = spark.createDataFrame(
        [
            (1, "I1", 1, None, "collision", "loss", None, None, None, T),
            (2, "I2", 2, None, "collision", "expense", None, None, None, T),
            (3, "I3", 3, None, "collision", "loss", None, None, None, T),
        ],
        ITEMS,
    )
    changes = spark.createDataFrame(
        [
            (10, "C1", "I1", "f", "initial_reserve", Decimal(1000), T, T),
            (11, "C1", "I1", "f", "paid", Decimal(-400), T, T),
            (11, "C1", "I1", "f", "paid", Decimal(-400), T, T),
            (12, "C1", None, "f", "reserve_adjustment", None, T, T),
            (13, "C2", "I2", "f", "paid", Decimal(-50), T, T),
            (14, "C3", "I3", "f", "paid", Decimal(-50), T, T),
            (15, "C9", "I1", "f", "paid", Decimal(-50), T, T),
        ],
        CHANGES,
    )
    out = losses.reserve_entries(changes, items, _claims(spark))
    c1 = out.filter("claim_public_id = 'C1' and transaction_id in (10, 11)").dropDuplicates(["transaction_id"])
    totals = c1.agg(F.sum("direct_losses_paid"), F.sum("unpaid_losses_reported")).first()
    assert totals[0] == Decimal(400) and totals[1] == Decimal(600)
    assert out.filter("transaction_id = 11").count() == 2
    assert out.filter("transaction_id = 12").first().unpaid_losses_reported == 0
    expense = out.filter("transaction_id = 13").first()
    assert all(expense[m] == 0 for m in losses.BASE_MEASURES[:6])
    assert out.filter("transaction_id in (14, 15)").count() == 0


def test_fee_example(spark):
    fees = spark.createDataFrame(
        [(1, "C1", "collision::V1::0", "invoice_created", Decimal(100), T, T), (2, "C1", None, "payment", Decimal(100), T, T)],
        "id long, claim_public_id string, grouping_key string, event_type string, amount decimal(18,6), "
        "timestamp timestamp_ntz, updated_at timestamp_ntz",
    )
    out = losses.fee_entries(fees, _claims(spark))
    totals = out.agg(F.sum("adjusting_direct_lae_paid"), F.sum("adjusting_direct_unpaid_lae_reported")).first()
    assert totals[0] == Decimal(100) and totals[1] == Decimal(0)
    assert {r.transaction_id: r.feature_type for r in out.collect()} == {1: "collision", 2: None}


def test_salvage_events_and_attribution(spark):
    vehicles = spark.createDataFrame(
        [
            (1, 1, "LOT", Decimal(450), T, Decimal(500), T, T),
            (2, 1, None, Decimal(450), T, Decimal(500), T, T),
            (3, 2, None, None, None, None, None, T),
        ],
        "id long, claim_id long, salvage_lot_number string, final_salvage_amount decimal(18,6), "
        "final_salvage_amount_modified_date timestamp_ntz, expected_salvage_amount decimal(18,6), "
        "expected_salvage_amount_modified_date timestamp_ntz, updated_at timestamp_ntz",
    )
    events = losses.salvage_events(vehicles)
    assert events.filter("vehicle_id = 1").count() == 3
    assert events.filter("vehicle_id = 2").count() == 2
    assert events.filter("vehicle_id = 3").count() == 0
    items = spark.createDataFrame(
        [
            (1, "I1", 1, None, "comprehensive", "loss", None, None, None, T),
            (2, "I2", 1, None, "collision", "loss", None, None, None, T),
            (3, "I3", 2, None, "rental", "loss", None, None, None, T),
            (4, "I4", 2, None, "towing", "loss", None, None, None, T),
            (5, "I5", 2, None, None, "loss", None, None, None, T),
        ],
        ITEMS,
    )
    attribution = {(r.claim_id, r.feature_type) for r in losses.salvage_attribution(items).collect()}
    assert attribution == {(1, "collision"), (2, "rental"), (2, "towing")}
    entries = losses.salvage_entries(vehicles.filter("id = 1"), items, _claims(spark))
    totals = entries.agg(F.sum("salvage_received_direct"), F.sum("salvage_anticipated_direct")).first()
    assert totals[0] == Decimal(450) and totals[1] == Decimal(0)


def _ledger_row(claim, section, tid, day, amount, created):
    row = {
        "section": section,
        "transaction_id": tid,
        "claim_public_id": claim,
        "claim_internal_id": 1,
        "feature_type": "collision",
        "transaction_type": "paid",
        "accounting_date": day,
        "reporting_code": "Auto Physical Damage",
        "created_at": created,
        "record_type": "new",
        "comments": None,
    }
    for m in losses.MEASURES:
        row[m] = Decimal(amount) if m == "direct_losses_paid" else Decimal(0)
    return row


def _frame(spark, rows):
    schema = (
        "section string, transaction_id long, claim_public_id string, claim_internal_id long, feature_type string, "
        "transaction_type string, accounting_date date, reporting_code string, created_at timestamp_ntz, "
        "record_type string, comments string, " + ", ".join(f"{m} decimal(38,6)" for m in losses.MEASURES)
    )
    cols = [f.split()[0] for f in schema.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)


def test_watermark_ignores_same_day_rows(spark):
    d1, d2 = dt.date(2024, 5, 1), dt.date(2024, 5, 9)
    stored = _frame(
        spark,
        [
            _ledger_row("C1", "reserve", 1, d1, 5, dt.datetime(2024, 5, 2, 6)),
            _ledger_row("C1", "reserve", 2, d2, 5, dt.datetime(2024, 5, 9, 8)),
        ],
    )
    assert lm.ledger_watermark(stored).first().watermark == d1
    assert lm.ledger_watermark(stored.limit(0)).first().watermark is None


def test_load_appends_once(spark):
    d1, d2 = dt.date(2024, 5, 1), dt.date(2024, 5, 3)
    stored_rows = [_ledger_row("C1", "reserve", 1, d1, 5, dt.datetime(2024, 5, 2, 6))]
    fresh = _frame(spark, stored_rows + [_ledger_row("C1", "reserve", 2, d2, 7, None)]).drop(
        "created_at", "record_type", "comments"
    )
    store = lm.LedgerStore(spark, scratch_path(spark, "test-ledger"))
    store.create(_frame(spark, stored_rows))
    now = "2024-06-01 06:00:00"
    assert store.load(fresh, now) == 1
    assert store.load(fresh, now) == 0
    assert store.read().count() == 2


def test_reconcile_negate_restate_repair(spark):
    d1 = dt.date(2024, 5, 1)
    created = dt.datetime(2024, 5, 2, 6)
    source = [
        _ledger_row("C1", "reserve", 1, d1, 5, None),
        _ledger_row("C1", "reserve", 2, d1, 7, None),
        _ledger_row("C1", "reserve", 3, d1, 9, None),
    ]
    stored = [
        _ledger_row("C1", "reserve", 1, d1, 5, created),
        _ledger_row("C1", "reserve", 2, d1, 7, created),
        _ledger_row("C1", "reserve", 2, d1, 7, created),
    ]
    fresh = _frame(spark, source).drop("created_at", "record_type", "comments")
    stored_df = _frame(spark, stored)
    mismatched = {r.transaction_id for r in lm.reconcile_ledger(fresh, stored_df, "2024-07-01").collect()}
    assert mismatched == {2, 3}
    selected = lm.reconcile_ledger(fresh, stored_df, "2024-07-01")
    negations = lm.negate_entries(stored_df, selected, "2025-01-01 06:00:00", "ledger mismatch")
    assert negations.count() == 2
    assert {r.comments for r in negations.collect()} == {'{"reason":"ledger mismatch"}'}
    zero = stored_df.filter("transaction_id = 2").unionByName(negations).agg(F.sum("direct_losses_paid")).first()[0]
    assert zero == 0
    store = lm.LedgerStore(spark, scratch_path(spark, "test-ledger"))
    store.create(stored_df)
    counts = lm.repair_ledger(
        store, fresh, "2025-01-01 06:00:00", "ledger mismatch", "2024-07-01", scratch_path(spark, "test-backup")
    )
    assert counts["source_rows"] == counts["backup_rows"] == 3
    assert counts["negated"] == 2 and counts["restated"] == 2
    again = lm.transaction_totals(fresh, "2024-07-01", inclusive=False).subtract(
        lm.transaction_totals(store.read(), "2025-01-01")
    )
    assert again.count() == 0
    before = store.read().count()
    lm.repair_ledger(store, fresh, "2025-01-02 06:00:00", "ledger mismatch", "2024-07-01", scratch_path(spark, "b2"))
    assert store.read().count() == before


def test_repair_computes_the_sources_once(spark):
    day, created = dt.date(2024, 5, 1), dt.datetime(2024, 5, 2, 6)
    computed = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(number):
        computed.add(1)
        return number

    source = _frame(spark, [_ledger_row("C1", "reserve", i, day, i, None) for i in range(4)])
    fresh = source.drop("created_at", "record_type", "comments").withColumn("transaction_id", counted("transaction_id"))
    store = lm.LedgerStore(spark, scratch_path(spark, "test-ledger"))
    store.create(_frame(spark, [_ledger_row("C1", "reserve", i, day, 2, created) for i in range(4)]))
    counts = lm.repair_ledger(store, fresh, "2025-01-01 06:00:00", "mismatch", "2024-07-01", scratch_path(spark, "backup"))
    assert counts["negated"] == counts["restated"] == 3
    assert computed.value == 4


def test_stored_ledger_reads_only_window_months(spark):
    rows = [
        _ledger_row("C1", "reserve", 1, dt.date(2024, 1, 15), 5, dt.datetime(2024, 1, 16, 6)),
        _ledger_row("C1", "reserve", 2, dt.date(2024, 5, 3), 7, dt.datetime(2024, 5, 4, 6)),
    ]
    store = lm.LedgerStore(spark, scratch_path(spark, "test-ledger"))
    store.create(_frame(spark, rows))
    from covermark.plans.loss_reports import in_period

    period = in_period(store.read(), "2024-05-01", "2024-05-31")
    plan = period._jdf.queryExecution().executedPlan().toString()
    partition_filters = plan[plan.index("PartitionFilters: [") :].split("]")[0]
    assert "accounting_month" in partition_filters and "2024-05" in partition_filters
    assert [r.transaction_id for r in period.collect()] == [2]


def test_reconcile_both_ways_reports_ledger_only_transactions(spark):
    d1 = dt.date(2024, 5, 1)
    fresh = _frame(spark, [_ledger_row("C1", "reserve", 1, d1, 5, None)]).drop("created_at", "record_type", "comments")
    stored = _frame(
        spark,
        [
            _ledger_row("C1", "reserve", 1, d1, 5, dt.datetime(2024, 5, 2, 6)),
            _ledger_row("C1", "reserve", 9, d1, 3, dt.datetime(2024, 5, 2, 6)),
        ],
    )
    assert lm.reconcile_ledger(fresh, stored, "2024-07-01").count() == 0
    both = lm.reconcile_ledger(fresh, stored, "2024-07-01", both_ways=True)
    assert [r.transaction_id for r in both.collect()] == [9]


def test_digests_find_what_comparing_all_totals_finds(spark):
    """Missing, doubled and split transactions, one without amounts, a repair in between and lost digests."""
    created = dt.datetime(2024, 6, 2, 6)
    rows = [_ledger_row(f"C{i % 40}", "reserve", i, dt.date(2024, 1 + i % 6, 3), i % 7, created) for i in range(200)]
    stored = [row for i, row in enumerate(rows) if i % 31] + rows[40:43]
    fresh = _frame(spark, rows).drop("created_at", "record_type", "comments")
    store = lm.LedgerStore(spark, scratch_path(spark, "digest-ledger"))
    store.create(_frame(spark, stored[:120]))
    store.append(_frame(spark, stored[120:]))

    def check(as_of, through=None):
        expected = lm.reconcile_ledger(fresh, store.read(), as_of, stored_through=through)
        found = store.reconcile(fresh, as_of, through)
        assert found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0
        return expected.count()

    assert check("2024-07-01") > 5 and check("2024-04-03") > 0 and check("2024-04-02") > 0
    lm.repair_ledger(store, fresh, "2025-01-01 06:00:00", "mismatch", "2024-07-01", scratch_path(spark, "copy"))
    assert check("2024-07-01", "2025-01-01") == 0
    losses.write_ledger(store.read().limit(3).drop("accounting_month"), store.path)
    assert check("2024-07-01", "2025-01-01") > 0
