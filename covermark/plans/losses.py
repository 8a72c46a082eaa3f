"""The claims loss ledger: one entry shape for reserves, fees, subrogation and salvage.

Each source table becomes a *section* of entries with ten base measures (what
was paid, reserved or recovered). The sections are stacked first and enriched
with claim context once, so the claims and policies dimensions are joined one
time for all sections instead of once per section. Eight derived measures
follow from the base ones.

Claims flagged ``test`` are left out (a NULL flag counts as a real claim).
Rows whose claim is unknown drop out. Amounts are ``decimal(38,6)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from covermark.functions.money import MONEY
from covermark.operators.joins import hot_keys, lookup_join, split_hot_join

# The ten base measures of a ledger entry, in ledger column order.
BASE_MEASURES = (
    "direct_losses_paid",
    "unpaid_losses_reported",
    "defense_direct_lae_paid",
    "defense_direct_unpaid_lae_reported",
    "adjusting_direct_lae_paid",
    "adjusting_direct_unpaid_lae_reported",
    "salvage_received_direct",
    "salvage_anticipated_direct",
    "subro_received_direct",
    "subro_anticipated_direct",
)

# The eight measures derived from the base ones, in ledger column order.
DERIVED_MEASURES = (
    "losses_paid_direct_net_of_salvage_subro",
    "unpaid_losses_net_of_salvage_subro",
    "losses_incurred_direct",
    "direct_lae_paid",
    "direct_unpaid_lae_reported",
    "defense_direct_lae_incurred",
    "adjusting_direct_lae_incurred",
    "lae_incurred_direct",
)

MEASURES = BASE_MEASURES + DERIVED_MEASURES

# Reserve movement types that settle money (payments and deductibles).
SETTLED_TYPES = ("paid", "payment_failed", "deductible_utilized", "deductible_unutilized")

# Car covers and the statutory reporting line each one is reported under.
REPORTING_CODES = {
    "collision": "Auto Physical Damage",
    "comprehensive": "Auto Physical Damage",
    "rental": "Auto Physical Damage",
    "property_damage_liability": "Other PP Auto Liability",
    "bodily_injury_liability": "Other PP Auto Liability",
    "um_pd": "Other PP Auto Liability",
    "uim_pd": "Other PP Auto Liability",
    "um_bi": "Other PP Auto Liability",
    "uim_bi": "Other PP Auto Liability",
    "medical_payments": "Other PP Auto Liability",
    "personal_injury_protection": "PP Auto No-Fault (PIP)",
}

# Salvage covers in order of preference: collision, then comprehensive, then any other.
SALVAGE_COVER_RANK = {"collision": 1, "comprehensive": 2}

LINE_OF_BUSINESS = "CAR"
FORM = "PP"

# Columns that identify and describe an entry before claim context is added.
ENTRY_KEYS = (
    "section",
    "transaction_id",
    "claim_public_id",
    "claim_internal_id",
    "feature_type",
    "transaction_type",
    "accounting_date",
)

CONTEXT_COLUMNS = (
    "status",
    "state_claim_occurred",
    "country_claim_occurred",
    "time_of_loss",
    "report_time",
    "policy",
    "policy_internal_id",
)

LEDGER_COLUMNS = (
    ENTRY_KEYS
    + CONTEXT_COLUMNS
    + ("reporting_code", "line_of_business", "form", "catastrophe_number")
    + MEASURES
)

# The columns of the stored (append-only) ledger: entry, reporting line, load stamp, measures.
STORED_COLUMNS = ENTRY_KEYS + ("reporting_code", "created_at", "record_type", "comments") + MEASURES

# The three columns that name one transaction of the ledger.
TRANSACTION_KEY = ("claim_public_id", "section", "transaction_id")


def _zero() -> Column:
    return F.lit(0).cast(MONEY)


def _money(c: Column) -> Column:
    return c.cast(MONEY)


def real_claims(claims: DataFrame) -> DataFrame:
    """Claims that are not test claims (a NULL test flag counts as real)."""
    return claims.filter(F.col("test").isNull() | ~F.col("test"))


def _claim_ids(claims: DataFrame) -> DataFrame:
    return real_claims(claims).select(
        F.col("public_id").alias("claim_public_id"), F.col("id").alias("claim_internal_id")
    )


def claim_context(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """One row per non-test claim with its policy and place of loss.

    The policy is found by its public id; an unknown policy leaves the
    internal id and effective date NULL.
    """
    c = real_claims(claims).select(
        F.col("id").alias("claim_internal_id"),
        F.col("public_id").alias("claim_public_id"),
        "status",
        F.col("policy_public_id").alias("policy"),
        F.col("incident_state").alias("state"),
        F.col("incident_country").alias("country"),
        F.col("incident_date").alias("time_of_loss"),
        F.col("submitted_at").alias("report_time"),
    )
    p = policies.select(
        F.col("encrypted_id").alias("policy"),
        F.col("id").alias("policy_internal_id"),
        F.col("effective_date").alias("policy_effective_date"),
    )
    joined = lookup_join(c, p, "policy", hot_keys(c.select("policy"), "policy"))
    return joined.select(
        "claim_internal_id",
        "claim_public_id",
        "status",
        "policy",
        "policy_internal_id",
        "policy_effective_date",
        "state",
        "country",
        "time_of_loss",
        "report_time",
    )


def _reserve_rows(changes: DataFrame, items: DataFrame) -> DataFrame:
    """Reserve movements with their item's cover and type, before the claim filter."""
    i = items.select(
        F.col("public_id").alias("claim_item_id"),
        F.col("feature_name").alias("feature_type"),
        "item_type",
        "expense_type",
    )
    rows = lookup_join(
        changes.select(
            "id", F.col("claim_id").alias("claim_public_id"), "claim_item_id", "type", "amount", "change_date"
        ),
        i,
        "claim_item_id",
        hot_keys(changes.select("claim_item_id"), "claim_item_id"),
    )
    a = F.coalesce(F.col("amount"), F.lit(0)).cast(MONEY)
    settled = F.col("type").isin(*SETTLED_TYPES)
    paid = F.when(settled, -a).otherwise(_zero())
    is_loss = F.col("item_type").isNull() | (F.col("item_type") == "loss")
    is_expense = F.col("item_type") == "expense"
    is_defense = is_expense & (F.col("expense_type") == "defense_and_cost_containment")
    is_adjusting = is_expense & F.col("expense_type").isNotNull() & ~is_defense

    def part(flag: Column, value: Column) -> Column:
        return F.when(flag, value).otherwise(_zero())

    return rows.select(
        F.lit("reserve").alias("section"),
        F.col("id").cast(LongType()).alias("transaction_id"),
        "claim_public_id",
        "feature_type",
        F.col("type").alias("transaction_type"),
        F.to_date("change_date").alias("accounting_date"),
        part(is_loss, paid).alias("direct_losses_paid"),
        part(is_loss, a).alias("unpaid_losses_reported"),
        part(is_defense, paid).alias("defense_direct_lae_paid"),
        part(is_defense, a).alias("defense_direct_unpaid_lae_reported"),
        part(is_adjusting, paid).alias("adjusting_direct_lae_paid"),
        part(is_adjusting, a).alias("adjusting_direct_unpaid_lae_reported"),
    )


def _fee_rows(fees: DataFrame) -> DataFrame:
    """Adjuster fees as adjusting expense: paid on a payment, unpaid otherwise."""
    a = F.col("amount").cast(MONEY)
    is_payment = F.col("event_type") == "payment"
    return fees.select(
        F.lit("fees").alias("section"),
        F.col("id").cast(LongType()).alias("transaction_id"),
        F.col("claim_public_id"),
        F.split_part(F.col("grouping_key"), F.lit("::"), F.lit(1)).alias("feature_type"),
        F.col("event_type").alias("transaction_type"),
        F.to_date("timestamp").alias("accounting_date"),
        F.when(is_payment, a).otherwise(_zero()).alias("adjusting_direct_lae_paid"),
        F.when(is_payment, -a).otherwise(a).alias("adjusting_direct_unpaid_lae_reported"),
    )


def _subrogation_rows(logs: DataFrame) -> DataFrame:
    """Subrogation log entries: funds recovered and the change in expected recovery."""
    return logs.select(
        F.lit("subro").alias("section"),
        F.col("id").cast(LongType()).alias("transaction_id"),
        F.col("claim_public_id"),
        "feature_type",
        F.col("change_type").alias("transaction_type"),
        F.to_date("timestamp").alias("accounting_date"),
        F.coalesce(F.col("recovered_funds_change"), F.lit(0)).cast(MONEY).alias("subro_received_direct"),
        F.coalesce(F.col("estimated_recovery_change"), F.lit(0)).cast(MONEY).alias("subro_anticipated_direct"),
    )


def _with_claim_ids(rows: DataFrame, claims: DataFrame, hot: list) -> DataFrame:
    """Rows of real claims, by claim public id, with the claim's internal id; ``hot`` keys join by broadcast."""
    return split_hot_join(rows, _claim_ids(claims), "claim_public_id", hot)


def _hot_claims(source: DataFrame, column: str) -> list:
    """Claim public ids holding a large share of a source table's rows."""
    return hot_keys(source.select(column), column)


def reserve_entries(changes: DataFrame, items: DataFrame, claims: DataFrame) -> DataFrame:
    """Each reserve movement split into paid and unpaid loss, defense and adjusting amounts.

    A settling movement (payment or deductible) moves the amount out of the
    unpaid reserve and into paid. An expense item without an expense type
    reaches no measure. Repeated source rows each give an entry.
    """
    rows = _with_claim_ids(_reserve_rows(changes, items), claims, _hot_claims(changes, "claim_id"))
    return rows.select(*ENTRY_KEYS, *BASE_MEASURES[:6])


def fee_entries(fees: DataFrame, claims: DataFrame) -> DataFrame:
    """Adjuster fees as adjusting expense; the cover is the first piece of the grouping key."""
    rows = _with_claim_ids(_fee_rows(fees), claims, _hot_claims(fees, "claim_public_id"))
    return rows.select(*ENTRY_KEYS, "adjusting_direct_lae_paid", "adjusting_direct_unpaid_lae_reported")


def subrogation_entries(logs: DataFrame, claims: DataFrame) -> DataFrame:
    """Received and anticipated subrogation per log entry; unchanged amounts count as 0."""
    rows = _with_claim_ids(_subrogation_rows(logs), claims, _hot_claims(logs, "claim_public_id"))
    return rows.select(*ENTRY_KEYS, "subro_received_direct", "subro_anticipated_direct")


def salvage_events(vehicles: DataFrame) -> DataFrame:
    """Up to three salvage events per involved vehicle.

    ``final``: the wreck was sold; ``expected``: the estimate; and
    ``expected_reversal``: the estimate taken back when the sale is final,
    which happens only for vehicles with a salvage lot number. One scan; the
    events come out of an array of structs.
    """
    final = F.col("final_salvage_amount")
    expected = F.col("expected_salvage_amount")
    final_at = F.col("final_salvage_amount_modified_date")

    def event(kind: str, when: Column, at: Column, amount: Column) -> Column:
        return F.when(
            when,
            F.struct(
                F.lit(kind).alias("event_kind"),
                at.alias("event_time"),
                amount.cast(MONEY).alias("amount"),
            ),
        )

    events = F.filter(
        F.array(
            event("final", final.isNotNull(), final_at, final),
            event("expected", expected.isNotNull(), F.col("expected_salvage_amount_modified_date"), expected),
            event(
                "expected_reversal",
                final.isNotNull() & expected.isNotNull() & F.col("salvage_lot_number").isNotNull(),
                final_at,
                -expected,
            ),
        ),
        lambda e: e.isNotNull(),
    )
    return vehicles.select(
        F.col("id").cast(LongType()).alias("vehicle_id"),
        F.col("claim_id").cast(LongType()).alias("claim_id"),
        F.inline(events),
    )


def salvage_attribution(items: DataFrame) -> DataFrame:
    """The cover a claim's salvage is booked to: collision, else comprehensive, else every other cover.

    One aggregation per claim: the set of (rank, cover) pairs of its items is
    bounded by the number of distinct covers, and the best rank picks from it.
    """
    rank = F.coalesce(
        F.create_map(*[F.lit(x) for kv in SALVAGE_COVER_RANK.items() for x in kv])[F.col("feature_name")],
        F.lit(3),
    )
    per_claim = (
        items.filter(F.col("feature_name").isNotNull())
        .select(F.col("claim_id").cast(LongType()).alias("claim_id"), F.struct(rank.alias("rank"), F.col("feature_name").alias("feature_type")).alias("cover"))
        .groupBy("claim_id")
        .agg(F.min("cover.rank").alias("best"), F.collect_set("cover").alias("covers"))
    )
    return (
        per_claim.select("claim_id", "best", F.explode("covers").alias("cover"))
        .filter(F.col("cover.rank") == F.col("best"))
        .select("claim_id", F.col("cover.feature_type").alias("feature_type"), F.col("cover.rank").cast("int").alias("rank"))
    )


def _salvage_rows(vehicles: DataFrame, items: DataFrame) -> DataFrame:
    events = salvage_events(vehicles)
    attributed = events.join(
        salvage_attribution(items).select(F.col("claim_id"), "feature_type"), "claim_id"
    )
    final = F.col("event_kind") == "final"
    return attributed.select(
        F.lit("salvage").alias("section"),
        F.col("vehicle_id").alias("transaction_id"),
        F.col("claim_id").alias("claim_internal_id"),
        "feature_type",
        F.col("event_kind").alias("transaction_type"),
        F.to_date("event_time").alias("accounting_date"),
        F.when(final, F.col("amount")).otherwise(_zero()).alias("salvage_received_direct"),
        F.when(final, _zero()).otherwise(F.col("amount")).alias("salvage_anticipated_direct"),
    )


def salvage_entries(vehicles: DataFrame, items: DataFrame, claims: DataFrame) -> DataFrame:
    """Salvage per event and attributed cover: sales received, estimates anticipated.

    The transaction id is the vehicle id, so it is not unique: one vehicle
    has up to three events, and tied covers repeat each event.
    """
    rows = _salvage_rows(vehicles, items).join(_claim_ids(claims), "claim_internal_id")
    return rows.select(*ENTRY_KEYS, "salvage_received_direct", "salvage_anticipated_direct")


def reporting_code(feature: Column) -> Column:
    """The reporting line of a car cover; ``'unknown'`` for other covers and NULL."""
    mapping = F.create_map(*[F.lit(x) for kv in REPORTING_CODES.items() for x in kv])
    return F.coalesce(mapping[feature], F.lit("unknown"))


def derived_measures() -> list[Column]:
    """The eight derived measures as expressions over the ten base ones."""
    c = F.col
    net_paid = c("direct_losses_paid") - c("salvage_received_direct") - c("subro_received_direct")
    net_unpaid = c("unpaid_losses_reported") - c("salvage_anticipated_direct") - c("subro_anticipated_direct")
    lae_paid = c("defense_direct_lae_paid") + c("adjusting_direct_lae_paid")
    lae_unpaid = c("defense_direct_unpaid_lae_reported") + c("adjusting_direct_unpaid_lae_reported")
    return [
        _money(net_paid).alias("losses_paid_direct_net_of_salvage_subro"),
        _money(net_unpaid).alias("unpaid_losses_net_of_salvage_subro"),
        _money(net_paid + net_unpaid).alias("losses_incurred_direct"),
        _money(lae_paid).alias("direct_lae_paid"),
        _money(lae_unpaid).alias("direct_unpaid_lae_reported"),
        _money(c("defense_direct_lae_paid") + c("defense_direct_unpaid_lae_reported")).alias("defense_direct_lae_incurred"),
        _money(c("adjusting_direct_lae_paid") + c("adjusting_direct_unpaid_lae_reported")).alias("adjusting_direct_lae_incurred"),
        _money(lae_paid + lae_unpaid).alias("lae_incurred_direct"),
    ]


def loss_ledger(
    changes: DataFrame,
    items: DataFrame,
    fees: DataFrame,
    logs: DataFrame,
    vehicles: DataFrame,
    claims: DataFrame,
    policies: DataFrame,
) -> DataFrame:
    """Every reserve, fee, subrogation and salvage entry in one ledger shape.

    The three sections keyed by claim public id are stacked and joined to the
    claim context once; salvage, keyed by the claim's internal id, joins it
    separately. Measures a section lacks are 0. Reporting line, constants and
    the derived measures are column expressions added in one projection.
    """
    cols =["section", "transaction_id", "claim_public_id", "feature_type", "transaction_type", "accounting_date"]
    by_public = [_reserve_rows(changes, items), _fee_rows(fees), _subrogation_rows(logs)]
    stacked = None
    for rows in by_public:
        proj = rows.select(
            *cols, *[(F.col(m) if m in rows.columns else _zero()).alias(m) for m in BASE_MEASURES]
        )
        stacked = proj if stacked is None else stacked.unionByName(proj)
    ctx = claim_context(claims, policies)
    ctx_cols = [
        "claim_internal_id",
        "status",
        F.col("state").alias("state_claim_occurred"),
        F.col("country").alias("country_claim_occurred"),
        "time_of_loss",
        "report_time",
        "policy",
        "policy_internal_id",
    ]
    hot = sorted(
        set(_hot_claims(changes, "claim_id"))
        | set(_hot_claims(fees, "claim_public_id"))
        | set(_hot_claims(logs, "claim_public_id"))
    )
    public_part = split_hot_join(stacked, ctx.select("claim_public_id", *ctx_cols), "claim_public_id", hot)
    salvage = _salvage_rows(vehicles, items)
    salvage = salvage.select(
        *[c for c in cols if c != "claim_public_id"],
        "claim_internal_id",
        *[(F.col(m) if m in salvage.columns else _zero()).alias(m) for m in BASE_MEASURES],
    )
    salvage_part = salvage.join(
        ctx.select("claim_public_id", *ctx_cols), "claim_internal_id"
    )
    entries = public_part.unionByName(salvage_part)
    return entries.select(
        *ENTRY_KEYS,
        *CONTEXT_COLUMNS,
        reporting_code(F.col("feature_type")).alias("reporting_code"),
        F.lit(LINE_OF_BUSINESS).alias("line_of_business"),
        F.lit(FORM).alias("form"),
        F.lit("").alias("catastrophe_number"),
        *BASE_MEASURES,
        *derived_measures(),
    )


def ledger_by_reporting_code(ledger: DataFrame) -> DataFrame:
    """Monthly totals per reporting line: paid, unpaid, incurred losses and LAE, entries, claims."""
    return ledger.groupBy(
        "reporting_code", F.trunc("accounting_date", "month").alias("month")
    ).agg(
        _money(F.sum("direct_losses_paid")).alias("direct_losses_paid"),
        _money(F.sum("unpaid_losses_reported")).alias("unpaid_losses_reported"),
        _money(F.sum("losses_incurred_direct")).alias("losses_incurred_direct"),
        _money(F.sum("lae_incurred_direct")).alias("lae_incurred_direct"),
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("claim_public_id").alias("claims"),
    )


# The partition column of a stored ledger: the accounting month as text, 'yyyy-MM'.
PARTITION_COLUMN = "accounting_month"


def write_ledger(ledger: DataFrame, path: str, mode: str = "append") -> None:
    """Write ledger rows partitioned by accounting month, so date windows read only their months."""
    (
        ledger.withColumn(PARTITION_COLUMN, F.date_format("accounting_date", "yyyy-MM"))
        .hint("rebalance", PARTITION_COLUMN)
        .write.mode(mode)
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )


def read_ledger(spark, path: str) -> DataFrame:
    """Read a ledger written by ``write_ledger``; its month column stays, for pruning."""
    return spark.read.parquet(path).withColumn(PARTITION_COLUMN, F.col(PARTITION_COLUMN).cast("string"))


def accounting_window(
    ledger: DataFrame,
    after=None,
    before=None,
    from_=None,
    through=None,
) -> Column:
    """Rows whose accounting date is after / before / from / through the given dates.

    When the ledger carries its month partition column, the same bounds are
    also stated on the month, so a stored ledger reads only the months in the
    window instead of every file.
    """
    from covermark.functions.dates import as_date

    d = F.col("accounting_date")
    cond = F.lit(True)
    low = after if after is not None else from_
    high = before if before is not None else through
    if after is not None:
        cond = cond & (d > as_date(after))
    if from_ is not None:
        cond = cond & (d >= as_date(from_))
    if before is not None:
        cond = cond & (d < as_date(before))
    if through is not None:
        cond = cond & (d <= as_date(through))
    if PARTITION_COLUMN in ledger.columns:
        month = F.col(PARTITION_COLUMN)
        if low is not None:
            cond = cond & (month >= F.date_format(as_date(low), "yyyy-MM"))
        if high is not None:
            cond = cond & (month <= F.date_format(as_date(high), "yyyy-MM"))
    return cond
