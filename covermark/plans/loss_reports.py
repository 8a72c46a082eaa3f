"""Loss reports read from the stored ledger.

A period report keeps every ledger row of the period with its own amounts and
gives it the latest known attributes of its claim and of its transaction.
"Latest" is decided by aggregating a struct (``max`` over an ordering key
plus the attributes), which Spark combines partially on the map side, so a
claim or transaction with very many rows never lands in one task; the
attributes are then joined back on the claim and transaction keys.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType

from covermark.functions.dates import as_date, quarter_end
from covermark.functions.money import MONEY
from covermark.operators.grouping import latest_per_key
from covermark.operators.joins import hot_keys, split_hot_join
from covermark.operators.shape import align_union
from covermark.plans.losses import MEASURES, accounting_window


def in_period(ledger: DataFrame, start: str | _dt.date, end: str | _dt.date) -> DataFrame:
    """Rows with ``start <= accounting_date <= end``; on a month-partitioned ledger only those months are read."""
    return ledger.filter(accounting_window(ledger, from_=start, through=end))


def eligible_claims(
    ledger: DataFrame, start: str | _dt.date, end: str | _dt.date, countries: Sequence[str]
) -> DataFrame:
    """Claims with a row in the period in one of ``countries`` and no cancelled row in the period.

    Countries match exactly. A claim cancelled only outside the period stays.
    """
    rows = in_period(ledger, start, end)
    flags = rows.groupBy("claim_public_id").agg(
        F.max(F.coalesce(F.col("country_claim_occurred").isin(*countries), F.lit(False))).alias("in_country"),
        F.max(F.coalesce(F.col("status") == "cancelled", F.lit(False))).alias("cancelled"),
    )
    return flags.filter(F.col("in_country") & ~F.col("cancelled")).select("claim_public_id")


def latest_ledger_records(ledger: DataFrame) -> DataFrame:
    """The newest stored row per (section, claim, transaction): latest accounting date, then creation.

    Rows tied on both are resolved by the remaining column values, so the
    choice is deterministic.
    """
    return latest_per_key(
        ledger,
        ["section", "claim_public_id", "transaction_id"],
        [F.col("accounting_date"), F.col("created_at")],
    ).select(*ledger.columns)


# The claim-wide attributes a period report takes from the claim's newest row.
CLAIM_ATTRIBUTES = ("status", "time_of_loss", "report_time", "policy", "policy_internal_id", "form", "state_claim_occurred")
# The attributes a period report takes from the transaction's newest row.
TRANSACTION_ATTRIBUTES = ("feature_type", "transaction_type", "reporting_code", "line_of_business")
# The per-section id that names a transaction in a period report.
REPORT_SECTIONS = ("reserve", "fees", "subro", "salvage")


def country_loss_report(
    ledger: DataFrame,
    start: str | _dt.date,
    end: str | _dt.date,
    countries: Sequence[str],
    effective_dates: DataFrame | None = None,
    payors: DataFrame | None = None,
) -> DataFrame:
    """Period loss report for ``countries``.

    The period filter comes first, so eligibility and "latest" see only the
    period. Each row of an eligible claim keeps its amounts, accounting
    date and creation time, and takes the claim-wide attributes of the
    claim's newest row (by ``created_at``) and the transaction attributes of
    the transaction's newest row (by accounting date, creation time).
    ``effective_dates`` (claim_internal_id, policy_effective_date) adds the
    policy effective date, and ``payors`` (transaction_id, claim_payor) who paid the reserve entries.
    """
    period = in_period(ledger, start, end)
    hot = hot_keys(period.select("claim_public_id"), "claim_public_id")
    rows = split_hot_join(period, eligible_claims(ledger, start, end, countries), "claim_public_id", hot, "left_semi")
    claim_latest = latest_per_key(
        rows.select("claim_public_id", "created_at", "accounting_date", "transaction_id", "section", *CLAIM_ATTRIBUTES),
        ["claim_public_id"],
        [F.col("created_at"), F.col("accounting_date"), F.col("section"), F.col("transaction_id")],
    ).select("claim_public_id", *[F.col(c).alias(f"claim_{c}") for c in CLAIM_ATTRIBUTES])
    txn_key = ["claim_public_id", "section", "transaction_id"]
    txn_latest = latest_per_key(
        rows.select(*txn_key, "accounting_date", "created_at", *TRANSACTION_ATTRIBUTES),
        txn_key,
        [F.col("accounting_date"), F.col("created_at")],
    ).select(*txn_key, *[F.col(c).alias(f"txn_{c}") for c in TRANSACTION_ATTRIBUTES])
    # A claim with a large share of the period's rows meets its one attribute row by broadcast.
    out = split_hot_join(rows, claim_latest, "claim_public_id", hot).join(txn_latest, txn_key)
    if effective_dates is not None:
        out = out.join(
            effective_dates.select("claim_internal_id", "policy_effective_date"), "claim_internal_id", "left"
        )
    else:
        out = out.withColumn("policy_effective_date", F.lit(None).cast("timestamp_ntz"))
    if payors is not None:
        paid = payors.select(F.lit("reserve").alias("section"), "transaction_id", "claim_payor").dropDuplicates(["transaction_id"])
        out = out.join(paid, ["section", "transaction_id"], "left")
    else:
        out = out.withColumn("claim_payor", F.lit(None).cast(StringType()))
    measures = [m for m in CONSOLIDATED_SCHEMA if m in MEASURES]
    return out.select(
        F.col("claim_public_id").alias("general_claim"),
        "claim_internal_id",
        F.col("country_claim_occurred").alias("country"),
        F.col("claim_status").alias("status"),
        F.col("txn_feature_type").alias("feature_type"),
        "claim_payor",
        F.col("claim_time_of_loss").alias("time_of_loss"),
        F.col("claim_report_time").alias("report_time"),
        F.when(F.col("txn_transaction_type") == "final_payment", "open")
        .otherwise(F.col("txn_transaction_type"))
        .alias("transaction_type"),
        "accounting_date",
        F.lit(None).cast(StringType()).alias("cohort_id"),
        F.lit(None).cast(StringType()).alias("cohort"),
        F.col("claim_policy").alias("policy"),
        F.col("claim_policy_internal_id").alias("policy_internal_id"),
        F.col("claim_form").alias("form"),
        F.col("txn_line_of_business").alias("line_of_business"),
        F.col("claim_state_claim_occurred").alias("state"),
        F.col("policy_effective_date").alias("effective_date"),
        *measures,
        "created_at",
        "catastrophe_number",
        F.col("txn_reporting_code").alias("reporting_code"),
        "state_claim_occurred",
        "country_claim_occurred",
        "section",
        "transaction_id",
    )


# The 45 columns of the consolidated multi-product loss report, in order.
CONSOLIDATED_SCHEMA = {
    "general_claim": StringType(),
    "claim_internal_id": LongType(),
    "country": StringType(),
    "status": StringType(),
    "feature_id": StringType(),
    "feature_group": StringType(),
    "feature_type": StringType(),
    "claim_payor": StringType(),
    "time_of_loss": "timestamp_ntz",
    "report_time": "timestamp_ntz",
    "transaction_type": StringType(),
    "accounting_date": DateType(),
    "cohort_id": StringType(),
    "cohort": StringType(),
    "policy": StringType(),
    "policy_internal_id": LongType(),
    "form": StringType(),
    "line_of_business": StringType(),
    "state": StringType(),
    "effective_date": "timestamp_ntz",
    "direct_losses_paid": MONEY,
    "salvage_received_direct": MONEY,
    "subro_received_direct": MONEY,
    "unpaid_losses_reported": MONEY,
    "salvage_anticipated_direct": MONEY,
    "subro_anticipated_direct": MONEY,
    "losses_incurred_direct": MONEY,
    "defense_direct_lae_paid": MONEY,
    "adjusting_direct_lae_paid": MONEY,
    "direct_lae_paid": MONEY,
    "losses_paid_direct_net_of_salvage_subro": MONEY,
    "defense_direct_unpaid_lae_reported": MONEY,
    "adjusting_direct_unpaid_lae_reported": MONEY,
    "direct_unpaid_lae_reported": MONEY,
    "unpaid_losses_net_of_salvage_subro": MONEY,
    "defense_direct_lae_incurred": MONEY,
    "adjusting_direct_lae_incurred": MONEY,
    "lae_incurred_direct": MONEY,
    "created_at": "timestamp_ntz",
    "catastrophe_number": StringType(),
    "reporting_code": StringType(),
    "state_claim_occurred": StringType(),
    "country_claim_occurred": StringType(),
    "expense_title": StringType(),
    "vendor_engaged": StringType(),
}

# Home and pet reports keep salvage and subrogation as one amount, reported in the subro columns.
HOME_RENAMES = {
    "salvage_and_subro_received_direct": "subro_received_direct",
    "salvage_and_subro_anticipated_direct": "subro_anticipated_direct",
}
# Pet reports also spell defence with a c and call the cover "feature".
PET_RENAMES = {
    **HOME_RENAMES,
    "feature": "feature_type",
    "defence_direct_lae_paid": "defense_direct_lae_paid",
    "defence_direct_unpaid_lae_reported": "defense_direct_unpaid_lae_reported",
    "defence_direct_lae_incurred": "defense_direct_lae_incurred",
}
# Columns a home or pet report does not fill in the consolidated shape.
HOME_BLANKS = (
    "feature_group",
    "salvage_received_direct",
    "salvage_anticipated_direct",
    "losses_paid_direct_net_of_salvage_subro",
    "unpaid_losses_net_of_salvage_subro",
    "catastrophe_number",
    "reporting_code",
    "state_claim_occurred",
    "country_claim_occurred",
    "expense_title",
    "vendor_engaged",
)
PET_BLANKS = HOME_BLANKS + ("claim_internal_id", "status", "feature_id", "policy_internal_id", "form", "line_of_business")


def _conform(df: DataFrame, renames: dict, blanks: Sequence[str], constants: dict | None = None) -> DataFrame:
    constants = constants or {}
    cols = []
    present = {renames.get(c, c): c for c in df.columns}
    for name, t in CONSOLIDATED_SCHEMA.items():
        if name in constants:
            value = F.lit(constants[name])
        elif name in blanks or name not in present:
            value = F.lit(None)
        else:
            value = F.col(present[name])
        cols.append(value.cast(t).alias(name))
    return df.select(*cols)


def consolidate_loss_reports(
    car: DataFrame | None = None,
    us_home: DataFrame | None = None,
    eu_home: DataFrame | None = None,
    pet: DataFrame | None = None,
) -> DataFrame:
    """Stack the car, US home, EU home and pet period reports in one 45-column shape.

    Car has no feature id and never fills the feature group or vendor. Home
    and pet reports put combined salvage-and-subro amounts in the subro
    columns and leave salvage and both net columns NULL; pet renames its
    cover and defence columns and is always country ``'us'``. Any report may
    be left out.
    """
    parts = []
    if car is not None:
        parts.append(_conform(car, {}, ("feature_id", "feature_group", "vendor_engaged")))
    if us_home is not None:
        parts.append(_conform(us_home, HOME_RENAMES, HOME_BLANKS))
    if eu_home is not None:
        parts.append(_conform(eu_home, HOME_RENAMES, HOME_BLANKS))
    if pet is not None:
        parts.append(_conform(pet, PET_RENAMES, PET_BLANKS, {"country": "us"}))
    return align_union(parts, dict(CONSOLIDATED_SCHEMA))


def all_lines_report(
    car: DataFrame, home: DataFrame, pet: DataFrame, start: str | _dt.date, end: str | _dt.date
) -> DataFrame:
    """The period's reports of all lines in the consolidated shape.

    ``car`` is a country report of that period. Of the home and pet reports the rows dated in the period
    count; home rows abroad take the place of the European report.
    """
    home, pet = in_period(home, start, end), in_period(pet, start, end)
    domestic = F.coalesce(clean_state(F.col("country")) == "US", F.lit(True))
    return consolidate_loss_reports(car, home.where(domestic), home.where(~domestic), pet)


def register_loss_report(ledger: DataFrame, name: str = "loss_report") -> None:
    """Let SQL select the report of any period and countries from the stored ``ledger``.

    ``SELECT * FROM loss_report(DATE'2024-01-01', DATE'2024-06-30', array('US'))`` or, with bound arguments,
    ``spark.sql("SELECT * FROM loss_report(:start, :end, :countries)", args={...})``. The function lasts as
    long as the session and reads only the months of the period.
    """
    view = f"{name}_ledger"
    ledger.createOrReplaceTempView(view)
    body = (Path(__file__).parent / "sql" / "loss_report_function.sql").read_text()
    ledger.sparkSession.sql(body.format(name=name, ledger=view))


SPARE_COLUMNS = 20


def period_export(consolidated: DataFrame, period_end: str | _dt.date) -> DataFrame:
    """The consolidated report for export: month, quarter end, text timestamps and spare columns.

    ``month`` is the period argument as given; ``quarter`` the last day of
    its quarter. Timestamps become text to the second. Twenty NULL spare
    columns follow for the receiving system.
    """
    month = as_date(period_end)
    as_text = {"time_of_loss", "report_time", "created_at"}
    body = [
        F.substring(F.col(c).cast("string"), 1, 19).alias(c) if c in as_text else F.col(c)
        for c in CONSOLIDATED_SCHEMA
    ]
    return consolidated.select(
        month.alias("month"),
        quarter_end(month).alias("quarter"),
        *body,
        *[F.lit(None).cast(StringType()).alias(f"dummy_{i}") for i in range(1, SPARE_COLUMNS + 1)],
    )


def clean_state(c: Column) -> Column:
    """State code upper-cased and trimmed; NULL stays NULL."""
    return F.upper(F.trim(c))


def loss_ratio_by_state_month(earned: DataFrame, policies: DataFrame, ledger: DataFrame) -> DataFrame:
    """Earned premium against incurred loss and LAE per state and month.

    Earned premium takes the policy's state, losses the state where the claim
    occurred, both cleaned. Each side is aggregated before the full outer
    join, so the join sees one row per state and month.
    """
    p = policies.select(F.col("id").alias("policy_id"), clean_state(F.col("state")).alias("state"))
    # Earned postings are summed per policy and month before the policy join,
    # so a policy that posts daily reaches the join as one row per month.
    per_policy = earned.groupBy("policy_id", F.trunc("accounting_date", "month").alias("month")).agg(
        F.sum("value").alias("earned")
    )
    e = (
        per_policy.join(p, "policy_id", "left")
        .groupBy("state", "month")
        .agg(F.sum("earned").cast(MONEY).alias("earned"))
    )
    i = ledger.groupBy(
        clean_state(F.col("state_claim_occurred")).alias("state"), F.trunc("accounting_date", "month").alias("month")
    ).agg(F.sum(F.col("losses_incurred_direct") + F.col("lae_incurred_direct")).cast(MONEY).alias("incurred"))
    joined = e.alias("e").join(
        i.alias("i"),
        F.col("e.state").eqNullSafe(F.col("i.state")) & (F.col("e.month") == F.col("i.month")),
        "full",
    )
    earned_amt = F.coalesce(F.col("e.earned"), F.lit(0).cast(MONEY))
    incurred_amt = F.coalesce(F.col("i.incurred"), F.lit(0).cast(MONEY))
    return joined.select(
        F.coalesce(F.col("e.state"), F.col("i.state")).alias("state"),
        F.coalesce(F.col("e.month"), F.col("i.month")).alias("month"),
        earned_amt.cast(MONEY).alias("earned"),
        incurred_amt.cast(MONEY).alias("incurred"),
        F.when(earned_amt == 0, F.lit(None).cast("double"))
        .otherwise(incurred_amt.cast("double") / earned_amt.cast("double"))
        .alias("loss_ratio"),
    )


def claim_incurred_quantiles(ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of incurred loss per claim, per reporting line.

    Incurred loss is summed per claim and line first (one row per pair), then
    ``percentile_approx`` keeps a bounded sketch per line, so a line with
    millions of claims never gathers them in one place. ``accuracy`` 10,000
    bounds the rank error to 1/10,000 of the line's claims.
    """
    per_claim = ledger.groupBy("reporting_code", "claim_public_id").agg(
        F.sum("losses_incurred_direct").cast("double").alias("x")
    )
    q = F.percentile_approx("x", [0.5, 0.9, 0.99], accuracy)
    return per_claim.groupBy("reporting_code").agg(
        F.count(F.lit(1)).alias("claims"), q.alias("q")
    ).select(
        "reporting_code",
        "claims",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def loss_maturity_triangle(ledger: DataFrame) -> DataFrame:
    """Paid and incurred loss per accident month and maturity month, with running totals.

    The accident month is the month of the claim's time of loss; the
    maturity month counts months from it to the entry's accounting
    month (0 = same month). Each cell is summed once with a partial
    aggregate; the running totals then run over a policy-free, bounded set
    (one row per accident and maturity month).
    """
    cells = ledger.filter(F.col("time_of_loss").isNotNull()).groupBy(
        F.trunc(F.to_date("time_of_loss"), "month").alias("accident_month"),
        F.months_between(
            F.trunc("accounting_date", "month"), F.trunc(F.to_date("time_of_loss"), "month")
        ).cast("int").alias("maturity_month"),
    ).agg(
        F.sum("losses_paid_direct_net_of_salvage_subro").cast(MONEY).alias("paid"),
        F.sum("losses_incurred_direct").cast(MONEY).alias("incurred"),
        F.countDistinct("claim_public_id").alias("claims"),
    )
    running = (
        Window.partitionBy("accident_month")
        .orderBy(F.col("maturity_month").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Entries without an accounting date form their own cell, outside the running totals.
    placed = F.col("maturity_month").isNotNull()
    return cells.select(
        "accident_month",
        "maturity_month",
        "paid",
        "incurred",
        "claims",
        F.when(placed, F.sum("paid").over(running)).cast(MONEY).alias("cumulative_paid"),
        F.when(placed, F.sum("incurred").over(running)).cast(MONEY).alias("cumulative_incurred"),
    )


def reserve_rollforward(ledger: DataFrame) -> DataFrame:
    """Opening reserve, new losses, payments and closing reserve per reporting code and month.

    Months without entries are there too, from a code's first month to its last. Amounts are gross of
    salvage and subrogation. Losses count for the current year when they happened in the year they are
    booked in. Entries without an accounting date belong to no month. The running totals go over one row
    per code and month.
    """
    paid = F.col("direct_losses_paid") + F.col("direct_lae_paid")
    unpaid = F.col("unpaid_losses_reported") + F.col("direct_unpaid_lae_reported")
    current = F.coalesce(F.year("time_of_loss") == F.year("accounting_date"), F.lit(False))
    amounts = {"current": F.when(current, paid + unpaid), "other": F.when(~current, paid + unpaid), "paid": paid, "unpaid": unpaid}

    def totals(rows: DataFrame, values: dict) -> DataFrame:
        sums = [F.coalesce(F.sum(value), F.lit(0)).cast(MONEY).alias(name) for name, value in values.items()]
        return rows.groupBy("reporting_code", "month").agg(*sums)

    dated = ledger.filter(F.col("accounting_date").isNotNull())
    cells = totals(dated.withColumn("month", F.trunc("accounting_date", "month")), amounts)
    by_month = Window.partitionBy("reporting_code").orderBy("month")
    # Each cell also stands for the months without entries that follow it.
    following = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.col("month"))
    months = cells.withColumn("until", following).withColumn(
        "of", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH")))
    )
    own = F.col("of") == F.col("month")
    filled = months.select(
        "reporting_code", F.col("of").alias("month"), *[F.when(own, F.col(c)).otherwise(0).cast(MONEY).alias(c) for c in amounts]
    )
    closing = F.sum("unpaid").over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    balanced = filled.withColumn("closing", closing)
    return balanced.select(
        "reporting_code",
        "month",
        (F.col("closing") - F.col("unpaid")).cast(MONEY).alias("opening_reserve"),
        F.col("current").alias("incurred_current_year"),
        F.col("other").alias("incurred_other_years"),
        "paid",
        F.col("closing").cast(MONEY).alias("closing_reserve"),
    )


def ledger_as_report(ledger: DataFrame) -> DataFrame:
    """The car ledger with a loss report's names for its claim and country, for ``consolidate_loss_reports``."""
    return ledger.withColumns({"general_claim": F.col("claim_public_id"), "country": F.col("country_claim_occurred")})


def all_lines_loss_summary(rows: DataFrame) -> DataFrame:
    """Monthly losses per ``line`` and country over consolidated report rows; a country's case doesn't matter."""

    def total(*columns: str) -> Column:
        value = sum((F.coalesce(c, F.lit(0)) for c in columns[1:]), F.coalesce(columns[0], F.lit(0)))
        return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY)

    return rows.groupBy(
        "line", F.upper(F.trim("country")).alias("country"), F.trunc("accounting_date", "month").alias("month")
    ).agg(
        total("direct_losses_paid").alias("direct_losses_paid"),
        total("unpaid_losses_reported").alias("unpaid_losses_reported"),
        total("salvage_received_direct", "subro_received_direct").alias("recoveries_received"),
        total("salvage_anticipated_direct", "subro_anticipated_direct").alias("recoveries_anticipated"),
        total("losses_incurred_direct").alias("losses_incurred_direct"),
        total("direct_lae_paid").alias("direct_lae_paid"),
        total("direct_unpaid_lae_reported").alias("direct_unpaid_lae_reported"),
        total("lae_incurred_direct").alias("lae_incurred_direct"),
        F.countDistinct("general_claim").alias("claims"),
    )


def _quarters(day: Column) -> Column:
    return F.year(day) * 4 + F.quarter(day)


def ultimate_losses(ledger: DataFrame, valuation: str | _dt.date) -> DataFrame:
    """Expected final cost of each accident quarter's losses by the chain-ladder method.

    The growth of incurred losses from one age to the next comes from all quarters that have reached
    the later age. A quarter's losses so far grow by the factors of the ages it hasn't reached. After
    the first aggregate there is one row per quarter and age.
    """
    day = as_date(valuation)
    happened = F.to_date("time_of_loss")
    cells = (
        ledger.filter((F.col("accounting_date") <= day) & (happened <= day))
        .groupBy(
            F.to_date(F.trunc(happened, "quarter")).alias("quarter"),
            F.greatest(_quarters(F.col("accounting_date")) - _quarters(happened), F.lit(0)).alias("age"),
        )
        .agg(F.sum(F.col("losses_incurred_direct") + F.col("lae_incurred_direct")).alias("incurred"))
    )
    reached = (_quarters(day) - _quarters(F.col("quarter"))).alias("reached")
    empty = cells.select("quarter").distinct().select(
        "quarter", F.explode(F.sequence(F.lit(0), reached)).alias("age"), F.lit(0).cast(MONEY).alias("incurred")
    )
    by_age = Window.partitionBy("quarter").orderBy("age")
    dense = cells.unionByName(empty).groupBy("quarter", "age").agg(F.sum("incurred").alias("incurred"))
    so_far = dense.withColumn("total", F.sum("incurred").over(by_age)).withColumn("next", F.lead("total").over(by_age))
    grown = so_far.filter(F.col("next").isNotNull()).groupBy(F.col("age").alias("from_age")).agg(
        F.sum("total").cast("double").alias("before"), F.sum("next").cast("double").alias("after")
    )
    growth = F.when(F.col("before") == 0, 1.0).otherwise(F.try_divide("after", "before"))
    # One row per age, so one task can hold them.
    later = Window.orderBy(F.col("from_age").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    factors = grown.withColumn("growth", growth).select("from_age", F.product("growth").over(later).alias("factor"))
    factor = F.coalesce("factor", F.lit(1.0))
    return so_far.filter(F.col("next").isNull()).join(factors, F.col("age") == F.col("from_age"), "left").select(
        F.col("quarter").alias("accident_quarter"),
        F.col("age").cast("int").alias("age_quarters"),
        F.col("total").cast(MONEY).alias("incurred_to_date"),
        factor.alias("factor_to_ultimate"),
        (F.col("total").cast("double") * factor).alias("ultimate_losses"),
    )
