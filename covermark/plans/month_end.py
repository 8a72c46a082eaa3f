"""The month-end close of the claims."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermark.functions.dates import as_timestamp
from covermark.functions.money import MONEY
from covermark.plans.ledger_maintenance import NEGATION, NEW, UPDATE, LedgerStore, fixed_entries, repair_from_fixed
from covermark.plans.loss_reports import consolidate_loss_reports, ledger_as_report


def publish_loss_report(store: LedgerStore, home: DataFrame, pet: DataFrame, dest: str, name: str) -> None:
    """Write the losses of all lines in one shape to ``dest`` and let SQL select them by date.

    ``SELECT * FROM <name>(DATE'2024-01-01', DATE'2024-12-31')`` gives the rows dated from the first to
    the second day, for as long as the session lasts.
    """
    lines = {"car": {"car": ledger_as_report(store.read())}, "home": {"us_home": home}, "pet": {"pet": pet}}
    for line, report in lines.items():
        consolidate_loss_reports(**report).write.parquet(f"{dest}/line={line}")
    spark = store.spark
    spark.read.parquet(dest).createOrReplaceTempView(f"{name}_rows")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(from_date DATE, to_date DATE) RETURNS TABLE "
        f"RETURN SELECT * FROM {name}_rows WHERE accounting_date BETWEEN from_date AND to_date"
    )


def close_month(
    store: LedgerStore,
    fresh: DataFrame,
    home: DataFrame,
    pet: DataFrame,
    now: str | _dt.datetime,
    as_of: str | _dt.date,
    dest: str,
    reason: str = "month-end close",
    report: str = "all_lines_losses",
) -> DataFrame:
    """Close the claims of the months before ``as_of`` and show what moved each reporting code's total.

    The stored ledger first gets the entries it lacks. Then it is backed up, and transactions that differ
    from their sources are negated and restated; nothing stored is changed. The repair reconciles the
    ledger again and stops the close if a difference is left. Only then the losses of all lines
    are published (see ``publish_loss_report``). Backup and report are written under ``dest``.

    ``stored`` and ``loaded`` are the incurred losses and expenses of the rows there before and added by the
    load, ``negated`` and ``restated`` those of the corrections, and ``closing`` is the sum of the four.
    """
    # The load takes entries before today, the repair those before ``as_of``.
    fresh = fixed_entries(store, fresh, max(str(now)[:10], str(as_of)[:10]))
    store.load(fresh, now)
    repair_from_fixed(store, fresh, now, reason, as_of, f"{dest}/backup")
    publish_loss_report(store, home, pet, f"{dest}/report", report)
    kind, added = F.col("record_type"), F.col("created_at") == as_timestamp(now)
    amount = F.col("losses_incurred_direct") + F.col("lae_incurred_direct")
    moves = {
        "stored": ~added,
        "loaded": added & (kind == NEW),
        "negated": added & (kind == NEGATION),
        "restated": added & (kind == UPDATE),
        "closing": F.lit(True),
    }
    totals = [F.coalesce(F.sum(F.when(flag, amount)), F.lit(0)).cast(MONEY).alias(name) for name, flag in moves.items()]
    return store.read().groupBy("reporting_code").agg(*totals)
