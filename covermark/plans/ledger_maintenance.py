"""Keeping the stored loss ledger current and correct.

The stored ledger is append-only: a daily load adds entries the ledger lacks,
and a repair never edits a row. Instead it posts a negation of every stored
row of a wrong transaction and then a restatement recomputed from the
sources, so the transaction's totals become right while its history stays.

Every function returns DataFrames; ``LedgerStore`` does the writing. Totals
are computed per transaction with partial (map-side) aggregation, and the
comparisons are joins on the transaction key, so no step gathers a whole
transaction history or the whole ledger in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covermark.functions.dates import as_date, as_timestamp
from covermark.functions.money import MONEY
from covermark.plans.losses import (
    MEASURES,
    PARTITION_COLUMN,
    TRANSACTION_KEY,
    accounting_window,
    read_ledger,
    write_ledger,
)
from covermark.sources.store import backup_table, saved

NEW, NEGATION, UPDATE = "new", "negation", "update"


def ledger_watermark(stored: DataFrame) -> DataFrame:
    """One row: the latest accounting date among rows created on a later day.

    A row created on its own accounting day is a same-day correction and
    does not move the mark. NULL when no row qualifies.
    """
    late = stored.filter(F.to_date("created_at") > F.col("accounting_date"))
    return late.agg(F.max("accounting_date").alias("watermark"))


def watermark_value(stored: DataFrame) -> _dt.date | None:
    """The watermark as a Python value: a one-row global aggregate."""
    return ledger_watermark(stored).first()["watermark"]


STAMP_COLUMNS = ("created_at", "record_type", "comments")


def _stamp(rows: DataFrame, now: str | _dt.datetime, record_type: str, comments=None) -> DataFrame:
    """``rows`` with the load stamp: created at ``now``, its record type and comment."""
    comment = F.lit(None).cast("string") if comments is None else comments
    return rows.select(
        *[c for c in rows.columns if c not in STAMP_COLUMNS],
        as_timestamp(now).alias("created_at"),
        F.lit(record_type).alias("record_type"),
        comment.alias("comments"),
    )


def entries_to_load(
    stored: DataFrame, fresh: DataFrame, now: str | _dt.datetime, watermark: _dt.date | None = None
) -> DataFrame:
    """Fresh entries the daily load appends, stamped ``new`` at ``now``.

    Entries dated after the watermark and before today's date whose
    (claim, section, transaction, accounting date) the ledger lacks. With
    no watermark every entry before today qualifies. Entries at or before
    the watermark are left to reconciliation.
    """
    if watermark is None:
        watermark = watermark_value(stored)
    today = _date_of(now)
    keys = [*TRANSACTION_KEY, "accounting_date"]
    candidates = fresh.filter(accounting_window(fresh, after=watermark, before=today))
    # Only the stored months inside the load window are read.
    present = stored.filter(accounting_window(stored, after=watermark, before=today)).select(*keys).distinct()
    unseen = candidates.join(present, keys, "left_anti")
    return _stamp(unseen, now, NEW)


def load_loss_ledger(stored: DataFrame, fresh: DataFrame, now: str | _dt.datetime) -> DataFrame:
    """The ledger after the daily load: every stored row plus the entries to load."""
    return stored.unionByName(entries_to_load(stored, fresh, now))


def transaction_totals(ledger: DataFrame, cutoff: str | _dt.date, inclusive: bool = True) -> DataFrame:
    """Sums of the 18 measures per (claim, section, transaction) up to ``cutoff``.

    Repeated rows count each time. ``inclusive`` keeps rows dated on the
    cut-off itself.
    """
    keep = accounting_window(ledger, through=cutoff) if inclusive else accounting_window(ledger, before=cutoff)
    return (
        ledger.filter(keep)
        .groupBy(*TRANSACTION_KEY)
        .agg(*[F.sum(m).cast(MONEY).alias(m) for m in MEASURES])
    )


def reconcile_ledger(
    fresh: DataFrame,
    stored: DataFrame,
    as_of: str | _dt.date,
    both_ways: bool = False,
    stored_through: str | _dt.date | None = None,
) -> DataFrame:
    """Transactions whose stored totals differ from totals recomputed from the sources.

    Source totals cover entries before ``as_of``; stored totals cover rows up
    to and including ``stored_through`` (default ``as_of``), so corrections
    posted on that day count. The result is the source-total rows with no
    identical stored-total row (NULL equals NULL), each once. With
    ``both_ways`` stored-only transactions are reported too.
    """
    source = transaction_totals(fresh, as_of, inclusive=False)
    ledger = transaction_totals(stored, stored_through or as_of, inclusive=True)
    missing = source.subtract(ledger)
    if both_ways:
        missing = missing.unionByName(ledger.subtract(source)).distinct()
    return missing


#: Groups of claims whose totals are compared as a whole before any row is.
BUCKETS = 4_096


def _bucket() -> Column:
    return F.pmod(F.xxhash64("claim_public_id"), F.lit(BUCKETS)).cast("int")


def _digest(rows: Column) -> Column:
    """What a ledger row, or the totals of ``rows`` of them, add to their bucket's digest.

    Every amount is multiplied by a weight of 40 bits that depends on its transaction and measure. Sums of
    that agree where all transactions have the same totals, however these are split into rows, and where
    they don't, hardly ever.
    """
    whole = "decimal(13,0)"
    weights = [
        F.shiftrightunsigned(F.xxhash64(F.lit(i // 9), *TRANSACTION_KEY), 2 * (i % 9)).bitwiseAND((1 << 40) - 1).cast(whole)
        for i in range(len(MEASURES) + 1)
    ]
    amounts = [F.coalesce(F.col(m), F.lit(0)).cast("decimal(22,6)") * w for m, w in zip(MEASURES, weights)]
    return sum((a.cast(MONEY) for a in amounts), (rows.cast("decimal(12,0)") * weights[-1]).cast(MONEY)).cast(MONEY)


def _signed_rows() -> Column:
    """1 for a ledger row, -1 for a negation, so that a repaired transaction counts like its sources."""
    return F.when(F.col("record_type") == NEGATION, -1).otherwise(1)


def ledger_digests(stored: DataFrame) -> DataFrame:
    """Digests of a stored ledger per accounting month and bucket of claims; those of appended rows simply add up."""
    return stored.groupBy(F.date_format("accounting_date", "yyyy-MM").alias("month"), _bucket().alias("bucket")).agg(
        F.sum(_digest(_signed_rows())).cast(MONEY).alias("digest"), F.count(F.lit(1)).alias("rows")
    )


def reason_comment(reason: str):
    """The JSON comment ``{"reason": ...}`` stamped on correction rows."""
    return F.to_json(F.struct(F.lit(reason).alias("reason")))


def negate_entries(
    stored: DataFrame, selected: DataFrame, now: str | _dt.datetime, reason: str
) -> DataFrame:
    """A negated copy of every stored row of the selected transactions, dated ``now``.

    Each stored row (duplicates included) gets one copy with all 18 measures
    negated, so a row plus its negation sums to zero. There is no cap on the
    number of rows.
    """
    keys = selected.select(*TRANSACTION_KEY).distinct()
    rows = stored.join(keys, list(TRANSACTION_KEY), "left_semi")
    negated = rows.select(
        *[
            (-F.col(c)).cast(MONEY).alias(c)
            if c in MEASURES
            else F.to_date(as_timestamp(now)).alias(c)
            if c == "accounting_date"
            else F.col(c)
            for c in rows.columns
        ]
    )
    return _stamp(negated, now, NEGATION, reason_comment(reason))


def restate_entries(
    fresh: DataFrame,
    selected: DataFrame,
    now: str | _dt.datetime,
    reason: str,
    as_of: str | _dt.date,
) -> DataFrame:
    """The selected transactions re-posted from the sources, dated ``now``.

    One row per recomputed entry dated before ``as_of``, with its measures as
    the sources give them now.
    """
    keys = selected.select(*TRANSACTION_KEY).distinct()
    rows = fresh.filter(F.col("accounting_date") < as_date(as_of)).join(
        keys, list(TRANSACTION_KEY), "left_semi"
    )
    redated = rows.withColumn("accounting_date", F.to_date(as_timestamp(now)))
    return _stamp(redated, now, UPDATE, reason_comment(reason))


class LedgerStore:
    """An append-only ledger table at ``path``, partitioned by accounting month."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self) -> DataFrame:
        return read_ledger(self.spark, self.path)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows``, which must not be computed from this ledger."""
        columns = [c for c in self.read().columns if c != PARTITION_COLUMN]
        write_ledger(rows.select(*columns), self.path, "append")
        self._write_digests(rows)

    def create(self, rows: DataFrame) -> None:
        write_ledger(rows.drop(PARTITION_COLUMN), self.path, "errorifexists")
        self._write_digests(self.read())

    @property
    def digest_path(self) -> str:
        return f"{self.path}-digests"

    def _write_digests(self, rows: DataFrame) -> None:
        ledger_digests(rows).coalesce(1).write.mode("append").parquet(self.digest_path)

    def digests(self) -> DataFrame:
        """The ledger's stored digests; computed from its rows where a stopped run left them incomplete."""
        try:
            kept = self.spark.read.parquet(self.digest_path)
        except AnalysisException:
            return ledger_digests(self.read())
        complete = kept.agg(F.sum("rows")).first()[0] == self.read().count()
        return kept if complete else ledger_digests(self.read())

    def reconcile(self, fresh: DataFrame, as_of: str | _dt.date, stored_through: str | _dt.date | None = None) -> DataFrame:
        """What ``reconcile_ledger`` returns, without adding up the stored history again.

        The sources' totals are digested per bucket of claims and compared with the ledger's stored
        digests. Only the last month is read for that, up to the day that counts. Transactions
        are compared one by one only in buckets that differ.
        """
        through = stored_through or as_of
        stored = self.read()
        counted = fresh.filter(accounting_window(fresh, before=as_of)).groupBy(*TRANSACTION_KEY).agg(
            *[F.sum(m).cast(MONEY).alias(m) for m in MEASURES], F.count(F.lit(1)).alias("rows")
        )
        source = _materialize(self.spark, counted.withColumn("bucket", _bucket()), "ledger-totals")
        month = F.date_format(as_date(through), "yyyy-MM")
        last = ledger_digests(stored.filter((F.col(PARTITION_COLUMN) == month) & accounting_window(stored, through=through)))
        ours = self.digests().filter(F.col("month") < month).unionByName(last).select("bucket", "digest")
        theirs = source.select("bucket", (-_digest(F.col("rows"))).cast(MONEY).alias("digest"))
        differing = ours.unionByName(theirs).groupBy("bucket").agg(F.sum("digest").alias("off")).filter("off <> 0")
        # One row for each bucket at most.
        differing = F.broadcast(saved(differing.select("bucket")))
        suspects = stored.withColumn("bucket", _bucket()).join(differing, "bucket", "left_semi").drop("bucket")
        found = source.join(differing, "bucket", "left_semi").select(*TRANSACTION_KEY, *MEASURES)
        return found.subtract(transaction_totals(suspects, through))

    def backup(self, dest: str) -> tuple[int, int]:
        """Copy the ledger to ``dest`` and return (source rows, backup rows), which must be equal."""
        return backup_table(self.spark, self.read(), dest)

    def negate(self, selected: DataFrame, now: str | _dt.datetime, reason: str) -> DataFrame:
        """Append a negation of every row of the ``selected`` transactions; returns the rows appended."""
        return self._append_fixed(negate_entries(self.read(), selected, now, reason), "ledger-negate")

    def restate(
        self, fresh: DataFrame, selected: DataFrame, now: str | _dt.datetime, reason: str, as_of: str | _dt.date
    ) -> DataFrame:
        """Append the ``selected`` transactions as the sources give them; returns the rows appended."""
        return self._append_fixed(restate_entries(fresh, selected, now, reason, as_of), "ledger-restate")

    def _append_fixed(self, rows: DataFrame, label: str) -> DataFrame:
        fixed = _materialize(self.spark, rows, label)
        if not fixed.isEmpty():
            self.append(fixed)
        return fixed

    def load(self, fresh: DataFrame, now: str | _dt.datetime) -> int:
        """Run the daily load; returns the number of rows appended. A rerun appends nothing."""
        rows = entries_to_load(self.read(), fresh, now)
        staged = _materialize(self.spark, rows, "ledger-load")
        n = staged.count()
        if n:
            self.append(staged)
        return n


def _materialize(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh path in the shared work folder and read it back.

    Rows that are computed from the table they will be appended to must be
    fixed before the append, or the append would read its own output.
    """
    from covermark.sources.store import scratch_path

    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def repair_ledger(
    store: LedgerStore,
    fresh: DataFrame,
    now: str | _dt.datetime,
    reason: str,
    as_of: str | _dt.date,
    backup_dest: str,
) -> dict:
    """Validate, back up, negate and restate, so that the stored ledger reconciles.

    1. Back up the ledger and check the copy's row count.
    2. Reconcile, with the stored side cut at today's date so that earlier
       corrections count: the mismatched transactions are the selection.
    3. Append a negation of every stored row of them, then their restatement.
    4. Reconcile again with the stored side cut at today's date; none of the
       repaired transactions may remain.

    The entries recomputed from the sources are written once, since three steps read them. Returns counts
    of each step. Nothing selected means nothing is written to the ledger.
    """
    return repair_from_fixed(store, fixed_entries(store, fresh, as_of), now, reason, as_of, backup_dest)


def fixed_entries(store: LedgerStore, fresh: DataFrame, before: str | _dt.date) -> DataFrame:
    """The entries of ``fresh`` dated ``before`` a day, computed once and read from files afterwards."""
    return _materialize(store.spark, fresh.filter(accounting_window(fresh, before=before)), "ledger-fresh")


def repair_from_fixed(
    store: LedgerStore,
    fresh: DataFrame,
    now: str | _dt.datetime,
    reason: str,
    as_of: str | _dt.date,
    backup_dest: str,
) -> dict:
    """What ``repair_ledger`` does, with entries ``fresh`` that are stored already."""
    source_rows, backup_rows = store.backup(backup_dest)
    selected = _materialize(
        store.spark,
        store.reconcile(fresh, as_of, stored_through=_date_of(now)),
        "ledger-mismatch",
    )
    mismatched = selected.count()
    negated = restated = 0
    if mismatched:
        negated = store.negate(selected, now, reason).count()
        restated = store.restate(fresh, selected, now, reason, as_of).count()
    after = transaction_totals(fresh, as_of, inclusive=False).subtract(
        transaction_totals(store.read(), _date_of(now), inclusive=True)
    )
    still = after.join(selected.select(*TRANSACTION_KEY), list(TRANSACTION_KEY), "left_semi").count()
    if still:
        raise RuntimeError(f"{still} repaired transactions still differ from their sources")
    return {
        "source_rows": source_rows,
        "backup_rows": backup_rows,
        "mismatched": mismatched,
        "negated": negated,
        "restated": restated,
    }


def _date_of(now: str | _dt.datetime) -> str:
    text = now.isoformat(sep=" ") if isinstance(now, _dt.datetime) else str(now)
    return text[:10]
