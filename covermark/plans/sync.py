"""Keeping a target table current from a source table by a watermark column.

One run: make sure the target exists, read its high-water mark, extract the
oldest batch of source rows strictly after it, and upsert the batch by key.
Nothing is deleted. ``merge_upsert`` gives the next state of any DataFrame;
``KeyedTable`` stores a large target so that a run writes only its batch.

The batch limit never splits a tie: all rows sharing the cut-off value come
along, so the next run's strict ``>`` cannot skip any. The cut-off value is
found without sorting the source: an approximate quantile narrows it to a
small slice, which is then ordered exactly.
"""

from __future__ import annotations

import datetime as _dt
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from covermark.operators.grouping import latest_per_key
from covermark.operators.joins import null_safe_join
from covermark.sources.store import append_rows, create_table, scratch_path

# A slice this many times the remaining limit (or smaller) is ordered exactly.
EXACT_SLICE_FACTOR = 4
QUANTILE_ACCURACY = 100_000


def _value(df: DataFrame, col: str, value) -> Column:
    """``value`` as a literal of the type of ``col``.

    A Python datetime would become an instant in the session's time zone, which
    a column without a zone then reads as another wall-clock time.
    """
    if isinstance(df.schema[col].dataType, TimestampNTZType):
        return F.lit(str(value)).cast("timestamp_ntz")
    return F.lit(value)


def nth_smallest(df: DataFrame, col: str, n: int):
    """The ``n``-th smallest non-NULL value of ``col`` (1-based), or None when there are fewer rows.

    Each round computes an approximate quantile and counts the rows at or
    below it; the search range shrinks until it holds a few times ``n`` rows
    or fewer, and only that slice is ordered and cut. Every step is a
    distributed aggregate; the final ordering sees at most a small multiple of
    ``n`` values.
    """
    c = F.col(col)
    lo = None  # exclusive lower bound: rows at or below it are already counted
    hi = None  # inclusive upper bound known to hold the answer
    remaining = n
    for _ in range(64):
        part = df.filter(c.isNotNull())
        if lo is not None:
            part = part.filter(c > _value(df, col, lo))
        if hi is not None:
            part = part.filter(c <= _value(df, col, hi))
        size = part.count()
        if size < remaining:
            return None if hi is None else hi
        if size <= EXACT_SLICE_FACTOR * remaining + 1000:
            return part.select(col).orderBy(c).limit(remaining).agg(F.max(col)).first()[0]
        bound = part.agg(F.percentile_approx(c, remaining / size, QUANTILE_ACCURACY)).first()[0]
        at_or_below = part.filter(c <= _value(df, col, bound)).count()
        if at_or_below >= remaining:
            hi = bound
        else:
            lo = bound
            remaining -= at_or_below
    return part.select(col).orderBy(c).limit(remaining).agg(F.max(col)).first()[0]


def incremental_extract(source: DataFrame, sync_col: str, watermark, limit: int | None) -> DataFrame:
    """The oldest source rows strictly after ``watermark``, at most ``limit`` up to ties.

    ``watermark`` None means every row qualifies. All rows tied with the
    ``limit``-th oldest are returned, and repeated rows are all returned.
    """
    candidates = source if watermark is None else source.filter(F.col(sync_col) > _value(source, sync_col, watermark))
    if limit is None:
        return candidates
    cut = nth_smallest(candidates, sync_col, limit)
    if cut is None:
        return candidates
    return candidates.filter(F.col(sync_col) <= _value(source, sync_col, cut))


def merge_upsert(target: DataFrame, staged: DataFrame, keys: Sequence[str], sync_col: str) -> DataFrame:
    """The target after upserting ``staged`` by ``keys``.

    Staged rows are first reduced to the newest per key. A target row is
    replaced only when its staged row is strictly newer; new keys are
    inserted; nothing is deleted. One full outer join on the keys.
    """
    keys = list(keys)
    newest = latest_per_key(staged.select(*target.columns), keys, [F.col(sync_col)])
    payload = [c for c in target.columns if c not in keys]
    t = target.select(*keys, F.struct(*payload).alias("__t"))
    s = newest.select(*keys, F.struct(*payload).alias("__s"))
    joined = t.join(s, keys, "full")
    newer = F.col(f"__s.{sync_col}") > F.col(f"__t.{sync_col}")
    first_known = F.col(f"__t.{sync_col}").isNull() & F.col(f"__s.{sync_col}").isNotNull()
    staged_wins = F.col("__s").isNotNull() & (F.col("__t").isNull() | F.coalesce(newer, first_known))
    pick = F.when(staged_wins, F.col("__s")).otherwise(F.col("__t")).alias("__row")
    picked = joined.select(*keys, pick)
    return picked.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in payload]).select(*target.columns)


@dataclass
class SyncSpec:
    """What to sync: key columns, the watermark column, the batch limit, and how many deltas to keep."""

    keys: Sequence[str] = ("id",)
    sync_col: str = "updated_at"
    limit: int | None = 1_000_000
    max_deltas: int = 8


# ``since`` is the first run whose rows a merged delta holds; NULL for a delta of its own run only.
LOG_SCHEMA = "run long, kind string, path string, rows long, watermark string, written_at timestamp_ntz, since long"

# Deltas holding at most this many rows have their keys broadcast when the table is read.
BROADCAST_KEYS_MAX = 2_000_000

# Pending rows are set out in ranges of at least this many rows, however small the batches are.
LEAST_RANGE_ROWS = 10_000


class KeyedTable:
    """A keyed table kept as a compacted base plus appended delta batches (merge on read).

    ``<root>/base/run=<n>/`` holds a compacted state, ``<root>/delta/run=<n>/``
    a batch of upserted rows, and ``<root>/log/`` one row per write with the
    watermark after it. A sync run appends only its batch, so its cost grows
    with the batch, not with the table. Reading takes, per key, the row with
    the greatest sync value, ties going to the earlier write, which is exactly
    the state that applying the batches one by one with "replace only when
    strictly newer" would give. ``compact`` folds the deltas into a new base,
    and ``fold`` keeps the deltas few without rewriting the base each time.
    A write is current only once its log row exists, and the log row is
    written last, so a failed run leaves the previous state in force.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], sync_col: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.sync_col = sync_col

    def log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/log")
        except AnalysisException:
            return None

    def exists(self) -> bool:
        return self.log() is not None

    def _entries(self) -> tuple:
        """The newest base entry and the delta entries that count after it, oldest first."""
        log = self.log()
        if log is None:
            raise FileNotFoundError(f"no table under {self.root}")
        deltas, merged = [], math.inf
        for entry in sorted(log.collect(), key=lambda e: e.run, reverse=True):
            if entry.run >= merged:
                continue
            if entry.kind == "base":
                return entry, deltas[::-1]
            deltas.append(entry)
            merged = _first_run(entry)
        raise FileNotFoundError(f"no base under {self.root}")

    def _append_log(self, run: int, kind: str, path: str, rows: int, watermark, since: int | None = None) -> None:
        entry = self.spark.createDataFrame(
            [(run, kind, path, rows, None if watermark is None else str(watermark), _now(), since)], LOG_SCHEMA
        )
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def _next_run(self) -> int:
        log = self.log()
        return 0 if log is None else log.agg(F.max("run")).first()[0] + 1

    def create(self, rows: DataFrame, watermark=None) -> None:
        """Write ``rows`` (deduplicated per key) as the first base."""
        if self.exists():
            raise FileExistsError(self.root)
        path = f"{self.root}/base/run=0-{_attempt()}"
        newest_per_key(rows, self.keys, self.sync_col).write.parquet(path)
        self._append_log(0, "base", path, self.spark.read.parquet(path).count(), watermark)

    def ensure(self, schema) -> None:
        """Create an empty table with ``schema`` when none exists."""
        if not self.exists():
            self.create(self.spark.createDataFrame([], schema))

    def watermark(self):
        """The watermark recorded by the newest write, as text; None before any row was synced."""
        log = self.log()
        if log is None:
            return None
        row = log.agg(F.max(F.struct("run", "watermark")).alias("w")).first()
        return row.w.watermark

    def read(self) -> DataFrame:
        """The current rows: the newest row per key over the base and the deltas.

        When the keys touched by the deltas fit a size-checked broadcast,
        base rows of untouched keys pass straight through a broadcast
        anti-join and only touched keys are resolved, so the base is read
        once and never shuffled. Otherwise every row is resolved.
        """
        base, deltas = self._entries()
        frame = self.spark.read.parquet(base.path)
        if not deltas:
            return frame
        cols = frame.columns
        changed = self._changes(deltas, cols)
        touched_rows = sum(d.rows for d in deltas)
        if touched_rows <= BROADCAST_KEYS_MAX:
            keys = F.broadcast(changed.select(*self.keys).distinct())
            untouched = null_safe_join(frame, keys, self.keys, "left_anti")
            touched = null_safe_join(frame, keys, self.keys, "left_semi").withColumn("__run", F.lit(base.run))
            resolved = latest_per_key(
                touched.unionByName(changed), self.keys, [F.col(self.sync_col), -F.col("__run")]
            )
            return untouched.unionByName(resolved.select(*cols))
        parts = frame.withColumn("__run", F.lit(base.run)).unionByName(changed)
        newest = latest_per_key(parts, self.keys, [F.col(self.sync_col), -F.col("__run")])
        return newest.select(*cols)

    def _changes(self, deltas: Sequence, cols: Sequence[str]) -> DataFrame:
        """All rows of ``deltas`` with the run that wrote them in ``__run``."""
        changed = None
        for d in deltas:
            delta = self.spark.read.parquet(d.path).select(*cols).withColumn("__run", F.lit(d.run))
            changed = delta if changed is None else changed.unionByName(delta)
        return changed

    def append_delta(self, batch: DataFrame, watermark) -> int:
        """Append a batch of rows (newest per key) as a delta; returns its run number."""
        run = self._next_run()
        path = f"{self.root}/delta/run={run}-{_attempt()}"
        newest_per_key(batch, self.keys, self.sync_col).write.parquet(path)
        self._append_log(run, "delta", path, self.spark.read.parquet(path).count(), watermark)
        return run

    def deltas(self) -> int:
        return len(self._entries()[1])

    def fold(self, max_deltas: int) -> None:
        """Merge deltas if there are more than ``max_deltas``.

        The newest deltas become one, from the first that is no larger than all after it together.
        The base takes part only once the deltas hold as many rows as it does. So a row moves to a
        table of about twice the size each time, and many small batches don't rewrite a large table.
        """
        base, deltas = self._entries()
        if len(deltas) <= max_deltas:
            return
        sizes = [d.rows for d in deltas]
        if len(deltas) == 1 or sum(sizes) >= base.rows:
            self.compact()
            return
        first = next((i for i in range(len(sizes) - 1) if sizes[i] <= sum(sizes[i + 1 :])), len(sizes) - 2)
        run = self._next_run()
        path = f"{self.root}/delta/run={run}-{_attempt()}"
        cols = self.spark.read.parquet(base.path).columns
        changed = self._changes(deltas[first:], cols)
        newest = latest_per_key(changed, self.keys, [F.col(self.sync_col), -F.col("__run")])
        newest.select(*cols).write.parquet(path)
        rows = self.spark.read.parquet(path).count()
        self._append_log(run, "delta", path, rows, self.watermark(), _first_run(deltas[first]))

    def compact(self) -> None:
        """Write the current rows as a new base; later reads skip the folded deltas."""
        run = self._next_run()
        path = f"{self.root}/base/run={run}-{_attempt()}"
        self.read().write.parquet(path)
        self._append_log(run, "base", path, self.spark.read.parquet(path).count(), self.watermark())


def newest_per_key(rows: DataFrame, keys: Sequence[str], sync_col: str) -> DataFrame:
    """One row per key: the greatest sync value (exact copies collapse)."""
    return latest_per_key(rows, list(keys), [F.col(sync_col)]).select(*rows.columns)


def _first_run(entry) -> int:
    """The first run whose rows a delta holds."""
    return entry.run if entry.since is None else entry.since


def _attempt() -> str:
    """A fresh folder suffix, so a retried write never meets the files of a failed one."""
    import uuid

    return uuid.uuid4().hex[:12]


def _now() -> _dt.datetime:
    return _dt.datetime.now().replace(microsecond=0)


class IncrementalSync:
    """Sync runs from ``source`` into the keyed table at ``target_path``.

    Each run re-reads the watermark from the target's log, so a run that
    stopped before logging is simply repeated, and a restart continues from
    the last written state. The batch is written once and read back, so every
    step of a run sees the same rows.
    """

    def __init__(self, spark: SparkSession, source: DataFrame, target_path: str, spec: SyncSpec = SyncSpec()):
        self.spark = spark
        self.source = source
        self.spec = spec
        self.table = KeyedTable(spark, target_path, spec.keys, spec.sync_col)

    def ensure_target(self) -> None:
        """Create the target, empty and with the source's columns, when it does not exist."""
        self.table.ensure(self.source.schema)

    def _watermark(self):
        """The target's watermark as a value of the sync column."""
        mark = self.table.watermark()
        if mark is None:
            return None
        typed = F.lit(mark).cast(self.source.schema[self.spec.sync_col].dataType)
        return self.spark.range(1).select(typed.alias("m")).first().m

    def run_once(self) -> int:
        """One sync run; returns the number of rows extracted (0 means the target is current)."""
        self.ensure_target()
        return self._run(self.source, self._watermark())[0]

    def _run(self, source: DataFrame, mark) -> tuple:
        """One sync run from ``source``: the number of rows extracted, and the new watermark."""
        batch = incremental_extract(source, self.spec.sync_col, mark, self.spec.limit)
        staged_path = scratch_path(self.spark, "sync-batch")
        batch.write.parquet(staged_path)
        staged = self.spark.read.parquet(staged_path)
        extracted, new_mark = staged.agg(F.count(F.lit(1)), F.max(self.spec.sync_col)).first()
        if extracted == 0:
            return 0, mark
        self.table.append_delta(staged, new_mark)
        self.table.fold(self.spec.max_deltas)
        return extracted, new_mark

    def run_until_current(self) -> int:
        """Repeat runs until one extracts nothing; returns the number of runs that changed the target."""
        runs = 0
        while done := self._run_through_pending():
            runs += done
        return runs

    def _run_through_pending(self) -> int:
        """Runs for all rows that are pending now; returns their number.

        The pending rows are first written in ranges of the sync column with about a batch of rows each.
        A run reads only the ranges that its batch can reach, so its cost doesn't grow with the source.
        """
        self.ensure_target()
        mark, sync_col, limit = self._watermark(), self.spec.sync_col, self.spec.limit
        pending = incremental_extract(self.source, sync_col, mark, None)
        ranges = 1 if limit is None else math.ceil(pending.count() / max(limit, LEAST_RANGE_ROWS))
        if ranges < 2:
            return int(self._run(pending, mark)[0] > 0)
        path = scratch_path(self.spark, "sync-pending")
        ordered = pending.repartitionByRange(ranges, sync_col).withColumn("__range", F.spark_partition_id())
        ordered.write.partitionBy("__range").parquet(path)
        staged = self.spark.read.parquet(path)
        sizes = staged.groupBy("__range").agg(F.count(sync_col).alias("rows"), F.max(sync_col).alias("last"))
        left, runs = sorted(sizes.collect(), key=lambda r: r["__range"]), 0
        while left:
            # The first range may be used up in part, so a whole batch must fit the others.
            reach, rows = 0, 0
            while reach + 1 < len(left) and rows < limit:
                reach += 1
                rows += left[reach]["rows"]
            within = F.col("__range").between(left[0]["__range"], left[reach]["__range"])
            extracted, mark = self._run(staged.filter(within).select(*self.source.columns), mark)
            if extracted == 0:
                break
            runs += 1
            left = [r for r in left if mark is not None and r["last"] is not None and not r["last"] <= mark]
        return runs

    def read(self) -> DataFrame:
        return self.table.read()


def insert_new_rows(source: DataFrame, path: str, columns: Mapping[str, str], keys: Sequence[str], sync_col: str) -> int:
    """Append to the table at ``path`` the source rows it doesn't know yet; rows already there never change.

    ``columns`` gives each target column its source column; ``keys`` and ``sync_col`` are target
    columns. The table is created if it is missing. Only rows newer than the target's newest are read;
    of several with the same keys the oldest counts. Returns the number of rows added.
    """
    spark = source.sparkSession
    renamed = source.select(*[F.col(old).alias(new) for new, old in columns.items()])
    create_table(spark, path, renamed.schema)
    target = spark.read.parquet(path)
    staged = incremental_extract(renamed, sync_col, target.agg(F.max(sync_col)).first()[0], None)
    payload = [c for c in renamed.columns if c not in keys]
    undated = F.col(sync_col).isNull().alias("__undated")
    first = staged.groupBy(*keys).agg(F.min(F.struct(undated, F.col(sync_col).alias("__at"), *payload)).alias("row"))
    rows = first.select(*keys, *[F.col(f"row.{c}").alias(c) for c in payload]).select(*renamed.columns)
    known = target.count()
    append_rows(rows.join(target.select(*keys), list(keys), "left_anti").select(*renamed.columns), path)
    return spark.read.parquet(path).count() - known
