"""Written-premium facts: what each endorsement contributes to each policy version.

The staging fact follows a fixed order of steps: pick the current
calculation per version and type, keep the last version started on each local
day, and only then drop empty versions, so an empty version can displace a
real one that started the same day. The same-day test uses the local date in
the version state's zone; day counts use the UTC timestamps.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from covermark.functions.dates import as_timestamp, local_time, midnights_crossed
from covermark.functions.money import MONEY, prorate
from covermark.operators.grouping import dense_rank_rows, latest_per_key, number_rows
from covermark.operators.joins import hot_keys, null_safe_join, split_hot_join
from covermark.operators.keys import surrogate_row_ids
from covermark.plans.endorsements import endorsement_lines, latest_calculation, with_zones
from covermark.plans.events import tag_rows_with_events

CURRENCY = "USD"


def _version_rows(
    premiums: DataFrame,
    versions: DataFrame,
    policies: DataFrame,
    zones: DataFrame,
    keep_versions_without_lines: bool = False,
) -> DataFrame:
    """Current lines joined to their version, policy and zone, one per (policy, type, local day)."""
    latest = latest_calculation(endorsement_lines(premiums))
    v = versions.select(
        F.col("id").alias("policy_version_id"), "policy_id", "state", "start_date", "end_date"
    )
    if keep_versions_without_lines:
        rows = v.join(latest, "policy_version_id", "left")
    else:
        rows = latest.join(v, "policy_version_id")
    p = policies.select(
        F.col("id").alias("policy_id"),
        F.col("encrypted_id").alias("encrypted_policy_id"),
        F.col("effective_date").alias("policy_effective_date"),
        F.col("renewal_date").alias("policy_renewal_date"),
        F.col("premium").alias("policy_premium"),
    )
    # A policy with a large share of the versions joins its one policy row by broadcast.
    hot = hot_keys(versions.select("policy_id"), "policy_id")
    rows = with_zones(split_hot_join(rows, p, "policy_id", hot), zones)
    rows = rows.withColumn(
        "start_date_local", F.to_date(local_time(F.col("start_date"), F.col("timezone")))
    )
    best = latest_per_key(
        rows,
        ["policy_id", "endorsement_type", "start_date_local"],
        [F.col("policy_version_id")],
    )
    return best


def staging_written_fact(
    premiums: DataFrame,
    versions: DataFrame,
    policies: DataFrame,
    zones: DataFrame,
    as_of: str | _dt.datetime,
) -> DataFrame:
    """The staging written fact: prorated premium per surviving version and endorsement type.

    Open versions end at the policy renewal date; versions whose end is not
    after their start are dropped after the same-day pick. The prorated
    premium is ``round(version days / policy days * annual, 4)``, NULL when the
    policy term is 0 or unknown. ``row_id`` numbers rows by version and type.
    """
    rows = _version_rows(premiums, versions, policies, zones)
    end = F.coalesce(F.col("end_date"), F.col("policy_renewal_date"))
    rows = rows.withColumn("version_effective_date_to", end).filter(
        F.col("version_effective_date_to").isNotNull()
        & (F.col("version_effective_date_to") > F.col("start_date"))
    )
    days = midnights_crossed(F.col("start_date"), F.col("version_effective_date_to"))
    lifetime = midnights_crossed(F.col("policy_effective_date"), F.col("policy_renewal_date"))
    fact = rows.select(
        F.col("policy_id").cast(LongType()).alias("policy_id"),
        "encrypted_policy_id",
        F.col("policy_version_id").cast(LongType()).alias("policy_version_id"),
        "endorsement_type",
        F.col("start_date").alias("version_effective_date_from"),
        "version_effective_date_to",
        F.lit(CURRENCY).alias("currency"),
        F.col("annual_premium").cast(MONEY).alias("annual_endorsement_premium"),
        days.cast(IntegerType()).alias("version_num_of_days"),
        lifetime.cast(IntegerType()).alias("policy_lifetime_in_days"),
        "policy_effective_date",
        "policy_renewal_date",
        prorate(days, lifetime, F.col("annual_premium")).alias("endorsement_premium"),
        as_timestamp(as_of).alias("etl_version_from"),
        F.lit(None).cast(TimestampNTZType()).alias("etl_version_to"),
    )
    with_ids = surrogate_row_ids(fact, ["policy_version_id", "endorsement_type"])
    return with_ids.select("row_id", *fact.columns)


def event_tagged_written_fact(
    premiums: DataFrame,
    versions: DataFrame,
    policies: DataFrame,
    zones: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Staging fact that keeps versions without lines and tags the opening or closing event.

    Versions without a surviving line keep one row with NULL type and
    premiums. Empty versions are dropped by UTC date. A row matches a cancel
    dated on its UTC end date and any other event dated on its UTC start date;
    each match is one row, and a row without a match is an ``update`` with no
    event date.
    """
    rows = _version_rows(premiums, versions, policies, zones, keep_versions_without_lines=True)
    end = F.coalesce(F.col("end_date"), F.col("policy_renewal_date"))
    rows = rows.withColumn("version_effective_date_to", end).filter(
        F.to_date("start_date") < F.to_date("version_effective_date_to")
    )
    days = midnights_crossed(F.col("start_date"), F.col("version_effective_date_to"))
    lifetime = midnights_crossed(F.col("policy_effective_date"), F.col("policy_renewal_date"))
    fact = rows.select(
        F.col("policy_id").cast(LongType()).alias("policy_id"),
        "encrypted_policy_id",
        F.col("policy_version_id").cast(LongType()).alias("policy_version_id"),
        "endorsement_type",
        F.col("start_date").alias("version_effective_date_from"),
        "version_effective_date_to",
        F.lit(CURRENCY).alias("currency"),
        F.col("annual_premium").cast(MONEY).alias("annual_endorsement_premium"),
        days.cast(IntegerType()).alias("version_num_of_days"),
        lifetime.cast(IntegerType()).alias("policy_lifetime_in_days"),
        prorate(days, lifetime, F.col("annual_premium")).alias("endorsement_premium"),
        F.col("policy_premium").cast(MONEY).alias("policy_premium"),
    )
    return tag_rows_with_events(
        fact,
        events,
        ["policy_version_id", "endorsement_type"],
        "version_effective_date_from",
        "version_effective_date_to",
    )


INCREMENTAL_FACT_SCHEMA = StructType(
    [
        StructField("row_id", LongType()),
        StructField("policy_id", LongType()),
        StructField("encrypted_policy_id", StringType()),
        StructField("policy_version_id", LongType()),
        StructField("endorsement_type", StringType()),
        StructField("effective_date_from", TimestampNTZType()),
        StructField("effective_date_to", TimestampNTZType()),
        StructField("currency", StringType()),
        StructField("change_value", MONEY),
        StructField("value", MONEY),
        StructField("annual", MONEY),
        StructField("etl_version_from", TimestampNTZType()),
        StructField("etl_version_to", TimestampNTZType()),
    ]
)


def incremental_fact_rows(
    target: DataFrame | None,
    premiums: DataFrame,
    versions: DataFrame,
    policies: DataFrame,
    zones: DataFrame,
    as_of: str | _dt.datetime,
) -> DataFrame:
    """The rows the incremental written fact appends: versions the target does not hold yet.

    Rows follow the staging fact up to the same-day pick, with ends as stored
    and no empty-version filter. Only a policy's first surviving version
    carries ``value``; later versions carry 0. ``change_value`` and ``annual``
    are the annual premium. Row ids continue after the target's largest, and
    a second run with the same input appends nothing.
    """
    spark = premiums.sparkSession
    if target is None:
        target = spark.createDataFrame([], INCREMENTAL_FACT_SCHEMA)
    rows = _version_rows(premiums, versions, policies, zones).select(
        "policy_id", "policy_version_id", "endorsement_type", "encrypted_policy_id",
        "start_date", "end_date", "annual_premium",
    )
    # Only rank 1 matters here: the policy's smallest surviving version id, a
    # partial (map-side) minimum per policy. It is joined back on (policy,
    # version), so a policy with very many versions spreads over many tasks.
    first = rows.groupBy("policy_id").agg(F.min("policy_version_id").alias("policy_version_id"))
    ranked = rows.join(
        first.withColumn("__first", F.lit(True)), ["policy_id", "policy_version_id"], "left"
    ).withColumn("version_ordinal", F.when(F.col("__first"), 1).otherwise(2))
    fresh = ranked.join(
        target.select("policy_version_id").distinct(), "policy_version_id", "left_anti"
    )
    annual = F.col("annual_premium").cast(MONEY)
    fresh = fresh.select(
        F.col("policy_id").cast(LongType()).alias("policy_id"),
        "encrypted_policy_id",
        F.col("policy_version_id").cast(LongType()).alias("policy_version_id"),
        "endorsement_type",
        F.col("start_date").alias("effective_date_from"),
        F.col("end_date").alias("effective_date_to"),
        F.lit(CURRENCY).alias("currency"),
        annual.alias("change_value"),
        F.when(F.col("version_ordinal") == 1, annual).otherwise(F.lit(0).cast(MONEY)).alias("value"),
        annual.alias("annual"),
        as_timestamp(as_of).alias("etl_version_from"),
        F.lit(None).cast(TimestampNTZType()).alias("etl_version_to"),
    )
    last_id = target.agg(F.max("row_id")).first()[0] or 0
    appended = surrogate_row_ids(fresh, ["policy_version_id", "endorsement_type"], start=last_id + 1)
    cols = [f.name for f in INCREMENTAL_FACT_SCHEMA.fields]
    return appended.select(*cols)


def incremental_written_fact(
    target: DataFrame | None,
    premiums: DataFrame,
    versions: DataFrame,
    policies: DataFrame,
    zones: DataFrame,
    as_of: str | _dt.datetime,
) -> DataFrame:
    """The written fact after appending the versions it does not hold yet (see ``incremental_fact_rows``)."""
    spark = premiums.sparkSession
    if target is None:
        target = spark.createDataFrame([], INCREMENTAL_FACT_SCHEMA)
    cols = [f.name for f in INCREMENTAL_FACT_SCHEMA.fields]
    rows = incremental_fact_rows(target, premiums, versions, policies, zones, as_of)
    return target.select(*cols).unionByName(rows)


HISTORY_SCHEMA = StructType(
    [
        StructField("policy_id", LongType()),
        StructField("encrypted_policy_id", StringType()),
        StructField("policy_version_id", LongType()),
        StructField("endorsement_type", StringType()),
        StructField("version_effective_date_from", TimestampNTZType()),
        StructField("version_effective_date_to", TimestampNTZType()),
        StructField("currency", StringType()),
        StructField("change_amount", MONEY),
        StructField("amount", MONEY),
        StructField("annual", MONEY),
        StructField("etl_version_from", TimestampNTZType()),
        StructField("etl_version_to", TimestampNTZType()),
        StructField("etl_current_indicator", BooleanType()),
    ]
)


def _history_rows(staging: DataFrame, now: str | _dt.datetime) -> DataFrame:
    full_term = F.col("version_num_of_days") == F.col("policy_lifetime_in_days")
    return staging.select(
        "policy_id",
        "encrypted_policy_id",
        "policy_version_id",
        "endorsement_type",
        "version_effective_date_from",
        "version_effective_date_to",
        "currency",
        F.when(full_term, F.lit(0).cast(MONEY))
        .otherwise(F.col("endorsement_premium"))
        .cast(MONEY)
        .alias("change_amount"),
        (F.col("annual_endorsement_premium") - F.col("endorsement_premium")).cast(MONEY).alias("amount"),
        F.col("annual_endorsement_premium").cast(MONEY).alias("annual"),
        as_timestamp(now).alias("etl_version_from"),
    )


HISTORY_KEY = ["policy_version_id", "endorsement_type"]
HISTORY_GROUP = ["policy_id", "endorsement_type"]


def written_history_changes(
    history: DataFrame, staging: DataFrame, now: str | _dt.datetime, insert_successors: bool = True
) -> tuple[DataFrame, DataFrame]:
    """What a history merge changes: the rows to insert and the rows to close.

    Inserted rows are staging rows of versions the history lacks; per policy
    and type only the highest version id is current. Closings are
    (policy_version_id, endorsement_type, closed_at) for current rows that a
    higher version now supersedes. The highest version per group is a partial
    aggregate, and both joins against it stay spread: current rows are at
    most one per group, and inserted rows meet it on (group, version).
    With ``insert_successors=False`` only policy and type pairs the history
    does not hold yet are inserted; superseded rows are still closed.
    """
    candidates = _history_rows(staging, now)
    new = null_safe_join(candidates, history.select(*HISTORY_KEY), HISTORY_KEY, "left_anti")
    top = (
        history.select(*HISTORY_GROUP, "policy_version_id")
        .unionByName(new.select(*HISTORY_GROUP, "policy_version_id"))
        .groupBy(*HISTORY_GROUP)
        .agg(F.max("policy_version_id").alias("policy_version_id"))
    )
    if not insert_successors:
        new = null_safe_join(new, history.select(*HISTORY_GROUP).distinct(), HISTORY_GROUP, "left_anti")
    now_ts = as_timestamp(now)
    current = history.filter(F.col("etl_current_indicator")).select(*HISTORY_GROUP, "policy_version_id")
    closings = (
        null_safe_join(current, top.withColumnRenamed("policy_version_id", "__top"), HISTORY_GROUP, "inner")
        .filter(F.col("policy_version_id") < F.col("__top"))
        .select(*HISTORY_KEY, now_ts.alias("closed_at"))
    )
    flagged = null_safe_join(
        new, top.withColumn("__is_top", F.lit(True)), HISTORY_GROUP + ["policy_version_id"], "left"
    )
    is_top = F.coalesce(F.col("__is_top"), F.lit(False))
    inserted = flagged.select(
        *candidates.columns,
        F.when(is_top, F.lit(None).cast(TimestampNTZType())).otherwise(now_ts).alias("etl_version_to"),
        is_top.alias("etl_current_indicator"),
    )
    return inserted.select(*HISTORY_SCHEMA.fieldNames()), closings


def apply_closings(history: DataFrame, closings: DataFrame) -> DataFrame:
    """History rows with their closings applied: closed rows end at their closing time, not current."""
    joined = null_safe_join(history, closings, HISTORY_KEY, "left")
    closed = F.col("closed_at").isNotNull()
    return joined.select(
        *[c for c in HISTORY_SCHEMA.fieldNames() if c not in ("etl_version_to", "etl_current_indicator")],
        F.when(closed, F.col("closed_at")).otherwise(F.col("etl_version_to")).alias("etl_version_to"),
        F.when(closed, F.lit(False)).otherwise(F.col("etl_current_indicator")).alias("etl_current_indicator"),
    ).select(*HISTORY_SCHEMA.fieldNames())


def merge_written_history(
    history: DataFrame | None, staging: DataFrame, now: str | _dt.datetime, insert_successors: bool = True
) -> DataFrame:
    """Next state of the type-2 written history.

    Staging rows of versions the history lacks are inserted. Per policy and
    type only the highest version id is current; a current row is closed
    (``etl_version_to = now``) once, when a higher version arrives. Policy and
    type are separate key columns. Rerunning with unchanged staging returns
    the history unchanged.
    """
    if history is None:
        history = staging.sparkSession.createDataFrame([], HISTORY_SCHEMA)
    inserted, closings = written_history_changes(history, staging, now, insert_successors)
    return apply_closings(history, closings).unionByName(inserted)


class WrittenHistoryStore:
    """The written history kept append-only: inserted rows and closings in two folders.

    ``<root>/rows/`` holds every inserted history row and ``<root>/closings/``
    every (version, type, closed_at); reading applies the closings. A daily
    merge therefore appends only what changed instead of rewriting the
    history. Rows are appended before their closings; a run that stops
    between the two is completed by the next run, which finds the same
    rows still current and closes them.
    """

    def __init__(self, spark, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, name: str, schema):
        from pyspark.errors import AnalysisException

        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException:
            return None

    def read(self) -> DataFrame:
        rows = self._read("rows", HISTORY_SCHEMA)
        if rows is None:
            return self.spark.createDataFrame([], HISTORY_SCHEMA)
        closings = self._read("closings", CLOSINGS_SCHEMA)
        return rows if closings is None else apply_closings(rows, closings)

    def update(self, staging: DataFrame, now: str | _dt.datetime) -> tuple[int, int]:
        """Merge ``staging``; returns (rows inserted, rows closed). A rerun with the same staging is (0, 0)."""
        from covermark.sources.store import scratch_path

        inserted, closings = written_history_changes(self.read(), staging, now)
        counts = []
        for name, frame in (("rows", inserted), ("closings", closings)):
            staged_path = scratch_path(self.spark, f"history-{name}")
            frame.write.parquet(staged_path)
            staged = self.spark.read.parquet(staged_path)
            n = staged.count()
            if n or self._read(name, staged.schema) is None:
                staged.write.mode("append").parquet(f"{self.root}/{name}")
            counts.append(n)
        return counts[0], counts[1]


CLOSINGS_SCHEMA = StructType(
    [
        StructField("policy_version_id", LongType()),
        StructField("endorsement_type", StringType()),
        StructField("closed_at", TimestampNTZType()),
    ]
)


def supersede_version(
    staging: DataFrame, changes: DataFrame, now: str | _dt.datetime
) -> DataFrame:
    """Staging rows after superseding changed versions as of ``now``.

    ``changes`` has ``policy_version_id``, ``endorsement_type``,
    ``new_policy_version_id`` and ``new_annual_premium``. Each changed row is
    ended at ``now`` with ``etl_current_indicator = -1`` and ``etl_version_to
    = now``; a successor row with the new version id and annual premium starts
    at ``now``, runs to the old end and is prorated over its own days. Its row
    id follows the staging rows' ids. Unchanged rows carry indicator 1. Only
    rows in force at ``now`` can change, and only to versions that staging
    doesn't hold yet.
    """
    keys = ["policy_version_id", "endorsement_type"]
    now_ts = as_timestamp(now)
    held = staging.select(F.col("policy_version_id").alias("new_policy_version_id"), "endorsement_type")
    changes = null_safe_join(changes, held, ["new_policy_version_id", "endorsement_type"], "left_anti")
    base = staging.withColumn("etl_current_indicator", F.lit(1))
    marked = null_safe_join(base, changes.withColumn("__changed", F.lit(True)), keys, "left")
    in_force = (F.col("version_effective_date_from") <= now_ts) & (F.col("version_effective_date_to") > now_ts)
    changed = F.coalesce(F.col("__changed") & in_force, F.lit(False))
    cols = base.columns
    old = marked.select(
        *[
            F.when(changed, now_ts).otherwise(F.col(c)).alias(c)
            if c in ("version_effective_date_to", "etl_version_to")
            else (F.when(changed, F.lit(-1)).otherwise(F.col(c)).alias(c) if c == "etl_current_indicator" else F.col(c))
            for c in cols
        ]
    )
    successor_days = midnights_crossed(now_ts, F.col("version_effective_date_to"))
    successors = marked.filter(changed).select(
        *[
            {
                "policy_version_id": F.col("new_policy_version_id").cast(LongType()),
                "version_effective_date_from": now_ts,
                "annual_endorsement_premium": F.col("new_annual_premium").cast(MONEY),
                "version_num_of_days": successor_days.cast(IntegerType()),
                "endorsement_premium": prorate(
                    successor_days, F.col("policy_lifetime_in_days"), F.col("new_annual_premium")
                ),
                "etl_version_from": now_ts,
                "etl_current_indicator": F.lit(1),
            }
            .get(c, F.col(c))
            .alias(c)
            for c in cols
        ]
    )
    last = staging.agg(F.max("row_id")).first()[0] or 0
    numbered = surrogate_row_ids(successors.drop("row_id"), keys, start=last + 1)
    return old.unionByName(numbered)


def version_successors(staging: DataFrame) -> DataFrame:
    """Changes implied by the staging fact itself: each row and the next version of its policy and type."""
    group = ["policy_id", "endorsement_type"]
    numbered = number_rows(
        staging.select(*group, "policy_version_id", "annual_endorsement_premium"),
        group,
        ["policy_version_id"],
        "__n",
    )
    nxt = numbered.select(
        *group,
        (F.col("__n") - 1).alias("__n"),
        F.col("policy_version_id").alias("new_policy_version_id"),
        F.col("annual_endorsement_premium").alias("new_annual_premium"),
    )
    return null_safe_join(numbered, nxt, group + ["__n"], "inner").select(
        "policy_version_id", "endorsement_type", "new_policy_version_id", "new_annual_premium"
    )


def archive_superseded(history: DataFrame, staging: DataFrame) -> DataFrame:
    """History plus the superseded staging rows (indicator -1).

    Archived rows carry ``change_amount`` 0, ``amount`` = the prorated premium
    and ``annual`` = the annual premium; they are closed rows.
    """
    archived = staging.filter(F.col("etl_current_indicator") == -1).select(
        "policy_id",
        "encrypted_policy_id",
        "policy_version_id",
        "endorsement_type",
        "version_effective_date_from",
        "version_effective_date_to",
        "currency",
        F.lit(0).cast(MONEY).alias("change_amount"),
        F.col("endorsement_premium").cast(MONEY).alias("amount"),
        F.col("annual_endorsement_premium").cast(MONEY).alias("annual"),
        "etl_version_from",
        "etl_version_to",
        F.lit(False).alias("etl_current_indicator"),
    )
    cols = HISTORY_SCHEMA.fieldNames()
    return history.select(*cols).unionByName(archived.select(*cols))


def first_version_value(last_per_day: DataFrame) -> DataFrame:
    """Value endorsements only on the policy's first surviving version.

    ``version_ordinal`` is the dense rank of version ids within the policy,
    all types of a version sharing it; ``value`` is the annual premium on
    ordinal 1 and 0 elsewhere.
    """
    ranked = dense_rank_rows(
        last_per_day.select("policy_id", "policy_version_id", "endorsement_type", "annual_premium"),
        ["policy_id"],
        ["policy_version_id"],
        "version_ordinal",
    )
    annual = F.col("annual_premium").cast(MONEY)
    return ranked.select(
        "policy_id",
        "policy_version_id",
        "endorsement_type",
        "version_ordinal",
        annual.alias("change_value"),
        F.when(F.col("version_ordinal") == 1, annual).otherwise(F.lit(0).cast(MONEY)).alias("value"),
        annual.alias("annual"),
    )


def _latest_with_terms(latest: DataFrame, versions: DataFrame, policies: DataFrame) -> DataFrame:
    v = versions.select(F.col("id").alias("policy_version_id"), "policy_id", "start_date", "end_date")
    p = policies.select(F.col("id").alias("policy_id"), "effective_date", "renewal_date")
    rows = latest.join(v, "policy_version_id").join(p, "policy_id")
    return rows.withColumn("end", F.coalesce(F.col("end_date"), F.col("renewal_date")))


def prorate_by_term(latest: DataFrame, versions: DataFrame, policies: DataFrame) -> DataFrame:
    """Annual premium prorated by the version's share of the policy term, 4 places."""
    rows = _latest_with_terms(latest, versions, policies)
    days = midnights_crossed(F.col("start_date"), F.col("end"))
    term = midnights_crossed(F.col("effective_date"), F.col("renewal_date"))
    return rows.select(
        "policy_id",
        "policy_version_id",
        "endorsement_type",
        days.cast(IntegerType()).alias("version_days"),
        term.cast(IntegerType()).alias("term_days"),
        F.col("annual_premium").cast(MONEY).alias("annual_premium"),
        prorate(days, term, F.col("annual_premium")).alias("prorated"),
    )


def active_days_amount(latest: DataFrame, versions: DataFrame, policies: DataFrame) -> DataFrame:
    """Premium over each version's active days at annual/365 and at annual/(start year length)."""
    rows = _latest_with_terms(latest, versions, policies).filter(F.col("end").isNotNull())
    days = midnights_crossed(F.col("start_date"), F.col("end"))
    annual = F.col("annual_premium").cast("double")
    year_len = F.when(
        (F.year("start_date") % 4 == 0)
        & ((F.year("start_date") % 100 != 0) | (F.year("start_date") % 400 == 0)),
        F.lit(366.0),
    ).otherwise(F.lit(365.0))
    return rows.select(
        "policy_id",
        "policy_version_id",
        "endorsement_type",
        "start_date",
        days.cast(IntegerType()).alias("days"),
        "annual_premium",
    ).select(
        "policy_id",
        "policy_version_id",
        "endorsement_type",
        "start_date",
        "days",
        "annual_premium",
        (F.col("days") * annual / 365.0).alias("amount_365"),
        (F.col("days") * annual / year_len).alias("amount_year"),
    )


def inclusive_last_day(active: DataFrame) -> DataFrame:
    """One extra day, and its premium at annual/365, on each policy's last version.

    The last version has the highest id among the policy's rows; every endorsement type on it counts
    the day.
    """
    last = active.groupBy("policy_id").agg(F.max("policy_version_id").alias("policy_version_id")).withColumn("is_last", F.lit(True))
    rows = active.join(last, ["policy_id", "policy_version_id"], "left")
    is_last = F.coalesce(F.col("is_last"), F.lit(False))
    days_inclusive = F.when(is_last, F.col("days") + 1).otherwise(F.col("days"))
    return rows.select(
        "policy_id",
        "policy_version_id",
        "endorsement_type",
        is_last.alias("is_last"),
        days_inclusive.cast(IntegerType()).alias("days_inclusive"),
        (days_inclusive * F.col("annual_premium").cast("double") / 365.0).alias("amount_inclusive"),
    )


def compare_written_totals(
    fact: DataFrame, legacy: DataFrame, cohort: DataFrame, endorsement_type: str
) -> DataFrame:
    """Per-policy totals of the written fact beside a legacy monthly report, for a cohort and type.

    ``legacy`` has ``policy_id``, ``endorsement_type`` and ``monthly_written``
    (the monthly accrual report). Policies present on either side are listed,
    the missing side as 0, with the difference fact - legacy.
    """
    ids = cohort.select("policy_id").distinct()
    f = (
        fact.filter(F.col("endorsement_type") == endorsement_type)
        .join(ids, "policy_id", "left_semi")
        .select("policy_id", F.col("endorsement_premium").cast("double").alias("fact_total"),
                F.lit(None).cast("double").alias("legacy_total"))
    )
    g = (
        legacy.filter(F.col("endorsement_type") == endorsement_type)
        .join(ids, "policy_id", "left_semi")
        .select("policy_id", F.lit(None).cast("double").alias("fact_total"),
                F.col("monthly_written").alias("legacy_total"))
    )
    totals = f.unionByName(g).groupBy("policy_id").agg(
        F.coalesce(F.sum("fact_total"), F.lit(0.0)).alias("fact_total"),
        F.coalesce(F.sum("legacy_total"), F.lit(0.0)).alias("legacy_total"),
    )
    return totals.select(
        "policy_id",
        F.lit(endorsement_type).alias("endorsement_type"),
        "fact_total",
        "legacy_total",
        (F.col("fact_total") - F.col("legacy_total")).alias("difference"),
    )
