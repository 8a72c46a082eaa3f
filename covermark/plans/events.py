"""Policy business events from the premium activity log.

Activities map to events by exact name; the event date is the local calendar
date of the activity's effective time in the zone of the policy's state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covermark.functions.dates import local_time
from covermark.operators.grouping import number_rows
from covermark.operators.joins import hot_keys, lookup_join, null_safe_join, split_hot_join
from covermark.plans.endorsements import with_zones

# Activity name -> policy event. Other activities are not policy events.
ACTIVITY_EVENTS = {
    "policy_cancelation": "cancel",
    "new_business": "new_business",
    "renewal": "new_business",
    "policy_update": "update",
    "policy_reinstate": "reinstate",
}

# The activities that change a written policy.
CHANGE_ACTIVITIES = (
    "policy_update_effective_date",
    "policy_cancelation",
    "policy_update",
    "data_correction",
    "renewal",
    "policy_reinstate",
    "policy_premium_adjustment",
)


def _event_of(activity: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in ACTIVITY_EVENTS.items() for x in kv])
    return mapping[activity]


def policy_events(activities: DataFrame, policies: DataFrame, zones: DataFrame) -> DataFrame:
    """Distinct (policy_id, event_date, event_type); replays and retries collapse.

    Activities are reduced to distinct (policy, effective time, event) before
    the join with policies, so repeated rows never cross the shuffle twice.
    Policies holding a large share of the log join through a broadcast of
    their own few policy rows, so they are not gathered in one task.
    """
    a = (
        activities.select("policy_id", _event_of(F.col("activity")).alias("event_type"), "effective_date")
        .filter(F.col("event_type").isNotNull())
        .distinct()
    )
    p = with_zones(policies.select(F.col("id").alias("policy_id"), "state"), zones)
    hot = hot_keys(activities.select("policy_id"), "policy_id")
    dated = split_hot_join(a, p.select("policy_id", "timezone"), "policy_id", hot).select(
        "policy_id",
        F.to_date(local_time(F.col("effective_date"), F.col("timezone"))).alias("event_date"),
        "event_type",
    )
    return dated.distinct()


def tag_rows_with_events(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Add ``event_type`` and ``event_date`` to each row by its policy events.

    A row matches a cancel dated on the UTC date of ``end_col`` and any other
    event dated on the UTC date of ``start_col``; each match gives one row. A
    row without a match gets ``'update'`` and a NULL date. Each row probes the
    events with two (policy, date, is-cancel) keys, so the match is an
    equi-join and a policy with many events and versions never pairs them all.
    ``keys`` must identify a row.
    """
    probes = rows.select(
        *keys,
        "policy_id",
        F.explode(
            F.array(
                F.struct(F.to_date(F.col(end_col)).alias("event_date"), F.lit(True).alias("is_cancel")),
                F.struct(F.to_date(F.col(start_col)).alias("event_date"), F.lit(False).alias("is_cancel")),
            )
        ).alias("probe"),
    ).select(*keys, "policy_id", "probe.event_date", "probe.is_cancel")
    ev = events.select(
        "policy_id", "event_date", "event_type", (F.col("event_type") == "cancel").alias("is_cancel")
    )
    matches = probes.join(ev, ["policy_id", "event_date", "is_cancel"]).select(
        *keys, "event_type", "event_date"
    )
    tagged = null_safe_join(rows, matches, list(keys), "left")
    return tagged.select(
        *rows.columns,
        F.coalesce(F.col("event_type"), F.lit("update")).alias("event_type"),
        F.col("event_date"),
    )


def tag_version_events(versions: DataFrame, events: DataFrame) -> DataFrame:
    """Each policy version with the event that opened or closed it (``update`` when none)."""
    v = versions.select(
        F.col("id").alias("policy_version_id"), "policy_id", "start_date", "end_date"
    )
    tagged = tag_rows_with_events(v, events, ["policy_version_id"], "start_date", "end_date")
    return tagged.select("policy_version_id", "policy_id", "event_type", "event_date")


#: Dates of a policy that a task pairs at once.
PIECE = 64


def attach_event_dates(versions: DataFrame, events: DataFrame) -> DataFrame:
    """Each policy version with every pair of a cancel date and an update date of its policy.

    Where a policy has only dates of one kind, the other column is NULL; a version whose policy has
    neither keeps one row. A policy's dates are lists no longer than the calendar, and they join its versions once.
    The lists of update dates are cut into pieces that are dealt out to all tasks before pairs
    are made, so a policy with many versions and events doesn't make all its pairs in one task.
    """
    def dates(kind: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("event_type") == kind, F.col("event_date"))))

    pieces = F.transform(
        F.sequence(F.lit(0), F.greatest(F.ceil(F.size("updates") / PIECE).cast("int") - 1, F.lit(0))),
        lambda i: F.slice("updates", i * PIECE + 1, PIECE),
    )
    known = events.groupBy("policy_id").agg(dates("cancel").alias("cancels"), dates("update").alias("updates"))
    known = known.select("policy_id", "cancels", pieces.alias("pieces"))
    own = versions.select(F.col("id").alias("policy_version_id"), "policy_id")
    joined = lookup_join(own, known, "policy_id", hot_keys(versions.select("policy_id"), "policy_id"))
    cut = joined.select("policy_version_id", "policy_id", "cancels", F.posexplode_outer("pieces").alias("piece", "updates"))
    # A fixed number of tasks: by their size, the few rows would be put together again.
    tasks = int(versions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = cut.repartition(tasks, "policy_version_id", "piece")
    paired = dealt.select("policy_version_id", "policy_id", "updates", F.explode_outer("cancels").alias("cancel_date"))
    return paired.select("policy_version_id", "policy_id", "cancel_date", F.explode_outer("updates").alias("update_date"))


def untouched_policies(activities: DataFrame) -> DataFrame:
    """Policies with a new-business activity and none of the change activities."""
    flags = activities.groupBy("policy_id").agg(
        F.max((F.col("activity") == "new_business").cast("int")).alias("written"),
        F.max(F.col("activity").isin(*CHANGE_ACTIVITIES).cast("int")).alias("changed"),
    )
    return flags.filter((F.col("written") == 1) & (F.col("changed") == 0)).select("policy_id")


def policy_timeline(activities: DataFrame, policy_ids: DataFrame) -> DataFrame:
    """Ordered activity history of the given policies, every row kept.

    ``seq`` numbers a policy's rows by activity date, then load time (unknown
    last), then id; exact copies take consecutive numbers. Numbering is
    range-partitioned, so a policy with a large share of the log is split
    across tasks.
    """
    hot = hot_keys(activities.select("policy_id"), "policy_id")
    suspects = policy_ids.select("policy_id").distinct()
    rows = split_hot_join(activities, suspects, "policy_id", hot, "left_semi").select(
        "policy_id",
        "id",
        "activity",
        "value",
        "activity_date",
        "effective_date",
        "accounting_date",
        "created_at",
    )
    numbered = number_rows(
        rows,
        ["policy_id"],
        [
            F.col("activity_date").asc_nulls_last(),
            F.col("created_at").asc_nulls_last(),
            F.col("id").asc_nulls_last(),
            F.col("activity").asc_nulls_last(),
            F.col("value").asc_nulls_last(),
            F.col("effective_date").asc_nulls_last(),
            F.col("accounting_date").asc_nulls_last(),
        ],
        "seq",
    )
    return numbered.select(
        "policy_id",
        F.col("seq").cast("int").alias("seq"),
        "id",
        "activity",
        F.col("value").cast("decimal(38,6)").alias("value"),
        "activity_date",
        "effective_date",
        "accounting_date",
        "created_at",
    )
