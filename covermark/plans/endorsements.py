"""Endorsement lines and policy versions: the inputs of every premium fact.

A policy has versions with ``[start, end)`` periods; each version has a JSON
premium breakdown listing endorsement (add-on cover) calculation lines. The
jobs here flatten the breakdown, pick the current calculation per version and
type, place versions in their state's local time, and pick versions by day or
by policy.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermark.functions.breakdown import line_calc_index, line_value, parse_endorsements
from covermark.functions.dates import as_date, as_timestamp, local_time, midnights_crossed
from covermark.functions.money import MONEY
from covermark.operators.grouping import latest_per_key
from covermark.operators.joins import checked_broadcast, hot_keys, null_safe_join, split_hot_join
from covermark.sources.store import saved

# A time-zone table is keyed by state code, so it stays within a few hundred rows.
ZONE_TABLE_MAX_ROWS = 10_000

FAR_FUTURE = "2099-01-01 00:00:00"


def endorsement_lines(premiums: DataFrame) -> DataFrame:
    """One row per calculation line of each distinct (version, breakdown text).

    A breakdown loaded twice with the same text yields its lines once.
    Malformed JSON, a missing or non-array ``endorsements`` value and an empty
    array yield nothing. Columns: policy_version_id, position (zero-based),
    endorsement_type (as stored), value (money or NULL), calc_index (int or NULL).
    """
    distinct = premiums.select("policy_version_id", "premium_breakdown").distinct()
    exploded = distinct.select(
        "policy_version_id",
        F.posexplode(parse_endorsements(F.col("premium_breakdown"))).alias("position", "line"),
    )
    return exploded.select(
        F.col("policy_version_id").cast("bigint").alias("policy_version_id"),
        F.col("position").cast("int").alias("position"),
        F.col("line.type").alias("endorsement_type"),
        line_value(F.col("line.value")).cast(MONEY).alias("value"),
        line_calc_index(F.col("line.calc_index")).alias("calc_index"),
    )


# How a value's type is called, by the first word of its schema; all others are numbers.
JSON_TYPES = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def premium_breakdown_fields(premiums: DataFrame) -> DataFrame:
    """Which paths and types of values occur in the premium breakdowns, each with the number of versions that have it.

    A path starts with ``$`` for the document and goes on with ``.name`` for a member and ``[]`` for
    an element. Text that isn't JSON is of type ``invalid``. Each document is parsed once, as a VARIANT,
    and opened level by level; there are as many passes as documents are deep. A value's type is read once
    and kept with its path, and of the values only those that hold others are kept.
    """
    text, value = F.col("premium_breakdown"), F.col("value")
    documents = premiums.where(text.isNotNull()).select("policy_version_id", text).distinct()
    # The parser ignores what follows a document; as an element of an array it has to be all there is.
    parsed = documents.select("policy_version_id", F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).alias("read"))
    only = F.when(F.expr("variant_get(read, '$[1]', 'variant') IS NULL"), F.expr("variant_get(read, '$[0]', 'variant')"))
    level = parsed.select("policy_version_id", F.lit("$").alias("path"), only.alias("value"))
    names = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])
    schema = F.substring_index(F.schema_of_variant("value"), "<", 1)
    kind = F.when(value.isNull(), "invalid").otherwise(F.coalesce(names[schema], F.lit("number")))
    holds_others = F.col("type").isin("object", "array")
    step = F.when(F.col("type") == "object", F.concat(F.lit("."), F.col("key"))).otherwise("[]")
    found = None
    while True:
        typed = level.select("policy_version_id", "path", kind.alias("type"), "value")
        level = saved(typed.withColumn("value", F.when(holds_others, value)))
        here = level.drop("value")
        found = here if found is None else found.unionByName(here)
        outer = level.where(holds_others)
        if outer.isEmpty():
            return found.distinct().groupBy("path", "type").agg(F.count("policy_version_id").alias("versions"))
        opened = outer.lateralJoin(premiums.sparkSession.tvf.variant_explode(value.outer()).toDF("pos", "key", "inner"))
        level = opened.select("policy_version_id", F.concat("path", step).alias("path"), F.col("inner").alias("value"))


def latest_calculation(lines: DataFrame) -> DataFrame:
    """The current line per (version, type): highest calc_index, NULL counting highest.

    Lines without a value are ignored. Ties go to the later array position,
    then the larger value. The winner's value is the annual premium.
    """
    valued = lines.filter(F.col("value").isNotNull()).select(
        "policy_version_id", "endorsement_type", "calc_index", "position", "value"
    )
    best = latest_per_key(
        valued,
        ["policy_version_id", "endorsement_type"],
        [
            F.col("calc_index").isNull(),
            F.col("calc_index"),
            F.col("position"),
            F.col("value"),
        ],
    )
    return best.select(
        "policy_version_id",
        "endorsement_type",
        "calc_index",
        F.col("value").alias("annual_premium"),
    )


def endorsement_totals(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Early rule: sum of every line per policy, version and type, with a line count."""
    joined = lines.join(
        versions.select(F.col("id").alias("policy_version_id"), "policy_id"),
        "policy_version_id",
    )
    return joined.groupBy("policy_id", "policy_version_id", "endorsement_type").agg(
        F.sum("value").cast(MONEY).alias("total_value"),
        F.count(F.lit(1)).alias("lines"),
    )


def with_zones(versions: DataFrame, zones: DataFrame) -> DataFrame:
    """Versions whose state equals a zone table state code exactly, with the zone."""
    z = checked_broadcast(
        zones.select(F.col("state_code").alias("state"), "timezone"), ZONE_TABLE_MAX_ROWS
    )
    return versions.join(z, "state")


def localize_versions(versions: DataFrame, zones: DataFrame) -> DataFrame:
    """Local start and end of each version, with day counts in UTC and local clocks."""
    v = with_zones(
        versions.select(
            F.col("id").alias("policy_version_id"), "policy_id", "state", "start_date", "end_date"
        ),
        zones,
    )
    start_local = local_time(F.col("start_date"), F.col("timezone"))
    end_local = local_time(F.col("end_date"), F.col("timezone"))
    return v.select(
        "policy_version_id",
        "policy_id",
        "state",
        "timezone",
        start_local.alias("start_local"),
        end_local.alias("end_local"),
        midnights_crossed(F.col("start_date"), F.col("end_date")).alias("days_utc"),
        midnights_crossed(start_local, end_local).alias("days_local"),
    )


def last_version_per_day(latest: DataFrame, localized: DataFrame) -> DataFrame:
    """Per (policy, local start date, type) keep the highest version id.

    Empty versions are not removed first, so an empty version can displace a
    real one that started on the same local day.
    """
    rows = latest.join(
        localized.select(
            "policy_version_id", "policy_id", F.to_date("start_local").alias("start_date_local")
        ),
        "policy_version_id",
    )
    best = latest_per_key(
        rows.select(
            "policy_id", "start_date_local", "endorsement_type", "policy_version_id", "annual_premium"
        ),
        ["policy_id", "start_date_local", "endorsement_type"],
        [F.col("policy_version_id")],
    )
    return best.select(
        "policy_id", "policy_version_id", "endorsement_type", "start_date_local", "annual_premium"
    )


def last_version_per_policy(versions: DataFrame) -> DataFrame:
    """The current version of each policy: latest start, ties to the higher id."""
    agg = versions.groupBy("policy_id").agg(
        F.max(F.struct("start_date", "id", "end_date")).alias("best"),
        F.count(F.lit(1)).alias("versions"),
    )
    return agg.select(
        "policy_id",
        F.col("best.id").alias("policy_version_id"),
        F.col("best.start_date").alias("start_date"),
        F.col("best.end_date").alias("end_date"),
        "versions",
    )


def versions_with_optional_endorsements(latest: DataFrame, versions: DataFrame) -> DataFrame:
    """Every version with its current lines; a version with none keeps one NULL row."""
    v = versions.select(F.col("id").alias("policy_version_id"), "policy_id")
    return v.join(latest, "policy_version_id", "left").select(
        "policy_version_id", "policy_id", "endorsement_type", "annual_premium"
    )


def zero_day_versions(versions: DataFrame) -> DataFrame:
    """Closed versions covering no time, by timestamp or by UTC calendar date."""
    by_ts = F.col("end_date") <= F.col("start_date")
    by_date = F.to_date("end_date") <= F.to_date("start_date")
    return versions.filter(F.col("end_date").isNotNull() & (by_ts | by_date)).select(
        F.col("id").alias("policy_version_id"),
        "policy_id",
        "start_date",
        "end_date",
        by_ts.alias("zero_by_timestamp"),
        by_date.alias("zero_by_date"),
    )


def interval_anomalies(versions: DataFrame) -> DataFrame:
    """Versions that are open, zero-length, reversed or cross a year boundary."""
    end, start = F.col("end_date"), F.col("start_date")
    flags = {
        "is_open": end.isNull(),
        "is_zero_length": F.coalesce(end == start, F.lit(False)),
        "is_reversed": F.coalesce(end < start, F.lit(False)),
        "crosses_year": F.coalesce(F.year(end) != F.year(start), F.lit(False)),
    }
    any_flag = flags["is_open"] | flags["is_zero_length"] | flags["is_reversed"] | flags["crosses_year"]
    return versions.filter(any_flag).select(
        F.col("id").alias("policy_version_id"),
        "policy_id",
        *[c.alias(n) for n, c in flags.items()],
    )


def close_open_versions(
    versions: DataFrame, policies: DataFrame, as_of: str | _dt.datetime
) -> DataFrame:
    """Each version's end under every closing rule.

    ``end_renewal``: the policy renewal date for an open version;
    ``end_as_of``: the as-of time; ``end_far_future``: 2099-01-01;
    ``end_month_end``: midnight starting the last day of the month of
    ``end_as_of``, which moves real ends to their month end too.
    """
    p = policies.select(F.col("id").alias("policy_id"), "renewal_date")
    v = versions.join(p, "policy_id", "left")
    end_as_of = F.coalesce(F.col("end_date"), as_timestamp(as_of))
    return v.select(
        F.col("id").alias("policy_version_id"),
        "policy_id",
        F.coalesce(F.col("end_date"), F.col("renewal_date")).alias("end_renewal"),
        end_as_of.alias("end_as_of"),
        F.coalesce(F.col("end_date"), as_timestamp(FAR_FUTURE)).alias("end_far_future"),
        F.last_day(F.to_date(end_as_of)).cast("timestamp_ntz").alias("end_month_end"),
    )


def endorsements_in_force(
    versions: DataFrame, policies: DataFrame, latest: DataFrame, first: str | _dt.date, last: str | _dt.date
) -> DataFrame:
    """Endorsement cover in force at the end of each month from ``first`` to ``last``, per state and type.

    A month ends at the midnight after its last day. Of a policy's versions in force then, the one with the
    highest id counts; a version without an end runs until renewal, and without that forever. Test and
    pending policies and unknown ones don't count. ``policies_in_force`` has all policies of the month and
    state, also those without endorsements. States and types are compared without case and outer blanks.
    """
    counted = policies.where((F.coalesce("test", F.lit(0)) != 1) & (F.coalesce("status", F.lit("")) != "pending"))
    renewals = counted.select(F.col("id").alias("policy_id"), "renewal_date")
    v = versions.select(F.col("id").alias("version"), "policy_id", "state", "start_date", "end_date")
    v = split_hot_join(v, renewals, "policy_id", hot_keys(versions.select("policy_id"), "policy_id"))
    next_month = lambda moment: F.add_months(F.trunc(moment, "month"), 1)
    # The first midnight that begins a month and isn't before the start, and the last one before the end.
    start = F.date_trunc("month", F.col("start_date")).cast("timestamp_ntz")
    begun = F.when(start == F.col("start_date"), F.to_date(start)).otherwise(next_month(F.to_date("start_date")))
    end = F.coalesce("end_date", "renewal_date", F.lit(FAR_FUTURE).cast("timestamp_ntz"))
    until = F.trunc(F.to_date(end - F.expr("INTERVAL 1 MICROSECOND")), "month")
    low, high = F.greatest(begun, next_month(as_date(first))), F.least(until, next_month(as_date(last)))
    clipped = v.withColumns({"low": low, "high": high}).where("low <= high")
    monthly = clipped.withColumn("ends", F.explode(F.sequence("low", "high", F.expr("INTERVAL 1 MONTH"))))
    current = monthly.groupBy("policy_id", F.add_months("ends", -1).alias("month")).agg(F.max(F.struct("version", "state")).alias("of"))
    current = current.select("month", F.upper(F.trim("of.state")).alias("state"), "policy_id", F.col("of.version").alias("policy_version_id"))
    in_force = current.groupBy("month", "state").agg(F.count(F.lit(1)).alias("policies_in_force"))
    kinds = latest.groupBy("policy_version_id", F.lower(F.trim("endorsement_type")).alias("endorsement_type")).agg(
        F.sum("annual_premium").alias("annual_premium")
    )
    covered = current.join(kinds, "policy_version_id").groupBy("month", "state", "endorsement_type").agg(
        F.count(F.lit(1)).alias("policies"), F.sum("annual_premium").cast(MONEY).alias("annual_premium")
    )
    joined = null_safe_join(covered, in_force, ["month", "state"])
    return joined.withColumn("take_up", F.col("policies") / F.col("policies_in_force"))
