"""Premium rules on small hand-built frames, including malformed and repeated rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from covermark.functions.dates import local_time, midnights_crossed
from covermark.functions.money import prorate
from covermark.plans.endorsements import endorsement_lines, latest_calculation, localize_versions

PREMIUMS = "policy_version_id long, premium_breakdown string"


def test_prorate_example(spark):
    row = spark.range(1).select(
        prorate(F.lit(13), F.lit(365), F.lit(Decimal("30")).cast("decimal(18,6)")).alias("p"),
        prorate(F.lit(13), F.lit(0), F.lit(Decimal("30")).cast("decimal(18,6)")).alias("zero_term"),
    ).first()
    assert row.p == Decimal("1.068500")
    assert row.zero_term is None


def test_midnights_crossed_not_elapsed_days(spark):
    row = spark.range(1).select(
        midnights_crossed(
            F.lit("2022-02-01 23:00:00").cast("timestamp_ntz"), F.lit("2022-02-15 01:00:00").cast("timestamp_ntz")
        ).alias("d")
    ).first()
    assert row.d == 14


def test_local_time_example(spark):
    row = spark.range(1).select(
        local_time(F.lit("2022-02-22 00:01:00").cast("timestamp_ntz"), F.lit("America/Los_Angeles")).alias("t")
    ).first()
    assert row.t == dt.datetime(2022, 2, 21, 16, 1)


def test_lines_and_latest_calculation(spark):
    # Made-up breakdowns: a repeated text, a truncated document, quoted and NULL values, a NULL index.
    rows = [
        (1, '{"endorsements": [{"type": "earthquake", "value": 10, "calc_index": 1}, {"type": "earthquake", "value": 12, "calc_index": 2}]}'),
        (1, '{"endorsements": [{"type": "earthquake", "value": 10, "calc_index": 1}, {"type": "earthquake", "value": 12, "calc_index": 2}]}'),
        (2, '{"endorsements": [{"type": "flood", "value": "7.5", "calc_index": 3}, {"type": "flood", "value": 9, "calc_index": null}]}'),
        (3, '{"endorsements": [{"type": "fire", "value": 1, "calc_index": 1}'),
        (4, '{"endorsements": []}'),
        (5, '{"currency": "USD"}'),
        (6, '{"endorsements": [{"type": "Theft", "value": null, "calc_index": 5}, {"type": "Theft", "value": 4, "calc_index": 1}]}'),
    ]
    lines = endorsement_lines(spark.createDataFrame(rows, PREMIUMS))
    assert lines.filter("policy_version_id = 1").count() == 2
    assert lines.filter("policy_version_id in (3, 4, 5)").count() == 0
    quoted = lines.filter("policy_version_id = 2 and calc_index = 3").first()
    assert quoted.value == Decimal("7.500000")
    latest = {(r.policy_version_id, r.endorsement_type): r.annual_premium for r in latest_calculation(lines).collect()}
    assert latest[(1, "earthquake")] == Decimal("12")
    assert latest[(2, "flood")] == Decimal("9")
    assert latest[(6, "Theft")] == Decimal("4")


def test_localize_drops_unknown_state(spark):
    versions = spark.createDataFrame(
        [(1, 10, "CA", dt.datetime(2022, 2, 22, 0, 1), None), (2, 10, "PR", dt.datetime(2022, 1, 1), None)],
        "id long, policy_id long, state string, start_date timestamp_ntz, end_date timestamp_ntz",
    )
    zones = spark.createDataFrame([("CA", "America/Los_Angeles")], "state_code string, timezone string")
    out = localize_versions(versions, zones).collect()
    assert [r.policy_version_id for r in out] == [1]
    assert out[0].start_local == dt.datetime(2022, 2, 21, 16, 1)
    assert out[0].days_utc is None
