"""Rules on single values and tables that only odd inputs show."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from covermark.functions.breakdown import parse_endorsements
from covermark.functions.money import prorate
from covermark.plans.sync import incremental_extract
from covermark.sources.tables import read_table


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/New_York"])
def test_watermark_is_wall_clock_time_in_any_session_zone(spark, zone):
    rows = spark.sql("SELECT id, timestamp_ntz'2024-03-10 00:00:00' + make_dt_interval(0, id) AS at FROM range(48)")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        later = incremental_extract(rows, "at", dt.datetime(2024, 3, 10, 23), 10)
        assert sorted(r.id for r in later.collect()) == list(range(24, 34))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_text_after_a_breakdown_makes_it_malformed(spark):
    whole = '{"endorsements": [{"type": "a", "value": 1}]}'
    rows = spark.createDataFrame([(whole,), (whole + " x",), (whole + "," + whole,), ("",), (None,)], "text string")
    assert [r[0] is not None for r in rows.select(parse_endorsements(F.col("text"))).collect()] == [True, False, False, False, False]


def test_premiums_of_many_digits_are_prorated(spark):
    large = Decimal("123456789012345678.000000")
    row = spark.createDataFrame([(1, 2, large)], "days int, term int, annual decimal(38,6)")
    assert row.select(prorate(F.col("days"), F.col("term"), F.col("annual"))).first()[0] == large / 2


def test_files_that_arrive_later_are_read(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/claims.parquet")
    assert read_table(spark, str(tmp_path), "claims").count() == 3
    spark.range(4).write.mode("append").parquet(f"{tmp_path}/claims.parquet")
    assert read_table(spark, str(tmp_path), "claims").count() == 7
