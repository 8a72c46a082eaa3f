"""Finding the intervals that hold a point in time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bins of level ``k`` are ``4 ** k`` days long; those of the last level hold all of history.
LEVELS = 12
FOREVER = "9999-12-31 00:00:00"


def _bin(moment: Column, level: Column) -> Column:
    return F.floor(F.unix_date(F.to_date(moment)) / F.pow(F.lit(4), level))


def join_at_time(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str], at: str, start: str = "start_date", end: str = "end_date"
) -> DataFrame:
    """Each row of ``points`` with every row of ``intervals`` that has equal ``keys`` and holds the time ``at``.

    An interval goes from ``start`` up to, not including, ``end``; without an end it never ends, and
    without a start, or ending before it starts, it holds nothing. The result has the columns of both
    sides, whose names must differ apart from ``keys``.

    An interval lies in at most two bins of the level whose bins are just as long as itself, and a
    point looks once into each level. The join is therefore one on equal bins: no interval is expanded
    day by day, and the rows of a key with many intervals and points are spread over its bins.
    """
    until = F.coalesce(F.col(end), F.lit(FOREVER).cast("timestamp_ntz"))
    days = F.datediff(until, F.col(start)) + 1
    level = sum((days > 4**k).cast("int") for k in range(LEVELS - 1))
    real = intervals.where(F.col(start).isNotNull() & (until > F.col(start))).withColumn("__level", level)
    touched = F.array_distinct(F.array(_bin(F.col(start), F.col("__level")), _bin(until, F.col("__level"))))
    binned = real.withColumn("__bin", F.explode(touched))
    probes = points.withColumn("__level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))))
    probes = probes.withColumn("__bin", _bin(F.col(at), F.col("__level")))
    met = probes.join(binned, [*keys, "__level", "__bin"])
    inside = (F.col(at) >= F.col(start)) & (F.col(at) < until)
    return met.where(inside).drop("__level", "__bin")
