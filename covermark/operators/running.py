"""What went before each row of its group: running totals and latest known values.

A window over a group puts all its rows into one task. Here rows are dealt out by ranges of group and
order, so a large group spans several ranges. Each range is scanned for itself, and what the ranges
before it add up to is carried over from a table with one row for each range and group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covermark.sources.store import work_dir


def running_before(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add columns that tell of the earlier rows in each row's group, by ``order``.

    ``totals`` names sums (0 where nothing went before, NULL adds nothing), ``latest`` the last value
    that isn't NULL (NULL where there is none). ``order`` should tell a group's rows apart.
    NULL is a group of its own.
    """
    totals, latest = dict(totals or {}), dict(latest or {})
    work_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # With its place in front, the greatest value is the latest one.
    placed = {name: F.when(value.isNotNull(), F.struct(*order, value.alias("__value"))) for name, value in latest.items()}
    given = df.withColumns({f"__{name}": value for name, value in (totals | placed).items()})
    # Ranges are sampled anew by every run, so the dealt rows are written once.
    ranged = given.repartitionByRange(n, *group, *order).withColumn("__part", F.spark_partition_id()).checkpoint()

    sums = {name: F.sum(f"__{name}") for name in totals} | {name: F.max(f"__{name}") for name in latest}
    earlier = Window.partitionBy("__part", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumns({f"__own_{name}": value.over(earlier) for name, value in sums.items()})

    ends = ranged.groupBy("__part", *group).agg(*[value.alias(f"__{name}") for name, value in sums.items()])
    before = Window.partitionBy(*group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(
        F.col("__part").alias("__to"),
        *[F.col(c).alias(f"__of_{c}") for c in group],
        F.count(F.lit(1)).over(before).alias("__ranges"),
        *[value.over(before).alias(f"__carried_{name}") for name, value in sums.items()],
    )
    # Only the group that a range begins with can have rows in earlier ones: one row a range at most.
    carried = F.broadcast(carried.where("__ranges > 0"))
    same = F.col("__part") == F.col("__to")
    for c in group:
        same &= F.col(c).eqNullSafe(F.col(f"__of_{c}"))
    joined = local.join(carried, same, "left")
    zero = lambda name: F.coalesce(F.col(name), F.lit(0))
    return joined.select(
        *df.columns,
        *[(zero(f"__own_{name}") + zero(f"__carried_{name}")).alias(name) for name in totals],
        *[F.coalesce(f"__own_{name}", f"__carried_{name}")["__value"].alias(name) for name in latest],
    )
