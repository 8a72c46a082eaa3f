"""Per-key selection and numbering that stay balanced when one key is hot.

A window partitioned by a key sends every row of that key to one task. The
fleet policy alone carries a tenth of the activity log, so these operators
avoid key-partitioned windows over table data:

* ``latest_per_key`` keeps the greatest row per key with a ``max`` over a
  struct: partial aggregation on the map side, so a hot key never
  concentrates more than one row per map task.
* ``number_rows`` / ``dense_rank_rows`` number rows within groups by
  range-partitioning on (group, order). A hot group then spans several
  partitions; each partition numbers its rows locally, the numbered rows are
  checkpointed, and a table of at most one offset per partition (the carry of
  a group that continues from earlier partitions) is broadcast to finish the
  count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from covermark.sources.store import work_dir

ColumnLike = str | Column


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is greatest.

    ``order`` is compared left to right with NULL lowest, so callers that want
    NULL to rank highest pass ``c.isNull()`` ahead of ``c``. The remaining
    columns travel in the aggregation buffer; rows tied on the whole order
    tuple are resolved by the remaining column values, which keeps the choice
    deterministic.
    """
    payload = [c for c in df.columns if c not in keys]
    ordered = F.struct(
        *[o.alias(f"__o{i}") for i, o in enumerate(order)], *[F.col(c) for c in payload]
    )
    return df.groupBy(*keys).agg(F.max(ordered).alias("__best")).select(
        *keys, *[F.col("__best").getField(c).alias(c) for c in payload]
    )


def _local_numbers(group: list[str], out_name: str):
    """A mapInPandas body numbering consecutive runs of equal group values."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        last_key: tuple | None = None
        carry = 0
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            if group:
                change = np.zeros(n, dtype=bool)
                for g in group:
                    col = pdf[g]
                    isna = col.isna().to_numpy()
                    prev = col.shift(1)
                    prev_na = prev.isna().to_numpy()
                    differs = (col.to_numpy() != prev.to_numpy()) & ~(isna & prev_na)
                    differs |= isna != prev_na
                    change |= differs
                first = tuple(None if pd.isna(pdf[g].iloc[0]) else pdf[g].iloc[0] for g in group)
                change[0] = first != last_key
                run_id = np.cumsum(change)
                local = pdf.groupby(run_id).cumcount().to_numpy() + 1
                if not change[0]:
                    local[run_id == run_id[0]] += carry
                last_key = tuple(
                    None if pd.isna(pdf[g].iloc[-1]) else pdf[g].iloc[-1] for g in group
                )
                carry = int(local[-1])
            else:
                local = np.arange(1, n + 1) + carry
                carry += n
            out = pdf.copy()
            out["__part"] = part
            out[out_name] = local.astype("int64")
            yield out

    return run


def number_rows(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnLike],
    name: str = "row_number",
    partitions: int | None = None,
    start: int = 1,
) -> DataFrame:
    """Add ``name``: 1, 2, ... within each group in ``order`` (ascending sort keys).

    ``order`` should make rows unique within a group (add tie-breakers), or
    equal rows are numbered in an arbitrary but complete way. With an empty
    ``group`` this numbers the whole frame, which gives surrogate keys.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = list(group)
    sort_keys = [_col(g) for g in group] + [_col(o) for o in order]
    # The range partitioner samples its input in a job of its own before the
    # shuffle; keeping the input for the two passes computes it once.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = kept.repartitionByRange(n, *sort_keys).sortWithinPartitions(*sort_keys)
    if not group:
        numbered = _number_whole_frame(ranged, df.columns, name, start)
        kept.unpersist()
        return numbered

    local_name = "__local"
    schema = StructType(
        list(df.schema.fields)
        + [StructField("__part", IntegerType(), False), StructField(local_name, LongType(), False)]
    )
    # Materialize the locally numbered rows once: a second evaluation of the
    # range exchange would sample different bounds, so the per-partition counts
    # must come from the same partitions as the numbers. The checkpoint also
    # cuts the lineage, so a lost executor does not re-run the numbering.
    work_dir(spark)
    numbered = ranged.mapInPandas(_local_numbers(group, local_name), schema).checkpoint(eager=True)
    kept.unpersist()

    blocks = numbered.groupBy("__part", *group).agg(F.max(local_name).alias("count"))
    prior = Window.partitionBy(*group).orderBy("__part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # A group continues into a partition only at that partition's first row,
    # so at most one carried offset exists per partition: the broadcast side
    # is bounded by the partition count.
    offsets = (
        blocks.withColumn("__offset", F.coalesce(F.sum("count").over(prior), F.lit(0)))
        .filter(F.col("__offset") > 0)
        .select("__part", *group, "__offset")
    )
    off = F.broadcast(offsets).alias("__off")
    joined = numbered.alias("__num").join(off, _group_join_cond(group), "left")
    value = F.col(f"__num.{local_name}") + F.coalesce(F.col("__off.__offset"), F.lit(0)) + (start - 1)
    return joined.select(*[F.col(f"__num.`{c}`") for c in df.columns], value.alias(name))


def _number_whole_frame(ranged: DataFrame, columns: Sequence[str], name: str, start: int) -> DataFrame:
    """Consecutive numbers over range-partitioned, sorted rows, all in the JVM.

    ``monotonically_increasing_id`` is the partition index shifted left by 33
    bits plus the row's position in the partition, so after the sort it gives
    each row its rank inside its partition. The rows are checkpointed so the
    positions and the per-partition counts come from the same partitions; the
    counts (one row per partition) become a small broadcast table of offsets.
    """
    spark = ranged.sparkSession
    work_dir(spark)
    positioned = ranged.select(
        *columns,
        F.spark_partition_id().alias("__part"),
        F.monotonically_increasing_id().alias("__mid"),
    ).checkpoint(eager=True)
    counts = sorted((r["__part"], r["count"]) for r in positioned.groupBy("__part").count().collect())
    offsets, total = [], 0
    for part, count in counts:
        offsets.append((part, total + start))
        total += count
    before = F.broadcast(spark.createDataFrame(offsets, "__part int, __before long"))
    position = F.col("__mid") - F.shiftleft(F.col("__part").cast(LongType()), 33)
    return positioned.join(before, "__part").select(*columns, (F.col("__before") + position).cast(LongType()).alias(name))


def _group_join_cond(group: Sequence[str]) -> Column:
    cond = F.col("__num.__part") == F.col("__off.__part")
    for g in group:
        cond = cond & F.col(f"__num.`{g}`").eqNullSafe(F.col(f"__off.`{g}`"))
    return cond


def dense_rank_rows(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    name: str = "dense_rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the dense rank of the ``order`` columns within each group.

    Distinct (group, order) values are numbered with ``number_rows`` and joined
    back on all of those columns, so the join spreads a hot group by its order
    values.
    """
    keys = list(group) + list(order)
    distinct = df.select(*keys).distinct()
    ranks = number_rows(distinct, group, order, name, partitions).alias("__rk")
    base = df.alias("__base")
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"__base.`{k}`").eqNullSafe(F.col(f"__rk.`{k}`"))
    return base.join(ranks, cond, "inner").select(
        *[F.col(f"__base.`{c}`") for c in df.columns], F.col(f"__rk.{name}").cast(IntegerType()).alias(name)
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str], more_than: int = 1, name: str = "rows") -> DataFrame:
    """Keys occurring more than ``more_than`` times, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).filter(F.col(name) > more_than)
