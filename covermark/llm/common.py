"""Steps that several operations share."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covermark.sources.store import saved


def text_slices(texts: list[str | None], letters: int = 2_000_000) -> Iterator[slice]:
    """Neighbouring texts of about ``letters`` letters together, so that what is made of a batch stays small."""
    start = total = 0
    for i, text in enumerate(texts):
        size = len(text or "")
        if total and total + size > letters:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(texts):
        yield slice(start, len(texts))


def unit_interval(hashed: Column) -> Column:
    """A 64-bit hash as a number in [0, 1)."""
    return F.shiftrightunsigned(hashed, 11) / F.lit(float(1 << 53))


def running_totals(
    df: DataFrame, group: str, order: str, size: str, rows_per_chunk: int = 100_000
) -> DataFrame:
    """Add ``before_rows`` and ``before_size``: what precedes each row within its group.

    ``order`` is a 64-bit hash, and rows follow each other by it. A group is cut into chunks
    of that hash, each of about ``rows_per_chunk`` rows at most, and only a chunk is ever
    sorted in one task. The totals of earlier chunks come from a table with a row per chunk.
    NULL is a group of its own.
    """
    chunks = max(1, math.ceil(df.count() / rows_per_chunk))
    cut = df.withColumn("__chunk", F.floor(unit_interval(F.col(order)) * chunks))
    earlier = Window.partitionBy(group).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        cut.groupBy(group, "__chunk")
        .agg(F.count(F.lit(1)).alias("__rows"), F.sum(size).alias("__size"))
        .select(
            F.col(group).alias("__group"),
            F.col("__chunk").alias("__of"),
            F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__rows_before"),
            F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__size_before"),
        )
    )
    inside = Window.partitionBy(group, "__chunk").orderBy(order, size)
    above = inside.rowsBetween(Window.unboundedPreceding, -1)
    local = cut.withColumns(
        {
            "__row": F.row_number().over(inside) - 1,
            "__sum": F.coalesce(F.sum(size).over(above), F.lit(0)),
        }
    )
    matches = F.col(group).eqNullSafe(F.col("__group")) & (F.col("__chunk") == F.col("__of"))
    return local.join(offsets, matches).select(
        *df.columns,
        (F.col("__rows_before") + F.col("__row")).alias("before_rows"),
        (F.col("__size_before") + F.col("__sum")).alias("before_size"),
    )


def components(links: DataFrame) -> DataFrame:
    """Connected groups of ``links`` (columns ``a`` and ``b``): one row (``node``, ``root``) per linked node.

    ``root`` is the smallest node of the group. Every round hangs each node's larger neighbours
    on its smallest neighbour, then does the same for the smaller ones, until each group is a
    star around its smallest node. Rounds grow with the logarithm of a group's size, and a
    round never holds a node's neighbours together.
    """
    edges = saved(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    state = _fingerprint(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("low"))
        nearest = nearest.select(F.col("a").alias("of"), F.least("a", "low").alias("low"))
        large = (
            both.join(nearest, F.col("a") == F.col("of"))
            .where("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .distinct()
        )
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        lowest_of = lowest.select(F.col("a").alias("of"), "low")
        small = (
            large.join(lowest_of, F.col("a") == F.col("of"))
            .where("b <> low")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(lowest.select("a", F.col("low").alias("b")))
            .distinct()
        )
        edges = saved(small)
        previous, state = state, _fingerprint(edges)
        if state == previous:
            break
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())
