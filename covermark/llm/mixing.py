"""Interleaving sources so that every stretch of the result holds them at their target weights.

Each source is cut into blocks of equal size. A source with weight w should have passed w * t of
its blocks after t steps, which gives its k-th block a window: it is released when the source is
due to begin it and has its deadline when the source is due to end it. At every step the released
block with the earliest deadline comes next. Such a schedule meets all deadlines, so no source is
ever a whole block ahead of its share or behind it. When a source is used up, the others share its
weight in proportion.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermark.llm.common import running_totals, saved


def due_times(volumes: np.ndarray, weights: np.ndarray, source: int, blocks: np.ndarray) -> np.ndarray:
    """When ``source`` is due to have passed the given numbers of its blocks.

    ``volumes`` are the sources' sizes in blocks. All sources advance at their weights until they end.
    """
    progress = np.minimum(blocks, volumes[source]) / weights[source]
    return sum(np.minimum(volume, weight * progress) for volume, weight in zip(volumes, weights))


def schedule(volumes: np.ndarray, weights: np.ndarray, blocks: list[list[int]]) -> list[tuple[int, int]]:
    """The order of all (source, block): the released block with the earliest deadline first.

    ``blocks`` has the numbers of each source's blocks, in order; a number is left out when a long
    document covers the block from the one before.
    """
    windows = []
    for source, numbers in enumerate(blocks):
        starts = np.array(numbers, float)
        release = np.floor(due_times(volumes, weights, source, starts) + 1e-9)
        deadline = np.ceil(due_times(volumes, weights, source, starts + 1) - 1e-9)
        windows += zip(release.tolist(), deadline.tolist(), [source] * len(numbers), numbers)
    windows.sort()
    order, released, at, now = [], [], 0, 0.0
    while at < len(windows) or released:
        if not released:
            now = max(now, windows[at][0])
        while at < len(windows) and windows[at][0] <= now:
            _, deadline, source, number = windows[at]
            heapq.heappush(released, (deadline, source, number))
            at += 1
        _, source, number = heapq.heappop(released)
        order.append((source, number))
        now += 1
    return order


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    blocks: int = 20_000,
    flattening: float = 0.7,
) -> DataFrame:
    """Place of every document in the mixed order: ``doc_id, source, size, block, step, position``.

    ``weights`` gives sources their positive target weights, which need not add up to one; a source
    that it leaves out has weight 1. Without ``weights``, a source weighs its size to the power
    ``flattening``, which lifts small sources. ``blocks`` is the number of blocks in the corpus; it
    bounds what the driver orders, besides the list of sources. ``size`` is the text's bytes plus
    one, ``step`` the place of the document's block and ``position`` the document's own, from 0
    without gaps. Every document is there once; NULL is a source of its own.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1
    rows = saved(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            size.alias("size"),
            F.xxhash64(F.lit("order"), id_col, text_col).alias("order"),
        )
    )
    totals = rows.groupBy("source").agg(F.sum("size").alias("size")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"]))
    names = [r["source"] for r in totals]
    sizes = np.array([r["size"] for r in totals], float)
    target = sizes**flattening if weights is None else np.array([float(weights.get(n, 1)) for n in names])
    if (target <= 0).any():
        raise ValueError("weights must be positive")
    block_size = max(1, math.ceil(sizes.sum() / blocks))

    number = F.floor(F.col("before_size") / block_size)
    placed = saved(running_totals(rows, "source", "order", "size").withColumn("block", number))
    by_block = placed.groupBy("source", "block").agg(F.count(F.lit(1)).alias("rows"), F.min("before_rows").alias("first"))
    found = {(r["source"], r["block"]): r for r in by_block.collect()}
    numbers: list[list[int]] = [[] for _ in names]
    at = {name: i for i, name in enumerate(names)}
    for name, block in sorted(found, key=lambda key: key[1]):
        numbers[at[name]].append(block)

    steps, position = [], 0
    for step, (source, block) in enumerate(schedule(sizes / block_size, target / max(target.sum(), 1e-300), numbers)):
        row = found[names[source], block]
        steps.append((names[source], block, step, position - row["first"]))
        position += row["rows"]
    order = F.broadcast(spark.createDataFrame(steps, "of string, of_block long, step int, shift long"))
    matches = F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("of_block"))
    return placed.join(order, matches).select(
        "doc_id", "source", "size", "block", "step", (F.col("before_rows") + F.col("shift")).alias("position")
    )
