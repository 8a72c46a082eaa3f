"""Nearest vectors by the order in which they see a few pivots.

Vectors that lie close together see the same pivots first, in nearly the same order. Each vector is
represented by its nearest pivots in order, and each pivot has an inverted file of the vectors that
name it, with its place in their order. A query adds up, over its own pivots' files, how far the
places differ (the footrule distance); the vectors with the smallest sums are measured exactly.

The index is split by vector into blocks of bounded size, and queries visit every block in blocks
of their own. Equal vectors are indexed once, so a common vector does not crowd out others.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covermark.llm.common import saved

FOUND = "query long, ids array<long>, score double"


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in double precision; the largest component goes first, against overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def spread_rows(units: np.ndarray, wanted: int) -> np.ndarray:
    """``wanted`` of the rows, each the farthest from those before it; a dense group gives few of them."""
    chosen, nearest = [], np.full(len(units), -np.inf)
    for _ in range(min(wanted, len(units))):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
        nearest[chosen[-1]] = np.inf
    return units[chosen]


def pivot_order(units: np.ndarray, pivots: np.ndarray, named: int) -> np.ndarray:
    """The ``named`` nearest pivots of each row, nearest first."""
    return np.argsort(-(units @ pivots.T), axis=1, kind="stable")[:, :named]


class InvertedFiles:
    """For each pivot, the rows that name it and its place in their order."""

    def __init__(self, order: np.ndarray, pivots: int):
        self.rows, self.named = len(order), order.shape[1]
        flat = order.ravel()
        by_pivot = np.argsort(flat, kind="stable")
        ends = np.searchsorted(flat[by_pivot], np.arange(pivots + 1))
        row, place = np.divmod(by_pivot, self.named)
        self.files = [(row[a:b], place[a:b].astype(np.int32)) for a, b in zip(ends, ends[1:])]

    def distances(self, order: np.ndarray) -> np.ndarray:
        """Footrule distance of every row to a query's pivot order; a pivot that a row doesn't name counts as after its last."""
        places = np.arange(self.named, dtype=np.int32)
        total = np.full(self.rows, (self.named - places).sum(), np.int32)
        for place, pivot in enumerate(order.tolist()):
            rows, there = self.files[pivot]
            total[rows] += np.abs(there - place) - (self.named - place)
        return total


def _search(pivots: np.ndarray, named: int, share: float, wanted: int):
    def search(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if index.empty or queries.empty:
            return pd.DataFrame({"query": [], "ids": [], "score": []}, dtype=object)
        units, asked = (unit_rows(np.stack(side["vector"]).astype(float)) for side in (index, queries))
        files = InvertedFiles(pivot_order(units, pivots, named), len(pivots))
        measured = min(len(units), max(50 * wanted, math.ceil(share * len(units))))
        found = []
        for query, unit, order in zip(queries["vector_key"], asked, pivot_order(asked, pivots, named)):
            near = np.argpartition(files.distances(order), measured - 1)[:measured]
            scores = (units[near] * unit).sum(axis=1)
            # All that tie with the last one stay, for the smaller ids to win later.
            last = np.partition(scores, len(scores) - min(wanted, len(scores)))[-min(wanted, len(scores))]
            best = scores >= last
            found.append(pd.DataFrame({"query": query, "ids": index["ids"].to_numpy()[near[best]], "score": scores[best]}))
        return pd.concat(found)

    return search


def _usable(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Columns ``id`` and ``vector`` of the rows whose vector has a direction."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    )


def _distinct(rows: DataFrame, wanted: int) -> DataFrame:
    """Each vector once, with its ``wanted`` smallest ids; the smallest is its key."""
    by_id = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (
        rows.distinct()
        .withColumn("place", by_id)
        .where(F.col("place") <= wanted)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .withColumn("vector_key", F.col("ids")[0])
    )


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    wanted: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    pivots: int = 64,
    sample: int = 2_000,
    named: int = 64,
    share: float = 0.25,
    block_rows: int = 16_384,
) -> DataFrame:
    """The ``wanted`` vectors of largest cosine to each query: ``query_id, rank, vec_id, score``.

    ``queries`` are rows of the same table; a query is no answer to itself. Ties go to the smaller
    id. ``pivots`` are chosen far apart from a ``sample`` of the vectors, ``named`` is how many of
    them represent a vector, and ``share`` the part of each block that is measured exactly: more of
    it finds more. Vectors that are NULL or zero or hold NULL or a non-finite component take no
    part. All vectors must have the same length.
    """
    entries = saved(_distinct(_usable(vectors, id_col, vector_col), wanted + 1))
    asked = _usable(queries, id_col, vector_col).distinct()
    asked = saved(
        asked.join(entries.select("vector", "vector_key"), "vector").select(F.col("id").alias("query_id"), "vector_key")
    )
    sought = saved(entries.join(asked.select("vector_key").distinct(), "vector_key").select("vector_key", "vector"))
    chosen = entries.orderBy(F.xxhash64("vector_key")).select("vector").limit(sample).collect()
    units = spread_rows(unit_rows(np.array([r["vector"] for r in chosen])), pivots) if chosen else np.empty((0, 0))

    blocks = max(1, math.ceil(entries.count() / block_rows))
    query_blocks = max(1, math.ceil(sought.count() / block_rows))

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("vector_key"), F.lit(parts)).cast("int")

    index = entries.withColumns(
        {"block": dealt(blocks), "query_block": F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))}
    )
    visits = sought.withColumns(
        {"query_block": dealt(query_blocks), "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))}
    )
    search = _search(units, min(named, len(units)), share, wanted + 1)
    found = (
        index.groupBy("block", "query_block").cogroup(visits.groupBy("block", "query_block")).applyInPandas(search, FOUND)
    )

    best = Window.partitionBy("vector_key").orderBy(F.desc("score"), "vec_id")
    nearest = (
        found.select(F.col("query").alias("vector_key"), F.explode("ids").alias("vec_id"), "score")
        .withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= wanted + 1)
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (
        asked.join(nearest, "vector_key")
        .where("vec_id <> query_id")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= wanted)
    )
