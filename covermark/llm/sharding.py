"""Cutting a corpus into shards of nearly equal size.

Documents are dealt out by ranges of a hash of their text, so that copies stay together. The
ranges' splitters are quantiles of a sample in which a document counts by its size. The exact size
of every range is then summed; a range that came out too large, for example because one text fills
it, is subdivided by document. The pieces go, largest first, to the shard with the least so far.
The number of ranges depends on the number of shards alone, so what the driver handles has a bound.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermark.llm.common import running_totals, saved, unit_interval

#: Bytes that a record takes besides its text.
RECORD_BYTES = 16


def pack(sizes: dict, shards: int) -> dict:
    """The shard of each piece: largest first, each to the shard with the least so far."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for piece, size in sorted(sizes.items(), key=lambda item: (-item[1], item[0])):
        load, shard = heapq.heappop(loads)
        placed[piece] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def assign_shards(
    docs: DataFrame,
    shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    ranges_per_shard: int = 32,
    samples_per_range: int = 64,
) -> DataFrame:
    """Shard and place of every document: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's bytes in UTF-8 plus ``RECORD_BYTES``; NULL has no bytes. ``slot`` counts
    from 0 without gaps in each shard. Shards differ by little more than a range's size or, in a
    small corpus, a long document's. Repeated rows are documents of their own. An empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    records = saved(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
            F.xxhash64(F.lit("document"), id_col, text).alias("own"),
        )
    )
    total = records.agg(F.sum("size")).first()[0] or 0
    ranges = shards * ranges_per_shard
    target = max(1, total / ranges)

    draws = F.floor(F.col("size") * (ranges * samples_per_range / max(1, total)) + unit_interval(F.col("own")))
    quantiles = [i / ranges for i in range(1, ranges)]
    sampled = records.select("key", draws.alias("draws")).where("draws > 0")
    splitters = np.array(sampled.agg(F.percentile("key", quantiles, F.col("draws"))).first()[0] or [0.0])

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, keys.to_numpy().astype(float), side="right"))

    ranged = records.withColumn("range", range_of("key"))
    sizes = {r["range"]: r["size"] for r in ranged.groupBy("range").agg(F.sum("size").alias("size")).collect()}
    pieces = [(r, math.ceil(size / target) if size > 2 * target else 1) for r, size in sizes.items()]
    cut = F.broadcast(spark.createDataFrame(pieces, "range int, pieces int"))
    cut_up = ranged.join(cut, "range").withColumn("piece", F.pmod("own", "pieces").cast("int"))

    by_piece = cut_up.groupBy("range", "piece").agg(F.sum("size").alias("size")).collect()
    placed = pack({(r["range"], r["piece"]): r["size"] for r in by_piece}, shards)
    places = F.broadcast(
        spark.createDataFrame([(*at, shard) for at, shard in placed.items()], "range int, piece int, shard int")
    )
    sharded = cut_up.join(places, ["range", "piece"]).select("doc_id", "size", "text_crc32", "own", "shard")
    return running_totals(sharded, "shard", "own", "size").select(
        "doc_id", "size", "text_crc32", "shard", F.col("before_rows").alias("slot")
    )


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write ``docs`` under ``path`` with a folder for each shard, in the order of their slots.

    Ids must be unique. A shard may span several files, so its size has no limit.
    """
    places = assigned.select(F.col("doc_id").alias("__id"), "shard", "slot")
    placed = docs.drop("shard", "slot").join(places, F.col(id_col) == F.col("__id")).drop("__id")
    ordered = placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)
