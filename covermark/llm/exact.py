"""Exact duplicates by sorting content.

Texts count as equal when they agree after white space is deleted. The documents are dealt out by
ranges of their normalised bytes, between splitters that Spark samples, and each range is sorted
by Spark's external sort. Equal texts are then neighbours, and each text is compared in full with
the one before it. A group may be of any size: the document's id is the last part of the range key,
so a large group spans several ranges, and a small table with the runs at the ranges' ends puts it
together again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermark.llm.common import saved

WHITE_SPACE = b" \t\n\v\f\r"


def _normalised(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch["text"].map(lambda t: t or "")
        content = texts.map(lambda t: t.encode().translate(None, WHITE_SPACE))
        yield pd.DataFrame(
            {
                "doc_id": batch["doc_id"],
                "points": texts.map(len),
                "head": content.map(lambda c: c[:16]),
                "digest": content.map(lambda c: hashlib.sha256(c).digest()),
                "content": content,
            }
        )


RUNS = (
    "part int, row long, doc_id long, digest binary, first boolean, edge boolean, size long, "
    "keep_points long, keep_null boolean, keep_id long, keep_row long"
)


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of one sorted range with their run of equal texts: its size and the row that it keeps.

    ``edge`` marks the first and the last run, which may go on in a neighbouring range. Of a run
    only ids and lengths are held until it ends, and one text.
    """
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    columns = [c.split()[0] for c in RUNS.split(", ")]
    previous, digest, run, start, ready = None, b"", [], 0, []

    def finish(edge: bool) -> None:
        points, no_id, keep, row = min((-p, i is None, i or 0, start + n) for n, (i, p) in enumerate(run))
        of_run = (edge, len(run), points, no_id, None if no_id else keep, row)
        ready.extend((part, start + n, i, digest, n == 0, *of_run) for n, (i, _) in enumerate(run))

    def taken() -> pd.DataFrame:
        rows = pd.DataFrame(ready, columns=columns).astype({"doc_id": "Int64", "keep_id": "Int64"})
        ready.clear()
        return rows

    for batch in batches:
        ids = [None if pd.isna(i) else int(i) for i in batch["doc_id"]]
        for doc_id, points, found, content in zip(ids, batch["points"], batch["digest"], batch["content"]):
            if content != previous:
                if run:
                    finish(edge=start == 0)
                    start += len(run)
                previous, digest, run = content, found, []
            run.append((doc_id, points))
        yield taken()
    if run:
        finish(edge=True)
        yield taken()


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with the one that stays for its text.

    Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the
    normalised text). Of equal texts the one with the most code points stays, then the one with the
    smallest id; NULL ids come last. Exactly one row of a group is kept, also when a row repeats.
    NULL and blank texts equal the empty one. Ids are integers.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    content = rows.mapInPandas(
        _normalised, "doc_id long, points long, head binary, digest binary, content binary"
    )
    # Digests stand in for the rest of a text in the range key, so that splitters stay short.
    order = ("head", "digest", "doc_id")
    ranges = content.repartitionByRange(*order).sortWithinPartitions("head", "digest", "content", "doc_id")
    runs = saved(ranges.mapInPandas(_runs, RUNS))
    # At most two runs of a range lie at its ends, so this table is no longer than twice the ranges.
    best = F.min(F.struct("keep_points", "keep_null", "keep_id", "part", "keep_row"))
    across = (
        runs.where("first and edge")
        .groupBy(F.col("digest").alias("of"))
        .agg(F.sum("size").alias("all"), best.alias("best"))
    )
    joined = runs.join(F.broadcast(across), F.when(F.col("edge"), F.col("digest")) == F.col("of"), "left")
    at_edge = F.col("of").isNotNull()
    kept_at = F.when(at_edge, F.struct("best.part", "best.keep_row")).otherwise(F.struct("part", "keep_row"))
    return joined.select(
        "doc_id",
        F.when(at_edge, F.col("best.keep_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("all", "size").alias("group_size"),
        (kept_at == F.struct("part", F.col("row").alias("keep_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
