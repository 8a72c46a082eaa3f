"""Aligning frames of different shapes before a union."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def align_union(frames: Sequence[DataFrame], schema: Mapping[str, DataType]) -> DataFrame:
    """Union frames by name after projecting each onto ``schema``.

    Columns a frame lacks become typed NULLs; extra columns are dropped.
    """
    out = None
    for df in frames:
        present = set(df.columns)
        proj = df.select(
            *[
                (F.col(c) if c in present else F.lit(None)).cast(t).alias(c)
                for c, t in schema.items()
            ]
        )
        out = proj if out is None else out.unionByName(proj)
    if out is None:
        raise ValueError("align_union needs at least one frame")
    return out
