"""Surrogate keys without a global window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from covermark.operators.grouping import ColumnLike, number_rows


def surrogate_row_ids(
    df: DataFrame,
    order: Sequence[ColumnLike],
    name: str = "row_id",
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add consecutive ids ``start, start + 1, ...`` following ``order``.

    ``order`` should be a unique key of ``df`` so that a recomputed partition
    gets the same ids. The rows are range-partitioned on it and numbered
    locally; only the per-partition counts meet in one place.
    """
    return number_rows(df, [], order, name=name, partitions=partitions, start=start)
