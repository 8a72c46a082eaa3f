"""Relational building blocks that Spark lacks as a single call."""

from covermark.operators.grouping import (
    dense_rank_rows,
    duplicate_keys,
    latest_per_key,
    number_rows,
)
from covermark.operators.joins import (
    checked_broadcast,
    hot_keys,
    lookup_join,
    null_safe_join,
    split_hot_join,
)
from covermark.operators.keys import surrogate_row_ids
from covermark.operators.shape import align_union

__all__ = [
    "align_union",
    "checked_broadcast",
    "dense_rank_rows",
    "duplicate_keys",
    "hot_keys",
    "latest_per_key",
    "lookup_join",
    "null_safe_join",
    "number_rows",
    "split_hot_join",
    "surrogate_row_ids",
]
