"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def checked_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap whatever
    the table size; a larger table is left to Spark's own join planning. A table
    may have grown since the last join, so every call checks.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with NULL matching NULL, keeping one copy of each key column.

    Spark plans ``<=>`` keys as ordinary hash keys, so this is still an
    equi-join. For right and full joins the key comes from whichever side has
    the row.
    """
    l, r = left.alias("__l"), right.alias("__r")
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"__l.`{k}`").eqNullSafe(F.col(f"__r.`{k}`"))
    joined = l.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    out = []
    for c in left.columns:
        if c in keys:
            if how in ("right", "right_outer", "full", "outer", "full_outer"):
                out.append(F.coalesce(F.col(f"__l.`{c}`"), F.col(f"__r.`{c}`")).alias(c))
            else:
                out.append(F.col(f"__l.`{c}`"))
        else:
            out.append(F.col(f"__l.`{c}`"))
    out += [F.col(f"__r.`{c}`") for c in right.columns if c not in keys]
    return joined.select(*out)


def lookup_join(df: DataFrame, dim: DataFrame, key: str, hot: list | None = None) -> DataFrame:
    """Left join of ``df`` to a dimension keyed by ``key``, with NULL keys kept out of the shuffle.

    Every row with a NULL key would hash to the same shuffle partition, and
    it can never match; those rows skip the join and get NULL dimension
    columns. Keys in ``hot`` join through ``split_hot_join``. The dimension
    should be unique on ``key``.
    """
    extra = [c for c in dim.columns if c != key]
    types = {f.name: f.dataType for f in dim.schema.fields}
    keyed = split_hot_join(df.filter(F.col(key).isNotNull()), dim, key, hot or [], "left")
    unkeyed = df.filter(F.col(key).isNull()).select(
        *df.columns, *[F.lit(None).cast(types[c]).alias(c) for c in extra]
    )
    return keyed.select(*df.columns, *extra).unionByName(unkeyed)


_HOT: dict[tuple[int, str, float, int], list] = {}


def hot_keys(df: DataFrame, key: str, min_share: float = 0.01, limit: int = 100) -> list:
    """Keys of ``df`` that hold at least ``min_share`` of its rows (at most ``limit`` of them).

    Counting is a partial aggregate over one column, so it is cheap next to
    the join it protects; at most ``1 / min_share`` keys can qualify. The
    answer is kept per plan, so one source is counted once per session.
    """
    cache_key = (df.semanticHash(), key, min_share, limit)
    if cache_key not in _HOT:
        counts = df.select(key).groupBy(key).count()
        total = counts.agg(F.sum("count")).first()[0] or 0
        heavy = (
            counts.filter(F.col(key).isNotNull() & (F.col("count") >= F.lit(min_share * total)))
            .orderBy(F.col("count").desc())
            .limit(limit)
            .collect()
        )
        _HOT[cache_key] = [r[key] for r in heavy] if total else []
    return _HOT[cache_key]


def split_hot_join(
    big: DataFrame, dim: DataFrame, key: str, hot: list, how: str = "inner", max_dim_rows: int = 10_000
) -> DataFrame:
    """Join ``big`` to a dimension on ``key``, sending the rows of hot keys through a broadcast.

    A key that holds a large share of ``big`` would put all its rows in one
    task of a shuffle join. Rows of the ``hot`` keys instead join a
    broadcast of the dimension's rows for just those keys (size-checked), so
    they stay spread over however many tasks read them; every other key goes
    through the ordinary shuffle join. NULL keys take the ordinary path.
    """
    if not hot:
        return big.join(dim, key, how)
    is_hot = F.col(key).isin(hot)
    cold = F.col(key).isNull() | ~is_hot
    hot_part = big.filter(is_hot).join(checked_broadcast(dim.filter(is_hot), max_dim_rows), key, how)
    cold_part = big.filter(cold).join(dim.filter(cold), key, how)
    return hot_part.unionByName(cold_part)
