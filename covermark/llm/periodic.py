"""Runs: stretches of a text in which the same words come round again and again.

A run has a smallest period, goes on for at least two periods, and can't be made longer on either
side. Short periods are found by comparing the text with itself a few words later. Longer ones are
looked for scale by scale. In a window of words, the block with the smallest hash is the window's
minimizer; inside a run, a window and the one a period later have the same words, so both choose
the same block. Equal minimizers whose distance fits the scale are therefore seeds, and each seed is
extended to both sides as far as the words agree. Blocks are compared by 64-bit hashes.

A document's words are all in one task, as its text is, and take memory in proportion to its length.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermark.llm.common import text_slices

#: Periods below this are found by comparing the text with itself; a power of two, 4 at least.
SHORT = 8
RESULT = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def block_hashes(ids: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Hashes of all blocks of 1, 2, 4, ... words.

    ``ids`` holds texts one after the other, longest first, each with a mark of its own behind it;
    ``sizes`` are their words. Each level covers only the texts that have so many words.
    """
    spread, stir = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
    hashed = ids.astype(np.uint64) * spread
    levels = [(hashed ^ (hashed >> np.uint64(29))) * stir]
    while (long := sizes >= 2 << (len(levels) - 1)).any():
        half = 1 << (len(levels) - 1)
        before = levels[-1][: int((sizes[long] + 1).sum()) - half + 1]
        joined = before[:-half] * spread + before[half:]
        levels.append((joined ^ (joined >> np.uint64(29))) * stir)
    return levels


def _agree(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray, forward: bool) -> np.ndarray:
    """How many words from ``left`` on equal those from ``right`` on, or those before them."""
    total = np.zeros_like(left)
    for level in range(len(levels) - 1, -1, -1):
        hashed, size = levels[level], 1 << level
        a, b = (left + total, right + total) if forward else (left - total - size, right - total - size)
        inside = (a >= 0) & (b < len(hashed))
        total += size * (inside & (hashed[np.where(inside, a, 0)] == hashed[np.where(inside, b, 0)]))
    return total


def _minimizers(hashed: np.ndarray, window: int) -> np.ndarray:
    """Places with the smallest hash among ``window`` neighbouring ones; the first of equal ones."""
    places = np.uint64((1 << len(hashed).bit_length()) - 1)
    least = (hashed & ~places) | np.arange(len(hashed), dtype=np.uint64)
    step = 1
    while step < window:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    return (least[np.flatnonzero(np.diff(least, prepend=~least[:1]))] & places).astype(np.int64)


def _seeds(hashed: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of equal minimizers that are ``scale`` to twice ``scale`` words apart.

    Where a block repeats within half its own length, all its places there belong to one run of a
    shorter period. Such a group meets another one through its last place only: that shows every
    distance between the two, without pairing all their places.
    """
    places = _minimizers(hashed, scale // 2)
    order = np.argsort(hashed[places], kind="stable")
    places, values = places[order], hashed[places][order]
    if len(places) < 2:
        return places[:0], places[:0]
    other_block = values[1:] != values[:-1]
    block = np.concatenate([[0], np.cumsum(other_block)])
    breaks = other_block | (np.diff(places) > scale // 4)
    group = np.concatenate([[0], np.cumsum(breaks)])
    last = np.append(np.flatnonzero(breaks), len(places) - 1)
    left, right = [], []
    for direction in (1, -1):
        rows, away = np.arange(len(places)), direction
        while len(rows):
            rows = rows[(group[rows] + away >= 0) & (group[rows] + away < len(last))]
            to = last[group[rows] + away]
            apart = direction * (places[to] - places[rows])
            near = (block[to] == block[rows]) & (apart < 2 * scale)
            rows, to, apart = rows[near], to[near], apart[near]
            pair = np.stack([places[rows], places[to]])[:, apart >= scale]
            left.append(pair.min(axis=0))
            right.append(pair.max(axis=0))
            away += direction
    return np.concatenate(left), np.concatenate(right)


def find_runs(ids: np.ndarray, sizes: np.ndarray, least: int) -> np.ndarray:
    """All runs of at least ``least`` words in texts laid out as for ``block_hashes``.

    One row (start, end, period) each, by start and then end.
    """
    found = [np.empty((0, 3), np.int64)]
    for period in range(1, min(SHORT, len(ids))):
        edges = np.flatnonzero(np.diff(ids[period:] == ids[:-period], prepend=False, append=False))
        runs = np.stack([edges[::2], edges[1::2] + period, np.full(len(edges) // 2, period)], axis=1)
        found.append(runs[runs[:, 1] - runs[:, 0] >= max(2 * period, least)])
    levels = block_hashes(ids, sizes)
    scale = SHORT
    while (long := sizes >= 2 * scale).any():
        blocks = levels[scale.bit_length() - 2][: int((sizes[long] + 1).sum()) - scale // 2 + 1]
        left, right = _seeds(blocks, scale)
        starts = left - _agree(levels, left, right, forward=False)
        ends = right + _agree(levels, left, right, forward=True)
        runs = np.stack([starts, ends, right - left], axis=1)
        found.append(runs[ends - starts >= np.maximum(2 * (right - left), least)])
        scale *= 2
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # The same stretch also shows up with multiples of its period.
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[first]


def _collapse(texts: list[str | None], least: int) -> tuple[list[np.ndarray], list[str]]:
    """Runs (start, length, period) of each text, and the text without their repetitions."""
    words = [(text or "").encode().split() for text in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(-sizes, kind="stable")
    flat = [word for i in order for word in (*words[i], None)]
    codes = {word: code for code, word in enumerate(set(flat))}
    ids = np.fromiter(map(codes.__getitem__, flat), np.int64, len(flat))
    marks = np.cumsum(sizes[order] + 1) - 1
    ids[marks] = len(codes) + np.arange(len(marks))
    runs = find_runs(ids, sizes[order], least)

    change = np.zeros(len(ids) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0
    begins = np.append(0, marks + 1)
    cuts = np.searchsorted(runs[:, 0], begins)
    runs_of, texts_of = [None] * len(texts), [None] * len(texts)
    for place, i in enumerate(order):
        here = runs[cuts[place] : cuts[place + 1]]
        runs_of[i] = np.stack([here[:, 0] - begins[place], here[:, 1] - here[:, 0], here[:, 2]], axis=1)
        left = compress(words[i], kept[begins[place] : marks[place]]) if len(here) else words[i]
        texts_of[i] = b" ".join(left).decode()
        runs_of[i] = runs_of[i][np.lexsort((runs_of[i][:, 2], runs_of[i][:, 0]))]
    return runs_of, texts_of


def collapse_runs(docs: DataFrame, text_col: str = "text", least: int = 12) -> DataFrame:
    """Add each text's ``runs`` and ``collapsed``, the text that keeps one period of every run.

    Words are what white space of ASCII separates. A run has ``least`` words or more and at least two
    periods; ``start`` counts words from 0, and runs are ordered by start, then period. A word goes
    if it lies in any run behind its first period. What stays is joined by single blanks. NULL,
    empty and blank texts have no runs and collapse to the empty text. All columns of ``docs`` stay,
    except that ``runs`` and ``collapsed`` replace columns of those names; rows stay as they are,
    repeated ones too.
    """
    numbers = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    @F.arrow_udf(RESULT)
    def collapsed(texts: pa.Array) -> pa.Array:
        listed, runs, kept = texts.to_pylist(), [], []
        for part in text_slices(listed):
            more_runs, more_kept = _collapse(listed[part], least)
            runs += more_runs
            kept += more_kept
        ends = np.cumsum([0, *map(len, runs)])
        rows = np.concatenate([*runs, np.empty((0, 3), np.int64)])
        fields = pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], fields=list(numbers))
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), fields), pa.array(kept, pa.string())],
            names=["runs", "collapsed"],
        )

    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    both = docs.select(*others, collapsed(F.col(text_col)).alias("__both"))
    return both.select(*others, "__both.runs", "__both.collapsed")
