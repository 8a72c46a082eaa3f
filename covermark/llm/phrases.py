"""Collocations: phrases whose words meet far more often than chance would have it.

Texts are cut where the words themselves ask for it: a new chunk begins wherever the hash of the next few
words falls on a certain value, and those words also end the chunk before. Passages that many documents
share thus give equal chunks wherever they stand. The distinct chunks with their frequencies are a
dictionary from which the whole corpus could be put together again, so phrases are counted in each
distinct chunk once, times its frequency. Neighbouring chunks overlap by one word less than the longest
phrase has, and a phrase counts in the chunk that owns its first word.

Most phrases are rare, so they are first counted by a short hash. What may be frequent sets a bit in a
sieve of fixed size, and only phrases that pass it are spelled out and counted. The sieve lets some rare
phrases through, whose exact counts then rule them out, but it stops no frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covermark.llm.common import saved, text_slices
from covermark.sources.store import scratch_path

#: Stands for anything that ends a piece of text; no phrase goes across it.
BREAK = b"."
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r\t", b"abcdefghijklmnopqrstuvwxyz......... ")
#: One in so many words begins a new chunk.
CHUNK_WORDS = 32
#: Phrases are told apart by so many bits of their hash before they are spelled out.
KEY_BITS = 40
SIEVE_BITS = 27
#: Phrases that a task sorts at once, and about as many that meet in a bucket.
HELD = 4_000_000


def tokens(text: str | None) -> list[bytes]:
    """Words of ``text`` in UTF-8 with A-Z in lower case, and a mark for each end of a piece."""
    return (text or "").encode().translate(PLAIN).replace(BREAK, b" . ").split()


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    joined = left * np.uint64(0x9E3779B97F4A7C15) + right
    return (joined ^ (joined >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)


def chunks(texts: list[str | None], overlap: int) -> tuple[list[bytes], np.ndarray]:
    """Chunks of all texts, and for each the place of its text. Each chunk ends with ``overlap`` words of the next."""
    split = [[*tokens(text), *[BREAK] * overlap] for text in texts]
    flat = list(chain.from_iterable(split))
    ends = np.cumsum([len(words) for words in split])
    begins = np.append(0, ends[:-1])
    hashed = np.fromiter(map(crc32, flat), np.uint64, len(flat))
    window = hashed
    for ahead in range(1, overlap):
        window = _mixed(window[:-1], hashed[ahead:])
    at = np.flatnonzero((_mixed(window, window) >> np.uint64(32)) % np.uint64(CHUNK_WORDS) == 0)
    text_of = np.searchsorted(ends, at, side="right")
    starts = np.union1d(begins, at[at < ends[text_of] - overlap])
    of = np.searchsorted(ends, starts, side="right")
    stops = np.minimum(np.append(starts[1:], len(flat)) + overlap, ends[of])
    return [b" ".join(flat[a:b]) for a, b in zip(starts.tolist(), stops.tolist())], of


def _dictionary(docs: DataFrame, overlap: int) -> DataFrame:
    """Distinct chunks per language with their frequency, written to the shared folder."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in text_slices(texts):
                found, of = chunks(texts[part], overlap)
                langs = batch["lang"].slice(part.start).take(pa.array(of))
                yield pa.RecordBatch.from_arrays([langs, pa.array(found, pa.binary()).cast(pa.string())], ["lang", "chunk"])

    path = scratch_path(docs.sparkSession, "chunks")
    counted = docs.mapInArrow(cut, "lang string, chunk string").groupBy("lang", "chunk").agg(F.count(F.lit(1)).alias("times"))
    counted.write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


class _Words:
    """The words of some chunks of one language in a row, as numbers."""

    def __init__(self, lang: str, found: list[bytes], times: np.ndarray, overlap: int):
        split = [chunk.split(b" ") for chunk in found]
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        flat = list(chain.from_iterable(split))
        self.names = list(set(flat) | {BREAK})
        codes = {name: code for code, name in enumerate(self.names)}
        self.ids = np.fromiter(map(codes.__getitem__, flat), np.int64, len(flat))
        self.times = np.repeat(times, sizes)
        self.word = self.ids != codes[BREAK]
        self.owned = self.word.copy()
        for back in range(1, overlap + 1):
            self.owned[np.cumsum(sizes) - back] = False
        hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, self.names), np.uint64, len(self.names))
        self.hashed = _mixed(hashed, np.uint64(xxhash.xxh3_64_intdigest(lang)))[self.ids]

    def phrases(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each number of words from 1 to ``longest``: places where phrases begin, and their hashes."""
        at = np.flatnonzero(self.owned)
        hashed = self.hashed[at]
        yield 1, at, hashed
        for size in range(2, longest + 1):
            on = self.word[at + size - 1]
            at = at[on]
            hashed = _mixed(hashed[on], self.hashed[at + size - 1])
            yield size, at, hashed

    def spelled(self, at: np.ndarray, size: int) -> tuple[list[bytes], np.ndarray]:
        """The distinct phrases of ``size`` words that begin at ``at``, with their frequencies."""
        codes = np.zeros(len(at), np.int64)
        for ahead in range(size):
            _, first, codes = np.unique(codes * len(self.names) + self.ids[at + ahead], return_index=True, return_inverse=True)
        times = np.bincount(codes, self.times[at], len(first)).astype(np.int64)
        parts = [self.ids[at[first] + ahead].tolist() for ahead in range(size)]
        return [b" ".join(map(self.names.__getitem__, ids)) for ids in zip(*parts)], times


def _by_language(batches: Iterator[pa.RecordBatch], overlap: int) -> Iterator[tuple[str, _Words]]:
    for batch in batches:
        found = np.array(batch["chunk"].cast(pa.binary()).to_pylist(), object)
        times = batch["times"].to_numpy()
        langs = batch["lang"].dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            rows = langs.indices.to_numpy() == code
            yield lang, _Words(lang, found[rows].tolist(), times[rows], overlap)


def _summed(keys: np.ndarray, times: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of at most 40 bits in order, with their total frequency; beyond ``most`` it doesn't matter."""
    low = np.uint64(24)
    packed = np.sort((keys << low) | np.minimum(times, most).astype(np.uint64))
    keys = packed >> low
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[starts], np.minimum(np.add.reduceat(packed & np.uint64((1 << 24) - 1), starts), most)


def _sieve(dictionary: DataFrame, longest: int, least: int) -> np.ndarray:
    """One bit for each value of a hash's first bits, set where phrases may occur ``least`` times; 16 MB in all.

    Phrases meet in buckets by their hash, as many as the dictionary's size asks for.
    """
    words = dictionary.count() * CHUNK_WORDS * longest
    bucket_bits = min(max((words // HELD).bit_length(), KEY_BITS - 32), SIEVE_BITS - 3)
    rest_bits = np.uint64(KEY_BITS - bucket_bits)
    kind = np.min_scalar_type(least)

    def dealt(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, times = _summed(*map(np.concatenate, zip(*held)), least)
        bucket = (keys >> rest_bits).astype(np.int64)
        starts = np.flatnonzero(np.diff(bucket, prepend=-1))
        rest = (keys & ((np.uint64(1) << rest_bits) - np.uint64(1))).astype(np.uint32)
        cut = lambda column: pa.array([part.tobytes() for part in np.split(column, starts[1:])], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(bucket[starts]), cut(rest), cut(times.astype(kind))], ["bucket", "keys", "times"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for _, words in _by_language(batches, longest - 1):
            for _, at, found in words.phrases(longest):
                held.append((found >> np.uint64(64 - KEY_BITS), words.times[at]))
                size += len(at)
            if size > HELD:
                yield dealt(held)
                held, size = [], 0
        if size:
            yield dealt(held)

    def frequent(rows: pd.DataFrame) -> pd.DataFrame:
        keys = np.frombuffer(b"".join(rows["keys"]), np.uint32).astype(np.uint64)
        keys, times = _summed(keys, np.frombuffer(b"".join(rows["times"]), kind), least)
        bits = np.zeros(1 << (SIEVE_BITS - bucket_bits), bool)
        bits[keys[times >= least] >> np.uint64(KEY_BITS - SIEVE_BITS)] = True
        return pd.DataFrame({"bucket": rows["bucket"].iloc[:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    counted = dictionary.mapInArrow(hashed, "bucket long, keys binary, times binary")
    marked = counted.groupBy("bucket").applyInPandas(frequent, "bucket long, bits binary").toPandas()
    sieve = np.zeros((1 << bucket_bits, 1 << (SIEVE_BITS - bucket_bits - 3)), np.uint8)
    for bucket, bits in zip(marked["bucket"], marked["bits"]):
        sieve[bucket] = np.frombuffer(bits, np.uint8)
    return sieve.ravel()


def phrase_counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """Phrases of 1 to ``longest`` words that occur ``least`` times or more in a language of ``docs`` (``lang``, ``text``).

    Columns: ``lang``, ``size`` in words, ``phrase`` and ``times``. The row of size 0 counts all words.
    """
    overlap = longest - 1
    dictionary = _dictionary(docs, overlap)
    sieve = docs.sparkSession.sparkContext.broadcast(_sieve(dictionary, longest, least))

    def passing(hashed: np.ndarray) -> np.ndarray:
        place = hashed >> np.uint64(64 - SIEVE_BITS)
        return (sieve.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _by_language(batches, overlap):
            found = [(0, [b""], [words.times[words.owned].sum()])]
            found += [(size, *words.spelled(at[passing(hashed)], size)) for size, at, hashed in words.phrases(longest)]
            for size, phrases, times in found:
                columns = [pa.array([lang] * len(phrases), pa.string()), pa.array(np.full(len(phrases), size, np.int32))]
                columns += [pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(times, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "size", "phrase", "times"])

    counted = dictionary.mapInArrow(spelled, "lang string, size int, phrase string, times long")
    total = counted.groupBy("lang", "size", "phrase").agg(F.sum("times").alias("times"))
    return saved(total.where(F.col("times") >= least))


def _part(start: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice("words", start, size), " ")


def collocations(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    longest: int = 3,
    least: int = 10,
    absorbed_percent: int = 50,
    first: int = 2_000,
) -> DataFrame:
    """The ``first`` phrases of each language, those first whose words belong together most.

    Columns: ``lang``, ``rank`` from 1, ``phrase``, ``a`` (its frequency), ``l`` and ``r`` (those of its
    two parts), ``n`` (words of the language) and ``score``, a million times a * a / (l * r), rounded down.
    A phrase of 2 to ``longest`` words occurs at least ``least`` times, within a piece of text: white space
    within a line separates words; line ends and ``.,;:!?`` separate pieces. It is cut where the score is lowest. A phrase
    goes if a longer one around it has ``absorbed_percent`` of its frequency. Of equal scores the more
    frequent phrase comes first, then the smaller one in bytes.

    NULL and blank texts hold no words; a NULL language counts as ``und``. Repeated rows count each
    time. An empty table gives an empty result.
    """
    if longest < 2 or not 1 <= least < 1 << 24:
        raise ValueError("a phrase has two words at least, and its least frequency is between 1 and 2**24")
    lang = F.coalesce(F.col(lang_col), F.lit("und"))
    counts = phrase_counts(docs.select(lang.alias("lang"), F.col(text_col).alias("text")), longest, least)
    phrases = counts.where("size > 1").select("lang", "size", "phrase", F.col("times").alias("a"), F.split("phrase", " ").alias("words"))

    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "cut", _part(1, F.col("cut")).alias("left"), _part(F.col("cut") + 1, F.col("size")).alias("right"))
    of_left = counts.where("size > 0").select("lang", F.col("phrase").alias("left"), F.col("times").alias("l"))
    of_right = counts.where("size > 0").select("lang", F.col("phrase").alias("right"), F.col("times").alias("r"))
    score = F.expr(
        "1000000 * cast(a as decimal(15)) * cast(a as decimal(15)) div (cast(l as decimal(15)) * cast(r as decimal(15)))"
    )
    scored = cuts.join(of_left, ["lang", "left"]).join(of_right, ["lang", "right"]).withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))

    inner = phrases.where("size > 2").withColumn("part", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("part") + 1)))
    around = inner.groupBy("lang", _part(F.col("start"), F.col("part")).alias("phrase")).agg(F.max("a").alias("longer"))
    free = lowest.join(around, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < absorbed_percent * F.col("a"), F.lit(True))
    )
    total = counts.where("size = 0").select("lang", F.col("times").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("at.score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= first)
    return ranked.join(total, "lang").select(
        "lang", F.col("rank").cast("int").alias("rank"), "phrase", "a", "at.l", "at.r", "n", "at.score"
    )
