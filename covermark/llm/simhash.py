"""Near-duplicate documents by the distance of their fingerprints.

A document's fingerprint has 64 bits; each is the majority of that bit over the hashes of the
document's word shingles. Documents whose fingerprints differ in a few bits are linked, and linked
documents form groups.

Links are found without comparing all pairs. The fingerprint is cut into three segments. The binary
Golay code places every 23-bit word within three bits of exactly one codeword, so a segment has the
index of its nearest codeword and, if that is three bits away, of the five that are four bits away.
Two segments that differ in one bit always meet in such an index: the nearest codeword of one is
among the near codewords of the other.

When two fingerprints differ in at most three bits, either each segment has one error, and they meet
in three indices, or one segment is equal and another has at most one error, and they meet in that
segment and an index (pigeonhole). Both make join keys of 33 bits or more, so chance meetings stay
rare in large corpora. The join keeps the pairs whose full distance is small enough.
"""

from __future__ import annotations

import functools
import re
from itertools import combinations, permutations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from covermark.llm.common import components, saved

WORDS = re.compile(rb"[^\x20\x09-\x0D]+")
SEED = 42
#: First bit and width of each segment; together they cover the 64 bits.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MOST_BITS = 3
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, which generates the Golay code of length 23.
GOLAY_GENERATOR = 0b110001110101


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Unsigned 64-bit fingerprint; zero for a text without words.

    Letters A-Z count as lower case. Shingles count as often as they occur; a text with fewer words
    than a shingle is one shingle.
    """
    words = WORDS.findall((text or "").encode().lower())
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        octets = hashes[start : start + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words modulo the generator polynomial."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GOLAY_GENERATOR << (bit - 11), 0)
    return words


@functools.cache
def _near_errors() -> tuple[np.ndarray, np.ndarray]:
    """For each of the 2048 remainders: the bit errors that lead to near codewords, nearest first, and their number."""
    errors = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)])
    remainders = _remainder(errors)
    table, count = np.zeros((2048, 6), np.int64), np.zeros(2048, np.int64)
    for error, remainder in zip(errors.tolist(), remainders.tolist()):
        table[remainder, count[remainder]] = error
        count[remainder] += 1
    return table, count


def near_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """12-bit indices of the codewords near each 23-bit word, nearest first, and how many of the six columns count."""
    table, count = _near_errors()
    remainders = _remainder(words)
    return (words[:, None] ^ table[remainders]) >> 11, count[remainders]


def _keys(prints: pd.Series, left: bool) -> pd.Series:
    """Join keys of fingerprints; of two indices that should meet, one side has the nearest and the other all near ones."""
    values = prints.to_numpy(np.int64).view(np.uint64)
    segments = [(values >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    near = [near_codewords(segment) for segment in segments]

    def indices(segment: int, every: bool) -> tuple[np.ndarray, np.ndarray]:
        index, count = near[segment]
        width = 6 if every else 1
        return index[:, :width], np.arange(width) < count[:, None]

    keys, valid = [], []
    for kind, (equal, other) in enumerate(permutations(range(len(SEGMENTS)), 2)):
        index, counts = indices(other, left)
        keys.append(kind << 36 | segments[equal][:, None] << 12 | index)
        valid.append(counts)
    (a, in_a), (b, in_b), (c, in_c) = indices(0, left), indices(1, left), indices(2, not left)
    three = a[:, :, None, None] << 24 | b[:, None, :, None] << 12 | c[:, None, None, :]
    counts = in_a[:, :, None, None] & in_b[:, None, :, None] & in_c[:, None, None, :]
    keys.append(6 << 36 | three.reshape(len(values), three[0].size if len(values) else 0))
    valid.append(counts.reshape(keys[-1].shape))
    keys, valid = np.concatenate(keys, axis=1), np.concatenate(valid, axis=1)
    return pd.Series([k[v] for k, v in zip(keys, valid)])


@F.pandas_udf(ArrayType(LongType()))
def _left_keys(prints: pd.Series) -> pd.Series:
    return _keys(prints, True)


@F.pandas_udf(ArrayType(LongType()))
def _right_keys(prints: pd.Series) -> pd.Series:
    return _keys(prints, False)


def fingerprint_links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Pairs (``a`` < ``b``) of the distinct fingerprints ``print`` that differ in at most ``most_bits`` bits."""
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"segments guarantee at most {MOST_BITS} bits")
    left = prints.select(F.col("print").alias("a"), F.explode(_left_keys("print")).alias("key"))
    right = prints.select(F.col("print").alias("b"), F.explode(_right_keys("print")).alias("other"))
    # Keys bring a pair together whichever of the two is on the left, so one order loses none.
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits)
    return left.join(right, (F.col("key") == F.col("other")) & close).select("a", "b").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, most_bits: int = MOST_BITS
) -> DataFrame:
    """Group of each document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that links reach, the document's own included. Exact copies
    share a fingerprint, so links join distinct fingerprints only and a large group of copies costs
    one. NULL, empty and blank texts have fingerprint zero and link like any other. A NULL id is
    never the smallest unless its whole group has none. Repeated rows give repeated rows.
    """

    @F.pandas_udf("long")
    def printed(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    marked = saved(docs.select(F.col(id_col).alias("doc_id"), printed(F.col(text_col)).alias("print")))
    prints = marked.groupBy("print").agg(F.min("doc_id").alias("least"))
    groups = components(fingerprint_links(prints.select("print"), most_bits))
    in_group = prints.join(groups, F.col("print") == F.col("node"), "left").select(
        "print", "least", F.coalesce("root", "print").alias("root")
    )
    in_group = saved(in_group)
    smallest = in_group.groupBy("root").agg(F.min("least").alias("component_id"))
    ids = in_group.join(smallest, "root").select(F.col("print").alias("of"), "component_id")
    return marked.join(ids, F.col("print") == F.col("of")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
