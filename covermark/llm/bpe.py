"""Byte-pair encoding and decoding with constant memory.

A word's tokens follow from a merge list: the pair of neighbouring symbols that stands first in
the list is merged, again and again. What follows a symbol can change its token only over a
limited distance, the lookahead of the merge list. So a word is read as a stream: a window of
symbols is merged, and every token that ends at least one lookahead before the window's end is
final and leaves it. A word of any length needs a window of two lookaheads.

Decoding is a stream as well. Tokens of a byte-level vocabulary may end inside a character, so the
decoder holds back the bytes of an unfinished one.

``encode`` and ``decode`` work on columns. Ids are stored as packed little-endian unsigned 32-bit
integers, which ``numpy.frombuffer(ids, "<u4")`` reads.
"""

from __future__ import annotations

import codecs
import functools
import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import islice

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Words whose tokens a worker remembers at once.
REMEMBERED_WORDS = 300_000

#: The splitting of words that the quick path below reproduces for plain Latin text.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PLAIN_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-zß-öø-ÿ0-9]+")
NOT_PLAIN = re.compile(r"[^\t\n\r -~À-ÖØ-öø-ÿ]")


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Bytes that are visible Latin-1 characters stand for themselves; the others take the code
    points from 256 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class MergeList:
    """Merges of symbol ids, by rank, and the lookahead that makes a token final."""

    def __init__(self, merges: list[tuple[str, str]], vocab: dict[str, int], length: Callable[[str], int]):
        self.ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(merges)}
        self.merged = [vocab[a + b] for a, b in merges]
        made: dict[str, int] = {}
        for rank, (a, b) in enumerate(merges):
            if a + b in made:
                raise ValueError(f"two merges make {a + b!r}")
            made[a + b] = rank
        if any(made.get(part, -1) > rank for rank, pair in enumerate(merges) for part in pair):
            raise ValueError("a merge stands before one that makes its parts")
        self.lookahead = self._lookahead(merges, length)

    @staticmethod
    def _lookahead(merges: list[tuple[str, str]], length: Callable[[str], int]) -> int:
        """How many symbols after a token's end can still change the token.

        Take one text with two continuations. The place from which their merges differ moves left
        only when one of them merges (a, b) across it, by the length of a. The next such merge
        comes later in the list, and its right part begins with a. The longest chain of that kind,
        together with the longest token, bounds the distance.
        """
        first_part = {a + b: a for a, b in merges}
        reach: dict[str, int] = {}
        for a, b in reversed(merges):
            distance = length(a) + reach.get(a, 0)
            begins = b
            while begins:
                reach[begins] = max(reach.get(begins, 0), distance)
                begins = first_part.get(begins, "")
        longest = max((length(a + b) for a, b in merges), default=1)
        return max(reach.values(), default=0) + longest

    def merge(self, symbols: list[int]) -> list[tuple[int, int]]:
        """Tokens of ``symbols`` with the number of symbols that each covers."""
        ranks, merged, end = self.ranks, self.merged, len(symbols)
        ids = [*symbols, -1]
        following, before = [*range(1, end + 1), end], [*range(-1, end)]
        queue = [(ranks[pair], i) for i, pair in enumerate(zip(ids, ids[1:])) if pair in ranks]
        heapify(queue)
        while queue:
            rank, i = heappop(queue)
            j = following[i]
            if ranks.get((ids[i], ids[j])) != rank:
                continue  # one of the two has been merged otherwise
            ids[i], ids[j] = merged[rank], -1
            following[i] = k = following[j]
            if k < end:
                before[k] = i
                if (new := ranks.get((ids[i], ids[k]))) is not None:
                    heappush(queue, (new, i))
            if (h := before[i]) >= 0 and (new := ranks.get((ids[h], ids[i]))) is not None:
                heappush(queue, (new, h))
        tokens, i = [], 0
        while i < end:
            tokens.append((ids[i], following[i] - i))
            i = following[i]
        return tokens

    def stream(self, symbols: Iterable[int]) -> Iterator[int]:
        """Tokens of one word of any length, each as soon as it is final."""
        symbols = iter(symbols)
        window = list(islice(symbols, 2 * self.lookahead))
        while more := list(islice(symbols, self.lookahead)):
            done, final = 0, len(window) - self.lookahead
            for token, covers in self.merge(window):
                if done + covers > final:
                    break
                yield token
                done += covers
            window = window[done:] + more
        for token, _ in self.merge(window):
            yield token


class _Words(dict):
    """Packed ids of words; forgets all of them once there are too many."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self.encode(word)
        if len(word) <= 40:
            self[word] = ids
        return ids


class BpeCodec:
    """Encoder and decoder of a tokenizer file with byte-level merges.

    Normalising and splitting into words are the file's own rules, applied by the tokenizers
    library. For the common rule set (``WORD_SPLIT``, lower case), lines of plain Latin text take a
    regular expression with the same effect instead.
    """

    def __init__(self, specification: str):
        spec = json.loads(specification)
        model = spec["model"]
        unusual = [k for k in ("dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges") if model.get(k)]
        added = spec["added_tokens"]
        if model["type"] != "BPE" or unusual or any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError(f"not a plain byte-level merge list: {unusual or model['type']}")
        vocab, self.end = model["vocab"], model.get("end_of_word_suffix") or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merges = MergeList(merges, vocab, lambda token: len(token.removesuffix(self.end)))
        letters = byte_letters()
        self.bytes_of = {letter: b for b, letter in letters.items()}
        self.inner = [vocab[letters[b]] for b in range(256)]
        self.last = [vocab[letters[b] + self.end] for b in range(256)]
        self.added = {t["content"]: t["id"] for t in added}
        self.added_pattern = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or "(?!)")
        self.library = Tokenizer.from_str(specification)
        self.plain = WORD_SPLIT in json.dumps(spec["pre_tokenizer"]).replace("\\\\", "\\") and "Lowercase" in json.dumps(spec["normalizer"])
        self.words = _Words(self._encode_word)
        self.spaced = spec["decoder"] is None
        names = {i: name for name, i in vocab.items()} | {i: name for name, i in self.added.items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]

    def _encode_word(self, word: str) -> bytes:
        data = word.encode()
        symbols = (self.inner[b] for b in memoryview(data)[:-1])
        return _packed(self.merges.stream([*symbols, self.last[data[-1]]]))

    def _split(self, text: str) -> Iterator[str]:
        """Words by the file's own rules."""
        if self.library.normalizer is not None:
            text = self.library.normalizer.normalize_str(text)
        for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(text):
            yield bytes(map(self.bytes_of.__getitem__, piece)).decode()

    def _encode_part(self, text: str) -> bytes:
        words = self.words.__getitem__
        if not self.plain:
            return b"".join(map(words, self._split(text)))
        if not NOT_PLAIN.search(text):
            return b"".join(map(words, PLAIN_WORDS.findall(text.lower())))
        # A line end separates words and never combines with a neighbouring character.
        return b"".join(
            b"".join(map(words, self._split(line) if NOT_PLAIN.search(line) else PLAIN_WORDS.findall(line.lower())))
            for line in text.split("\n")
        )

    def encode(self, text: str | None) -> bytes:
        """Packed ids of ``text``; none for NULL and for empty text."""
        text, at, parts = text or "", 0, []
        for found in self.added_pattern.finditer(text):
            parts += [self._encode_part(text[at : found.start()]), _packed([self.added[found[0]]])]
            at = found.end()
        parts.append(self._encode_part(text[at:] if at else text))
        return b"".join(parts)

    def decode(self, ids: bytes | None) -> str:
        """Text of packed ids, as the tokenizer file decodes them.

        A file without a decoder gives the names of its tokens with blanks between them.
        """
        tokens = array("I", ids or b"")
        if self.spaced:
            return " ".join(map(self.names.__getitem__, tokens))
        return "".join(self.stream_text(tokens))

    def stream_text(self, tokens: Iterable[int]) -> Iterator[str]:
        """Text of byte-level tokens, each character as soon as its last byte is there."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for token in tokens:
            name = self.names[token]
            if name in self.added:
                yield machine.decode(b"", final=True) + name
                machine.reset()
            else:
                yield machine.decode(bytes(map(self.bytes_of.__getitem__, name)))
        yield machine.decode(b"", final=True)


def _packed(ids: Iterable[int]) -> bytes:
    return array("I", ids).tobytes()


@functools.lru_cache(maxsize=2)
def _codec(specification: str) -> BpeCodec:
    return BpeCodec(specification)


def column_functions(spark: SparkSession, path: str) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """``encode`` (text to packed ids) and ``decode`` (packed ids to text) for the tokenizer file at ``path``.

    The driver reads the file and sends it along, so executors need no copy. NULL encodes to no
    ids and decodes to empty text.
    """
    with open(path, encoding="utf-8") as file:
        specification = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(_codec(specification.value).encode)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(_codec(specification.value).decode)

    return encode, decode
