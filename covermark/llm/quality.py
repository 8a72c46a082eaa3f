"""A quality classifier that learns from heuristics instead of labels.

Several simple heuristics each call a document sound or broken, or say nothing. None is reliable,
but they overlap: expectation-maximisation over the combinations of votes in the whole corpus finds
how accurate each heuristic is and how likely each combination means a sound document. These
probabilities are the labels from which a linear scorer over hashed features learns. The scorer
then judges every document by its whole text, also where the heuristics say nothing.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermark.llm.common import unit_interval

#: Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset(
    "the of and to in a is that for it was on are as with at by from this be "
    "der die und das den von zu mit ist für auf ein eine nicht im dem des "
    "le la les de et un une des en du pour que qui dans par est sur pas "
    "el los las y una por con del se lo al su no".split()
)
UPPER = bytes(range(ord("A"), ord("Z") + 1))
LETTERS = UPPER + UPPER.lower() + bytes(range(0x80, 0x100))
SYMBOLS = b"#$%&*+/<=>@\\^_`{|}~!"
SOUND, BROKEN, SILENT = 1, 0, 2
HASHED = 1 << 12
#: Words of a window in which variety is measured, since longer texts always repeat more of their words.
WINDOW = 2_000
#: Heuristics on words (variety, function words, length), which runs of character classes don't show.
ON_WORDS = (3, 4, 5)
FEATURES = HASHED + 2 * len(ON_WORDS)

#: Replaces each byte by what features see: capitals, other letters, digits, white space, or itself.
_KINDS = {b"A": UPPER, b"a": LETTERS[len(UPPER) :], b"0": b"0123456789", b" ": b" \t\n\v\f\r"}
CLASSES = bytes.maketrans(b"".join(_KINDS.values()), b"".join(kind * len(of) for kind, of in _KINDS.items()))


def _vote(sound: bool, broken: bool) -> int:
    return BROKEN if broken else SOUND if sound else SILENT


def votes(text: str | None) -> list[int]:
    """What each heuristic says of a text. A text without words gets no vote at all."""
    words = (text or "").split()
    n = len(words)
    if not n:
        return [SILENT] * 6
    data = text.encode()
    letters = len(data) - len(data.translate(None, LETTERS))
    capitals = (len(data) - len(data.translate(None, UPPER))) / max(letters, 1)
    symbols = (len(data) - len(data.translate(None, SYMBOLS))) / n
    repeats = sum(map(eq, words, words[1:])) / n
    variety = sum(len(set(words[i : i + WINDOW])) for i in range(0, n, WINDOW)) / n
    function_words = sum(map(FUNCTION_WORDS.__contains__, words)) / n
    length = letters / n
    return [
        _vote(capitals < 0.2, capitals > 0.5),
        _vote(symbols < 0.05, symbols > 0.4),
        _vote(n >= 10 and repeats < 0.05, repeats > 0.3),
        _vote(n >= 20 and variety > 0.4, n >= 20 and variety < 0.15),
        _vote(function_words > 0.1, n >= 30 and function_words < 0.01),
        _vote(2.5 < length < 9, n >= 10 and not 1.5 < length < 12),
    ]


def features(text: str | None) -> np.ndarray:
    """Features of a whole text: hashed short runs of character classes, repeated words, and what heuristics say of its words.

    The values are square roots of shares, so texts of all lengths compare.
    """
    data = np.frombuffer((text or "").encode().translate(CLASSES), np.uint8)
    runs = data[np.flatnonzero(np.diff(data, prepend=0))].astype(np.uint32)
    counts = np.zeros(FEATURES)
    for width in (2, 3, 4):
        if len(runs) >= width:
            hashed = np.full(len(runs) - width + 1, width, np.uint32)
            for i in range(width):
                hashed = (hashed ^ runs[i : len(runs) - width + 1 + i]) * np.uint32(0x9E3779B1)
            counts[:HASHED] += np.bincount(hashed >> 20, minlength=HASHED) / len(runs)
    words = (text or "").split()
    counts[0] += sum(map(eq, words, words[1:])) / max(1, len(words))
    counts[1] += len(words) > 0
    said = votes(text)
    for i, heuristic in enumerate(ON_WORDS):
        if said[heuristic] != SILENT:
            counts[HASHED + 2 * i + said[heuristic]] = 1
    return np.sqrt(counts)


def learn_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns.

    Returns the probability that each pattern means a sound document, and for each heuristic the
    probabilities of its votes given a broken and a sound document. Silence tells nothing: short
    texts leave heuristics silent without being worse.
    """
    sound = ((patterns == SOUND).sum(axis=1) + 1) / ((patterns != SILENT).sum(axis=1) + 2)
    said = [(patterns == vote).astype(float) for vote in (BROKEN, SOUND)]
    given = np.empty((patterns.shape[1], 2, 2))
    for _ in range(rounds):
        weight = np.stack([(1 - sound) * counts, sound * counts])
        for vote in (BROKEN, SOUND):
            given[:, :, vote] = said[vote].T @ weight.T + 0.1
        given /= given.sum(axis=2, keepdims=True)
        prior = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        log = np.log(prior) + sum(said[vote] @ np.log(given[:, :, vote]) for vote in (BROKEN, SOUND))
        before, sound = sound, 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -50, 50)))
        if np.abs(sound - before).max(initial=0) < 1e-6:
            break
    return sound, given


def fit_scorer(rows: np.ndarray, labels: np.ndarray, steps: int = 400, rate: float = 2.0, decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic model for probabilistic labels."""
    rows, labels = rows.astype(np.float32, copy=False), labels.astype(np.float32)
    weights, step_sizes = np.zeros(rows.shape[1], np.float32), np.full(rows.shape[1], 1e-6, np.float32)
    for _ in range(steps):
        error = (1 / (1 + np.exp(-np.clip(rows @ weights, -50, 50))) - labels) / max(1, len(labels))
        gradient = rows.T @ error + decay * weights
        step_sizes += gradient**2
        weights -= rate * gradient / np.sqrt(step_sizes)
    return weights


def classify_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", training_documents: int = 4_000
) -> DataFrame:
    """``docs`` with two more columns: ``quality``, the probability of being sound, and ``sound``.

    The heuristics' accuracies come from all documents; the scorer learns from about
    ``training_documents`` of them, drawn by a hash. NULL, empty and blank texts have quality 0.
    Repeated rows are judged alike. Columns of ``docs`` named ``quality`` or ``sound`` are replaced.
    """

    @F.pandas_udf("int")
    def voted(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sum(v * 3**i for i, v in enumerate(votes(t)))).astype("int32")

    @F.pandas_udf("binary")
    def featured(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: features(t).astype(np.float32).tobytes())

    patterns = docs.select(voted(text_col).alias("pattern")).groupBy("pattern").count().collect()
    codes = np.array([r["pattern"] for r in patterns], np.int64)
    counts = np.array([r["count"] for r in patterns], float)
    voted_on = codes[:, None] // 3 ** np.arange(6) % 3
    sound, _ = learn_votes(voted_on, counts)
    label = dict(zip(codes.tolist(), sound.tolist()))

    share = training_documents / max(1.0, counts.sum())
    drawn = docs.where(unit_interval(F.xxhash64(F.lit("training"), id_col, text_col)) < share)
    sample = drawn.select(voted(text_col).alias("pattern"), featured(text_col).alias("features")).collect()
    sample = [r for r in sample if r["pattern"] in label]
    rows = np.frombuffer(b"".join(r["features"] for r in sample), np.float32).reshape(-1, FEATURES)
    weights = fit_scorer(rows, np.array([label[r["pattern"]] for r in sample]))

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        def score(text: str | None) -> float:
            return 1 / (1 + np.exp(-np.clip(features(text) @ weights, -50, 50))) if text and text.strip() else 0.0

        return texts.map(score).astype(float)

    judged = docs.withColumn("quality", scored(text_col))
    return judged.withColumn("sound", F.col("quality") >= 0.5)
