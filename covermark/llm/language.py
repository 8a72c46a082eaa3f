"""Language identification by how well character models of each language predict a text.

Each language has an interpolated Kneser-Ney model: how likely a letter is after the ones before it
comes from the longest sequence seen in training, mixed with what shorter ones say; a shorter sequence
counts by how many different letters precede it, not by how often it occurs. A model sees one word at a
time, so a word costs one look per batch however often it occurs there. Sequences are 64-bit hashes in
sorted arrays, with a column for each language.

A text goes to the language with the lowest cross-entropy per letter. Part of the labelled texts is kept
out of the counts and calibrates two things: how sure a choice is, from its lead over the second best, and
how badly a language's own texts may be predicted before a text counts as foreign.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covermark.llm.common import saved, text_slices, unit_interval

UNKNOWN = "und"
#: One in so many labelled texts calibrates instead of being counted.
CALIBRATION = 16
#: Letters of text whose words are looked at together.
LETTERS = 6_000_000
#: Steps of a lead in which calibration counts right and wrong choices.
STEPS = 200


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of ``texts`` in lower case; for each word of a text its place among them, and its text's place."""
    letters = pc.replace_substring_regex(pc.utf8_lower(texts.fill_null("")), r"[^\pL]+", " ")
    split = pc.split_pattern(letters, " ")
    coded = split.flatten().dictionary_encode()
    names, ids = coded.dictionary, coded.indices.to_numpy()
    of = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    real = pc.binary_length(names).to_numpy()[ids] > 0
    return names, ids[real], of[real]


def _grown(shorter: np.ndarray, letter: np.ndarray) -> np.ndarray:
    """Hashes of sequences that have one more letter in front."""
    joined = (shorter + letter + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return joined ^ (joined >> np.uint64(29))


def _joined(names: pa.Array, order: int) -> tuple[str, np.ndarray, np.ndarray]:
    """Words in a row with blanks between them; the places that a model predicts, and the words' first ones among these."""
    row = pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), names)
    line = " " * (order - 1) + pc.binary_join(row, " " * order)[0].as_py() + " "
    sizes = pc.utf8_length(names).to_numpy() + 1
    ends = np.cumsum(sizes)
    places = np.arange(ends[-1]) + np.repeat(np.arange(1, len(names) + 1) * (order - 1), sizes)
    return line, places, np.append(0, ends[:-1])


def _hashes(line: str, order: int) -> list[np.ndarray]:
    """For each length from 0 to ``order``: hashes of the sequences that end at each letter of ``line``."""
    letters = np.frombuffer(line.encode("utf-32-le"), np.uint32).astype(np.uint64)
    levels = [np.zeros(len(letters), np.uint64)]
    for size in range(1, order + 1):
        ahead = np.zeros_like(letters)
        ahead[size - 1 :] = letters[: len(letters) - size + 1]
        levels.append(_grown(levels[-1], ahead))
    return levels


def sequence_counts(labelled: DataFrame, order: int, rarest: int) -> DataFrame:
    """How often each sequence of ``order`` letters occurs in each language (``lang``, ``text``).

    Sequences rarer than one in ``rarest`` are left to the shorter ones, so a language has at most
    ``rarest`` rows.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                texts = batch["text"].filter(pa.array(langs.indices.to_numpy() == code))
                for part in text_slices(texts.to_pylist(), LETTERS):
                    names, ids, _ = words(texts[part])
                    if not len(ids):
                        continue
                    line, places, firsts = _joined(names, order)
                    times = np.repeat(np.bincount(ids, minlength=len(names)), np.diff(np.append(firsts, len(places))))
                    _, first, of = np.unique(_hashes(line, order)[order][places], return_index=True, return_inverse=True)
                    total = np.bincount(of, times).astype(np.int64)
                    spelled = [line[p - order + 1 : p + 1] for p in places[first].tolist()]
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(first)), pa.array(spelled), pa.array(total)], ["lang", "letters", "times"])

    counts = labelled.mapInArrow(counted, "lang string, letters string, times long")
    counts = saved(counts.groupBy("lang", "letters").agg(F.sum("times").alias("times")))
    total = counts.groupBy("lang").agg(F.sum("times").alias("all"))
    return counts.join(total, "lang").where(F.col("times") * rarest >= F.col("all")).select("lang", "letters", "times")


@dataclass
class _Level:
    """Sequences of one length: ``chance`` of the last letter after the others, in each language.

    ``spare`` is the weight that shorter sequences have after each of the ``contexts``. Both are logarithms.
    """

    sequences: np.ndarray
    chance: np.ndarray
    contexts: np.ndarray
    spare: np.ndarray


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


class LanguageModels:
    """Character models of several languages, made from ``sequence_counts``."""

    def __init__(self, counts: pd.DataFrame, order: int):
        self.order = order
        self.langs = sorted(counts["lang"].unique())
        width = len(self.langs)
        letters = np.array(counts["letters"].tolist(), f"<U{order}").view(np.uint32).reshape(-1, order).astype(np.uint64)
        lang = np.searchsorted(self.langs, counts["lang"])
        times = counts["times"].to_numpy(float)
        found = []
        for size in range(order, 0, -1):
            hashed = [np.zeros(len(letters), np.uint64)] * 2
            for back in range(1, size + 1):
                hashed[0] = _grown(hashed[0], letters[:, -back])
                hashed[1] = _grown(hashed[1], letters[:, -back]) if back > 1 else hashed[1]
            rows = pd.DataFrame({"lang": lang, "key": hashed[0], "context": hashed[1], "times": times})
            found.append((rows, letters))
            # A shorter sequence counts once for each different letter before it.
            shorter = np.zeros(len(letters), np.uint64)
            for back in range(1, size):
                shorter = _grown(shorter, letters[:, -back])
            groups = pd.DataFrame({"lang": lang, "key": shorter}).groupby(["lang", "key"], sort=False).ngroup().to_numpy()
            _, first = np.unique(groups, return_index=True)
            letters, lang, times = letters[first], lang[first], np.bincount(groups).astype(float)
        self.levels: list[_Level] = []
        self.letters = len(np.unique(found[-1][0]["key"])) + 1
        for size, (rows, letters) in enumerate(reversed(found), 1):
            self.levels.append(self._level(rows, letters, size, width))

    def _level(self, rows: pd.DataFrame, letters: np.ndarray, size: int, width: int) -> _Level:
        once = rows.assign(one=rows["times"] == 1, two=rows["times"] == 2).groupby("lang")[["one", "two"]].sum()
        discount = (once["one"] / (once["one"] + 2 * once["two"]).clip(lower=1)).clip(0.3, 0.9).reindex(range(width), fill_value=0.75).to_numpy()
        of_context = rows.groupby(["lang", "context"])["times"].agg(["sum", "count"]).reset_index()
        contexts, at = np.unique(of_context["context"], return_inverse=True)
        spare = np.ones((len(contexts), width))
        taken = discount[of_context["lang"]]
        spare[at, of_context["lang"]] = taken * of_context["count"] / of_context["sum"]
        total = np.ones((len(contexts), width))
        total[at, of_context["lang"]] = of_context["sum"]

        keys, first, at = np.unique(rows["key"], return_index=True, return_inverse=True)
        context = np.searchsorted(contexts, rows["context"])
        chance = np.zeros((len(keys), width))
        chance[at, rows["lang"]] = (rows["times"] - discount[rows["lang"]]) / total[context, rows["lang"]]
        below = np.float64(1 / self.letters)
        if size > 1:
            shorter = np.zeros(len(keys), np.uint64)
            for back in range(1, size):
                shorter = _grown(shorter, letters[first, -back])
            below = np.exp(self.levels[-1].chance[np.searchsorted(self.levels[-1].sequences, shorter)])
        chance += spare[context[first]] * below
        return _Level(keys, np.log(chance).astype(np.float32), contexts, np.log(spare).astype(np.float32))

    def _chances(self, hashes: list[np.ndarray], places: np.ndarray, size: int) -> np.ndarray:
        """Logarithms of the chances of the letters at ``places``, from sequences of at most ``size`` letters."""
        if size == 0:
            return np.full((len(places), len(self.langs)), -math.log(self.letters), np.float32)
        level = self.levels[size - 1]
        at, known = _find(level.sequences, hashes[size][places])
        chances = level.chance[at]
        rest = places[~known]
        if len(rest):
            context, seen = _find(level.contexts, hashes[size - 1][rest - 1])
            chances[~known] = seen[:, None] * level.spare[context] + self._chances(hashes, rest, size - 1)
        return chances

    def surprise(self, names: pa.Array) -> np.ndarray:
        """Cross-entropy of each word in each language, in nats, its end included."""
        line, places, firsts = _joined(names, self.order)
        return -np.add.reduceat(self._chances(_hashes(line, self.order), places, self.order), firsts)

    def judge(self, texts: pa.Array) -> pd.DataFrame:
        """For each text the best language's place (-1: none), its cross-entropy per letter, its lead and the letters read."""
        names, ids, of = words(texts)
        result = pd.DataFrame({"best": -1.0, "entropy": np.nan, "lead": 0.0, "read": 0.0}, index=range(len(texts)))
        if len(ids) and self.langs:
            some, starts = np.unique(of, return_index=True)
            read = np.add.reduceat(pc.utf8_length(names).to_numpy()[ids] + 1, starts)
            per_word = self.surprise(names)
            entropy = np.stack([np.add.reduceat(column[ids], starts, dtype=float) / read for column in per_word.T], axis=1)
            best = entropy.argmin(axis=1)
            lowest = entropy[range(len(some)), best]
            # With one language only, a text has to do better than random letters.
            entropy[range(len(some)), best] = math.log(self.letters) if len(self.langs) == 1 else math.inf
            lead = np.maximum(entropy.min(axis=1) - lowest, 0) * np.sqrt(read)
            result.loc[some] = np.stack([best, lowest, lead, read], axis=1)
        return result


@dataclass
class LanguageIdentifier:
    """Models with their calibration: chance of being right by lead, usual cross-entropy by language."""

    models: LanguageModels
    slope: float
    offset: float
    usual: np.ndarray
    spread: np.ndarray

    def predict(self, texts: pa.Array, strictness: float) -> pd.DataFrame:
        judged = self.models.judge(texts)
        best = judged["best"].to_numpy(int)
        known = best >= 0
        sure = 1 / (1 + np.exp(-(self.offset + self.slope * np.minimum(judged["lead"], STEPS))))
        # A short text strays further from the usual, about as far as single letters do.
        stray = np.sqrt(self.spread[best] ** 2 + self.usual[best] ** 2 / judged["read"].clip(lower=1))
        own = judged["entropy"] <= self.usual[best] + strictness * stray
        names = np.array([*self.models.langs, UNKNOWN], object)
        return pd.DataFrame({"lang": names[best], "score": np.where(known, sure, 0.0), "accepted": known & own & (sure >= 0.5)})


def _logistic(leads: np.ndarray, right: np.ndarray, wrong: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the chance of being right, with one right and one wrong choice in doubt at lead 0."""
    leads, right, wrong = np.append(leads, 0.0), np.append(right, 1.0), np.append(wrong, 1.0)
    weights = np.array([0.1, 0.0])
    design = np.stack([leads, np.ones_like(leads)], axis=1)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (right - (right + wrong) * chance) - 1e-3 * weights
        curve = (design * ((right + wrong) * chance * (1 - chance))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        weights += np.clip(step, -1, 1)
    return max(float(weights[0]), 0.0), float(weights[1])


def learn_languages(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    order: int = 4,
    sample: int = 10_000,
    rarest: int = 1_000_000,
) -> LanguageIdentifier:
    """Learn to tell the languages of ``labelled`` apart, from about ``sample`` texts of each.

    Texts are picked by a hash, so copies are picked together; one in ``CALIBRATION`` of them calibrates.
    Rows without a language or text teach nothing. What the driver gathers has at most ``rarest`` rows a
    language.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    share = rows.groupBy("lang").agg((F.lit(float(sample)) / F.count(F.lit(1))).alias("share"))
    picked = unit_interval(F.xxhash64(F.lit("sample"), "text")) < F.col("share")
    rows = rows.join(F.broadcast(share), "lang").where(picked).select("lang", "text")
    apart = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION)) == 0
    models = LanguageModels(sequence_counts(rows.where(~apart), order, rarest).toPandas(), order)
    width = len(models.langs)
    if not width:
        return LanguageIdentifier(models, 0.0, 0.0, np.ones(1), np.ones(1))
    shared = labelled.sparkSession.sparkContext.broadcast(models)

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_slices(batch["text"].tolist(), LETTERS):
                rows = batch.iloc[part].reset_index(drop=True)
                found = shared.value.judge(pa.array(rows["text"], pa.string()))
                found["right"] = np.append(shared.value.langs, UNKNOWN)[found["best"].astype(int)] == rows["lang"]
                yield found[found["best"] >= 0].astype({"best": int})

    seen = saved(rows.where(apart).mapInPandas(judged, "best int, entropy double, lead double, read double, right boolean"))
    step = F.least(F.floor("lead"), F.lit(STEPS)).alias("step")
    leads = seen.groupBy(step).agg(F.count_if("right").alias("right"), F.count_if(~F.col("right")).alias("wrong")).toPandas()
    slope, offset = _logistic(*(leads[c].to_numpy(float) for c in ("step", "right", "wrong")))
    entropies = seen.where("right").groupBy("best").agg(F.avg("entropy").alias("mean"), F.stddev_pop("entropy").alias("spread")).toPandas()
    usual, spread = np.full(width, math.log(models.letters)), np.ones(width)
    usual[entropies["best"]] = entropies["mean"]
    # Where all texts of a sample are much alike, others of the language may differ more.
    spread[entropies["best"]] = np.maximum(entropies["spread"], entropies["mean"] / 20)
    return LanguageIdentifier(models, slope, offset, usual, spread)


def identify_language(identifier: LanguageIdentifier, docs: DataFrame, text: Column | str = "text", strictness: float = 8.0) -> DataFrame:
    """Add ``language``, a struct of ``lang``, ``score`` and ``accepted``, to all rows of ``docs``.

    ``lang`` is a learned language, or ``und`` for NULL and for texts without a letter. ``score`` is the
    chance that it is right, if the text is in a learned language at all. ``accepted`` is false where that
    chance is below a half, or where the text is harder to predict than the language's own texts by
    ``strictness`` standard deviations. Equal texts get equal results; of equally good languages the first by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(identifier)
    letters = 4 * LETTERS // max(4, len(identifier.models.langs))

    @F.pandas_udf("lang string, score double, accepted boolean")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        parts = [texts.iloc[part] for part in text_slices(texts.tolist(), letters)] or [texts]
        found = [shared.value.predict(pa.array(part, pa.string()), strictness) for part in parts]
        return pd.concat(found, ignore_index=True)

    return docs.withColumn("language", predicted(text))
