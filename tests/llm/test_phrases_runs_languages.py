"""Phrases, runs and languages, against plain brute force or held-out texts. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from covermark.llm.jobs import repetition_report
from covermark.llm.language import identify_language, learn_languages
from covermark.llm.periodic import collapse_runs
from covermark.llm.phrases import chunks, collocations, tokens

SCHEMA = "doc_id long, lang string, text string, runs int, rank int, language string, a long"


def _docs(spark, rows):
    """Also has columns whose names the operations use themselves."""
    return spark.createDataFrame([(i, lang, text, 1, 2, "x", 3) for i, (lang, text) in enumerate(rows)], SCHEMA)


def _phrases(rows, longest=3, least=10, first=2_000):
    counts = defaultdict(Counter)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, c in counts.items():
        found = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inner = lambda p: {p[i : i + m] for m in range(2, len(p)) for i in range(len(p) - m + 1)}
        gone = {part for p, a in found.items() for part in inner(p) if 100 * a >= 50 * c[part]}
        ranked = []
        for p, a in found.items():
            score, cut = min((1_000_000 * a * a // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
            ranked += [(-score, -a, " ".join(p).encode(), c[p[:cut]], c[p[cut:]])] * (p not in gone)
        n = sum(times for p, times in c.items() if len(p) == 1)
        best = enumerate(sorted(ranked)[:first], 1)
        result += [(lang, rank, p.decode(), -a, left, right, n, -score) for rank, (score, a, p, left, right) in best]
    return sorted(result)


@pytest.fixture(scope="module")
def texts():
    """NULLs, blank and long texts, copies, hot words, ends of pieces of all kinds, words beyond ASCII."""
    rng = random.Random(7)
    words = ["The", "of", "ÉTÉ", "漢字", "a", "in", *(f"w{i}" for i in range(60))]
    marks = [" ", " ", " ", "\t", "  ", ". ", ",", "\n", "!?", " \r\n", "; "]
    rows = [(None, None), ("en", ""), ("en", " \t\n"), ("de", None), ("en", "same same " * 3_000), (None, "...")]
    for i in range(150):
        size = rng.choice([1, 2, 30, 300])
        rows.append((rng.choice(["en", "en", "de", None]), "".join(rng.choice(words[: rng.choice([5, 66])]) + rng.choice(marks) for _ in range(size))))
    return rows + rows[-40:] * 2


def test_collocations_match_brute_force(spark, texts):
    docs = _docs(spark, texts)
    for longest, least, first in ((3, 10, 2_000), (2, 3, 20), (4, 5, 50)):
        found = collocations(docs, longest=longest, least=least, first=first)
        assert sorted(map(tuple, found.collect())) == _phrases(texts, longest, least, first)
    assert collocations(docs.limit(0)).count() == 0


def test_chunks_hold_every_word_once_and_do_not_depend_on_what_stands_before(texts):
    listed = [text for _, text in texts]
    found, of = chunks(listed, 2)
    for i in (4, 20, 60, 100):
        mine = [chunk.split(b" ") for chunk, place in zip(found, of) if place == i]
        assert [word for chunk in mine for word in chunk[:-2]] == tokens(listed[i])
    passage = " ".join(f"p{i}" for i in range(2_000))
    both, _ = chunks([f"one two {passage}", f"three {passage}"], 2)
    assert len(set(both)) < len(both) * 0.55


def _runs(words, least):
    best = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(2 * period, least):
                best.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, period, end - start) for (start, end), period in best.items())


def test_runs_match_brute_force(spark):
    rng = random.Random(11)
    rows = [None, "", " \n", "a " * 30, "a b " * 9 + "a c " + "a b " * 9]
    shorter, longer = ["x"], ["x", "y"]
    while len(longer) < 300:
        shorter, longer = longer, longer + shorter
    rows.append(" ".join(longer))
    for _ in range(250):
        words = [str(rng.randrange(rng.choice([1, 2, 3, 50]))) for _ in range(rng.choice([5, 40, 200]))]
        for _ in range(rng.randrange(4)):
            start, period = rng.randrange(len(words)), rng.randint(1, 1 + len(words) // 3)
            for i in range(start, rng.randint(start, len(words))):
                words[i] = words[start + (i - start) % period]
        rows.append("\t".join(words) if rng.random() < 0.2 else " ".join(words))
    docs = _docs(spark, [("en", text) for text in rows + rows[:20]])
    for least in (1, 12):
        result = collapse_runs(docs, least=least)
        assert sorted(result.columns) == sorted([*docs.columns, "collapsed"])
        for row in result.collect():
            words = (row.text or "").split()
            expected = _runs(words, least)
            assert [(r.start, r.period, r.length) for r in row.runs] == expected
            gone = {i for start, period, length in expected for i in range(start + period, start + length)}
            assert row.collapsed == " ".join(word for i, word in enumerate(words) if i not in gone)
    assert collapse_runs(docs.limit(0)).count() == 0


def test_the_longest_run_is_reported(spark):
    long = " ".join(f"w{i % 5_000}" for i in range(60_000))
    rows = {r.doc_id: r for r in repetition_report(_docs(spark, [("en", "a b " * 10 + "c " * 20), ("en", long), ("en", "no run")])).collect()}
    assert rows[0][1:6] == (2, 0, 20, 2, 10_000) and rows[1][1:6] == (1, 0, 60_000, 5_000, 12_000)
    assert rows[2][1:6] == (0, None, None, None, None)


SYLLABLES = {
    "aa": ["ka", "to", "ri", "mu", "ne", "so"],
    "bb": ["strö", "pfl", "ung", "sch", "eit", "ver"],
    "cc": ["eau", "que", "ille", "oux", "ent", "çai"],
    "foreign": ["zzyx", "qwv", "jjk", "xhx", "wzq", "vvu"],
}


def _prose(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)).capitalize() + "."


@pytest.mark.parametrize("order", [2, 4])
def test_held_out_texts_get_their_language(spark, order):
    rng = random.Random(3)
    learned = [(lang, _prose(rng, lang, rng.randint(5, 80))) for lang in ("aa", "bb", "cc") for _ in range(200 if lang == "aa" else 60)]
    identifier = learn_languages(_docs(spark, [*learned, (None, "ka to"), ("aa", None), ("bb", "12 34")]), order=order)
    odd = [("und", None), ("und", ""), ("und", "12 ½ !?"), ("aa", _prose(rng, "aa", 30_000)), ("bb", _prose(rng, "bb", 50).upper())]
    texts = [*odd, *((lang, _prose(rng, lang, 40)) for lang in ("aa", "bb", "cc") for _ in range(50))]
    found = identify_language(identifier, _docs(spark, texts)).select("lang", "language.*").toDF("true", "lang", "score", "accepted").collect()
    assert all(row.true == row.lang and 0 <= row.score <= 1 and row.accepted == (row.lang != "und") for row in found)
    foreign = identify_language(identifier, _docs(spark, [("aa", _prose(rng, "foreign", 40)) for _ in range(20)]))
    assert foreign.where("language.accepted").count() == 0


def test_languages_of_few_rows(spark):
    docs = _docs(spark, [("aa", "kato rimu"), (None, None)])
    none = identify_language(learn_languages(docs.limit(0)), docs)
    assert {row.language.lang for row in none.select("language").collect()} == {"und"}
    one = learn_languages(docs.union(docs.withColumn("text", F.lit("neso kari"))))
    assert [row.language.lang for row in identify_language(one, docs).orderBy("doc_id").collect()] == ["aa", "und"]
    assert identify_language(one, docs.limit(0)).count() == 0
