"""Corpus operations on texts, against the tokenizer library or plain brute force."""

from __future__ import annotations

import hashlib
import random
import zlib
from array import array

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from covermark.llm import bpe, pseudonyms, quality, simhash
from covermark.llm.common import components
from covermark.llm.exact import exact_duplicates
from covermark.llm.jobs import tokenizer_path
from covermark.llm.mixing import mix_sources
from covermark.llm.sharding import assign_shards, write_shards

LONG = " ".join(f"word{i % 97}x{i}" for i in range(20_000))
#: Made-up rows: NULLs, empty, blank and long texts, copies and near copies, a repeated row.
ROWS = [
    (1, None), (2, ""), (3, " \t\n"), (4, "One two three four."), (5, "One two  three\nfour."), (6, "one two three four."),
    (7, LONG), (8, LONG + " end"), (9, "É ΑΣ 漢字 <|endoftext|> don't 12"), (9, "É ΑΣ 漢字 <|endoftext|> don't 12"), (None, "no id"), (None, None),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Also has columns whose names the operations use themselves."""
    schema = "doc_id long, text string, size string, key int, block int, rank int, digest string, source string"
    return spark.createDataFrame([(*row, "s", 1, 2, 3, "d", None if i % 3 else "a") for i, row in enumerate(ROWS)], schema)


@pytest.fixture(scope="module")
def codec():
    with open(tokenizer_path(), encoding="utf-8") as file:
        return bpe.BpeCodec(file.read())


def test_tokens_equal_the_library(codec):
    library = Tokenizer.from_file(tokenizer_path())
    letters, rng = [*map(chr, range(0x250)), *"ΑΣςİſ…“—٣½漢한🙂́　"], random.Random(5)
    texts = ["".join(rng.choices(letters if i % 2 else letters[:128], k=rng.randint(0, 40))) for i in range(2_000)]
    for text in [*texts, *(text or "" for _, text in ROWS)]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text) == array("I", ids).tobytes()
        assert codec.decode(codec.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_a_streamed_word_equals_one_merged_whole(codec):
    rng = random.Random(1)
    for letters in ("a", "theaondi", "ab!"):
        word = [codec.inner[ord(c)] for c in rng.choices(letters, k=9 * codec.merges.lookahead + 5)]
        assert list(codec.merges.stream(word)) == [token for token, _ in codec.merges.merge(word)]


def test_byte_level_text_survives_a_round_trip(codec):
    text = "naïve 漢字 🙂"
    names = {letter: i for i, letter in enumerate(codec.names)}
    tokens = [names[bpe.byte_letters()[b]] for b in text.encode()]
    assert "".join(codec.stream_text(tokens)) == text


def test_token_columns(spark, docs):
    encode, decode = bpe.column_functions(spark, tokenizer_path())
    rows = docs.select("text", encode("text").alias("ids")).select("text", "ids", decode("ids").alias("back")).collect()
    assert len(rows) == len(ROWS) and all((len(r["ids"]) == 0) == (not (r["text"] or "").strip()) for r in rows)


def test_exact_duplicates_match_brute_force(spark, docs):
    more = docs.union(docs.limit(0))
    got = exact_duplicates(more).collect()
    groups: dict = {}
    for doc_id, text in ROWS:
        groups.setdefault("".join(c for c in text or "" if c not in " \t\n\v\f\r"), []).append((-len(text or ""), doc_id is None, doc_id or 0))
    expected = []
    for text, members in groups.items():
        _, no_id, keep = min(members)
        expected += [(None if m[1] else m[2], None if no_id else keep, len(members), hashlib.sha256(text.encode()).hexdigest()) for m in members]
    order = lambda row: tuple((x is None, x or 0) if not isinstance(x, str) else x for x in row)
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=order) == sorted(expected, key=order)
    assert sum(r.kept for r in got) == len(groups)
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_a_large_group_of_copies_spans_ranges(spark):
    copies = spark.range(3_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "same text").otherwise(F.col("id").cast("string")).alias("text"))
    got = exact_duplicates(copies)
    assert got.where("kept").count() == 1_001
    assert got.where("group_size = 2000 AND keep_id = 1").count() == 2_000


def test_near_codewords_meet_for_words_one_bit_apart():
    words = np.random.default_rng(0).integers(0, 1 << 23, 2_000)
    near, count = simhash.near_codewords(words)
    assert set(count.tolist()) == {1, 6}
    for bit in range(23):
        nearest = simhash.near_codewords(words ^ (1 << bit))[0][:, 0]
        assert ((near == nearest[:, None]) & (np.arange(6) < count[:, None])).any(axis=1).all()


def test_fingerprint_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(-(2**63), 2**63, 300)
    flips = [int(sum(1 << int(b) for b in rng.choice(63, n, replace=False))) for n in rng.integers(0, 5, 300)]
    prints = sorted({*base.tolist(), *(base ^ np.array(flips)).tolist(), 0})
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    got = {(r.a, r.b) for r in simhash.fingerprint_links(table).collect()}
    apart = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count()
    assert got == {(a, b) for i, a in enumerate(prints) for b in prints[i + 1 :] if apart(a, b) <= 3}


def test_chance_meetings_of_fingerprints_stay_rare():
    """Unrelated fingerprints hardly ever share a key, at either of two sizes."""
    prints = np.random.default_rng(4).integers(-(2**63), 2**63, 40_000)
    met = []
    for n in (10_000, 40_000):
        left, right = (np.concatenate(simhash._keys(pd.Series(prints[:n]), side).tolist()) for side in (True, False))
        common, times = np.unique(left, return_counts=True)
        at = np.minimum(np.searchsorted(common, right), len(common) - 1)
        met.append(int(times[at][common[at] == right].sum()))
    assert len(simhash._keys(pd.Series([], dtype="int64"), True)) == 0
    itself = [sum(len(set(a) & set(b)) for a, b in zip(*(simhash._keys(pd.Series(prints[:n]), s) for s in (True, False)))) for n in (10_000, 40_000)]
    assert all(m - i < 0.01 * n for m, i, n in zip(met, itself, (10_000, 40_000))), (met, itself)


def test_near_duplicates_of_odd_rows(docs):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(ROWS)
    group = {r.doc_id: r.component_id for r in rows}
    assert group[1] == group[2] == group[3] == 1 and group[6] == 4 and group[8] == 7
    assert next(r.fingerprint for r in rows if r.doc_id == 1) == "0" * 16
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(5, 5)]
    roots = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)}


def test_shards_are_even_and_whole(spark, sf01, docs, tmp_path):
    table = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text")
    rows = assign_shards(table, 10).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in table.collect()}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(t) + 16, zlib.crc32(t)) for i, t in texts.items()}
    slots: dict = {}
    for r in rows:
        slots.setdefault(r.shard, []).append((r.slot, r.size))
    assert all([s for s, _ in sorted(v)] == list(range(len(v))) for v in slots.values())
    sizes = [sum(size for _, size in v) for v in slots.values()]
    assert len(sizes) == 10 and max(sizes) < 1.02 * min(sizes)
    assert assign_shards(docs, 3).count() == len(ROWS) and assign_shards(docs.limit(0), 3).count() == 0
    write_shards(table, assign_shards(table, 4), f"{tmp_path}/shards")
    assert spark.read.parquet(f"{tmp_path}/shards").drop("shard", "slot").exceptAll(table).count() == 0


def test_no_source_is_a_block_off_its_share(spark, docs):
    sizes, weights = {"a": 600, "b": 300, None: 100}, {"a": 1.0, "b": 2.0, None: 1.0}
    rows = [(i, s, "x" * 9) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    placed = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"), weights, blocks=100).collect()
    placed.sort(key=lambda r: r.position)
    assert [r.position for r in placed] == list(range(1_000))
    seen = dict.fromkeys(sizes, 0)
    for n, row in enumerate(placed[:400], 1):  # until the first source ends
        seen[row.source] += 1
        assert all(abs(seen[s] - n * weights[s] / 4) <= 20 for s in sizes)
        assert n % 10 or all(abs(seen[s] - n * weights[s] / 4) < 10 for s in sizes)
    assert mix_sources(docs).count() == len(ROWS) and mix_sources(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        mix_sources(docs, {"a": 0}).count()


def test_quality_agrees_with_held_out_labels(spark, data_dir, docs):
    folder = f"{data_dir}/sf0.1"
    judged = quality.classify_quality(spark.read.parquet(f"{folder}/documents.parquet"))
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    found = {(r.label, r.sound): r["count"] for r in judged.join(labels, "doc_id").groupBy("label", "sound").count().collect()}
    assert found.get((1, False), 0) <= 0.001 * found[1, True]
    assert found.get((0, True), 0) <= 0.03 * found[0, False]
    odd = {r.doc_id: r.sound for r in quality.classify_quality(docs).collect()}
    assert not any(odd[i] for i in (1, 2, 3)) and quality.classify_quality(docs.limit(0)).count() == 0


def test_variety_counts_in_texts_of_any_length():
    # Made-up junk: a few words in random order.
    rng = random.Random(6)
    for n in (100, 2_000, 5_000, 50_000):
        few, many = ([f"w{rng.randrange(of)}" for _ in range(n)] for of in (10, 20 * n))
        assert quality.votes(" ".join(few))[3] == quality.BROKEN and quality.votes(" ".join(many))[3] == quality.SOUND


def test_junk_with_normal_punctuation_goes(spark, data_dir):
    # Made-up junk: sentences repeated many times, and sentences of random letters.
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9)))
    sentence = lambda: " ".join([word().capitalize(), *(word() for _ in range(rng.randint(5, 14)))]) + "."
    adverts = ("Buy cheap pills here.", "Click now to win.", "Best price for all watches.", "Free money waits today.")
    junk = [(-i, " ".join([rng.choice(adverts)] * rng.randint(50, 300))) for i in range(1, 61)]
    junk += [(-i, " ".join(sentence() for _ in range(rng.randint(8, 30)))) for i in range(101, 161)]
    table = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").select("doc_id", "text")
    judged = quality.classify_quality(table.union(spark.createDataFrame(junk, "doc_id long, text string"))).checkpoint()
    kept = [r.doc_id for r in judged.where("sound AND doc_id < 0").collect()]
    assert sum(i > -100 for i in kept) <= 3 and sum(i < -100 for i in kept) <= 12, kept
    clean = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").where("quality = 1").join(judged, "doc_id")
    assert clean.where("NOT sound").count() <= 0.001 * clean.count()


def test_pseudonyms_keep_format_and_link(spark):
    # Made-up personal data; the second card number fails its check digit.
    card, wrong = "4539578763621486", "4539578763621487"
    texts = [f"{card} and 4539 5787 6362 1486, not {wrong}", f"again {card}.", "+1 (017) 555-7713 10.0.0.255 1984-02-29 31/12/1999 2023-02-30", "jo@mail.example.com", None, "", "Version 2.0, 4.0."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.replaced) for r in pseudonyms.pseudonymise(rows, "secret").collect()}
    other = got[1][0].removeprefix("again ").removesuffix(".")
    digits = [int(d) for d in reversed(other)]
    assert len(other) == 16 and other != card and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    spaced = " ".join(other[i : i + 4] for i in range(0, 16, 4))
    assert got[0] == (f"{other} and {spaced}, not {wrong}", 2)
    phone = rows.where("doc_id = 2").select(F.lit(got[2][0]).rlike(r"^\+1 \(\d{3}\) \d{3}-\d{4} \d+\.\d+\.\d+\.\d+ \d{4}-\d\d-\d\d \d\d/\d\d/\d{4} 2023-02-30$"))
    assert phone.first()[0] and got[2][1] == 4
    assert "jo@" not in got[3][0] and got[4] == (None, 0) and got[5] == ("", 0) and got[6] == (texts[6], 0)


def test_pseudonyms_of_other_countries_forms(spark):
    # Made-up personal data; the last two texts hold none.
    texts = ["due 12/31/1999.", "on 12.31.1999", "+49 30 12345678", "+33 1 23 45 67 89 10.0.0.255", "+4930 12345678", "+34 912 345 678, 31/12/1999", "+39 06 1234567", "13/32/1999", "+20 000 000"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [(r.text, r.replaced) for r in pseudonyms.pseudonymise(rows, "secret").orderBy("doc_id").collect()]
    assert [n for _, n in got] == [1, 1, 1, 2, 1, 2, 1, 0, 0] and [text for text, _ in got[-2:]] == texts[-2:]
    shape = lambda text: "".join("0" if c.isdigit() else c for c in text)
    assert all(shape(new) == shape(old) for i, ((new, _), old) in enumerate(zip(got, texts)) if i != 3)
    assert got[2][0].startswith("+49 ") and got[2][0].replace(" ", "") == got[4][0].replace(" ", "")
    assert got[3][0].startswith("+33 ") and "23 45 67" not in got[3][0] and "10.0.0.255" not in got[3][0]
    month, day, _ = got[0][0].removeprefix("due ").split("/")
    assert 1 <= int(month) <= 12 and 1 <= int(day) <= 31
