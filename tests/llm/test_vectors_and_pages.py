"""Nearest vectors against brute force, web archives as a round trip, and the whole pipeline."""

from __future__ import annotations

import hashlib
import struct
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from covermark.llm.neighbours import nearest_vectors
from covermark.llm.simhash import near_duplicates
from covermark.llm.warc import DICTIONARY_MAGIC, archive_folder, build_dictionary, read_archives, write_archives


def test_nearest_vectors_are_found(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    found: dict = {}
    for r in nearest_vectors(table, table.where("vec_id % 50 = 0")).collect():
        found.setdefault(r.query_id, {})[r.vec_id] = r.score
    rows = table.orderBy("vec_id").collect()
    ids, units = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    hits = 0
    for at in np.flatnonzero(ids % 50 == 0):
        scores = units @ units[at]
        scores[at] = -2
        best = {int(ids[i]): scores[i] for i in np.lexsort((ids, -scores))[:5]}
        mine = found[int(ids[at])]
        hits += len(best.keys() & mine.keys())
        assert all(abs(mine[i] - best[i]) < 1e-12 for i in best.keys() & mine.keys())
    assert hits >= 0.95 * 5 * len(found)


def test_a_group_of_near_copies_hides_no_neighbours(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet").orderBy("vec_id").collect()
    units = np.array([r.embedding for r in rows], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    even = len(units)
    noise = np.random.default_rng(1).standard_normal((even // 2, units.shape[1])) * 0.1 / units.shape[1] ** 0.5
    units = np.concatenate([units, units[7] + noise])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    table = spark.createDataFrame(list(enumerate(units.tolist())), "vec_id long, embedding array<double>")
    hits = {True: [], False: []}
    found: dict = {}
    for r in nearest_vectors(table, table.where("vec_id % 20 = 0")).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    for at in range(0, len(units), 20):
        scores = units @ units[at]
        scores[at] = -2
        hits[at < even].append(len(found[at] & set(np.argsort(-scores)[:5].tolist())) / 5)
    assert np.mean(hits[True]) >= 0.9 and np.mean(hits[False]) >= 0.9, {k: np.mean(v) for k, v in hits.items()}


def test_odd_vectors(spark):
    rows = [(i, [1.0, 0.0]) for i in range(20)] + [(20, [1.0, 1.0]), (21, [0.0, 0.0]), (22, None), (23, [None, 1.0]), (24, [float("nan"), 1.0]), (25, []), (20, [1.0, 1.0])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, block int")
    got = sorted((r.query_id, r.rank, r.vec_id) for r in nearest_vectors(table, table.where("vec_id IN (0, 7, 20, 21)"), 3).collect())
    assert got == [(0, 1, 1), (0, 2, 2), (0, 3, 3), (7, 1, 0), (7, 2, 1), (7, 3, 2), (20, 1, 0), (20, 2, 1), (20, 3, 2)]
    assert nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_archives_return_every_page(spark):
    long = "<p>same page</p>" * 10
    pages = [(i, f"http://example.com/{i}", f"<html>{i} {'text ' * (i % 40)}</html>") for i in range(10, 400)]
    pages += [(3, "http://example.com/a b\n", long), (5, None, long), (4, None, long), (6, "u", None), (7, "u", ""), (8, "u", "")]
    table = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, digest int")
    folder = archive_folder(table)
    got = {r.page_id: r for r in read_archives(write_archives(table, folder), folder).collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        revisits = page_id in (4, 5)
        assert (got[page_id].record_type, got[page_id].refers_to) == (("revisit", 3) if revisits else ("response", None))
        assert revisits or bytes(got[page_id].payload) == data
    # Ten pages are enough for a dictionary; the ids are larger than floating-point numbers can tell apart.
    large = (1 << 62) + 1
    odd = [(large + i, None, f"<p>{i}</p>" * 50) for i in range(8)] + [(large + 9, "u", long), (large + 8, "u", long), (large + 8, "u", long)]
    odd += [(None, None, long), (None, "u", None)]
    few = spark.createDataFrame(odd, "page_id long, url string, html string")
    assert build_dictionary(few)
    folder = archive_folder(few)
    read = read_archives(write_archives(few, folder), folder).select("page_id", "payload_bytes", "record_type", "refers_to").collect()
    expected = [(i, len(h or ""), "response", None) for i, _, h in odd]
    expected[8] = (large + 9, len(long), "revisit", large + 8)
    assert sorted(map(tuple, read), key=str) == sorted(expected, key=str)
    with open(next(Path(folder.removeprefix("file:")).glob("*.zst")), "rb") as file:
        assert struct.unpack("<I", file.read(4))[0] == DICTIONARY_MAGIC
    empty = archive_folder(table)
    assert read_archives(write_archives(table.limit(0), empty), empty).count() == 0


def test_pipeline_keeps_one_of_each_clean_text(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, sf01).checkpoint()
        assert after.columns == docs.columns and after.count() <= before.count(), name
        assert after.select("doc_id").distinct().count() == after.count()
        before = after
    encoded = corpus_pipeline.encode(spark, before, sf01)
    assert encoded.count() == before.count() and encoded.where("n_tokens = 0").count() == 0
    clean = spark.read.parquet(f"{sf01}/labels.parquet").where("quality = 1").join(docs, "doc_id")
    texts = before.select(F.md5("text").alias("of"))
    assert clean.where(F.md5("text").isin([r["of"] for r in texts.collect()])).count() > 0.9 * clean.count()


def test_pipeline_stages_tell_rows_without_own_ids_apart(spark):
    """Made-up documents with NULL and repeated ids, and an empty table."""
    words = [" ".join(f"w{n}x{i}" for i in range(2_000)) for n in range(5)]
    rows = [
        (None, words[0]), (None, words[0].replace(" ", "  ")), (None, words[1]), (None, words[1] + " end"), (7, words[2]), (7, words[2] + "\n"),
        (7, words[3]), (7, words[3]), (8, words[3]), (9, None), (9, ""), (10, words[4]), (10, words[4].replace("w4x1999", "other")),
    ]
    docs = spark.createDataFrame([(*row, "en", None, 1) for row in rows], "doc_id long, text string, lang string, source string, __size int")
    apart = corpus_pipeline.drop_copies(spark, docs, "").checkpoint()
    content = lambda text: "".join((text or "").split())
    assert sorted(content(r.text) for r in apart.collect()) == sorted({content(text) for _, text in rows})
    kept = corpus_pipeline.drop_near_copies(spark, apart, "").checkpoint()
    assert kept.columns == docs.columns and kept.count() == apart.count() - 2
    mixed = corpus_pipeline.mix(spark, kept, "")
    assert mixed.exceptAll(kept).count() == 0 and mixed.count() == kept.count()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0


def test_encoded_documents_sort_into_the_written_order(spark, tmp_path):
    """Made-up documents in files of growing size, which Spark reads largest first."""
    numbers = spark.range(2_000).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.lit("web").alias("source"))
    docs = numbers.withColumn("text", F.repeat(F.col("doc_id").cast("string"), F.col("doc_id").cast("int") + 1))
    docs.repartitionByRange(5, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{tmp_path}/ordered")
    encoded = corpus_pipeline.encode(spark, spark.read.parquet(f"{tmp_path}/ordered"), "")
    assert [r.doc_id for r in encoded.orderBy("place").select("doc_id").collect()] == list(range(2_000))
