"""The corpus operations applied to the tables of a folder.

One function per job, of the form ``(spark, folder, **parameters) -> DataFrame``. ``folder`` holds
``documents``, ``embeddings`` and ``pages`` as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermark.llm.bpe import column_functions
from covermark.llm.exact import exact_duplicates
from covermark.llm.language import identify_language, learn_languages
from covermark.llm.lines import drop_repeated_lines
from covermark.llm.mixing import mix_sources
from covermark.llm.neighbours import nearest_vectors
from covermark.llm.periodic import collapse_runs
from covermark.llm.phrases import collocations
from covermark.llm.pseudonyms import pseudonymise
from covermark.llm.quality import classify_quality
from covermark.llm.sharding import assign_shards
from covermark.llm.simhash import near_duplicates
from covermark.llm.warc import archive_folder, read_archives, write_archives
from covermark.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"


def tokenizer_path() -> str:
    """The tokenizer file that jobs use by default, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def token_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text they decode to."""
    encode, decode = column_functions(spark, tokenizer or tokenizer_path())
    ids = read_table(spark, folder, "documents", "doc_id", "text").select("doc_id", encode("text").alias("ids"))
    return ids.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode("ids"), 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Every document's shard, of nearly equal bytes, and its place there."""
    placed = assign_shards(read_table(spark, folder, "documents", "doc_id", "text"), shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def similar_vectors(spark: SparkSession, folder: str, every: int = 50, wanted: int = 5) -> DataFrame:
    """The nearest vectors to each vector whose id is divisible by ``every``."""
    vectors = read_table(spark, folder, "embeddings", "vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % every == 0), wanted)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document when all sources advance together, small ones lifted."""
    return mix_sources(read_table(spark, folder, "documents", "doc_id", "source", "text"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without lines that occur before, also slightly changed."""
    return drop_repeated_lines(read_table(spark, folder, "documents", "doc_id", "text"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents", "doc_id", "text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is sound prose, and whether it should stay."""
    judged = classify_quality(read_table(spark, folder, "documents", "doc_id", "text"))
    return judged.select("doc_id", "quality", "sound")


def pseudonymous_documents(spark: SparkSession, folder: str, key: str = "change this secret") -> DataFrame:
    """Documents with personal data replaced by pseudonyms of the same format."""
    return pseudonymise(read_table(spark, folder, "documents", "doc_id", "text"), key)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What web archives of all pages hold, read back from the archives."""
    pages = read_table(spark, folder, "pages", "page_id", "url", "html")
    archives = archive_folder(pages)
    records = read_archives(write_archives(pages, archives), archives)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def kept_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of all with equal text."""
    return exact_duplicates(read_table(spark, folder, "documents", "doc_id", "text"))


def repetition_report(docs: DataFrame) -> DataFrame:
    """For every document how many runs it has, the longest one, and digests of all runs and of the text without them.

    Of equally long runs the one that starts first counts, then the one of smaller period.
    """
    found = collapse_runs(docs.select("doc_id", "text"))
    ranked = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("finer")))
    line = lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"])
    listed = found.withColumns({"longest": F.array_max(ranked), "lines": F.array_join(F.transform("runs", line), "")})
    return listed.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.finer")).alias("period"),
        F.expr("1000 * longest.length div -longest.finer").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's phrases whose words belong together most."""
    return collocations(read_table(spark, folder, "documents", "lang", "text"))


def document_languages(spark: SparkSession, folder: str, folds: int = 5) -> DataFrame:
    """The predicted language of every document, learned from all folds of the labelled documents but the first."""
    docs = read_table(spark, folder, "documents", "doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == 0
    identifier = learn_languages(docs.where(~held_out))
    found = identify_language(identifier, docs.select("doc_id", "text", held_out.alias("held_out")))
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score", "language.accepted")
