"""From raw documents to token ids, in five stages.

Each stage works on what the one before kept. A stage's result is written as Parquet and read again,
so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermark.llm.bpe import column_functions
from covermark.llm.exact import exact_duplicates
from covermark.llm.jobs import tokenizer_path
from covermark.llm.mixing import mix_sources
from covermark.llm.quality import classify_quality
from covermark.llm.simhash import near_duplicates
from covermark.sources.store import scratch_path
from covermark.sources.tables import read_table

#: Characters that don't count when texts are compared.
BLANKS = " \t\n\v\f\r"


def _with_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with ``__row``, which tells rows apart whose id is NULL or repeats; it sorts by id, NULL last."""
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("hash"))
    return docs.withColumn("__row", row)


def keep_sound(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return classify_quality(docs).where("sound").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal text, also where ids are NULL or repeat."""
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("__id"), F.col("text_sha256").alias("__of"))
    content = F.sha2(F.translate(F.coalesce("text", F.lit("")), BLANKS, ""), 256)
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__content") == F.col("__of"))
    found = docs.withColumn("__content", content).join(kept, same, "left_semi")
    return found.dropDuplicates(["doc_id", "__content"]).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id.

    Rows equal in id and text count as one document here; the stage before leaves none.
    """
    rows = _with_rows(docs)
    kept = near_duplicates(rows, "__row").where("doc_id = component_id").select(F.col("doc_id").alias("__kept"))
    return rows.join(kept, F.col("__row") == F.col("__kept"), "left_semi").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in mixed order: any stretch of a written file holds the sources at their weights."""
    rows = _with_rows(docs)
    places = mix_sources(rows, id_col="__row").select(F.col("doc_id").alias("__of"), "position").dropDuplicates(["__of"])
    placed = rows.join(places.withColumnRenamed("position", "__position"), F.col("__row") == F.col("__of"))
    return placed.repartitionByRange("__position").sortWithinPartitions("__position").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed as little-endian unsigned 32-bit integers.

    Sorting by ``place`` gives the order in which the files of ``docs`` were written, the mixed one.
    """
    to_ids, _ = column_functions(spark, tokenizer_path())
    place = F.struct(
        F.regexp_extract(F.input_file_name(), r"part-(\d+)[^/]*$", 1).try_cast("int").alias("file"),
        F.input_file_block_start().alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    placed = docs.select("doc_id", "lang", "source", "text", place.alias("place"))
    ids = placed.select("doc_id", "lang", "source", to_ids("text").alias("token_ids"), "place")
    return ids.withColumn("n_tokens", F.floor(F.octet_length("token_ids") / 4))


STAGES = [
    ("quality classifier", keep_sound),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources", mix),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.lower().replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
