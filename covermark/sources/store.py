"""Writing tables as Parquet: reloads, appends, backups and versioned states.

Plain Parquet has no MERGE, UPDATE or DELETE, so table maintenance returns
the next state as a DataFrame and writes it under a fresh version directory.
A small log table next to the versions records each write; readers take the
newest logged version. A version is logged only after its data is fully
written, so a failed run leaves the previous state current, and rerunning a
job continues from the last logged state.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

LOG_SCHEMA = "version long, path string, watermark string, rows long, note string, written_at timestamp_ntz"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's checkpoint dir.

    On a cluster this must be set (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``) to a folder every executor can reach;
    without it the job stops rather than write to one machine's disk. Only a
    local-mode session without one gets a fresh local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    import tempfile

    local = tempfile.mkdtemp(prefix="covermark-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the work dir."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the work dir, so that it is computed once and a lost executor re-reads it."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def cast_to_schema(df: DataFrame, schema: Mapping[str, DataType] | StructType) -> DataFrame:
    """Select and cast ``df`` to ``schema`` by column name, as an insert by column list."""
    items = (
        [(f.name, f.dataType) for f in schema.fields]
        if isinstance(schema, StructType)
        else list(schema.items())
    )
    present = set(df.columns)
    return df.select(
        *[(F.col(c) if c in present else F.lit(None)).cast(t).alias(c) for c, t in items]
    )


def create_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty typed table at ``path`` when none exists; an existing table is left alone."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def reload_table(df: DataFrame, path: str) -> int:
    """Full refresh: ``df`` becomes the whole content of the versioned table at ``path``.

    The new content is written as the table's next version, so readers (see
    ``VersionedTable.read``) switch to it only once it is complete, and no
    earlier files are removed. Returns the version number.
    """
    return VersionedTable(df.sparkSession, path).commit(df, note="reload")


def append_rows(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Append ``df`` to the table at ``path``; existing files are never rewritten."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def backup_table(spark: SparkSession, df: DataFrame, dest: str) -> tuple[int, int]:
    """Copy ``df`` to ``dest`` and return (source rows, backup rows).

    Raises when the copy's rows are not those of ``df``, so a caller never proceeds on a bad copy.
    """
    df.write.mode("errorifexists").parquet(dest)
    return checked_copy(df, spark.read.parquet(dest), f"backup at {dest}")


def row_fingerprint(df: DataFrame) -> tuple[int, int]:
    """Number of rows, and a sum over hashes of all rows: equal for tables with the same rows in any order.

    Repeated rows count each time. One pass without a shuffle of rows.
    """
    row = F.xxhash64(*[F.struct(F.col(f"`{c}`").isNull(), F.col(f"`{c}`")) for c in sorted(df.columns)])
    count, total = df.agg(F.count(F.lit(1)), F.sum(row.cast("decimal(20,0)"))).first()
    return count, int(total or 0)


def checked_copy(source: DataFrame, copy: DataFrame, name: str = "copy") -> tuple[int, int]:
    """Row counts of ``source`` and ``copy``; raises when the two don't hold the same rows."""
    (source_rows, source_sum), (copy_rows, copy_sum) = row_fingerprint(source), row_fingerprint(copy.select(source.columns))
    if source_rows != copy_rows:
        raise RuntimeError(f"{name} has {copy_rows} rows, source has {source_rows}")
    if source_sum != copy_sum:
        raise RuntimeError(f"{name} has as many rows as its source, but not the same ones")
    return source_rows, copy_rows


class VersionedTable:
    """A table whose states are written as numbered versions with a log.

    ``<root>/state/version=<n>-<attempt>/`` holds state ``n``; ``<root>/log/``
    holds one row per committed version with its folder. Every write goes
    to a fresh folder and the log row comes last, so a failed attempt leaves
    nothing that readers see and nothing that a retry must remove.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.root}/log"

    def _new_state_path(self, version: int) -> str:
        return f"{self.root}/state/version={version}-{uuid.uuid4().hex[:12]}"

    def log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException:
            return None

    def current_version(self) -> int | None:
        log = self.log()
        if log is None:
            return None
        return log.agg(F.max("version")).first()[0]

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self, schema: StructType | None = None) -> DataFrame:
        entry = self.last_log_entry()
        if entry is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(entry.path)

    def last_log_entry(self):
        log = self.log()
        if log is None:
            return None
        return log.orderBy(F.col("version").desc()).first()

    def commit(self, df: DataFrame, watermark: str | None = None, note: str = "") -> int:
        """Write ``df`` as the next version and log it; returns the version number."""
        current = self.current_version()
        version = 0 if current is None else current + 1
        path = self._new_state_path(version)
        df.write.parquet(path)
        rows = self.spark.read.parquet(path).count()
        entry = self.spark.createDataFrame(
            [(version, path, watermark, rows, note, _dt.datetime.now().replace(microsecond=0))],
            LOG_SCHEMA,
        )
        entry.coalesce(1).write.mode("append").parquet(self.log_path)
        return version

    def ensure(self, schema: StructType) -> None:
        """Create version 0 as an empty table with ``schema`` when none exists."""
        if not self.exists():
            self.commit(self.spark.createDataFrame([], schema), None, "created")

