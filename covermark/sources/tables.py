"""Reading the source tables.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Jobs select the
columns they need right after the read, so the scan's ``ReadSchema`` holds
only those and filters reach the Parquet reader as ``PushedFilters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "timezones",
    "policies",
    "policy_versions",
    "policy_version_premiums",
    "premium_activities",
    "daily_earned_premium",
    "claims",
    "involved_vehicles",
    "claim_items",
    "reserve_changes",
    "adjuster_fees",
    "subrogation_logs",
    "payment_transactions",
    "old_endorsement_report",
    "home_loss_report",
    "pet_loss_report",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name`` under ``root``, optionally keeping only ``columns``.

    The files are listed anew on every call, so a long session sees files that arrive later.
    """
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


class Tables:
    """Lazy access to the tables under one root: ``Tables(spark, root).policies``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
