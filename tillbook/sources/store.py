"""Versioned folders of tables, replaced without deleting anything.

A curated location holds one folder per load, ``v-<time>-<id>``, each with one table
per model table and a one-row ``_complete`` marker table written last. Readers use
the newest version that has its marker, so a stopped run leaves no visible partial
state, a rerun writes a new version, and replacing the model never removes files
(earlier versions stay until an operator archives them).
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "_complete"


def is_missing(error: AnalysisException) -> bool:
    return error.getCondition() == "PATH_NOT_FOUND"


def read_if_present(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The table at ``path``, or None when nothing is there; other read failures raise."""
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as error:
        if is_missing(error):
            return None
        raise


class VersionedStore:
    """Tables under ``root`` in complete versions; see the module notes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def new_version(self) -> str:
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{self.root}/v-{stamp}-{uuid.uuid4().hex[:8]}"

    def mark_complete(self, version: str, note: str = "") -> None:
        marker = self.spark.range(1).select(
            F.lit(version.rsplit("/", 1)[-1]).alias("version"),
            F.current_timestamp().alias("completed_at"),
            F.lit(note).alias("note"),
        )
        marker.coalesce(1).write.mode("errorifexists").parquet(f"{version}/{MARKER}")

    def current(self) -> str | None:
        """Path of the newest complete version, or None."""
        markers = read_if_present(self.spark, f"{self.root}/v-*/{MARKER}")
        if markers is None:
            return None
        newest = markers.agg(F.max("version")).first()[0]
        return f"{self.root}/{newest}" if newest else None

    def table(self, name: str, version: str | None = None) -> DataFrame | None:
        version = version or self.current()
        return None if version is None else read_if_present(self.spark, f"{version}/{name}")
