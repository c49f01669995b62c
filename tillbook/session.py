"""Where jobs keep intermediate and published data.

Jobs that cut lineage or write their results use the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach. A session without one is refused.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _configured(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` when only the conf names it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _configured(spark)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder all executors share")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` inside the shared folder; never reused."""
    return f"{shared_folder(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def state_folder(spark: SparkSession, job: str, *sources: str) -> str:
    """The folder in which ``job`` keeps what it must find again, in later runs and sessions too.

    It belongs to the tables at the paths ``sources`` and to the time of their oldest file. A
    table that grows keeps its folder; one that was replaced gets a new one.
    """
    known = []
    for path in sources:
        files = spark.read.format("binaryFile").load(path).select("modificationTime")
        known.append(f"{path} {files.agg(F.min('modificationTime').cast('double')).first()[0]}")
    name = hashlib.sha256("\n".join(known).encode()).hexdigest()[:16]
    return f"{(_configured(spark) or shared_folder(spark)).rstrip('/')}/{job}-{name}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, with its lineage cut there."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)
