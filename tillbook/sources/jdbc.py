"""Reading model tables from the operational relational database in parallel key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.model import SPECS, TableSpec


def key_bounds(spark: SparkSession, url: str, spec: TableSpec, properties: dict[str, str]) -> tuple[int, int] | None:
    """Smallest and largest value of the table's first key column, asked of the database."""
    key = spec.key[0]
    probe = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {spec.name}) bounds"
    row = spark.read.jdbc(url, probe, properties=properties).first()
    return None if row is None or row["lo"] is None else (int(row["lo"]), int(row["hi"]))


def read_jdbc(
    spark: SparkSession,
    url: str,
    spec: TableSpec | str,
    partitions: int,
    properties: dict[str, str] | None = None,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Read one model table over JDBC, split into ``partitions`` ranges of its first key column.

    Each range is fetched by its own task with its own connection; the ranges cover
    the whole table (rows outside ``bounds`` fall into the first or last range), so no
    row is lost when the bounds are stale. Columns are typed as the model declares.
    """
    spec = SPECS[spec] if isinstance(spec, str) else spec
    properties = dict(properties or {})
    bounds = bounds or key_bounds(spark, url, spec, properties)
    if bounds is None:
        df = spark.read.jdbc(url, spec.name, properties=properties)
    else:
        lo, hi = bounds
        df = spark.read.jdbc(
            url,
            spec.name,
            column=spec.key[0],
            lowerBound=lo,
            upperBound=hi + 1,
            numPartitions=max(1, partitions),
            properties=properties,
        )
    stored = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(stored[name.lower()]).cast(dtype).alias(name) for name, dtype in spec.columns])


def read_model_jdbc(spark: SparkSession, url: str, partitions: int, properties: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """All twelve model tables from the database, each split by key ranges."""
    return {name: read_jdbc(spark, url, spec, partitions, properties) for name, spec in SPECS.items()}
