"""Reading the model's tables.

``load_table`` scans one table under its declared schema; ``read_model`` returns the
twelve tables of a folder as lazy DataFrames keyed by table name.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.model import SPECS, TABLES, TableSpec


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it under another type."""


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def _readable_as(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    if isinstance(declared, T.DecimalType) and isinstance(stored, T.DecimalType):
        # A narrower decimal widens losslessly into the declared one.
        return stored.scale <= declared.scale and stored.precision - stored.scale <= declared.precision - declared.scale
    if isinstance(declared, T.LongType):
        return isinstance(stored, (T.IntegerType, T.ShortType, T.ByteType))
    if isinstance(declared, T.IntegerType):
        return isinstance(stored, (T.ShortType, T.ByteType))
    return False


def load_table(
    spark: SparkSession,
    spec: TableSpec | str,
    path: str,
    fmt: str = "parquet",
    raw: bool = False,
    optional: Collection[str] = (),
) -> DataFrame:
    """Scan one table under its declared schema.

    Every stored row is returned unchanged: repeats, nulls and out-of-range values are
    kept. A missing column, or one whose stored type cannot be read as declared, fails
    instead of yielding nulls, unless it is named in ``optional`` and then left out;
    columns outside the model are dropped. With ``raw=True``
    the file's own columns are returned as stored, for checks that look at values the
    declared types cannot hold.
    """
    spec = SPECS[spec] if isinstance(spec, str) else spec
    if fmt == "csv":
        reader = spark.read.option("header", True).option("mode", "FAILFAST")
        if raw:
            return reader.csv(path)
        # A schema is applied by position, so it follows the file's own header.
        header, declared = reader.csv(path).columns, dict(spec.columns)
        missing = [name for name in spec.column_names if name not in header and name not in optional]
        if missing:
            raise SchemaMismatch("; ".join(f"{spec.name}.{name} is missing" for name in missing))
        stored = T.StructType([T.StructField(name, declared.get(name, T.StringType())) for name in header])
        rows = reader.schema(stored).option("enforceSchema", False).csv(path)
        return rows.select(*[name for name in spec.column_names if name in header])
    df = spark.read.format(fmt).load(path)
    if raw:
        return df
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, declared in spec.columns:
        if name not in stored and name in optional:
            continue
        if name not in stored:
            problems.append(f"{spec.name}.{name} is missing")
        elif not _readable_as(stored[name], declared):
            problems.append(f"{spec.name}.{name} is stored as {stored[name].simpleString()}, declared {declared.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*[F.col(n).cast(t).alias(n) if stored[n] != t else F.col(n) for n, t in spec.columns if n in stored])


class ModelTables(Mapping):
    """The model tables under one folder, each opened and schema-checked on first use.

    A job touching three tables pays for three footer reads, not twelve.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", names=None):
        self._spark, self._root, self._fmt = spark, root, fmt
        self._names = [s.name for s in TABLES if names is None or s.name in names]
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._opened:
            self._opened[name] = load_table(self._spark, name, table_path(self._root, name, self._fmt), self._fmt)
        return self._opened[name]

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def read_model(spark: SparkSession, root: str, fmt: str = "parquet", names=None) -> Mapping[str, DataFrame]:
    """All model tables stored under ``root`` as ``{name}.{fmt}``, opened when first used."""
    return ModelTables(spark, root, fmt, names)


# Stored bytes for each task that sorts or groups a table: about half a million order lines.
TASK_BYTES = 4 << 20


def stored_bytes(df: DataFrame) -> int:
    """Size of the files behind ``df``; rows that lie in none count nothing."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    nodes = [leaves.apply(i) for i in range(leaves.size())]
    # Only for files is this a size; for checkpoints it is a guess, often far too high.
    return sum(int(node.stats().sizeInBytes()) for node in nodes if node.nodeName() == "LogicalRelation")


def task_count(*tables: DataFrame, task_bytes: int | None = None) -> tuple[int, ...]:
    """How many partitions to ask of ``repartition`` so that a task's memory does not grow with ``tables``.

    Empty while one partition per core is enough; Spark then chooses. Tables that are joined by the
    same key need the same number, that of the largest.
    """
    tasks = -(-max(stored_bytes(df) for df in tables) // (task_bytes or TASK_BYTES))
    return (tasks,) if tasks > tables[0].sparkSession.sparkContext.defaultParallelism else ()


def distinct_rows(df: DataFrame, *cluster_by: str) -> DataFrame:
    """Exact repeated rows counted once.

    When ``cluster_by`` names the key a later join or aggregation uses, the rows are
    shuffled once on it and the de-duplication reuses that partitioning, instead of a
    shuffle on every column followed by a second one on the key.
    """
    if cluster_by:
        df = df.repartition(*cluster_by)
    return df.distinct()


class PreparedTables(Mapping):
    """Model tables where some are already de-duplicated and bucketed by a key.

    Jobs that read the same large tables many times (publishing a group of
    indicators) prepare them once; operators then use them as they are, and joins on
    the bucket key between prepared tables need no shuffle.
    """

    def __init__(self, base: Mapping[str, DataFrame], prepared: dict[str, tuple[DataFrame, tuple[str, ...], str]]):
        self._base = base
        self._prepared = prepared

    def __getitem__(self, name: str) -> DataFrame:
        return self._prepared[name][0] if name in self._prepared else self._base[name]

    def __iter__(self):
        return iter(self._base)

    def __len__(self) -> int:
        return len(self._base)

    def forget(self) -> None:
        """Take the prepared copies out of the catalog; their files stay."""
        for df, _, table_name in self._prepared.values():
            df.sparkSession.sql(f"DROP TABLE IF EXISTS {table_name}")

    def prepared_by(self, name: str) -> tuple[str, ...] | None:
        return self._prepared[name][1] if name in self._prepared else None


# Facts whose rows with equal keys are always exact copies, so the key alone tells repeats.
REPEATED_AS_COPIES = ("sales_orders", "order_lines")


def _joined_facts(t: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Orders and their lines, as far as ``t`` has them."""
    found = []
    for name in REPEATED_AS_COPIES:
        try:
            found.append(t[name])
        except (KeyError, AnalysisException, SchemaMismatch):  # a job may do without the other one
            continue
    return found


def distinct_table(
    t: Mapping[str, DataFrame], name: str, *cluster_by: str, where: Column | None = None
) -> DataFrame:
    """Distinct rows of table ``name`` that satisfy ``where``, clustered by ``cluster_by`` when given.

    Orders and order lines are compared by key only. Columns that a job does not use are
    then neither read nor shuffled. A table that ``t`` already holds de-duplicated and
    bucketed by the same key is used as it is.
    """
    rows = t[name] if where is None else t[name].filter(where)
    prepared = t.prepared_by(name) if isinstance(t, PreparedTables) else None
    if prepared is not None and (not cluster_by or tuple(cluster_by) == prepared):
        return rows
    if name in REPEATED_AS_COPIES:
        # Numbering copies sorts the rows once, in the order that a join on ``cluster_by`` needs.
        # Grouping them would hold each row in two hash tables, at several times its size.
        key = list(dict.fromkeys([*cluster_by, *SPECS[name].key]))
        copies = Window.partitionBy(*key).orderBy(*key)
        rows = rows.repartition(*task_count(rows, *(_joined_facts(t) if cluster_by else ())), *(cluster_by or key))
        return rows.withColumn("_copy", F.row_number().over(copies)).filter("_copy = 1").drop("_copy")
    return distinct_rows(rows, *cluster_by)


def bucket_by_key(
    spark: SparkSession, t: Mapping[str, DataFrame], folder: str, names_and_keys: dict[str, tuple[str, ...]], buckets: int | None = None
) -> PreparedTables:
    """Write the distinct rows of each named table once, bucketed and sorted by its key, under ``folder``.

    The copies are registered as session tables (their files stay in ``folder``) and
    returned in a ``PreparedTables`` mapping.
    """
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    prepared = {}
    for name, keys in names_and_keys.items():
        table_name = f"prepared_{name}_{uuid.uuid4().hex[:12]}"
        (
            t[name].repartition(n, *keys).distinct()
            .write.bucketBy(n, *keys).sortBy(*keys)
            .option("path", f"{folder.rstrip('/')}/{name}")
            .saveAsTable(table_name)
        )
        prepared[name] = (spark.table(table_name), tuple(keys), table_name)
    return PreparedTables(t, prepared)
