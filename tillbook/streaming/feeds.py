"""Streaming jobs over arriving table files: exactly-once delivery, alerts and running totals.

Sources are Parquet files landing in a folder, read under the declared schema. Each job
keeps its progress and state in a checkpoint folder, so a restarted job resumes where it
stopped without repeating output or counting a row twice.

No job drops late rows, so de-duplication and join state is kept for every key (no
watermark eviction). It lies in RocksDB on the executors' disks, not in their heap, and each
batch adds only its changes to the checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.measures import month_start, net_amount, round_money
from tillbook.model import SPECS
from tillbook.sources.raw import task_count
from tillbook.sources.store import VersionedStore


_STATE = "spark.sql.streaming.stateStore"
STATE_ON_DISK = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
}


# Stored bytes for each part of a query's state; every part has files of its own.
STATE_BYTES = 16 << 20


@contextmanager
def _settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Queries started within have the settings ``values``; the session's own stay as they were."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def state_on_disk(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries started within keep their state on disk."""
    return _settings(spark, STATE_ON_DISK)


def state_for(*tables: DataFrame) -> AbstractContextManager[None]:
    """Queries started within divide their state so that no task's share grows with the stored ``tables``.

    A query that was started before keeps the division it has.
    """
    spark, name = tables[0].sparkSession, "spark.sql.shuffle.partitions"
    parts = max(int(spark.conf.get(name)), *task_count(*tables, task_bytes=STATE_BYTES), 1)
    return _settings(spark, {name: str(parts)})


def table_stream(spark: SparkSession, path: str, table: str, max_files: int | None = None) -> DataFrame:
    """A stream of the rows of ``table`` from the Parquet files arriving at ``path``.

    ``path`` is the table's own folder, or its file if it is stored as one; ``max_files``
    bounds the files per micro-batch.
    """
    reader = spark.readStream.schema(SPECS[table].schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # Given as a pattern (of one name), a path may be a file as well as a folder.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}{{{path[-1]}}}")


def start_delivery(df: DataFrame, sink: str, checkpoint: str, once: bool, *folders: str) -> StreamingQuery:
    """Append the rows of ``df`` to ``sink``, each batch once, in one folder per value of the columns ``folders``."""
    writer = df.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    with state_on_disk(df.sparkSession):
        return writer.partitionBy(*folders).outputMode("append").start()


def deliver_lines_once(lines: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append each order line to ``sink`` the first time its ``line_id`` is seen.

    Delivered ids live in the query's state, and the file sink commits each
    micro-batch in its own log, so the sink never holds a line twice, also across
    restarts.
    """
    return start_delivery(lines.dropDuplicates(["line_id"]), sink, checkpoint, once)


def low_stock_alerts(inventory: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """One alert per distinct stock row strictly below its minimum, raised when the row arrives."""
    low = inventory.filter(F.col("on_hand") < F.col("min_stock")).select("product_id", "store_id", "on_hand", "min_stock")
    return start_delivery(low.dropDuplicates(), sink, checkpoint, once)


def completed_sales_lines(orders: DataFrame, lines: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Join arriving completed orders with their arriving lines, each row counted once.

    A line may arrive before or long after its order; both sides stay in state, so
    every pair is produced exactly once whatever the arrival order. Rows of equal keys are
    copies, so that only keys are remembered to know them.
    """
    done = orders.filter(F.col("status") == "completed").dropDuplicates(["order_id"])
    joined = done.select("order_id", "order_date").join(lines.dropDuplicates(["order_id", "line_id"]), "order_id")
    return start_delivery(joined.select(*SALES_LINE_SCHEMA.names), sink, checkpoint, once)


# Rows of the joined sales-lines sink written by ``completed_sales_lines``.
SALES_LINE_SCHEMA = T.StructType(
    [SPECS["sales_orders"].schema["order_id"], SPECS["sales_orders"].schema["order_date"]]
    + [f for f in SPECS["order_lines"].schema.fields if f.name != "order_id"]
)


def sales_line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The joined sales lines as they are committed to ``folder``."""
    return spark.readStream.schema(SALES_LINE_SCHEMA).parquet(folder)


def _publish_totals(totals_root: str):
    def write(batch: DataFrame, epoch: int) -> None:
        store = VersionedStore(batch.sparkSession, totals_root)
        version = store.new_version()
        batch.repartition(1).write.mode("errorifexists").parquet(f"{version}/totals")
        store.mark_complete(version, f"epoch {epoch}")

    return write


def _start_totals(totals: DataFrame, totals_root: str, checkpoint: str, once: bool) -> StreamingQuery:
    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(_publish_totals(totals_root))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    with state_on_disk(totals.sparkSession):
        return writer.start()


def monthly_net_totals(sales: DataFrame, totals_root: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep exact net revenue per order month of the joined sales lines, publishing all months each batch."""
    totals = (
        sales.filter(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month"))
        .agg(F.sum(net_amount()).alias("net"))
    )
    return _start_totals(totals, totals_root, checkpoint, once)


def daily_refund_totals(refunds: DataFrame, totals_root: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep refund count and exact amount per refund day, each exact repeated row counted once."""
    totals = refunds.dropDuplicates().groupBy("refund_date").agg(
        F.count("*").alias("refunds"), F.sum("amount").alias("amount")
    )
    return _start_totals(totals, totals_root, checkpoint, once)


def latest_totals(spark: SparkSession, totals_root: str) -> DataFrame | None:
    """The totals published by the newest complete batch, or None before the first."""
    return VersionedStore(spark, totals_root).table("totals")


def monthly_net_revenue(spark: SparkSession, totals_root: str) -> DataFrame:
    totals = latest_totals(spark, totals_root)
    return totals.select("month", round_money("net").alias("net_revenue")).orderBy("month")


def daily_refunds(spark: SparkSession, totals_root: str) -> DataFrame:
    totals = latest_totals(spark, totals_root)
    return totals.select("refund_date", "refunds", round_money("amount").alias("refunded")).orderBy("refund_date")


def wait_for(queries: Iterable[StreamingQuery]) -> None:
    """Block until each query stops, raising the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


# Plain-SQL statements of the final results once every row has arrived.

STREAM_DEDUPE_ORDER_LINES_SQL = "SELECT DISTINCT * FROM order_lines"

STREAM_LOW_STOCK_ALERTS_SQL = (
    "SELECT DISTINCT product_id, store_id, on_hand, min_stock FROM inventory WHERE on_hand < min_stock"
)

STREAM_REFUNDS_BY_DAY_SQL = (
    "SELECT refund_date, CAST(count(*) AS BIGINT) AS refunds, CAST(round(sum(amount), 2) AS DECIMAL(18,2)) AS refunded "
    "FROM (SELECT DISTINCT * FROM refunds) r GROUP BY refund_date ORDER BY refund_date"
)
