"""Change feed of order states -> current order state, live work queues and queue counts.

Every message is a full state of one order with an increasing ``version``.  Messages may be
redelivered (identical copies) or arrive late (after a higher version).  A streaming aggregation
holds each order's row with the highest version in Spark's own state, so the result depends
neither on batching, arrival order nor restarts.

Each refresh appends the orders that it touched to the plain table ``orders``, updates the few that
are in work (``active``), and publishes the queues made from those.  Spark's checkpoint is the only
commit: readers follow the last batch that it lists, and a batch that runs again after a stop writes
beside its unfinished files.

The default trigger refreshes every 60 seconds (the shop-floor page's refresh rate);
``available_now=True`` processes what is there and stops, for scheduled runs.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tumbler.operators import operations
from tumbler.operators.common import ACTIVE_STATUSES, fixed_rows
from tumbler.session import state_on_disk
from tumbler.sources import schemas

STATE_COLUMNS = [f.name for f in schemas.ORDER_CHANGES.fields]


def latest_versions(changes: DataFrame) -> DataFrame:
    """One row per order: its row with the highest version.  Copies of a version are
    identical; should two rows still share a version, the greatest row wins, so the
    choice never depends on batching or arrival order."""
    cols = ["version", *[c for c in STATE_COLUMNS if c not in ("order_id", "version")]]
    return (changes.groupBy("order_id")
            .agg(F.max(F.struct(*cols)).alias("s"))
            .select("order_id", *[F.col(f"s.{c}").alias(c) for c in STATE_COLUMNS
                                  if c != "order_id"]))


def queue_counts(queues: DataFrame) -> DataFrame:
    """Orders per work queue, empty queues with zero."""
    counted = queues.groupBy("queue").agg(F.count(F.lit(1)).alias("order_count"))
    return (fixed_rows(queues, "queue", ACTIVE_STATUSES).join(counted, "queue", "left")
            .select("queue", F.coalesce("order_count", F.lit(0)).alias("order_count")))


class OrderFeed:
    """The tables that the feed keeps under ``out``: current orders, work queues and their counts."""

    def __init__(self, spark: SparkSession, out: str, customers: DataFrame):
        self.spark, self.out, self.customers = spark, out, customers

    def start(self, source: str, available_now: bool = False,
              max_files_per_trigger: int | None = None) -> StreamingQuery:
        """Stream the Parquet files of ``source`` (a folder or a path pattern) into the published tables.
        A later start with the same ``out`` carries on where the last one stopped."""
        reader = self.spark.readStream.schema(schemas.ORDER_CHANGES)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        writer = (latest_versions(reader.parquet(source)).writeStream.outputMode("update")
                  .foreachBatch(self.refresh).option("checkpointLocation", f"{self.out}/checkpoint"))
        trigger = {"availableNow": True} if available_now else {"processingTime": "60 seconds"}
        with state_on_disk(self.spark):
            return writer.trigger(**trigger).start()

    def refresh(self, touched: DataFrame, batch: int) -> None:
        """Publish the tables after ``touched`` orders, each at its highest version, have changed."""
        self._write(touched, "orders", batch)  # if a batch runs again, its rows are there twice and change nothing
        touched = self._read("orders", batch)
        active = touched.where(F.col("execution_status").isin(*ACTIVE_STATUSES))
        if batch:
            before = self._read("active", batch - 1)
            active = before.join(touched.select("order_id"), "order_id", "left_anti").unionByName(active)
        self._write(active, "active", batch)
        orders = self._read("active", batch).drop("version")
        self._write(operations.work_queues(orders, self.customers), "queues", batch)

    def _write(self, df: DataFrame, name: str, batch: int) -> None:
        df.write.parquet(f"{self.out}/{name}/batch={batch}/attempt={time.time_ns()}")

    def _read(self, name: str, batch: int) -> DataFrame:
        """A table as the last attempt at ``batch`` wrote it."""
        folder = f"{self.out}/{name}/batch={batch}"
        attempt = self.spark.read.format("binaryFile").load(folder).agg(F.max("attempt")).first()[0]
        return self.spark.read.parquet(f"{folder}/attempt={attempt}")

    def last_batch(self) -> int | None:
        """The last refresh that Spark has committed, or ``None`` before the first."""
        number = F.regexp_extract("path", r"(\d+)$", 1).cast("long")
        try:
            commits = self.spark.read.format("binaryFile").load(f"{self.out}/checkpoint/commits")
            return commits.agg(F.max(number)).first()[0]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def orders(self) -> DataFrame:
        """Every order at its highest version."""
        if self.last_batch() is None:
            return self.spark.createDataFrame([], schemas.ORDER_CHANGES)
        return latest_versions(self.spark.read.schema(schemas.ORDER_CHANGES).parquet(f"{self.out}/orders"))

    def queues(self) -> DataFrame:
        """The work queues as last published."""
        batch = self.last_batch()
        if batch is None:
            return operations.work_queues(self.orders().drop("version"), self.customers)
        return self._read("queues", batch)

    def counts(self) -> DataFrame:
        """The number of orders in each queue as last published, empty queues included."""
        return queue_counts(self.queues())


def run_order_feed(spark: SparkSession, source: str, customers: DataFrame, out: str,
                   max_files_per_trigger: int | None = None) -> OrderFeed:
    """Process everything now available under ``source`` and stop; a later run with the
    same ``out`` resumes from its checkpoint."""
    feed = OrderFeed(spark, out, customers)
    feed.start(source, available_now=True, max_files_per_trigger=max_files_per_trigger).awaitTermination()
    return feed


# ----------------------------------------------------------------------------------
# Reference SQL (DuckDB): the published tables after the whole feed has been applied.

LATEST_ORDER_STATE_SQL = """
SELECT order_id, customer_id, total_amount, execution_status, payment_status, created_at,
       pickup_datetime, completed_at, paid_at, version
FROM order_changes
QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY version DESC) = 1
"""

LIVE_WORK_QUEUES_SQL = f"""
WITH s AS ({LATEST_ORDER_STATE_SQL}),
q AS (
  SELECT o.execution_status AS queue, o.order_id, c.name AS customer_name,
         CASE WHEN o.execution_status = 'EM_EXECUCAO' THEN o.pickup_datetime
              ELSE o.completed_at END AS due_at
  FROM s o JOIN customers c ON c.customer_id = o.customer_id
  WHERE o.execution_status IN ('EM_EXECUCAO', 'AGUARDANDO_ENTREGA', 'AGUARDANDO_RETIRADA'))
SELECT queue, order_id, customer_name, due_at,
       CAST(ROW_NUMBER() OVER (PARTITION BY queue ORDER BY
         CASE WHEN queue = 'EM_EXECUCAO' THEN due_at END ASC NULLS FIRST,
         CASE WHEN queue <> 'EM_EXECUCAO' THEN due_at END DESC NULLS LAST,
         order_id) AS INTEGER) AS position
FROM q
"""

LIVE_QUEUE_COUNTS_SQL = f"""
WITH q AS ({LIVE_WORK_QUEUES_SQL}),
queues(queue) AS (VALUES ('EM_EXECUCAO'), ('AGUARDANDO_ENTREGA'), ('AGUARDANDO_RETIRADA'))
SELECT z.queue, CAST(COUNT(q.order_id) AS BIGINT) AS order_count
FROM queues z LEFT JOIN q ON q.queue = z.queue GROUP BY z.queue
"""
