"""How orders move through the shop over time: the validity interval of every state, the
time spent in each work queue, and the time from order to finished work.

The change feed says which states an order went through; the log of its messages says when
the till recorded them.  A till's clock may run behind, so a version can seem older than the
one before it.  Windows run per order, whose versions are few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tumbler.functions.calendar import canonical_grain, period_key
from tumbler.functions.dates import DateLike, filter_range
from tumbler.functions.stats import median_and_p90
from tumbler.operators.common import (ACTIVE_STATUSES, AWAITING_DELIVERY, AWAITING_PICKUP,
                                      COMPLETED)


def _seconds(start: str, end: str) -> Column:
    """Whole seconds between two wall-clock times."""
    return (F.col(end) - F.col(start)).cast("interval second").cast("long")


def timed_versions(changes: DataFrame, messages: DataFrame) -> DataFrame:
    """Every version of every order once, with ``recorded_at``: the earliest time at which a
    message says the till made it (NULL if none does)."""
    recorded = (messages.where(F.col("changed_at").isNotNull()).groupBy("order_id", "version")
                .agg(F.min("changed_at").alias("recorded_at")))
    return (changes.dropDuplicates(["order_id", "version"])
            .join(recorded, ["order_id", "version"], "left"))


def order_history(changes: DataFrame, messages: DataFrame) -> DataFrame:
    """Every version of an order with the interval in which it was valid.

    A version begins when it was recorded, but not before the order was created or an earlier
    version was recorded, so that an order's intervals neither overlap nor leave gaps.
    ``valid_to`` is excluded and NULL for the current version.
    """
    by_version = Window.partitionBy("order_id").orderBy("version")
    so_far = by_version.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    begun = timed_versions(changes, messages).withColumn("valid_from", F.greatest(
        F.first("created_at").over(so_far), F.max("recorded_at").over(so_far)))
    return begun.select(
        *changes.columns, "valid_from", F.lead("valid_from").over(by_version).alias("valid_to"),
        F.lead("version").over(by_version).isNull().alias("is_current"))


def queue_stays(changes: DataFrame, messages: DataFrame, grain: str | None = None) -> DataFrame:
    """Each unbroken stay of an order in a work queue: the ``period`` of the order's creation,
    ``queue``, ``state`` and ``wait`` in seconds.

    ``state`` is ``open`` without a later version, ``measured`` if both ends have a time and are in
    order, else ``unmeasured``; only measured stays have a ``wait``.
    """
    by_version = Window.partitionBy("order_id").orderBy("version")
    status = F.col("execution_status")
    entered = (timed_versions(changes, messages)
               .withColumn("before", F.lag(F.struct("execution_status")).over(by_version))
               .where(F.col("before").isNull()
                      | ~F.col("before.execution_status").eqNullSafe(status)))
    left = entered.select(
        period_key("created_at", canonical_grain(grain)).alias("period"), status.alias("queue"),
        "recorded_at", F.lead("recorded_at").over(by_version).alias("left_at"),
        F.lead("version").over(by_version).isNull().alias("is_open"))
    state = (F.when(F.col("is_open"), "open")
             .when(F.col("left_at") >= F.col("recorded_at"), "measured").otherwise("unmeasured"))
    return (left.where(F.col("queue").isin(*ACTIVE_STATUSES)).withColumn("state", state)
            .select("period", "queue", "state", F.when(
                F.col("state") == "measured", _seconds("recorded_at", "left_at")).alias("wait")))


def queue_wait_times(changes: DataFrame, messages: DataFrame, grain: str | None = None) -> DataFrame:
    """Per period and work queue: open, measured and unmeasured stays, with the exact median
    and 90th percentile of the measured waits in seconds."""
    per_state = median_and_p90(queue_stays(changes, messages, grain),
                               ["period", "queue", "state"], "wait")

    def stays(state: str) -> Column:
        return F.sum(F.when(F.col("state") == state, F.col("n")).otherwise(0)).alias(f"{state}_stays")

    return per_state.groupBy("period", "queue").agg(
        stays("open"), stays("measured"), stays("unmeasured"),
        F.max("median").alias("median_seconds"), F.max("p90").alias("p90_seconds"))


def turnaround_times(orders: DataFrame, grain: str | None = None, start: DateLike = None,
                     end: DateLike = None) -> DataFrame:
    """Per period of creation: orders whose work is finished, with the exact median and 90th
    percentile of the seconds from creation to completion.  Orders without either time, or
    completed before they were created, don't count."""
    finished = filter_range(orders, "created_at", start, end).where(
        F.col("execution_status").isin(AWAITING_DELIVERY, AWAITING_PICKUP, COMPLETED)
        & (F.col("completed_at") >= F.col("created_at")))
    seconds = finished.select(period_key("created_at", canonical_grain(grain)).alias("period"),
                              _seconds("created_at", "completed_at").alias("seconds"))
    return median_and_p90(seconds, ["period"], "seconds").select(
        "period", F.col("n").alias("order_count"), F.col("median").alias("median_seconds"),
        F.col("p90").alias("p90_seconds"))


# ----------------------------------------------------------------------------------
# Reference SQL (DuckDB) at the defaults (month grain, no date range).

_TIMED_VERSIONS_SQL = """
timed AS (
  SELECT c.*, m.recorded_at
  FROM (SELECT DISTINCT * FROM order_changes) c
  LEFT JOIN (SELECT order_id, version, MIN(changed_at) AS recorded_at FROM feed_messages
             GROUP BY order_id, version) m
    ON m.order_id = c.order_id AND m.version = c.version)"""

ORDER_HISTORY_SQL = f"""
WITH {_TIMED_VERSIONS_SQL},
begun AS (
  SELECT *, GREATEST(FIRST_VALUE(created_at) OVER (PARTITION BY order_id ORDER BY version),
                     MAX(recorded_at) OVER (PARTITION BY order_id ORDER BY version)) AS valid_from
  FROM timed)
SELECT order_id, customer_id, total_amount, execution_status, payment_status, created_at,
       pickup_datetime, completed_at, paid_at, version, valid_from,
       LEAD(valid_from) OVER (PARTITION BY order_id ORDER BY version) AS valid_to,
       version = MAX(version) OVER (PARTITION BY order_id) AS is_current
FROM begun
"""

QUEUE_WAIT_TIMES_SQL = f"""
WITH {_TIMED_VERSIONS_SQL},
numbered AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY version)
            - ROW_NUMBER() OVER (PARTITION BY order_id, execution_status ORDER BY version) AS run
  FROM timed),
runs AS (
  SELECT order_id, execution_status AS queue, MIN(version) AS first_version,
         MAX(version) AS last_version
  FROM numbered GROUP BY order_id, execution_status, run),
stays AS (
  SELECT r.queue, strftime(a.created_at, '%Y-%m') AS period, a.recorded_at AS since,
         (SELECT MIN(version) FROM timed t
          WHERE t.order_id = r.order_id AND t.version > r.last_version) AS next_version, r.order_id
  FROM runs r JOIN timed a ON a.order_id = r.order_id AND a.version = r.first_version
  WHERE r.queue IN ('EM_EXECUCAO', 'AGUARDANDO_ENTREGA', 'AGUARDANDO_RETIRADA')),
waits AS (
  SELECT s.*, CASE WHEN n.recorded_at >= s.since
                   THEN CAST(FLOOR(epoch(n.recorded_at) - epoch(s.since)) AS BIGINT) END AS wait
  FROM stays s LEFT JOIN timed n ON n.order_id = s.order_id AND n.version = s.next_version)
SELECT period, queue, COUNT(*) FILTER (next_version IS NULL) AS open_stays,
       COUNT(wait) AS measured_stays,
       COUNT(*) FILTER (next_version IS NOT NULL AND wait IS NULL) AS unmeasured_stays,
       MEDIAN(wait) AS median_seconds,
       LIST_SORT(LIST(wait) FILTER (wait IS NOT NULL))[(9 * COUNT(wait) + 9) // 10] AS p90_seconds
FROM waits GROUP BY period, queue
"""

TURNAROUND_TIMES_SQL = """
WITH t AS (
  SELECT strftime(created_at, '%Y-%m') AS period,
         CAST(FLOOR(epoch(completed_at) - epoch(created_at)) AS BIGINT) AS seconds
  FROM pos_orders
  WHERE execution_status IN ('AGUARDANDO_ENTREGA', 'AGUARDANDO_RETIRADA', 'CONCLUIDO')
    AND completed_at >= created_at)
SELECT period, COUNT(*) AS order_count, MEDIAN(seconds) AS median_seconds,
       LIST_SORT(LIST(seconds))[(9 * COUNT(*) + 9) // 10] AS p90_seconds
FROM t GROUP BY period
"""
