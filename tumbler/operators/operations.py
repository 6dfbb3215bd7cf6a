"""Shop floor: the three work queues, open orders and work in progress.

None of these takes a date range; they describe the orders' current state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tumbler.functions.dates import DateLike, day_column
from tumbler.functions.ranking import rank_rows
from tumbler.operators.billing import with_balances
from tumbler.operators.common import (ACTIVE_STATUSES, COMPLETED, IN_PROGRESS, PAID,
                                      customer_names, filter_orders, fixed_rows)


def _queue_rows(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return (orders.where(F.col("execution_status").isin(*ACTIVE_STATUSES))
            .join(customer_names(customers), "customer_id", "inner")
            .select(F.col("execution_status").alias("queue"), "order_id", "customer_name",
                    F.when(F.col("execution_status") == IN_PROGRESS, F.col("pickup_datetime"))
                    .otherwise(F.col("completed_at")).alias("due_at")))


def work_queues(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Open orders of registered customers in the queue of their status.  Orders in
    progress are worked by promised pickup, earliest first (no date first); orders
    waiting for delivery or pickup by completion, latest first (no date last); ties by
    ``order_id``.  ``position`` numbers each queue from 1."""
    rows = _queue_rows(orders, customers)
    in_progress = F.col("queue") == IN_PROGRESS
    ranked = rank_rows(rows, [F.when(in_progress, F.col("due_at")).asc_nulls_first(),
                              F.when(~in_progress, F.col("due_at")).desc_nulls_last(),
                              F.col("order_id").asc()], partition_by=["queue"])
    return ranked.select("queue", "order_id", "customer_name", "due_at",
                         F.col("position").cast("int").alias("position"))


def queue_counts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders per work queue, the three queues always present (0 when empty)."""
    counts = _queue_rows(orders, customers).groupBy("queue").agg(
        F.count(F.lit(1)).alias("order_count"))
    queues = fixed_rows(orders, "queue", ACTIVE_STATUSES)
    return (queues.join(counts, "queue", "left")
            .select("queue", F.coalesce("order_count", F.lit(0)).alias("order_count")))


def overdue_orders(orders: DataFrame, customers: DataFrame, as_of: DateLike | Column) -> DataFrame:
    """Orders in a work queue whose promised pickup was on a day before ``as_of``, with the
    customer to call, longest overdue first.  Statuses are today's, whatever ``as_of`` is;
    an order without a promised pickup is never overdue."""
    day = day_column(as_of)
    promised = F.to_date("pickup_datetime")
    late = (orders.where(F.col("execution_status").isin(*ACTIVE_STATUSES) & (promised < day))
            .join(customers.select("customer_id", F.col("name").alias("customer_name"), "phone"),
                  "customer_id")
            .select("order_id", "customer_name", "phone", "execution_status", "pickup_datetime",
                    "total_amount", F.datediff(day, promised).alias("days_late")))
    return rank_rows(late, [F.col("pickup_datetime").asc(), F.col("order_id").asc()])


def open_orders(orders: DataFrame, customers: DataFrame, customer_id=None) -> DataFrame:
    """Every order of a registered customer not yet completed (cancelled and unknown
    statuses included), by promised pickup then creation, NULLs first."""
    sel = filter_orders(orders, customer_id=customer_id, exclude_execution=[COMPLETED])
    rows = sel.join(customer_names(customers), "customer_id", "inner").select(
        "order_id", "customer_name", "execution_status", "payment_status", "pickup_datetime",
        "total_amount", "created_at")
    ranked = rank_rows(rows, [F.col("pickup_datetime").asc_nulls_first(),
                              F.col("created_at").asc_nulls_first(), F.col("order_id").asc()])
    return ranked.drop("created_at")


WIP_MEASURES = ("total_count", "total_value", "paid_count", "paid_value",
                "unpaid_count", "unpaid_value")


def _wip_measures():
    paid = F.coalesce(F.col("payment_status") == PAID, F.lit(False))
    zero = F.lit(0)
    return [
        F.count(F.lit(1)).alias("total_count"),
        F.coalesce(F.sum("total_amount"), zero).alias("total_value"),
        F.count_if(paid).alias("paid_count"),
        F.coalesce(F.sum(F.when(paid, F.col("total_amount"))), zero).alias("paid_value"),
        F.count_if(~paid).alias("unpaid_count"),
        F.coalesce(F.sum(F.when(~paid, F.col("remaining_balance"))), zero).alias("unpaid_value"),
    ]


def _active(orders: DataFrame, customer_id) -> DataFrame:
    return filter_orders(orders, customer_id=customer_id, execution=ACTIVE_STATUSES)


def wip_summary_of(balanced: DataFrame, customer_id=None) -> DataFrame:
    """Work in progress per active status from orders carrying their balances."""
    agg = _active(balanced, customer_id).groupBy("execution_status").agg(*_wip_measures())
    statuses = fixed_rows(balanced, "execution_status", ACTIVE_STATUSES)
    return statuses.join(agg, "execution_status", "left").select(
        "execution_status", *[F.coalesce(m, F.lit(0)).alias(m) for m in WIP_MEASURES])


def wip_totals_of(balanced: DataFrame, customer_id=None) -> DataFrame:
    return _active(balanced, customer_id).agg(*_wip_measures())


def _active_balanced(orders: DataFrame, payments: DataFrame, customer_id) -> DataFrame:
    sel = _active(orders.select("order_id", "customer_id", "total_amount", "execution_status",
                                "payment_status"), customer_id)
    return with_balances(sel, payments)


def wip_summary(orders: DataFrame, payments: DataFrame, customer_id=None) -> DataFrame:
    """Per active status (all three, zero-filled): counts and values of paid and unpaid
    orders; ``unpaid_value`` is what unpaid orders still owe."""
    return wip_summary_of(_active_balanced(orders, payments, customer_id))


def wip_totals(orders: DataFrame, payments: DataFrame, customer_id=None) -> DataFrame:
    """The work-in-progress measures over the three active statuses, as one row."""
    return wip_totals_of(_active_balanced(orders, payments, customer_id))


# ----------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the shop-floor reports.

WORK_QUEUES_SQL = """
WITH q AS (
  SELECT o.execution_status AS queue, o.order_id, c.name AS customer_name,
         CASE WHEN o.execution_status = 'EM_EXECUCAO' THEN o.pickup_datetime
              ELSE o.completed_at END AS due_at
  FROM pos_orders o JOIN customers c ON c.customer_id = o.customer_id
  WHERE o.execution_status IN ('EM_EXECUCAO', 'AGUARDANDO_ENTREGA', 'AGUARDANDO_RETIRADA'))
SELECT queue, order_id, customer_name, due_at,
       CAST(ROW_NUMBER() OVER (PARTITION BY queue ORDER BY
         CASE WHEN queue = 'EM_EXECUCAO' THEN due_at END ASC NULLS FIRST,
         CASE WHEN queue <> 'EM_EXECUCAO' THEN due_at END DESC NULLS LAST,
         order_id) AS INTEGER) AS position
FROM q
"""

QUEUE_COUNTS_SQL = """
WITH queues(queue) AS (VALUES ('EM_EXECUCAO'), ('AGUARDANDO_ENTREGA'), ('AGUARDANDO_RETIRADA')),
counts AS (
  SELECT o.execution_status AS queue, COUNT(*) AS n
  FROM pos_orders o JOIN customers c ON c.customer_id = o.customer_id
  GROUP BY o.execution_status)
SELECT q.queue, CAST(COALESCE(n, 0) AS BIGINT) AS order_count
FROM queues q LEFT JOIN counts c ON c.queue = q.queue
"""

OPEN_ORDERS_SQL = """
SELECT o.order_id, c.name AS customer_name, o.execution_status, o.payment_status,
       o.pickup_datetime, o.total_amount,
       ROW_NUMBER() OVER (ORDER BY o.pickup_datetime ASC NULLS FIRST,
                          o.created_at ASC NULLS FIRST, o.order_id) AS position
FROM pos_orders o JOIN customers c ON c.customer_id = o.customer_id
WHERE o.execution_status IS NOT NULL AND o.execution_status <> 'CONCLUIDO'
"""

_WIP_SQL = """
paid AS (
  SELECT order_id, SUM(amount) AS paid_sum FROM order_payments
  WHERE order_id IS NOT NULL GROUP BY order_id),
a AS (
  SELECT o.execution_status, o.total_amount, COALESCE(o.payment_status = 'PAGO', FALSE) AS paid,
         o.total_amount - COALESCE(p.paid_sum, 0) AS remaining_balance
  FROM pos_orders o LEFT JOIN paid p ON p.order_id = o.order_id
  WHERE o.execution_status IN ('EM_EXECUCAO', 'AGUARDANDO_ENTREGA', 'AGUARDANDO_RETIRADA'))"""

_WIP_MEASURES_SQL = """
  CAST(COUNT(a.execution_status) AS BIGINT) AS total_count,
  CAST(COALESCE(SUM(a.total_amount), 0) AS BIGINT) AS total_value,
  CAST(COUNT(*) FILTER (WHERE a.paid) AS BIGINT) AS paid_count,
  CAST(COALESCE(SUM(a.total_amount) FILTER (WHERE a.paid), 0) AS BIGINT) AS paid_value,
  CAST(COUNT(*) FILTER (WHERE NOT a.paid) AS BIGINT) AS unpaid_count,
  CAST(COALESCE(SUM(a.remaining_balance) FILTER (WHERE NOT a.paid), 0) AS BIGINT) AS unpaid_value"""

WIP_SUMMARY_SQL = f"""
WITH {_WIP_SQL},
s(execution_status) AS (VALUES ('EM_EXECUCAO'), ('AGUARDANDO_ENTREGA'), ('AGUARDANDO_RETIRADA'))
SELECT s.execution_status, {_WIP_MEASURES_SQL}
FROM s LEFT JOIN a ON a.execution_status = s.execution_status
GROUP BY s.execution_status
"""

WIP_TOTALS_SQL = f"""
WITH {_WIP_SQL}
SELECT {_WIP_MEASURES_SQL}
FROM a
"""

OVERDUE_ORDERS_SQL = """
WITH d AS (SELECT CAST(MAX(created_at) AS DATE) AS as_of FROM pos_orders)
SELECT o.order_id, c.name AS customer_name, c.phone, o.execution_status, o.pickup_datetime,
       o.total_amount,
       CAST(DATE_DIFF('day', CAST(o.pickup_datetime AS DATE), d.as_of) AS INTEGER) AS days_late,
       ROW_NUMBER() OVER (ORDER BY o.pickup_datetime, o.order_id) AS position
FROM pos_orders o JOIN customers c ON c.customer_id = o.customer_id, d
WHERE o.execution_status IN ('EM_EXECUCAO', 'AGUARDANDO_ENTREGA', 'AGUARDANDO_RETIRADA')
  AND CAST(o.pickup_datetime AS DATE) < d.as_of
"""
