"""Coded values and small shared projections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Execution statuses, as stored.
IN_PROGRESS = "EM_EXECUCAO"
AWAITING_DELIVERY = "AGUARDANDO_ENTREGA"
AWAITING_PICKUP = "AGUARDANDO_RETIRADA"
COMPLETED = "CONCLUIDO"
CANCELLED = "CANCELADO"
#: The three work queues, in display order.
ACTIVE_STATUSES = (IN_PROGRESS, AWAITING_DELIVERY, AWAITING_PICKUP)
EXECUTION_STATUSES = (IN_PROGRESS, AWAITING_DELIVERY, AWAITING_PICKUP, COMPLETED, CANCELLED)

# Payment statuses, as stored.
PAID = "PAGO"
PART_PAID = "PAGO_PARCIALMENTE"
UNPAID = "AGUARDANDO_PAGAMENTO"
PAYMENT_STATUSES = (PAID, PART_PAID, UNPAID)

#: Payment method drawn from store credit; every other method is a direct payment.
STORE_CREDIT_METHOD = "SALDO"


def customer_names(customers: DataFrame) -> DataFrame:
    """``customer_id, customer_name`` of registered customers (names as stored)."""
    return customers.select("customer_id", F.col("name").alias("customer_name"))


def fixed_rows(df: DataFrame, column: str, values) -> DataFrame:
    """A small literal table of ``values`` in ``column`` built on ``df``'s session."""
    spark = df.sparkSession
    return spark.createDataFrame([(v,) for v in values], f"{column} string")


def filter_orders(orders: DataFrame, customer_id=None, execution=None, payment=None,
                  exclude_execution=None, order_ids=None) -> DataFrame:
    """Optional order predicates combined with AND: one customer, execution or payment
    status in a set, execution status not in a set (NULL statuses fail both), and an id
    list or a DataFrame of ``order_id`` (semi join).  Absent predicates add nothing, so
    Catalyst pushes only the given ones into the scan."""
    sel = orders
    if customer_id is not None:
        sel = sel.where(F.col("customer_id") == F.lit(customer_id).cast("long"))
    if execution is not None:
        sel = sel.where(F.col("execution_status").isin(list(execution)))
    if payment is not None:
        sel = sel.where(F.col("payment_status").isin(list(payment)))
    if exclude_execution is not None:
        sel = sel.where(~F.col("execution_status").isin(list(exclude_execution)))
    if order_ids is not None:
        if isinstance(order_ids, DataFrame):
            sel = sel.join(order_ids.select("order_id"), "order_id", "left_semi")
        else:
            sel = sel.where(F.col("order_id").isin(sorted({int(i) for i in order_ids})))
    return sel
