"""Billing and receivables: per-order balances, completed-order KPIs, receivables,
completed-order lists, their footer totals and the order drill-down.

Payments are always summed per order *before* they meet the orders, so an order with
two payments is never counted twice and the join input shrinks to one row per order.
Both sides are hash-partitioned on ``order_id``, so the join adds no further shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tumbler.functions.dates import DateLike, filter_range
from tumbler.functions.ranking import rank_rows
from tumbler.operators.common import COMPLETED, PART_PAID, UNPAID, customer_names, filter_orders


def payments_per_order(payments: DataFrame) -> DataFrame:
    """``order_id, paid_sum, payment_rows`` over every payment row, repeated identical
    rows and refunds (negative amounts) included; NULL order ids are dropped."""
    return (payments.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.sum("amount").alias("paid_sum"), F.count(F.lit(1)).alias("payment_rows")))


def with_balances(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """``orders`` plus ``total_paid`` (0 without payments), ``has_payment`` and
    ``remaining_balance`` = total_amount - total_paid (NULL with a NULL amount)."""
    paid = payments_per_order(payments)
    return (orders.join(paid, "order_id", "left")
            .withColumn("total_paid", F.coalesce("paid_sum", F.lit(0)).cast("long"))
            .withColumn("has_payment", F.coalesce(F.col("payment_rows") > 0, F.lit(False)))
            .withColumn("remaining_balance", F.col("total_amount") - F.col("total_paid"))
            .drop("paid_sum", "payment_rows"))


def order_balances(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order, every status: what was paid towards it and what remains."""
    return with_balances(orders.select("order_id", "total_amount"), payments).select(
        "order_id", "total_amount", "total_paid", "has_payment", "remaining_balance")


def completed_selection(orders: DataFrame, start: DateLike = None, end: DateLike = None,
                        customer_id=None) -> DataFrame:
    """Completed orders, optionally of one customer, completed within the range."""
    sel = filter_orders(orders, customer_id=customer_id, execution=[COMPLETED])
    return filter_range(sel, "completed_at", start, end)


def completed_kpis_of(balanced: DataFrame) -> DataFrame:
    """KPI row over already-selected completed orders carrying their balances."""
    return balanced.agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).alias("gross_revenue"),
        F.coalesce(F.sum("total_paid"), F.lit(0)).alias("total_received"),
        F.count_if("has_payment").alias("paid_orders_count"),
    ).withColumn("pending_balance", F.col("gross_revenue") - F.col("total_received"))


def completed_kpis(orders: DataFrame, payments: DataFrame, start: DateLike = None,
                   end: DateLike = None, customer_id=None) -> DataFrame:
    """One row of billing headline figures over completed orders (no customer join)."""
    sel = completed_selection(orders.select("order_id", "customer_id", "total_amount",
                                            "execution_status", "completed_at"),
                              start, end, customer_id)
    return completed_kpis_of(with_balances(sel, payments))


def _completed_named(orders, customers, start, end, customer_id):
    sel = completed_selection(orders, start, end, customer_id)
    return sel.join(customer_names(customers), "customer_id", "inner")


def _newest_completion_first(df: DataFrame) -> DataFrame:
    return rank_rows(df, [F.col("completed_at").desc_nulls_last(), F.col("order_id").asc()])


def receivables_of(balanced: DataFrame, customers: DataFrame, start: DateLike = None,
                   end: DateLike = None, customer_id=None) -> DataFrame:
    """Receivables from orders that already carry their balances."""
    sel = _completed_named(balanced, customers, start, end, customer_id).where(
        F.col("payment_status").isin(UNPAID, PART_PAID))
    rows = sel.select("order_id", "customer_name", "payment_status", "created_at",
                      "completed_at", "total_amount", "total_paid", "remaining_balance")
    return _newest_completion_first(rows)


def receivables(orders: DataFrame, payments: DataFrame, customers: DataFrame,
                start: DateLike = None, end: DateLike = None, customer_id=None) -> DataFrame:
    """Completed orders still unpaid or part paid (chosen by status, not balance), of
    registered customers, newest completion first."""
    sel = filter_orders(completed_selection(orders, start, end, customer_id), payment=[UNPAID, PART_PAID])
    return receivables_of(with_balances(sel, payments), customers)


def completed_orders(orders: DataFrame, customers: DataFrame, start: DateLike = None,
                     end: DateLike = None, customer_id=None) -> DataFrame:
    """All completed orders of registered customers in the range, newest first."""
    rows = _completed_named(orders, customers, start, end, customer_id).select(
        "order_id", "customer_name", "created_at", "completed_at", "total_amount")
    return _newest_completion_first(rows)


def billing_totals_of(balanced: DataFrame, customers: DataFrame, start: DateLike = None,
                      end: DateLike = None, customer_id=None) -> DataFrame:
    """Footer totals from orders that already carry their balances."""
    sel = _completed_named(balanced, customers.select("customer_id", "name"), start, end,
                           customer_id)
    due = F.col("payment_status").isin(UNPAID, PART_PAID)
    zero = F.lit(0)
    return sel.agg(
        F.count_if(due).alias("receivable_count"),
        F.coalesce(F.sum(F.when(due, F.col("total_amount"))), zero).alias("receivable_amount"),
        F.coalesce(F.sum(F.when(due, F.col("total_paid"))), zero).alias("receivable_paid"),
        F.coalesce(F.sum(F.when(due, F.col("remaining_balance"))), zero).alias("receivable_remaining"),
        F.count(F.lit(1)).alias("completed_count"),
        F.coalesce(F.sum("total_amount"), zero).alias("completed_amount"),
    )


def billing_totals(orders: DataFrame, payments: DataFrame, customers: DataFrame,
                   start: DateLike = None, end: DateLike = None, customer_id=None) -> DataFrame:
    """Footer totals of the receivables and completed-order lists, in one pass."""
    sel = completed_selection(orders.select("order_id", "customer_id", "total_amount",
                                            "execution_status", "payment_status",
                                            "completed_at"), start, end, customer_id)
    return billing_totals_of(with_balances(sel, payments), customers)


#: Open receivables completed after the as-of date, and those without a completion date.
LATER, UNDATED = "later", "undated"
#: Ageing buckets of open receivables: (label, first day, last day or None).
AGING_BUCKETS = (("0-30", 0, 30), ("31-60", 31, 60), ("61-90", 61, 90), ("90+", 91, None))


def receivables_aging(orders: DataFrame, payments: DataFrame, customers: DataFrame,
                      as_of) -> DataFrame:
    """Open receivables by age: completed orders of registered customers, unpaid or part
    paid, with something still owed (remaining balance above 0), bucketed by whole days
    from completion to ``as_of`` (a date or a date Column).  Those completed later and those
    without a completion date have rows of their own, so the rows add up to everything
    owed.  All six rows are listed, empty ones with zeros."""
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(str(as_of)[:10]).cast("date")
    sel = (completed_selection(orders.select("order_id", "customer_id", "total_amount",
                                             "execution_status", "payment_status",
                                             "completed_at"))
           .where(F.col("payment_status").isin(UNPAID, PART_PAID))
           .join(customers.select("customer_id"), "customer_id", "left_semi"))
    owed = with_balances(sel, payments).where(F.col("remaining_balance") > 0)
    age = F.datediff(as_of_col, F.to_date("completed_at"))
    label = F.when(age < 0, F.lit(LATER)).otherwise(F.lit(UNDATED))
    for name, lo, hi in reversed(AGING_BUCKETS):
        cond = age >= lo if hi is None else (age >= lo) & (age <= hi)
        label = F.when(cond, F.lit(name)).otherwise(label)
    per = (owed.select(label.alias("bucket"), "remaining_balance")
           .groupBy("bucket").agg(F.count(F.lit(1)).alias("order_count"),
                                  F.sum("remaining_balance").alias("remaining")))
    listed = orders.sparkSession.createDataFrame(
        [(name, i + 1) for i, name in enumerate([b[0] for b in AGING_BUCKETS] + [LATER, UNDATED])],
        "bucket string, bucket_order int")
    return listed.join(per, "bucket", "left").select(
        "bucket", "bucket_order", F.coalesce("order_count", F.lit(0)).alias("order_count"),
        F.coalesce("remaining", F.lit(0)).alias("remaining"))


ITEM_FIELDS = ("order_item_id", "product_name", "category", "quantity", "unit_price", "total_price")


def selected_orders(orders: DataFrame, order_ids: Iterable[int] | DataFrame | None) -> DataFrame:
    """Orders chosen by id: a list (repeats count once), a DataFrame with an
    ``order_id`` column (semi join), or every order when ``None``."""
    return filter_orders(orders, order_ids=order_ids)


def order_lines(items: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines of catalogued products, with product name and category."""
    return items.join(products.select("product_id", F.col("name").alias("product_name"),
                                      "category"), "product_id", "inner")


def order_details(orders: DataFrame, customers: DataFrame, items: DataFrame,
                  products: DataFrame, order_ids=None) -> DataFrame:
    """Chosen orders of registered customers with their lines as an array of structs,
    sorted by ``order_item_id`` (empty, never NULL, without lines); newest completion
    first, then ``order_id``."""
    sel = selected_orders(orders, order_ids).join(customer_names(customers), "customer_id")
    lines = (order_lines(items, products)
             .join(sel.select("order_id"), "order_id", "left_semi")
             .groupBy("order_id")
             .agg(F.array_sort(F.collect_list(F.struct(*ITEM_FIELDS))).alias("items")))
    empty = F.array().cast("array<struct<order_item_id:bigint,product_name:string,"
                           "category:string,quantity:double,unit_price:bigint,"
                           "total_price:bigint>>")
    return (sel.join(lines, "order_id", "left")
            .select("order_id", "customer_name", "created_at", "completed_at", "total_amount",
                    "payment_status", F.coalesce("items", empty).alias("items"))
            .orderBy(F.col("completed_at").desc_nulls_last(), F.col("order_id")))


# ----------------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their stored names), stating
# what each billing report returns with its default parameters.

PAYMENTS_PER_ORDER_SQL = """
paid AS (
  SELECT order_id, SUM(amount) AS paid_sum, COUNT(*) AS payment_rows
  FROM order_payments WHERE order_id IS NOT NULL GROUP BY order_id)"""

ORDER_BALANCES_SQL = f"""
WITH {PAYMENTS_PER_ORDER_SQL}
SELECT o.order_id, o.total_amount,
       CAST(COALESCE(p.paid_sum, 0) AS BIGINT) AS total_paid,
       COALESCE(p.payment_rows > 0, FALSE) AS has_payment,
       CAST(o.total_amount - COALESCE(p.paid_sum, 0) AS BIGINT) AS remaining_balance
FROM pos_orders o LEFT JOIN paid p ON p.order_id = o.order_id
"""

COMPLETED_KPIS_SQL = f"""
WITH {PAYMENTS_PER_ORDER_SQL},
sel AS (
  SELECT o.total_amount, COALESCE(p.paid_sum, 0) AS total_paid,
         COALESCE(p.payment_rows > 0, FALSE) AS has_payment
  FROM pos_orders o LEFT JOIN paid p ON p.order_id = o.order_id
  WHERE o.execution_status = 'CONCLUIDO')
SELECT CAST(COUNT(*) AS BIGINT) AS orders_count,
       CAST(COALESCE(SUM(total_amount), 0) AS BIGINT) AS gross_revenue,
       CAST(COALESCE(SUM(total_paid), 0) AS BIGINT) AS total_received,
       CAST(COUNT(*) FILTER (WHERE has_payment) AS BIGINT) AS paid_orders_count,
       CAST(COALESCE(SUM(total_amount), 0) - COALESCE(SUM(total_paid), 0) AS BIGINT)
         AS pending_balance
FROM sel
"""

RECEIVABLES_SQL = f"""
WITH {PAYMENTS_PER_ORDER_SQL}
SELECT o.order_id, c.name AS customer_name, o.payment_status, o.created_at, o.completed_at,
       o.total_amount, CAST(COALESCE(p.paid_sum, 0) AS BIGINT) AS total_paid,
       CAST(o.total_amount - COALESCE(p.paid_sum, 0) AS BIGINT) AS remaining_balance,
       ROW_NUMBER() OVER (ORDER BY o.completed_at DESC NULLS LAST, o.order_id) AS position
FROM pos_orders o JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN paid p ON p.order_id = o.order_id
WHERE o.execution_status = 'CONCLUIDO'
  AND o.payment_status IN ('AGUARDANDO_PAGAMENTO', 'PAGO_PARCIALMENTE')
"""

COMPLETED_ORDERS_SQL = """
SELECT o.order_id, c.name AS customer_name, o.created_at, o.completed_at, o.total_amount,
       ROW_NUMBER() OVER (ORDER BY o.completed_at DESC NULLS LAST, o.order_id) AS position
FROM pos_orders o JOIN customers c ON c.customer_id = o.customer_id
WHERE o.execution_status = 'CONCLUIDO'
"""

BILLING_TOTALS_SQL = f"""
WITH {PAYMENTS_PER_ORDER_SQL},
sel AS (
  SELECT o.payment_status IN ('AGUARDANDO_PAGAMENTO', 'PAGO_PARCIALMENTE') AS due,
         o.total_amount, COALESCE(p.paid_sum, 0) AS total_paid,
         o.total_amount - COALESCE(p.paid_sum, 0) AS remaining_balance
  FROM pos_orders o JOIN customers c ON c.customer_id = o.customer_id
  LEFT JOIN paid p ON p.order_id = o.order_id
  WHERE o.execution_status = 'CONCLUIDO')
SELECT CAST(COUNT(*) FILTER (WHERE due) AS BIGINT) AS receivable_count,
       CAST(COALESCE(SUM(total_amount) FILTER (WHERE due), 0) AS BIGINT) AS receivable_amount,
       CAST(COALESCE(SUM(total_paid) FILTER (WHERE due), 0) AS BIGINT) AS receivable_paid,
       CAST(COALESCE(SUM(remaining_balance) FILTER (WHERE due), 0) AS BIGINT)
         AS receivable_remaining,
       CAST(COUNT(*) AS BIGINT) AS completed_count,
       CAST(COALESCE(SUM(total_amount), 0) AS BIGINT) AS completed_amount
FROM sel
"""

ORDER_DETAILS_SQL = """
WITH lines AS (
  SELECT i.order_id,
         list(struct_pack(order_item_id := i.order_item_id, product_name := p.name,
                          category := p.category, quantity := i.quantity,
                          unit_price := i.unit_price, total_price := i.total_price)
              ORDER BY i.order_item_id) AS items
  FROM order_items i JOIN products p ON p.product_id = i.product_id GROUP BY i.order_id)
SELECT o.order_id, c.name AS customer_name, o.created_at, o.completed_at, o.total_amount,
       o.payment_status, COALESCE(l.items, []) AS items
FROM pos_orders o JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN lines l ON l.order_id = o.order_id
"""

RECEIVABLES_AGING_SQL = f"""
WITH {PAYMENTS_PER_ORDER_SQL},
as_of AS (SELECT CAST(greatest(MAX(created_at), MAX(completed_at)) AS DATE) AS d FROM pos_orders),
owed AS (
  SELECT date_diff('day', CAST(o.completed_at AS DATE), (SELECT d FROM as_of)) AS age,
         o.total_amount - COALESCE(p.paid_sum, 0) AS remaining
  FROM pos_orders o JOIN customers c ON c.customer_id = o.customer_id
  LEFT JOIN paid p ON p.order_id = o.order_id
  WHERE o.execution_status = 'CONCLUIDO'
    AND o.payment_status IN ('AGUARDANDO_PAGAMENTO', 'PAGO_PARCIALMENTE')
    AND o.total_amount - COALESCE(p.paid_sum, 0) > 0),
b AS (
  SELECT CASE WHEN age BETWEEN 0 AND 30 THEN '0-30' WHEN age BETWEEN 31 AND 60 THEN '31-60'
              WHEN age BETWEEN 61 AND 90 THEN '61-90' WHEN age >= 91 THEN '90+'
              WHEN age < 0 THEN 'later' ELSE 'undated' END AS bucket,
         remaining
  FROM owed),
listed(bucket, bucket_order) AS (VALUES ('0-30', 1), ('31-60', 2), ('61-90', 3), ('90+', 4),
                                     ('later', 5), ('undated', 6))
SELECT l.bucket, CAST(l.bucket_order AS INTEGER) AS bucket_order,
       CAST(COUNT(b.remaining) AS BIGINT) AS order_count,
       CAST(COALESCE(SUM(b.remaining), 0) AS BIGINT) AS remaining
FROM listed l LEFT JOIN b ON b.bucket = l.bucket GROUP BY l.bucket, l.bucket_order
"""
