"""Reviews of store credit: how old the credit still owed to customers is, and whether the
ledger charged customers what their orders say they paid from credit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tumbler.functions.dates import DateLike, day_column
from tumbler.functions.ranking import rank_rows
from tumbler.operators.common import STORE_CREDIT_METHOD
from tumbler.operators.ledger import ALLOCATION_SQL

#: Kind of store credit -> ledger movements that add to it.
CREDIT_KINDS = {
    "payment": ("PAYMENT_RECEIVED", "BALANCE_CORRECTION_CREDIT"),
    "bonus": ("BONUS_ADDED",),
}


def credit_ageing(allocation: DataFrame, as_of: DateLike | Column) -> DataFrame:
    """The unspent rest of every top-up and bonus as of a day, and its age in days.

    The oldest credit is spent first, so the newest credits of a kind hold the customer's balance
    of that kind.  ``allocation`` must carry ``seq``.  Its rows are ranked newest first once; the
    first row of a customer holds the balances, and running sums say how much credit is newer.
    """
    day = day_column(as_of)
    kind = F.lit(None).cast("string")
    for name, types in CREDIT_KINDS.items():
        kind = F.when(F.col("transaction_type").isin(*types), name).otherwise(kind)
    rows = (allocation.where(F.to_date("ts") <= day)
            .select("transaction_id", "customer_id", F.when(F.col("amount") > 0, kind).alias("kind"),
                    "ts", "seq", "amount", "payment_balance", "bonus_balance"))
    ranked = rank_rows(
        rows, [F.col("ts").desc(), F.col("seq").desc()], partition_by=["customer_id"],
        running={f"{name}_credits": F.when(F.col("kind") == name, F.col("amount")).otherwise(0)
                 for name in CREDIT_KINDS})
    owed = ranked.where(F.col("position") == 1).select(
        "customer_id", *[F.col(f"{name}_balance").alias(f"{name}_owed") for name in CREDIT_KINDS])

    remaining = F.lit(None).cast("long")
    for name in CREDIT_KINDS:
        newer = F.col(f"{name}_credits") - F.col("amount")
        remaining = F.when(F.col("kind") == name, F.least(
            F.col("amount"), F.col(f"{name}_owed") - newer)).otherwise(remaining)
    return (ranked.where(F.col("kind").isNotNull()).join(owed, "customer_id")
            .withColumn("remaining", remaining).where(F.col("remaining") > 0)
            .select("transaction_id", "customer_id", "kind", "ts", "amount", "remaining",
                    F.datediff(day, F.to_date("ts")).alias("age_days")))


def reconcile_store_credit(payments: DataFrame, orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per customer: payments drawn from store credit against sales charged in the ledger.

    Payments whose order or customer is unknown share a row without a customer, so both
    sides add up to their tables.  Payments are summed per order before they meet the orders.
    """
    zero = F.lit(0).cast("long")
    per_order = (payments.where(F.col("method") == STORE_CREDIT_METHOD).groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("payment_count"), F.sum("amount").alias("credit_paid")))
    paid = per_order.join(orders.select("order_id", "customer_id"), "order_id", "left").select(
        "customer_id", "payment_count", "credit_paid", zero.alias("sale_count"),
        zero.alias("credit_charged"))
    charged = ledger.where(F.col("transaction_type") == "SALE").select(
        "customer_id", zero.alias("payment_count"), zero.alias("credit_paid"),
        F.lit(1).cast("long").alias("sale_count"), F.col("amount").alias("credit_charged"))
    sums = [F.sum(c).alias(c) for c in ("payment_count", "credit_paid", "sale_count",
                                        "credit_charged")]
    return (paid.unionByName(charged).groupBy("customer_id").agg(*sums)
            .withColumn("difference", F.col("credit_paid") - F.col("credit_charged")))


# ----------------------------------------------------------------------------------
# Reference SQL (DuckDB) at the defaults.

CREDIT_AGEING_SQL = f"""
WITH RECURSIVE {ALLOCATION_SQL},
owed AS (
  SELECT customer_id, payment_balance AS payment_owed, bonus_balance AS bonus_owed FROM alloc
  QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY rn DESC) = 1),
credits AS (
  SELECT *, CASE transaction_type WHEN 'BONUS_ADDED' THEN 'bonus' ELSE 'payment' END AS kind
  FROM alloc WHERE amount > 0 AND transaction_type IN
    ('PAYMENT_RECEIVED', 'BALANCE_CORRECTION_CREDIT', 'BONUS_ADDED')),
rest AS (
  SELECT c.*, LEAST(amount, GREATEST(0,
    CASE kind WHEN 'bonus' THEN bonus_owed ELSE payment_owed END
    - COALESCE(SUM(amount) OVER (PARTITION BY c.customer_id, kind ORDER BY rn DESC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) AS remaining
  FROM credits c JOIN owed o ON o.customer_id = c.customer_id)
SELECT transaction_id, customer_id, kind, ts, amount, CAST(remaining AS BIGINT) AS remaining,
       CAST(DATE_DIFF('day', CAST(ts AS DATE), (SELECT CAST(MAX(ts) AS DATE) FROM alloc))
            AS INTEGER) AS age_days
FROM rest WHERE remaining > 0
"""

RECONCILE_STORE_CREDIT_SQL = """
WITH paid AS (
  SELECT o.customer_id, COUNT(*) AS n, SUM(p.amount) AS amount
  FROM order_payments p LEFT JOIN pos_orders o ON o.order_id = p.order_id
  WHERE p.method = 'SALDO' GROUP BY o.customer_id),
charged AS (
  SELECT customer_id, COUNT(*) AS n, SUM(amount) AS amount
  FROM ledger_transactions WHERE transaction_type = 'SALE' GROUP BY customer_id)
SELECT COALESCE(p.customer_id, c.customer_id) AS customer_id,
       COALESCE(p.n, 0) AS payment_count, CAST(COALESCE(p.amount, 0) AS BIGINT) AS credit_paid,
       COALESCE(c.n, 0) AS sale_count, CAST(COALESCE(c.amount, 0) AS BIGINT) AS credit_charged,
       CAST(COALESCE(p.amount, 0) - COALESCE(c.amount, 0) AS BIGINT) AS difference
FROM paid p FULL JOIN charged c ON c.customer_id IS NOT DISTINCT FROM p.customer_id
"""
