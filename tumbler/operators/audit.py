"""Financial audit: reconciles order totals, payment statuses and payments received.

Audited orders are those whose execution status is known and not cancelled.  Every
check reads one per-order balance table (payments summed per order first), and the
verdict folds all checks into a single aggregate over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tumbler.operators.billing import with_balances
from tumbler.operators.common import CANCELLED, PAID, PART_PAID, PAYMENT_STATUSES, UNPAID


def audited_orders(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", "total_amount", "execution_status", "payment_status").where(
        F.col("execution_status").isNotNull() & (F.col("execution_status") != CANCELLED))


def audited_balances(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Audited orders with ``total_paid``, ``has_payment`` and ``remaining_balance``."""
    return with_balances(audited_orders(orders), payments)


def payment_status_breakdown(orders: DataFrame) -> DataFrame:
    """Count and value of audited orders per payment status (NULL and unknown codes
    included), plus a total row (``is_total``; always present)."""
    a = audited_orders(orders)
    measures = [F.count(F.lit(1)).alias("order_count"),
                F.coalesce(F.sum("total_amount"), F.lit(0)).alias("total_value")]
    per = a.groupBy("payment_status").agg(*measures).select(
        "payment_status", F.lit(False).alias("is_total"), "order_count", "total_value")
    total = a.agg(*measures).select(F.lit(None).cast("string").alias("payment_status"),
                                    F.lit(True).alias("is_total"), "order_count", "total_value")
    return per.unionByName(total)


def check_status_partition(breakdown: DataFrame) -> DataFrame:
    """The three known statuses' values must add up to the audited total."""
    known = ~F.col("is_total") & F.col("payment_status").isin(*PAYMENT_STATUSES)
    return breakdown.agg(
        F.coalesce(F.sum(F.when(known, F.col("total_value"))), F.lit(0)).alias("known_sum"),
        F.coalesce(F.sum(F.when(F.col("is_total"), F.col("total_value"))), F.lit(0))
        .alias("grand_total"),
    ).withColumn("passed", F.col("known_sum") == F.col("grand_total"))


def check_receipts_reconcile(balances: DataFrame) -> DataFrame:
    """Payments received plus what non-paid orders still owe must equal the total."""
    owing = F.col("payment_status").isNotNull() & (F.col("payment_status") != PAID)
    zero = F.lit(0)
    return balances.agg(
        F.coalesce(F.sum("total_paid"), zero).alias("total_received"),
        F.coalesce(F.sum(F.when(owing, F.col("remaining_balance"))), zero).alias("outstanding"),
        F.coalesce(F.sum("total_amount"), zero).alias("grand_total"),
    ).withColumn("passed", F.col("total_received") + F.col("outstanding") == F.col("grand_total"))


def never_paid_total(balances: DataFrame) -> DataFrame:
    """Audited orders awaiting payment with no payment row at all: count and value."""
    return balances.where((F.col("payment_status") == UNPAID) & ~F.col("has_payment")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).alias("total_value"))


def paid_mismatch():
    return ((F.col("payment_status") == PAID) & F.col("total_amount").isNotNull()
            & (F.col("total_paid") != F.col("total_amount")))


def partial_covered():
    return ((F.col("payment_status") == PART_PAID) & F.col("total_amount").isNotNull()
            & (F.col("total_paid") >= F.col("total_amount")))


def unpaid_with_payments():
    return (F.col("payment_status") == UNPAID) & F.col("has_payment") & (F.col("total_paid") > 0)


def check_paid_mismatch(balances: DataFrame) -> DataFrame:
    """Orders marked paid whose payments differ from the total; ``diff`` > 0 is owed."""
    return balances.where(paid_mismatch()).select(
        "order_id", "total_amount", "total_paid",
        (F.col("total_amount") - F.col("total_paid")).alias("diff"))


def check_partial_covered(balances: DataFrame) -> DataFrame:
    """Orders marked part paid whose payments already cover the total."""
    return balances.where(partial_covered()).select("order_id", "total_amount", "total_paid")


def check_unpaid_with_payments(balances: DataFrame) -> DataFrame:
    """Orders marked awaiting payment that received a positive payment sum."""
    return balances.where(unpaid_with_payments()).select("order_id", "total_amount", "total_paid")


CHECKS = ("status_partition", "receipts_reconcile", "paid_mismatch", "partial_covered",
          "unpaid_with_payments")


def integrity_verdict(balances: DataFrame) -> DataFrame:
    """Six rows: each check's violations and pass/fail, then ``all``.  One aggregate
    over the balances computes every figure."""
    zero = F.lit(0)
    known = F.col("payment_status").isin(*PAYMENT_STATUSES)
    owing = F.col("payment_status").isNotNull() & (F.col("payment_status") != PAID)
    total = F.coalesce(F.sum("total_amount"), zero)
    figures = balances.agg(
        (F.coalesce(F.sum(F.when(known, F.col("total_amount"))), zero) != total)
        .cast("long").alias("status_partition"),
        (F.coalesce(F.sum("total_paid"), zero)
         + F.coalesce(F.sum(F.when(owing, F.col("remaining_balance"))), zero) != total)
        .cast("long").alias("receipts_reconcile"),
        F.count_if(paid_mismatch()).alias("paid_mismatch"),
        F.count_if(partial_covered()).alias("partial_covered"),
        F.count_if(unpaid_with_payments()).alias("unpaid_with_payments"))
    rows = F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).alias("violations"))
                     for c in CHECKS],
                   F.struct(F.lit("all").alias("check"),
                            sum((F.col(c) for c in CHECKS), F.lit(0)).alias("violations")))
    return figures.select(F.inline(rows)).withColumn("passed", F.col("violations") == 0)


# ----------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the audit.

_AUDITED_SQL = """
paid AS (
  SELECT order_id, SUM(amount) AS paid_sum, COUNT(*) AS payment_rows FROM order_payments
  WHERE order_id IS NOT NULL GROUP BY order_id),
b AS (
  SELECT o.order_id, o.total_amount, o.payment_status,
         COALESCE(p.paid_sum, 0) AS total_paid, COALESCE(p.payment_rows > 0, FALSE) AS has_payment,
         o.total_amount - COALESCE(p.paid_sum, 0) AS remaining_balance
  FROM pos_orders o LEFT JOIN paid p ON p.order_id = o.order_id
  WHERE o.execution_status IS NOT NULL AND o.execution_status <> 'CANCELADO')"""

PAYMENT_STATUS_BREAKDOWN_SQL = f"""
WITH {_AUDITED_SQL}
SELECT payment_status, FALSE AS is_total, CAST(COUNT(*) AS BIGINT) AS order_count,
       CAST(COALESCE(SUM(total_amount), 0) AS BIGINT) AS total_value
FROM b GROUP BY payment_status
UNION ALL
SELECT CAST(NULL AS VARCHAR), TRUE, CAST(COUNT(*) AS BIGINT),
       CAST(COALESCE(SUM(total_amount), 0) AS BIGINT)
FROM b
"""

CHECK_STATUS_PARTITION_SQL = f"""
WITH {_AUDITED_SQL},
s AS (
  SELECT CAST(COALESCE(SUM(total_amount) FILTER (WHERE payment_status IN
              ('PAGO', 'PAGO_PARCIALMENTE', 'AGUARDANDO_PAGAMENTO')), 0) AS BIGINT) AS known_sum,
         CAST(COALESCE(SUM(total_amount), 0) AS BIGINT) AS grand_total
  FROM b)
SELECT known_sum, grand_total, known_sum = grand_total AS passed FROM s
"""

CHECK_RECEIPTS_RECONCILE_SQL = f"""
WITH {_AUDITED_SQL},
s AS (
  SELECT CAST(COALESCE(SUM(total_paid), 0) AS BIGINT) AS total_received,
         CAST(COALESCE(SUM(remaining_balance) FILTER (WHERE payment_status IS NOT NULL
              AND payment_status <> 'PAGO'), 0) AS BIGINT) AS outstanding,
         CAST(COALESCE(SUM(total_amount), 0) AS BIGINT) AS grand_total
  FROM b)
SELECT total_received, outstanding, grand_total,
       total_received + outstanding = grand_total AS passed
FROM s
"""

NEVER_PAID_TOTAL_SQL = f"""
WITH {_AUDITED_SQL}
SELECT CAST(COUNT(*) AS BIGINT) AS order_count,
       CAST(COALESCE(SUM(total_amount), 0) AS BIGINT) AS total_value
FROM b WHERE payment_status = 'AGUARDANDO_PAGAMENTO' AND NOT has_payment
"""

CHECK_PAID_MISMATCH_SQL = f"""
WITH {_AUDITED_SQL}
SELECT order_id, total_amount, CAST(total_paid AS BIGINT) AS total_paid,
       CAST(total_amount - total_paid AS BIGINT) AS diff
FROM b WHERE payment_status = 'PAGO' AND total_amount IS NOT NULL AND total_paid <> total_amount
"""

CHECK_PARTIAL_COVERED_SQL = f"""
WITH {_AUDITED_SQL}
SELECT order_id, total_amount, CAST(total_paid AS BIGINT) AS total_paid
FROM b WHERE payment_status = 'PAGO_PARCIALMENTE' AND total_amount IS NOT NULL
  AND total_paid >= total_amount
"""

CHECK_UNPAID_WITH_PAYMENTS_SQL = f"""
WITH {_AUDITED_SQL}
SELECT order_id, total_amount, CAST(total_paid AS BIGINT) AS total_paid
FROM b WHERE payment_status = 'AGUARDANDO_PAGAMENTO' AND has_payment AND total_paid > 0
"""

INTEGRITY_VERDICT_SQL = f"""
WITH {_AUDITED_SQL},
f AS (
  SELECT CAST(COALESCE(SUM(total_amount) FILTER (WHERE payment_status IN
              ('PAGO', 'PAGO_PARCIALMENTE', 'AGUARDANDO_PAGAMENTO')), 0)
              <> COALESCE(SUM(total_amount), 0) AS BIGINT) AS status_partition,
         CAST(COALESCE(SUM(total_paid), 0) + COALESCE(SUM(remaining_balance) FILTER (WHERE
              payment_status IS NOT NULL AND payment_status <> 'PAGO'), 0)
              <> COALESCE(SUM(total_amount), 0) AS BIGINT) AS receipts_reconcile,
         CAST(COUNT(*) FILTER (WHERE payment_status = 'PAGO' AND total_amount IS NOT NULL
              AND total_paid <> total_amount) AS BIGINT) AS paid_mismatch,
         CAST(COUNT(*) FILTER (WHERE payment_status = 'PAGO_PARCIALMENTE'
              AND total_amount IS NOT NULL AND total_paid >= total_amount) AS BIGINT)
              AS partial_covered,
         CAST(COUNT(*) FILTER (WHERE payment_status = 'AGUARDANDO_PAGAMENTO' AND has_payment
              AND total_paid > 0) AS BIGINT) AS unpaid_with_payments
  FROM b),
r AS (
  SELECT 'status_partition' AS "check", status_partition AS violations FROM f
  UNION ALL SELECT 'receipts_reconcile', receipts_reconcile FROM f
  UNION ALL SELECT 'paid_mismatch', paid_mismatch FROM f
  UNION ALL SELECT 'partial_covered', partial_covered FROM f
  UNION ALL SELECT 'unpaid_with_payments', unpaid_with_payments FROM f
  UNION ALL SELECT 'all', status_partition + receipts_reconcile + paid_mismatch
                          + partial_covered + unpaid_with_payments FROM f)
SELECT "check", CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM r
"""
