"""Whole reports composed from the operators.  Each shares its expensive inputs --
per-order balances, the (period, customer) reduction, the ledger replay -- across its
parts instead of recomputing them, and the ``run_*`` variants write every part of a
report to an output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tumbler.functions.calendar import canonical_grain, period_key
from tumbler.functions.dates import DateLike, range_condition
from tumbler.functions.stats import exact_medians
from tumbler.operators import audit, billing, ledger, operations, rfm, sales, store_credit
from tumbler.operators.common import (ACTIVE_STATUSES, COMPLETED, PAID, PART_PAID, UNPAID)
from tumbler.sources.tables import PosTables


# ----------------------------------------------------------------------------------
# Finance page


def financial_summary_of(balanced: DataFrame, customers: DataFrame, ledger_rows: DataFrame,
                         start: DateLike = None, end: DateLike = None,
                         customer_id=None) -> DataFrame:
    """The summary row from orders that already carry their balances: every figure is a
    conditional aggregate of one pass over the orders (registered customers marked by a
    join with the customer keys), plus the ledger balance."""
    sel = balanced
    if customer_id is not None:
        sel = sel.where(F.col("customer_id") == F.lit(customer_id).cast("long"))
    known = customers.select("customer_id", F.lit(True).alias("__known")).dropDuplicates(
        ["customer_id"])
    b = sel.join(known, "customer_id", "left")
    status = F.col("execution_status")
    is_known = F.coalesce(F.col("__known"), F.lit(False))
    completed = status == COMPLETED
    rng = range_condition("completed_at", start, end)
    if rng is not None:
        completed = completed & rng
    completed = F.coalesce(completed, F.lit(False))
    listed = completed & is_known
    due = listed & F.col("payment_status").isin(UNPAID, PART_PAID)
    active = F.coalesce(status.isin(*ACTIVE_STATUSES), F.lit(False))
    unpaid = ~F.coalesce(F.col("payment_status") == PAID, F.lit(False))
    open_ = F.coalesce(status.isNotNull() & (status != COMPLETED), F.lit(False)) & is_known
    zero = F.lit(0)
    total = lambda cond, col: F.coalesce(F.sum(F.when(cond, F.col(col))), zero)
    balance = ledger.total_ledger_balance(ledger_rows, customer_id).select("ledger_balance").scalar()
    return b.agg(
        F.count_if(completed).alias("orders_count"),
        total(completed, "total_amount").alias("gross_revenue"),
        total(completed, "total_paid").alias("total_received"),
        F.count_if(completed & F.col("has_payment")).alias("paid_orders_count"),
        (total(completed, "total_amount") - total(completed, "total_paid")).alias("pending_balance"),
        F.count_if(due).alias("receivable_count"),
        total(due, "total_amount").alias("receivable_amount"),
        total(due, "total_paid").alias("receivable_paid"),
        total(due, "remaining_balance").alias("receivable_remaining"),
        F.count_if(listed).alias("completed_count"),
        total(listed, "total_amount").alias("completed_amount"),
        F.count_if(active).alias("wip_count"),
        total(active, "total_amount").alias("wip_value"),
        total(active & unpaid, "remaining_balance").alias("wip_unpaid_value"),
        F.count_if(open_).alias("open_orders_count"),
    ).select("*", balance.alias("ledger_balance"))


def financial_summary(t: PosTables, start: DateLike = None, end: DateLike = None,
                      customer_id=None) -> DataFrame:
    """One row: completed-order KPIs and list totals for the completion range, and
    (ignoring the range) work in progress, open orders and the ledger balance.  Every
    part reads the same per-order balances (one shared, reused exchange)."""
    balanced = billing.with_balances(t.orders, t.order_payments)
    return financial_summary_of(balanced, t.customers, t.ledger, start, end, customer_id)


def run_financial_summary(t: PosTables, out: str, start: DateLike = None, end: DateLike = None,
                          customer_id=None) -> DataFrame:
    """Write the finance page: receivables, completed orders, open orders, work in
    progress per status and the summary row.  Per-order balances are computed once,
    written under ``out``, and every part reads them back."""
    spark = t.orders.sparkSession
    billing.with_balances(t.orders, t.order_payments).write.mode("overwrite") \
        .parquet(f"{out}/order_balances")
    balanced = spark.read.parquet(f"{out}/order_balances")
    billing.receivables_of(balanced, t.customers, start, end, customer_id) \
        .write.mode("overwrite").parquet(f"{out}/receivables")
    billing.completed_orders(balanced, t.customers, start, end, customer_id) \
        .write.mode("overwrite").parquet(f"{out}/completed_orders")
    operations.open_orders(balanced, t.customers, customer_id) \
        .write.mode("overwrite").parquet(f"{out}/open_orders")
    operations.wip_summary_of(balanced, customer_id) \
        .write.mode("overwrite").parquet(f"{out}/wip_summary")
    financial_summary_of(balanced, t.customers, t.ledger, start, end, customer_id) \
        .write.mode("overwrite").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


def customer_financial_summary(t: PosTables, start: DateLike = None,
                               end: DateLike = None) -> DataFrame:
    """The finance page's per-customer figures for every customer at once: one
    conditional aggregate over orders with their balances, grouped by customer."""
    b = billing.with_balances(
        t.orders.select("order_id", "customer_id", "total_amount", "execution_status",
                        "payment_status", "completed_at")
        .where(F.col("customer_id").isNotNull()), t.order_payments)
    status = F.col("execution_status")
    completed = status == COMPLETED
    rng = range_condition("completed_at", start, end)
    if rng is not None:
        completed = completed & rng
    completed = F.coalesce(completed, F.lit(False))
    receivable = completed & F.col("payment_status").isin(UNPAID, PART_PAID)
    open_ = status.isNotNull() & (status != COMPLETED)
    wip_unpaid = status.isin(*ACTIVE_STATUSES) & ~F.coalesce(F.col("payment_status") == PAID,
                                                             F.lit(False))
    zero = F.lit(0)
    per = b.groupBy("customer_id").agg(
        F.count_if(completed).alias("orders_count"),
        F.coalesce(F.sum(F.when(completed, F.col("total_amount"))), zero).alias("gross_revenue"),
        F.coalesce(F.sum(F.when(completed, F.col("total_paid"))), zero).alias("total_received"),
        F.count_if(completed & F.col("has_payment")).alias("paid_orders_count"),
        F.count_if(receivable).alias("receivable_count"),
        F.coalesce(F.sum(F.when(receivable, F.col("remaining_balance"))), zero)
        .alias("receivable_remaining"),
        F.count_if(open_).alias("open_orders_count"),
        F.coalesce(F.sum(F.when(wip_unpaid, F.col("remaining_balance"))), zero)
        .alias("wip_unpaid_value"))
    bal = ledger.ledger_totals(t.ledger).select("customer_id", "balance")
    out = (t.customers.select("customer_id").join(per, "customer_id", "left")
           .join(bal, "customer_id", "left"))
    cols = ["orders_count", "gross_revenue", "total_received", "paid_orders_count"]
    return out.select(
        "customer_id", *[F.coalesce(c, zero).alias(c) for c in cols],
        (F.coalesce("gross_revenue", zero) - F.coalesce("total_received", zero))
        .alias("pending_balance"),
        *[F.coalesce(c, zero).alias(c) for c in ("receivable_count", "receivable_remaining",
                                                  "open_orders_count", "wip_unpaid_value")],
        F.coalesce("balance", zero).alias("ledger_balance"))


# ----------------------------------------------------------------------------------
# Management sales report


def management_summary(orders: DataFrame, grain=None, start: DateLike = None,
                       end: DateLike = None) -> DataFrame:
    """Per period: orders, revenue, customers, new and returning customers, ticket and
    per-customer statistics.  All but the medians are aggregates of the same (period, customer) rows."""
    grain = canonical_grain(grain)
    cp = sales.customer_periods(orders, grain, start, end)
    totals = cp.join(sales.first_periods(orders, grain), "customer_id").groupBy("period").agg(
        *sales.summary_measures(), *sales.new_and_returning(),
        F.coalesce(F.avg("revenue"), F.lit(0.0)).alias("revenue_mean"))
    selected = sales.sales_orders(orders, start, end).select(
        period_key("created_at", grain).alias("period"), F.col("total_amount").alias("v"))
    medians = exact_medians({"ticket": selected,
                             "customer": cp.select("period", F.col("revenue").alias("v"))},
                            ["period"], "v")
    for name, column in (("ticket", "ticket_median"), ("customer", "revenue_median")):
        totals = totals.join(medians[name].withColumnRenamed("median", column), "period", "left")
    median = lambda column: F.coalesce(column, F.lit(0.0)).alias(column)
    return totals.select(
        "period", "order_count", "total_revenue", "distinct_customer_count", "new_customer_count",
        "returning_customer_count", sales.ticket_mean(), median("ticket_median"), "revenue_mean",
        median("revenue_median"))


# ----------------------------------------------------------------------------------
# Cash flow page


def cashflow_report(t: PosTables, allocation: DataFrame, grain=None, start: DateLike = None,
                    end: DateLike = None) -> tuple[DataFrame, DataFrame]:
    """(period rows, current credit row).  Both read one per-period reduction of the
    allocation, so the ledger is replayed once."""
    grain = canonical_grain(grain)
    lp = ledger.ledger_period_totals(allocation, grain)
    periods = ledger.period_flow(ledger.direct_receipts(t.order_payments, t.orders, grain,
                                                        start, end), lp, grain, start, end)
    current = lp.agg(
        F.greatest(F.lit(0), F.coalesce(F.sum("payment_delta"), F.lit(0))).alias("payment_balance"),
        F.greatest(F.lit(0), F.coalesce(F.sum("bonus_delta"), F.lit(0))).alias("bonus_balance"))
    return periods, current


def run_cashflow_report(t: PosTables, out: str, grain=None, start: DateLike = None,
                        end: DateLike = None) -> DataFrame:
    """Replay the ledger once into ``out/allocation``, then write the period rows and
    the current credit totals next to them."""
    spark = t.ledger.sparkSession
    ledger.allocate_credit_with_seq(t.ledger).write.mode("overwrite").parquet(f"{out}/allocation")
    allocation = spark.read.parquet(f"{out}/allocation")
    periods, current = cashflow_report(t, allocation, grain, start, end)
    periods.write.mode("overwrite").parquet(f"{out}/periods")
    current.write.mode("overwrite").parquet(f"{out}/current_credit")
    return spark.read.parquet(f"{out}/periods")


def period_scorecard(t: PosTables, allocation: DataFrame, grain=None, start: DateLike = None,
                     end: DateLike = None) -> DataFrame:
    """Per period of sales or cash flow: orders, revenue, new customers and ticket next
    to cash received directly and store credit used."""
    grain = canonical_grain(grain)
    cp = sales.customer_periods(t.orders, grain, start, end)
    new = sales.new_vs_returning_from(cp, sales.first_periods(t.orders, grain))
    ms = sales.period_summary_from(cp).join(new, "period", "left").select(
        "period", "order_count", "total_revenue", "new_customer_count", sales.ticket_mean())
    flow = ledger.cashflow(t.order_payments, t.orders, allocation, grain, start, end)
    zero = F.lit(0)
    return ms.join(flow, "period", "full").select(
        "period", *[F.coalesce(c, zero).alias(c) for c in ("order_count", "total_revenue",
                                                           "new_customer_count")],
        F.coalesce("ticket_mean", F.lit(0.0)).alias("ticket_mean"),
        *[F.coalesce(c, zero).alias(c) for c in ("direct", "credit_used", "bonus_used")],
        (F.coalesce("direct", zero) + F.coalesce("credit_used", zero)
         + F.coalesce("bonus_used", zero)).alias("collected"))


# ----------------------------------------------------------------------------------
# Customer snapshot


def customer_profile_snapshot(t: PosTables, allocation: DataFrame, as_of: DateLike) -> DataFrame:
    """One wide row per customer: lifetime sales, first and last order, RFM segment as
    of ``as_of``, money owed on completed orders and store-credit position.
    ``allocation`` must carry ``seq``."""
    orders = t.orders.where(F.col("customer_id").isNotNull())
    life = orders.groupBy("customer_id").agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).alias("total_revenue"),
        F.count(F.lit(1)).alias("order_count"),
        F.min("created_at").alias("first_order_at"), F.max("created_at").alias("last_order_at"))
    owed = (billing.with_balances(orders.select("order_id", "customer_id", "total_amount",
                                                "execution_status")
                                  .where(F.col("execution_status") == COMPLETED), t.order_payments)
            .groupBy("customer_id")
            .agg(F.sum(F.when(F.col("remaining_balance") > 0, F.col("remaining_balance")))
                 .alias("owed")))
    seg = rfm.rfm_segments(rfm.rfm_scores(rfm.rfm_metrics(t.orders, t.customers, as_of))) \
        .select("customer_id", "segment")
    credit = ledger.customer_credit_positions(allocation, t.ledger, t.customers).select(
        "customer_id", "payment_balance", "bonus_balance")
    bal = ledger.ledger_totals(t.ledger).select("customer_id", "balance")
    zero = F.lit(0)
    return (t.customers.select("customer_id", "name")
            .join(life, "customer_id", "left").join(owed, "customer_id", "left")
            .join(seg, "customer_id", "left").join(credit, "customer_id", "left")
            .join(bal, "customer_id", "left")
            .select("customer_id", "name",
                    F.coalesce("total_revenue", zero).alias("total_revenue"),
                    F.coalesce("order_count", zero).alias("order_count"),
                    "first_order_at", "last_order_at", "segment",
                    F.coalesce("owed", zero).alias("owed"), "payment_balance", "bonus_balance",
                    F.coalesce("balance", zero).alias("ledger_balance")))


# ----------------------------------------------------------------------------------
# Audit job


def run_integrity_audit(t: PosTables, out: str) -> DataFrame:
    """Write the audit: per-order balances once, then the status breakdown, the
    never-paid figure, each violation list and the verdict, all read from them."""
    spark = t.orders.sparkSession
    audit.audited_balances(t.orders, t.order_payments).write.mode("overwrite") \
        .parquet(f"{out}/audited_balances")
    balances = spark.read.parquet(f"{out}/audited_balances")
    audit.payment_status_breakdown(t.orders).write.mode("overwrite").parquet(f"{out}/breakdown")
    audit.never_paid_total(balances).write.mode("overwrite").parquet(f"{out}/never_paid_total")
    audit.check_paid_mismatch(balances).write.mode("overwrite").parquet(f"{out}/paid_mismatch")
    audit.check_partial_covered(balances).write.mode("overwrite") \
        .parquet(f"{out}/partial_covered")
    audit.check_unpaid_with_payments(balances).write.mode("overwrite") \
        .parquet(f"{out}/unpaid_with_payments")
    audit.integrity_verdict(balances).write.mode("overwrite").parquet(f"{out}/verdict")
    return spark.read.parquet(f"{out}/verdict")


def run_store_credit_audit(t: PosTables, out: str) -> DataFrame:
    """Write the reconciliation of store credit once, and the customers whose orders and ledger
    differ as a list of violations next to it; returns the reconciliation."""
    spark = t.orders.sparkSession
    store_credit.reconcile_store_credit(t.order_payments, t.orders, t.ledger) \
        .write.parquet(f"{out}/reconciliation")
    reconciled = spark.read.parquet(f"{out}/reconciliation")
    reconciled.where(F.col("difference") != 0).write.parquet(f"{out}/violations")
    return reconciled


# ----------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the composed pages at their defaults.

def _sql():
    from tumbler.operators.billing import BILLING_TOTALS_SQL, COMPLETED_KPIS_SQL
    from tumbler.operators.ledger import (ALLOCATION_SQL, CUSTOMER_CREDIT_POSITIONS_SQL,
                                          _CASHFLOW_BODY_SQL)
    from tumbler.operators.operations import WIP_TOTALS_SQL
    from tumbler.operators.rfm import RFM_SEGMENTS_SQL
    from tumbler.operators.sales import MANAGEMENT_SUMMARY_SQL

    financial = f"""
WITH k AS ({COMPLETED_KPIS_SQL}), b AS ({BILLING_TOTALS_SQL}), w AS ({WIP_TOTALS_SQL}),
o AS (SELECT CAST(COUNT(*) AS BIGINT) AS n FROM pos_orders p
      JOIN customers c ON c.customer_id = p.customer_id
      WHERE p.execution_status IS NOT NULL AND p.execution_status <> 'CONCLUIDO'),
l AS (SELECT CAST(COALESCE(SUM(CASE
        WHEN transaction_type IN ('PAYMENT_RECEIVED', 'BONUS_ADDED', 'BALANCE_CORRECTION_CREDIT')
        THEN amount
        WHEN transaction_type IN ('SALE', 'DISCOUNT_APPLIED', 'BALANCE_CORRECTION_DEBIT')
        THEN -amount ELSE 0 END), 0) AS BIGINT) AS v FROM ledger_transactions)
SELECT k.*, b.*, w.total_count AS wip_count, w.total_value AS wip_value,
       w.unpaid_value AS wip_unpaid_value, o.n AS open_orders_count, l.v AS ledger_balance
FROM k, b, w, o, l
"""
    per_customer = """
WITH paid AS (
  SELECT order_id, SUM(amount) AS paid_sum, COUNT(*) AS payment_rows FROM order_payments
  WHERE order_id IS NOT NULL GROUP BY order_id),
b AS (
  SELECT o.customer_id, o.execution_status AS s, o.payment_status AS ps, o.total_amount,
         COALESCE(p.paid_sum, 0) AS total_paid, COALESCE(p.payment_rows > 0, FALSE) AS has_payment,
         o.total_amount - COALESCE(p.paid_sum, 0) AS remaining_balance
  FROM pos_orders o LEFT JOIN paid p ON p.order_id = o.order_id
  WHERE o.customer_id IS NOT NULL),
a AS (
  SELECT customer_id,
         COUNT(*) FILTER (WHERE s = 'CONCLUIDO') AS orders_count,
         COALESCE(SUM(total_amount) FILTER (WHERE s = 'CONCLUIDO'), 0) AS gross_revenue,
         COALESCE(SUM(total_paid) FILTER (WHERE s = 'CONCLUIDO'), 0) AS total_received,
         COUNT(*) FILTER (WHERE s = 'CONCLUIDO' AND has_payment) AS paid_orders_count,
         COUNT(*) FILTER (WHERE s = 'CONCLUIDO'
                          AND ps IN ('AGUARDANDO_PAGAMENTO', 'PAGO_PARCIALMENTE'))
           AS receivable_count,
         COALESCE(SUM(remaining_balance) FILTER (WHERE s = 'CONCLUIDO'
                          AND ps IN ('AGUARDANDO_PAGAMENTO', 'PAGO_PARCIALMENTE')), 0)
           AS receivable_remaining,
         COUNT(*) FILTER (WHERE s IS NOT NULL AND s <> 'CONCLUIDO') AS open_orders_count,
         COALESCE(SUM(remaining_balance) FILTER (WHERE s IN ('EM_EXECUCAO',
                          'AGUARDANDO_ENTREGA', 'AGUARDANDO_RETIRADA')
                          AND (ps IS NULL OR ps <> 'PAGO')), 0) AS wip_unpaid_value
  FROM b GROUP BY customer_id),
l AS (
  SELECT customer_id, SUM(CASE
        WHEN transaction_type IN ('PAYMENT_RECEIVED', 'BONUS_ADDED', 'BALANCE_CORRECTION_CREDIT')
        THEN amount
        WHEN transaction_type IN ('SALE', 'DISCOUNT_APPLIED', 'BALANCE_CORRECTION_DEBIT')
        THEN -amount ELSE 0 END) AS v
  FROM ledger_transactions GROUP BY customer_id)
SELECT c.customer_id,
       CAST(COALESCE(a.orders_count, 0) AS BIGINT) AS orders_count,
       CAST(COALESCE(a.gross_revenue, 0) AS BIGINT) AS gross_revenue,
       CAST(COALESCE(a.total_received, 0) AS BIGINT) AS total_received,
       CAST(COALESCE(a.paid_orders_count, 0) AS BIGINT) AS paid_orders_count,
       CAST(COALESCE(a.gross_revenue, 0) - COALESCE(a.total_received, 0) AS BIGINT)
         AS pending_balance,
       CAST(COALESCE(a.receivable_count, 0) AS BIGINT) AS receivable_count,
       CAST(COALESCE(a.receivable_remaining, 0) AS BIGINT) AS receivable_remaining,
       CAST(COALESCE(a.open_orders_count, 0) AS BIGINT) AS open_orders_count,
       CAST(COALESCE(a.wip_unpaid_value, 0) AS BIGINT) AS wip_unpaid_value,
       CAST(COALESCE(l.v, 0) AS BIGINT) AS ledger_balance
FROM customers c LEFT JOIN a ON a.customer_id = c.customer_id
LEFT JOIN l ON l.customer_id = c.customer_id
"""
    scorecard = f"""
WITH RECURSIVE {ALLOCATION_SQL}, {_CASHFLOW_BODY_SQL},
ms AS ({MANAGEMENT_SUMMARY_SQL})
SELECT COALESCE(ms.period, cf.period) AS period,
       CAST(COALESCE(ms.order_count, 0) AS BIGINT) AS order_count,
       CAST(COALESCE(ms.total_revenue, 0) AS BIGINT) AS total_revenue,
       CAST(COALESCE(ms.new_customer_count, 0) AS BIGINT) AS new_customer_count,
       COALESCE(ms.ticket_mean, 0.0) AS ticket_mean,
       CAST(COALESCE(cf.direct, 0) AS BIGINT) AS direct,
       CAST(COALESCE(cf.credit_used, 0) AS BIGINT) AS credit_used,
       CAST(COALESCE(cf.bonus_used, 0) AS BIGINT) AS bonus_used,
       CAST(COALESCE(cf.direct, 0) + COALESCE(cf.credit_used, 0) + COALESCE(cf.bonus_used, 0)
            AS BIGINT) AS collected
FROM ms FULL OUTER JOIN cf ON cf.period = ms.period
"""
    profile = f"""
WITH life AS (
  SELECT customer_id, COALESCE(SUM(total_amount), 0) AS total_revenue, COUNT(*) AS order_count,
         MIN(created_at) AS first_order_at, MAX(created_at) AS last_order_at
  FROM pos_orders WHERE customer_id IS NOT NULL GROUP BY customer_id),
paid AS (
  SELECT order_id, SUM(amount) AS paid_sum FROM order_payments
  WHERE order_id IS NOT NULL GROUP BY order_id),
owed AS (
  SELECT o.customer_id,
         SUM(CASE WHEN o.total_amount - COALESCE(p.paid_sum, 0) > 0
                  THEN o.total_amount - COALESCE(p.paid_sum, 0) END) AS owed
  FROM pos_orders o LEFT JOIN paid p ON p.order_id = o.order_id
  WHERE o.execution_status = 'CONCLUIDO' AND o.customer_id IS NOT NULL GROUP BY o.customer_id),
seg AS (SELECT customer_id, segment FROM ({RFM_SEGMENTS_SQL})),
credit AS (SELECT customer_id, payment_balance, bonus_balance
           FROM ({CUSTOMER_CREDIT_POSITIONS_SQL})),
l AS (
  SELECT customer_id, SUM(CASE
        WHEN transaction_type IN ('PAYMENT_RECEIVED', 'BONUS_ADDED', 'BALANCE_CORRECTION_CREDIT')
        THEN amount
        WHEN transaction_type IN ('SALE', 'DISCOUNT_APPLIED', 'BALANCE_CORRECTION_DEBIT')
        THEN -amount ELSE 0 END) AS v
  FROM ledger_transactions GROUP BY customer_id)
SELECT c.customer_id, c.name, CAST(COALESCE(life.total_revenue, 0) AS BIGINT) AS total_revenue,
       CAST(COALESCE(life.order_count, 0) AS BIGINT) AS order_count,
       life.first_order_at, life.last_order_at, seg.segment,
       CAST(COALESCE(owed.owed, 0) AS BIGINT) AS owed, credit.payment_balance,
       credit.bonus_balance, CAST(COALESCE(l.v, 0) AS BIGINT) AS ledger_balance
FROM customers c LEFT JOIN life ON life.customer_id = c.customer_id
LEFT JOIN owed ON owed.customer_id = c.customer_id
LEFT JOIN seg ON seg.customer_id = c.customer_id
LEFT JOIN credit ON credit.customer_id = c.customer_id
LEFT JOIN l ON l.customer_id = c.customer_id
"""
    return financial, per_customer, scorecard, profile


(FINANCIAL_SUMMARY_SQL, CUSTOMER_FINANCIAL_SUMMARY_SQL, PERIOD_SCORECARD_SQL,
 CUSTOMER_PROFILE_SNAPSHOT_SQL) = _sql()
