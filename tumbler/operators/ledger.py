"""Store-credit ledger and cash flow.

Customers prepay (``PAYMENT_RECEIVED``), receive bonuses (``BONUS_ADDED``), and spend
(``SALE``, ``DISCOUNT_APPLIED``); staff correct balances either way.  The type carries
the sign: amounts are never negative.

The credit allocation replays each customer's ledger in time order and splits every
spend into prepaid credit first, then bonus, and the uncovered rest becomes debt; see
``ledger_replay``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tumbler.functions.calendar import canonical_grain, period_key
from tumbler.functions.dates import DateLike, as_date, filter_range
from tumbler.functions.ranking import rank_rows
from tumbler.functions.timestamps import ledger_time
from tumbler.operators.common import STORE_CREDIT_METHOD
from tumbler.operators.ledger_replay import (CREDIT_TYPES, DEBIT_TYPES, SALE, replay_ledger,
                                             signed_amount)

#: Statement labels of the six movement types (unknown types keep their raw code).
TYPE_LABELS = {
    "SALE": "Venda",
    "PAYMENT_RECEIVED": "Pagamento Recebido",
    "BONUS_ADDED": "Bônus Adicionado",
    "DISCOUNT_APPLIED": "Desconto Aplicado",
    "BALANCE_CORRECTION_CREDIT": "Ajuste (Crédito)",
    "BALANCE_CORRECTION_DEBIT": "Ajuste (Débito)",
}


def normalize_ledger_timestamps(ledger: DataFrame) -> DataFrame:
    """``transaction_id, raw, ts``: the stored time text and its parsed ledger time."""
    return ledger.select("transaction_id", F.col("timestamp").alias("raw"),
                         ledger_time("timestamp").alias("ts"))


def with_ledger_time(ledger: DataFrame) -> DataFrame:
    return ledger.withColumn("ts", ledger_time("timestamp"))


def ledger_totals(ledger: DataFrame, unknown_is_debit: bool = False) -> DataFrame:
    """``customer_id, balance, rows`` summed per customer over all ledger rows."""
    return ledger.groupBy("customer_id").agg(
        F.sum(signed_amount(unknown_is_debit=unknown_is_debit)).alias("balance"),
        F.count(F.lit(1)).alias("rows"))


def ledger_balance(ledger: DataFrame, customers: DataFrame, customer_id=None) -> DataFrame:
    """Per registered customer: credits minus debits over all time; unknown types
    (NULL, other case) count 0; 0 without rows; may be negative."""
    cust = customers.select("customer_id")
    if customer_id is not None:
        cust = cust.where(F.col("customer_id") == F.lit(customer_id).cast("long"))
    return (cust.join(ledger_totals(ledger), "customer_id", "left")
            .select("customer_id", F.coalesce("balance", F.lit(0)).alias("balance")))


def total_ledger_balance(ledger: DataFrame, customer_id=None) -> DataFrame:
    """One row, ``ledger_balance``: the balance of one customer or of the whole ledger."""
    rows = ledger
    if customer_id is not None:
        rows = rows.where(F.col("customer_id") == F.lit(customer_id).cast("long"))
    return rows.agg(F.coalesce(F.sum(signed_amount()), F.lit(0)).alias("ledger_balance"))


def customer_balances(ledger: DataFrame, customers: DataFrame, customer_id=None) -> DataFrame:
    """Statement header: contact details and current balance, where every non-credit
    movement counts as a debit; NULL for a customer without movements."""
    cust = customers
    if customer_id is not None:
        cust = cust.where(F.col("customer_id") == F.lit(customer_id).cast("long"))
    return (cust.join(ledger_totals(ledger, unknown_is_debit=True), "customer_id", "left")
            .select("customer_id", "name", "phone", "email",
                    F.col("balance").alias("current_balance")))


def customer_statement(ledger: DataFrame, customers: DataFrame, customer_id=None) -> DataFrame:
    """Statement lines of registered customers, newest first per customer (unparseable
    times last, then by ``seq`` descending), with label, class and sign."""
    rows = ledger
    if customer_id is not None:
        rows = rows.where(F.col("customer_id") == F.lit(customer_id).cast("long"))
    rows = rows.join(customers.select("customer_id"), "customer_id", "left_semi")
    t = F.col("transaction_type")
    label = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for kv in TYPE_LABELS.items()
                                                       for x in kv]), t), t)
    lines = rows.select(
        "customer_id", "transaction_id", F.col("timestamp").alias("raw"),
        ledger_time("timestamp").alias("ts"), "transaction_type", label.alias("type_label"),
        F.when(t.isin(*CREDIT_TYPES), "credit").when(t.isin(*DEBIT_TYPES), "debit")
        .otherwise("").alias("entry_class"),
        F.when(t.isin(*CREDIT_TYPES), "+").otherwise("-").alias("sign"),
        "description", "amount", "seq")
    ranked = rank_rows(lines, [F.col("ts").desc_nulls_last(), F.col("seq").desc()],
                       partition_by=["customer_id"])
    return ranked.drop("seq")


# ----------------------------------------------------------------------------------
# Credit allocation

ALLOCATION_COLUMNS = ("transaction_id", "customer_id", "ts", "transaction_type", "amount",
                      "from_payment", "from_bonus", "payment_delta", "bonus_delta",
                      "payment_balance", "bonus_balance")


def allocation_input(ledger: DataFrame) -> DataFrame:
    """Ledger rows that enter the replay: those with a valid ledger time."""
    return (ledger.select("transaction_id", "customer_id", ledger_time("timestamp").alias("ts"),
                          "transaction_type", "amount", "seq")
            .where(F.col("ts").isNotNull()))


def allocate_credit_with_seq(ledger: DataFrame) -> DataFrame:
    return replay_ledger(allocation_input(ledger))


def allocate_credit(ledger: DataFrame) -> DataFrame:
    """One row per replayed ledger row: the split of each spend into prepaid credit
    (``from_payment``) and bonus (``from_bonus``), the change of both balances and the
    balances after the row.  Rows with an unparseable time are skipped."""
    return allocate_credit_with_seq(ledger).select(*ALLOCATION_COLUMNS)


def customer_credit_positions(allocation: DataFrame, ledger: DataFrame,
                              customers: DataFrame) -> DataFrame:
    """Per customer with a replayed row: final prepaid, bonus and total balance (not
    floored: a negative prepaid balance is debt), last activity, and how many rows were
    replayed or skipped for an unparseable time.  ``allocation`` must carry ``seq``."""
    last = F.struct("ts", "seq")
    final = allocation.groupBy("customer_id").agg(
        F.max_by(F.struct("payment_balance", "bonus_balance", "ts"), last).alias("last"),
        F.count(F.lit(1)).alias("replayed_rows"))
    skipped = (ledger.where(ledger_time("timestamp").isNull())
               .groupBy("customer_id").agg(F.count(F.lit(1)).alias("skipped_rows")))
    return (final.join(customers.select("customer_id", "name"), "customer_id", "left")
            .join(skipped, "customer_id", "left")
            .select("customer_id", "name",
                    F.col("last.payment_balance").alias("payment_balance"),
                    F.col("last.bonus_balance").alias("bonus_balance"),
                    (F.col("last.payment_balance") + F.col("last.bonus_balance")).alias("total_balance"),
                    F.col("last.ts").alias("last_activity"), "replayed_rows",
                    F.coalesce("skipped_rows", F.lit(0)).alias("skipped_rows")))


def credit_positions_by_period(allocation: DataFrame, grain: str | None = "month") -> DataFrame:
    """Each customer's prepaid and bonus balance (not floored: negative prepaid is debt)
    at the close of every period in which the customer has replayed ledger rows, for
    following debts and liabilities customer by customer.  ``allocation`` must carry
    ``seq``; the last row of the period by (time, seq) holds the closing balances."""
    grain = canonical_grain(grain)
    closing = (allocation.groupBy("customer_id", period_key("ts", grain).alias("period"))
               .agg(F.max_by(F.struct("payment_balance", "bonus_balance"),
                             F.struct("ts", "seq")).alias("c"),
                    F.count(F.lit(1)).alias("rows")))
    return closing.select(
        "customer_id", "period", F.col("c.payment_balance").alias("payment_balance"),
        F.col("c.bonus_balance").alias("bonus_balance"),
        F.greatest(-F.col("c.payment_balance"), F.lit(0)).alias("debt"), "rows")


# ----------------------------------------------------------------------------------
# Cash flow


def direct_receipts(payments: DataFrame, orders: DataFrame, grain: str | None = "month",
                    start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Money received directly (any method but store credit; NULL methods drop), by
    the period of the order's ``paid_at``.  Payments are summed per order before they
    meet the orders."""
    per_order = (payments.where(F.col("method").isNotNull()
                                & (F.col("method") != STORE_CREDIT_METHOD)
                                & F.col("order_id").isNotNull())
                 .groupBy("order_id").agg(F.sum("amount").alias("direct")))
    paid = filter_range(orders.select("order_id", "paid_at").where(F.col("paid_at").isNotNull()),
                        "paid_at", start, end)
    return (per_order.join(paid, "order_id")
            .groupBy(period_key("paid_at", grain).alias("period"))
            .agg(F.sum("direct").alias("direct")))


def payment_method_mix(payments: DataFrame, orders: DataFrame, grain: str | None = "month",
                       start: DateLike = None, end: DateLike = None) -> DataFrame:
    """How customers pay: per period of the order's ``paid_at`` and payment method
    (store credit included, NULL methods as their own row), the number of payment rows,
    their sum and the method's share of the period's sum (0 unless it is positive).
    Payments are reduced per (order, method) before meeting the orders."""
    grain = canonical_grain(grain)
    per_order = (payments.where(F.col("order_id").isNotNull())
                 .groupBy("order_id", "method")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")))
    paid = filter_range(orders.select("order_id", "paid_at").where(F.col("paid_at").isNotNull()),
                        "paid_at", start, end)
    mix = (per_order.join(paid, "order_id")
           .groupBy(period_key("paid_at", grain).alias("period"), "method")
           .agg(F.sum("n").alias("payment_count"), F.sum("amount").alias("amount")))
    totals = mix.groupBy("period").agg(F.sum("amount").alias("period_amount"))
    return (mix.join(totals, "period")
            .select("period", "method", "payment_count", "amount",
                    F.when(F.col("period_amount") > 0,
                           F.col("amount") / F.col("period_amount") * 100.0)
                    .otherwise(0.0).alias("share_pct")))


def ledger_period_totals(allocation: DataFrame, grain: str | None = "month") -> DataFrame:
    """Per ledger period (all history): credit and bonus used by sales, and the change
    of prepaid and bonus balances.  The one pass over the allocation that both the
    cash flow and the credit stock read."""
    sale = F.col("transaction_type") == SALE
    return allocation.groupBy(period_key("ts", grain).alias("period")).agg(
        F.sum(F.when(sale, F.col("from_payment")).otherwise(0)).alias("credit_used"),
        F.sum(F.when(sale, F.col("from_bonus")).otherwise(0)).alias("bonus_used"),
        F.sum("payment_delta").alias("payment_delta"),
        F.sum("bonus_delta").alias("bonus_delta"))


def _label_window(df: DataFrame, grain, start: DateLike, end: DateLike) -> DataFrame:
    s, e = as_date(start), as_date(end)
    if s is not None:
        df = df.where(F.col("period") >= period_key(F.lit(s.isoformat()), grain))
    if e is not None:
        df = df.where(F.col("period") <= period_key(F.lit(e.isoformat()), grain))
    return df


def period_flow(receipts: DataFrame, ledger_periods: DataFrame, grain,
                start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Per period with receipts or ledger rows: money received, credit used, and the closing
    stock of credit.  The stock is a running sum of the balance changes over periods (a few
    thousand rows at most, so one ordered window is fine), floored at zero as totals; a period
    without ledger rows shows zero."""
    upto = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def stock(change: str) -> Column:
        return F.when(F.col(change).isNotNull(), F.greatest(F.lit(0), F.sum(change).over(upto)))

    rows = receipts.join(ledger_periods, "period", "full").select(
        "period", "direct", "credit_used", "bonus_used",
        stock("payment_delta").alias("payment_balance"), stock("bonus_delta").alias("bonus_balance"))
    return _label_window(rows, grain, start, end).select(
        "period", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in rows.columns[1:]])


def cashflow(payments: DataFrame, orders: DataFrame, allocation: DataFrame,
             grain: str | None = "month", start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Per period: direct receipts (cut by day), prepaid credit and bonus used by sales.
    Periods are those with receipts or any ledger row; the range then keeps whole
    periods by label."""
    grain = canonical_grain(grain)
    return period_flow(direct_receipts(payments, orders, grain, start, end),
                       ledger_period_totals(allocation, grain), grain, start, end).select(
        "period", "direct", "credit_used", "bonus_used")


def credit_stock(payments: DataFrame, orders: DataFrame, allocation: DataFrame,
                 grain: str | None = "month", start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Outstanding prepaid and bonus credit at the close of each cash-flow period."""
    grain = canonical_grain(grain)
    return period_flow(direct_receipts(payments, orders, grain, start, end),
                       ledger_period_totals(allocation, grain), grain, start, end).select(
        "period", "payment_balance", "bonus_balance")


def current_credit(allocation: DataFrame) -> DataFrame:
    """Prepaid and bonus credit outstanding now over all customers, each floored at 0."""
    return allocation.agg(
        F.greatest(F.lit(0), F.coalesce(F.sum("payment_delta"), F.lit(0))).alias("payment_balance"),
        F.greatest(F.lit(0), F.coalesce(F.sum("bonus_delta"), F.lit(0))).alias("bonus_balance"))


# ----------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the ledger reports at their defaults (month grain, no
# range).  The allocation is restated as a recursive query that walks each customer's
# rows one step at a time -- an independent formulation of the fold above.

LEDGER_TIME_SQL = r"""
norm AS (
  SELECT l.*, regexp_replace(regexp_replace(l.timestamp, ' ', 'T', 'g'), '(?s)\..*', '') AS n
  FROM ledger_transactions l),
bare AS (
  SELECT *, regexp_replace(n, '[+-][0-9]{2}:[0-9]{2}$', '') AS w FROM norm),
parsed AS (
  SELECT * EXCLUDE (n, w),
         CASE WHEN regexp_full_match(n, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2})?)?([+-][0-9]{2}:[0-9]{2})?')
              THEN try_strptime(CASE length(w) WHEN 10 THEN w || 'T00:00:00'
                                               WHEN 16 THEN w || ':00' ELSE w END,
                                '%Y-%m-%dT%H:%M:%S') END AS ts
  FROM bare)"""

NORMALIZE_LEDGER_TIMESTAMPS_SQL = f"""
WITH {LEDGER_TIME_SQL}
SELECT transaction_id, timestamp AS raw, ts FROM parsed
"""

LEDGER_BALANCE_SQL = """
WITH t AS (
  SELECT customer_id,
         SUM(CASE WHEN transaction_type IN ('PAYMENT_RECEIVED', 'BONUS_ADDED',
                                            'BALANCE_CORRECTION_CREDIT') THEN amount
                  WHEN transaction_type IN ('SALE', 'DISCOUNT_APPLIED',
                                            'BALANCE_CORRECTION_DEBIT') THEN -amount
                  ELSE 0 END) AS balance
  FROM ledger_transactions GROUP BY customer_id)
SELECT c.customer_id, CAST(COALESCE(t.balance, 0) AS BIGINT) AS balance
FROM customers c LEFT JOIN t ON t.customer_id = c.customer_id
"""

CUSTOMER_BALANCES_SQL = """
WITH t AS (
  SELECT customer_id,
         SUM(CASE WHEN transaction_type IN ('PAYMENT_RECEIVED', 'BONUS_ADDED',
                                            'BALANCE_CORRECTION_CREDIT') THEN amount
                  ELSE -amount END) AS balance
  FROM ledger_transactions GROUP BY customer_id)
SELECT c.customer_id, c.name, c.phone, c.email, CAST(t.balance AS BIGINT) AS current_balance
FROM customers c LEFT JOIN t ON t.customer_id = c.customer_id
"""

CUSTOMER_STATEMENT_SQL = f"""
WITH {LEDGER_TIME_SQL}
SELECT p.customer_id, p.transaction_id, p.timestamp AS raw, p.ts, p.transaction_type,
       CASE p.transaction_type WHEN 'SALE' THEN 'Venda'
            WHEN 'PAYMENT_RECEIVED' THEN 'Pagamento Recebido'
            WHEN 'BONUS_ADDED' THEN 'Bônus Adicionado'
            WHEN 'DISCOUNT_APPLIED' THEN 'Desconto Aplicado'
            WHEN 'BALANCE_CORRECTION_CREDIT' THEN 'Ajuste (Crédito)'
            WHEN 'BALANCE_CORRECTION_DEBIT' THEN 'Ajuste (Débito)'
            ELSE p.transaction_type END AS type_label,
       CASE WHEN p.transaction_type IN ('PAYMENT_RECEIVED', 'BONUS_ADDED',
                                        'BALANCE_CORRECTION_CREDIT') THEN 'credit'
            WHEN p.transaction_type IN ('SALE', 'DISCOUNT_APPLIED', 'BALANCE_CORRECTION_DEBIT')
            THEN 'debit' ELSE '' END AS entry_class,
       CASE WHEN p.transaction_type IN ('PAYMENT_RECEIVED', 'BONUS_ADDED',
                                        'BALANCE_CORRECTION_CREDIT') THEN '+' ELSE '-' END AS sign,
       p.description, p.amount,
       ROW_NUMBER() OVER (PARTITION BY p.customer_id ORDER BY p.ts DESC NULLS LAST, p.seq DESC)
         AS position
FROM parsed p WHERE p.customer_id IN (SELECT customer_id FROM customers)
"""


def _allocation_step(source: str) -> str:
    """One replay step over ``source`` rows carrying the previous state ``p0, b0``."""
    spend = "transaction_type IN ('SALE', 'DISCOUNT_APPLIED')"
    return f"""
  SELECT transaction_id, customer_id, ts, transaction_type, amount, seq, rn,
         up AS from_payment, ub AS from_bonus, dp AS payment_delta, db AS bonus_delta,
         p0 + dp AS payment_balance, b0 + db AS bonus_balance
  FROM (
    SELECT *,
           CASE WHEN transaction_type IN ('PAYMENT_RECEIVED', 'BALANCE_CORRECTION_CREDIT') THEN amount
                WHEN transaction_type = 'BALANCE_CORRECTION_DEBIT' THEN -amount
                WHEN {spend} THEN -(amount - ub) ELSE 0 END AS dp,
           CASE WHEN transaction_type = 'BONUS_ADDED' THEN amount
                WHEN {spend} THEN -ub ELSE 0 END AS db
    FROM (
      SELECT *,
             CASE WHEN {spend} THEN LEAST(amount, GREATEST(p0, 0)) ELSE 0 END AS up,
             CASE WHEN {spend} THEN LEAST(amount - LEAST(amount, GREATEST(p0, 0)),
                                          GREATEST(b0, 0)) ELSE 0 END AS ub
      FROM {source}) x) y"""


ALLOCATION_SQL = f"""
{LEDGER_TIME_SQL},
base AS (
  SELECT transaction_id, customer_id, ts, transaction_type, amount, seq,
         ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY ts, seq) AS rn
  FROM parsed WHERE ts IS NOT NULL),
alloc AS (
  {_allocation_step("(SELECT *, CAST(0 AS BIGINT) AS p0, CAST(0 AS BIGINT) AS b0 FROM base WHERE rn = 1)")}
  UNION ALL
  {_allocation_step('''(SELECT nb.*, f.payment_balance AS p0, f.bonus_balance AS b0
                        FROM alloc f JOIN base nb
                          ON nb.customer_id = f.customer_id AND nb.rn = f.rn + 1)''')})"""

ALLOCATE_CREDIT_SQL = f"""
WITH RECURSIVE {ALLOCATION_SQL}
SELECT transaction_id, customer_id, ts, transaction_type, amount,
       CAST(from_payment AS BIGINT) AS from_payment, CAST(from_bonus AS BIGINT) AS from_bonus,
       CAST(payment_delta AS BIGINT) AS payment_delta, CAST(bonus_delta AS BIGINT) AS bonus_delta,
       CAST(payment_balance AS BIGINT) AS payment_balance,
       CAST(bonus_balance AS BIGINT) AS bonus_balance
FROM alloc
"""

CURRENT_CREDIT_SQL = f"""
WITH RECURSIVE {ALLOCATION_SQL}
SELECT CAST(GREATEST(0, COALESCE(SUM(payment_delta), 0)) AS BIGINT) AS payment_balance,
       CAST(GREATEST(0, COALESCE(SUM(bonus_delta), 0)) AS BIGINT) AS bonus_balance
FROM alloc
"""

CUSTOMER_CREDIT_POSITIONS_SQL = f"""
WITH RECURSIVE {ALLOCATION_SQL},
last AS (
  SELECT customer_id, payment_balance, bonus_balance, ts,
         COUNT(*) OVER (PARTITION BY customer_id) AS replayed_rows,
         ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY rn DESC) AS k
  FROM alloc),
skipped AS (SELECT customer_id, COUNT(*) AS n FROM parsed WHERE ts IS NULL GROUP BY customer_id)
SELECT l.customer_id, c.name, CAST(l.payment_balance AS BIGINT) AS payment_balance,
       CAST(l.bonus_balance AS BIGINT) AS bonus_balance,
       CAST(l.payment_balance + l.bonus_balance AS BIGINT) AS total_balance,
       l.ts AS last_activity, CAST(l.replayed_rows AS BIGINT) AS replayed_rows,
       CAST(COALESCE(s.n, 0) AS BIGINT) AS skipped_rows
FROM last l LEFT JOIN customers c ON c.customer_id = l.customer_id
LEFT JOIN skipped s ON s.customer_id = l.customer_id
WHERE l.k = 1
"""

DIRECT_RECEIPTS_SQL = """
SELECT strftime(o.paid_at, '%Y-%m') AS period, CAST(SUM(p.amount) AS BIGINT) AS direct
FROM order_payments p JOIN pos_orders o ON o.order_id = p.order_id
WHERE p.method IS NOT NULL AND p.method <> 'SALDO' AND o.paid_at IS NOT NULL
GROUP BY 1
"""

_LEDGER_PERIODS_SQL = """
lp AS (
  SELECT strftime(ts, '%Y-%m') AS period,
         SUM(CASE WHEN transaction_type = 'SALE' THEN from_payment ELSE 0 END) AS credit_used,
         SUM(CASE WHEN transaction_type = 'SALE' THEN from_bonus ELSE 0 END) AS bonus_used,
         SUM(payment_delta) AS payment_delta, SUM(bonus_delta) AS bonus_delta
  FROM alloc GROUP BY 1)"""

_CASHFLOW_BODY_SQL = f"""
{_LEDGER_PERIODS_SQL},
dr AS ({DIRECT_RECEIPTS_SQL}),
cf AS (
  SELECT COALESCE(dr.period, lp.period) AS period, CAST(COALESCE(dr.direct, 0) AS BIGINT) AS direct,
         CAST(COALESCE(lp.credit_used, 0) AS BIGINT) AS credit_used,
         CAST(COALESCE(lp.bonus_used, 0) AS BIGINT) AS bonus_used
  FROM dr FULL OUTER JOIN lp ON lp.period = dr.period),
st AS (
  SELECT period,
         GREATEST(0, SUM(payment_delta) OVER (ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING
                                                AND CURRENT ROW)) AS payment_balance,
         GREATEST(0, SUM(bonus_delta) OVER (ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING
                                              AND CURRENT ROW)) AS bonus_balance
  FROM lp)"""

CASHFLOW_SQL = f"""
WITH RECURSIVE {ALLOCATION_SQL}, {_CASHFLOW_BODY_SQL}
SELECT period, direct, credit_used, bonus_used FROM cf
"""

CREDIT_STOCK_SQL = f"""
WITH RECURSIVE {ALLOCATION_SQL}, {_CASHFLOW_BODY_SQL}
SELECT cf.period, CAST(COALESCE(st.payment_balance, 0) AS BIGINT) AS payment_balance,
       CAST(COALESCE(st.bonus_balance, 0) AS BIGINT) AS bonus_balance
FROM cf LEFT JOIN st ON st.period = cf.period
"""

CASHFLOW_REPORT_SQL = f"""
WITH RECURSIVE {ALLOCATION_SQL}, {_CASHFLOW_BODY_SQL}
SELECT cf.period, cf.direct, cf.credit_used, cf.bonus_used,
       CAST(COALESCE(st.payment_balance, 0) AS BIGINT) AS payment_balance,
       CAST(COALESCE(st.bonus_balance, 0) AS BIGINT) AS bonus_balance
FROM cf LEFT JOIN st ON st.period = cf.period
"""

PAYMENT_METHOD_MIX_SQL = """
WITH m AS (
  SELECT strftime(o.paid_at, '%Y-%m') AS period, p.method, COUNT(*) AS payment_count,
         SUM(p.amount) AS amount
  FROM order_payments p JOIN pos_orders o ON o.order_id = p.order_id
  WHERE o.paid_at IS NOT NULL GROUP BY 1, 2),
t AS (SELECT period, SUM(amount) AS period_amount FROM m GROUP BY period)
SELECT m.period, m.method, CAST(m.payment_count AS BIGINT) AS payment_count,
       CAST(m.amount AS BIGINT) AS amount,
       CASE WHEN t.period_amount > 0 THEN CAST(m.amount AS BIGINT) / CAST(t.period_amount AS BIGINT) * 100.0
            ELSE 0.0 END AS share_pct
FROM m JOIN t ON t.period = m.period
"""

CREDIT_POSITIONS_BY_PERIOD_SQL = f"""
WITH RECURSIVE {ALLOCATION_SQL},
c AS (
  SELECT customer_id, strftime(ts, '%Y-%m') AS period, payment_balance, bonus_balance,
         COUNT(*) OVER (PARTITION BY customer_id, strftime(ts, '%Y-%m')) AS n,
         ROW_NUMBER() OVER (PARTITION BY customer_id, strftime(ts, '%Y-%m')
                            ORDER BY ts DESC, seq DESC) AS k
  FROM alloc)
SELECT customer_id, period, CAST(payment_balance AS BIGINT) AS payment_balance,
       CAST(bonus_balance AS BIGINT) AS bonus_balance,
       CAST(GREATEST(-payment_balance, 0) AS BIGINT) AS debt, CAST(n AS BIGINT) AS rows
FROM c WHERE k = 1
"""
