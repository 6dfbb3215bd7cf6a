"""Ingest a point-of-sale snapshot: read the seven raw tables with declared schemas,
parse the ledger's time text next to it, flag invalid rows, and write every table typed
(every input row kept) plus a quarantine of flagged rows.

Flagging never removes rows.  A row can carry several reasons.  Repeated rows (rows
equal in all columns) are counted per group of copies by aggregation, so a group of
copies holding a large share of a table never lands in one task; the quarantine lists
every copy beyond the first, generated in bounded chunks spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbler.functions.timestamps import ledger_time
from tumbler.operators.common import EXECUTION_STATUSES, PAYMENT_STATUSES
from tumbler.operators.ledger import CREDIT_TYPES, DEBIT_TYPES
from tumbler.sources.store import StoredRowsMismatch, counted_write
from tumbler.sources.tables import dealt, load_tables

#: (table, reason) pairs reported, in report order.
REASONS = (
    ("pos_orders", "unknown_customer"),
    ("pos_orders", "null_created_at"),
    ("pos_orders", "bad_execution_status"),
    ("pos_orders", "bad_payment_status"),
    ("order_items", "unknown_order"),
    ("order_items", "unknown_product"),
    ("order_payments", "null_order"),
    ("order_payments", "unknown_order"),
    ("order_payments", "null_method"),
    ("order_payments", "repeated_row"),
    ("ledger_transactions", "bad_timestamp"),
    ("ledger_transactions", "unknown_type"),
    ("order_changes", "repeated_row"),
)

#: Copies emitted per task when listing the repeated rows of one group.
COPY_CHUNK = 100_000


def _known(df: DataFrame, key: str, flag: str) -> DataFrame:
    return df.select(key).distinct().withColumn(flag, F.lit(True))


def _flagged(df: DataFrame, conditions: dict[str, object]) -> DataFrame:
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in conditions.items()]),
                       lambda x: x.isNotNull())
    return df.withColumn("__reasons", reasons)


def _row_quarantine(table: str, flagged: DataFrame, columns: list[str]) -> DataFrame:
    return (flagged.where(F.size("__reasons") > 0)
            .select(F.lit(table).alias("table_name"), F.explode("__reasons").alias("reason"),
                    F.to_json(F.struct(*columns)).alias("row")))


def _repeated_quarantine(table: str, df: DataFrame) -> DataFrame:
    cols = df.columns
    groups = (df.groupBy(*cols).agg((F.count(F.lit(1)) - 1).alias("__extra"))
              .where(F.col("__extra") > 0))
    chunks = groups.withColumn("__chunk", F.explode(F.sequence(
        F.lit(0), ((F.col("__extra") - 1) / COPY_CHUNK).cast("long"))))
    spread = chunks.repartition("__chunk", *cols)
    size = F.least(F.lit(COPY_CHUNK), F.col("__extra") - F.col("__chunk") * COPY_CHUNK)
    return (spread.select(*cols, F.explode(F.sequence(F.lit(1), size)).alias("__copy"))
            .select(F.lit(table).alias("table_name"), F.lit("repeated_row").alias("reason"),
                    F.to_json(F.struct(*cols)).alias("row")))


def flag_tables(spark: SparkSession, root: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """(typed tables, quarantine) of the snapshot under ``root``, both lazy."""
    t = load_tables(spark, root)
    known_orders = _known(dealt(t.orders, "order_id"), "order_id", "__known_order")
    orders = (t.orders.join(_known(t.customers, "customer_id", "__known_customer"),
                            "customer_id", "left"))
    orders_f = _flagged(orders, {
        "unknown_customer": F.col("customer_id").isNotNull() & F.col("__known_customer").isNull(),
        "null_created_at": F.col("created_at").isNull(),
        "bad_execution_status": F.coalesce(~F.col("execution_status").isin(*EXECUTION_STATUSES),
                                           F.lit(True)),
        "bad_payment_status": F.coalesce(~F.col("payment_status").isin(*PAYMENT_STATUSES),
                                         F.lit(True)),
    })
    items = (t.order_items.join(known_orders, "order_id", "left")
             .join(_known(t.products, "product_id", "__known_product"), "product_id", "left"))
    items_f = _flagged(items, {"unknown_order": F.col("__known_order").isNull(),
                               "unknown_product": F.col("__known_product").isNull()})
    payments = t.order_payments.join(known_orders, "order_id", "left")
    payments_f = _flagged(payments, {
        "null_order": F.col("order_id").isNull(),
        "unknown_order": F.col("order_id").isNotNull() & F.col("__known_order").isNull(),
        "null_method": F.col("method").isNull(),
    })
    ledger = t.ledger.withColumn("ts", ledger_time("timestamp"))
    ledger_f = _flagged(ledger, {
        "bad_timestamp": F.col("ts").isNull(),
        "unknown_type": F.coalesce(~F.col("transaction_type").isin(*CREDIT_TYPES, *DEBIT_TYPES),
                                   F.lit(True)),
    })
    typed = {
        "customers": t.customers,
        "products": t.products,
        "pos_orders": t.orders,
        "order_items": t.order_items,
        "order_payments": t.order_payments,
        "ledger_transactions": ledger,
        "order_changes": t.order_changes,
    }
    quarantine = (_row_quarantine("pos_orders", orders_f, t.orders.columns)
                  .unionByName(_row_quarantine("order_items", items_f, t.order_items.columns))
                  .unionByName(_row_quarantine("order_payments", payments_f,
                                               t.order_payments.columns))
                  .unionByName(_repeated_quarantine("order_payments", t.order_payments))
                  .unionByName(_row_quarantine("ledger_transactions", ledger_f, ledger.columns))
                  .unionByName(_repeated_quarantine("order_changes", t.order_changes)))
    return typed, quarantine


def flag_counts(quarantine: DataFrame) -> DataFrame:
    """Rows flagged per (table, reason), every reason listed, zeros included."""
    spark = quarantine.sparkSession
    listed = spark.createDataFrame(list(REASONS), "table_name string, reason string")
    counts = quarantine.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("n"))
    return (listed.join(counts, ["table_name", "reason"], "left")
            .select("table_name", "reason", F.coalesce("n", F.lit(0)).alias("flagged_rows")))


def ingest_pos_snapshot(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the typed tables to ``out/<table>`` and the quarantine to
    ``out/quarantine``; check every stored table against the rows that went
    into it; return the flag counts read back from the written quarantine."""
    typed, quarantine = flag_tables(spark, root)
    for name, df in typed.items():
        wrote = counted_write(df, lambda rows: rows.write.mode("overwrite").parquet(f"{out}/{name}"))
        stored = spark.read.parquet(f"{out}/{name}").count()
        if wrote != stored:
            raise StoredRowsMismatch(f"{name}: wrote {wrote} rows, stored {stored}")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return flag_counts(spark.read.parquet(f"{out}/quarantine"))


# ----------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the flag counts.

def _flag_counts_sql() -> str:
    from tumbler.operators.ledger import LEDGER_TIME_SQL

    return f"""
WITH {LEDGER_TIME_SQL},
c AS (
  SELECT 'pos_orders' AS table_name, 'unknown_customer' AS reason, COUNT(*) AS n
  FROM pos_orders WHERE customer_id IS NOT NULL
    AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'pos_orders', 'null_created_at', COUNT(*) FROM pos_orders
  WHERE created_at IS NULL
  UNION ALL SELECT 'pos_orders', 'bad_execution_status', COUNT(*) FROM pos_orders
  WHERE execution_status IS NULL OR execution_status NOT IN
    ('EM_EXECUCAO', 'AGUARDANDO_ENTREGA', 'AGUARDANDO_RETIRADA', 'CONCLUIDO', 'CANCELADO')
  UNION ALL SELECT 'pos_orders', 'bad_payment_status', COUNT(*) FROM pos_orders
  WHERE payment_status IS NULL OR payment_status NOT IN
    ('PAGO', 'PAGO_PARCIALMENTE', 'AGUARDANDO_PAGAMENTO')
  UNION ALL SELECT 'order_items', 'unknown_order', COUNT(*) FROM order_items
  WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM pos_orders
                                             WHERE order_id IS NOT NULL)
  UNION ALL SELECT 'order_items', 'unknown_product', COUNT(*) FROM order_items
  WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products
                                                 WHERE product_id IS NOT NULL)
  UNION ALL SELECT 'order_payments', 'null_order', COUNT(*) FROM order_payments
  WHERE order_id IS NULL
  UNION ALL SELECT 'order_payments', 'unknown_order', COUNT(*) FROM order_payments
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM pos_orders
                                                  WHERE order_id IS NOT NULL)
  UNION ALL SELECT 'order_payments', 'null_method', COUNT(*) FROM order_payments
  WHERE method IS NULL
  UNION ALL SELECT 'order_payments', 'repeated_row', COALESCE(SUM(n - 1), 0)
  FROM (SELECT order_id, amount, method, COUNT(*) AS n FROM order_payments GROUP BY ALL)
  UNION ALL SELECT 'ledger_transactions', 'bad_timestamp', COUNT(*) FROM parsed
  WHERE ts IS NULL
  UNION ALL SELECT 'ledger_transactions', 'unknown_type', COUNT(*) FROM ledger_transactions
  WHERE transaction_type IS NULL OR transaction_type NOT IN
    ('PAYMENT_RECEIVED', 'BONUS_ADDED', 'BALANCE_CORRECTION_CREDIT', 'SALE',
     'DISCOUNT_APPLIED', 'BALANCE_CORRECTION_DEBIT')
  UNION ALL SELECT 'order_changes', 'repeated_row', COALESCE(SUM(n - 1), 0)
  FROM (SELECT order_id, customer_id, total_amount, execution_status, payment_status,
               created_at, pickup_datetime, completed_at, paid_at, version, COUNT(*) AS n
        FROM order_changes GROUP BY ALL))
SELECT table_name, reason, CAST(n AS BIGINT) AS flagged_rows FROM c
"""


INGEST_FLAG_COUNTS_SQL = _flag_counts_sql()
