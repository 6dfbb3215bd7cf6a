"""Report sinks: generic writers and the bulk export of chosen orders as flat,
display-formatted rows (item lines, a total per order, a grand total)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tumbler.functions.money import brl, day_first
from tumbler.operators.billing import order_lines, selected_orders
from tumbler.operators.common import customer_names
from tumbler.session import new_work_dir


def write_report(df: DataFrame, path: str, fmt: str = "json") -> None:
    """Write a report as JSON records (nested columns kept), Parquet or CSV."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.options(header=True, ignoreLeadingWhiteSpace=False,
                       ignoreTrailingWhiteSpace=False).csv(path)
    else:
        writer.format(fmt).save(path)


REPORT_COLUMNS = ("row_type", "order_id", "customer_name", "line_no", "product_name",
                  "quantity", "unit_price", "total_price", "amount", "order_count",
                  "amount_display", "completed_display")


def order_report_rows(orders: DataFrame, customers: DataFrame, items: DataFrame,
                      products: DataFrame, order_ids=None) -> DataFrame:
    """Flat export rows of the chosen orders of registered customers.  The grand total
    adds the orders' own totals (NULL as 0), not their lines."""
    sel = (selected_orders(orders, order_ids)
           .join(customer_names(customers), "customer_id")
           .select("order_id", "customer_name", "total_amount", "completed_at"))
    lines = (order_lines(items, products).join(sel, "order_id")
             .select("order_id", "customer_name", "order_item_id", "product_name", "quantity",
                     "unit_price", "total_price", "completed_at"))
    numbered = lines.withColumn("line_no", F.row_number().over(
        Window.partitionBy("order_id").orderBy("order_item_id")))
    null = lambda kind: F.lit(None).cast(kind)
    item_rows = numbered.select(
        F.lit("item").alias("row_type"), "order_id", "customer_name",
        F.col("line_no").cast("int").alias("line_no"), "product_name", "quantity", "unit_price",
        "total_price", F.col("total_price").alias("amount"), null("long").alias("order_count"),
        brl("total_price").alias("amount_display"),
        day_first("completed_at").alias("completed_display"))
    amount = F.coalesce("total_amount", F.lit(0))
    total_rows = sel.select(
        F.lit("order_total").alias("row_type"), "order_id", "customer_name",
        null("int").alias("line_no"), null("string").alias("product_name"),
        null("double").alias("quantity"), null("long").alias("unit_price"),
        null("long").alias("total_price"), amount.alias("amount"),
        F.lit(1).cast("long").alias("order_count"), brl(amount).alias("amount_display"),
        day_first("completed_at").alias("completed_display"))
    grand = sel.agg(F.coalesce(F.sum(amount), F.lit(0)).alias("amount"),
                    F.count(F.lit(1)).alias("order_count"))
    grand_row = grand.select(
        F.lit("grand_total").alias("row_type"), null("long").alias("order_id"),
        null("string").alias("customer_name"), null("int").alias("line_no"),
        null("string").alias("product_name"), null("double").alias("quantity"),
        null("long").alias("unit_price"), null("long").alias("total_price"), "amount",
        "order_count", brl("amount").alias("amount_display"),
        null("string").alias("completed_display"))
    return item_rows.unionByName(total_rows).unionByName(grand_row).select(*REPORT_COLUMNS)


def export_order_report(orders: DataFrame, customers: DataFrame, items: DataFrame,
                        products: DataFrame, path: str, order_ids=None) -> DataFrame:
    """Write the export rows as quoted text with a header row under ``path`` and return them.

    The rows are computed once, into a Parquet table in the shared folder, which the text is
    written from and which is returned: text can't tell an empty name from a missing one.
    Quotes in names are doubled and line breaks stay, as spreadsheet programs expect."""
    rows = order_report_rows(orders, customers, items, products, order_ids)
    spark = rows.sparkSession
    table = new_work_dir(spark, "order_report_rows")
    rows.write.parquet(table)
    written = spark.read.parquet(table)
    written.write.mode("overwrite").options(
        header=True, quoteAll=True, escape='"', ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False).csv(path)
    return written


# ----------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the export rows of every order.

def _brl_sql(x: str) -> str:
    return (f"'R$ ' || CASE WHEN {x} < 0 THEN '-' ELSE '' END || "
            f"replace(format('{{:,}}', abs({x}) // 100), ',', '.') || ',' || "
            f"lpad(CAST(abs({x}) % 100 AS VARCHAR), 2, '0')")


ORDER_REPORT_ROWS_SQL = f"""
WITH sel AS (
  SELECT o.order_id, c.name AS customer_name, o.total_amount, o.completed_at
  FROM pos_orders o JOIN customers c ON c.customer_id = o.customer_id),
lines AS (
  SELECT i.order_id, s.customer_name, p.name AS product_name, i.quantity, i.unit_price,
         i.total_price, s.completed_at,
         ROW_NUMBER() OVER (PARTITION BY i.order_id ORDER BY i.order_item_id) AS line_no
  FROM order_items i JOIN products p ON p.product_id = i.product_id
  JOIN sel s ON s.order_id = i.order_id)
SELECT 'item' AS row_type, order_id, customer_name, CAST(line_no AS INTEGER) AS line_no,
       product_name, quantity, unit_price, total_price, total_price AS amount,
       CAST(NULL AS BIGINT) AS order_count, {_brl_sql("total_price")} AS amount_display,
       COALESCE(strftime(completed_at, '%d/%m/%Y'), 'N/A') AS completed_display
FROM lines
UNION ALL
SELECT 'order_total', order_id, customer_name, NULL, NULL, NULL, NULL, NULL,
       COALESCE(total_amount, 0), 1, {_brl_sql("COALESCE(total_amount, 0)")},
       COALESCE(strftime(completed_at, '%d/%m/%Y'), 'N/A')
FROM sel
UNION ALL
SELECT 'grand_total', NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       CAST(COALESCE(SUM(COALESCE(total_amount, 0)), 0) AS BIGINT), COUNT(*),
       {_brl_sql("CAST(COALESCE(SUM(COALESCE(total_amount, 0)), 0) AS BIGINT)")}, NULL
FROM sel
"""
