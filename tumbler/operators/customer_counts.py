"""Distinct customers of any calendar period from one small stored table.

Distinct counts don't add up: who orders in two months is one customer of the quarter.  So each month
keeps its customers as bitmaps, one per 32,768 neighbouring ids.  Bitmaps of several months merge into
those of any longer period, and the counts stay exact.  A new month is appended without another look at
the orders before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tumbler.functions.calendar import canonical_grain, period_key
from tumbler.functions.dates import DateLike
from tumbler.operators.sales import sales_orders

#: Periods that whole months make up.
GRAINS = ("month", "bimester", "trimester", "semester", "year")


def monthly_customers(orders: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """``month`` (its first day), ``bucket`` and ``customers``: who ordered in the month, as bitmaps."""
    month = F.date_trunc("month", "created_at").cast("timestamp_ntz").alias("month")
    return (sales_orders(orders, start, end)
            .groupBy(month, F.bitmap_bucket_number("customer_id").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("customer_id")).alias("customers")))


def distinct_customers(monthly: DataFrame, grain: str | None = "month") -> DataFrame:
    """Distinct customers per ``period`` of months or longer, from stored ``monthly_customers``."""
    grain = canonical_grain(grain)
    if grain not in GRAINS:
        raise ValueError(f"months don't make up periods of grain {grain!r}")
    merged = monthly.groupBy(period_key("month", grain).alias("period"), "bucket").agg(
        F.bitmap_count(F.bitmap_or_agg("customers")).alias("n"))
    return merged.groupBy("period").agg(F.sum("n").alias("distinct_customer_count"))


# ----------------------------------------------------------------------------------
# Reference SQL (DuckDB) for quarters.

QUARTERLY_CUSTOMERS_SQL = """
SELECT strftime(created_at, '%Y') || '-Q' || quarter(created_at) AS period,
       COUNT(DISTINCT customer_id) AS distinct_customer_count
FROM pos_orders WHERE customer_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1
"""
