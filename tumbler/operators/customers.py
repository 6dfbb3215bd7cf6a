"""Customers: the picker list, revenue ranking (Pareto), per-period revenue and ABC
concentration.  Orders are reduced per customer before any join or ranking, and every
ranking goes through the distributed ranking helper."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tumbler.functions.calendar import period_key
from tumbler.functions.dates import DateLike, filter_range
from tumbler.functions.ranking import rank_rows
from tumbler.operators.common import customer_names


def customer_directory(customers: DataFrame) -> DataFrame:
    """Every customer's id and name as stored, numbered by name (binary order), then id."""
    return rank_rows(customers.select("customer_id", "name"),
                     [F.col("name").asc(), F.col("customer_id").asc()])


def name_key(name: Column | str) -> Column:
    """A typed name with single spaces, compared without regard to case and accents, however
    the accents are stored."""
    n = F.col(name) if isinstance(name, str) else name
    return F.collate(F.trim(F.regexp_replace(n, r"\s+", " ")), "UNICODE_CI_AI")


def phone_key(phone: Column | str) -> Column:
    """Digits of a phone number; NULL when there are none."""
    p = F.col(phone) if isinstance(phone, str) else phone
    digits = F.regexp_replace(p, r"[^0-9]", "")
    return F.when(F.length(digits) > 0, digits)


def customer_duplicates(customers: DataFrame) -> DataFrame:
    """Customers registered more than once: same name (ignoring case, accents and extra
    spaces) and same phone digits under different ids.  One row per customer in such a
    group, with the group's smallest id as the record to keep and the group size.
    Groups are found by aggregation, never by pairing rows."""
    keyed = (customers.select("customer_id", "name", "phone",
                              name_key("name").alias("name_key"),
                              phone_key("phone").alias("phone_key"))
             .where(F.col("phone_key").isNotNull() & (F.length("name_key") > 0)))
    groups = (keyed.groupBy("name_key", "phone_key")
              .agg(F.min("customer_id").alias("keep_customer_id"),
                   F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") > 1))
    return keyed.join(groups, ["name_key", "phone_key"]).select(
        "customer_id", "name", "phone", "phone_key", "keep_customer_id", "group_size")


def customer_performance(orders: DataFrame, customers: DataFrame, start: DateLike = None,
                         end: DateLike = None) -> DataFrame:
    """Revenue and order count per registered customer (any status) in the range, and
    the grand total of those rows on every row.  Grouped by id: namesakes stay apart."""
    sel = filter_range(orders, "created_at", start, end).where(F.col("customer_id").isNotNull())
    per = sel.groupBy("customer_id").agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).alias("total_revenue"),
        F.count(F.lit(1)).alias("order_count"))
    rows = per.join(customer_names(customers), "customer_id", "inner")
    grand = rows.agg(F.coalesce(F.sum("total_revenue"), F.lit(0))).scalar()
    return rows.select("customer_id", "customer_name", "total_revenue", "order_count",
                       grand.alias("grand_total_revenue"))


def customer_pareto(performance: DataFrame) -> DataFrame:
    """Customers ranked by revenue (ties by id): position, share of the total, running
    revenue and share, and average ticket in cents."""
    narrow = performance.select("customer_id", "total_revenue", "order_count", "grand_total_revenue")
    ranked = rank_rows(narrow, [F.col("total_revenue").desc(), F.col("customer_id").asc()],
                       running={"cumulative_revenue": F.col("total_revenue")})
    g = F.col("grand_total_revenue")
    pct = lambda c: F.when(g > 0, F.col(c) / g * 100.0).otherwise(0.0)
    return ranked.select(
        "customer_id", "position", "total_revenue", pct("total_revenue").alias("pct_of_total"),
        F.col("cumulative_revenue").cast("long").alias("cumulative_revenue"),
        pct("cumulative_revenue").alias("cumulative_pct"),
        F.when(F.col("order_count") > 0, F.col("total_revenue") / F.col("order_count"))
        .otherwise(0.0).alias("average_ticket"))


def customer_period_revenue(orders: DataFrame, grain=None, start: DateLike = None,
                            end: DateLike = None) -> DataFrame:
    """Revenue per period and customer (no customer join: NULL is a customer) with the
    period's total."""
    sel = filter_range(orders, "created_at", start, end).where(F.col("created_at").isNotNull())
    per = sel.groupBy(period_key("created_at", grain).alias("period"), "customer_id").agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).alias("revenue"))
    totals = per.groupBy("period").agg(F.sum("revenue").alias("period_revenue"))
    return per.join(totals, "period").select("period", "customer_id", "revenue", "period_revenue")


def abc_concentration(period_revenue: DataFrame) -> DataFrame:
    """Per period, customers in class A (running share of revenue at most 50%) and
    class B (above 50%, at most 80%), by revenue descending, ties by id with NULL last.
    The customer crossing a threshold falls into the next class.  Shares are compared
    as exact integers: 2*cum <= T and 5*cum <= 4*T."""
    ranked = rank_rows(period_revenue,
                       [F.col("revenue").desc(), F.col("customer_id").asc_nulls_last()],
                       partition_by=["period"], running={"cum": F.col("revenue")})
    t, cum = F.col("period_revenue"), F.col("cum")
    in_a = (t > 0) & (2 * cum <= t)
    in_b = (t > 0) & (2 * cum > t) & (5 * cum <= 4 * t)
    return ranked.groupBy("period").agg(F.count_if(in_a).alias("count_a"),
                                        F.count_if(in_b).alias("count_b"))


# ----------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the customer reports at their defaults.

CUSTOMER_DIRECTORY_SQL = """
SELECT customer_id, name, ROW_NUMBER() OVER (ORDER BY name, customer_id) AS position
FROM customers
"""

CUSTOMER_PERFORMANCE_SQL = """
WITH per AS (
  SELECT customer_id, COALESCE(SUM(total_amount), 0) AS total_revenue, COUNT(*) AS order_count
  FROM pos_orders WHERE customer_id IS NOT NULL GROUP BY customer_id),
r AS (
  SELECT p.customer_id, c.name AS customer_name, CAST(p.total_revenue AS BIGINT) AS total_revenue,
         CAST(p.order_count AS BIGINT) AS order_count
  FROM per p JOIN customers c ON c.customer_id = p.customer_id)
SELECT customer_id, customer_name, total_revenue, order_count,
       CAST(SUM(total_revenue) OVER () AS BIGINT) AS grand_total_revenue
FROM r
"""

CUSTOMER_PARETO_SQL = f"""
WITH p AS ({CUSTOMER_PERFORMANCE_SQL}),
r AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY total_revenue DESC, customer_id) AS position,
         SUM(total_revenue) OVER (ORDER BY total_revenue DESC, customer_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM p)
SELECT customer_id, position, total_revenue,
       CASE WHEN grand_total_revenue > 0 THEN total_revenue / grand_total_revenue * 100.0
            ELSE 0.0 END AS pct_of_total,
       CAST(cum AS BIGINT) AS cumulative_revenue,
       CASE WHEN grand_total_revenue > 0 THEN CAST(cum AS BIGINT) / grand_total_revenue * 100.0
            ELSE 0.0 END AS cumulative_pct,
       CASE WHEN order_count > 0 THEN total_revenue / order_count ELSE 0.0 END AS average_ticket
FROM r
"""

CUSTOMER_PERIOD_REVENUE_SQL = """
WITH per AS (
  SELECT strftime(created_at, '%Y-%m') AS period, customer_id,
         CAST(COALESCE(SUM(total_amount), 0) AS BIGINT) AS revenue
  FROM pos_orders WHERE created_at IS NOT NULL GROUP BY 1, 2)
SELECT period, customer_id, revenue,
       CAST(SUM(revenue) OVER (PARTITION BY period) AS BIGINT) AS period_revenue
FROM per
"""

ABC_CONCENTRATION_SQL = f"""
WITH r AS ({CUSTOMER_PERIOD_REVENUE_SQL}),
c AS (
  SELECT period, period_revenue AS t,
         SUM(revenue) OVER (PARTITION BY period ORDER BY revenue DESC, customer_id NULLS LAST
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM r)
SELECT period,
       CAST(COUNT(*) FILTER (WHERE t > 0 AND 2 * cum <= t) AS BIGINT) AS count_a,
       CAST(COUNT(*) FILTER (WHERE t > 0 AND 2 * cum > t AND 5 * cum <= 4 * t) AS BIGINT)
         AS count_b
FROM c GROUP BY period
"""

CUSTOMER_DUPLICATES_SQL = r"""
WITH k AS (
  SELECT customer_id, name, phone,
         trim(regexp_replace(lower(strip_accents(name)), '\s+', ' ', 'g')) AS name_key,
         NULLIF(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone_key
  FROM customers),
v AS (SELECT * FROM k WHERE phone_key IS NOT NULL AND length(name_key) > 0),
g AS (SELECT name_key, phone_key, MIN(customer_id) AS keep_customer_id,
             COUNT(*) AS group_size
      FROM v GROUP BY name_key, phone_key HAVING COUNT(*) > 1)
SELECT v.customer_id, v.name, v.phone, v.phone_key, g.keep_customer_id,
       CAST(g.group_size AS BIGINT) AS group_size
FROM v JOIN g ON g.name_key = v.name_key AND g.phone_key = v.phone_key
"""
