"""Cohort retention: customers grouped by the period of their first order ever and
followed through the calendar periods in which they order again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tumbler.functions.calendar import canonical_grain, period_key
from tumbler.functions.dates import DateLike
from tumbler.operators.sales import customer_periods, first_periods


def cohort_activity(orders: DataFrame, grain=None, start: DateLike = None,
                    end: DateLike = None) -> DataFrame:
    """Distinct active customers per (cohort period, activity period).  The cohort
    ignores the range; the range filters activity only."""
    grain = canonical_grain(grain)
    active = customer_periods(orders, grain, start, end).select(
        F.col("period").alias("activity_period"), "customer_id")
    return (active.join(first_periods(orders, grain), "customer_id")
            .groupBy(F.col("first_period").alias("cohort_period"), "activity_period")
            .agg(F.count(F.lit(1)).alias("active_customers")))


def cohort_retention(activity: DataFrame) -> DataFrame:
    """Adds the cohort's size (its activity in its own period, else 0) and retention
    as a percentage of it (0 unless the size is positive).  The activity table has at
    most periods x periods rows, so a window per cohort is small."""
    own = F.when(F.col("activity_period") == F.col("cohort_period"), F.col("active_customers"))
    size = F.coalesce(F.max(own).over(Window.partitionBy("cohort_period")), F.lit(0))
    return (activity.withColumn("cohort_size", size.cast("long"))
            .withColumn("retention_pct",
                        F.when(F.col("cohort_size") > 0,
                               F.col("active_customers") / F.col("cohort_size") * 100.0)
                        .otherwise(0.0))
            .select("cohort_period", "activity_period", "active_customers", "cohort_size",
                    "retention_pct"))


def cohort_period_totals(activity: DataFrame) -> DataFrame:
    """Active customers per activity period over all cohorts."""
    return activity.groupBy("activity_period").agg(
        F.sum("active_customers").alias("total_active"))


def cohort_matrix(retention: DataFrame, periods=None) -> DataFrame:
    """One row per cohort with its size and one retention column per calendar activity
    period (labels sorted); cells before the cohort or without activity are NULL.
    ``periods`` fixes the columns; without it they are the distinct activity periods,
    a calendar-bounded list."""
    if periods is None:
        periods = sorted(r[0] for r in retention.select("activity_period").distinct().collect())
    sizes = retention.groupBy("cohort_period").agg(F.max("cohort_size").alias("cohort_size"))
    grid = (retention.groupBy("cohort_period").pivot("activity_period", list(periods))
            .agg(F.first("retention_pct")))
    return sizes.join(grid, "cohort_period").orderBy("cohort_period")


# ----------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the cohort reports at their defaults.

COHORT_ACTIVITY_SQL = """
WITH s AS (SELECT customer_id, created_at FROM pos_orders
           WHERE customer_id IS NOT NULL AND created_at IS NOT NULL),
f AS (SELECT customer_id, strftime(MIN(created_at), '%Y-%m') AS cohort_period FROM s
      GROUP BY customer_id)
SELECT f.cohort_period, strftime(s.created_at, '%Y-%m') AS activity_period,
       CAST(COUNT(DISTINCT s.customer_id) AS BIGINT) AS active_customers
FROM s JOIN f ON f.customer_id = s.customer_id GROUP BY 1, 2
"""

COHORT_RETENTION_SQL = f"""
WITH a AS ({COHORT_ACTIVITY_SQL}),
z AS (SELECT *, CAST(COALESCE(MAX(CASE WHEN activity_period = cohort_period
                                       THEN active_customers END)
                                  OVER (PARTITION BY cohort_period), 0) AS BIGINT) AS cohort_size
      FROM a)
SELECT cohort_period, activity_period, active_customers, cohort_size,
       CASE WHEN cohort_size > 0 THEN active_customers / cohort_size * 100.0 ELSE 0.0 END
         AS retention_pct
FROM z
"""

COHORT_PERIOD_TOTALS_SQL = f"""
WITH a AS ({COHORT_ACTIVITY_SQL})
SELECT activity_period, CAST(SUM(active_customers) AS BIGINT) AS total_active
FROM a GROUP BY activity_period
"""
