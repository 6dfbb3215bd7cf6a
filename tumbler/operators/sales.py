"""Sales over time: per-period orders, revenue, customers (new and returning), ticket
and per-customer statistics, value lists, the order-value histogram and the running
evolution inside each period.

Everything keys on ``created_at`` and counts orders of every status.  Orders are first
reduced to one row per (period, customer) -- partial aggregation keeps a walk-in
account with a tenth of all orders from skewing the shuffle -- and every per-period
figure is computed from that reduced table, so no aggregate needs a distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tumbler.functions.calendar import canonical_grain, period_key, period_position
from tumbler.functions.dates import DateLike, as_date, day_start, filter_range
from tumbler.functions.stats import exact_median


def sales_orders(orders: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Orders with a customer and a creation time, in the creation-date range."""
    sel = filter_range(orders, "created_at", start, end)
    return sel.select("order_id", "customer_id", "total_amount", "created_at").where(
        F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())


def customer_periods(orders: DataFrame, grain=None, start: DateLike = None,
                     end: DateLike = None) -> DataFrame:
    """``period, customer_id, orders, revenue`` (revenue NULL when every amount is)."""
    return (sales_orders(orders, start, end)
            .groupBy(period_key("created_at", grain).alias("period"), "customer_id")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue")))


def first_periods(orders: DataFrame, grain=None) -> DataFrame:
    """``customer_id, first_period``: the period of each customer's first order ever,
    whatever the report's range."""
    return (orders.where(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
            .groupBy("customer_id").agg(F.min("created_at").alias("first_at"))
            .select("customer_id", period_key("first_at", grain).alias("first_period")))


def summary_measures() -> list[Column]:
    """Aggregates over the (period, customer) rows of a period."""
    return [F.sum("orders").alias("order_count"),
            F.coalesce(F.sum("revenue"), F.lit(0)).alias("total_revenue"),
            F.count(F.lit(1)).alias("distinct_customer_count")]


def period_summary_from(cp: DataFrame) -> DataFrame:
    return cp.groupBy("period").agg(*summary_measures())


def period_summary(orders: DataFrame, grain=None, start: DateLike = None,
                   end: DateLike = None) -> DataFrame:
    """Per period: orders, revenue and distinct customers (orders of every status)."""
    return period_summary_from(customer_periods(orders, grain, start, end))


def new_and_returning() -> list[Column]:
    """Aggregates over (period, customer) rows that carry the customer's first period."""
    new = F.col("first_period") == F.col("period")
    return [F.count_if(new).alias("new_customer_count"), F.count_if(~new).alias("returning_customer_count")]


def new_vs_returning_from(cp: DataFrame, firsts: DataFrame) -> DataFrame:
    return (cp.select("period", "customer_id").join(firsts, "customer_id")
            .groupBy("period").agg(*new_and_returning()))


def new_vs_returning(orders: DataFrame, grain=None, start: DateLike = None,
                     end: DateLike = None) -> DataFrame:
    """Per period: customers ordering for the first time ever, and those coming back."""
    return new_vs_returning_from(customer_periods(orders, grain, start, end),
                                 first_periods(orders, grain))


def ticket_mean() -> Column:
    """Mean order value of a period summary's row (0 unless revenue is positive)."""
    mean = F.when(F.col("total_revenue") > 0, F.col("total_revenue") / F.col("order_count"))
    return F.coalesce(mean, F.lit(0.0)).alias("ticket_mean")


def ticket_stats_from(summary: DataFrame, medians: DataFrame) -> DataFrame:
    """Ticket mean from the period summary, median from ``period, median`` rows."""
    medians = medians.withColumnRenamed("median", "ticket_median")
    return (summary.join(medians, "period", "left")
            .select("period", ticket_mean(),
                    F.coalesce("ticket_median", F.lit(0.0)).alias("ticket_median")))


def ticket_stats(orders: DataFrame, grain=None, start: DateLike = None,
                 end: DateLike = None) -> DataFrame:
    """Mean order value (0 unless revenue is positive) and exact median per period."""
    grain = canonical_grain(grain)
    selected = sales_orders(orders, start, end).withColumn("period",
                                                           period_key("created_at", grain))
    return ticket_stats_from(period_summary(orders, grain, start, end),
                             exact_median(selected, ["period"], "total_amount"))


def revenue_per_customer_stats_from(cp: DataFrame) -> DataFrame:
    """Mean and median of the (period, customer) revenues."""
    valued = cp.where(F.col("revenue").isNotNull())
    means = valued.groupBy("period").agg(F.avg("revenue").alias("revenue_mean"))
    medians = exact_median(valued, ["period"], "revenue", "revenue_median")
    periods = cp.select("period").distinct()
    return (periods.join(means, "period", "left").join(medians, "period", "left")
            .select("period", F.coalesce("revenue_mean", F.lit(0.0)).alias("revenue_mean"),
                    F.coalesce("revenue_median", F.lit(0.0)).alias("revenue_median")))


def revenue_per_customer_stats(orders: DataFrame, grain=None, start: DateLike = None,
                               end: DateLike = None) -> DataFrame:
    """Mean and exact median of per-customer revenue in each period."""
    return revenue_per_customer_stats_from(customer_periods(orders, grain, start, end))


def period_value_lists(orders: DataFrame, grain=None, start: DateLike = None,
                       end: DateLike = None) -> DataFrame:
    """The raw values behind the statistics, as ascending lists.  These lists grow with
    the data (one entry per order); use them for drill-down, not for the statistics."""
    grain = canonical_grain(grain)
    tickets = (sales_orders(orders, start, end)
               .groupBy(period_key("created_at", grain).alias("period"))
               .agg(F.sort_array(F.collect_list("total_amount")).alias("ticket_values")))
    per_customer = (customer_periods(orders, grain, start, end).groupBy("period")
                    .agg(F.sort_array(F.collect_list("revenue")).alias("revenue_per_customer_values")))
    return tickets.join(per_customer, "period", "full").select(
        "period", F.coalesce("ticket_values", F.array().cast("array<bigint>")).alias("ticket_values"),
        F.coalesce("revenue_per_customer_values", F.array().cast("array<bigint>"))
        .alias("revenue_per_customer_values"))


def order_values(orders: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Every order amount in the creation-date range (any status, NULLs kept)."""
    return filter_range(orders, "created_at", start, end).select("order_id", "total_amount")


def order_value_histogram(values: DataFrame, bucket_size: float | None = None) -> DataFrame:
    """Equal-width histogram of ``total_amount / 100`` (NULL counts as 0), empty buckets
    kept.  The width is ``bucket_size`` when positive, else derived from the value
    range and the square root of the count (at most 10 buckets).  One tiny aggregate
    gives the bounds, read as scalar subqueries to bucket every value in parallel."""
    v = (F.coalesce(F.col("total_amount"), F.lit(0)) / 100.0).alias("v")
    vals = values.select(v)
    stats = vals.agg(F.count(F.lit(1)).alias("n"), F.floor(F.min("v")).alias("lo"),
                     F.ceil(F.max("v")).alias("hi"))
    if bucket_size is not None and bucket_size > 0:
        width = F.lit(float(bucket_size))
    else:
        slots = F.least(F.lit(10), F.ceil(F.sqrt(F.col("n").cast("double"))))
        width = F.when(F.col("hi") > F.col("lo"),
                       F.ceil((F.col("hi") - F.col("lo")) / slots).cast("double")).otherwise(10.0)
    bounds = (stats.where(F.col("n") > 0)
              .select("lo", width.alias("width"), "hi")
              .withColumn("k", F.ceil((F.col("hi") - F.col("lo")) / F.col("width")).cast("int"))
              .where(F.col("k") > 0))
    b = bounds.select(F.struct("lo", "width", "k")).scalar()  # one row, or none
    lo, w, k = b["lo"], b["width"], b["k"]
    counts = (vals.select(F.least(F.floor((F.col("v") - lo) / w), k - 1).cast("int").alias("bucket"))
              .groupBy("bucket").agg(F.count(F.lit(1)).alias("count")))
    # Buckets 0..k-1; without bounds the sequence is NULL and explodes to nothing.
    grid = values.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(0), k - 1)).alias("bucket"))
    return (grid.join(counts, "bucket", "left")
            .select(F.col("bucket").cast("int").alias("bucket"),
                    (lo + F.col("bucket") * w).cast("double").alias("lower"),
                    (lo + F.col("bucket") * w + w).cast("double").alias("upper"),
                    F.coalesce("count", F.lit(0)).alias("count")))


EVOLUTION_GRAINS = ("week", "month", "bimester", "trimester", "semester", "year")


def cumulative_evolution(orders: DataFrame, grain=None, metric: str = "revenue",
                         start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Running revenue (in currency units) or order count inside each period, by
    position in the period (week: Sunday 0 first).  Only positions with orders appear.
    A period has at most 31 positions, so the per-period window is tiny."""
    grain = canonical_grain(grain)
    if grain not in EVOLUTION_GRAINS:
        raise ValueError(f"cumulative evolution has no {grain!r} grain")
    if metric not in ("revenue", "orders"):
        raise ValueError(f"unknown metric {metric!r}; expected 'revenue' or 'orders'")
    sel = filter_range(orders, "created_at", start, end).where(F.col("created_at").isNotNull())
    value = (F.coalesce(F.sum("total_amount"), F.lit(0)) if metric == "revenue"
             else F.count(F.lit(1)))
    per_x = sel.groupBy(period_key("created_at", grain).alias("period"),
                        period_position("created_at", grain).alias("x")).agg(value.alias("v"))
    upto = Window.partitionBy("period").orderBy("x").rowsBetween(Window.unboundedPreceding,
                                                                 Window.currentRow)
    running = F.sum("v").over(upto).cast("double")
    y = running / 100.0 if metric == "revenue" else running
    return per_x.select("period", F.col("x").cast("int").alias("x"), y.alias("y"))


def compare_periods(evolution: DataFrame, periods=None, latest: int = 3) -> DataFrame:
    """The evolution rows of the chosen periods; by default the ``latest`` greatest
    labels present (labels sort chronologically as text)."""
    if periods:
        return evolution.where(F.col("period").isin(list(periods)))
    chosen = evolution.select("period").distinct().orderBy(F.col("period").desc()).limit(latest)
    return evolution.join(F.broadcast(chosen), "period", "left_semi")  # at most `latest` rows


def approx_period_customers(orders: DataFrame, grain=None, start: DateLike = None,
                            end: DateLike = None, rsd: float = 0.01) -> DataFrame:
    """Fast customer counts per period for long histories at fine grains.

    ``approx_customers`` merges HyperLogLog++ sketches (``rsd`` relative standard
    deviation) built map-side, so only sketches are shuffled.  ``approx_new_customers``
    needs no join of the orders: it counts, per period, the customers whose first order
    ever falls inside the range (one row per customer), plus -- when the range starts
    inside a period -- those whose first order lies earlier in that same period and who
    order again within the range there."""
    grain = canonical_grain(grain)
    sel = sales_orders(orders, start, end).select(
        period_key("created_at", grain).alias("period"), "customer_id")
    customers = sel.groupBy("period").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))
    firsts = (orders.where(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
              .groupBy("customer_id").agg(F.min("created_at").alias("first_at")))
    new = (filter_range(firsts, "first_at", start, end)
           .groupBy(period_key("first_at", grain).alias("period"))
           .agg(F.count(F.lit(1)).alias("new")))
    s = as_date(start)
    if s is not None:
        first_period = period_key(F.lit(s.isoformat()), grain)
        early = firsts.where((F.col("first_at") < day_start(s))
                             & (period_key("first_at", grain) == first_period))
        again = sel.where(F.col("period") == first_period).select("customer_id")
        late = (early.join(again, "customer_id", "left_semi")
                .agg(F.count(F.lit(1)).alias("late"))
                .select(first_period.alias("period"), "late"))
        new = (new.join(late, "period", "full")
               .select("period", (F.coalesce("new", F.lit(0)) + F.coalesce("late", F.lit(0)))
                       .alias("new")))
    return (customers.join(new, "period", "left")
            .select("period", "approx_customers",
                    F.coalesce("new", F.lit(0)).cast("double").alias("approx_new_customers")))


def approx_ticket_quantiles(orders: DataFrame, grain=None, start: DateLike = None,
                            end: DateLike = None, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of order value per period, from bounded
    quantile sketches merged map-side (rank error about ``1/accuracy`` of the count)."""
    grain = canonical_grain(grain)
    sel = sales_orders(orders, start, end)
    q = F.percentile_approx("total_amount", [0.5, 0.9], accuracy)
    return (sel.groupBy(period_key("created_at", grain).alias("period")).agg(q.alias("q"))
            .select("period", F.col("q")[0].cast("long").alias("approx_median"),
                    F.col("q")[1].cast("long").alias("approx_p90")))


# ----------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the sales reports at their defaults: month grain, no range.

_SALES_ORDERS_SQL = """
s AS (
  SELECT order_id, customer_id, total_amount, created_at, strftime(created_at, '%Y-%m') AS period
  FROM pos_orders WHERE customer_id IS NOT NULL AND created_at IS NOT NULL)"""

PERIOD_SUMMARY_SQL = f"""
WITH {_SALES_ORDERS_SQL}
SELECT period, CAST(COUNT(*) AS BIGINT) AS order_count,
       CAST(COALESCE(SUM(total_amount), 0) AS BIGINT) AS total_revenue,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS distinct_customer_count
FROM s GROUP BY period
"""

NEW_VS_RETURNING_SQL = f"""
WITH {_SALES_ORDERS_SQL},
f AS (SELECT customer_id, strftime(MIN(created_at), '%Y-%m') AS first_period FROM s
      GROUP BY customer_id),
cp AS (SELECT DISTINCT period, customer_id FROM s)
SELECT period,
       CAST(COUNT(*) FILTER (WHERE first_period = period) AS BIGINT) AS new_customer_count,
       CAST(COUNT(*) FILTER (WHERE first_period <> period) AS BIGINT) AS returning_customer_count
FROM cp JOIN f ON f.customer_id = cp.customer_id GROUP BY period
"""

TICKET_STATS_SQL = f"""
WITH {_SALES_ORDERS_SQL}
SELECT period,
       CASE WHEN COALESCE(SUM(total_amount), 0) > 0
            THEN CAST(SUM(total_amount) AS BIGINT) / COUNT(*) ELSE 0.0 END AS ticket_mean,
       COALESCE(CAST(median(total_amount) AS DOUBLE), 0.0) AS ticket_median
FROM s GROUP BY period
"""

REVENUE_PER_CUSTOMER_STATS_SQL = f"""
WITH {_SALES_ORDERS_SQL},
cp AS (SELECT period, customer_id, CAST(SUM(total_amount) AS BIGINT) AS revenue FROM s
       GROUP BY period, customer_id)
SELECT period, COALESCE(CAST(AVG(revenue) AS DOUBLE), 0.0) AS revenue_mean,
       COALESCE(CAST(median(revenue) AS DOUBLE), 0.0) AS revenue_median
FROM cp GROUP BY period
"""

PERIOD_VALUE_LISTS_SQL = f"""
WITH {_SALES_ORDERS_SQL},
cp AS (SELECT period, customer_id, CAST(SUM(total_amount) AS BIGINT) AS revenue FROM s
       GROUP BY period, customer_id),
t AS (SELECT period, list_sort(list(total_amount) FILTER (WHERE total_amount IS NOT NULL))
             AS ticket_values FROM s GROUP BY period),
r AS (SELECT period, list_sort(list(revenue) FILTER (WHERE revenue IS NOT NULL))
             AS revenue_per_customer_values FROM cp GROUP BY period)
SELECT t.period, COALESCE(ticket_values, []) AS ticket_values,
       COALESCE(revenue_per_customer_values, []) AS revenue_per_customer_values
FROM t JOIN r ON r.period = t.period
"""

MANAGEMENT_SUMMARY_SQL = f"""
WITH ps AS ({PERIOD_SUMMARY_SQL}), nr AS ({NEW_VS_RETURNING_SQL}),
     ts AS ({TICKET_STATS_SQL}), rc AS ({REVENUE_PER_CUSTOMER_STATS_SQL})
SELECT ps.period, order_count, total_revenue, distinct_customer_count,
       new_customer_count, returning_customer_count, ticket_mean, ticket_median,
       revenue_mean, revenue_median
FROM ps JOIN nr ON nr.period = ps.period JOIN ts ON ts.period = ps.period
JOIN rc ON rc.period = ps.period
"""

ORDER_VALUES_SQL = "SELECT order_id, total_amount FROM pos_orders"

ORDER_VALUE_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(COALESCE(total_amount, 0) AS DOUBLE) / 100.0 AS v FROM pos_orders),
s AS (SELECT COUNT(*) AS n, FLOOR(MIN(v)) AS lo, CEIL(MAX(v)) AS hi FROM v),
b AS (SELECT lo, CASE WHEN hi > lo THEN CAST(CEIL((hi - lo) / LEAST(10, CEIL(SQRT(n))))
                                            AS DOUBLE) ELSE 10.0 END AS width, hi
      FROM s WHERE n > 0),
k AS (SELECT lo, width, CAST(CEIL((hi - lo) / width) AS INTEGER) AS k FROM b),
g AS (SELECT lo, width, k, UNNEST(range(0, k)) AS bucket FROM k WHERE k > 0),
c AS (SELECT CAST(LEAST(FLOOR((v.v - k.lo) / k.width), k.k - 1) AS INTEGER) AS bucket,
             COUNT(*) AS cnt
      FROM v, k WHERE k.k > 0 GROUP BY 1)
SELECT CAST(g.bucket AS INTEGER) AS bucket, CAST(g.lo + g.bucket * g.width AS DOUBLE) AS lower,
       CAST(g.lo + g.bucket * g.width + g.width AS DOUBLE) AS upper,
       CAST(COALESCE(c.cnt, 0) AS BIGINT) AS count
FROM g LEFT JOIN c ON c.bucket = g.bucket
"""

CUMULATIVE_EVOLUTION_SQL = """
WITH x AS (
  SELECT strftime(created_at, '%Y-%m') AS period, CAST(dayofmonth(created_at) AS INTEGER) AS x,
         COALESCE(SUM(total_amount), 0) AS v
  FROM pos_orders WHERE created_at IS NOT NULL GROUP BY 1, 2)
SELECT period, x,
       CAST(SUM(v) OVER (PARTITION BY period ORDER BY x
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / 100.0 AS y
FROM x
"""

COMPARE_PERIODS_SQL = f"""
WITH e AS ({CUMULATIVE_EVOLUTION_SQL}),
top AS (SELECT DISTINCT period FROM e ORDER BY period DESC LIMIT 3)
SELECT period, x, y FROM e WHERE period IN (SELECT period FROM top)
"""
