"""Product report: per-product and per-period performance, grand totals, roll-up,
unit ratios, top-product series and the revenue and frequency Pareto rankings.

Order lines (the largest table) meet their orders on ``order_id`` -- both sides are
hash-partitioned once on that key -- and are reduced to one row per (product, order)
before the distinct counts, which then need no ``Expand``.  The catalogue joins the
small per-product result last; unknown products drop there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tumbler.functions.calendar import canonical_grain, period_key
from tumbler.functions.dates import DateLike, filter_range
from tumbler.functions.ranking import rank_rows

MEASURES = ("total_quantity", "total_revenue", "order_count", "distinct_customer_count")


def _lines(items: DataFrame, orders: DataFrame, start: DateLike, end: DateLike,
           grain=None) -> DataFrame:
    sel = filter_range(orders, "created_at", start, end).select("order_id", "customer_id",
                                                                "created_at")
    if grain is not None:
        sel = sel.where(F.col("created_at").isNotNull()).withColumn(
            "period", period_key("created_at", grain))
    lines = items.select("order_id", "product_id", "quantity", "total_price")
    return lines.join(sel, "order_id", "inner")


def _measures(lines: DataFrame, keys: list[str]) -> DataFrame:
    per_order = lines.groupBy(*keys, "order_id", "customer_id").agg(
        F.sum("quantity").alias("q"), F.sum("total_price").alias("r"))
    per_customer = per_order.groupBy(*keys, "customer_id").agg(
        F.sum("q").alias("q"), F.sum("r").alias("r"), F.count(F.lit(1)).alias("o"))
    return per_customer.groupBy(*keys).agg(
        F.sum("q").alias("total_quantity"), F.sum("r").alias("total_revenue"),
        F.sum("o").alias("order_count"),
        F.count("customer_id").alias("distinct_customer_count"))


def _performance(lines: DataFrame, keys: list[str], products: DataFrame) -> DataFrame:
    catalogue = products.select("product_id", F.col("name").alias("product_name"), "category")
    return _measures(lines, keys).join(catalogue, "product_id", "inner")


def product_performance(items: DataFrame, products: DataFrame, orders: DataFrame,
                        start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Per catalogued product: quantity, line revenue, distinct orders and customers."""
    perf = _performance(_lines(items, orders, start, end), ["product_id"], products)
    return perf.select("product_id", "product_name", "category", *MEASURES)


def product_performance_by_period(items: DataFrame, products: DataFrame, orders: DataFrame,
                                  grain=None, start: DateLike = None,
                                  end: DateLike = None) -> DataFrame:
    """The same per product and period of the order's creation."""
    grain = canonical_grain(grain)
    perf = _performance(_lines(items, orders, start, end, grain), ["product_id", "period"],
                        products)
    return perf.select("product_id", "period", "product_name", "category", *MEASURES)


def category_performance(items: DataFrame, products: DataFrame, orders: DataFrame, grain=None,
                         start: DateLike = None, end: DateLike = None) -> DataFrame:
    """The same per service category (in lower case; products without one form a category of
    their own) and period.  An order or customer counts once per category, however many of its
    products they took."""
    categories = products.select("product_id", F.lower("category").alias("category"))
    lines = _lines(items, orders, start, end, canonical_grain(grain)).join(categories, "product_id")
    return _measures(lines, ["category", "period"])


def products_bought_together(items: DataFrame, products: DataFrame, orders: DataFrame,
                             start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Every pair of catalogued products that an order holds together, with its support,
    confidence in both directions and lift.

    Orders are reduced to their sets of products, and equal sets are counted before they are
    taken apart into pairs: lines are not joined with each other, and the pairs of a popular
    combination are made once.
    """
    known = _lines(items.select("order_id", "product_id", "quantity", "total_price"), orders,
                   start, end).join(products.select("product_id"), "product_id", "left_semi")
    baskets = (known.groupBy("order_id")
               .agg(F.sort_array(F.collect_set("product_id")).alias("basket"))
               .groupBy("basket").agg(F.count(F.lit(1)).alias("n")))
    all_orders = baskets.agg(F.sum("n")).scalar()
    singles = (baskets.select(F.explode("basket").alias("product_id"), "n")
               .groupBy("product_id").agg(F.sum("n").alias("orders"))
               .join(products.select("product_id", "name"), "product_id"))
    pairs = (baskets.select("basket", "n", F.posexplode("basket").alias("place", "product_a"))
             .select("product_a", "n", F.explode(F.expr(
                 "slice(basket, place + 2, size(basket))")).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.sum("n").alias("pair_orders")))

    def side(x: str) -> DataFrame:
        return singles.select(F.col("product_id").alias(f"product_{x}"),
                              F.col("name").alias(f"name_{x}"), F.col("orders").alias(f"orders_{x}"))

    both = F.col("pair_orders")
    return pairs.join(side("a"), "product_a").join(side("b"), "product_b").select(
        "product_a", "product_b", "name_a", "name_b", "pair_orders", "orders_a", "orders_b",
        (both / all_orders).alias("support"), (both / F.col("orders_a")).alias("confidence_ab"),
        (both / F.col("orders_b")).alias("confidence_ba"),
        (both.cast("double") * all_orders
         / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


def order_totals(orders: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """One row: distinct selected orders (itemless ones too) and distinct customers."""
    # Orders are unique by id; one pass per customer gives both counts without Expand.
    return (filter_range(orders, "created_at", start, end).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("grand_orders"),
                 F.count("customer_id").alias("grand_customers")))


def line_revenue(items: DataFrame, orders: DataFrame, start: DateLike = None,
                 end: DateLike = None) -> DataFrame:
    """One row: line revenue of selected orders, of any product."""
    sel = filter_range(orders, "created_at", start, end).select("order_id")
    return (items.select("order_id", "total_price").join(sel, "order_id")
            .agg(F.coalesce(F.sum("total_price"), F.lit(0)).alias("grand_revenue")))


def product_grand_totals(items: DataFrame, orders: DataFrame, start: DateLike = None,
                         end: DateLike = None) -> DataFrame:
    """One row: line revenue of selected orders, distinct selected orders and customers."""
    counts = order_totals(orders, start, end).select(F.struct("*")).scalar()
    return line_revenue(items, orders, start, end).select(
        "grand_revenue", counts["grand_orders"].alias("grand_orders"),
        counts["grand_customers"].alias("grand_customers"))


def product_rollup(by_period: DataFrame) -> DataFrame:
    """Per-period figures summed per product; customers become customer-periods."""
    return by_period.groupBy("product_id").agg(
        F.first("product_name").alias("product_name"), F.first("category").alias("category"),
        F.sum("total_quantity").alias("total_quantity"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("order_count").alias("order_count"),
        F.sum("distinct_customer_count").alias("customer_periods"))


def _ratio(n, d):
    return F.when(F.col(d) > 0, F.col(n) / F.col(d)).otherwise(0.0)


def unit_ratios():
    return [_ratio("total_quantity", "order_count").alias("quantity_per_order"),
            _ratio("total_revenue", "total_quantity").alias("revenue_per_unit"),
            _ratio("total_revenue", "order_count").alias("revenue_per_order")]


def product_unit_metrics(rollup: DataFrame) -> DataFrame:
    """Quantity per order, revenue per unit and per order (0 unless the divisor > 0)."""
    return rollup.select("product_id", *unit_ratios())


def top_product_series(by_period: DataFrame, product_ids=None, n: int = 3) -> DataFrame:
    """Zero-filled product x period grid of seven metrics.  Products: the given ids
    that sold, else the ``n`` best by revenue (ties by id).  Periods: every period in
    which any product sold.  The chosen ids travel as one bounded array (at most ``n``
    or ``len(product_ids)`` entries) and are exploded against the periods."""
    rollup = product_rollup(by_period)
    if product_ids:
        chosen = rollup.where(F.col("product_id").isin([int(i) for i in product_ids]))
    else:
        chosen = rollup.orderBy(F.col("total_revenue").desc(), F.col("product_id")).limit(n)
    ids = chosen.agg(F.collect_list("product_id")).scalar()
    grid = by_period.select("period").distinct().select(
        "period", F.explode(ids).alias("product_id"))
    cells = grid.join(by_period.select("product_id", "period", *MEASURES),
                      ["product_id", "period"], "left")
    filled = cells.select("product_id", "period",
                          F.coalesce("total_quantity", F.lit(0.0)).alias("total_quantity"),
                          *[F.coalesce(m, F.lit(0)).alias(m) for m in MEASURES[1:]])
    return filled.select("product_id", "period", *MEASURES, *unit_ratios())


def product_revenue_pareto(rollup: DataFrame, grand: DataFrame) -> DataFrame:
    """Products by revenue (ties by id): average price, running revenue and its share
    of all line revenue."""
    narrow = rollup.select("product_id", "total_revenue", "total_quantity")
    ranked = rank_rows(narrow, [F.col("total_revenue").desc(), F.col("product_id").asc()],
                       running={"cumulative_revenue": F.col("total_revenue")}, position="rank")
    g = grand.select("grand_revenue").scalar()
    return ranked.select(
        "product_id", "rank", "total_revenue",
        _ratio("total_revenue", "total_quantity").alias("average_price"),
        F.col("cumulative_revenue").cast("long").alias("cumulative_revenue"),
        F.when(g > 0, F.col("cumulative_revenue") / g * 100.0).otherwise(0.0)
        .alias("revenue_pareto_pct"))


def product_frequency_pareto(rollup: DataFrame, grand: DataFrame) -> DataFrame:
    """Products by order count (ties by revenue, then id): running orders and
    customer-periods as shares of distinct orders and customers -- not capped, so they
    may pass 100%."""
    narrow = rollup.select("product_id", "order_count", "customer_periods", "total_revenue")
    ranked = rank_rows(narrow, [F.col("order_count").desc(), F.col("total_revenue").desc(),
                                F.col("product_id").asc()],
                       running={"cumulative_orders": F.col("order_count"),
                                "cumulative_customers": F.col("customer_periods")},
                       position="rank")
    both = grand.select(F.struct("grand_orders", "grand_customers")).scalar()
    go, gc = both["grand_orders"], both["grand_customers"]
    return ranked.select(
        "product_id", "rank", "order_count", "customer_periods",
        F.col("cumulative_orders").cast("long").alias("cumulative_orders"),
        F.col("cumulative_customers").cast("long").alias("cumulative_customers"),
        F.when(go > 0, F.col("cumulative_orders") / go * 100.0).otherwise(0.0)
        .alias("order_pareto_pct"),
        F.when(gc > 0, F.col("cumulative_customers") / gc * 100.0).otherwise(0.0)
        .alias("customer_pareto_pct"))


# ----------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the product report at its defaults: month grain, no range.

PRODUCT_PERFORMANCE_SQL = """
SELECT i.product_id, p.name AS product_name, p.category, SUM(i.quantity) AS total_quantity,
       CAST(SUM(i.total_price) AS BIGINT) AS total_revenue,
       CAST(COUNT(DISTINCT i.order_id) AS BIGINT) AS order_count,
       CAST(COUNT(DISTINCT o.customer_id) AS BIGINT) AS distinct_customer_count
FROM order_items i JOIN products p ON p.product_id = i.product_id
JOIN pos_orders o ON o.order_id = i.order_id
GROUP BY i.product_id, p.name, p.category
"""

PRODUCT_PERFORMANCE_BY_PERIOD_SQL = """
SELECT i.product_id, strftime(o.created_at, '%Y-%m') AS period, p.name AS product_name,
       p.category, SUM(i.quantity) AS total_quantity,
       CAST(SUM(i.total_price) AS BIGINT) AS total_revenue,
       CAST(COUNT(DISTINCT i.order_id) AS BIGINT) AS order_count,
       CAST(COUNT(DISTINCT o.customer_id) AS BIGINT) AS distinct_customer_count
FROM order_items i JOIN products p ON p.product_id = i.product_id
JOIN pos_orders o ON o.order_id = i.order_id
WHERE o.created_at IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

PRODUCT_GRAND_TOTALS_SQL = """
SELECT CAST(COALESCE((SELECT SUM(i.total_price) FROM order_items i
                      JOIN pos_orders o ON o.order_id = i.order_id), 0) AS BIGINT)
         AS grand_revenue,
       CAST((SELECT COUNT(DISTINCT order_id) FROM pos_orders) AS BIGINT) AS grand_orders,
       CAST((SELECT COUNT(DISTINCT customer_id) FROM pos_orders) AS BIGINT) AS grand_customers
"""

PRODUCT_ROLLUP_SQL = f"""
WITH b AS ({PRODUCT_PERFORMANCE_BY_PERIOD_SQL})
SELECT product_id, product_name, category, SUM(total_quantity) AS total_quantity,
       CAST(SUM(total_revenue) AS BIGINT) AS total_revenue,
       CAST(SUM(order_count) AS BIGINT) AS order_count,
       CAST(SUM(distinct_customer_count) AS BIGINT) AS customer_periods
FROM b GROUP BY product_id, product_name, category
"""

PRODUCT_UNIT_METRICS_SQL = f"""
WITH r AS ({PRODUCT_ROLLUP_SQL})
SELECT product_id,
       CASE WHEN order_count > 0 THEN total_quantity / order_count ELSE 0.0 END
         AS quantity_per_order,
       CASE WHEN total_quantity > 0 THEN total_revenue / total_quantity ELSE 0.0 END
         AS revenue_per_unit,
       CASE WHEN order_count > 0 THEN total_revenue / order_count ELSE 0.0 END
         AS revenue_per_order
FROM r
"""

TOP_PRODUCT_SERIES_SQL = f"""
WITH b AS ({PRODUCT_PERFORMANCE_BY_PERIOD_SQL}),
r AS ({PRODUCT_ROLLUP_SQL}),
top AS (SELECT product_id FROM r ORDER BY total_revenue DESC, product_id LIMIT 3),
periods AS (SELECT DISTINCT period FROM b),
grid AS (SELECT t.product_id, p.period FROM top t, periods p),
cells AS (
  SELECT g.product_id, g.period, COALESCE(b.total_quantity, 0.0) AS total_quantity,
         CAST(COALESCE(b.total_revenue, 0) AS BIGINT) AS total_revenue,
         CAST(COALESCE(b.order_count, 0) AS BIGINT) AS order_count,
         CAST(COALESCE(b.distinct_customer_count, 0) AS BIGINT) AS distinct_customer_count
  FROM grid g LEFT JOIN b ON b.product_id = g.product_id AND b.period = g.period)
SELECT *,
       CASE WHEN order_count > 0 THEN total_quantity / order_count ELSE 0.0 END
         AS quantity_per_order,
       CASE WHEN total_quantity > 0 THEN total_revenue / total_quantity ELSE 0.0 END
         AS revenue_per_unit,
       CASE WHEN order_count > 0 THEN total_revenue / order_count ELSE 0.0 END
         AS revenue_per_order
FROM cells
"""

PRODUCT_REVENUE_PARETO_SQL = f"""
WITH r AS ({PRODUCT_ROLLUP_SQL}), g AS ({PRODUCT_GRAND_TOTALS_SQL}),
k AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY total_revenue DESC, product_id) AS rank,
         SUM(total_revenue) OVER (ORDER BY total_revenue DESC, product_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM r)
SELECT product_id, rank, total_revenue,
       CASE WHEN total_quantity > 0 THEN total_revenue / total_quantity ELSE 0.0 END
         AS average_price,
       CAST(cum AS BIGINT) AS cumulative_revenue,
       CASE WHEN g.grand_revenue > 0 THEN CAST(cum AS BIGINT) / g.grand_revenue * 100.0
            ELSE 0.0 END AS revenue_pareto_pct
FROM k, g
"""

PRODUCT_FREQUENCY_PARETO_SQL = f"""
WITH r AS ({PRODUCT_ROLLUP_SQL}), g AS ({PRODUCT_GRAND_TOTALS_SQL}),
k AS (
  SELECT *,
         ROW_NUMBER() OVER (ORDER BY order_count DESC, total_revenue DESC, product_id) AS rank,
         SUM(order_count) OVER (ORDER BY order_count DESC, total_revenue DESC, product_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS co,
         SUM(customer_periods) OVER (ORDER BY order_count DESC, total_revenue DESC, product_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cc
  FROM r)
SELECT product_id, rank, order_count, customer_periods,
       CAST(co AS BIGINT) AS cumulative_orders, CAST(cc AS BIGINT) AS cumulative_customers,
       CASE WHEN g.grand_orders > 0 THEN CAST(co AS BIGINT) / g.grand_orders * 100.0
            ELSE 0.0 END AS order_pareto_pct,
       CASE WHEN g.grand_customers > 0 THEN CAST(cc AS BIGINT) / g.grand_customers * 100.0
            ELSE 0.0 END AS customer_pareto_pct
FROM k, g
"""

CATEGORY_PERFORMANCE_SQL = """
SELECT LOWER(p.category) AS category, strftime(o.created_at, '%Y-%m') AS period,
       SUM(i.quantity) AS total_quantity, CAST(SUM(i.total_price) AS BIGINT) AS total_revenue,
       COUNT(DISTINCT i.order_id) AS order_count,
       COUNT(DISTINCT o.customer_id) AS distinct_customer_count
FROM order_items i JOIN products p ON p.product_id = i.product_id
JOIN pos_orders o ON o.order_id = i.order_id
WHERE o.created_at IS NOT NULL
GROUP BY 1, 2
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH l AS (
  SELECT DISTINCT i.order_id, i.product_id, p.name
  FROM order_items i JOIN products p ON p.product_id = i.product_id
  JOIN pos_orders o ON o.order_id = i.order_id),
s AS (SELECT product_id, COUNT(*) AS n FROM l GROUP BY product_id),
t AS (SELECT COUNT(DISTINCT order_id) AS n FROM l),
c AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, a.name AS name_a, b.name AS name_b,
         COUNT(*) AS pair_orders
  FROM l a JOIN l b ON b.order_id = a.order_id AND a.product_id < b.product_id
  GROUP BY ALL)
SELECT c.*, x.n AS orders_a, y.n AS orders_b, pair_orders / t.n AS support,
       pair_orders / x.n AS confidence_ab, pair_orders / y.n AS confidence_ba,
       pair_orders * t.n / (x.n * y.n) AS lift
FROM c JOIN s x ON x.product_id = product_a JOIN s y ON y.product_id = product_b, t
"""
