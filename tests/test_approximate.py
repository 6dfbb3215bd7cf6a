"""Approximate reports stay within their stated error of the exact figures."""

import math

import pytest
from pyspark.sql import functions as F

from tumbler.functions.calendar import period_key
from tumbler.operators import sales
from tumbler.sources.tables import load_tables


@pytest.mark.parametrize("grain,start,end", [("month", None, None), ("week", None, None),
                                             ("month", "2022-03-17", "2023-08-09")])
def test_approx_customers_within_tolerance(spark, sf001, grain, start, end):
    o = load_tables(spark, sf001).orders
    approx = {r.period: r for r in sales.approx_period_customers(o, grain, start, end).collect()}
    exact = {r.period: r.distinct_customer_count
             for r in sales.period_summary(o, grain, start, end).collect()}
    new = {r.period: r.new_customer_count
           for r in sales.new_vs_returning(o, grain, start, end).collect()}
    assert set(approx) == set(exact)
    for p, r in approx.items():
        for est, true in ((r.approx_customers, exact[p]), (r.approx_new_customers, new[p])):
            assert est >= 0 and est == int(est)
            assert abs(est - true) <= (2 if true < 40 else 0.05 * true), (p, est, true)


def test_approx_quantiles_rank_within_one_percent(spark, sf001):
    o = load_tables(spark, sf001).orders
    approx = {r.period: r for r in sales.approx_ticket_quantiles(o).collect()}
    values = (sales.sales_orders(o).where(F.col("total_amount").isNotNull())
              .groupBy(period_key("created_at").alias("period"))
              .agg(F.sort_array(F.collect_list("total_amount")).alias("v")).collect())
    for row in values:
        v, n = row.v, len(row.v)
        slack = max(1, 0.01 * n)
        for est, q in ((approx[row.period].approx_median, 0.5), (approx[row.period].approx_p90, 0.9)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (row.period, q)
