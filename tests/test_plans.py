"""Physical-plan checks: filters reach the scan, no nested-loop or cartesian joins, and
Python runs only in the ledger replay."""

import contextlib
import io
import re

import pytest

from tumbler.plans import jobs
from tumbler.sources.tables import read_table


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_date_range_is_pushed_into_the_scan(spark, sf001):
    text = _plan(jobs.completed_kpis(spark, sf001, "2023-01-01", "2023-06-30"))
    assert "GreaterThanOrEqual(completed_at,2023-01-01T00:00)" in text
    assert "LessThan(completed_at,2023-07-01T00:00)" in text


def test_only_needed_columns_are_read(spark, sf001):
    text = _plan(jobs.period_summary(spark, sf001))
    assert "ReadSchema: struct<customer_id:bigint,total_amount:bigint,created_at:timestamp_ntz>" \
        in text


@pytest.mark.parametrize("name", ["period_summary", "new_vs_returning", "completed_kpis",
                                  "billing_totals", "wip_summary", "product_performance",
                                  "product_performance_by_period", "customer_performance",
                                  "cohort_retention", "order_value_histogram",
                                  "customer_financial_summary", "direct_receipts",
                                  "approx_period_customers", "top_product_series"])
def test_no_nested_loop_or_python(spark, sf001, name):
    text = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython",
                "ArrowEvalPython", "MapInPandas"):
        assert bad not in text, bad


@pytest.mark.parametrize("name", ["product_performance", "product_performance_by_period", "category_performance",
                                  "products_bought_together"])
def test_order_lines_are_grouped_in_parts_that_follow_their_size(spark, sf001, name):
    """A given number of parts is kept; others are merged, up to gigabytes of one task's memory."""
    text = _plan(getattr(jobs, name)(spark, sf001))
    splits = read_table(spark, sf001, "order_items").rdd.getNumPartitions()
    assert re.search(rf"hashpartitioning\(order_id#\d+L?, {16 * splits}\), REPARTITION_BY_NUM", text)


@pytest.mark.parametrize("name", ["customer_pareto", "product_revenue_pareto", "product_frequency_pareto"])
def test_revenue_rankings_write_no_text(spark, sf001, name):
    text = _plan(getattr(jobs, name)(spark, sf001))
    assert "Scan ExistingRDD" in text
    assert "name#" not in text and "category#" not in text


def test_python_only_in_the_ledger_replay(spark, sf001):
    text = _plan(jobs.allocate_credit(spark, sf001))
    assert "MapInPandas" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    from tests.compare import assert_same

    jobs_to_check = (jobs.normalize_ledger_timestamps, jobs.cumulative_evolution,
                     jobs.order_period_keys, jobs.direct_receipts)
    before = [j(spark, sf001).toPandas() for j in jobs_to_check]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        after = [j(spark, sf001).toPandas() for j in jobs_to_check]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    for a, b in zip(before, after):
        assert_same(a, b)
