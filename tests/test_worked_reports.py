"""Reports on a small shop made up for the tests, with results worked out by hand."""

import contextlib
import io

import pytest

from tests.helpers import frame, tables
from tumbler.functions.stats import median_and_p90
from tumbler.operators import billing, cohorts, customers, operations, products, rfm, sales
from tumbler.plans import jobs

ORDERS = [  # id, customer, amount, execution, payment, created, promised, completed
    (1, 1, 1000, "CONCLUIDO", "PAGO", "2024-01-02T10:00:00", "2024-01-04T10:00:00", "2024-01-05T10:00:00"),
    (2, 1, 500, "CONCLUIDO", "PAGO_PARCIALMENTE", "2024-01-03T10:00:00", None, "2024-01-06T23:59:00"),
    (3, 2, 300, "CONCLUIDO", "AGUARDANDO_PAGAMENTO", "2024-01-10T10:00:00", None, None),
    (4, 2, 700, "EM_EXECUCAO", "PAGO", "2024-02-01T10:00:00", "2024-02-05T10:00:00"),
    (5, 1, 200, "AGUARDANDO_ENTREGA", "PAGO_PARCIALMENTE", "2024-02-02T10:00:00", None),
    (6, 77, 900, "CONCLUIDO", "AGUARDANDO_PAGAMENTO", "2024-01-04T10:00:00", None, "2024-01-07T10:00:00"),
    (7, 3, 50, "CANCELADO", "AGUARDANDO_PAGAMENTO", "2024-02-03T10:00:00", "2024-02-04T10:00:00"),
    (8, 1, 400, None, "PAGO", None)]
PAYMENTS = [(1, 600, "PIX"), (1, 400, "SALDO"), (2, 200, "PIX"), (5, 50, "PIX"), (6, 100, "DINHEIRO")]


@pytest.fixture(scope="module")
def shop(spark):
    return tables(spark, customers=[(1, "Ana", None, None), (2, "Zeca", None, None), (3, "ana", None, None),
                                    (4, "Ana", None, None)], orders_rows=ORDERS, payments=PAYMENTS)


def _rows(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def test_open_orders_are_listed_by_promise_without_a_date_first(shop):
    got = operations.open_orders(shop.orders, shop.customers)
    assert sorted(_rows(got, "position", "order_id")) == [(1, 5), (2, 7), (3, 4)]
    assert _rows(operations.open_orders(shop.orders, shop.customers, customer_id=2), "order_id") == [(4,)]


def test_work_in_progress_totals(shop):
    got = operations.wip_totals(shop.orders, shop.order_payments)
    assert _rows(got, *operations.WIP_MEASURES) == [(2, 900, 1, 700, 1, 150)]


def test_completed_figures_count_unregistered_customers(shop):
    columns = ("orders_count", "gross_revenue", "total_received", "paid_orders_count", "pending_balance")
    kpis = lambda **by: _rows(billing.completed_kpis(shop.orders, shop.order_payments, **by), *columns)
    assert kpis() == [(4, 2700, 1300, 3, 1400)]
    assert kpis(start="2024-01-05", end="2024-01-06") == [(2, 1500, 1200, 2, 300)]
    assert kpis(customer_id=2) == [(1, 300, 0, 0, 300)]


def test_receivables_and_completed_orders_newest_first(shop):
    owed = billing.receivables(shop.orders, shop.order_payments, shop.customers)
    assert sorted(_rows(owed, "position", "order_id", "total_paid", "remaining_balance")) == [
        (1, 2, 200, 300), (2, 3, 0, 300)]
    done = billing.completed_orders(shop.orders, shop.customers)
    assert sorted(_rows(done, "position", "order_id")) == [(1, 2), (2, 1), (3, 3)]


def test_billing_totals_add_up_both_lists(shop):
    got = billing.billing_totals(shop.orders, shop.order_payments, shop.customers).first()
    assert tuple(got) == (2, 800, 200, 600, 3, 1800)


def test_revenue_per_customer_by_month(shop):
    got = {r.period: (r.revenue_mean, r.revenue_median)
           for r in sales.revenue_per_customer_stats(shop.orders, "month").collect()}
    assert got == {"2024-01": (900.0, 900.0), "2024-02": (950 / 3, 200.0)}


def test_value_lists_are_ascending(shop):
    got = sales.period_value_lists(shop.orders, "month")
    assert sorted(_rows(got, "period", "ticket_values", "revenue_per_customer_values")) == [
        ("2024-01", [300, 500, 900, 1000], [300, 900, 1500]), ("2024-02", [50, 200, 700], [50, 200, 700])]


def test_directory_is_sorted_by_name_as_stored(shop):
    got = customers.customer_directory(shop.customers)
    assert sorted(_rows(got, "position", "customer_id")) == [(1, 1), (2, 4), (3, 2), (4, 3)]


def _rollup(spark):
    return frame(spark, "product_id long, product_name string, category string, total_quantity double, "
                 "total_revenue long, order_count long, customer_periods long",
                 [(1, "Lavar", None, 3.0, 600, 2, 2), (3, "Passar", None, 1.0, 300, 3, 3),
                  (2, "Secar", None, 0.0, 300, 0, 0)])


def test_product_ratios_without_a_divisor_are_zero(spark):
    got = products.product_unit_metrics(_rollup(spark))
    assert sorted(_rows(got, "product_id", "quantity_per_order", "revenue_per_unit", "revenue_per_order")) == [
        (1, 1.5, 200.0, 300.0), (2, 0.0, 0.0, 0.0), (3, 1 / 3, 300.0, 100.0)]


def test_revenue_pareto_breaks_ties_by_id(spark):
    got = products.product_revenue_pareto(_rollup(spark), frame(spark, "grand_revenue long", [(1500,)]))
    assert sorted(_rows(got, "rank", "product_id", "average_price", "cumulative_revenue", "revenue_pareto_pct")) == [
        (1, 1, 200.0, 600, 40.0), (2, 2, 0.0, 900, 60.0), (3, 3, 300.0, 1200, 80.0)]


def test_best_product_has_a_point_in_every_period(spark):
    by_period = frame(spark, "product_id long, period string, product_name string, category string, "
                      "total_quantity double, total_revenue long, order_count long, distinct_customer_count long",
                      [(1, "2024-01", "Lavar", None, 2.0, 500, 1, 1), (2, "2024-01", "Secar", None, 1.0, 400, 1, 1),
                       (2, "2024-02", "Secar", None, 4.0, 80, 2, 1)])
    columns = ("product_id", "period", "total_revenue", "order_count", "revenue_per_order")
    assert sorted(_rows(products.top_product_series(by_period, product_ids=[1]), *columns)) == [
        (1, "2024-01", 500, 1, 500.0), (1, "2024-02", 0, 0, 0.0)]
    assert {r.product_id for r in products.top_product_series(by_period, n=1).collect()} == {1}


def test_score_boundaries(spark):
    scores = frame(spark, "customer_id long, recency int, frequency long, monetary long, r_score int, f_score int, "
                   "m_score int", [(1, 3, 9, 100, 5, 5, 1), (2, 8, 4, 900, 5, 1, 5), (3, 40, 4, 500, 1, 1, 5)])
    assert sorted(map(tuple, rfm.rfm_score_boundaries(scores).collect())) == [
        ("frequency", 1, 4, 4, 2), ("frequency", 5, 9, 9, 1), ("monetary", 1, 100, 100, 1),
        ("monetary", 5, 500, 900, 2), ("recency", 1, 40, 40, 1), ("recency", 5, 3, 8, 2)]


def test_active_customers_of_all_cohorts(shop):
    totals = cohorts.cohort_period_totals(cohorts.cohort_activity(shop.orders, "month"))
    assert sorted(map(tuple, totals.collect())) == [("2024-01", 3), ("2024-02", 3)]


@pytest.mark.parametrize("size", [1, 2, 7, 1000, 1001])
def test_medians_and_percentiles_of_any_values(spark, size):
    values = [(i * 7919 % 2003 - 700) * (1 + i % 3 * 40_000) if i % 11 else None for i in range(1, size + 1)]
    df = frame(spark, "g string, v long", [("a", v) for v in values] + [(None, 5)])
    got = {r.g: (r.n, r.median, r.p90) for r in median_and_p90(df, ["g"], "v").collect()}
    order = sorted(values, key=lambda v: (v is not None, v or 0))
    middle = order[(size - 1) // 2], order[size // 2]
    assert got == {None: (1, 5.0, 5), "a": (size, None if None in middle else sum(middle) / 2,
                                            order[-(-9 * size // 10) - 1])}


def test_order_counts_need_no_lines_and_medians_no_checkpoint(spark, sf001):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        products.order_totals(jobs._t(spark, sf001).orders).explain()
        jobs.ticket_stats(spark, sf001).explain()
    assert "total_price" not in text.getvalue() and "Scan ExistingRDD" not in text.getvalue()


@pytest.mark.parametrize("grain", ["month", "bimester", "quarter", "semester", "year"])
def test_stored_months_give_the_distinct_customers_of_longer_periods(spark, sf001, grain):
    got = jobs.distinct_customers(spark, sf001, grain)
    want = jobs.period_summary(spark, sf001, grain)
    assert sorted(map(tuple, got.collect())) == sorted(_rows(want, "period", "distinct_customer_count"))
    with pytest.raises(ValueError):
        jobs.distinct_customers(spark, sf001, "week")
