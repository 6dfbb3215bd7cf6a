"""Worked cases of the sales, customer, RFM, cohort and product reports on small rows
made up for the tests."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import tables
from tumbler.operators import billing, cohorts, customers, products, rfm, sales
from tumbler.plans import reports


def _orders(spark, rows):
    return tables(spark, orders_rows=rows).orders


def test_ticket_mean_and_exact_median(spark):
    rows = [(i, 1, amt, "CONCLUIDO", "PAGO", "2024-01-0%dT10:00:00" % (i + 1))
            for i, amt in enumerate([100, 200, 400, 1000])]
    rows.append((9, 1, None, "CONCLUIDO", "PAGO", "2024-01-09T10:00:00"))
    got = sales.ticket_stats(_orders(spark, rows)).first()
    assert got.ticket_mean == 1700 / 5 and got.ticket_median == 300.0


def test_new_and_returning_use_the_first_order_ever(spark):
    rows = [(1, 1, 10, "CONCLUIDO", "PAGO", "2023-12-01T10:00:00"),
            (2, 1, 10, "CONCLUIDO", "PAGO", "2024-01-05T10:00:00"),
            (3, 2, 10, "CONCLUIDO", "PAGO", "2024-01-06T10:00:00"),
            (4, None, 10, "CONCLUIDO", "PAGO", "2024-01-07T10:00:00")]
    o = _orders(spark, rows)
    got = {r.period: (r.new_customer_count, r.returning_customer_count)
           for r in sales.new_vs_returning(o, "month", "2024-01-01").collect()}
    assert got == {"2024-01": (1, 1)}
    ms = reports.management_summary(o, "month", "2024-01-01").first()
    assert ms.new_customer_count + ms.returning_customer_count == ms.distinct_customer_count


@pytest.mark.parametrize("size,counts", [(None, [3, 0, 2]), (10, [2, 1, 0, 2])])
def test_histogram_examples(spark, size, counts):
    rows = [(i, 1, amt, "CONCLUIDO", "PAGO", None)
            for i, amt in enumerate([1000, 1550, 2000, 4999, 5000])]
    vals = sales.order_values(_orders(spark, rows))
    got = sales.order_value_histogram(vals, size).orderBy("bucket").collect()
    assert [r["count"] for r in got] == counts
    assert got[0].lower == 10.0
    assert sum(r["count"] for r in got) == 5


def test_histogram_without_range_or_rows_is_empty(spark):
    same = _orders(spark, [(1, 1, 1000, "CONCLUIDO", "PAGO", None),
                           (2, 1, 1000, "CONCLUIDO", "PAGO", None)])
    assert sales.order_value_histogram(sales.order_values(same)).count() == 0
    none = _orders(spark, [])
    assert sales.order_value_histogram(sales.order_values(none)).count() == 0


def test_cumulative_week_starts_on_sunday_position(spark):
    rows = [(1, 1, 1000, "CONCLUIDO", "PAGO", "2024-01-01T10:00:00"),
            (2, 1, 500, "CONCLUIDO", "PAGO", "2024-01-07T10:00:00")]
    got = sales.cumulative_evolution(_orders(spark, rows), "week").orderBy("x").collect()
    assert [(r.period, r.x, r.y) for r in got] == [("2024-W01", 0, 5.0), ("2024-W01", 1, 15.0)]
    with pytest.raises(ValueError):
        sales.cumulative_evolution(_orders(spark, rows), "daily")


def test_compare_periods_defaults_to_latest_three(spark):
    rows = [(i, 1, 100, "CONCLUIDO", "PAGO", f"2024-0{i}-10T10:00:00") for i in range(1, 6)]
    evo = sales.cumulative_evolution(_orders(spark, rows))
    assert sorted(r.period for r in sales.compare_periods(evo).collect()) == [
        "2024-03", "2024-04", "2024-05"]
    assert [r.period for r in sales.compare_periods(evo, ["2024-01"]).collect()] == ["2024-01"]


@pytest.mark.parametrize("revenues,want", [([50, 30, 15, 5], (1, 1)), ([60, 20, 20], (0, 2)),
                                           ([90, 10], (0, 0))])
def test_abc_classes(spark, revenues, want):
    rows = [(i, i + 1, r, "CONCLUIDO", "PAGO", "2024-01-10T10:00:00")
            for i, r in enumerate(revenues)]
    pr = customers.customer_period_revenue(_orders(spark, rows))
    got = customers.abc_concentration(pr).first()
    assert (got.count_a, got.count_b) == want


def test_customer_pareto_positions_and_shares(spark):
    t = tables(spark, customers=[(1, "A", None, None), (2, "B", None, None), (3, "C", None, None)],
               orders_rows=[(1, 1, 300, "CONCLUIDO", "PAGO", None),
                            (2, 2, 300, "CONCLUIDO", "PAGO", None),
                            (3, 3, 400, "CONCLUIDO", "PAGO", None),
                            (4, 3, None, "CONCLUIDO", "PAGO", None),
                            (5, 4, 999, "CONCLUIDO", "PAGO", None)])
    perf = customers.customer_performance(t.orders, t.customers)
    got = sorted(customers.customer_pareto(perf).collect(), key=lambda r: r.position)
    assert [r.customer_id for r in got] == [3, 1, 2]
    assert [r.cumulative_revenue for r in got] == [400, 700, 1000]
    assert got[0].pct_of_total == 40.0 and got[-1].cumulative_pct == 100.0
    assert got[0].average_ticket == 200.0


@pytest.mark.parametrize("score,segment", [("554", "Campeões"), ("241", "Em Risco"),
                                           ("553", "Clientes Leais"), ("425", "Novos"),
                                           ("331", "Potenciais"), ("325", "Perdidos")])
def test_segment_rules(spark, score, segment):
    df = spark.createDataFrame([tuple(int(c) for c in score)], "r int, f int, m int")
    name, _ = rfm.segment_of(F.col("r"), F.col("f"), F.col("m"))
    assert df.select(name.alias("s")).first().s == segment


def test_rfm_scores_of_seven_customers(spark):
    custs = [(i, f"C{i}", None, None) for i in range(1, 8)]
    orders = [(i, i, i * 100, "CONCLUIDO", "PAGO", f"2024-01-{i:02d}T10:00:00")
              for i in range(1, 8)]
    t = tables(spark, customers=custs, orders_rows=orders)
    m = rfm.rfm_metrics(t.orders, t.customers, "2024-01-31")
    scores = {r.customer_id: r for r in rfm.rfm_scores(m).collect()}
    # recency descending: customer 1 is oldest; group sizes 2, 2, 1, 1, 1
    assert [scores[i].r_score for i in range(1, 8)] == [1, 1, 2, 2, 3, 4, 5]
    assert [scores[i].m_score for i in range(1, 8)] == [1, 1, 2, 2, 3, 4, 5]
    # every frequency ties at 1, so the id orders them too
    assert scores[7].rfm_score == "555" and scores[1].rfm_score == "111"
    assert scores[1].recency == 30
    summary = {r.segment: r.customer_count for r in
               rfm.rfm_segment_summary(rfm.rfm_segments(rfm.rfm_scores(m))).collect()}
    assert len(summary) == 6 and sum(summary.values()) == 7


def test_cohort_retention_example(spark):
    rows = [(1, 1, 10, "CONCLUIDO", "PAGO", "2024-01-05T10:00:00"),
            (2, 1, 10, "CONCLUIDO", "PAGO", "2024-02-05T10:00:00"),
            (3, 2, 10, "CONCLUIDO", "PAGO", "2024-01-06T10:00:00")]
    o = _orders(spark, rows)
    got = {(r.cohort_period, r.activity_period): (r.cohort_size, r.retention_pct)
           for r in cohorts.cohort_retention(cohorts.cohort_activity(o)).collect()}
    assert got == {("2024-01", "2024-01"): (2, 100.0), ("2024-01", "2024-02"): (2, 50.0)}
    later = {(r.cohort_period, r.activity_period): (r.cohort_size, r.retention_pct) for r in
             cohorts.cohort_retention(cohorts.cohort_activity(o, "month", "2024-02-01")).collect()}
    assert later == {("2024-01", "2024-02"): (0, 0.0)}
    matrix = cohorts.cohort_matrix(cohorts.cohort_retention(cohorts.cohort_activity(o))).first()
    assert matrix["2024-01"] == 100.0 and matrix["2024-02"] == 50.0


def test_product_rollup_counts_customer_periods(spark):
    t = tables(spark, products=[(10, "Lavagem", "Cat")],
               orders_rows=[(1, 1, 100, "CONCLUIDO", "PAGO", "2024-01-05T10:00:00"),
                            (2, 1, 100, "CONCLUIDO", "PAGO", "2024-02-05T10:00:00")],
               items=[(1, 1, 10, 1.0, 100, 100), (2, 2, 10, 2.0, 100, 200)])
    by_period = products.product_performance_by_period(t.order_items, t.products, t.orders)
    roll = products.product_rollup(by_period).first()
    assert (roll.order_count, roll.customer_periods, roll.total_revenue) == (2, 2, 300)
    grand = products.product_grand_totals(t.order_items, t.orders)
    freq = products.product_frequency_pareto(products.product_rollup(by_period), grand).first()
    assert freq.customer_pareto_pct == 200.0 and freq.order_pareto_pct == 100.0
    perf = products.product_performance(t.order_items, t.products, t.orders).first()
    assert perf.distinct_customer_count == 1 and perf.total_quantity == 3.0
    series = products.top_product_series(by_period).orderBy("period").collect()
    assert [(r.period, r.total_revenue) for r in series] == [("2024-01", 100), ("2024-02", 200)]


def test_written_finance_page_matches_the_summary(spark, sf001):
    import tempfile

    from tumbler.sources.tables import load_tables

    t = load_tables(spark, sf001)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    written = reports.run_financial_summary(t, out, "2022-01-01", "2023-12-31")
    direct = reports.financial_summary(t, "2022-01-01", "2023-12-31")
    assert written.collect() == direct.collect()
    row = direct.first()
    assert spark.read.parquet(f"{out}/receivables").count() == row.receivable_count
    assert spark.read.parquet(f"{out}/completed_orders").count() == row.completed_count
    assert spark.read.parquet(f"{out}/open_orders").count() == row.open_orders_count
    wip = spark.read.parquet(f"{out}/wip_summary")
    assert wip.agg(F.sum("total_count")).first()[0] == row.wip_count


def test_duplicate_customers_by_name_and_phone(spark):
    # Names and phones made up for the test.
    custs = [(1, "José  da Silva", "(11) 91234-5678", None),
             (2, " jose da silva ", "11912345678", None),
             (3, "José da Silva", None, None),
             (4, "Maria", "(11) 91234-5678", None),
             (5, "MARIA", "11 91234 5678", None),
             (6, "Ana", "", None), (7, "Zoë Åberg", "123", None), (8, "zoe aberg", "1-23", None),
             (9, "Zoe\u0308 A\u030aberg", "123", None)]
    t = tables(spark, customers=custs)
    got = {r.customer_id: (r.keep_customer_id, r.group_size)
           for r in customers.customer_duplicates(t.customers).collect()}
    assert got == {1: (1, 2), 2: (1, 2), 4: (4, 2), 5: (4, 2), 7: (7, 3), 8: (7, 3), 9: (7, 3)}


def test_ageing_rows_add_up_to_all_that_is_owed(spark):
    done = lambda i, amount, when: (i, 1, amount, "CONCLUIDO", "AGUARDANDO_PAGAMENTO",
                                    "2024-01-01T10:00:00", None, when)
    t = tables(spark, customers=[(1, "Ana", None, None)], payments=[(1, 40, "PIX")], orders_rows=[
        done(1, 100, "2024-03-01T10:00:00"), done(2, 200, "2024-01-01T10:00:00"),
        done(3, 400, None), done(4, 800, "2024-03-20T10:00:00")])
    rows = billing.receivables_aging(t.orders, t.order_payments, t.customers, "2024-03-02").collect()
    assert {r.bucket: r.remaining for r in rows} == {
        "0-30": 60, "31-60": 0, "61-90": 200, "90+": 0, "later": 800, "undated": 400}
