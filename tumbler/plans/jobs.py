"""Path-based jobs: each reads the point-of-sale tables under ``root`` and returns the
report as a DataFrame.  Most are lazy; jobs that rank rows or replay the ledger checkpoint them
when called, and jobs that publish tables write them first, both under the session's shared
folder.  Parameters default to the reports' own defaults: month grain,
no date range, every customer."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbler.functions.calendar import GRAINS, period_key, period_position
from tumbler.functions.dates import DateLike
from tumbler.functions.timestamps import ledger_time
from tumbler.operators import (audit, billing, cohorts, customer_counts, customers as cust, ledger, operations,
                               order_times, products as prod, rfm, sales, store_credit)
from tumbler.plans import reports
from tumbler.session import new_work_dir
from tumbler.sources.tables import PosTables, dealt, load_tables, read_table


def _t(spark: SparkSession, root: str | PosTables) -> PosTables:
    return root if isinstance(root, PosTables) else load_tables(spark, root)


def _t_by_order(spark: SparkSession, root: str | PosTables) -> PosTables:
    """The same for reports that group order lines: read from files, these are dealt out by order.
    Given tables stay as they are, as they may be stored by order."""
    t = _t(spark, root)
    return t if t is root else replace(t, order_items=dealt(t.order_items, "order_id"))


def data_end_date(orders: DataFrame):
    """The date of the latest order, as a scalar subquery (the default RFM as-of)."""
    return orders.agg(F.to_date(F.max("created_at"))).scalar()


# Calendar ---------------------------------------------------------------------------

def order_period_keys(spark, root) -> DataFrame:
    """Seven rows per order with a creation time: period label and position per grain."""
    o = _t(spark, root).orders.select("order_id", "created_at").where(
        F.col("created_at").isNotNull())
    rows = F.array(*[F.struct(F.lit(g).alias("grain"), period_key("created_at", g).alias("period"),
                              period_position("created_at", g).alias("position"))
                     for g in GRAINS])
    return o.select("order_id", F.inline(rows))


# Shop floor -------------------------------------------------------------------------

def work_queues(spark, root):
    """The three shop-floor queues of open orders, each numbered in working order."""
    t = _t(spark, root)
    return operations.work_queues(t.orders, t.customers)


def queue_counts(spark, root):
    """Orders waiting in each work queue, empty queues as zero."""
    t = _t(spark, root)
    return operations.queue_counts(t.orders, t.customers)


def open_orders(spark, root, customer_id=None):
    """Orders not yet completed (cancelled included), in due order."""
    t = _t(spark, root)
    return operations.open_orders(t.orders, t.customers, customer_id)


def wip_summary(spark, root, customer_id=None):
    """Work in progress per active status: paid and unpaid counts and values."""
    t = _t(spark, root)
    return operations.wip_summary(t.orders, t.order_payments, customer_id)


def wip_totals(spark, root, customer_id=None):
    """Work-in-progress measures over the three active statuses, one row."""
    t = _t(spark, root)
    return operations.wip_totals(t.orders, t.order_payments, customer_id)


def overdue_orders(spark, root, as_of: DateLike = None):
    """Orders still in the shop after their promised pickup, as of a date (default: the date
    of the latest order), with the customer to call."""
    t = _t(spark, root)
    return operations.overdue_orders(t.orders, t.customers,
                                     as_of if as_of is not None else data_end_date(t.orders))


def turnaround_times(spark, root, grain="month", start: DateLike = None, end: DateLike = None):
    """Per period: median and 90th percentile of the time from order to finished work."""
    return order_times.turnaround_times(_t(spark, root).orders, grain, start, end)


def queue_wait_times(spark, root, grain="month"):
    """Per period and work queue: how long orders wait in it, from the change feed."""
    return order_times.queue_wait_times(_t(spark, root).order_changes,
                                        read_table(spark, root, "feed_messages"), grain)


def order_history(spark, root):
    """Writes every state of every order with its validity interval to a new table in the
    shared folder, and returns it."""
    path = new_work_dir(spark, "order_history")
    order_times.order_history(_t(spark, root).order_changes,
                              read_table(spark, root, "feed_messages")).write.parquet(path)
    return spark.read.parquet(path)


# Billing ----------------------------------------------------------------------------

def order_balances(spark, root):
    """Per order: amount paid (repeats and refunds included) and amount remaining."""
    t = _t(spark, root)
    return billing.order_balances(t.orders, t.order_payments)


def completed_kpis(spark, root, start: DateLike = None, end: DateLike = None, customer_id=None):
    """Headline billing figures over orders completed in the range."""
    t = _t(spark, root)
    return billing.completed_kpis(t.orders, t.order_payments, start, end, customer_id)


def receivables(spark, root, start: DateLike = None, end: DateLike = None, customer_id=None):
    """Completed orders still unpaid or part paid, newest completion first."""
    t = _t(spark, root)
    return billing.receivables(t.orders, t.order_payments, t.customers, start, end, customer_id)


def completed_orders(spark, root, start: DateLike = None, end: DateLike = None, customer_id=None):
    """Completed orders in the range with customer names, newest first."""
    t = _t(spark, root)
    return billing.completed_orders(t.orders, t.customers, start, end, customer_id)


def billing_totals(spark, root, start: DateLike = None, end: DateLike = None, customer_id=None):
    """Footer totals of the receivables and completed-order lists."""
    t = _t(spark, root)
    return billing.billing_totals(t.orders, t.order_payments, t.customers, start, end,
                                  customer_id)


def order_details(spark, root, order_ids=None):
    """Chosen orders (all by default) with their lines as a sorted list."""
    t = _t(spark, root)
    return billing.order_details(t.orders, t.customers, t.order_items, t.products, order_ids)


def receivables_aging(spark, root, as_of: DateLike = None):
    """Open receivables by days since completion, as of a date (default: the latest date on
    which an order was created or completed)."""
    t = _t(spark, root)
    latest = t.orders.agg(F.to_date(F.greatest(F.max("created_at"), F.max("completed_at")))).scalar()
    return billing.receivables_aging(t.orders, t.order_payments, t.customers,
                                     as_of if as_of is not None else latest)


def financial_summary(spark, root, start: DateLike = None, end: DateLike = None,
                      customer_id=None):
    """Writes the finance page (per-order balances once, then receivables, completed
    orders, open orders, work in progress and the summary row) under a new folder in the
    shared folder; returns the summary row."""
    return reports.run_financial_summary(_t(spark, root), new_work_dir(spark, "finance_page"),
                                         start, end, customer_id)


def customer_financial_summary(spark, root, start: DateLike = None, end: DateLike = None):
    """The finance page's figures for every customer at once."""
    return reports.customer_financial_summary(_t(spark, root), start, end)


# Ledger and cash flow ----------------------------------------------------------------

def normalize_ledger_timestamps(spark, root):
    """The ledger's time text next to its parsed wall-clock time."""
    return ledger.normalize_ledger_timestamps(_t(spark, root).ledger)


def ledger_balance(spark, root, customer_id=None):
    """Each customer's credits minus debits, unknown movement types as zero."""
    t = _t(spark, root)
    return ledger.ledger_balance(t.ledger, t.customers, customer_id)


def customer_balances(spark, root, customer_id=None):
    """Statement header: contact details and balance (unknown types as debits)."""
    t = _t(spark, root)
    return ledger.customer_balances(t.ledger, t.customers, customer_id)


def customer_statement(spark, root, customer_id=None):
    """Statement lines per customer, newest first, with labels and signs."""
    t = _t(spark, root)
    return ledger.customer_statement(t.ledger, t.customers, customer_id)


def allocate_credit(spark, root):
    """The ledger replayed per customer: each spend split into prepaid, bonus, debt."""
    return ledger.allocate_credit(_t(spark, root).ledger)


def customer_credit_positions(spark, root):
    """Each customer's final prepaid, bonus and total balance after the replay."""
    t = _t(spark, root)
    return ledger.customer_credit_positions(ledger.allocate_credit_with_seq(t.ledger), t.ledger,
                                            t.customers)


def credit_positions_by_period(spark, root, grain="month"):
    """Each customer's closing prepaid and bonus balance and debt per period."""
    return ledger.credit_positions_by_period(
        ledger.allocate_credit_with_seq(_t(spark, root).ledger), grain)


def direct_receipts(spark, root, grain="month", start: DateLike = None, end: DateLike = None):
    """Money received other than from store credit, by period of payment."""
    t = _t(spark, root)
    return ledger.direct_receipts(t.order_payments, t.orders, grain, start, end)


def payment_method_mix(spark, root, grain="month", start: DateLike = None,
                       end: DateLike = None):
    """Payments per period and method, with each method's share."""
    t = _t(spark, root)
    return ledger.payment_method_mix(t.order_payments, t.orders, grain, start, end)


def cashflow(spark, root, grain="month", start: DateLike = None, end: DateLike = None):
    """Per period: direct receipts and store credit used (prepaid and bonus)."""
    t = _t(spark, root)
    return ledger.cashflow(t.order_payments, t.orders, ledger.allocate_credit(t.ledger), grain,
                           start, end)


def credit_stock(spark, root, grain="month", start: DateLike = None, end: DateLike = None):
    """Outstanding prepaid and bonus credit at each cash-flow period's close."""
    t = _t(spark, root)
    return ledger.credit_stock(t.order_payments, t.orders, ledger.allocate_credit(t.ledger),
                               grain, start, end)


def current_credit(spark, root):
    """Outstanding prepaid and bonus credit now, over all customers."""
    return ledger.current_credit(ledger.allocate_credit(_t(spark, root).ledger))


def cashflow_report(spark, root, grain="month", start: DateLike = None, end: DateLike = None):
    """Writes the allocation, period rows and current credit under a new folder in the
    shared folder, and returns the period rows."""
    return reports.run_cashflow_report(_t(spark, root), new_work_dir(spark, "cashflow_report"),
                                       grain, start, end)


def credit_ageing(spark, root, as_of: DateLike = None):
    """The unspent rest of each top-up and bonus and its age, as of a date (default: the date
    of the latest ledger row)."""
    rows = _t(spark, root).ledger
    latest = rows.agg(F.to_date(F.max(ledger_time("timestamp")))).scalar()
    return store_credit.credit_ageing(ledger.allocate_credit_with_seq(rows),
                                      as_of if as_of is not None else latest)


def reconcile_store_credit(spark, root):
    """Writes, per customer, payments from store credit against ledger sales, and the customers
    where they differ, under a new folder in the shared folder; returns the former."""
    return reports.run_store_credit_audit(_t(spark, root), new_work_dir(spark, "store_credit"))


# Sales ------------------------------------------------------------------------------

def period_summary(spark, root, grain="month", start: DateLike = None, end: DateLike = None):
    """Per period: orders, revenue and distinct customers."""
    return sales.period_summary(_t(spark, root).orders, grain, start, end)


def distinct_customers(spark, root, grain="trimester", start: DateLike = None, end: DateLike = None):
    """Stores every month's customers as bitmaps under a new folder in the shared folder, and
    merges them into exact distinct counts of longer periods."""
    path = new_work_dir(spark, "monthly_customers")
    customer_counts.monthly_customers(_t(spark, root).orders, start, end).write.parquet(path)
    return customer_counts.distinct_customers(spark.read.parquet(path), grain)


def new_vs_returning(spark, root, grain="month", start: DateLike = None, end: DateLike = None):
    """Per period: first-time and returning customers."""
    return sales.new_vs_returning(_t(spark, root).orders, grain, start, end)


def ticket_stats(spark, root, grain="month", start: DateLike = None, end: DateLike = None):
    """Per period: mean and exact median order value."""
    return sales.ticket_stats(_t(spark, root).orders, grain, start, end)


def revenue_per_customer_stats(spark, root, grain="month", start: DateLike = None,
                               end: DateLike = None):
    """Per period: mean and exact median revenue per customer."""
    return sales.revenue_per_customer_stats(_t(spark, root).orders, grain, start, end)


def period_value_lists(spark, root, grain="month", start: DateLike = None, end: DateLike = None):
    """Per period: the sorted order values and per-customer revenues."""
    return sales.period_value_lists(_t(spark, root).orders, grain, start, end)


def management_summary(spark, root, grain="month", start: DateLike = None, end: DateLike = None):
    """The management sales report: all per-period figures in one row each."""
    return reports.management_summary(_t(spark, root).orders, grain, start, end)


def order_values(spark, root, start: DateLike = None, end: DateLike = None):
    """Every order amount in the creation-date range."""
    return sales.order_values(_t(spark, root).orders, start, end)


def order_value_histogram(spark, root, start: DateLike = None, end: DateLike = None,
                          bucket_size=None):
    """Equal-width histogram of order values, empty buckets kept."""
    return sales.order_value_histogram(sales.order_values(_t(spark, root).orders, start, end),
                                       bucket_size)


def cumulative_evolution(spark, root, grain="month", metric="revenue", start: DateLike = None,
                         end: DateLike = None):
    """Running revenue or order count by position inside each period."""
    return sales.cumulative_evolution(_t(spark, root).orders, grain, metric, start, end)


def compare_periods(spark, root, grain="month", metric="revenue", start: DateLike = None,
                    end: DateLike = None, periods=None, latest: int = 3):
    """The cumulative curves of chosen periods (default: the latest three)."""
    evo = sales.cumulative_evolution(_t(spark, root).orders, grain, metric, start, end)
    return sales.compare_periods(evo, periods, latest)


def approx_period_customers(spark, root, grain="month", start: DateLike = None,
                            end: DateLike = None):
    """Fast per-period customer and new-customer counts."""
    return sales.approx_period_customers(_t(spark, root).orders, grain, start, end)


def approx_ticket_quantiles(spark, root, grain="month", start: DateLike = None,
                            end: DateLike = None):
    """Approximate median and 90th percentile of order value per period."""
    return sales.approx_ticket_quantiles(_t(spark, root).orders, grain, start, end)


def period_scorecard(spark, root, grain="month", start: DateLike = None, end: DateLike = None):
    """Per period: sales, new customers and ticket next to cash collected."""
    t = _t(spark, root)
    return reports.period_scorecard(t, ledger.allocate_credit(t.ledger), grain, start, end)


# Customers --------------------------------------------------------------------------

def customer_directory(spark, root):
    """Every customer's id and name, numbered by name."""
    return cust.customer_directory(_t(spark, root).customers)


def customer_duplicates(spark, root):
    """Customers registered twice: same name and phone under two ids."""
    return cust.customer_duplicates(_t(spark, root).customers)


def customer_performance(spark, root, start: DateLike = None, end: DateLike = None):
    """Revenue and order count per registered customer, with the grand total."""
    t = _t(spark, root)
    return cust.customer_performance(t.orders, t.customers, start, end)


def customer_pareto(spark, root, start: DateLike = None, end: DateLike = None):
    """Customers ranked by revenue with shares and running shares."""
    t = _t(spark, root)
    return cust.customer_pareto(cust.customer_performance(t.orders, t.customers, start, end))


def customer_period_revenue(spark, root, grain="month", start: DateLike = None,
                            end: DateLike = None):
    """Revenue per period and customer with the period's total."""
    return cust.customer_period_revenue(_t(spark, root).orders, grain, start, end)


def abc_concentration(spark, root, grain="month", start: DateLike = None, end: DateLike = None):
    """Per period: customers in class A (first half of revenue) and B (next 30%)."""
    return cust.abc_concentration(cust.customer_period_revenue(_t(spark, root).orders, grain,
                                                               start, end))


def customer_profile_snapshot(spark, root, as_of: DateLike = None):
    """One wide row per customer: sales, RFM segment as of a date (default: the date of
    the latest order), money owed and store-credit position."""
    t = _t(spark, root)
    return reports.customer_profile_snapshot(
        t, ledger.allocate_credit_with_seq(t.ledger),
        as_of if as_of is not None else data_end_date(t.orders))


# RFM --------------------------------------------------------------------------------

def _rfm_metrics(spark, root, as_of, start):
    t = _t(spark, root)
    return rfm.rfm_metrics(t.orders, t.customers,
                           as_of if as_of is not None else data_end_date(t.orders), start)


def rfm_metrics(spark, root, as_of: DateLike = None, start: DateLike = None):
    """Recency, frequency and monetary value per customer as of a date (default: the
    date of the latest order)."""
    return _rfm_metrics(spark, root, as_of, start)


def rfm_scores(spark, root, as_of: DateLike = None, start: DateLike = None):
    """RFM quintile scores (5 best) and the three-digit code."""
    return rfm.rfm_scores(_rfm_metrics(spark, root, as_of, start)).select(*rfm.SCORE_COLUMNS)


def rfm_segments(spark, root, as_of: DateLike = None, start: DateLike = None):
    """Each scored customer's RFM segment, numbered in display order."""
    return rfm.rfm_segments(rfm.rfm_scores(_rfm_metrics(spark, root, as_of, start)))


def rfm_score_boundaries(spark, root, as_of: DateLike = None, start: DateLike = None):
    """Least and greatest metric value and count per RFM metric and score."""
    return rfm.rfm_score_boundaries(rfm.rfm_scores(_rfm_metrics(spark, root, as_of, start)))


def rfm_segment_summary(spark, root, as_of: DateLike = None, start: DateLike = None):
    """All six RFM segments with counts and the scores found."""
    return rfm.rfm_segment_summary(
        rfm.rfm_segments(rfm.rfm_scores(_rfm_metrics(spark, root, as_of, start))))


# Cohorts ----------------------------------------------------------------------------

def cohort_activity(spark, root, grain="month", start: DateLike = None, end: DateLike = None):
    """Active customers per acquisition cohort and activity period."""
    return cohorts.cohort_activity(_t(spark, root).orders, grain, start, end)


def cohort_retention(spark, root, grain="month", start: DateLike = None, end: DateLike = None):
    """Cohort activity as a percentage of the cohort's size."""
    return cohorts.cohort_retention(cohort_activity(spark, root, grain, start, end))


def cohort_period_totals(spark, root, grain="month", start: DateLike = None,
                         end: DateLike = None):
    """Active customers per activity period over all cohorts."""
    return cohorts.cohort_period_totals(cohort_activity(spark, root, grain, start, end))


def cohort_matrix(spark, root, grain="month", start: DateLike = None, end: DateLike = None):
    """Cohort-by-period retention grid, one column per activity period."""
    return cohorts.cohort_matrix(cohort_retention(spark, root, grain, start, end))


# Products ---------------------------------------------------------------------------

def product_performance(spark, root, start: DateLike = None, end: DateLike = None):
    """Per product: quantity, line revenue, distinct orders and customers."""
    t = _t_by_order(spark, root)
    return prod.product_performance(t.order_items, t.products, t.orders, start, end)


def product_performance_by_period(spark, root, grain="month", start: DateLike = None,
                                  end: DateLike = None):
    """Product performance per product and period."""
    t = _t_by_order(spark, root)
    return prod.product_performance_by_period(t.order_items, t.products, t.orders, grain,
                                              start, end)


def category_performance(spark, root, grain="month", start: DateLike = None, end: DateLike = None):
    """Quantity, revenue, distinct orders and customers per service category and period."""
    t = _t_by_order(spark, root)
    return prod.category_performance(t.order_items, t.products, t.orders, grain, start, end)


def products_bought_together(spark, root, start: DateLike = None, end: DateLike = None):
    """Pairs of services ordered together, with support, confidence and lift."""
    t = _t_by_order(spark, root)
    return prod.products_bought_together(t.order_items, t.products, t.orders, start, end)


def product_grand_totals(spark, root, start: DateLike = None, end: DateLike = None):
    """Line revenue, distinct orders and customers: the product report's totals."""
    t = _t(spark, root)
    return prod.product_grand_totals(t.order_items, t.orders, start, end)


def product_rollup(spark, root, grain="month", start: DateLike = None, end: DateLike = None):
    """Per-period product figures summed per product (customer-periods)."""
    return prod.product_rollup(product_performance_by_period(spark, root, grain, start, end))


def product_unit_metrics(spark, root, grain="month", start: DateLike = None,
                         end: DateLike = None):
    """Per product: quantity per order, revenue per unit and per order."""
    return prod.product_unit_metrics(product_rollup(spark, root, grain, start, end))


def top_product_series(spark, root, grain="month", start: DateLike = None, end: DateLike = None,
                       product_ids=None, n: int = 3):
    """Zero-filled period series of seven metrics for the top or chosen products."""
    return prod.top_product_series(product_performance_by_period(spark, root, grain, start, end),
                                   product_ids, n)


def product_revenue_pareto(spark, root, grain="month", start: DateLike = None,
                           end: DateLike = None):
    """Products ranked by revenue with running share of line revenue."""
    t = _t(spark, root)
    return prod.product_revenue_pareto(product_rollup(spark, root, grain, start, end),
                                       prod.line_revenue(t.order_items, t.orders, start, end))


def product_frequency_pareto(spark, root, grain="month", start: DateLike = None,
                             end: DateLike = None):
    """Products ranked by order count with running shares of orders and customers."""
    t = _t(spark, root)
    return prod.product_frequency_pareto(product_rollup(spark, root, grain, start, end),
                                         prod.order_totals(t.orders, start, end))


# Audit ------------------------------------------------------------------------------

def _balances(spark, root):
    t = _t(spark, root)
    return audit.audited_balances(t.orders, t.order_payments)


def payment_status_breakdown(spark, root):
    """Audit: count and value of non-cancelled orders per payment status."""
    return audit.payment_status_breakdown(_t(spark, root).orders)


def check_status_partition(spark, root):
    """Audit: the known payment statuses must add up to the total."""
    return audit.check_status_partition(audit.payment_status_breakdown(_t(spark, root).orders))


def check_receipts_reconcile(spark, root):
    """Audit: payments plus amounts still owed must equal the total."""
    return audit.check_receipts_reconcile(_balances(spark, root))


def never_paid_total(spark, root):
    """Audit: orders awaiting payment with no payment row at all."""
    return audit.never_paid_total(_balances(spark, root))


def check_paid_mismatch(spark, root):
    """Audit: orders marked paid whose payments differ from the total."""
    return audit.check_paid_mismatch(_balances(spark, root))


def check_partial_covered(spark, root):
    """Audit: orders marked part paid whose payments cover the total."""
    return audit.check_partial_covered(_balances(spark, root))


def check_unpaid_with_payments(spark, root):
    """Audit: orders marked unpaid that received payments."""
    return audit.check_unpaid_with_payments(_balances(spark, root))


def integrity_verdict(spark, root):
    """Writes the whole audit under a new folder in the shared folder; returns the
    verdict rows."""
    return reports.run_integrity_audit(_t(spark, root), new_work_dir(spark, "integrity_audit"))


# Streaming ---------------------------------------------------------------------------

def _order_feed(spark, root, out):
    from tumbler.streaming.order_feed import run_order_feed

    # The pattern fits the table as one file and as a folder of part files.
    return run_order_feed(spark, f"{root}/order_changes.parquet*", _t(spark, root).customers,
                          out or new_work_dir(spark, "order_feed"))


def latest_order_state(spark, root, out=None):
    """Streams what is new in the change feed and returns every order's current state.  Runs
    with the same folder ``out`` carry on from each other, also across these three jobs;
    without it, the feed is read from its beginning."""
    return _order_feed(spark, root, out).orders()


def live_work_queues(spark, root, out=None):
    """Streams what is new in the change feed and returns the work queues; ``out`` as above."""
    return _order_feed(spark, root, out).queues()


def live_queue_counts(spark, root, out=None):
    """Streams what is new in the change feed and returns the orders per queue; ``out`` as above."""
    return _order_feed(spark, root, out).counts()


# Ingest and export -------------------------------------------------------------------

def ingest_pos_snapshot(spark, root):
    """Writes the typed tables and the quarantine under a new folder in the shared
    folder; returns the flag counts."""
    from tumbler.sources.ingest import ingest_pos_snapshot as ingest

    return ingest(spark, root, new_work_dir(spark, "ingest"))


def export_order_report(spark, root, order_ids=None):
    """Writes the export as CSV under a new folder in the shared folder; returns the rows."""
    from tumbler.sources.export import export_order_report as export

    t = _t(spark, root)
    return export(t.orders, t.customers, t.order_items, t.products,
                  new_work_dir(spark, "order_report"), order_ids)


# ----------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the calendar keys; DuckDB's %W is the Monday-based week.

ORDER_PERIOD_KEYS_SQL = """
WITH o AS (SELECT order_id, created_at AS d, month(created_at) AS m FROM pos_orders
           WHERE created_at IS NOT NULL)
SELECT order_id, 'daily' AS grain, strftime(d, '%Y-%m-%d') AS period,
       CAST(NULL AS INTEGER) AS position FROM o
UNION ALL SELECT order_id, 'week', strftime(d, '%Y-W%W'), CAST(dayofweek(d) AS INTEGER) FROM o
UNION ALL SELECT order_id, 'month', strftime(d, '%Y-%m'), CAST(dayofmonth(d) AS INTEGER) FROM o
UNION ALL SELECT order_id, 'bimester', strftime(d, '%Y') || '-B' || CAST((m - 1) // 2 + 1 AS VARCHAR),
                 CAST((m - 1) % 2 + 1 AS INTEGER) FROM o
UNION ALL SELECT order_id, 'trimester', strftime(d, '%Y') || '-Q' || CAST((m - 1) // 3 + 1 AS VARCHAR),
                 CAST((m - 1) % 3 + 1 AS INTEGER) FROM o
UNION ALL SELECT order_id, 'semester', strftime(d, '%Y') || '-S' || CAST((m - 1) // 6 + 1 AS VARCHAR),
                 CAST((m - 1) % 6 + 1 AS INTEGER) FROM o
UNION ALL SELECT order_id, 'year', strftime(d, '%Y'), CAST(m AS INTEGER) FROM o
"""
