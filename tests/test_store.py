"""Tables stored by order and month: same reports, fewer shuffles, fewer files read."""

import contextlib
import io
import re
import tempfile
import uuid

import pytest

from tests.compare import assert_same
from tumbler.plans import jobs
from tumbler.sources.store import register_tables, store_tables, stored_tables
from tumbler.sources.tables import load_tables


@pytest.fixture(scope="module")
def stored(spark, data_root):
    """Database and folder of stored tables."""
    database, folder = f"pos_{uuid.uuid4().hex[:8]}", tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store_tables(load_tables(spark, f"{data_root}/odd"), database, folder, n_buckets=4)
    return database, folder


@pytest.fixture
def no_broadcasts(spark):
    """Joins as between tables too large to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def _plan(df) -> str:
    name, text = "spark.sql.maxMetadataStringLength", io.StringIO()
    before = df.sparkSession.conf.get(name)
    df.sparkSession.conf.set(name, "1000")  # else long column numbers cut the filters off
    try:
        with contextlib.redirect_stdout(text):
            df.explain("simple")
    finally:
        df.sparkSession.conf.set(name, before)
    return text.getvalue()


REPORTS = {"order_balances": {}, "completed_kpis": {}, "product_performance": {},
           "product_performance_by_period": {}, "product_grand_totals": {}, "period_summary": {},
           "order_values": {}, "customer_performance": {}}


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("days", [{}, {"start": "2023-02-10", "end": "2023-04-01"}])
def test_reports_are_the_same_from_stored_tables(spark, data_root, stored, name, days):
    if days and name == "order_balances":
        pytest.skip("takes no range")
    job = getattr(jobs, name)
    assert_same(job(spark, stored_tables(spark, stored[0]), **days).toPandas(),
                job(spark, f"{data_root}/odd", **days).toPandas())


def test_orders_meet_their_lines_and_payments_without_a_shuffle(spark, stored, no_broadcasts):
    tables = stored_tables(spark, stored[0])
    assert "Exchange" not in _plan(jobs.order_balances(spark, tables))
    lines = _plan(jobs.product_performance(spark, tables))
    join = lines[lines.index("SortMergeJoin [order_id"):]
    assert "Exchange" not in "".join(join.split("FileScan parquet")[:2])
    assert not re.search(r"Exchange hashpartitioning\(order_id", lines)


def test_a_date_range_reads_only_its_months(spark, stored):
    tables = stored_tables(spark, stored[0])
    days = {"start": "2023-02-10", "end": "2023-04-01"}
    for job in (jobs.period_summary, jobs.product_performance, jobs.order_values, jobs.customer_performance):
        assert "created_month#" in re.search(r"PartitionFilters: \[(.+?)\], Push", _plan(job(spark, tables, **days)))[1]


def test_stored_tables_are_found_again_by_another_catalogue(spark, stored):
    database, folder = stored
    again = register_tables(spark, f"{database}_again", folder, n_buckets=4)
    assert_same(again.orders.toPandas(), spark.table(f"{database}.pos_orders").toPandas())
    assert again.order_items.count() == spark.table(f"{database}.order_items").count()
