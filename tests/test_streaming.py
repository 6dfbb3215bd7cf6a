"""Streaming jobs over small change feeds made up for the tests, written to a scratch
folder as several files (one micro-batch each)."""

import datetime as dt
import random
import tempfile
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.helpers import tables
from tumbler.operators import ledger, operations
from tumbler.sources import schemas
from tumbler.streaming import ledger_feed
from tumbler.streaming.order_feed import OrderFeed, run_order_feed


def _change(order_id, version, status, customer=1, pickup="2024-01-05T10:00:00",
            completed=None):
    t = lambda s: None if s is None else dt.datetime.fromisoformat(s)
    return (order_id, customer, 1000, status, "AGUARDANDO_PAGAMENTO",
            t("2024-01-01T10:00:00"), t(pickup), t(completed), None, version)


def _write_batches(spark, folder, batches, schema):
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)


CUSTOMERS = [(1, "Ana", None, None)]


def test_order_feed_keeps_the_highest_version_across_batches_and_restarts(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    customers = tables(spark, customers=CUSTOMERS).customers
    first = [_change(1, 1, "EM_EXECUCAO"), _change(2, 1, "EM_EXECUCAO"),
             _change(2, 2, "AGUARDANDO_RETIRADA", completed="2024-01-03T10:00:00")]
    second = [_change(2, 1, "EM_EXECUCAO"),  # late: older than the stored version
              _change(1, 2, "CONCLUIDO", completed="2024-01-04T10:00:00"),
              _change(1, 2, "CONCLUIDO", completed="2024-01-04T10:00:00"),  # redelivered
              _change(3, 1, "EM_EXECUCAO", pickup=None)]
    third = [_change(4, 1, "EM_EXECUCAO", customer=77)]  # unknown customer
    src, out = f"{work}/src", f"{work}/out"
    _write_batches(spark, src, [first], schemas.ORDER_CHANGES)
    feed = run_order_feed(spark, src, customers, out, max_files_per_trigger=1)
    assert {r.order_id for r in feed.queues().collect()} == {1, 2} and feed.last_batch() == 0
    _write_batches(spark, src, [second, third], schemas.ORDER_CHANGES)
    for _ in range(2):  # the second run finds nothing new
        feed = run_order_feed(spark, src, customers, out, max_files_per_trigger=1)
        state = {r.order_id: (r.version, r.execution_status) for r in feed.orders().collect()}
        assert state == {1: (2, "CONCLUIDO"), 2: (2, "AGUARDANDO_RETIRADA"), 3: (1, "EM_EXECUCAO"),
                         4: (1, "EM_EXECUCAO")}
        queues = {r.order_id: (r.queue, r.position) for r in feed.queues().collect()}
        assert queues == {3: ("EM_EXECUCAO", 1), 2: ("AGUARDANDO_RETIRADA", 1)}
        counts = {r.queue: r.order_count for r in feed.counts().collect()}
        assert counts == {"EM_EXECUCAO": 1, "AGUARDANDO_ENTREGA": 0, "AGUARDANDO_RETIRADA": 1}
        assert feed.last_batch() == 2


def test_order_feed_survives_a_refresh_that_fails_half_way(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    customers = tables(spark, customers=CUSTOMERS).customers
    src, out = f"{work}/src", f"{work}/out"
    _write_batches(spark, src, [[_change(1, 1, "EM_EXECUCAO")]], schemas.ORDER_CHANGES)
    run_order_feed(spark, src, customers, out)
    _write_batches(spark, src, [[_change(1, 2, "CONCLUIDO"), _change(2, 1, "EM_EXECUCAO")]],
                   schemas.ORDER_CHANGES)
    with monkeypatch.context() as broken:
        def fail(*_):
            raise RuntimeError("stopped on purpose")
        broken.setattr(operations, "work_queues", fail)
        with pytest.raises(StreamingQueryException):
            run_order_feed(spark, src, customers, out)
    assert [r.order_id for r in OrderFeed(spark, out, customers).queues().collect()] == [1]
    feed = run_order_feed(spark, src, customers, out)
    assert [r.order_id for r in feed.queues().collect()] == [2]
    assert sorted((r.order_id, r.version) for r in feed.orders().collect()) == [(1, 2), (2, 1)]


def test_feed_table_as_folder_and_without_rows(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = tables(spark, customers=CUSTOMERS)
    for name, rows in (("full", [_change(i, 1, "EM_EXECUCAO") for i in range(9)]), ("none", [])):
        (spark.createDataFrame(rows, schemas.ORDER_CHANGES).repartition(3)
         .write.parquet(f"{work}/{name}/order_changes.parquet"))
        feed = run_order_feed(spark, f"{work}/{name}/order_changes.parquet*", t.customers,
                              f"{work}/{name}-out")
        assert feed.orders().count() == feed.queues().count() == len(rows)
        assert sorted(r.order_count for r in feed.counts().collect()) == [0, 0, len(rows)]


def _ledger_row(tid, customer, when, kind, amount, seq):
    return (tid, customer, when, kind, None, amount, seq)


def test_incremental_allocation_corrects_backdated_rows_and_survives_a_stop(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    b1 = [_ledger_row(1, 7, "2024-01-05T09:00:00", "PAYMENT_RECEIVED", 1000, 1),
          _ledger_row(2, 7, "2024-01-20T09:00:00", "SALE", 800, 2),
          _ledger_row(3, 8, "2024-01-06T09:00:00", "BONUS_ADDED", 50, 3),
          _ledger_row(9, 7, "2024-03-01T09:00:00", "SALE", 100, 4)]
    b2 = [_ledger_row(4, 7, "2024-01-10T09:00:00", "SALE", 500, 4),  # backdated before row 2
          _ledger_row(5, 8, "2024-01-30T09:00:00", "SALE", 80, 5),
          _ledger_row(6, 7, "bad time", "SALE", 999, 6)]
    b3 = [_ledger_row(7, 7, "2023-12-01T09:00:00", "BONUS_ADDED", 300, 7),  # backdated first
          _ledger_row(8, 9, "2024-02-01T09:00:00", "PAYMENT_RECEIVED", 10, 8),
          b1[0]]  # delivered again
    src, out = f"{work}/src", f"{work}/out"
    assert ledger_feed.current_allocation(spark, out).count() == 0
    _write_batches(spark, src, [b1, b2], schemas.LEDGER)
    for rows in (b1 + b2, b1 + b2 + b3[:2]):
        got = ledger_feed.run_incremental_allocation(spark, src, out, max_files_per_trigger=1)
        want = ledger.allocate_credit(spark.createDataFrame(rows, schemas.LEDGER))
        assert sorted(got.collect()) == sorted(want.collect())
        _write_batches(spark, src, [b3], schemas.LEDGER)
    balances = {r.customer_id: tuple(r)[1:] for r in ledger_feed.current_balances(spark, out).collect()}
    # customer 8: bonus 50, then a sale of 80 leaves 30 of debt
    assert balances == {7: (-100, 0), 8: (-30, 0), 9: (10, 0)}
    row2 = got.where(F.col("transaction_id") == 2).first()
    # bonus 300 (backdated), top-up 1000, sale 500 (backdated), then this sale of 800
    assert (row2.from_payment, row2.from_bonus, row2.payment_balance) == (500, 300, 0)
    # Months that a correction doesn't reach are left alone.
    revisions = spark.read.parquet(f"{out}/revisions").where("customer_id = 8").count()
    assert revisions == 2


@pytest.mark.parametrize("seed", [1, 2])
def test_incremental_allocation_of_shuffled_arrivals(spark, seed):
    rng = random.Random(seed)
    kinds = ["PAYMENT_RECEIVED", "BONUS_ADDED", "SALE", "SALE", "DISCOUNT_APPLIED", "ESTORNO", None]
    rows = [_ledger_row(i, rng.choice([1, 1, 2, 3]), f"2024-{rng.randrange(1, 13):02}-{rng.randrange(1, 29):02}",
                        rng.choice(kinds), rng.randrange(500), i) for i in range(300)]
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write_batches(spark, f"{work}/src", [rows[:120], rows[120:200], rows[200:]], schemas.LEDGER)
    got = ledger_feed.run_incremental_allocation(spark, f"{work}/src", f"{work}/out", max_files_per_trigger=1)
    want = ledger.allocate_credit(spark.createDataFrame(rows, schemas.LEDGER))
    key = lambda r: r.transaction_id
    assert sorted(got.collect(), key=key) == sorted(want.collect(), key=key)


def test_incremental_allocation_of_a_history_in_several_stretches(spark):
    rng = random.Random(3)
    rows = [_ledger_row(i, 1, f"{2020 + i // 1200}-{i // 100 % 12 + 1:02}-{i % 28 + 1:02}",
                        rng.choice(["PAYMENT_RECEIVED", "BONUS_ADDED", "SALE", "SALE"]), rng.randrange(500), i)
            for i in range(3600)]
    backdated = [_ledger_row(9001, 1, "2019-05-01", "BONUS_ADDED", 70, 9001),
                 _ledger_row(9002, 1, "2021-06-15", "PAYMENT_RECEIVED", 90, 9002)]
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for arriving in (rows[:3000], rows[3000:], backdated):
        _write_batches(spark, f"{work}/src", [arriving], schemas.LEDGER)
        got = ledger_feed.run_incremental_allocation(spark, f"{work}/src", f"{work}/out")
    want = ledger.allocate_credit(spark.createDataFrame(rows + backdated, schemas.LEDGER))
    assert sorted(got.collect()) == sorted(want.collect())
