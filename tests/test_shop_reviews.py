"""Worked cases for the reviews of the shop: times, store credit, and services ordered together."""

import pytest

from tests.helpers import frame, orders, tables, ts
from tumbler.operators import ledger, operations, order_times, products, store_credit
from tumbler.sources import schemas


def test_services_bought_together(spark):
    t = tables(spark, products=[(1, "Wash", None), (2, "Iron", None), (3, "Dry", None)],
               orders_rows=[(n, 1, 0, None, None, "2024-01-01T10:00:00") for n in (1, 2, 3, 4)],
               items=[(n, order, product, 1.0, 1, 1) for n, (order, product) in enumerate(
                   [(1, 1), (1, 2), (1, 2), (2, 1), (2, 2), (3, 1), (4, 3), (4, 99), (9, 1)])])
    (row,) = products.products_bought_together(t.order_items, t.products, t.orders).collect()
    assert tuple(row)[:7] == (1, 2, "Wash", "Iron", 2, 3, 2)
    assert tuple(row)[7:] == pytest.approx((0.5, 2 / 3, 1.0, 4 / 3))


def test_turnaround_median_and_percentile(spark):
    done = [f"2024-01-01T10:{s // 60:02}:{s % 60:02}" for s in (10, 20, 30, 100)]
    rows = [(n, None, 0, "CONCLUIDO", None, "2024-01-01T10:00:00", None, at)
            for n, at in enumerate(done)]
    rows.append((9, 1, 0, "CONCLUIDO", None, "2024-01-01T10:00:00", None, "2023-12-31T10:00:00"))
    assert [tuple(r) for r in order_times.turnaround_times(orders(spark, rows)).collect()] == \
        [("2024-01", 4, 25.0, 100)]


def test_newest_credit_holds_the_balance(spark):
    movements = [("PAYMENT_RECEIVED", 100), ("PAYMENT_RECEIVED", 50), ("SALE", 120)]
    rows = [(n, 7, f"2024-01-0{n}T10:00:00", kind, None, amount, n)
            for n, (kind, amount) in enumerate(movements, 1)]
    allocation = ledger.allocate_credit_with_seq(frame(spark, schemas.LEDGER, rows))
    (row,) = store_credit.credit_ageing(allocation, "2024-01-05").collect()
    assert (row.transaction_id, row.kind, row.remaining, row.age_days) == (2, "payment", 30, 3)


def test_history_has_no_gaps_when_a_clock_runs_behind(spark):
    def change(version, status):
        return (1, 5, 100, status, None, ts("2024-01-01T08:00:00"), None, None, None, version)

    changes = frame(spark, schemas.ORDER_CHANGES, [
        change(3, "CONCLUIDO"), change(1, "EM_EXECUCAO"), change(2, "AGUARDANDO_RETIRADA"),
        change(2, "AGUARDANDO_RETIRADA")])
    messages = frame(spark, schemas.FEED_MESSAGES, [
        (1, 1, 1, ts("2024-01-01T09:00:00"), None), (2, 1, 2, ts("2024-01-01T07:00:00"), None),
        (3, 1, 3, ts("2024-01-01T12:00:00"), None), (4, 1, 3, None, None)])
    history = order_times.order_history(changes, messages).orderBy("version").collect()
    assert [(r.version, r.valid_from.hour, r.valid_to and r.valid_to.hour, r.is_current)
            for r in history] == [(1, 9, 9, False), (2, 9, 12, False), (3, 12, None, True)]
    waits = {r.queue: tuple(r)[2:] for r in order_times.queue_wait_times(changes, messages).collect()}
    assert waits == {"EM_EXECUCAO": (0, 0, 1, None, None),
                     "AGUARDANDO_RETIRADA": (0, 1, 0, 18000.0, 18000)}


def test_overdue_from_the_day_after_the_promise(spark):
    t = tables(spark, customers=[(1, "Ana", "99", None)], orders_rows=[
        (1, 1, 10, "EM_EXECUCAO", None, "2024-01-01T08:00:00", "2024-01-03T23:00:00"),
        (2, 1, 10, "EM_EXECUCAO", None, "2024-01-01T08:00:00", "2024-01-04T01:00:00"),
        (3, 1, 10, "CONCLUIDO", None, "2024-01-01T08:00:00", "2024-01-02T08:00:00"),
        (4, 1, 10, "EM_EXECUCAO", None, "2024-01-01T08:00:00", None)])
    late = operations.overdue_orders(t.orders, t.customers, "2024-01-04").collect()
    assert [(r.order_id, r.phone, r.days_late, r.position) for r in late] == [(1, "99", 1, 1)]
