from tests.helpers import tables
from tumbler.operators import audit, billing, operations

# Six orders of 1000 each; order 6 is cancelled (made up for the test).
ORDERS = [
    (1, 1, 1000, "CONCLUIDO", "PAGO", "2024-01-01T10:00:00"),
    (2, 1, 1000, "CONCLUIDO", "PAGO", "2024-01-01T10:00:00"),
    (3, 1, 1000, "CONCLUIDO", "PAGO_PARCIALMENTE", "2024-01-01T10:00:00"),
    (4, 1, 1000, "EM_EXECUCAO", "AGUARDANDO_PAGAMENTO", "2024-01-01T10:00:00"),
    (5, 1, 1000, "EM_EXECUCAO", "AGUARDANDO_PAGAMENTO", "2024-01-01T10:00:00"),
    (6, 1, 1000, "CANCELADO", "PAGO", "2024-01-01T10:00:00"),
]
PAYMENTS = [(1, 600, "PIX"), (1, 400, "SALDO"), (2, 900, "PIX"), (3, 1000, "PIX"),
            (4, 100, "DINHEIRO"), (None, 50, "PIX"), (99, 70, "PIX")]


def _b(spark):
    t = tables(spark, customers=[(1, "Ana", None, None)], orders_rows=ORDERS, payments=PAYMENTS)
    return t, audit.audited_balances(t.orders, t.order_payments)


def test_checks_flag_the_planted_orders(spark):
    t, b = _b(spark)
    assert [(r.order_id, r.diff) for r in audit.check_paid_mismatch(b).collect()] == [(2, 100)]
    assert [r.order_id for r in audit.check_partial_covered(b).collect()] == [3]
    assert [r.order_id for r in audit.check_unpaid_with_payments(b).collect()] == [4]
    never = audit.never_paid_total(b).first()
    assert (never.order_count, never.total_value) == (1, 1000)


def test_verdict_and_reconciliation(spark):
    t, b = _b(spark)
    part = audit.check_status_partition(audit.payment_status_breakdown(t.orders)).first()
    assert (part.known_sum, part.grand_total, part.passed) == (5000, 5000, True)
    rec = audit.check_receipts_reconcile(b).first()
    assert (rec.total_received, rec.outstanding, rec.grand_total, rec.passed) == (3000, 1900,
                                                                                 5000, False)
    verdict = {r.check: (r.violations, r.passed) for r in audit.integrity_verdict(b).collect()}
    assert verdict == {"status_partition": (0, True), "receipts_reconcile": (1, False),
                       "paid_mismatch": (1, False), "partial_covered": (1, False),
                       "unpaid_with_payments": (1, False), "all": (4, False)}


def test_breakdown_always_has_a_total_row(spark):
    t = tables(spark, orders_rows=[(1, 1, 10, "CANCELADO", "PAGO", None)])
    rows = audit.payment_status_breakdown(t.orders).collect()
    assert [(r.payment_status, r.is_total, r.order_count, r.total_value) for r in rows] == [
        (None, True, 0, 0)]


def test_balances_count_repeated_rows_and_refunds(spark):
    t = tables(spark, orders_rows=[(1, 1, 1000, "CONCLUIDO", "PAGO", None), (2, 1, None,
                                                                                "CONCLUIDO", "PAGO", None)],
               payments=[(1, 500, "PIX"), (1, 500, "PIX"), (1, -100, "PIX"), (2, 0, "PIX")])
    got = {r.order_id: r for r in billing.order_balances(t.orders, t.order_payments).collect()}
    assert (got[1].total_paid, got[1].has_payment, got[1].remaining_balance) == (900, True, 100)
    assert (got[2].total_paid, got[2].has_payment, got[2].remaining_balance) == (0, True, None)


def test_wip_unpaid_value_is_what_is_still_owed(spark):
    t = tables(spark, orders_rows=[(1, 1, 1000, "AGUARDANDO_ENTREGA", "PAGO_PARCIALMENTE", None)],
               payments=[(1, 400, "PIX")])
    rows = {r.execution_status: r for r in operations.wip_summary(t.orders, t.order_payments).collect()}
    r = rows["AGUARDANDO_ENTREGA"]
    assert (r.total_value, r.paid_value, r.unpaid_value) == (1000, 0, 600)
    assert all(rows[s].total_count == 0 for s in ("EM_EXECUCAO", "AGUARDANDO_RETIRADA"))


def test_work_queue_order(spark):
    orders = [
        (1, 1, 10, "EM_EXECUCAO", "PAGO", "2024-01-01T10:00:00", "2024-01-05T10:00:00"),
        (2, 1, 10, "EM_EXECUCAO", "PAGO", "2024-01-01T10:00:00", None),
        (3, 1, 10, "EM_EXECUCAO", "PAGO", "2024-01-01T10:00:00", "2024-01-03T10:00:00"),
        (4, 1, 10, "AGUARDANDO_RETIRADA", "PAGO", "2024-01-01T10:00:00", None, "2024-01-02T10:00:00"),
        (5, 1, 10, "AGUARDANDO_RETIRADA", "PAGO", "2024-01-01T10:00:00", None, None),
        (6, 1, 10, "AGUARDANDO_RETIRADA", "PAGO", "2024-01-01T10:00:00", None, "2024-01-04T10:00:00"),
        (7, None, 10, "EM_EXECUCAO", "PAGO", "2024-01-01T10:00:00"),
        (8, 42, 10, "EM_EXECUCAO", "PAGO", "2024-01-01T10:00:00"),
    ]
    t = tables(spark, customers=[(1, "Ana", None, None)], orders_rows=orders)
    rows = operations.work_queues(t.orders, t.customers).collect()
    by_queue = {}
    for r in sorted(rows, key=lambda r: r.position):
        by_queue.setdefault(r.queue, []).append(r.order_id)
    assert by_queue == {"EM_EXECUCAO": [2, 3, 1], "AGUARDANDO_RETIRADA": [6, 4, 5]}
    counts = {r.queue: r.order_count for r in operations.queue_counts(t.orders, t.customers).collect()}
    assert counts == {"EM_EXECUCAO": 3, "AGUARDANDO_ENTREGA": 0, "AGUARDANDO_RETIRADA": 3}


def test_order_details_keep_itemless_orders_with_an_empty_list(spark):
    t = tables(spark, customers=[(1, "Ana", None, None)],
               products=[(10, "Lavagem", "Cat"), (11, "Passar", None)],
               orders_rows=[(1, 1, 500, "CONCLUIDO", "PAGO", None), (2, 1, 90, "CONCLUIDO",
                                                                     "PAGO", None)],
               items=[(3, 1, 11, 1.5, 100, 150), (2, 1, 10, 2.0, 100, 200), (4, 1, 99, 1.0, 5, 5)])
    got = {r.order_id: r for r in billing.order_details(t.orders, t.customers, t.order_items,
                                                        t.products, [1, 2, 2]).collect()}
    assert [i.order_item_id for i in got[1]["items"]] == [2, 3]
    assert got[1].total_amount == 500
    assert got[2]["items"] == []


def test_filter_orders_combines_predicates(spark):
    from tumbler.operators.common import filter_orders

    t = tables(spark, orders_rows=[(1, 1, 10, "CONCLUIDO", "PAGO", None),
                                   (2, 1, 10, "CANCELADO", "PAGO", None),
                                   (3, 2, 10, "CONCLUIDO", None, None),
                                   (4, 1, 10, None, "PAGO", None)])
    ids = lambda df: sorted(r.order_id for r in df.collect())
    assert ids(filter_orders(t.orders, customer_id=1, exclude_execution=["CANCELADO"])) == [1]
    assert ids(filter_orders(t.orders, payment=["PAGO"], order_ids=[2, 4, 4])) == [2, 4]
    assert ids(filter_orders(t.orders, execution=["CONCLUIDO"])) == [1, 3]
