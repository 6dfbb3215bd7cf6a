import datetime as dt

from tests.helpers import tables
from tumbler.operators import ledger
from tumbler.plans import reports

CUSTOMER = (7, "Ana", None, None)
# One customer's ledger in 2024 (made up for the test), in seq order.
LEDGER = [
    (1, 7, "2024-01-05T09:00:00", "PAYMENT_RECEIVED", "top-up", 10000, 1),
    (2, 7, "2024-01-05 09:00:00", "BONUS_ADDED", "bonus", 2000, 2),
    (3, 7, "2024-01-20T10:00:00", "SALE", "#1", 11000, 3),
    (4, 7, "2024-02-02T10:00:00", "DISCOUNT_APPLIED", None, 400, 4),
    (5, 7, "2024-02-10T10:00:00", "SALE", "#2", 1600, 5),
    (6, 7, "2024-04-01T10:00:00", "BONUS_ADDED", "bonus", 500, 6),
    (7, 7, "2024-04-02T10:00:00", "SALE", "#3", 200, 7),
    (8, 7, "2024-04-03T10:00:00", "BALANCE_CORRECTION_CREDIT", None, 3000, 8),
    (9, 7, "2024-04-04T10:00:00", "BALANCE_CORRECTION_DEBIT", None, 500, 9),
    (10, 7, "2024-04-05T10:00:00", "OTHER", None, 100, 10),
    (11, 7, "05/04/2024 10:00", "SALE", "unparseable time", 999, 11),
]
ORDER = (1, 7, 700, "CONCLUIDO", "PAGO", "2024-05-10T10:00:00", None, None, "2024-05-15T10:00:00")
PAYMENTS = [(1, 700, "PIX")]


def _t(spark):
    return tables(spark, customers=[CUSTOMER], orders_rows=[ORDER], payments=PAYMENTS,
                  ledger=LEDGER)


def test_allocation_splits_spends_prepaid_first_then_bonus(spark):
    t = _t(spark)
    got = {r.transaction_id: r for r in ledger.allocate_credit(t.ledger).collect()}
    assert 11 not in got  # unparseable time: skipped
    split = [(got[i].from_payment, got[i].from_bonus, got[i].payment_balance,
              got[i].bonus_balance) for i in range(1, 11)]
    assert split == [(0, 0, 10000, 0), (0, 0, 10000, 2000), (10000, 1000, 0, 1000),
                     (0, 400, 0, 600), (0, 600, -1000, 0), (0, 0, -1000, 500),
                     (0, 200, -1000, 300), (0, 0, 2000, 300), (0, 0, 1500, 300),
                     (0, 0, 1500, 300)]


def test_cashflow_credit_stock_and_current_credit(spark):
    t = _t(spark)
    alloc = ledger.allocate_credit(t.ledger)
    flow = {r.period: (r.direct, r.credit_used, r.bonus_used) for r in
            ledger.cashflow(t.order_payments, t.orders, alloc).collect()}
    assert flow == {"2024-01": (0, 10000, 1000), "2024-02": (0, 0, 600),
                    "2024-04": (0, 0, 200), "2024-05": (700, 0, 0)}
    stock = {r.period: (r.payment_balance, r.bonus_balance) for r in
             ledger.credit_stock(t.order_payments, t.orders, alloc).collect()}
    assert stock == {"2024-01": (0, 1000), "2024-02": (0, 0), "2024-04": (1500, 300),
                     "2024-05": (0, 0)}
    cur = ledger.current_credit(alloc).first()
    assert (cur.payment_balance, cur.bonus_balance) == (1500, 300)
    periods, current = reports.cashflow_report(t, alloc)
    assert periods.count() == 4 and current.first().payment_balance == 1500


def test_range_keeps_whole_ledger_periods_and_cuts_receipts_by_day(spark):
    t = _t(spark)
    alloc = ledger.allocate_credit(t.ledger)
    flow = lambda start, end: {r.period: r.direct for r in ledger.cashflow(
        t.order_payments, t.orders, alloc, "month", start, end).collect()}
    # February's ledger rows stay whole although the range starts mid-month.
    assert flow("2024-02-15", "2024-05-20") == {"2024-02": 0, "2024-04": 0, "2024-05": 700}
    # The receipt of 15 May falls after the end day: May has no row at all.
    assert flow("2024-02-15", "2024-05-14") == {"2024-02": 0, "2024-04": 0}


def test_the_two_balances_differ_on_unknown_types(spark):
    t = _t(spark)
    # 10000+2000-11000-400-1600+500-200+3000-500 (OTHER counts 0) - 999 (unparseable SALE)
    assert ledger.ledger_balance(t.ledger, t.customers).first().balance == 801
    # every non-credit type is a debit, OTHER included
    assert ledger.customer_balances(t.ledger, t.customers).first().current_balance == 701


def test_prepaid_plus_bonus_equals_balance_of_replayed_rows(spark):
    t = _t(spark)
    pos = ledger.customer_credit_positions(ledger.allocate_credit_with_seq(t.ledger), t.ledger,
                                           t.customers).first()
    assert (pos.payment_balance, pos.bonus_balance, pos.total_balance) == (1500, 300, 1800)
    assert (pos.replayed_rows, pos.skipped_rows) == (10, 1)
    assert pos.last_activity == dt.datetime(2024, 4, 5, 10)


def test_statement_is_newest_first_with_labels(spark):
    t = _t(spark)
    rows = sorted(ledger.customer_statement(t.ledger, t.customers, 7).collect(),
                  key=lambda r: r.position)
    assert [r.transaction_id for r in rows] == [10, 9, 8, 7, 6, 5, 4, 3, 2, 1, 11]
    first = rows[0]
    assert (first.type_label, first.entry_class, first.sign) == ("OTHER", "", "-")
    assert (rows[2].type_label, rows[2].entry_class, rows[2].sign) == ("Ajuste (Crédito)",
                                                                        "credit", "+")
    assert ledger.customer_statement(t.ledger, t.customers, 999).count() == 0
