"""Builders of small in-memory tables with the declared schemas."""

from __future__ import annotations

import datetime as dt

from tumbler.sources import schemas
from tumbler.sources.tables import PosTables


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


def frame(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def orders(spark, rows):
    """rows: (order_id, customer_id, total_amount, execution_status, payment_status,
    created_at, pickup_datetime, completed_at, paid_at) with times as ISO text."""
    fixed = [r[:5] + tuple(ts(x) for x in r[5:]) + (None,) * (9 - len(r)) for r in rows]
    return spark.createDataFrame([f[:9] for f in fixed], schemas.ORDERS)


def tables(spark, customers=(), products=(), orders_rows=(), items=(), payments=(), ledger=(),
           changes=()) -> PosTables:
    return PosTables(
        customers=frame(spark, schemas.CUSTOMERS, list(customers)),
        products=frame(spark, schemas.PRODUCTS, list(products)),
        orders=orders(spark, list(orders_rows)),
        order_items=frame(spark, schemas.ORDER_ITEMS, list(items)),
        order_payments=frame(spark, schemas.ORDER_PAYMENTS, list(payments)),
        ledger=frame(spark, schemas.LEDGER, list(ledger)),
        order_changes=frame(spark, schemas.ORDER_CHANGES, list(changes)),
    )
