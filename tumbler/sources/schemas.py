"""Declared schemas of the point-of-sale tables.

Money is integer cents (``long``); quantities may be fractional; times are wall-clock
``timestamp_ntz``, except the ledger's time, which arrives as text and is parsed by
:func:`tumbler.functions.timestamps.ledger_time`.
"""

from pyspark.sql import types as T

L, S, D, TS = T.LongType(), T.StringType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


CUSTOMERS = _schema(("customer_id", L), ("name", S), ("phone", S), ("email", S))

PRODUCTS = _schema(("product_id", L), ("name", S), ("category", S))

ORDER_FIELDS = (
    ("order_id", L), ("customer_id", L), ("total_amount", L),
    ("execution_status", S), ("payment_status", S),
    ("created_at", TS), ("pickup_datetime", TS), ("completed_at", TS), ("paid_at", TS),
)
ORDERS = _schema(*ORDER_FIELDS)

ORDER_ITEMS = _schema(("order_item_id", L), ("order_id", L), ("product_id", L),
                      ("quantity", D), ("unit_price", L), ("total_price", L))

ORDER_PAYMENTS = _schema(("order_id", L), ("amount", L), ("method", S))

LEDGER = _schema(("transaction_id", L), ("customer_id", L), ("timestamp", S),
                 ("transaction_type", S), ("description", S), ("amount", L), ("seq", L))

ORDER_CHANGES = _schema(*ORDER_FIELDS, ("version", L))

#: The change feed as logged on arrival: one row per message that carried an order's version.
FEED_MESSAGES = _schema(("message_id", L), ("order_id", L), ("version", L), ("changed_at", TS),
                        ("received_at", TS))

#: Stored table name -> declared schema.
TABLES = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "pos_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "ledger_transactions": LEDGER,
    "order_changes": ORDER_CHANGES,
    "feed_messages": FEED_MESSAGES,
}
