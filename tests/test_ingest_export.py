"""Ingest flags and the order export on small tables whose rows are made up for the tests."""

import csv
import glob
import re
import tempfile

from pyspark.sql import functions as F

from tumbler.sources import schemas
from tumbler.sources.export import export_order_report
from tumbler.sources.ingest import REASONS, flag_tables, ingest_pos_snapshot
from tumbler.sources.tables import read_table
from tests.helpers import tables


def _write(spark, root, t):
    for name, df in (("customers", t.customers), ("products", t.products),
                     ("pos_orders", t.orders), ("order_items", t.order_items),
                     ("order_payments", t.order_payments), ("ledger_transactions", t.ledger),
                     ("order_changes", t.order_changes)):
        df.coalesce(1).write.parquet(f"{root}/{name}.parquet")


def test_ingest_flags_without_removing_rows(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = tables(
        spark, customers=[(1, "Ana", None, None)], products=[(10, "Lavagem", None)],
        orders_rows=[(1, 1, 100, "CONCLUIDO", "PAGO", "2024-01-01T10:00:00"),
                     (2, 5, 100, "concluido", None, None)],
        items=[(1, 1, 10, 1.0, 100, 100), (2, 3, 11, 1.0, 5, 5)],
        payments=[(1, 50, "PIX"), (1, 50, "PIX"), (1, 50, "PIX"), (None, 5, None),
                  (9, 5, "PIX")],
        ledger=[(1, 1, "2024-01-01T10:00:00", "SALE", None, 5, 1),
                (2, 1, "01/02/2024", "sale", None, 5, 2)],
        changes=[(1, 1, 5, "EM_EXECUCAO", "PAGO", None, None, None, None, 1)] * 3)
    _write(spark, f"{root}/in", t)
    counts = {(r.table_name, r.reason): r.flagged_rows
              for r in ingest_pos_snapshot(spark, f"{root}/in", f"{root}/out").collect()}
    assert set(counts) == set(REASONS)
    assert counts[("pos_orders", "unknown_customer")] == 1
    assert counts[("pos_orders", "null_created_at")] == 1
    assert counts[("pos_orders", "bad_execution_status")] == 1
    assert counts[("pos_orders", "bad_payment_status")] == 1
    assert counts[("order_items", "unknown_order")] == 1
    assert counts[("order_items", "unknown_product")] == 1
    assert counts[("order_payments", "null_order")] == 1
    assert counts[("order_payments", "unknown_order")] == 1
    assert counts[("order_payments", "null_method")] == 1
    assert counts[("order_payments", "repeated_row")] == 2
    assert counts[("ledger_transactions", "bad_timestamp")] == 1
    assert counts[("ledger_transactions", "unknown_type")] == 1
    assert counts[("order_changes", "repeated_row")] == 2
    assert spark.read.parquet(f"{root}/out/order_payments").count() == 5
    typed = spark.read.parquet(f"{root}/out/ledger_transactions")
    assert "ts" in typed.columns and typed.where(F.col("ts").isNull()).count() == 1


def test_lines_and_payments_meet_their_orders_in_parts_that_follow_the_size(spark, sf001, capsys):
    """A given number of parts is kept; others are merged, up to gigabytes of one task's memory."""
    _, quarantine = flag_tables(spark, sf001)
    quarantine.explain()
    splits = read_table(spark, sf001, "pos_orders").rdd.getNumPartitions()
    dealt = re.findall(rf"hashpartitioning\(order_id#\d+L?, {16 * splits}\), REPARTITION_BY_NUM", capsys.readouterr().out)
    assert len(dealt) == 2


def test_export_totals_use_order_amounts_not_lines(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = tables(
        spark, customers=[(1, "Ana  ", None, None)], products=[(10, "Lavagem, fina", None)],
        orders_rows=[(1, 1, 123456, "CONCLUIDO", "PAGO", "2024-01-01T10:00:00", None,
                      "2024-01-03T10:00:00"),
                     (2, 1, None, "EM_EXECUCAO", "PAGO", "2024-01-01T10:00:00")],
        items=[(5, 1, 10, 1.5, 1000, 1500), (4, 1, 10, 1.0, 1000, 1000)])
    rows = export_order_report(t.orders, t.customers, t.order_items, t.products, f"{out}/csv")
    got = {(r.row_type, r.order_id, r.line_no): r for r in rows.collect()}
    assert got[("item", 1, 1)].total_price == 1000 and got[("item", 1, 2)].quantity == 1.5
    assert got[("item", 1, 1)].product_name == "Lavagem, fina"
    assert got[("order_total", 1, None)].amount_display == "R$ 1.234,56"
    assert got[("order_total", 1, None)].completed_display == "03/01/2024"
    assert got[("order_total", 2, None)].amount == 0
    grand = got[("grand_total", None, None)]
    assert (grand.amount, grand.order_count, grand.amount_display) == (123456, 2, "R$ 1.234,56")
    assert got[("order_total", 1, None)].customer_name == "Ana  "
    header = spark.read.text(f"{out}/csv").first().value
    assert header.startswith('"row_type","order_id","customer_name"')


def test_export_keeps_line_breaks_quotes_and_empty_names(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    names = {1: "Ana\nMaria", 2: 'a "b" \\', 3: "", 4: "x,y\r\nz"}
    t = tables(spark, customers=[(i, n, None, None) for i, n in names.items()],
               orders_rows=[(i, i, 100, "CONCLUIDO", "PAGO", "2024-01-01T10:00:00") for i in names])
    rows = export_order_report(t.orders, t.customers, t.order_items, t.products, f"{out}/csv")
    got = {r.order_id: r.customer_name for r in rows.collect() if r.row_type == "order_total"}
    assert got == names
    text = [x for path in sorted(glob.glob(f"{out}/csv/part-*"))
            for x in csv.DictReader(open(path, newline="", encoding="utf-8"))]
    assert {int(x["order_id"]): x["customer_name"] for x in text
            if x["row_type"] == "order_total"} == names


def test_write_report_keeps_nested_columns(spark):
    from tumbler.sources.export import write_report

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame(
        [(1, [(10, "Lavagem  ")]), (2, [])],
        "order_id long, items array<struct<order_item_id:long,product_name:string>>")
    write_report(df, f"{out}/json", "json")
    back = spark.read.schema(df.schema).json(f"{out}/json")
    assert sorted(back.collect()) == sorted(df.collect())
    write_report(df.select("order_id", F.lit(" padded ").alias("note")), f"{out}/csv", "csv")
    text = spark.read.text(f"{out}/csv").collect()
    assert text[0].value == "order_id,note" and any(" padded " in r.value for r in text[1:])
