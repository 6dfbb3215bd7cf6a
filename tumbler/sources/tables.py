"""Read the point-of-sale tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tumbler.sources import schemas


@dataclass(frozen=True)
class PosTables:
    """The seven point-of-sale tables as lazy DataFrames."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame
    order_payments: DataFrame
    ledger: DataFrame
    order_changes: DataFrame


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table, read with its declared schema (no inference)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


#: Tasks that the rows of one input split are dealt to.
TASKS_PER_SPLIT = 16


def dealt(table: DataFrame, key: str) -> DataFrame:
    """The rows of a table just read, dealt out by ``key`` to a number of tasks that follows the table's size.

    Spark merges shuffled rows into one part per core or into parts of 64 MB, whichever is smaller.
    Packed rows of few numbers grow over twentyfold when they are sorted and grouped, so such parts
    take gigabytes of a task's memory.  Parts whose number is given are left as they are."""
    return table.repartition(TASKS_PER_SPLIT * max(1, table.rdd.getNumPartitions()), key)


def load_tables(spark: SparkSession, root: str) -> PosTables:
    """All seven tables under ``root`` (one ``<name>.parquet`` each).

    Reads are lazy: each operator prunes columns and pushes its filters into the
    scan, so loading the bundle costs nothing until a report runs.
    """
    return PosTables(
        customers=read_table(spark, root, "customers"),
        products=read_table(spark, root, "products"),
        orders=read_table(spark, root, "pos_orders"),
        order_items=read_table(spark, root, "order_items"),
        order_payments=read_table(spark, root, "order_payments"),
        ledger=read_table(spark, root, "ledger_transactions"),
        order_changes=read_table(spark, root, "order_changes"),
    )
