"""Point-of-sale tables stored in the layout that the reports read best.

Orders, their lines and their payments are bucketed by ``order_id``, so joins between them need no
shuffle.  Orders are also partitioned by the month of their creation, so a date range reads only
its months.  Buckets are known to Spark's catalogue alone: the tables live in a database there, with
their files in a folder of the caller's choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tumbler.functions.dates import month_column
from tumbler.sources import schemas
from tumbler.sources.tables import PosTables

BY_ORDER = ("pos_orders", "order_items", "order_payments")
MONTH = month_column("created_at")
#: Attributes of ``PosTables`` by table name.
TABLES = {"customers": "customers", "products": "products", "pos_orders": "orders", "order_items": "order_items",
          "order_payments": "order_payments", "ledger_transactions": "ledger", "order_changes": "order_changes"}


class StoredRowsMismatch(RuntimeError):
    """A stored table does not hold exactly the rows that went into it."""


def counted_write(df: DataFrame, write) -> int:
    """Runs ``write(df)`` and returns how many rows it wrote, counted on their way."""
    seen = Observation()
    write(df.observe(seen, F.count(F.lit(1)).alias("rows")))
    return seen.get["rows"]


def store_tables(tables: PosTables, database: str, folder: str, n_buckets: int = 64) -> PosTables:
    """Writes ``tables`` as new tables of ``database``, with files under ``folder``, and returns them.

    At scale, take as many buckets as leave one of order lines a few hundred megabytes.  Tables
    that the database already has are an error."""
    spark = tables.orders.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, attribute in TABLES.items():
        df = getattr(tables, attribute)
        if name == "pos_orders":
            df = df.withColumn(MONTH, F.to_date(F.date_trunc("month", "created_at")))
        if name in BY_ORDER:
            df = df.repartition(n_buckets, "order_id").sortWithinPartitions("order_id")

        def write(rows: DataFrame) -> None:
            writer = rows.write.format("parquet").option("path", f"{folder}/{name}")
            if name in BY_ORDER:
                writer = writer.bucketBy(n_buckets, "order_id").sortBy("order_id")
            if name == "pos_orders":
                writer = writer.partitionBy(MONTH)
            writer.saveAsTable(f"{database}.{name}")

        wrote = counted_write(df, write)
        stored = spark.table(f"{database}.{name}").count()
        if wrote != stored:
            raise StoredRowsMismatch(f"{name}: wrote {wrote} rows, stored {stored}")
    return stored_tables(spark, database)


def register_tables(spark: SparkSession, database: str, folder: str, n_buckets: int = 64) -> PosTables:
    """Makes tables that ``store_tables`` wrote under ``folder`` known to a catalogue that has lost them,
    as the one of a session without a metastore does when it ends."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in TABLES:
        schema = schemas.TABLES[name]
        buckets = f"CLUSTERED BY (order_id) SORTED BY (order_id) INTO {n_buckets} BUCKETS" if name in BY_ORDER else ""
        months = f"PARTITIONED BY ({MONTH})" if name == "pos_orders" else ""
        if months:
            schema = T.StructType([*schema.fields, T.StructField(MONTH, T.DateType())])
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}) USING parquet {months} {buckets} "
                  f"LOCATION '{folder}/{name}'")
        if months:
            spark.catalog.recoverPartitions(f"{database}.{name}")
    return stored_tables(spark, database)


def stored_tables(spark: SparkSession, database: str) -> PosTables:
    """The tables of ``database``, for any operator or, in place of a path, any job."""
    return PosTables(**{attribute: spark.table(f"{database}.{name}") for name, attribute in TABLES.items()})
