"""Incremental credit allocation: keeps the replayed ledger current as rows arrive.

Spark's streaming state holds every customer's replayed rows in stretches of whole months, each row
with the balances before it.  Most customers have one stretch; a long history has many, so that a row
for the newest month touches the last one alone.  Arriving rows are folded into their stretches, and
later rows again only as far as the balances before them have changed.

New and corrected rows are appended to a plain Parquet table, numbered by ``revision`` within their
customer; the allocation is each transaction's last revision.  Spark's checkpoint commits state,
progress and output together: after a stop, nothing is lost or counted twice.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tumbler.operators.ledger import ALLOCATION_COLUMNS, allocation_input
from tumbler.operators.ledger_replay import make_movement
from tumbler.session import state_on_disk
from tumbler.sources import schemas

ROWS = {
    "transaction_id": "long", "customer_id": "long", "ts": "timestamp_ntz", "transaction_type": "string",
    "amount": "long", "seq": "long", "from_payment": "long", "from_bonus": "long", "payment_delta": "long",
    "bonus_delta": "long", "payment_balance": "long", "bonus_balance": "long"}
REVISIONS = ", ".join(f"{name} {kind}" for name, kind in (ROWS | {"revision": "long"}).items())
#: What the stateful step takes of each row and keeps, and what it adds to the rows it returns.  Rows enter and
#: leave it as JSON, since each value passed to Python by itself takes longer than its part in the replay.
ENTRY, FOLDED = ("ts", "seq", "transaction_id", "transaction_type", "amount"), list(ROWS)[6:]
Revised = Row("customer_id", "revision", "rows")
#: Rows from which on a stretch is divided, if it has several months.
STRETCH_ROWS = 1_000


def _in_order(entry: list) -> tuple:
    ts, seq = entry[:2]
    return ts, seq is not None, seq or 0


def _by_month(entries: list[list]) -> Iterator[tuple[str, list[list]]]:
    """Ordered ``entries`` in parts of about half of ``STRETCH_ROWS``, cut between months, each with its
    first month."""
    first = 0
    for i in range(1, len(entries)):
        if i - first >= STRETCH_ROWS // 2 and entries[i][0][:7] != entries[i - 1][0][:7]:
            yield entries[first][0][:7], entries[first:i]
            first = i
    yield entries[first][0][:7], entries[first:]


class CustomerCredit(StatefulProcessor):
    """Folds one customer's arriving rows into the stored stretches and returns the rows that are new or
    have changed.  A transaction that arrives again replaces its earlier copy of the same month."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.move = make_movement()
        # By first month, which is empty for a customer's first stretch: the balances before it, and its
        # rows as JSON lists of ``ENTRY`` and both balances before them.
        self.stretches = handle.getMapState("stretches", "month string", "payment long, bonus long, entries string")
        self.revision = handle.getValueState("revision", "revision long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        revision = self.revision.get()[0] + 1 if self.revision.exists() else 1
        self.revision.update((revision,))
        stored = sorted(month for (month,) in self.stretches.keys()) if revision > 1 else []
        months, arriving = stored or [""], defaultdict(list)
        for row in rows:
            entry = [*json.loads(row.entry).values(), None, None]
            arriving[months[bisect_right(months, entry[0][:7]) - 1]].append(entry)
        balances = None  # those before the stretch, or None where nothing before it has changed them
        for month in months[months.index(min(arriving)):]:
            if month not in arriving and balances is None:
                continue
            held = self.stretches.getValue((month,)) if stored else (0, 0, "[]")
            if month not in arriving and tuple(held[:2]) == balances:
                balances = None
                continue
            start = balances or tuple(held[:2])
            entries = {entry[2]: entry for entry in json.loads(held[2])}
            for entry in arriving.get(month, ()):
                entries.pop(entry[2], None)
                entries[entry[2]] = entry
            entries = sorted(entries.values(), key=_in_order)
            (payment, bonus), revised = start, []
            for entry in entries:
                from_payment, from_bonus, d_payment, d_bonus = self.move(*entry[3:5], payment, bonus)
                changed = entry[5:] != [payment, bonus]
                entry[5:] = payment, bonus
                payment, bonus = payment + d_payment, bonus + d_bonus
                if changed:
                    revised.append(dict(zip((*ENTRY, *FOLDED), (
                        *entry[:5], from_payment, from_bonus, d_payment, d_bonus, payment, bonus))))
            for i in range(0, len(revised), STRETCH_ROWS):
                yield Revised(key[0], revision, json.dumps(revised[i:i + STRETCH_ROWS]))
            balances = payment, bonus
            parts = [(month, entries)] if len(entries) < STRETCH_ROWS else _by_month(entries)
            for i, (first, part) in enumerate(parts):
                self.stretches.updateValue((first if i else month,), (*part[0][5:], json.dumps(part)))


def start_allocation(spark: SparkSession, source: str, out: str, available_now: bool = False,
                     max_files_per_trigger: int | None = None,
                     file_pattern: str | None = None) -> StreamingQuery:
    """Streams the Parquet files of folder ``source`` (only names matching ``file_pattern`` when given)
    into the allocation under ``out``, every 60 seconds or, with ``available_now``, once.  A later
    start with the same ``out`` carries on."""
    reader = spark.readStream.schema(schemas.LEDGER)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    arriving = allocation_input(reader.parquet(source)).withColumn("ts", F.col("ts").cast("string")).select(
        "customer_id", F.to_json(F.struct(*ENTRY), {"ignoreNullFields": "false"}).alias("entry"))
    folded = arriving.groupBy("customer_id").transformWithState(
        CustomerCredit(), "customer_id long, revision long, rows string", outputMode="Append", timeMode="None")
    row = ", ".join(f"{name}: {ROWS[name].replace('timestamp_ntz', 'string')}" for name in (*ENTRY, *FOLDED))
    revisions = folded.select("customer_id", "revision", F.inline(F.from_json("rows", f"array<struct<{row}>>"))).select(
        *[F.col(name).cast(kind) for name, kind in ROWS.items()], "revision")
    writer = revisions.writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", f"{out}/checkpoint").option("path", f"{out}/revisions")
    trigger = {"availableNow": True} if available_now else {"processingTime": "60 seconds"}
    with state_on_disk(spark):
        return writer.trigger(**trigger).start()


def current_rows(spark: SparkSession, out: str) -> DataFrame:
    """Every replayed row as last corrected, with ``seq``; none before the first batch."""
    try:
        revisions = spark.read.schema(REVISIONS).parquet(f"{out}/revisions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        revisions = spark.createDataFrame([], REVISIONS)
    last = F.max_by(F.struct(*[c for c in ROWS if c != "transaction_id"]), "revision").alias("last")
    return revisions.groupBy("transaction_id").agg(last).select("transaction_id", "last.*")


def current_allocation(spark: SparkSession, out: str) -> DataFrame:
    """The allocation under ``out``, with the batch allocation's columns."""
    return current_rows(spark, out).select(*ALLOCATION_COLUMNS)


def current_balances(spark: SparkSession, out: str) -> DataFrame:
    """Each customer's prepaid and bonus balance after the last replayed row."""
    last = F.max_by(F.struct("payment_balance", "bonus_balance"), F.struct("ts", "seq")).alias("last")
    return current_rows(spark, out).groupBy("customer_id").agg(last).select("customer_id", "last.*")


def run_incremental_allocation(spark: SparkSession, source: str, out: str,
                               max_files_per_trigger: int | None = None,
                               file_pattern: str | None = None) -> DataFrame:
    """Allocates everything now available under ``source``, stops, and returns the allocation."""
    start_allocation(spark, source, out, available_now=True, max_files_per_trigger=max_files_per_trigger,
                     file_pattern=file_pattern).awaitTermination()
    return current_allocation(spark, out)
