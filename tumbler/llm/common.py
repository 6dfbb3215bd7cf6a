"""Helpers shared by the training-data operators."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbler.session import new_work_dir

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


class WrittenTables:
    """The tables that ``saved`` writes inside a block of ``written_tables``."""

    def __init__(self) -> None:
        self._folders: list[str] = []

    def add(self, folder: str) -> None:
        self._folders.append(folder)

    def remove_earlier(self, spark: SparkSession) -> None:
        """Removes all but the last.  Nothing may need them any more: what was made from them must have
        been written itself."""
        while len(self._folders) > 1:
            path = spark._jvm.org.apache.hadoop.fs.Path(self._folders.pop(0))
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


_written: ContextVar[WrittenTables | None] = ContextVar("written", default=None)


@contextmanager
def written_tables() -> Iterator[WrittenTables]:
    """Notes the tables written inside the block, so that they can be removed."""
    before = _written.set(WrittenTables())
    try:
        yield _written.get()
    finally:
        _written.reset(before)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the session's shared folder and read back.

    Everything read from the result sees the same rows, whatever executor is lost, and
    the written columns are not computed again.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    if tables := _written.get():
        tables.add(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Hadoop-style path, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", re.sub("^file:/+", "file:///", uri)))


def packed(df: DataFrame, keep: Sequence[str] | None = None, **columns: Column) -> DataFrame:
    """``df``'s columns (or those to ``keep``) inside one struct column ``row``, beside the working
    ``columns``, so that no input column can clash with a working name."""
    kept = df.columns if keep is None else keep
    return df.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
                     *[value.alias(name) for name, value in columns.items()])


def unpacked(df: DataFrame, **results: Column) -> DataFrame:
    """The columns of ``row`` again, followed by ``results`` (which win over input columns of
    the same name)."""
    taken = {name.lower() for name in results}
    kept = [c for c in df.schema["row"].dataType.names if c.lower() not in taken]
    return df.select(*[F.col("row").getField(c).alias(c) for c in kept],
                     *[value.alias(name) for name, value in results.items()])


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def text_key(text: Column) -> Column:
    """128 hash bits that stand for a text in joins (also for a null text)."""
    return F.struct(F.xxhash64(text).alias("k1"), F.xxhash64(F.lit("tumbler"), text).alias("k2"))
