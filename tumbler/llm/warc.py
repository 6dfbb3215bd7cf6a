"""WARC archives of pages, and a normaliser that makes any record reachable by its offset.

An archive compressed as one gzip stream can only be read from its beginning.  The normaliser
inflates such a file once, writes every record as a gzip member of its own, and lists in a
sidecar index where each member lies.  Archives are handled as streams, so a task holds one
record at a time.  A task that runs again writes new files and the index names only those
of finished tasks, so lost executors leave no broken archive behind.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tumbler.llm.common import filesystem, saved, table
from tumbler.session import new_work_dir

BLOCK_END = b"\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: What a revisit's payload has in common with the record that it refers to.
SAME_DIGEST = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes of an archive that one task reads records from at a time.
STRETCH = 1 << 25
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
          "payload_digest string, payload binary")


def record_text(page_id: Column, url: Column, payload: Column, digest: Column,
                refers_to: Column) -> Column:
    """A WARC record without its closing empty lines: a revisit if ``refers_to`` is set."""
    block = F.when(refers_to.isNull(), F.concat(F.lit(HTTP), payload)).otherwise(HTTP)
    line = lambda name, value: F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")))
    safe = F.regexp_replace(F.regexp_replace(url, "\r", "%0D"), "\n", "%0A")
    return F.concat_ws(
        "", F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(refers_to.isNull(), "response").otherwise("revisit")),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                        "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Profile", F.when(refers_to.isNotNull(), SAME_DIGEST)),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))),
        line("WARC-Target-URI", safe),
        line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), refers_to.cast("string"), F.lit(">"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), digest)),
        line("Payload-Length", F.octet_length(payload).cast("string")),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)


def write_archives(pages: DataFrame, folder: str, id: str = "page_id", url: str = "url",
                   html: str = "html", least_bytes: int = 100) -> None:
    """Writes a record per page into gzip archives, each one stream, in the new ``folder``.

    Of pages with equal payloads of at least ``least_bytes``, those with the smallest id hold the
    payload and the others refer to it; null ids can't be referred to.  Of rows that are equal in id and
    payload, one holds it and the others refer to their common id.  A null page is empty.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    own = pages.select(F.col(id).alias("page_id"), F.col(url).alias("url"), payload.alias("payload"),
                       F.sha2(payload.cast("binary"), 256).alias("digest"))
    repeated = saved(own.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
                     .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
                     .where("n > 1").select(F.col("digest").alias("of"), "first"), "repeated-pages")
    copies = saved(own.where(F.octet_length("payload") >= least_bytes).groupBy("digest", "page_id").count()
                   .where("count > 1").select(F.col("digest").alias("in"), F.col("page_id").alias("as")), "page-copies")
    if copies.isEmpty():
        own = own.withColumn("copy", F.lit(1))
    else:
        is_copy = (own.digest == F.col("in")) & own.page_id.eqNullSafe(F.col("as"))
        number = F.row_number().over(Window.partitionBy("digest", "page_id").orderBy("url"))
        own = own.join(copies, is_copy, "left_anti").withColumn("copy", F.lit(1)).unionByName(
            own.join(copies, is_copy, "left_semi").withColumn("copy", number))
    told = own.join(repeated, F.col("digest") == F.col("of"), "left")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")) | (F.col("copy") > 1), F.col("first"))
    record = record_text(F.col("page_id"), F.col("url"), F.col("payload"), F.col("digest"), refers_to)
    told.select(record.alias("record")).write.text(folder, compression="gzip",
                                                   lineSep=BLOCK_END.decode())


def _inflated(source: BinaryIO, size: int = 1 << 20) -> Iterator[bytes]:
    """The content of a gzip stream of any number of members; one that is cut off is an error."""
    member = None
    while data := source.read(size):
        while data:
            member = member or zlib.decompressobj(31)
            yield member.decompress(data)
            data = member.unused_data
            if member.eof:
                member = None
    if member:
        raise ValueError("A gzip stream is cut off")


def _records(chunks: Iterator[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """Header and block of every record in a stream of WARC data."""
    held = bytearray()

    def fill(done) -> bool:
        while not done():
            part = next(chunks, None)
            if part is None:
                return False
            held.extend(part)
        return True

    while fill(lambda: BLOCK_END in held):
        end = held.index(BLOCK_END) + len(BLOCK_END)
        length = int(re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", held[:end])[1])
        if not fill(lambda: len(held) >= end + length + len(BLOCK_END)):
            raise ValueError("A WARC record is cut off")
        yield bytes(held[:end]), bytes(held[end:end + length])
        del held[:end + length + len(BLOCK_END)]
    if held.strip(b"\r\n"):
        raise ValueError("A WARC record is cut off")


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrites the gzip archives in ``source`` with a member per record, into the new folder
    ``target``, and returns the index written beside them: ``file``, ``offset``, ``length``."""
    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, folder = filesystem(target)
        for path in (p for batch in batches for p in batch["path"]):
            name, offset, found = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, []
            from_system, from_path = filesystem(path)
            with (from_system.open_input_stream(from_path, compression=None) as data,
                  system.open_output_stream(name, compression=None) as out):
                for header, block in _records(_inflated(data)):
                    member = zlib.compressobj(wbits=31)
                    packed = member.compress(header + block + BLOCK_END) + member.flush()
                    out.write(packed)
                    found.append((name, offset, len(packed)))
                    offset += len(packed)
            for start in range(0, len(found), 10_000):
                yield pd.DataFrame(found[start:start + 10_000], columns=["file", "offset", "length"])

    files = spark.read.format("binaryFile").load(source).select("path").where(
        F.col("path").endswith(".gz"))
    system, folder = filesystem(target)
    system.create_dir(folder)
    # With a stated number, adaptive execution doesn't merge the few small rows into one task.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = files.repartition(n, "path").mapInPandas(rewrite, "file string, offset long, length long")
    index.write.parquet(f"{target}/index")
    return spark.read.parquet(f"{target}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists, each read at its own offset.

    Payload size and digest of a response are those of the bytes read; a revisit, whose payload
    is null, has those of the payload that it refers to.
    """
    def number(value: bytes | None) -> int | None:
        return int(value.strip(b"<>").rpartition(b":")[2]) if value else None

    def parsed(data: bytes) -> tuple:
        header, block = next(_records(iter([zlib.decompress(data, 31)])))
        field = {k.lower(): v for k, _, v in (x.partition(b": ") for x in header.split(b"\r\n"))}
        kind, payload = field[b"warc-type"].decode(), block.partition(BLOCK_END)[2]
        same = kind == "response"
        return (number(field.get(b"warc-record-id")), field.get(b"warc-target-uri", b"").decode() or None,
                kind, number(field.get(b"warc-refers-to")),
                len(payload) if same else int(field[b"payload-length"]),
                hashlib.sha256(payload).hexdigest() if same
                else field[b"warc-payload-digest"].decode().partition(":")[2],
                payload if same else None)

    columns = [x.split()[0] for x in RECORD.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, _ = filesystem(folder)
        for batch in batches:
            for name, places in batch.groupby("file"):
                with system.open_input_file(name) as archive:
                    rows = []
                    for offset, length in zip(places["offset"], places["length"]):
                        archive.seek(offset)
                        rows.append(parsed(archive.read(length)))
                        if len(rows) == 500:
                            yield pd.DataFrame(rows, columns=columns, dtype=object)
                            rows = []
                    yield pd.DataFrame(rows, columns=columns, dtype=object)

    n = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (index.repartition(n, "file", F.floor(F.col("offset") / STRETCH))
            .sortWithinPartitions("file", "offset").mapInPandas(read, RECORD))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to an archive, made reachable by offset, and read back."""
    archives, by_record = (new_work_dir(spark, name) for name in ("archives", "normalised"))
    write_archives(table(spark, folder, "pages"), archives)
    records = read_records(normalise_archives(spark, archives, by_record), by_record)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
