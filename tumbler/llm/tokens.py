"""Token ids in files from which any token can be read without decoding the ones before it.

A file holds ids as directly addressable codes.  Every id is cut into chunks of eight bits.  The
lowest chunks of all ids form the first level; a bit per chunk says whether the id goes on, and
the next level holds the next chunks of only those ids.  A rank directory counts the set bits
before each block of 512, so the place of an id's next chunk takes one look-up and a count within
one block.  Small ids take a byte and a bit, and there is nothing to unpack but what is asked for.

Layout, all numbers little-endian: a header of six 64-bit numbers (format number, documents,
length of the four levels); the end of every document in ids; then for each level its chunks, its
bitmap in whole blocks, and its rank directory of 64-bit counts.
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tumbler.llm.common import filesystem, table
from tumbler.session import new_work_dir

FORMAT, LEVELS, BLOCK = 0x3143414454, 4, 512
HEADER = 8 * (2 + LEVELS)
#: White space that follows white space, and the mark that pieces are cut at.
UNCLEAR = re.compile(r"\s[ \n]|\0")
#: Pieces that stay apart when they are encoded as the lines of one text.
PLAIN = re.compile(r" ?\S+")
#: Pieces whose ids a worker remembers, texts cut into pieces together, documents read back together.
KNOWN_PIECES, TOGETHER, RUN = 1 << 20, 200, 1000


@lru_cache(maxsize=2)
def encoder(tokenizer: str, pieces: bool) -> Callable[[Sequence[str | None]], list[bytes]]:
    """A function from texts to their ids as little-endian 32-bit numbers, without special tokens.

    ``tokenizer`` is the content of a tokenizer file.  With ``pieces``, words are encoded once and
    remembered.  That is right for tokenizers that always begin a new token where a single space
    or line break follows another character, as byte-level ones do.  A null text is empty."""
    encode = Tokenizer.from_str(tokenizer).encode_batch_fast
    known: dict[str, bytes] = {}

    def ids(texts: Sequence[str]) -> Iterator[bytes]:
        return (array("I", e.ids).tobytes() for e in encode(texts, add_special_tokens=False))

    line_break = np.frombuffer(next(ids(["\n"])), "<u4")

    def learn(new: Sequence[str]) -> None:
        """Encodes pieces, most of them a hundred at a time: calls cost more than short words."""
        plain = [p for p in new if PLAIN.fullmatch(p)] if len(line_break) == 1 else []
        lines = [plain[i:i + 100] for i in range(0, len(plain), 100)]
        for part, found in zip(lines, ids(["\n".join(part) for part in lines])):
            ends = 4 * np.flatnonzero(np.frombuffer(found, "<u4") == line_break)
            known.update(zip(part, map(found.__getitem__, map(slice, [0, *(ends + 4).tolist()],
                                                              [*ends.tolist(), len(found)]))))
        rest = [p for p in new if p not in known]
        known.update(zip(rest, ids(rest)))

    def cut(text: str) -> list[str]:
        if UNCLEAR.search(text):
            return re.split(r"(?<=\S)(?=[ \n])", text)
        return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")

    def of_texts(texts: Sequence[str | None]) -> list[bytes]:
        if not pieces:
            return list(ids([t or "" for t in texts]))
        if len(known) > KNOWN_PIECES:
            known.clear()
        found = []
        for start in range(0, len(texts), TOGETHER):
            parts = [cut(text or "") for text in texts[start:start + TOGETHER]]
            learn(list(set().union(*parts).difference(known)))
            found += [b"".join(map(known.__getitem__, p)) for p in parts]
        return found

    return of_texts


def packed_ids(documents: Sequence[bytes]) -> Iterator[bytes]:
    """The content of a file with ``documents``, each the little-endian 32-bit ids of one."""
    ids = np.frombuffer(b"".join(documents), "<u4")
    ends = np.cumsum([len(d) // 4 for d in documents], dtype="<u8")
    sizes, levels = [], []
    for _ in range(LEVELS):
        more = ids > 0xFF
        bits = np.packbits(more, bitorder="little")
        bits = np.pad(bits, (0, -len(bits) % (BLOCK // 8)))
        ones = np.bitwise_count(bits.reshape(-1, BLOCK // 8)).sum(axis=1, dtype="<u8")
        sizes.append(len(ids))
        levels += [(ids & 0xFF).astype(np.uint8), bits, np.cumsum(ones, dtype="<u8") - ones]
        ids = ids[more] >> 8
    yield np.array([FORMAT, len(documents), *sizes], "<u8").tobytes()
    yield ends.tobytes()
    yield from (part.tobytes() for part in levels)


class TokenFile:
    """Reads ids by position and documents by number from an open file of directly addressable codes."""

    def __init__(self, file: BinaryIO):
        self.file = file
        kind, self.n_documents, *self.sizes = map(int, self._numbers(0, 2 + LEVELS))
        if kind != FORMAT:
            raise ValueError("Not a file of token ids")
        self.levels, place = [], HEADER + 8 * self.n_documents
        for size in self.sizes:
            blocks = -(-size // BLOCK)
            self.levels.append((place, place + size, place + size + blocks * BLOCK // 8))
            place += size + blocks * (BLOCK // 8 + 8)

    def _bytes(self, place: int, size: int) -> np.ndarray:
        self.file.seek(place)
        data = self.file.read(size)
        if len(data) != size:
            raise ValueError("A file of token ids is cut off")
        return np.frombuffer(data, np.uint8)

    def _numbers(self, place: int, count: int) -> np.ndarray:
        return self._bytes(place, 8 * count).view("<u8")

    def _ones(self, level: int, start: int, end: int) -> tuple[int, np.ndarray]:
        """How many ids before ``start`` go on to the next level, and which of ``start`` to ``end``."""
        _, bitmap, ranks = self.levels[level]
        block = start // BLOCK
        first = block * BLOCK
        bits = np.unpackbits(self._bytes(bitmap + first // 8, -(-end // 8) - first // 8),
                             bitorder="little")[:end - first].astype(bool)
        before = int(self._numbers(ranks + 8 * block, 1)[0]) + int(bits[:start - first].sum())
        return before, bits[start - first:]

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids at the positions from ``start`` up to ``end``."""
        if not 0 <= start <= end <= self.sizes[0]:
            raise IndexError(f"No ids from {start} to {end} in a file of {self.sizes[0]}")
        found, where = np.zeros(end - start, "<u4"), np.arange(end - start)
        for level, (chunks, _, _) in enumerate(self.levels):
            if start == end:
                break
            found[where] |= self._bytes(chunks + start, end - start).astype("<u4") << 8 * level
            start, more = self._ones(level, start, end)
            where = where[more]
            end = start + len(where)
        return found

    def ends(self, first: int, last: int) -> np.ndarray:
        """Where document ``first`` begins, and where it and those up to ``last`` end."""
        skip = int(first > 0)
        ends = self._numbers(HEADER + 8 * (first - skip), last - first + 1 + skip)
        return (ends if skip else np.append(np.zeros(1, "<u8"), ends)).astype(np.int64)


def write_tokens(documents: DataFrame, folder: str, tokenizer: str, text: str = "text",
                 id: str = "doc_id", end_id: int | None = None, pieces: bool = True) -> DataFrame:
    """Encodes the texts and writes their ids in ascending order of ``id`` into the new ``folder``.

    Returns the index written beside the files: ``id``, ``file``, ``place`` (of the document in the
    file), ``part`` and ``number`` (the order of files), and ``n_tokens``.  ``end_id`` is added to
    every document.  Null ids come first, rows with equal ids in an order of their own; a null
    text is empty.  ``tokenizer`` names a file that the calling program can read; ``pieces`` is
    explained at ``encoder``.  A task that runs again writes new files, and the index names those
    of finished tasks only.
    """
    spark = documents.sparkSession
    with open(tokenizer, encoding="utf-8") as content:
        vocabulary = content.read()
    ending = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
    system, target = filesystem(folder)
    system.create_dir(target)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, target = filesystem(folder)
        encode = encoder(vocabulary, pieces)
        part = TaskContext.get().partitionId()
        for number, batch in enumerate(batches):
            found = [ids + ending for ids in encode(batch.column("text").to_pylist())]
            name, n = f"{target}/{uuid.uuid4().hex}.ids", len(found)
            with system.open_output_stream(name, compression=None) as out:
                for data in packed_ids(found):
                    out.write(data)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([name] * n), pa.array(range(n), pa.int64()),
                 pa.array([part] * n, pa.int32()), pa.array([number] * n, pa.int32()),
                 pa.array([len(ids) // 4 for ids in found], pa.int64())],
                ["id", "file", "place", "part", "number", "n_tokens"])

    own = documents.select(F.col(id).alias("id"), F.col(text).alias("text"),
                           F.xxhash64(text).alias("hash"), F.monotonically_increasing_id().alias("row"))
    order = ["id", "hash", "row"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = own.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    schema = T.StructType([own.schema["id"], *T.StructType.fromDDL(
        "file string, place long, part int, number int, n_tokens long").fields])
    ordered.select("id", "text").mapInArrow(write, schema).write.parquet(f"{folder}/index")
    return spark.read.schema(schema).parquet(f"{folder}/index")


def read_tokens(index: DataFrame, folder: str) -> DataFrame:
    """The documents that ``index`` lists, read from their files: ``id``, ``start`` (ids of all documents
    before it in the whole index), ``n_tokens`` and ``ids`` (little-endian 32-bit numbers)."""
    before = lambda window: F.coalesce(
        F.sum("n_tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = index.groupBy("part", "number", "file").agg(F.sum("n_tokens").alias("n_tokens"))
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))  # a row per written partition
    firsts = files.withColumn("in_part", before(Window.partitionBy("part").orderBy("number"))).join(
        parts.select("part", before(Window.orderBy("part")).alias("first")), "part").select(
        "file", (F.col("first") + F.col("in_part")).alias("first"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = filesystem(folder)
        for batch in batches:
            names, places = batch.column("file").to_pylist(), batch.column("place").to_numpy()
            starts, found = batch.column("first").to_numpy().copy(), []
            runs = [i for i in range(len(names)) if not i or names[i] != names[i - 1]
                    or places[i] // RUN != places[i - 1] // RUN]
            for a, b in zip(runs, [*runs[1:], len(names)]):
                with system.open_input_file(names[a]) as file:
                    tokens, held = TokenFile(file), places[a:b] - places[a]
                    ends = tokens.ends(int(places[a]), int(places[b - 1]))
                    data = tokens.ids(int(ends[0]), int(ends[-1])).tobytes()
                starts[a:b] += ends[held]
                ends = 4 * (ends - ends[0])
                found += [data[ends[i]:ends[i + 1]] for i in held]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(starts), pa.array([len(f) // 4 for f in found], pa.int64()),
                 pa.array(found, pa.binary())], ["id", "start", "n_tokens", "ids"])

    n = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = (index.join(firsts, "file").select("id", "file", "place", "first")
             .repartition(n, "file", F.floor(F.col("place") / RUN)).sortWithinPartitions("file", "place"))
    return dealt.mapInArrow(read, T.StructType([index.schema["id"], *T.StructType.fromDDL(
        "start long, n_tokens long, ids binary").fields]))


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None,
                    end_id: int = 2) -> DataFrame:
    """Every document's tokens, written to files and read back: where they start among all tokens, how
    many they are, and their checksum.  ``tokenizer`` is by default a byte-level one of 50,000
    tokens in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = new_work_dir(spark, "tokens")
    index = write_tokens(table(spark, folder, "documents"), files, tokenizer, end_id=end_id)
    return read_tokens(index, files).select(F.col("id").alias("doc_id"), "start", "n_tokens",
                                            F.crc32("ids").alias("ids_crc32"))
