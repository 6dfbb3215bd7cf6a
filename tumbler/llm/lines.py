"""Removes passages of whole lines that the corpus holds more than once.

Texts are cut into chunks of lines whose boundaries depend on the lines around them alone, so
equal passages are cut alike wherever they stand.  A rolling hash over the hashes of two
neighbouring lines puts a boundary at about every second line, and a line that is long enough
to be a passage is a chunk of its own.  Chunks with equal hashes are compared byte by byte with
their first occurrence.  Where they are equal, the passage is extended line by line to both
sides, as its first and last lines share chunks with the text around it.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tumbler.llm.common import packed, saved, table, text_key, unpacked

#: Bytes that don't count as characters: white space, and all but the first byte of a code point.
UNCOUNTED = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
#: Multiplier of the rolling hash.
BASE = np.uint64(0x9E3779B97F4A7C15)
#: The most lines of a chunk.
MOST_LINES = 16
#: A chunk that makes up over 1/HOT of all repeated ones is dealt to SALTS tasks.
HOT, SALTS = 1000, 32


def filled_lines(data: bytes) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """All lines of a text, the numbers of those that aren't blank, and their characters."""
    lines = data.split(b"\n")
    sizes = np.fromiter((len(x.translate(None, UNCOUNTED)) for x in lines), np.int64, len(lines))
    filled = np.flatnonzero(sizes)
    return lines, filled, sizes[filled]


def boundaries(hashes: np.ndarray, long: np.ndarray) -> list[int]:
    """Where chunks begin, and the end of the last."""
    rolling = hashes[1:] + BASE * hashes[:-1]
    cuts = np.flatnonzero((rolling >> np.uint64(63) == 0) | long[1:] | long[:-1]) + 1
    ends = [0, *cuts.tolist(), len(hashes)]
    return [x for a, b in pairwise(ends) for x in range(a, b, MOST_LINES)] + [len(hashes)]


def text_chunks(data: bytes, min_chars: int, with_text: bool) -> list[tuple]:
    """The chunks of a text: two halves of the hash and, ``with_text``, first line, number of lines,
    bytes, and the short lines next to it on both sides, nearest first.  Blank lines don't count."""
    lines, filled, sizes = filled_lines(data)
    lines = [lines[i] for i in filled.tolist()]
    long = sizes >= min_chars
    ends = boundaries(np.fromiter(map(xxhash.xxh3_64_intdigest, lines), np.uint64, len(lines)), long)
    chunks = []
    for i, (a, b) in enumerate(pairwise(ends)):
        body = b"\n".join(lines[a:b])
        key = np.frombuffer(xxhash.xxh3_128_digest(body), np.int64).tolist()
        if with_text:
            # A boundary depends on the line before it too, so the chunk before may begin a line late.
            start = max(ends[max(i - 1, 0)] - 1, 0)
            end = ends[min(i + 2, len(ends) - 1)]
            start = max([start, *(np.flatnonzero(long[start:a]) + start + 1).tolist()])
            end = b if b < len(lines) and long[b] else end
            key += [a, b - a, body, lines[start:a][::-1], lines[b:end]]
        chunks.append(key)
    return chunks


def line_chunks(text: Column, min_chars: int, with_text: bool) -> Column:
    """The chunks of a text as an array of structs."""
    names = {"k1": pa.int64(), "k2": pa.int64()}
    kind = "k1:bigint,k2:bigint"
    if with_text:
        near = pa.list_(pa.binary())
        names |= {"first": pa.int64(), "lines": pa.int64(), "body": pa.binary(), "before": near, "after": near}
        kind += ",first:bigint,lines:bigint,body:binary,before:array<binary>,after:array<binary>"

    @F.arrow_udf(f"array<struct<{kind}>>")
    def of_texts(texts: pa.Array) -> pa.Array:
        counts, rows = [0], []
        for text in texts:
            rows += text_chunks(text.as_py() or b"", min_chars, with_text)
            counts.append(len(rows))
        columns = zip(*rows) if rows else [[]] * len(names)
        return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, names.values())], list(names)))

    return of_texts(text.cast("binary"))


@F.arrow_udf(T.StructType().add("text", T.BinaryType()).add("removed", T.IntegerType()))
def without_lines(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    """Texts without the filled lines in ``cuts`` (begin, end).  Blank lines go with the line before
    them, or with the first one."""
    left, removed = [], []
    for text, ranges in zip(texts, cuts):
        if not ranges.is_valid:
            left.append(None), removed.append(0)
            continue
        lines, filled, _ = filled_lines(text.as_py())
        starts = np.append(filled, len(lines))
        starts[0] = 0
        keep = np.ones(len(lines), bool)
        for cut in ranges.as_py():
            keep[starts[cut["begin"]]:starts[cut["end"]]] = False
        left.append(b"\n".join([lines[i] for i in np.flatnonzero(keep).tolist()]))
        removed.append(len(lines) - int(keep.sum()))
    return pa.StructArray.from_arrays([pa.array(left, pa.binary()), pa.array(removed, pa.int32())],
                                      ["text", "removed"])


def equal_lines(a: str, b: str) -> Column:
    """How many lines two arrays have in common from their start."""
    same = F.filter(F.sequence(F.lit(0), F.least(F.size(a), F.size(b))),
                    lambda n: F.slice(a, 1, n) == F.slice(b, 1, n))
    return F.size(same) - 1


def join_by_chunk(chunks: DataFrame, one_each: DataFrame, hot: DataFrame) -> DataFrame:
    """``chunks`` with the row of ``one_each`` for their hash; the copies of ``hot`` ones are dealt to
    many tasks.  What repeats grows with the corpus, so the join is planned as a shuffle."""
    keys, hot = ["k1", "k2"], F.broadcast(hot.select("k1", "k2", F.lit(True).alias("hot")))
    salt = F.when(F.col("hot"), F.pmod(F.xxhash64("doc", F.rand(7)), F.lit(SALTS))).otherwise(0)
    salts = F.when(F.col("hot"), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    left = chunks.join(hot, keys, "left").withColumn("salt", salt.cast("int")).drop("hot")
    right = one_each.join(hot, keys, "left").withColumn("salt", F.explode(salts)).drop("hot")
    return left.join(right.hint("merge"), [*keys, "salt"]).drop("salt")


def drop_repeated_passages(documents: DataFrame, text: str = "text", id: str = "doc_id",
                           min_chars: int = 40) -> DataFrame:
    """The rows of ``documents`` with repeated passages cut from ``text``, and ``removed_lines``.

    A passage is a run of whole lines with ``min_chars`` characters or more, white space not
    counted.  Of equal ones, that in the text with the smallest id (null first), and there the
    first, stays; so every line that is cut still stands in an earlier place.  Blank lines
    between the lines make no difference.  A line of ``min_chars`` is always found; a passage of
    n shorter lines is missed if fewer than two boundaries fall into it, with a chance of n in
    2^(n-1).  Rows that are equal in id and text count as one document and are cut alike.  A text
    that is null stays null; one whose passages all stand elsewhere becomes empty.  Input
    columns with the names of results are replaced.
    """
    own = F.struct(F.col(id).alias("id"), text_key(F.col(text)).alias("key"))
    repeated = saved(documents.select(F.inline(line_chunks(F.col(text), min_chars, False)))
                     .groupBy("k1", "k2").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated")
    total = repeated.agg(F.sum("n")).first()[0] or 0
    hot = repeated.where(F.col("n") * HOT > total)  # fewer than HOT rows
    chunks = documents.select(own.alias("doc"), F.inline(line_chunks(F.col(text), min_chars, True)))
    found = saved(join_by_chunk(chunks, repeated.select("k1", "k2"), hot), "passages")
    kept = found.groupBy("k1", "k2").agg(
        F.min(F.struct("doc", "first", "body", "before", "after")).alias("kept"))
    begin, end = F.col("first") - F.col("n_before"), F.col("first") + F.col("lines") + F.col("n_after")
    passage = F.concat(F.col("body").cast("string"), *[F.array_join(F.slice(side, 1, F.col(f"n_{side}")).cast("array<string>"), "")
                                 for side in ("before", "after")])
    cuts = (join_by_chunk(found, kept, hot)
            .where((F.struct("doc", "first") != F.struct("kept.doc", "kept.first"))
                   & (F.col("body") == F.col("kept.body")))
            .withColumn("n_before", equal_lines("before", "kept.before"))
            .withColumn("n_after", equal_lines("after", "kept.after"))
            .where(F.length(F.regexp_replace(passage, r"[\x20\x09-\x0D]+", "")) >= min_chars)
            .groupBy(F.col("doc").alias("of"))
            .agg(F.collect_set(F.struct(begin.alias("begin"), end.alias("end"))).alias("cut")))
    cuts = saved(cuts, "cuts")

    rows = packed(documents, [c for c in documents.columns if c.lower() != text.lower()],
                  text=F.col(text), doc=own)
    joined = rows.join(cuts.hint("merge"), rows.doc.eqNullSafe(cuts.of), "left")
    sent = F.when(F.col("cut").isNotNull(), F.col("text")).cast("binary")
    left = joined.select("row", "text", without_lines(sent, "cut").alias("left"))
    return unpacked(left, **{text: F.coalesce(F.col("left.text").cast("string"), F.col("text"))},
                    removed_lines=F.col("left.removed"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return drop_repeated_passages(table(spark, folder, "documents"))
