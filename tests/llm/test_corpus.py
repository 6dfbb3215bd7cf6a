"""Duplicates, contamination, mixing, archives and shards, on texts made up for the tests."""

import contextlib
import gzip
import io
import random
import tempfile
from types import SimpleNamespace

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tumbler.llm import components, decontaminate, lines, mixing, sharding, simhash, warc

DOC = "doc_id long, text string, source string, size string"


def words(seed, n):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdeé", k=4)) for _ in range(n)]


def odd_documents(spark):
    long = " ".join(words(0, 30_000))
    rows = [(i, " ".join(words(i, 20 + i)), f"s{i % 3}", "x") for i in range(60)]
    rows += [(60, None, None, None), (None, "", "s0", None), (61, " \n", "s1", None),
             (62, long, "s1", None), (63, long, None, None), (5, " ".join(words(5, 25)), "s2", "x")]
    return spark.createDataFrame(rows, DOC)


def test_components_of_a_chain_a_hub_and_a_loop(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    hub = [(7, i) for i in range(200, 260)]
    links = spark.createDataFrame(chain + hub + [(3, 3), (None, 4), (7, 200)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(links, "a", "b").collect()}
    assert got == {i: 100 for i in range(101, 141)} | {i: 7 for i in range(200, 260)}


def test_golay_keys_meet_for_every_two_flipped_bits():
    rng = np.random.default_rng(1)
    for a in range(64):
        prints = rng.integers(-2**63, 2**63 - 1, 64)
        near = prints ^ (np.int64(1) << np.int64(a)) ^ (np.int64(1) << np.arange(64))
        pairs = zip(simhash._keys(prints, sought=False), simhash._keys(near, sought=True))
        assert all(set(x) & set(y) for x, y in pairs)


def test_near_duplicates_match_a_plain_search(spark):
    def fingerprint(text):
        w = (text or "").split()
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]), 42) for i in range(max(len(w) - 2, bool(w)))]
        return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))

    rows = simhash.near_duplicate_groups(odd_documents(spark)).collect()
    prints = [fingerprint(r.text) for r in rows]
    assert [r.fingerprint % 2**64 for r in rows] == prints
    for a, x in zip(rows, prints):
        for b, y in zip(rows, prints):
            assert (x ^ y).bit_count() > 2 or a.component_id == b.component_id
    assert sum(r.is_kept for r in rows) == len({r.component_id for r in rows}) == 62
    with pytest.raises(ValueError):
        simhash.near_fingerprints(spark.range(1), "id", 3)


def test_benchmark_words_match_a_plain_search(spark):
    item, short = words(1, 40), words(2, 3)
    texts = [words(3, 50) + item[5:30] + words(4, 5) + item[20:33], item[:12], words(5, 9) + short * 2,
             item * 2, words(6, 400) + item[:13], [], ["!"]]
    rows = [(i, "  ".join(t).upper().replace("É", "é"), "s", None) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows + rows[:1] + [(9, None, None, None)], DOC)
    items = [(7, " ".join(item)), (8, ", ".join(short)), (9, None), (10, "..."), (8, " ".join(short))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {tuple(w[i:i + 13]) for w in (item, short) for i in range(max(len(w) - 12, 1))}
    got = decontaminate.find_benchmark_words(documents, benchmark).collect()
    assert len(got) == 9
    for row in got:
        text = [] if row.doc_id in (6, 9) else texts[row.doc_id]
        hit = {i + j for w in windows for i in range(len(text)) if tuple(text[i:i + len(w)]) == w
               for j in range(len(w))}
        assert (row.n_words, row.n_hit) == (len(text), len(hit))
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(text))
    assert {r.doc_id: r["items"] for r in got}[2] == ["8"]
    assert not decontaminate.find_benchmark_words(documents, benchmark.limit(0)).where("contaminated").count()


def test_mix_reaches_targets_and_reruns_agree(spark):
    documents = odd_documents(spark)
    mix = lambda: mixing.mix_sources(documents, block_words=16, n_shards=5)
    rows = mix().collect()
    assert sorted(map(str, rows)) == sorted(map(str, mix().collect()))
    taken, targets = {}, {}
    for r in rows:
        taken[r.row_id] = taken.get(r.row_id, 0) + (r.words if r.shard is not None else 0)
        targets[r.source] = r.target
        assert taken[r.row_id] <= 2 * r.size
        assert r.words is None or len(r.text.split()) == r.words
    assert len(taken) == documents.count()
    for source, target in targets.items():
        assert abs(sum(n for i, n in taken.items() if i.source == source) - target) <= 0.5
    assert mixing.mix_sources(documents.limit(0)).count() == 0


def test_small_sources_of_any_number_get_their_words(spark):
    text = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(60)), lambda i: F.concat(F.lit("w"), i)))
    documents = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.lpad(F.col("id").cast("string"), 6, "0").alias("source"), text.alias("text"))
    mix = mixing.mix_sources(documents).where("shard IS NOT NULL").groupBy("source").agg(
        F.sum("words").alias("taken"), F.max("target").alias("target"), F.max("size").alias("size"))
    rows = mix.collect()
    # Weights 5, 2 and 1 share 90 words a source; the first kind stops at twice its size.
    assert sorted({r.target for r in rows}) == [50, 100, 120] and len(rows) == 3000
    assert all(r.taken == r.target for r in rows)


def test_permutation_and_targets(spark):
    for n in (1, 2, 97):
        assert sorted(mixing.permuted(np.arange(n), np.full(n, n), np.full(n, 3))) == list(range(n))
    sizes = spark.createDataFrame([(None, 10), ("b", 100), ("a", 100)], "source string, size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes, (5, 2, 1), 1.5, 2).collect()}
    assert targets == {"a": 200.0, "b": 95.0, None: 20.0}


def test_archives_round_trip(spark):
    big = "é" * 60
    rows = [(3, "http://a.test/\r\nX: y", big), (1, None, big), (2, "u", "small"), (4, "u", "small"),
            (5, "u", None), (6, "u", "\r\n\r\n" * 40 + "WARC/1.1"), (7, "u", "long " * 300_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    warc.write_archives(pages, f"{folder}/whole")
    index = warc.normalise_archives(spark, f"{folder}/whole", f"{folder}/members")
    got = {r.page_id: r for r in warc.read_records(index, folder).collect()}
    assert len(got) == 7
    for page_id, _, html in rows:
        text = (html or "").encode()
        assert got[page_id].payload_bytes == len(text)
        assert got[page_id].payload == (None if page_id == 3 else text)
    assert (got[3].record_type, got[3].refers_to) == ("revisit", 1)
    assert got[3].payload_digest == got[1].payload_digest


def test_repeated_page_ids_and_work_in_parallel(spark):
    page = "long enough to be referred to " * 5
    rows = [(3, "a", page), (3, "a", page), (3, "b", page), (4, "c", page), (None, "d", page), (5, "e", "short"),
            (5, "e", "short"), (6, "f", page + "!"), *((100 + i, "x", f"{i} {page}") for i in range(400))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(16)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    warc.write_archives(pages, f"{folder}/whole")
    index = warc.normalise_archives(spark, f"{folder}/whole", f"{folder}/members")
    records = warc.read_records(index, folder)
    assert sorted((r.page_id or 0, r.record_type, r.refers_to) for r in records.where(
        "page_id IS NULL OR page_id < 10").collect()) == [
        (0, "revisit", 3), (3, "response", None), (3, "revisit", 3), (3, "revisit", 3), (4, "revisit", 3),
        (5, "response", None), (5, "response", None), (6, "response", None)]
    assert spark.read.parquet(f"{folder}/members/index").select(F.input_file_name()).distinct().count() > 1
    assert records.select(F.spark_partition_id()).distinct().count() > 1
    none = spark.createDataFrame([], pages.schema)
    warc.write_archives(none, f"{folder}/none")
    assert warc.read_records(warc.normalise_archives(spark, f"{folder}/none", f"{folder}/out"), folder).count() == 0


def test_cut_off_archives_are_an_error():
    record = b"WARC/1.1\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    inflated = lambda data: list(warc._records(warc._inflated(io.BytesIO(data))))
    for archive in (gzip.compress(record * 3), gzip.compress(record) * 3):
        assert len(inflated(archive)) == 3
        whole_members = {len(gzip.compress(record)) * i for i in range(4)} if archive != gzip.compress(record * 3) else {0}
        for end in set(range(len(archive))) - whole_members:
            with pytest.raises(ValueError):
                inflated(archive[:end])
    with pytest.raises(ValueError):
        list(warc._records(iter([record, record[:20]])))


def test_repeated_passages_keep_their_first_occurrence(spark):
    passage = [" ".join(words(i, 12)) for i in range(40)]
    rows = [(i, "\n".join([f"head {i}"] * (i + 1) + passage + [f"tail {i}"]), "s", None) for i in (1, 2, 3)]
    rows += [(4, "\n".join(words(9, 30)), "s", None), (5, None, None, None), (6, "", None, None), rows[0]]
    got = lines.drop_repeated_passages(spark.createDataFrame(rows, DOC)).collect()
    text = {r.doc_id: r.text for r in got}
    assert len(got) == 7 and text[1] == rows[0][1] and text[4] == rows[3][1]
    assert (text[5], text[6]) == (None, "")
    for i in (2, 3):
        left = text[i].split("\n")
        assert left[0] == f"head {i}" and len(left) < 25
        assert len(left) + next(r.removed_lines for r in got if r.doc_id == i) == 42 + i


@pytest.mark.parametrize("n_lines", [1, 2, 3, 4, 5])
def test_short_passages_go_whole(spark, n_lines):
    passages = [[" ".join(words(100 * p + i, 60 // n_lines)) for i in range(n_lines)] for p in range(20)]
    rows = [(p, "\n".join(passage), "s", None) for p, passage in enumerate(passages)]
    rows += [(100 + p, "\n".join([f"head {p}", *passage, "", f"tail {p}"]), "s", None)
             for p, passage in enumerate(passages)]
    got = {r.doc_id: r.text for r in lines.drop_repeated_passages(spark.createDataFrame(rows, DOC)).collect()}
    for p in range(20):
        assert got[p] == rows[p][1]
        assert got[100 + p] == f"head {p}\ntail {p}"


def test_line_chunks_are_cut_alike_in_other_surroundings():
    passage = [" ".join(words(i, 3)) for i in range(60)]
    plain = {c[:2] for c in map(tuple, lines.text_chunks("\n".join(passage).encode(), 40, False))}
    shifted = "\n".join([*words(70, 5), *passage, *words(71, 5)]).encode()
    assert len(plain - {tuple(c) for c in lines.text_chunks(shifted, 40, False)}) <= 2
    same = lines.text_chunks(b"a\n" * 1000, 40, True)
    assert sum(c[3] for c in same) == 1000 and max(c[3] for c in same) <= lines.MOST_LINES


def test_passages_of_short_lines_go_whole_and_single_short_lines_stay(spark):
    passages = [[" ".join(words(100 * p + i, 3)) for i in range(18)] for p in range(20)]
    rows = [(p, "\n".join(passage), "s", None) for p, passage in enumerate(passages)]
    rows += [(100 + p, "\n".join(["one line", f"head {p}", *passage, f"tail {p}", "two words", "here"]), "s", None)
             for p, passage in enumerate(passages)]
    got = {r.doc_id: r for r in lines.drop_repeated_passages(spark.createDataFrame(rows, DOC)).collect()}
    for p in range(20):
        assert got[p].text == rows[p][1]
        assert got[100 + p].text == f"one line\nhead {p}\ntail {p}\ntwo words\nhere"
        assert got[100 + p].removed_lines == 18


def test_line_chunks_with_equal_hashes_and_other_bytes_stay(spark, monkeypatch):
    monkeypatch.setattr(lines, "xxhash", SimpleNamespace(
        xxh3_64_intdigest=xxhash.xxh3_64_intdigest, xxh3_128_digest=lambda data: bytes(16)))
    rows = [(i, " ".join(words(i, 30)), "s", None) for i in range(4)] + [(9, " ".join(words(0, 30)), "s", None)]
    got = lines.drop_repeated_passages(spark.createDataFrame(rows, DOC)).collect()
    assert {r.doc_id: r.text for r in got} == {r[0]: r[1] for r in rows[:4]} | {9: ""}


def test_shards_are_even_and_slots_have_no_gaps(spark):
    rows = odd_documents(spark).union(spark.range(2000).select(
        F.col("id") + 100, F.lit("the same text"), F.lit("s"), F.lit(None).cast("string")))
    got = sharding.shard_records(rows, 4).collect()
    assert len(got) == rows.count()
    slots, size = {}, {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
        size[r.shard] = size.get(r.shard, 0) + r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(4))
    assert max(size.values()) - min(size.values()) <= 2 * max(r.size for r in got)
    assert sharding.shard_records(rows.limit(0), 4).count() == 0


def test_mixing_shuffles_texts_once_to_number_and_place_them(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], "x y z") for i in range(9)], "doc_id long, source string, text string")
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")  # joins as between tables too large to broadcast
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            mixing.mix_sources(docs).explain("simple")
    finally:
        spark.conf.set(name, before)
    placing = out.getvalue().split("Generate inline(pieces", 1)[1].split("Scan ExistingRDD", 1)[0]
    assert placing.count("Exchange hashpartitioning") == 1
