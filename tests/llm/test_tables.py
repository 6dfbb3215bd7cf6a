"""What the jobs return for whole tables with nulls and repeated rows, against plain Python."""

import hashlib
import os
import re
import string
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from tumbler.llm import decontaminate, language, mixing, quality, secrets, sharding, simhash, urls, warc

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def documents(spark, odd):
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text", "source").collect()
    return [(r.doc_id, r.text, r.source) for r in rows]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def in_windows(words, width, wanted):
    """The places of words inside the windows that are ``wanted``."""
    return {i + j for i in range(len(words) - width + 1) if wanted(tuple(words[i:i + width])) for j in range(width)}


def test_secrets(spark, odd, documents):
    kinds = {"assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
             "access": (r"(AKIA[A-Z0-9]+)", 20), "hex": (r"([0-9a-f]+)", 24)}
    want = Counter()
    for doc_id, text, _ in documents:
        found = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}")
                 for order, (kind, (pattern, least)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, text or "", re.ASCII) if len(m[1]) >= least]
        count = Counter(order for _, order, _ in found)
        want[doc_id, count[0], count[1], count[2], sha256(",".join(s for *_, s in sorted(found)))] += 1
    rows = secrets.document_secrets(spark, odd).collect()
    assert Counter(tuple(r)[:5] for r in rows) == want
    for r in rows:
        base = [s for s in r.spans.split(",") if s.startswith(("assign", "access", "hex"))]
        assert sha256(",".join(base)) == r.base_sha256


def test_quality(spark, odd, documents):
    want = Counter()
    for doc_id, text, _ in documents:
        text = text or ""
        words, lines = WORD.findall(text), text.split("\n")
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = len(in_windows(words, 8, lambda w: windows[w] > 1))
        filled = [x for x in lines if WORD.search(x)]
        want[doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
             len(filled) - len(set(filled)), repeated, len(words) < 20 or 100 * repeated > 30 * len(words)] += 1
    rows = quality.document_quality(spark, odd).collect()
    assert Counter(tuple(r)[:7] for r in rows) == want
    assert not any(r.kept and r.base_failed for r in rows)
    assert sum(r.kept for r in rows) > len(rows) / 2


def test_contamination(spark, odd, documents):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    items = defaultdict(set)
    for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect():
        words = split(r.text)
        for i in range(max(len(words) - 12, min(len(words), 1))):
            items[tuple(words[i:i + 13])].add(str(r.item_id))
    want = Counter()
    for doc_id, text, _ in documents:
        words, hit, found = split(text), set(), set()
        for width in {len(w) for w in items}:
            hit |= in_windows(words, width, lambda w: w in items and not found.update(items[w]))
        want[doc_id, len(words), len(hit), len(found), sha256(",".join(sorted(found))),
             len(hit) > 0 and 20 * len(hit) >= len(words)] += 1
    assert Counter(map(tuple, decontaminate.document_contamination(spark, odd).collect())) == want


def test_near_duplicates(spark, odd, documents):
    prints, members = [], defaultdict(list)
    for doc_id, text, _ in documents:
        words = WORD.findall((text or "").translate(LOWER))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42)
                  for i in range(max(len(words) - 2, min(len(words), 1)))]
        prints.append(sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64)))
        members[prints[-1]].append(doc_id)
    group = {}
    for start in members:
        if start not in group:
            group[start], waiting, near = start, [start], [start]
            while waiting:
                a = waiting.pop()
                new = [b for b in members if b not in group and (a ^ b).bit_count() <= 2]
                group.update(dict.fromkeys(new, start))
                waiting, near = waiting + new, near + new
            smallest = min((i for p in near for i in members[p] if i is not None), default=None)
            members.update({p: [*members[p], smallest] for p in near})
    want = Counter((d[0], f"{p:016x}", members[p][-1]) for d, p in zip(documents, prints))
    assert Counter(map(tuple, simhash.document_near_duplicates(spark, odd).collect())) == want


def test_page_rules(spark, odd):
    rules = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block",
             ("org", "/fr/"): "allow"}
    want, free = Counter(), 0
    for r in spark.read.parquet(f"{odd}/pages.parquet").collect():
        _, mark, rest = (r.url or "").partition("://")
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest if mark else "", re.DOTALL).groups()
        host = host.translate(LOWER)
        fits = [h + p for h, p in rules if ("." + host).endswith("." + h) and path.startswith(p)]
        rule = max(fits, key=len, default=None)
        want[r.page_id, host, path, rule] += 1
    rows = urls.page_verdicts(spark, odd).collect()
    assert Counter(tuple(r)[:4] for r in rows) == want
    verdicts = {h + p: v for (h, p), v in rules.items()}
    assert all(r.verdict == verdicts[r.rule] for r in rows if r.rule)


def test_archived_pages(spark, odd):
    pages = [(r.page_id, (r.html or "").encode()) for r in spark.read.parquet(f"{odd}/pages.parquet").collect()]
    first = {}
    for page_id, payload in pages:
        if len(payload) >= 100 and page_id is not None:
            first[hashlib.sha256(payload).hexdigest()] = min(page_id, first.get(hashlib.sha256(payload).hexdigest(), page_id))
    rows = warc.archived_pages(spark, odd).collect()
    assert Counter(tuple(r)[:3] for r in rows) == Counter(
        (i, len(p), hashlib.sha256(p).hexdigest()) for i, p in pages)
    responses = Counter(r.payload_digest for r in rows if r.record_type == "response" and r.payload_bytes >= 100)
    assert set(responses.values()) == {1}
    for r in rows:
        if r.record_type == "revisit":
            assert r.payload_bytes >= 100 and r.refers_to == first[r.payload_digest]
        else:
            assert r.refers_to is None and (r.payload_bytes < 100 or r.page_id == first.get(r.payload_digest, r.page_id))


def test_mix(spark, odd, documents):
    size = Counter()
    for _, text, source in documents:
        size[source] += len(WORD.findall(text or ""))
    rows = mixing.document_mix(spark, odd).collect()
    assert Counter((r.doc_id, r["size"]) for r in rows) == Counter(
        (i, len(WORD.findall(t or ""))) for i, t, _ in documents)
    assert all(r.taken <= 2 * r["size"] for r in rows)
    assert {r.source_size for r in rows} == set(size.values())
    assert sum(r.taken for r in rows) == pytest.approx(1.5 * sum(size.values()), rel=0.001)


def test_shards(spark, odd, documents):
    rows = sharding.document_shards(spark, odd).collect()
    data = [(i, None if t is None else t.encode()) for i, t, _ in documents]
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == Counter(
        (i, 8 + len(t or b""), None if t is None else zlib.crc32(t)) for i, t in data)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_languages(spark, odd, documents):
    rows = language.document_languages(spark, odd).collect()
    assert Counter((r.doc_id, r.held_out) for r in rows) == Counter(
        (i, i is not None and zlib.crc32(str(i).encode()) % 3 == 1) for i, *_ in documents)
    silent = Counter(i for i, t, _ in documents if not any(c.isalpha() for c in t or ""))
    assert Counter(r.doc_id for r in rows if r.lang_pred == "und") == silent
    assert all(0 <= r.score <= 1 for r in rows)
