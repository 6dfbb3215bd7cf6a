"""Token files: round trips, access by position, and whole tables against plain encoding."""

import io
import os
import random
import tempfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tumbler.llm.tokens import TokenFile, document_tokens, encoder, packed_ids, read_tokens, write_tokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _plain(texts):
    encode = Tokenizer.from_file(TOKENIZER).encode
    return [encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("highest", [1, 255, 256, 70_000, 2**32 - 1])
def test_any_ids_are_read_back_from_any_position(highest):
    rng = np.random.default_rng(highest)
    documents = [rng.integers(0, highest, n, "u4", endpoint=True) for n in (0, 3, 2000, 0, 511, 1, 0)]
    file = TokenFile(io.BytesIO(b"".join(packed_ids([d.astype("<u4").tobytes() for d in documents]))))
    whole = np.concatenate(documents)
    for start, end in [(0, len(whole)), (0, 0), (512, 513), (511, 1025), (len(whole), len(whole)),
                       *(sorted(rng.integers(0, len(whole), 2).tolist()) for _ in range(50))]:
        assert file.ids(start, end).tolist() == whole[start:end].tolist()
    assert file.ends(0, 6).tolist() == [0, 0, 3, 2003, 2003, 2514, 2515, 2515]
    assert file.ends(2, 4).tolist() == [3, 2003, 2003, 2514]
    with pytest.raises(IndexError):
        file.ids(0, len(whole) + 1)


def test_cut_off_files_are_an_error():
    data = b"".join(packed_ids([np.arange(1000, dtype="<u4").tobytes()]))
    with pytest.raises(ValueError):
        TokenFile(io.BytesIO(data[:-5])).ids(900, 1000)


def test_words_encoded_once_give_the_ids_of_whole_texts():
    rng = random.Random(7)
    parts = ["word", "Ünï", " ", " ", " ", "\n", "\t", "\r", " ", " ", "\x1c", "\x85", ".", ",", "'s", "12", "…",
             "<|endoftext|>", "\0", "_", "漢字"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)] + [None, "", " ", "\n\n"]
    with open(TOKENIZER, encoding="utf-8") as content:
        got = encoder(content.read(), True)(texts)
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == _plain(texts)


def test_documents_in_order_with_nulls_repeats_and_clashing_columns(spark):
    rows = [(None, "no id", "x"), (5, None, "x"), (3, "three", "x"), (5, "five again", "y"), (5, None, "x"),
            (2**60 + 1, "big id", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, file string")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tokens"
    index = write_tokens(documents, folder, TOKENIZER, end_id=2)
    got = read_tokens(index, folder).orderBy("start").collect()
    assert [r.id for r in got] == [None, 3, 5, 5, 5, 2**60 + 1]
    ids = {t: i + [2] for t, i in zip([r[1] for r in rows], _plain([r[1] for r in rows]))}
    read = [np.frombuffer(r.ids, "<u4").tolist() for r in got]
    assert sorted(read) == sorted(ids[r[1]] for r in rows) and read[1] == ids["three"]
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    none = write_tokens(documents.limit(0), folder + "-none", TOKENIZER)
    assert read_tokens(none, folder + "-none").count() == 0


def test_whole_table_equals_plain_encoding(spark, data_root):
    folder = os.path.join(data_root, "odd")
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    want = sorted((-1 if r.doc_id is None else r.doc_id, len(ids) + 1,
                   zlib.crc32(np.array([*ids, 2], "<u4").tobytes()))
                  for r, ids in zip(documents, _plain([r.text for r in documents])))
    got = document_tokens(spark, folder).orderBy("start").collect()
    rows = [(-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.ids_crc32) for r in got]
    assert sorted(rows) == want and [r[0] for r in rows] == [w[0] for w in want]
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
