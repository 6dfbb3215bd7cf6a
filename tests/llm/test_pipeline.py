"""The corpus pipeline on a small table with nulls and repeated rows."""

import os
from urllib.parse import urlparse

import corpus_pipeline
from tumbler.session import shared_dir


def test_every_stage_keeps_the_columns_and_the_last_deals_all_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    documents = spark.read.parquet(f"{folder}/documents.parquet").limit(150)
    docs, counts = documents, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), "stage")
        assert docs.columns == documents.columns
        counts.append(docs.count())
    assert documents.count() > counts[0] >= counts[1] >= counts[2] > 100
    final = corpus_pipeline.deal_to_shards(spark, docs, folder)
    assert final.count() == counts[-1] and final.select("shard", "slot").distinct().count() == counts[-1]
    empty = documents.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0


def test_only_the_last_table_is_left(spark, data_root):
    written = os.path.join(urlparse(shared_dir(spark)).path, "tumbler")
    before = set(os.listdir(written)) if os.path.isdir(written) else set()
    shards = corpus_pipeline.run(spark, os.path.join(data_root, "odd"))
    left = set(os.listdir(written)) - before
    assert len(left) == 1 and left.pop().startswith("sharding")
    assert shards.count() > 500 and not shards.where("shard IS NULL").count()
