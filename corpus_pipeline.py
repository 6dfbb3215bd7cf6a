"""From raw documents to training shards: quality rules, near-duplicate removal, benchmark
decontamination, source mixing and sharding, each stage working on what the last one kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbler.llm.common import saved, table, written_tables
from tumbler.llm.decontaminate import find_benchmark_words
from tumbler.llm.mixing import mix_sources
from tumbler.llm.quality import judge_quality
from tumbler.llm.sharding import shard_records
from tumbler.llm.simhash import near_duplicate_groups


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the adaptive quality rules."""
    return judge_quality(docs).where("kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked."""
    groups = near_duplicate_groups(docs, shingle_words=3, max_bits=2)
    return groups.where("is_kept").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without a noteworthy share of benchmark text."""
    found = find_benchmark_words(docs, table(spark, sf_dir, "benchmark"))
    return found.where(~F.col("contaminated")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents, taken as often as the sources' target weights ask for; ``n_chars`` is
    the piece's length.  Documents without words leave."""
    taken = mix_sources(docs).where(F.col("shard").isNotNull())
    return taken.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every record with its size, shard and slot."""
    return shard_records(docs, n_shards=24)


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_to_weights),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the ``documents`` table; each stage's result is written and read again.  Once it is
    written, the result of the stage before and the stage's own working tables are removed."""
    docs = table(spark, sf_dir, "documents")
    with written_tables() as tables:
        for name, stage in STAGES:
            docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
            tables.remove_earlier(spark)
    return docs
