"""From raw documents to packed training sequences: filter, two kinds of deduplication, mixing, packing.

``run(spark, root)`` applies the stages in order. Each one's result is written
as Parquet below the shared checkpoint folder and read again by the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from metrotrends.llm import exact_dedup, mixing, near_dups, packing, quality_rules
from metrotrends.llm.common import stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return quality_rules.keep_good(docs, spark.read.parquet(f"{root}/labels.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return near_dups.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, root), name.replace(" ", "-"))
    return docs
