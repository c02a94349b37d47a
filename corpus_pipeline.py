"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame. :func:`run` writes it as Parquet
under the session's shared checkpoint folder and hands what it reads back to the next stage.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm import line_dedup, packing, simhash_anchors, site_quality, source_mixing
from martlake.llm.jobs import tokenizer_path
from martlake.llm.texts import SPACES, free_name, stored


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = site_quality.fit_document_evidence(docs, labels)
    return site_quality.keep_good_documents(docs, model, F.col("source"), F.col("lang"))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out that repeat an earlier line of the corpus, and documents of which only blank lines are left."""
    dropped = free_name(docs, "dropped_lines")
    left = line_dedup.drop_repeated_lines(docs, dropped_lines=dropped)
    return left.where((F.col(dropped) == 0) | (F.ltrim("text", F.lit(SPACES)) != "")).drop(dropped)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash_anchors.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return source_mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all tokens in training sequences."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality classifier", classify_quality),
    ("line dedup", dedup_lines),
    ("SimHash near-dedup", dedup_documents),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result over the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
