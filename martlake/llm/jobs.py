"""Jobs over a folder of corpus tables stored as ``<table>.parquet``.

Each function takes a session and the folder and returns the operator's result over the
whole table. Intermediates go to the session's shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm import (
    boosted_rules,
    credential_scan,
    language_contrast,
    line_dedup,
    packing,
    simhash_anchors,
    site_quality,
    source_mixing,
    token_alignment,
    url_filter,
)

TOKENIZER_FILE = "word_bpe_49k.json"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")

# which parts of the web to keep and to leave out, whatever the URL looks like
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_path() -> str:
    """The packing tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Size and repetition counts of every document, and whether rules and boosted trees keep it."""
    documents = _table(spark, root, "documents")
    model = boosted_rules.fit_quality_trees(documents, _table(spark, root, "labels"))
    return boosted_rules.apply_quality_rules(documents, model)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Cross-entropy difference of every document between good texts and the whole corpus."""
    documents = _table(spark, root, "documents")
    target = language_contrast.good_texts(documents, _table(spark, root, "labels"))
    return language_contrast.score_documents(documents, language_contrast.fit_contrast(documents, target))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_anchors.near_duplicate_groups(_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    return source_mixing.mix_sources(_table(spark, root, "documents"))


def credential_spans(spark: SparkSession, root: str) -> DataFrame:
    """Spans of credentials, single and multipart, in every document."""
    return credential_scan.scan_credentials(_table(spark, root, "documents"))


def classified_documents(spark: SparkSession, root: str) -> DataFrame:
    """Probability of good quality of every document, from its text and its site."""
    documents = _table(spark, root, "documents")
    model = site_quality.fit_document_evidence(documents, _table(spark, root, "labels"))
    return site_quality.classify_documents(documents, model, F.col("source"), F.col("lang"))


def repeated_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every document that repeat an earlier line of the corpus."""
    return line_dedup.dropped_line_counts(_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048."""
    return packing.pack_documents(_table(spark, root, "documents"), tokenizer_path())


def token_alignment_digests(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, with a digest of the groups."""
    paths = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED_TOKENIZERS)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.align_documents(_table(spark, root, "documents"), *paths, describe=digest).withColumnRenamed(
        "groups", "groups_sha256")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to allow or block every page by its URL."""
    pages = _table(spark, root, "pages")
    model = url_filter.fit_url_model(url_filter.labelled_pages(pages, _table(spark, root, "labels")))
    return url_filter.filter_urls(pages, URL_RULES, model)
