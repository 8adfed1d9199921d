"""Jobs over a folder of text tables; each takes ``(spark, data_dir)``.

The folder holds ``documents`` (doc_id, text, lang, source), ``pages``
(page_id, url), ``benchmark`` (item_id, text), ``labels`` (doc_id, quality,
toxic) and ``embeddings`` (vec_id, embedding, label) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.llm import (
    collocations,
    decontamination,
    language_id,
    licenses,
    line_dedup,
    mixing,
    near_duplicates,
    perplexity,
    quality_rules,
    tokens,
    urls,
    vector_codes,
    vector_duplicates,
)

URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by the longest URL rule that fits."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return urls.judge_urls(_table(spark, data_dir, "pages"), rules)


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that contain benchmark items."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the license notices in documents."""
    return licenses.find_licenses(_table(spark, data_dir, "documents"), licenses.notices(spark))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of every document, with the tokenizer in the folder ``TOKENIZER_DIR``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokens.count_tokens(_table(spark, data_dir, "documents"), tokenizer)


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by the quality rules, with blocked words learnt from the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    learnt = quality_rules.learn_blocked_words(docs, _table(spark, data_dir, "labels"))
    return quality_rules.judge_quality(docs, quality_rules.BLOCKED_WORDS | learnt)


def classify_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every document its class of near-duplicates."""
    return near_duplicates.classify(_table(spark, data_dir, "documents"))


def judge_document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document under a language model of those labelled good and not toxic."""
    trusted = _table(spark, data_dir, "labels").filter("quality = 1 and toxic = 0")
    return perplexity.judge_perplexity(_table(spark, data_dir, "documents"), trusted)


def drop_boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the lines that ten or more documents share; a digest of every text that remains."""
    cleaned = line_dedup.drop_shared_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all sources to their target weights."""
    return mixing.mix(_table(spark, data_dir, "documents"))


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language."""
    return language_id.identify_languages(_table(spark, data_dir, "documents"))


def link_alike_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every embedding's near-duplicates and keep one of each connected group."""
    return vector_duplicates.link_vectors(_table(spark, data_dir, "embeddings"))


def mine_document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the strongest two- and three-word phrases of each language."""
    return collocations.find_collocations(_table(spark, data_dir, "documents"))


def encode_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress every embedding to 16 codebook indexes."""
    return vector_codes.encode_vectors(_table(spark, data_dir, "embeddings"))
