"""Corpus-preparation jobs by (session, folder of Parquet tables)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import conversations
from panelcast.llm.benchmark_overlap import find_benchmark_items
from panelcast.llm.language_codes import identify_languages, train_language_model
from panelcast.llm.main_text import extract_main_text
from panelcast.llm.mixing import mix_sources
from panelcast.llm.near_duplicates import near_duplicate_groups
from panelcast.llm.ngram_model import score_texts, train_ngram_model
from panelcast.llm.quality_trees import score_quality, train_quality_model
from panelcast.llm.url_filter import judge_urls
from panelcast.llm.toxicity import score_toxicity, train_toxicity_model
from panelcast.llm.vector_clusters import cluster_vectors
from panelcast.llm.version_sketch import compare_versions
from panelcast.session import read_table


#: Host, path and verdict of the site's own URL rules.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def fold(parts: int) -> Column:
    """Stable part (0 to ``parts`` - 1) of a document, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of near copies of every document, and the one document it keeps."""
    return near_duplicate_groups(read_table(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; one third is held out of training."""
    docs = read_table(spark, source_dir, "documents")
    model = train_language_model(docs.where(fold(3) != 1))
    found = identify_languages(docs, model)
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score", "ambiguous")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document; one third of the labels is held out of training."""
    docs = read_table(spark, source_dir, "documents")
    model = train_quality_model(docs, read_table(spark, source_dir, "labels").where(fold(3) != 1))
    found = score_quality(docs, model)
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "score", "predicted")


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that every document gives to a mix of all sources by target weights."""
    return mix_sources(read_table(spark, source_dir, "documents")).drop("source", "copies")


def benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of each item they hold."""
    return find_benchmark_items(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Article text of every web page, without what surrounds it."""
    return extract_main_text(read_table(spark, source_dir, "pages"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether to block or allow every page, from its URL."""
    return judge_urls(read_table(spark, source_dir, "pages"), URL_RULES)


def maximal_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logged conversations that are no beginning of another, rendered as chat."""
    return conversations.maximal_conversations(read_table(spark, source_dir, "conversations"))


def text_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document; one seventh is held out of the model."""
    docs = read_table(spark, source_dir, "documents")
    model = train_ngram_model(docs.where(fold(7) != 2))
    return score_texts(docs, model).select(
        "doc_id",
        (fold(7) == 2).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def version_sketches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited version, and their likeness."""
    return compare_versions(read_table(spark, source_dir, "documents"))


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nearest of 16 moving centroids for every usable embedding vector."""
    return cluster_vectors(read_table(spark, source_dir, "embeddings"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document; one third of the labels is held out of training."""
    docs = read_table(spark, source_dir, "documents")
    model = train_toxicity_model(docs, read_table(spark, source_dir, "labels").where(fold(3) != 1))
    found = score_toxicity(docs, model)
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "score", "predicted")
