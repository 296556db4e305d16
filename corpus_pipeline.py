"""Cleans and mixes a document corpus in stages, each stored before the next."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.benchmark_overlap import find_benchmark_items
from panelcast.llm.language_codes import UNDETERMINED, identify_languages, train_language_model
from panelcast.llm.mixing import mix_sources
from panelcast.llm.near_duplicates import near_duplicate_groups
from panelcast.llm.quality_trees import score_quality, train_quality_model
from panelcast.llm.tables import keep, lookup
from panelcast.session import read_table


def _without(docs: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """``docs`` less those whose ``doc_id`` is in ``rejected``; its columns stay."""
    gone = keep(rejected.select("doc_id").where("doc_id IS NOT NULL").distinct(), name)
    return docs.join(lookup(gone, 16), "doc_id", "left_anti").select(docs.columns)


def drop_undetermined_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear; the given ``lang`` values are training labels."""
    found = identify_languages(docs, train_language_model(docs))
    return _without(docs, found.where((F.col("lang_pred") == UNDETERMINED) | F.col("ambiguous")), "no-language")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones finds good."""
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return _without(docs, score_quality(docs, model).where("predicted = 0"), "low-quality")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies, also if rows repeat a ``doc_id`` or have none."""
    rows = keep(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")
    copies = near_duplicate_groups(rows, "_row").where("NOT kept").select(F.col("doc_id").alias("_row"))
    return rows.join(lookup(keep(copies, "near-copies"), 16), "_row", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, find_benchmark_items(docs, read_table(spark, sf_dir, "benchmark")), "benchmark-leaks")


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, with how many ``copies`` it takes of each.

    Rows are told apart by id and text, so those without an id take part too.
    """
    docs = docs.drop("copies")
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    mixed = mix_sources(rows, id_col="_row").where("copies > 0").groupBy(F.col("doc_id").alias("_row"))
    taken = keep(mixed.agg(F.max("copies").alias("copies")), "mix-copies")
    return rows.join(lookup(taken, 24), "_row").select(*docs.columns, "copies")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", drop_undetermined_language),
    ("quality", drop_low_quality),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents table, storing what each one returns."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
