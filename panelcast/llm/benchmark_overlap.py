"""Benchmark items inside documents, by size-partitioned MinHash containment.

A short item inside a long document has almost no similarity with it as a
whole, so plain MinHash misses it.  Here a document keeps one minimum for each
of many hash ranges, and their number follows the document's size: documents
are partitioned by the power of two that their shingle count reaches.  That
holds the chance of keeping any given shingle level, and an item inside shows as
enough shared minima.  Candidates are verified by exact shingle containment.

Everything is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.tables import keep, lookup

SHINGLE_WORDS = 5
CONTAINMENT = 0.75
MISS_CHANCE = 1e-5
_SPACE = " \t\n\x0b\f\r"


def with_shingles(df: DataFrame, text: Column) -> DataFrame:
    """Add ``shingles``: sorted distinct hashes of all five-word runs of ``text``.

    Letter case is ignored.  A text of fewer words has one run, its whole sequence; one without words
    has none.  Explode the result with ``explode_outer``: for a plain ``explode``
    Spark adds a filter on the array's size and evaluates the shingles within it.
    """
    clean = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(_SPACE))
    hashed = F.transform(F.split(clean, r"[\x20\x09-\x0D]+"), lambda w: F.xxhash64(w))
    words = df.withColumn("words", F.when(clean != "", hashed).otherwise(F.expr("array()").cast("array<bigint>")))
    runs = F.transform(
        F.sequence(F.lit(0), F.size("words") - SHINGLE_WORDS),
        lambda i: F.xxhash64(*(F.get("words", i + j) for j in range(SHINGLE_WORDS))),
    )
    whole = F.when(F.size("words") > 0, F.array(F.xxhash64("words"))).otherwise(F.col("words"))
    shingles = F.when(F.size("words") >= SHINGLE_WORDS, runs).otherwise(whole)
    return words.withColumn("shingles", F.sort_array(F.array_distinct(shingles))).drop("words")


def kept_share(smallest_item: int) -> float:
    """Share of shingles a document must keep, so that the chance to keep none of
    those it shares with the smallest item stays under ``MISS_CHANCE``."""
    shared = math.ceil(CONTAINMENT * max(1, smallest_item))
    return 1 - MISS_CHANCE ** (1 / shared)


def range_load(share: float) -> float:
    """Shingles per hash range at which a range's minimum is a given shingle
    with chance ``share``."""
    low, high = 1e-6, 50.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if (1 - math.exp(-middle)) / middle > share else (low, middle)
    return low


def range_minima(shingles: str, load: float) -> Column:
    """The least of the sorted ``shingles`` in each of 2**k equal hash ranges,
    k following from the size partition."""
    bits = F.greatest(F.lit(1), F.least(F.lit(62), F.ceil(F.log2(F.size(shingles) / load)).cast("int")))

    def minima(shift: Column) -> Column:
        def first_in_range(x: Column, i: Column) -> Column:
            return (i == 0) | (F.call_function("shiftright", x.bitwiseXOR(F.get(shingles, i - 1)), shift) != 0)

        return F.filter(shingles, first_in_range)

    return F.get(F.transform(F.array(64 - bits), minima), F.lit(0))  # binds the shift once per text


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Pairs of a document and an item of which it holds at least 75%.

    Columns: ``doc_id``, ``item_id``, ``item_shingles``, ``shared`` and
    ``containment`` (their quotient).  Texts that are null or without words
    match nothing.  An item of fewer than five words matches only documents of
    the same words.  Repeated rows give one pair; rows with a null id none.
    """
    shingled = with_shingles(items.select(F.col(item_col).alias("item_id"), F.col(text_col).alias("t")), F.col("t"))
    wanted = keep(
        shingled.select("item_id", F.size("shingles").alias("item_shingles"), F.explode_outer("shingles").alias("shingle"))
        .where("item_id IS NOT NULL AND shingle IS NOT NULL")
        .distinct(),
        "item-shingles",
    )
    smallest = wanted.agg(F.min("item_shingles")).first()[0] or 1
    load = range_load(kept_share(smallest))
    wanted = lookup(wanted, 48)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("t")).where("doc_id IS NOT NULL")

    signed = with_shingles(texts, F.col("t")).select("doc_id", F.size("shingles").alias("n"), range_minima("shingles", load).alias("minima"))
    probes = signed.select("doc_id", (F.size("minima") / F.col("n")).alias("share"), F.explode_outer("minima").alias("shingle"))
    mean = CONTAINMENT * F.col("item_shingles") * F.col("share")
    candidates = keep(
        probes.join(wanted, "shingle")
        .groupBy("doc_id", "item_id", "item_shingles")
        .agg(F.count("*").alias("met"), F.min("share").alias("share"))
        .where(F.col("met") >= mean - 5 * F.sqrt(mean * (1 - F.col("share"))))
        .select("doc_id", "item_id"),
        "containment-candidates",
    )
    suspects = lookup(keep(candidates.select("doc_id").distinct(), "containment-suspects"), 16)
    exact = (
        with_shingles(texts.join(suspects, "doc_id", "left_semi"), F.col("t"))
        .select("doc_id", F.explode_outer("shingles").alias("shingle"))
        .join(wanted, "shingle")
        .distinct()
        .groupBy("doc_id", "item_id", "item_shingles")
        .agg(F.count("*").alias("shared"))
        .where(F.col("shared") >= CONTAINMENT * F.col("item_shingles"))
    )
    return exact.join(candidates, ["doc_id", "item_id"], "left_semi").withColumn(
        "containment", F.col("shared") / F.col("item_shingles")
    )
