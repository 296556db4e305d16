"""Near-duplicate groups of documents by b-bit MinHash.

Every text gets a few hundred minima of its five-word shingles.  Hashes of
several minima at a time are the band keys that propose pairs; of each minimum
only the low bits are retained, packed into long integers, and the share of
equal groups of bits, corrected for chance collisions, estimates a pair's
similarity.  Likely pairs are then confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm import words as W
from panelcast.llm.components import connected_components
from panelcast.llm.tables import keep, lookup
from panelcast.session import ship_package

SIMILARITY_PERCENT = 75
MINIMA = 256
BITS = 2
BANDS = 80
BAND_MINIMA = 7
BLOCK_TEXTS = 512
BLOCK_SHINGLES = 1 << 20
ESTIMATE_SLACK = 0.17  # over five standard errors of the estimate at the threshold

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(1, 1 << 32, MINIMA, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_BAND_PICKS = np.stack([_rng.choice(MINIMA, BAND_MINIMA, replace=False) for _ in range(BANDS)])
_GROUPS = 64 // BITS
_SKETCH_LONGS = MINIMA // _GROUPS

SIGNATURE_DDL = (
    "doc long, n_shingles long, set_a long, set_b long, sketch array<long>, bands array<long>"
)


def minima_of(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Minima of every non-empty set under each hash function, one row a function."""
    out = np.empty((MINIMA, len(bounds) - 1), np.uint32)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    at = 0
    while at < len(bounds) - 1:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + 65536, "right")) - 1)
        part, starts = short[bounds[at] : bounds[to]], bounds[at:to] - bounds[at]
        turned = np.empty_like(part)
        for k in range(MINIMA):
            np.multiply(part, _FACTORS[k], out=turned)
            out[k, at:to] = np.minimum.reduceat(turned, starts)
        at = to
    return out


def _lists(matrix: np.ndarray, filled: np.ndarray) -> pa.Array:
    """Rows of ``matrix`` as lists where ``filled``, else empty lists."""
    offsets = np.r_[0, np.cumsum(filled * matrix.shape[1])].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.reshape(-1).view(np.int64)))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, bounds = W.distinct_per_text(*W.shingle_hashes(*W.word_hashes(batch.column(1))))
        sizes = np.diff(bounds)
        filled = sizes > 0
        starts = np.r_[bounds[:-1][filled], len(hashes)]
        sets = np.zeros((2, len(sizes)), np.uint64)
        minima = minima_of(hashes, starts)
        if filled.any():
            for k, salt in enumerate((np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F))):
                sets[k, filled] = np.add.reduceat(W.mix(hashes ^ salt), starts[:-1])
        low = (W.mix(minima.astype(np.uint64)) & np.uint64((1 << BITS) - 1)).reshape(_SKETCH_LONGS, _GROUPS, -1)
        shifts = (np.arange(_GROUPS, dtype=np.uint64) * np.uint64(BITS))[None, :, None]
        sketch = np.bitwise_or.reduce(low << shifts, axis=1).T
        bands = np.empty((minima.shape[1], BANDS), np.uint64)
        for k, picks in enumerate(_BAND_PICKS):
            key = np.full(minima.shape[1], k, np.uint64)
            for pick in picks:
                key = W.mix(key ^ minima[pick])
            bands[:, k] = key
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(sizes),
                *(pa.array(s.view(np.int64)) for s in sets),
                _lists(np.ascontiguousarray(sketch), filled),
                _lists(bands, filled),
            ],
            names=["doc", "n_shingles", "set_a", "set_b", "sketch", "bands"],
        )


def signatures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Set size, set hashes, packed low bits and band keys of every text."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(_sign, SIGNATURE_DDL)


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity from the count of equal bit groups in two packed sketches,
    corrected for groups that agree by chance."""
    pattern = sum(1 << (BITS * g) for g in range(_GROUPS))
    ones = F.lit(pattern - (1 << 64) if pattern >> 63 else pattern)
    equal = F.lit(0)
    for k in range(_SKETCH_LONGS):
        differs = F.get(a, F.lit(k)).bitwiseXOR(F.get(b, F.lit(k)))
        any_bit = differs
        for shift in range(1, BITS):
            any_bit = any_bit.bitwiseOR(F.shiftrightunsigned(differs, shift))
        equal = equal + F.bit_count(F.bitwise_not(any_bit).bitwiseAND(ones))
    chance = 1 / (1 << BITS)
    return (equal / MINIMA - chance) / (1 - chance)


def _overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [W.distinct_per_text(*W.shingle_hashes(*W.word_hashes(batch.column(k)))) for k in (2, 3)]
        (x, xb), (y, yb) = sets
        shared = np.fromiter(
            (
                len(np.intersect1d(x[xb[i] : xb[i + 1]], y[yb[i] : yb[i + 1]], assume_unique=True))
                for i in range(batch.num_rows)
            ),
            np.int64,
            batch.num_rows,
        )
        union = np.diff(xb) + np.diff(yb) - shared
        linked = pa.array(100 * shared >= SIMILARITY_PERCENT * union)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(linked)


def _confirmed(pairs: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar enough."""
    left, right = (
        nodes.select(F.col("doc").alias(k), F.col("n_shingles").alias(f"n_{k}"), F.col("sketch").alias(f"s_{k}"))
        for k in "ab"
    )
    likely = keep(
        pairs.join(left, "a")
        .join(right, "b")
        .where(100 * F.least("n_a", "n_b") >= SIMILARITY_PERCENT * F.greatest("n_a", "n_b"))
        .where(estimated_similarity(F.col("s_a"), F.col("s_b")) >= SIMILARITY_PERCENT / 100 - ESTIMATE_SLACK)
        .select("a", "b"),
        "likely-pairs",
    )
    wanted = keep(likely.select(F.explode(F.array("a", "b")).alias("doc")).distinct(), "pair-members")
    found = keep(texts.join(lookup(wanted, 16), "doc", "left_semi"), "pair-texts")
    both = (
        likely.join(found.withColumnsRenamed({"doc": "a", "text": "text_a"}), "a")
        .join(found.withColumnsRenamed({"doc": "b", "text": "text_b"}), "b")
        .select("a", "b", "text_a", "text_b")
    )
    return both.mapInArrow(_overlap, "a long, b long")


def _block_links(rows: pa.Table) -> pa.Table:
    """Links between texts of different components within two blocks of a family.

    Of a text's links to one component, one is returned.
    """
    docs, components, first = (rows.column(c).to_numpy() for c in ("doc", "component", "first"))
    hashes, bounds = W.distinct_per_text(*W.shingle_hashes(*W.word_hashes(rows.column("text"))))
    _, codes = np.unique(hashes, return_inverse=True)
    sizes, marked = np.diff(bounds), np.zeros(len(codes) + 1, np.int64)
    found = []
    for i in np.flatnonzero(first):
        own = codes[bounds[i] : bounds[i + 1]]
        marked[own] = 1
        shared = np.add.reduceat(marked[codes], bounds[:-1])
        marked[own] = 0
        linked = 100 * shared >= SIMILARITY_PERCENT * (sizes + sizes[i] - shared)
        others = np.flatnonzero(linked & (components != components[i]))
        _, one_each = np.unique(components[others], return_index=True)
        found += [(docs[i], docs[k]) for k in others[one_each]]
    a, b = (np.array([pair[k] for pair in found], np.int64) for k in (0, 1))
    return pa.table({"a": a, "b": b})


def _links_across(rows: DataFrame, sizes: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between components among ``rows`` (``pivot``, ``doc``, ``component``).

    Rows that reach each other over shared buckets form a family.  Its texts are
    dealt into blocks of bounded size, and every two blocks are compared in one
    task, so no pair of texts becomes a row unless it is linked.
    """
    families = connected_components(rows.select(F.col("pivot").alias("a"), F.col("doc").alias("b")))
    placed = (
        rows.select("doc", F.col("component").alias("own"))
        .distinct()
        .join(families, F.col("doc") == F.col("node"), "left")
        .select("doc", F.col("own").alias("component"), F.coalesce("component", "doc").alias("family"))
        .join(sizes, "doc")
    )
    placed = keep(placed, "families")
    blocks = placed.groupBy("family").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")
    )
    dealt = (
        texts.join(lookup(placed.select("doc").distinct(), 16), "doc", "left_semi")
        .join(placed, "doc")
        .join(blocks, "family")
        .withColumn("own", F.expr("pmod(xxhash64(doc), blocks)"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select(
            "family",
            F.least("own", "other").alias("i"),
            F.greatest("own", "other").alias("j"),
            (F.col("own") <= F.col("other")).alias("first"),
            "doc",
            "component",
            "text",
        )
    )
    return dealt.groupBy("family", "i", "j").applyInArrow(_block_links, "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Two texts are linked when they share at least 75% of the five-word shingles
    that either has; a component is what links reach, named by its smallest id,
    and that document is the one kept.  Texts that are null, empty or white
    space have no shingles and stay alone.  Rows that repeat an id count as one
    document.  A row with a null id stays alone too: its ``component_id`` is
    null and it is kept.  Other columns of ``docs`` are ignored.

    Equal shingle sets are first reduced to one node.  In every band bucket the
    nodes are compared with the bucket's smallest node only; nodes that then
    still share a bucket across different components are compared in blocks.
    """
    signed = keep(signatures(docs, id_col, text_col), "signatures")
    usable = signed.where("n_shingles > 0 AND doc IS NOT NULL")
    classes = usable.groupBy("set_a", "set_b").agg(F.min("doc").alias("node"))
    members = keep(
        usable.join(classes, ["set_a", "set_b"]).select(
            "doc",
            "node",
            "n_shingles",
            *(F.when(F.col("doc") == F.col("node"), F.col(c)).alias(c) for c in ("sketch", "bands")),
        ),
        "members",
    )
    nodes = members.where("doc = node")
    banded = nodes.select("doc", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("doc").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    shared = keep(banded.join(buckets.select("band", "pivot"), "band"), "shared-buckets")

    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    stars = shared.where("doc <> pivot").select(F.col("pivot").alias("a"), F.col("doc").alias("b")).distinct()
    copies = members.where("doc <> node").select(F.col("node").alias("a"), F.col("doc").alias("b"))
    links = keep(_confirmed(stars, nodes, texts), "confirmed-links")
    groups = connected_components(links)

    labelled = shared.join(groups, shared["doc"] == groups["node"], "left").select(
        "band", "pivot", "doc", F.coalesce("component", "doc").alias("component")
    )
    mixed = labelled.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    open_rows = keep(labelled.join(mixed.select("band"), "band", "left_semi").drop("band").distinct(), "mixed-buckets")
    more = _links_across(open_rows, nodes.select("doc", "n_shingles"), texts)
    final = keep(connected_components(links.unionByName(more).unionByName(copies)), "components")
    return (
        signed.select("doc", "n_shingles")
        .join(lookup(final, 24), F.col("doc") == F.col("node"), "left")
        .select(
            F.col("doc").alias("doc_id"),
            "n_shingles",
            F.coalesce("component", "doc").alias("component_id"),
            F.coalesce(F.coalesce("component", "doc") == F.col("doc"), F.lit(True)).alias("kept"),
        )
    )
