"""Interpolated modified Kneser-Ney word-pair model of a corpus.

Spark tasks count word pairs and deal them by ranges of the first word's hash;
each range is merged in one task into sorted hash arrays, which it writes to
the shared model folder.  Workers memory-map these files to score texts, so the
model takes page cache, not worker memory, and only pages in use are read.

Words are known by the upper 40 bits of their hash.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm import words as W
from panelcast.llm.tables import keep
from panelcast.session import local_path, run_folder, ship_package

START, END = np.uint64(0), np.uint64(1)
WORD_BITS = 40
SLICE_BYTES = 4 << 20
FLUSH_PAIRS = 3_000_000
LARGE = 255  # counts from here on are kept apart

PAIRS_DDL = "shard int, first binary, runs binary, second binary, counts binary"
WORDS_DDL = "shard int, words binary, n_before binary, counts binary, stats array<long>"
STATS_DDL = "stats array<long>"


def slices(column: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of a column with about ``SLICE_BYTES`` of text each."""
    starts, _ = W.utf8_buffers(column)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + SLICE_BYTES, "right")) - 1)
        yield at, column.slice(at, to - at)
        at = to


def token_pairs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every token's predecessor, the token, and each text's first position.

    A text's tokens are its words and one end; the first follows a start mark.
    """
    words, bounds = W.word_hashes(column)
    tokens = np.insert(words >> np.uint64(64 - WORD_BITS), bounds[1:], END)
    bounds = bounds + np.arange(len(bounds))
    before = np.r_[START, tokens[:-1]]
    before[bounds[:-1]] = START
    return before, tokens, bounds


def merge_pairs(first: np.ndarray, second: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sum the counts of equal pairs: distinct first words, where each one's
    pairs begin (and the end), and the sorted pairs' second words and counts."""
    heads, rank = np.unique(first, return_inverse=True)
    key = (rank.astype(np.uint64) << np.uint64(WORD_BITS)) | second
    order = np.argsort(key)
    key = key[order]
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][: len(key)])
    sums = np.add.reduceat(counts[order].astype(np.int64), starts) if len(key) else counts[:0]
    key = key[starts]
    borders = np.searchsorted(key, np.arange(len(heads) + 1, dtype=np.uint64) << np.uint64(WORD_BITS))
    return heads, borders, key & np.uint64((1 << WORD_BITS) - 1), sums


def _short(words: np.ndarray) -> bytes:
    """Five bytes a word."""
    return np.ascontiguousarray(words.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]).tobytes()


def _long(parts: pa.ChunkedArray) -> np.ndarray:
    raw = np.frombuffer(b"".join(parts.to_pylist()), np.uint8).reshape(-1, 5)
    out = np.zeros((len(raw), 8), np.uint8)
    out[:, :5] = raw
    return out.view("<u8").reshape(-1)


def _numbers(parts: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(parts.to_pylist()), np.uint32)


def _ranges(words: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's range begins among sorted ``words``, and the end."""
    limits = [min(-(-(k << WORD_BITS) // shards), (1 << WORD_BITS)) for k in range(shards + 1)]
    return np.searchsorted(words, np.array(limits, np.uint64))


def _save(folder: str, name: str, array: np.ndarray) -> None:
    """Write one array so that a retried or doubled task does no harm."""
    os.makedirs(folder, exist_ok=True)
    part = f"{folder}/.{name}-{uuid.uuid4().hex}.npy"
    np.save(part, array)
    os.replace(part, f"{folder}/{name}.npy")


def _save_counts(folder: str, name: str, counts: np.ndarray) -> None:
    large = np.flatnonzero(counts >= LARGE)
    _save(folder, name, np.minimum(counts, LARGE).astype(np.uint8))
    _save(folder, f"large-{name}", np.stack([large, counts[large]]).astype(np.int64))


def _kinds(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


@dataclass(frozen=True)
class NgramModel:
    """Where the arrays are, and what the formulas need besides."""

    folder: str
    shards: int
    tokens: int
    kinds: int
    pair_kinds: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    word_spare: float


def discounts(n: np.ndarray) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts from how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (float(v) for v in n)
    y = n1 / (n1 + 2 * n2) if n1 else 0.0
    found = [k - (k + 1) * y * b / a if a else 0.5 for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return tuple(float(np.clip(d, 0.1, k + 0.9)) for k, d in enumerate(found))


def train_ngram_model(docs: DataFrame, text_col: str = "text") -> NgramModel:
    """Count all texts of ``docs`` (null is empty) and store the model's arrays.

    The shared folder that ``spark.checkpoint.dir`` names must be mounted under
    the same path on every machine, since workers map its files into memory.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = local_path(run_folder(spark, "ngram-model"))
    if "://" in folder:
        raise ValueError(f"memory-mapped models need a mounted shared folder, not {folder}")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            heads, borders, second, counts = merge_pairs(*(np.concatenate(p) for p in zip(*waiting, strict=True)))
            waiting.clear()
            rows = []
            cuts = _ranges(heads, shards)
            for k in np.flatnonzero(np.diff(cuts)):
                a, b = cuts[k], cuts[k + 1]
                inside = slice(borders[a], borders[b])
                runs = np.diff(borders[a : b + 1]).astype(np.uint32)
                rows.append(
                    (int(k), _short(heads[a:b]), runs.tobytes(), _short(second[inside]), counts[inside].astype(np.uint32).tobytes())
                )
            columns = zip(*rows, strict=True)
            types = (pa.int32(), *[pa.binary()] * 4)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                names=["shard", "first", "runs", "second", "counts"],
            )

        for batch in batches:
            for _, column in slices(batch.column(0)):
                before, tokens, _ = token_pairs(column)
                heads, borders, second, counts = merge_pairs(before, tokens, np.ones(len(tokens), np.uint32))
                waiting.append((np.repeat(heads, np.diff(borders)), second, counts.astype(np.uint32)))
                if sum(len(p[1]) for p in waiting) > FLUSH_PAIRS:
                    yield flush()
        if waiting:
            yield flush()

    def store_pairs(rows: pa.Table) -> pa.Table:
        shard = rows.column("shard")[0].as_py()
        first = np.repeat(_long(rows.column("first")), _numbers(rows.column("runs")))
        heads, borders, second, counts = merge_pairs(first, _long(rows.column("second")), _numbers(rows.column("counts")))
        rank = np.repeat(np.arange(len(heads), dtype=np.uint64), np.diff(borders))
        of_kind = [np.add.reduceat((counts == k) if k < 3 else (counts > 2), borders[:-1], dtype=np.int64) for k in (1, 2, 3)]
        _save(folder, f"heads-{shard}", heads)
        _save(folder, f"head-stats-{shard}", np.stack([np.add.reduceat(counts, borders[:-1]), *of_kind]))
        _save(folder, f"pairs-{shard}", (rank << np.uint64(WORD_BITS)) | second)
        _save_counts(folder, f"pair-counts-{shard}", counts)
        words, place = np.unique(second, return_inverse=True)
        n_before = np.bincount(place, minlength=len(words)).astype(np.uint32)
        total = np.bincount(place, counts, len(words)).astype(np.uint32)
        cuts = _ranges(words, shards)
        stats = [len(counts), *_kinds(counts)]
        parts = [(k, slice(cuts[k], cuts[k + 1])) for k in np.flatnonzero(np.diff(cuts))]
        return pa.table(
            {
                "shard": pa.array([int(k) for k, _ in parts], pa.int32()),
                "words": pa.array([_short(words[p]) for _, p in parts], pa.binary()),
                "n_before": pa.array([n_before[p].tobytes() for _, p in parts], pa.binary()),
                "counts": pa.array([total[p].tobytes() for _, p in parts], pa.binary()),
                "stats": pa.array([stats if i == 0 else None for i in range(len(parts))], pa.list_(pa.int64())),
            }
        )

    def store_words(rows: pa.Table) -> pa.Table:
        shard = rows.column("shard")[0].as_py()
        words, place = np.unique(_long(rows.column("words")), return_inverse=True)
        n_before = np.bincount(place, _numbers(rows.column("n_before")), len(words)).astype(np.int64)
        counts = np.bincount(place, _numbers(rows.column("counts")), len(words)).astype(np.int64)
        _save(folder, f"words-{shard}", words)
        _save(folder, f"word-counts-{shard}", np.stack([counts, n_before]))
        stats = [len(words), int(counts.sum()), int((n_before > 2).sum()), *_kinds(n_before)]
        return pa.table({"stats": pa.array([stats], pa.list_(pa.int64()))})

    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    counted = texts.mapInArrow(count, PAIRS_DDL)
    pairs = keep(counted.groupBy("shard").applyInArrow(store_pairs, WORDS_DDL), "pair-words")
    words = keep(pairs.drop("stats").groupBy("shard").applyInArrow(store_words, STATS_DDL), "word-stats")

    def totals(stats: DataFrame, n: int) -> list[int]:
        sums = stats.agg(*(F.coalesce(F.sum(F.get("stats", F.lit(k))), F.lit(0)) for k in range(n))).first()
        return list(sums)

    pair_kinds, *pair_n = totals(pairs.where("stats IS NOT NULL"), 5)
    kinds, tokens, frequent, *word_n = totals(words, 7)
    taken = discounts(word_n)
    spare = sum(d * n for d, n in zip(taken, (*word_n[:2], frequent), strict=True)) / max(1, pair_kinds)
    return NgramModel(folder, shards, tokens, kinds, pair_kinds, discounts(pair_n), taken, spare if kinds else 1.0)


class _Arrays:
    """The model's files, mapped into memory when first used."""

    def __init__(self, model: NgramModel) -> None:
        self.model, self.mapped = model, {}

    def get(self, name: str, shard: int) -> np.ndarray | None:
        key = f"{name}-{shard}"
        if key not in self.mapped:
            path = f"{self.model.folder}/{key}.npy"
            self.mapped[key] = np.load(path, mmap_mode="r") if os.path.exists(path) else None
        return self.mapped[key]


def _found(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of those of the sorted ``keys`` that ``table`` has, and which these are."""
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    here = np.flatnonzero(table[at] == keys)
    return at[here], here


def _discounted(counts: np.ndarray, by: tuple[float, float, float]) -> np.ndarray:
    return np.maximum(counts - np.array([0.0, *by])[np.minimum(counts, 3)], 0)


def word_statistics(arrays: _Arrays, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Training count and lower-order probability of every token."""
    model = arrays.model
    distinct, place = np.unique(tokens, return_inverse=True)
    counts, n_before = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
    cuts = _ranges(distinct, model.shards)
    for k in np.flatnonzero(np.diff(cuts)):
        table = arrays.get("words", k)
        if table is not None:
            at, here = _found(table, distinct[cuts[k] : cuts[k + 1]])
            counts[cuts[k] + here], n_before[cuts[k] + here] = arrays.get("word-counts", k)[:, at]
    seen = _discounted(n_before, model.word_discounts) / max(1, model.pair_kinds)
    return counts[place], (seen + model.word_spare / (model.kinds + 1))[place]


def pair_probabilities(arrays: _Arrays, before: np.ndarray, tokens: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Probability of every token after its predecessor."""
    model, out = arrays.model, lower.copy()
    order = np.argsort(before, kind="stable")
    heads = before[order]
    cuts = _ranges(heads, model.shards)
    for k in np.flatnonzero(np.diff(cuts)):
        table = arrays.get("heads", k)
        if table is None:
            continue
        rank, here = _found(table, heads[cuts[k] : cuts[k + 1]])
        mine = order[cuts[k] + here]
        total, *of_kind = arrays.get("head-stats", k)[:, rank]
        spare = sum(d * n for d, n in zip(model.pair_discounts, of_kind, strict=True)) / total
        keys = (rank.astype(np.uint64) << np.uint64(WORD_BITS)) | tokens[mine]
        at, hit = _found(arrays.get("pairs", k), keys)
        counts = np.zeros(len(keys), np.int64)
        counts[hit] = arrays.get("pair-counts", k)[at]
        large = np.flatnonzero(counts[hit] == LARGE)
        places, values = arrays.get("large-pair-counts", k)
        counts[hit[large]] = values[np.searchsorted(places, at[large])]
        out[mine] = _discounted(counts, model.pair_discounts) / total + spare * lower[mine]
    return out


def score_texts(docs: DataFrame, model: NgramModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score``.

    ``score`` is the log10 probability of the whole text with its end;
    ``base_score`` that of a plain add-one word model.  A null text is empty
    and has one token, its end.  Repeated rows score alike; other columns are
    ignored.  Per-word perplexity is ``10 ** (-score / n_tokens)``.
    """
    ship_package(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = _Arrays(model)
        for batch in batches:
            for at, column in slices(batch.column(1)):
                before, tokens, bounds = token_pairs(column)
                counts, lower = word_statistics(arrays, tokens)
                likely = pair_probabilities(arrays, before, tokens, lower)
                base = np.log10((counts + 1) / (model.tokens + model.kinds + 1))
                sums = [np.add.reduceat(v, bounds[:-1]) for v in ((counts > 0).astype(np.int64), base, np.log10(likely))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(column)), pa.array(np.diff(bounds)), *map(pa.array, sums)],
                    names=["doc_id", "n_tokens", "n_known", "base_score", "score"],
                )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(score, "doc_id long, n_tokens long, n_known long, base_score double, score double")
