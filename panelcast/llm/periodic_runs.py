"""Stretches of words that repeat one passage at least four times in a row.

Spam, broken exports and looping generators leave texts such as ``buy now buy
now buy now buy now``.  A run is a stretch whose words equal those one period
further on, as long as it goes.

Suffixes of a text that begin alike are united in classes, longest common
beginnings first, as Kruskal's algorithm unites nodes by edge weight.  Every
class keeps its positions in order.  When two positions become neighbours in a
class whose members share ``l`` words, and lie ``p <= l`` words apart, then the
stretch from the first one repeats with period ``p`` for ``p + l`` words.  Each
run shows up this way exactly once at its first word, and with its smallest
period, as a shorter one would put a third position between the two.

Only positions whose first five words return in the same text can start a run
of at least six words and four periods, so only these are ordered and united.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import ship_package

MIN_WORDS = 6
MIN_TURNS = 4
#: A run's first word and the one a period later share at least so many words.
SHARED = -(-MIN_WORDS * (MIN_TURNS - 1) // MIN_TURNS)
#: Words handled together; a longer text is handled alone.
BLOCK_WORDS = 1 << 18

_PLACES = np.random.default_rng(20250131).integers(1, 1 << 62, SHARED + 1) * 2 + 1


def _starts(changed: np.ndarray) -> np.ndarray:
    """For every row of a sorted table, the row at which its group begins."""
    first = np.r_[True, changed]
    return np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))


def _recurring(codes: np.ndarray, text: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose first ``SHARED`` words return in their text and those
    right after such words, in the order of their own first ``SHARED`` words,
    and the row at which each group with equal ones begins."""
    n = max(0, len(codes) - SHARED + 1)
    with np.errstate(over="ignore"):
        mixed = text[:n] * _PLACES[SHARED]
        for j in range(SHARED):
            mixed += codes[j : n + j] * _PLACES[j]
    at = np.flatnonzero(np.arange(n) + SHARED <= end[:n])
    at = at[np.argsort(mixed[at])]
    same = mixed[at[1:]] == mixed[at[:-1]]
    at = at[np.r_[False, same] | np.r_[same, False]] if len(at) else at
    at = np.union1d(at, np.minimum(at + SHARED, len(codes) - 1))
    if not len(at):
        return at, at
    key = text[at]
    for j in range(SHARED):  # exact groups, as mixed values can meet by chance
        word = np.where(at + j < end[at], codes[np.minimum(at + j, len(codes) - 1)] + 1, 0)
        key = np.unique(key * (len(codes) + 1) + word, return_inverse=True)[1]
    order = np.argsort(key, kind="stable")
    return at[order], _starts(key[order][1:] != key[order][:-1])


def _ordered_suffixes(codes: np.ndarray, text: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Recurring positions, those with the longest common beginnings side by
    side, and the number of words that each shares with the one before it."""
    at, group = _recurring(codes, text, end)
    n, levels, length = len(codes), [], SHARED
    rank = len(at) + np.arange(n)  # a number of its own for every other position
    rank[at] = group
    alive = at
    while True:
        size = np.bincount(rank[alive], minlength=1)
        alive = alive[size[rank[alive]] > 1]
        if not len(alive):
            break
        levels.append(rank.astype(np.int32))
        after = alive + length
        following = np.where(after < end[alive], rank[np.minimum(after, n - 1)] + 1, 0)
        order = np.argsort(rank[alive] * (2 * n + 2) + following)
        alive, own, following = alive[order], rank[alive][order], following[order]
        parted = own[1:] != own[:-1]
        rank = rank.copy()
        rank[alive] = own + _starts(parted | (following[1:] != following[:-1])) - _starts(parted)
        length *= 2
    at = at[np.argsort(rank[at])]
    a, b = at[:-1].copy(), at[1:].copy()
    for k in range(len(levels) - 1, -1, -1):
        inside = np.flatnonzero((a < n) & (b < n))
        equal = inside[levels[k][a[inside]] == levels[k][b[inside]]]
        a[equal] += SHARED << k
        b[equal] += SHARED << k
    for _ in range(SHARED - 1):
        inside = np.flatnonzero((a < end[at[:-1]]) & (b < end[at[1:]]) & (text[at[:-1]] == text[at[1:]]))
        equal = inside[codes[a[inside]] == codes[b[inside]]]
        a[equal] += 1
        b[equal] += 1
    return at, np.r_[0, a - at[:-1]][: len(at)]


def find_runs(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All runs of several texts, as rows (first word, length, period).

    ``codes`` numbers the words of all texts, equal words alike, and
    ``bounds`` has each text's first word and the end.  Rows are sorted by
    first word, then period.
    """
    codes = codes.astype(np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    at, shared = _ordered_suffixes(codes, text, bounds[1:][text])
    edges = np.flatnonzero(shared >= SHARED)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    parent = list(range(len(at)))
    positions = [[p] for p in at.tolist()]
    seeds: list[tuple[int, int, int]] = []
    for edge, words in zip(edges.tolist(), shared[edges].tolist(), strict=True):
        a, b = edge - 1, edge
        while parent[a] != a:
            a = parent[a]
        while parent[b] != b:
            b = parent[b]
        if len(positions[a]) < len(positions[b]):
            a, b = b, a
        parent[b] = a
        large, small = positions[a], positions[b]
        positions[b] = []
        widest, before = words // (MIN_TURNS - 1), -1
        for i, x in enumerate(small):
            k = bisect_left(large, x)
            if k and large[k - 1] > before and x - large[k - 1] <= widest:
                seeds.append((large[k - 1], x, words))
            if k < len(large) and large[k] - x <= widest and (i + 1 == len(small) or large[k] < small[i + 1]):
                seeds.append((x, large[k], words))
            large.insert(k, x)
            before = x
    first, second, words = np.array(seeds, np.int64).reshape(-1, 3).T
    opens = first == bounds[text[first]] if len(first) else np.zeros(0, bool)
    opens |= codes[first - 1] != codes[second - 1]
    runs = np.column_stack([first, second - first + words, second - first])[opens]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _blocks(column: pa.Array) -> Iterator[list[list[bytes]]]:
    """Words of the texts, in groups of about ``BLOCK_WORDS`` words."""
    block, held = [], 0
    for text in column.cast(pa.binary()):
        words = (text.as_py() or b"").split()
        if block and held + len(words) > BLOCK_WORDS:
            yield block
            block, held = [], 0
        block.append(words)
        held += len(words)
    if block:
        yield block


RUNS_SCHEMA = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for block in _blocks(batch.column(1)):
            words = [w for text in block for w in text]
            bounds = np.r_[0, np.cumsum([len(text) for text in block])]
            codes = pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy()
            runs = find_runs(codes, bounds)
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(change) == 0
            own = np.searchsorted(runs[:, 0], bounds)
            collapsed = [
                b" ".join(text if own[i] == own[i + 1] else [text[k] for k in np.flatnonzero(kept[bounds[i] : bounds[i + 1]])])
                for i, text in enumerate(block)
            ]
            runs[:, 0] -= np.repeat(bounds[:-1], np.diff(own))
            rows = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], names=["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(done, len(block)),
                    pa.ListArray.from_arrays(pa.array(own, pa.int32()), rows),
                    pa.array(collapsed, pa.binary()).cast(pa.string()),
                ],
                names=["doc_id", "runs", "collapsed"],
            )
            done += len(block)


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``runs`` and ``collapsed``.

    A word is a stretch of characters other than space, tab, line feed,
    vertical tab, form feed and carriage return; case counts.  ``runs`` lists
    start (word number from 0), length and period of every run of at least six
    words and four periods, by start, then period.  ``collapsed`` has the words
    joined by spaces, without those that any run repeats: each run keeps its
    first period, unless another run repeats that too.

    A null or empty text has no runs and an empty ``collapsed``; repeated rows
    give equal results; other columns are ignored.  A task holds one text, or
    several of together about 260,000 words, in memory.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(_search, RUNS_SCHEMA)


def run_digests(found: DataFrame) -> DataFrame:
    """Number of runs, the longest run, and checksums of all runs and of the
    collapsed text, from the result of :func:`find_periodic_runs`.

    Of equally long runs the first counts, then the one of shorter period;
    its four columns are null in a text without runs.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    ranked = found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        best.alias("best"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    return ranked.select(
        "doc_id",
        "n_runs",
        (-F.col("best.col2")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.col3")).alias("period"),
        F.expr("1000 * best.length div -best.col3").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
