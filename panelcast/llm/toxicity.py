"""Toxic texts, told by the letter groups of their words.

A word is a bag of its letter groups, so a misspelt or newly inflected insult
shares most vectors with the ones seen in training.  Vectors are averaged per
word and per passage, and a linear softmax turns a passage's average into the
probability of both labels; vectors and softmax are trained together.

Averaged over a long text, a few insults would drown.  A text is therefore
judged by its passages of 32 words: its log odds are a smooth maximum of theirs.
A word counts once per passage, so a repeated harmless word stays harmless.

Training starts from how unevenly both labels use each letter group, and leaves
out groups that few texts use, from which single texts could be learnt by heart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.tables import keep, lookup
from panelcast.llm.words import IS_SPACE, mix, pieces, utf8_buffers, word_hashes
from panelcast.session import ship_package

SAMPLE_ROWS = 8_000
SAMPLE_BYTES = 100_000  # longer texts are not trained on
GROUP_BYTES = (3, 4, 5, 6)  # of a letter group, with the gaps around its word
TABLE_BITS = 18
VECTOR_SIZE = 8
PASSAGE_WORDS = 32
PASSAGES_AT_ONCE = 1 << 14
SHARPNESS = 4.0  # of the maximum over passages: 1 is the log mean odds
MIN_SHARE = 1 / 800  # of texts, and two at least, that use a letter group, for it to count
PASSES = 40
LEAN = 20.0  # weight of a letter group's uneven use at the start of training
RATES = (3000.0, 1.0, 1.0)  # of the vectors, the softmax and its start
MOMENTUM = 0.9
HELD_OUT = 6  # every sixth text only tells when training was best
TOXIC_FROM = 0.7

_PLACES = np.random.default_rng(20250201).integers(1, 1 << 63, max(GROUP_BYTES), dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_LOWER[IS_SPACE] = 32


def _letter_groups(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For pieces of the texts: each word's text, then each letter group's word
    (by number in the piece) and table row.

    Words of one text may lie in several pieces, in order.
    """
    starts, body = utf8_buffers(column)
    for at, to in pieces(starts, body):
        low, high = int(np.searchsorted(starts, at, "right")) - 1, int(np.searchsorted(starts, to, "left"))
        inner = np.clip(starts[low + 1 : high] - at, 0, to - at)
        letters = np.r_[32, np.insert(_LOWER[body[at:to]], inner, 32), 32].astype(np.uint64)
        text = np.r_[0, np.repeat(np.arange(low, high), np.diff(np.r_[0, inner + np.arange(1, len(inner) + 1), len(letters) - 1]))]
        solid = letters != 32
        opens = np.flatnonzero(solid[1:] & ~solid[:-1]) + 1
        word = np.cumsum(solid & ~np.r_[False, solid[:-1]]) - 1
        gaps = np.r_[0, np.cumsum(~solid)]
        owners, rows = [], []
        for size in GROUP_BYTES:
            n = len(letters) - size + 1
            if n < 1:
                continue
            first = np.flatnonzero(gaps[size - 1 : size - 1 + n] == gaps[1 : n + 1])  # no gap within
            mixed = letters[first] * _PLACES[0]
            for j in range(1, size):
                mixed += letters[first + j] * _PLACES[j]
            owners.append(word[first + 1])
            rows.append((mixed ^ (mixed >> np.uint64(29))) * _PLACES[0] >> np.uint64(64 - TABLE_BITS))
        yield text[opens], np.concatenate(owners), np.concatenate(rows).astype(np.int64)


def _passages(text: np.ndarray, key: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text of every passage, and the first use of each word in each passage:
    its row in ``text``, and its passage.

    ``key`` is equal for equal words.
    """
    bounds = np.searchsorted(text, np.arange(n_texts + 1))
    number = (np.arange(len(text)) - bounds[text]) // PASSAGE_WORDS
    opens = np.r_[True, (text[1:] != text[:-1]) | (number[1:] != number[:-1])][: len(text)]
    passage = np.cumsum(opens, dtype=np.int32) - 1
    cuts = [*np.flatnonzero(opens)[::PASSAGES_AT_ONCE].tolist(), len(text)]
    first = []
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        both = mix(key[low:high].astype(np.uint64)) + passage[low:high].astype(np.uint64)
        first.append(low + np.sort(np.unique(both, return_index=True)[1]))
    first = np.concatenate([np.zeros(0, np.int64), *first])
    return text[opens], first, passage[first]


def _pool(odds: np.ndarray, owner: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Smooth maximum of every text's passages, and each passage's part in it."""
    top = np.full(n_texts, -np.inf)
    np.maximum.at(top, owner, odds)
    weight = np.exp(SHARPNESS * (odds - top[owner]))
    total = np.bincount(owner, weight, n_texts)
    mean = np.where(total > 0, total / np.maximum(np.bincount(owner, minlength=n_texts), 1), 1)
    return np.where(total > 0, top, 0) + np.log(mean) / SHARPNESS, weight / total[owner]


@dataclass(frozen=True)
class ToxicityModel:
    """What each letter group adds to a passage's log odds, and their start.

    A softmax over two labels depends only on the difference of their scores,
    so scoring needs each vector's product with that difference alone.
    """

    groups: np.ndarray
    start: float


def fit_vectors(column: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """Train letter-group vectors and the softmax on texts with 0/1 labels.

    Without both labels every text gets the score of the labels' share; without
    texts, one half.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    start = float(np.log(share / (1 - share)))
    table = 1 << TABLE_BITS
    if len(np.unique(labels)) < 2:
        return ToxicityModel(np.zeros(table), start)
    hashes, bounds = word_hashes(column)
    _, first, word = np.unique(hashes, return_index=True, return_inverse=True)
    n_words, word = len(first), word.astype(np.int32)
    is_first = np.zeros(len(word), bool)
    is_first[first] = True
    del hashes, first
    used_by = np.zeros((2, n_words))
    for i, label in enumerate(labels.astype(int)):
        used_by[label, np.unique(word[bounds[i] : bounds[i + 1]])] += 1
    groups, done = [], 0  # word and table row of each letter group, in small numbers and parts
    per_word, toxic, harmless = np.zeros(n_words), np.zeros(table), np.zeros(table)
    for own, owner, row in _letter_groups(column):
        fresh = is_first[done + owner]
        owner, row = word[done + owner[fresh]], row[fresh]
        per_word += np.bincount(owner, minlength=n_words)
        toxic += np.bincount(row, used_by[1][owner], table)
        harmless += np.bincount(row, used_by[0][owner], table)
        groups.append((owner.astype(np.int32), row.astype(np.int32)))
        done += len(own)
    per_word = 1 / per_word
    least = max(2, MIN_SHARE * len(labels))
    rows = np.flatnonzero(toxic + harmless >= least)
    lean = np.log((toxic[rows] / labels.mean() + least) / (harmless[rows] / (1 - labels.mean()) + least))
    place = np.full(table, -1, np.int32)
    place[rows] = np.arange(len(rows))
    groups = [(owner[place[row] >= 0], place[row][place[row] >= 0]) for owner, row in groups]
    text = np.repeat(np.arange(len(labels), dtype=np.int32), np.diff(bounds))
    text_of, used, passage = _passages(text, word, len(labels))
    word = word[used]
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())) / len(labels)
    rng = np.random.default_rng(5)
    softmax = rng.choice([-1.0, 1.0], VECTOR_SIZE) / VECTOR_SIZE**0.5
    values = [LEAN * lean[:, None] * softmax + rng.normal(0, 0.01, (len(rows), VECTOR_SIZE)), softmax, np.zeros(1)]
    speeds = [np.zeros_like(v) for v in values]
    held_out, least_loss, best = np.arange(len(labels)) % HELD_OUT == 0, np.inf, np.zeros(table)
    for _ in range(PASSES):
        vectors, softmax, bias = values
        by_row = vectors @ softmax
        word_odds = sum(np.bincount(owner, by_row[row], n_words) for owner, row in groups) * per_word
        odds = np.bincount(passage, word_odds[word]) / PASSAGE_WORDS + bias
        pooled, part = _pool(odds, text_of, len(labels))
        loss = (np.logaddexp(0, np.where(labels == 1, -pooled, pooled)) * weight)[held_out].sum()
        if loss < least_loss:
            least_loss, start = loss, float(bias[0])
            best[rows] = by_row
        error = np.where(held_out, 0, (1 / (1 + np.exp(-np.clip(pooled, -700, 700))) - labels) * weight)
        by_passage = error[text_of] * part
        by_word = np.bincount(word, by_passage[passage] / PASSAGE_WORDS, n_words) * per_word
        by_row = sum(np.bincount(row, by_word[owner], len(rows)) for owner, row in groups)
        slopes = by_row[:, None] * softmax, by_row @ vectors, by_passage.sum(keepdims=True)
        for value, speed, slope, rate in zip(values, speeds, slopes, RATES, strict=True):
            speed *= MOMENTUM
            speed -= rate * slope
            value += speed
    return ToxicityModel(best, start)


def toxicity_scores(model: ToxicityModel, column: pa.Array) -> np.ndarray:
    """Probability that each text is toxic; a text without words has the start value's."""
    texts, keys, odds = [], [], []
    for text, owner, row in _letter_groups(column):
        n = np.bincount(owner, minlength=len(text))
        texts.append(text)
        keys.append(np.bincount(owner, row, len(text)))  # equal words have equal groups
        odds.append(np.bincount(owner, model.groups[row], len(text)) / n)
    if not texts:
        return np.full(len(column), 1 / (1 + np.exp(-model.start)))
    text_of, used, passage = _passages(np.concatenate(texts), np.concatenate(keys), len(column))
    odds = np.bincount(passage, np.concatenate(odds)[used]) / PASSAGE_WORDS + model.start
    pooled, _ = _pool(odds, text_of, len(column))
    pooled[np.bincount(text_of, minlength=len(column)) == 0] = model.start
    return 1 / (1 + np.exp(-np.clip(pooled, -700, 700)))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_rows: int = SAMPLE_ROWS,
) -> ToxicityModel:
    """Fit on about ``sample_rows`` labelled texts of up to ``SAMPLE_BYTES``
    bytes, chosen by id hash.  Null labels and labels without a text are ignored."""
    known = labels.select(F.col(id_col).cast("long").alias("doc"), F.col(label_col).cast("int").alias("label")).where(
        "doc IS NOT NULL AND label IN (0, 1)"
    )
    known = known.groupBy("doc").agg(F.max("label").alias("label"))
    share = min(1.0, sample_rows / max(1, known.count()))
    chosen = keep(known.where(F.expr("pmod(xxhash64(doc, 12), 1L << 40)") < int(share * (1 << 40))), "toxicity-sample")
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    rows = rows.where(F.octet_length("text") <= SAMPLE_BYTES)
    table = rows.join(lookup(chosen, 20), "doc").select("doc", "text", "label").toArrow().sort_by([("doc", "ascending"), ("text", "ascending")])
    return fit_vectors(table.column("text").combine_chunks(), table.column("label").to_numpy().astype(float))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``score`` (0 to 1), ``predicted`` (0 or 1).

    Null and empty texts get the score of no evidence.  Repeated rows score
    alike; other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = toxicity_scores(model, batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score), pa.array((score >= TOXIC_FROM).astype(np.int32))],
                names=["doc_id", "score", "predicted"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(judge, "doc_id long, score double, predicted int")
