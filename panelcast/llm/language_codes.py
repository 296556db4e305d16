"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1.  For each bit, one binary n-gram
classifier separates the languages coded +1 from those coded -1; its weights
are log-odds of hashed character n-grams, counted in Spark over all training
texts.  A text gets the language whose codeword has the least total loss over
the classifiers' margins, so some wrong bits do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm import words as W
from panelcast.session import ship_package

BINS = 1 << 14
GRAM_BYTES = 3
SMOOTHING = 0.5
UNDETERMINED = "und"
AMBIGUOUS_BELOW = 0.5

_LETTERS = np.full(256, 32, np.uint8)  # everything but letters counts as a gap
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)
_GRAM_FACTORS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords (rows) and one weight row per bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray


def codewords(n: int) -> np.ndarray:
    """A +-1 codeword per language: every split in two for few languages, else
    seeded random splits."""
    if n < 2:
        return np.ones((n, 0))
    if n <= 5:
        splits = [(1, *rest) for rest in product((1, -1), repeat=n - 1) if -1 in rest]
        return np.array(splits, float).T
    rng = np.random.default_rng(n)
    columns = max(15, 10 * int(np.ceil(np.log2(n))))
    return np.stack([rng.permutation(np.where(np.arange(n) % 2, 1.0, -1.0)) for _ in range(columns)]).T


def _grams(starts: np.ndarray, body: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """By piece: its first text, the text after its last, the hashed n-gram at
    each byte, and the first byte of each of these texts in the piece (one more
    than texts)."""
    for at, to in W.pieces(starts, body):
        letters = _LETTERS[body[at:to]].astype(np.uint32)
        n = max(0, len(letters) - GRAM_BYTES + 1)
        code = sum(letters[j : j + n] * factor for j, factor in enumerate(_GRAM_FACTORS))
        code ^= code >> np.uint32(15)
        code *= np.uint32(0x2C1B3C6D)
        low = int(np.searchsorted(starts, at, "right")) - 1
        high = int(np.searchsorted(starts, to, "left"))
        yield low, high, code >> np.uint32(32 - 14), np.clip(starts[low : high + 1] - at, 0, to - at)


def _gram_ends(cuts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First n-gram of each text, and the end of those that lie wholly in it."""
    first = np.minimum(cuts[:-1], n)
    return first, np.maximum(first, np.minimum(cuts[1:] - GRAM_BYTES + 1, n))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        names = np.array(batch.column(1).to_pylist(), object)
        starts, body = W.utf8_buffers(batch.column(0))
        for low, high, code, cuts in _grams(starts, body):
            first, last = _gram_ends(cuts, len(code))
            for name in set(names[low:high]):
                inside = np.zeros(len(code) + 1, np.int32)
                own = names[low:high] == name
                np.add.at(inside, first[own], 1)
                np.add.at(inside, last[own], -1)
                counted = np.bincount(code[np.cumsum(inside[:-1]) > 0], minlength=BINS)
                totals[name] = totals.get(name, 0) + counted
    for name, counts in totals.items():
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(counts[seen], pa.int64())],
            names=["language", "gram", "n"],
        )


def train_language_model(docs: DataFrame, text_col: str = "text", language_col: str = "lang") -> LanguageModel:
    """Count n-grams per language over all rows with a text and a language.

    The driver gets at most ``BINS`` counts per language, however many rows
    there are.  Languages weigh the same, whatever their share of the rows.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(
        F.col(text_col).cast("string").alias("text"), F.col(language_col).cast("string").alias("language")
    ).where("text IS NOT NULL AND language IS NOT NULL")
    counted = (
        rows.mapInArrow(_count, "language string, gram int, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    ).toArrow()
    names = np.array(counted.column("language").to_pylist(), object)
    languages = sorted(set(names))
    counts = np.zeros((len(languages), BINS))
    if languages:
        row = np.searchsorted(np.array(languages, object), names)
        counts[row, counted.column("gram").to_numpy()] = counted.column("n").to_numpy()
    shares = (counts + SMOOTHING) / (counts.sum(axis=1, keepdims=True) + SMOOTHING * BINS)
    codes = codewords(len(languages))
    weights = np.zeros((codes.shape[1], BINS), np.float32)
    for k, column in enumerate(codes.T):
        weights[k] = np.log(shares[column > 0].mean(axis=0)) - np.log(shares[column < 0].mean(axis=0))
    return LanguageModel(languages, codes, weights)


def _has_letter(starts: np.ndarray, body: np.ndarray, column: pa.Array) -> np.ndarray:
    """Whether each text has a letter of any script; only texts without A-Z are decoded."""
    found = np.zeros(len(column), bool)
    for at, to in W.pieces(starts, body):
        letter = np.flatnonzero((_LETTERS[body[at:to]] != 32) & (body[at:to] < 128)) + at
        found[np.searchsorted(starts, letter, "right") - 1] = True
    for i in np.flatnonzero(~found & (np.diff(starts) > 0)):
        found[i] = any(c.isalpha() for c in column[int(i)].as_py() or "")
    return found


def margins(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Every classifier's summed log-odds for every text."""
    starts, body = W.utf8_buffers(column)
    out = np.zeros((len(column), len(weights)))
    for low, high, code, cuts in _grams(starts, body):
        first, last = _gram_ends(cuts, len(code))
        total = np.zeros(len(code) + 1)
        for k, row in enumerate(weights):
            np.cumsum(row[code], out=total[1:], dtype=np.float64)
            out[low:high, k] += total[last] - total[first]
    return out


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: ``doc_id``, ``lang_pred``, ``score``, ``ambiguous``.

    ``score`` (0 to 1) is the chosen language's share of the decoding weight;
    below one half the row is flagged ambiguous.  A text that is null or has no
    letter, and any text if no language was learned, is ``und`` with score 0.
    Repeated rows are judged alike; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    names = np.array([*model.languages, UNDETERMINED], object)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            sums = margins(column, model.weights)
            loss = np.logaddexp(0, -np.clip(sums, -500, 500)[:, None, :] * model.codes[None]).sum(axis=2)
            chosen = np.full(len(column), len(names) - 1)
            score = np.zeros(len(column))
            if model.languages:
                weight = np.exp(-(loss - loss.min(axis=1, keepdims=True)))
                sure = _has_letter(*W.utf8_buffers(column), column)
                chosen[sure] = loss[sure].argmin(axis=1)
                score[sure] = (1 / weight.sum(axis=1))[sure]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(names[chosen], pa.string()),
                    pa.array(score),
                    pa.array(score < AMBIGUOUS_BELOW),
                ],
                names=["doc_id", "lang_pred", "score", "ambiguous"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(judge, "doc_id long, lang_pred string, score double, ambiguous boolean")
