"""Text quality from graded ratings by ordinal regression.

A cumulative-link model has one weight per hashed text feature, shared by all grades,
and an ordered threshold between each grade and the next. It gives every text its
expected grade and the probability of reaching a wanted grade.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgrid.llm.batches import number_words, text_struct
from riskgrid.llm.quality_rules import repetition

# Rated texts that the model is fitted on.
SAMPLE_TEXTS = 10_000
BITS = 18
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_TOKEN = re.compile(rb"[a-z0-9\x80-\xff]+|[^a-z0-9\x80-\xff\s]+")


def text_features(texts: list[bytes], bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) pairs, each once: hashed words and marks, and the share of repeated windows in tenths."""
    distinct, ids, text = number_words([_TOKEN.findall(t.translate(_LOWER)) for t in texts])
    hashed = np.array([xxhash.xxh64_intdigest(w) >> (64 - bits) for w in distinct], np.int64)
    again, _ = repetition(ids, text, (5,))
    size = np.maximum(np.bincount(text, minlength=len(texts)), 1)
    share = (10 * np.bincount(text, again, len(texts)) / size).astype(np.int64)
    pairs = np.unique(np.concatenate([(text << 32) | hashed[ids] if len(ids) else ids,
                                      (np.arange(len(texts)) << 32) | ((1 << bits) + share)]))
    return pairs >> 32, pairs & 0xFFFFFFFF


@dataclass
class GradeModel:
    """Feature weights and ordered thresholds; grade k is likely where the score lies between two of them."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, score: np.ndarray) -> np.ndarray:
        """For each score the probabilities of reaching grade 1, 2 and so on."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -40, 40)))


def fit_grades(text: np.ndarray, feature: np.ndarray, grade: np.ndarray, n_grades: int, bits: int = BITS,
               sparsity: float = 2e-4, rounds: int = 400) -> GradeModel:
    """Fit by accelerated proximal gradient steps; an absolute-value penalty keeps few weights."""
    texts = len(grade)
    used, column = np.unique(feature, return_inverse=True)
    often = np.bincount(column) >= 5
    keep = often[column]
    text, column = text[keep], (np.cumsum(often) - 1)[column[keep]]
    used = used[often]
    # Rare grades count as much as common ones.
    share = 1 / np.maximum(np.bincount(grade, minlength=n_grades), 1)[grade] / n_grades
    weights = ahead = np.zeros(len(used))
    thresholds = np.linspace(-1.0, 1.0, n_grades - 1) if n_grades > 2 else np.zeros(n_grades - 1)
    step, momentum = 2.0, 1.0
    for _ in range(rounds):
        score = np.bincount(text, ahead[column], texts)
        below = 1 / (1 + np.exp(np.clip(score[:, None] - thresholds, -40, 40)))
        below = np.hstack([np.zeros((texts, 1)), below, np.ones((texts, 1))])
        low, high = below[np.arange(texts), grade], below[np.arange(texts), grade + 1]
        slope = np.bincount(column, (share * (1 - high - low))[text], len(used))
        value = ahead - step * slope
        new = np.sign(value) * np.maximum(np.abs(value) - step * sparsity, 0)
        following = (1 + np.sqrt(1 + 4 * momentum * momentum)) / 2
        ahead = new + (momentum - 1) / following * (new - weights)
        weights, momentum = new, following
        chance = np.maximum(high - low, 1e-9)
        for k in range(n_grades - 1):
            density = below[:, k + 1] * (1 - below[:, k + 1]) * share / chance
            thresholds[k] += step * (density[grade == k].sum() - density[grade == k + 1].sum())
        thresholds = np.maximum.accumulate(thresholds)
    out = np.zeros((1 << bits) + 11)
    out[used] = weights
    return GradeModel(out, thresholds)


def train(rated: DataFrame, text_col: str = "text", grade_col: str = "grade", id_col: str = "doc_id",
          sample: int = SAMPLE_TEXTS) -> GradeModel:
    """Fit on about ``sample`` rated texts, chosen by a hash of the id; grades are 0, 1, 2 and so on.

    Rows without a grade or text are left out. Without any, every text gets grade 0 or 1 alike.
    """
    known = rated.filter(F.col(grade_col).isNotNull() & F.col(text_col).isNotNull())
    n, top = known.agg(F.count("*"), F.max(grade_col)).first()
    if not n:
        return GradeModel(np.zeros((1 << BITS) + 11), np.zeros(1))
    chosen = known.filter(F.pmod(F.xxhash64(F.col(id_col), F.lit("rated")), F.lit(1_000_000))
                          < 1_000_000 * min(1.0, sample / n))

    def measure(texts: list[bytes]) -> dict[str, list]:
        text, feature = text_features(texts)
        parts = np.split(feature.astype("<i4"), np.searchsorted(text, np.arange(1, len(texts))))
        return {"features": [p.tobytes() for p in parts]}

    rows = chosen.select(F.col(id_col), F.col(grade_col).cast("int"), text_struct(measure, "features binary")(
        F.col(text_col))["features"]).orderBy(id_col).collect()
    features = [np.frombuffer(r[2], "<i4") for r in rows]
    return fit_grades(np.repeat(np.arange(len(rows)), [len(f) for f in features]),
                      np.concatenate(features).astype(np.int64) if rows else np.zeros(0, np.int64),
                      np.array([r[1] for r in rows], np.int64), max(2, top + 1))


def grade_struct(text: Column, model: GradeModel, wanted: int) -> Column:
    """``expected_grade`` and ``tail``, the probability of at least grade ``wanted``; null counts as empty."""

    def measure(texts: list[bytes]) -> dict[str, np.ndarray]:
        owner, feature = text_features(texts)
        reach = model.at_least(np.bincount(owner, model.weights[feature], len(texts)))
        return {"expected_grade": reach.sum(1), "tail": reach[:, min(wanted, reach.shape[1]) - 1]}

    return text_struct(measure, "expected_grade double, tail double")(text)
