"""Quality rules from repetition: how much of a text stands inside repeated n-grams and lines.

Words are runs of characters other than space and the control characters tab to
carriage return. Rolling hashes of the word sequence find n-grams that occur
again in the same text. A text is rejected when it is too short, repeats itself
too much, or consists largely of markup symbols.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskgrid.llm.batches import mix, number_words, text_struct

SYMBOLS = b"#*$%&|<>"
_NOT_SYMBOLS = bytes(b for b in range(256) if b not in SYMBOLS)


@dataclass(frozen=True)
class Limits:
    """Where a text fails. Shares are of the characters in words."""

    min_words: int = 50
    max_repeat_words: float = 0.5       # words inside 3-word windows that occur twice or more
    max_repeat_chars: float = 0.25      # characters inside later occurrences of longer n-grams
    max_line_chars: float = 0.3         # characters of lines that equal an earlier line
    max_symbols_per_word: float = 0.2
    ngrams: tuple[int, ...] = (5, 7, 10)


MEASURES = T.StructType([
    *(T.StructField(n, T.LongType()) for n in
      ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "repeat_chars", "line_chars")),
    T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType()),
])


def _repeated(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: whether it occurs more than once, and whether it occurred before."""
    order = np.argsort(hashes, kind="stable")
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = hashes[order[1:]] == hashes[order[:-1]]
    often, later = np.empty(len(order), bool), np.empty(len(order), bool)
    often[order], later[order] = same[1:] | same[:-1], same[:-1]
    return often, later


def _covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Positions below ``size`` inside any window of ``n`` that begins at ``starts``."""
    edges = np.bincount(starts, minlength=size + n + 1) - np.bincount(starts + n, minlength=size + n + 1)
    return np.cumsum(edges)[:size] > 0


def repetition(ids: np.ndarray, text: np.ndarray, ngrams: tuple[int, ...], short: int = 3):
    """Words inside repeated ``short``-word windows, and inside later occurrences of longer n-grams.

    The hash of each window of n words grows from that of n - 1 words. A long
    window can only be repeated where its shorter beginning is, so each length
    looks at the windows that are left.
    """
    size = len(ids)
    word, key = mix(ids + 1), mix(text + 0x5BD1E995)
    start, value, n = np.arange(size), key, 0
    in_short, in_long = np.zeros(size, bool), np.zeros(size, bool)
    for length in (short, *sorted(ngrams)):
        inside = start + length <= size
        start, value = start[inside], value[inside]
        inside = text[start] == text[start + length - 1]
        start, value = start[inside], value[inside]
        for k in range(n, length):
            value = value * np.uint64(0x9E3779B97F4A7C15) + word[start + k]
        n = length
        often, later = _repeated(mix(value))
        if length == short:
            in_short = _covered(start[often], length, size)
        if length in ngrams:
            in_long |= _covered(start[later], length, size)
        start, value = start[often], value[often]
    return in_short, in_long


def _lines(text: bytes) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and the characters of their words."""
    if b"\n" not in text:
        return 0, 0
    seen, n, chars = set(), 0, 0
    for line in text.split(b"\n"):
        if line in seen:
            n += 1
            chars += len(b"".join(line.split()).decode("utf-8", "replace"))
        elif line.split(None, 1):
            seen.add(line)
    return n, chars


def measure_texts(texts: list[bytes], limits: Limits = Limits()) -> dict[str, np.ndarray]:
    """The fields of ``MEASURES`` for each text."""
    distinct, ids, text = number_words([t.split() for t in texts])
    lengths = np.fromiter((len(w) if w.isascii() else len(w.decode("utf-8", "replace")) for w in distinct),
                          np.int64, len(distinct))
    chars = lengths[ids]
    in_short, in_long = repetition(ids, text, limits.ngrams)

    def total(of):
        return np.bincount(text, of, len(texts)).astype(np.int64)

    lines = np.array([_lines(t) for t in texts], np.int64).reshape(-1, 2)
    out = {"n_words": total(np.ones(len(ids))), "word_chars": total(chars),
           "n_symbols": np.array([len(t.translate(None, _NOT_SYMBOLS)) for t in texts], np.int64),
           "n_dup_lines": lines[:, 0], "n_repeat_words": total(in_short),
           "repeat_chars": total(chars * in_long), "line_chars": lines[:, 1]}
    failed = (out["n_words"] < limits.min_words) | (out["n_repeat_words"] > limits.max_repeat_words * out["n_words"])
    kept = (~failed & (out["repeat_chars"] <= limits.max_repeat_chars * out["word_chars"])
            & (out["line_chars"] <= limits.max_line_chars * out["word_chars"])
            & (out["n_symbols"] <= limits.max_symbols_per_word * out["n_words"]))
    return out | {"base_failed": failed, "kept": kept}


def quality_struct(text: Column, limits: Limits = Limits()) -> Column:
    """A struct of ``MEASURES`` for each text. A null or empty text has no words and is rejected."""
    return text_struct(lambda texts: measure_texts(texts, limits), MEASURES)(text)


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  limits: Limits = Limits()) -> DataFrame:
    """One row per input row: its id and the fields of ``MEASURES``.

    Repeated rows give repeated results, and a null id is passed on.
    """
    return (docs.select(F.col(id_col), quality_struct(F.col(text_col), limits).alias("_measures"))
            .select(id_col, "_measures.*"))
