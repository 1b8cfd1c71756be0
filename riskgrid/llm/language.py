"""Language identification with unigram pieces, summed over all segmentations.

Every language has its own probabilities for the pieces of one fixed public
vocabulary. The likelihood of a word is the sum over all ways to cut it into pieces,
from a forward pass; a text's is the product over its words. The probabilities come
from expectation-maximisation on a bounded sample of labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskgrid.llm.batches import text_struct
from riskgrid.llm.tokens import read_file
from riskgrid.session import scratch_path

UNKNOWN = "und"
# Texts per language that the probabilities are learned from.
SAMPLE_TEXTS = 1500
ROUNDS = 3

# Letters, and characters that numbers are written with, such as fractions.
_RUN = re.compile(r"[^\W\d_]+")
# Products of more probabilities than this may leave the range of a double; logarithms are used beyond.
_SHORT = 40
_FLOOR = 1e-7
# Letters of words that are scored at once.
_BLOCK = 400_000
_BASE = 0x9E3779B97F4A7C15


def word_counts(text: bytes) -> Counter:
    """The runs of letters of a text, in lower case, with their numbers."""
    words = Counter(_RUN.findall(text.decode("utf-8", "replace").lower()))
    for run in [w for w in words if not w.isalpha()]:
        n = words.pop(run)
        for word in "".join(c if c.isalpha() else " " for c in run).split():
            words[word] += n
    return words


def letter_pieces(content: bytes) -> list[str]:
    """The distinct pieces of a sentencepiece model that consist of letters, in lower case."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    return sorted({p for i in range(len(model)) if (p := model.id_to_piece(i).lstrip("▁").lower()).isalpha()})


class PieceModel:
    """Piece probabilities by language; the last piece stands for a letter outside the vocabulary."""

    def __init__(self, pieces: list[str], languages: list[str], counts: np.ndarray | None = None):
        self.pieces, self.languages = pieces, languages
        self.tables = {}
        for length in sorted({1, *map(len, pieces)}):
            own = [i for i, p in enumerate(pieces) if len(p) == length]
            hashes = self._prefixes(self._codes([pieces[i] for i in own]))[:, -1] if own else np.empty(0, np.uint64)
            order = np.argsort(hashes)
            self.tables[length] = hashes[order], np.array(own, np.int64)[order]
        size = (len(pieces) + 1, len(languages))
        # Before anything is learned, each letter of a piece makes it four times as likely; the exponent is kept small.
        counts = np.array([[4.0 ** min(len(p), 8)] for p in [*pieces, ""]]) * np.ones(size) if counts is None else counts
        smooth = counts + 0.1
        self.chance = np.maximum(smooth / smooth.sum(0), _FLOOR)

    @staticmethod
    def _codes(words: list[str]) -> np.ndarray:
        return np.array(words, dtype=f"<U{max(map(len, words))}").view(np.uint32).reshape(len(words), -1)

    @staticmethod
    def _prefixes(codes: np.ndarray) -> np.ndarray:
        """Hashes of all beginnings of each word, from which those of its parts follow."""
        out = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
        for i in range(codes.shape[1]):
            out[:, i + 1] = (out[:, i] + codes[:, i]) * np.uint64(_BASE)
        return out

    def _find(self, length: int, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """The piece between two places of a word, given the hashes of what ends there; or the unknown piece."""
        hashes, numbers = self.tables[length]
        if not len(hashes):
            return np.full(len(after), len(self.pieces))
        value = after - before * np.uint64(pow(_BASE, length, 2**64))
        slot = np.minimum(np.searchsorted(hashes, value), len(hashes) - 1)
        return np.where(hashes[slot] == value, numbers[slot], len(self.pieces))

    def _arcs(self, codes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(end, length, words, pieces): every piece that ends at a position of a word, by position."""
        prefixes = self._prefixes(codes)
        for end in range(1, codes.shape[1] + 1):
            alive = np.flatnonzero(codes[:, end - 1])
            for length in self.tables:
                if length <= end:
                    found = self._find(length, prefixes[alive, end - length], prefixes[alive, end])
                    known = found < len(self.pieces) if length > 1 else slice(None)
                    yield end, length, alive[known], found[known]

    def _blocks(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Words of similar length, as numbers and letter codes; those that need logarithms are left out."""
        order = sorted((i for i, w in enumerate(words) if len(w) <= _SHORT), key=lambda i: len(words[i]))
        while order:
            part, order = order[:_BLOCK // _SHORT], order[_BLOCK // _SHORT:]
            yield np.array(part), self._codes([words[k] for k in part])

    def _forward(self, codes: np.ndarray, arcs) -> np.ndarray:
        total = np.zeros((codes.shape[1] + 1, len(codes), len(self.languages)))
        total[0] = 1
        for end, length, words, pieces in arcs:
            total[end, words] += total[end - length, words] * self.chance[pieces]
        return total

    def _long_arcs(self, word: str) -> list[list[tuple[int, int]]]:
        """For each end within one long word the (start, piece) of all pieces that end there."""
        prefixes = self._prefixes(self._codes([word]))[0]
        out = [[] for _ in range(len(word) + 1)]
        for length in self.tables:
            found = self._find(length, prefixes[:-length], prefixes[length:])
            for start in np.flatnonzero((found < len(self.pieces)) | (length == 1)).tolist():
                out[start + length].append((start, int(found[start])))
        return out

    def _long_forward(self, arcs: list[list[tuple[int, int]]]) -> np.ndarray:
        """Log of the sum over all segmentations of each beginning of a long word."""
        log, total = np.log(self.chance), np.zeros((len(arcs), len(self.languages)))
        for end, own in enumerate(arcs[1:], 1):
            starts, pieces = zip(*own)
            total[end] = np.logaddexp.reduce(total[list(starts)] + log[list(pieces)], 0)
        return total

    def log_likelihood(self, words: list[str]) -> np.ndarray:
        """For each word and language the log of the sum over all segmentations."""
        out = np.zeros((len(words), len(self.languages)))
        for part, codes in self._blocks(words):
            total = self._forward(codes, self._arcs(codes))
            out[part] = np.log(total[(codes > 0).sum(1), np.arange(len(codes))])
        for i, word in enumerate(words):
            if len(word) > _SHORT:
                out[i] = self._long_forward(self._long_arcs(word))[-1]
        return out

    def expected_counts(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words; ``weights``: a word's number by language."""
        out = np.zeros(self.chance.shape)
        for part, codes in self._blocks(words):
            arcs = list(self._arcs(codes))
            total = self._forward(codes, arcs)
            lengths = (codes > 0).sum(1)
            back = np.zeros_like(total)
            back[lengths, np.arange(len(codes))] = weights[part] / total[lengths, np.arange(len(codes))]
            for end, length, own, pieces in reversed(arcs):
                flow = self.chance[pieces] * back[end, own]
                np.add.at(out, pieces, total[end - length, own] * flow)
                back[end - length, own] += flow
        for i, word in enumerate(words):
            if len(word) > _SHORT:
                arcs = self._long_arcs(word)
                total = self._long_forward(arcs)
                # Posterior probability that a segmentation has a cut at each place.
                cut = np.zeros_like(total)
                cut[-1] = weights[i]
                for end in range(len(word), 0, -1):
                    starts, pieces = map(list, zip(*arcs[end]))
                    flow = cut[end] * np.exp(total[starts] - total[end]) * self.chance[pieces]
                    np.add.at(out, pieces, flow)
                    cut[starts] += flow
        return out


def train(labelled: DataFrame, vocabulary: str, text_col: str = "text", lang_col: str = "lang",
          id_col: str = "doc_id", sample: int = SAMPLE_TEXTS, rounds: int = ROUNDS) -> PieceModel:
    """Learn piece probabilities from about ``sample`` texts of each language, chosen by a hash of the id.

    Rows without a language or a text are left out. Only piece totals, whose number the
    vocabulary bounds, reach the driver.
    """
    spark = labelled.sparkSession
    known = labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    languages = sorted(sizes)
    pieces = letter_pieces(read_file(spark, vocabulary))
    model = PieceModel(pieces, languages)
    if not languages:
        return model
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))])
    chosen = known.filter(F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1_000_000))
                          < share[F.col(lang_col)] * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = Counter()
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for word, n in word_counts(text.encode()).items():
                    total[lang, word] += n
            yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in total], pa.string()),
                                              pa.array([k[1] for k in total], pa.string()),
                                              pa.array(list(total.values()), pa.int64())], ["lang", "word", "n"])

    path = scratch_path(spark, "language-words")
    (chosen.select(lang_col, text_col).mapInArrow(count, "lang string, word string, n long")
     .groupBy("lang", "word").agg(F.sum("n").alias("n")).write.parquet(path))
    words = spark.read.parquet(path)

    for _ in range(rounds):
        current = model

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(current.chance.shape)
            for batch in batches:
                lang = np.searchsorted(current.languages, batch.column(0).to_pylist())
                weights = np.zeros((len(lang), len(current.languages)))
                weights[np.arange(len(lang)), lang] = batch.column(2).to_numpy()
                if len(lang):
                    total += current.expected_counts(batch.column(1).to_pylist(), weights)
            piece, lang = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(lang), pa.array(total[piece, lang])],
                                             ["piece", "lang", "n"])

        counts = np.zeros(model.chance.shape)
        for row in (words.mapInArrow(expect, "piece long, lang long, n double").groupBy("piece", "lang")
                    .agg(F.sum("n").alias("n")).collect()):
            counts[row["piece"], row["lang"]] = row["n"]
        model = PieceModel(pieces, languages, counts)
    return model


PREDICTION = T.StructType([T.StructField("language", T.StringType()), T.StructField("score", T.DoubleType())])


def predict(text: Column, model: PieceModel) -> Column:
    """The most likely language of each text and its probability, all languages being as likely beforehand.

    A text that is null or has no letters gets ``und`` and score 0, as does every text
    when nothing was learned.
    """

    def measure(texts: list[bytes]) -> dict[str, list]:
        counts = [word_counts(t) for t in texts]
        number = {w: i for i, w in enumerate(dict.fromkeys(w for c in counts for w in c))}
        out = {"language": [UNKNOWN] * len(texts), "score": [0.0] * len(texts)}
        if not number or not model.languages:
            return out
        likely = model.log_likelihood(list(number))
        for i, words in enumerate(counts):
            if words:
                times = np.fromiter(words.values(), float, len(words))
                total = (times[:, None] * likely[[number[w] for w in words]]).sum(0)
                best = int(np.argmax(total))
                out["language"][i] = model.languages[best]
                out["score"][i] = float(1 / np.exp(total - total[best]).sum())
        return out

    return text_struct(measure, PREDICTION)(text)
