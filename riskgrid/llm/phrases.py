"""Phrases whose words stand together far more often than apart (collocations).

Phrases are counted as stripes: each prefix has one counter of the words that follow it.
The empty prefix is followed by every word. Tasks add up the stripes of their own texts,
and stripes of one prefix are merged element by element. The merged table then has all
that is asked: an entry is the count of an extended phrase, and of the prefix of the next
stripes; the largest entries around a phrase tell whether a longer one subsumes it.

A prefix that is followed by very many words has several stripes, dealt by the following
word, so no stripe is a task's whole work. Stripes of two and three words are only built
for prefixes and extensions made of frequent pairs. A bit table of fixed size tells which
pairs are frequent; it may take a rare pair for one, which costs time but changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskgrid.llm.batches import mix, text_slices
from riskgrid.session import scratch_path

UNKNOWN = "und"
MAX_WORDS = 4
# Stripes into which one prefix may be dealt.
PARTS = 64
# Bits of the table of frequent pairs.
PAIR_BITS = 2**26
# Phrases that a task gathers before it adds them up and hands them on, and distinct words.
HELD_PHRASES = 2_000_000
HELD_WORDS = 400_000

_SEPARATORS = b".,;:!?\n\v\f\r"
_FOLD = bytes(10 if c in _SEPARATORS else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))

_NAMES = ["lang", "prefix", "part", "following"]
STRIPE = "lang string, prefix string, part int, following map<string,long>"


def pair_bits(lang: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The place of each pair in the bit table, from hashes of its language and words."""
    return (mix(mix(lang + first) + second) % np.uint64(PAIR_BITS)).astype(np.int64)


class Stripes:
    """Following words by prefix, for phrases of the given numbers of words.

    With the table of frequent ``pairs``, only phrases made of such pairs are counted.
    """

    def __init__(self, sizes: tuple[int, ...], pairs: np.ndarray | None = None):
        self.sizes, self.pairs = sizes, pairs
        self._clear()

    def _clear(self) -> None:
        self.number, self.hashes = {b"": 0}, [0]
        self.held = {size: [] for size in self.sizes}

    def _numbers(self, words: list[bytes]) -> np.ndarray:
        """A number for each word; 0 is none."""
        number = self.number
        for word in dict.fromkeys(words):
            if word not in number:
                number[word] = len(number)
                self.hashes.append(xxhash.xxh3_64_intdigest(word))
        return np.fromiter(map(number.__getitem__, words), np.int32, len(words))

    def add(self, langs: list[bytes], texts: list[bytes]) -> None:
        """Gather the phrases of some texts. A phrase is a row: language, words."""
        data = b"\n".join(texts).translate(_FOLD)
        letters = np.frombuffer(data, np.uint8)
        white = (letters == 32) | (letters == 10)
        starts = np.flatnonzero(~white & np.append(True, white[:-1])[:len(white)])
        if not len(starts):
            return
        words = self._numbers(list(filter(None, data.replace(b"\n", b" ").split(b" "))))
        begins = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
        lang = self._numbers(langs)[np.searchsorted(begins, starts, "right") - 1]
        piece = np.cumsum(letters == 10)[starts]
        together = np.append(piece[1:] == piece[:-1], False)
        if self.pairs is None:
            at = np.flatnonzero(together)
            self.held[1].append(np.column_stack([lang, words]))
            self.held[2].append(np.column_stack([lang[at], words[at], words[at + 1]]))
            return
        following = np.append(words[1:], 0)
        hashes = np.array(self.hashes, np.uint64)
        bits = pair_bits(hashes[lang], hashes[words], hashes[following])
        good = together & (self.pairs[bits >> 6] >> (bits & 63).astype(np.uint64) & np.uint64(1) > 0)
        for size in self.sizes:
            n = len(words) - size + 1
            if n > 0:
                at = np.flatnonzero(np.logical_and.reduce([good[i:i + n] for i in range(size - 1)]))
                self.held[size].append(np.column_stack([lang[at], *(words[at + i] for i in range(size))]))

    def full(self) -> bool:
        """Whether it is time to hand the stripes on."""
        return len(self.number) > HELD_WORDS or sum(len(p) for own in self.held.values() for p in own) > HELD_PHRASES

    def take(self) -> Iterator[pa.RecordBatch]:
        """The stripes of everything gathered, which is then forgotten."""
        names = pa.array(self.number, pa.binary()).cast(pa.string())
        part = (np.array(self.hashes, np.uint64) % np.uint64(PARTS)).astype(np.int32)
        for size, held in self.held.items():
            phrases = np.concatenate([np.empty((0, size + 1), np.int32), *held])
            keys = [*phrases.T[:-1], part[phrases[:, -1]], phrases[:, -1]]
            order = np.lexsort(keys[::-1])
            keys = [key[order] for key in keys]
            entry = self._changes(keys)
            count = np.diff(np.append(entry, len(order)))
            keys = [key[entry] for key in keys]
            stripe = self._changes(keys[:-1])
            following = pa.MapArray.from_arrays(pa.array(np.append(stripe, len(entry)).astype(np.int32)),
                                                names.take(pa.array(keys[-1])), pa.array(count, pa.int64()))
            lang, *prefix = [names.take(pa.array(key[stripe])) for key in keys[:-2]]
            prefix = pc.binary_join_element_wise(*prefix, " ") if prefix else pa.array([""] * len(stripe), pa.string())
            yield pa.RecordBatch.from_arrays([lang, prefix, pa.array(keys[-2][stripe]), following], _NAMES)
            if size == 1:  # all words of each language, as the count of no words
                total = np.bincount(phrases[:, 0])
                own = np.flatnonzero(total)
                none = pa.array([""] * len(own), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(own)), none, pa.array(np.zeros(len(own), np.int32)), pa.MapArray.from_arrays(
                        pa.array(np.arange(len(own) + 1), pa.int32()), none, pa.array(total[own], pa.int64()))], _NAMES)
        self._clear()

    @staticmethod
    def _changes(keys: list[np.ndarray]) -> np.ndarray:
        """The first row of each run of rows that are equal in all keys."""
        new = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
        return np.flatnonzero(np.append(True, new)[:len(keys[0])])


def _merged(docs: DataFrame, sizes: tuple[int, ...], least: int, pairs: np.ndarray | None = None) -> DataFrame:
    """How often each ``word`` follows each ``prefix``, where that is at least ``least`` times: ``n``."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes = Stripes(sizes, pairs)
        for batch in batches:
            langs, at = [x.encode() for x in batch.column(0).to_pylist()], 0
            for texts in text_slices(batch.column(1)):
                stripes.add(langs[at:at + len(texts)], texts)
                at += len(texts)
                if stripes.full():
                    yield from stripes.take()
        yield from stripes.take()

    key = ["lang", "prefix", "part"]
    path = scratch_path(docs.sparkSession, "phrase-stripes")
    # Stripes meet by key, so that their elements add up without another shuffle.
    (docs.mapInArrow(gather, STRIPE).repartition(*key).select(*key, F.explode("following").alias("word", "n"))
     .groupBy(*key, "word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least).drop("part").write.parquet(path))
    return docs.sparkSession.read.parquet(path)


def _frequent_pairs(stripes: DataFrame) -> np.ndarray:
    """The bit table of the pairs in merged stripes; its size is fixed."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [np.array([xxhash.xxh3_64_intdigest(v) for v in c.to_pylist()], np.uint64) for c in batch.columns]
            bits = pair_bits(*hashes)
            yield pa.RecordBatch.from_arrays([pa.array(bits >> 6), pa.array(np.left_shift(1, bits & 63))], ["at", "bit"])

    pairs = stripes.filter("prefix != ''").select("lang", "prefix", "word")
    found = (pairs.mapInArrow(places, "at long, bit long").groupBy("at").agg(F.bit_or("bit").alias("bits"))
             .toArrow())
    table = np.zeros(PAIR_BITS // 64, np.uint64)
    table[found.column("at").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return table


def phrase_counts(docs: DataFrame, least: int, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Phrases that occur at least ``least`` times in their language.

    Columns: ``lang``, ``phrase`` (one to four words, joined by spaces), ``size`` and
    ``count``. The phrase of size 0 counts all words of the language.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text_col))
    short = _merged(texts, (1, 2), least)
    longer = _merged(texts, tuple(range(3, MAX_WORDS + 1)), least, _frequent_pairs(short))
    phrase = F.when(F.col("prefix") == "", F.col("word")).otherwise(F.concat_ws(" ", "prefix", "word"))
    return (short.unionByName(longer).select("lang", phrase.alias("phrase"), F.col("n").alias("count"))
            .withColumn("size", F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, subsumed: int = 80, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to four words per language whose words belong together most.

    Columns: ``lang``, ``rank`` from 1, ``phrase``, its count ``a``, the counts ``l`` and ``r``
    of the two parts at its weakest place, the language's number of words ``n``, and
    ``score``: two million times a / (l + r), rounded down, for the place where it is lowest.
    A phrase that stands within a longer one in at least ``subsumed`` percent of its places is
    left out. Rows without a language count as ``und``; null and empty texts have no phrases.
    Words are split at spaces and tabs, phrases also end at punctuation and line breaks.
    """
    counts = phrase_counts(docs, least, text_col, lang_col)
    words = counts.filter("size = 0").select("lang", F.col("count").alias("n"))
    several = counts.filter("size > 1").withColumnRenamed("count", "a")

    # A phrase two words longer is never more frequent than the one between, so one word more is enough.
    ends = F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))
    around = (several.filter("size > 2").select("lang", F.explode(ends).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("around")))
    kept = (several.join(around, ["lang", "phrase"], "left")
            .filter(F.col("around").isNull() | (100 * F.col("around") < subsumed * F.col("a"))))

    cuts = kept.select("lang", "phrase", "a", "size", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    for side, part in (("l", "substring_index(phrase, ' ', k)"), ("r", "substring_index(phrase, ' ', k - size)")):
        own = counts.select("lang", F.col("phrase").alias(f"_{side}"), F.col("count").alias(side))
        cuts = cuts.withColumn(f"_{side}", F.expr(part)).join(own, ["lang", f"_{side}"])
    score = F.expr("cast(a as decimal(19, 0)) * 2000000 div (l + r)")
    weakest = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
               .agg(F.min(F.struct("score", "k", "l", "r")).alias("_cut")).select("lang", "phrase", "a", "_cut.*"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (weakest.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
            .join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
