"""Find benchmark passages in documents by multi-pattern search.

Benchmark items become windows of consecutive words; any occurrence of a window in
a document marks the words inside it. The search is Wu and Manber's: a table tells
for the last few bytes under the search window how far it can move without missing a
pattern; where it cannot move, the patterns that end in these bytes are compared
with the text. Many positions of a batch advance together in numpy.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgrid.llm.batches import mix, text_struct
from riskgrid.session import scratch_path

WINDOW_WORDS = 10
# Benchmark text that one search holds; a larger benchmark is searched block by block.
BLOCK_BYTES = 4_000_000

# A-Z become a-z; ASCII other than letters and digits separates words; other bytes are word characters.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_CURSORS = 4096
HITS = "n_words long, runs array<struct<start int, end int>>, items array<string>"


def fold(text: bytes) -> tuple[bytes, int]:
    """The text's lower-case words, each with a space on both sides, and their number."""
    words = text.translate(_FOLD).split()
    return b" " + b" ".join(words) + b" ", len(words)


def item_windows(text: bytes, size: int = WINDOW_WORDS) -> set[bytes]:
    """Every run of ``size`` words; a shorter text that has words is one window."""
    words = text.translate(_FOLD).split()
    if not words:
        return set()
    return {b" " + b" ".join(words[i:i + size]) + b" " for i in range(max(1, len(words) - size + 1))}


class PatternSearch:
    """Shift and bucket tables for patterns of similar length."""

    def __init__(self, patterns: list[bytes]):
        self.patterns = sorted(patterns)
        self.length = min(map(len, patterns))
        self.block = min(8, max(2, self.length // 2))
        heads = np.frombuffer(b"".join(p[:self.length] for p in self.patterns), np.uint8).reshape(-1, self.length)
        self.bits = int(np.clip(np.ceil(np.log2(heads.size)) + 3, 12, 24))
        self.shift = np.full(1 << self.bits, self.length - self.block + 1, np.int32)
        for end in range(self.block, self.length + 1):
            np.minimum.at(self.shift, self._slot(self._value(heads[:, end - self.block:end])), self.length - end)
        self.buckets = defaultdict(list)
        for i, key in enumerate(self._key(self._value(heads[:, :self.block]),
                                          self._value(heads[:, -self.block:])).tolist()):
            self.buckets[key].append(i)
        self.keys = np.array(sorted(self.buckets), np.uint64)

    def _value(self, letters: np.ndarray) -> np.ndarray:
        out = np.zeros(len(letters), np.uint64)
        for i in range(self.block):
            out = (out << np.uint64(8)) | letters[:, i]
        return out

    def _at(self, text: np.ndarray, begin: np.ndarray) -> np.ndarray:
        return self._value(text[begin[:, None] + np.arange(self.block)])

    def _slot(self, value: np.ndarray) -> np.ndarray:
        return (value * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)

    @staticmethod
    def _key(first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return mix(first * np.uint64(0x9E3779B97F4A7C15) + last)

    def find(self, data: bytes) -> Iterator[tuple[int, int]]:
        """(position, number of the pattern) of every occurrence in ``data``."""
        text = np.frombuffer(data, np.uint8)
        edges = np.unique(np.linspace(self.length, len(text) + 1, _CURSORS + 1).astype(np.int64))
        at, stop, stuck = edges[:-1], edges[1:], []
        if len(text) < self.length:
            return
        while len(at):
            step = self.shift[self._slot(self._at(text, at - self.block))]
            stuck.append(at[step == 0])
            at = at + np.maximum(step, 1)
            live = at < stop
            at, stop = at[live], stop[live]
        begin = np.concatenate(stuck) - self.length
        key = self._key(self._at(text, begin), self._at(text, begin + self.length - self.block))
        slot = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        known = self.keys[slot] == key
        for position, bucket in zip(begin[known].tolist(), key[known].tolist()):
            for i in self.buckets[bucket]:
                if data.startswith(self.patterns[i], position):
                    yield position, i


class WindowSearch:
    """Searches texts for the word windows of benchmark items."""

    def __init__(self, items: list[tuple[str | None, bytes]], size: int = WINDOW_WORDS):
        owners = defaultdict(set)
        for name, text in items:
            for window in item_windows(text, size):
                owners[window].update([name] if name is not None else [])
        by_length = defaultdict(list)
        for window in owners:
            by_length[min(len(window).bit_length(), 6)].append(window)
        self.searches = [PatternSearch(p) for p in by_length.values()]
        self.owners = [[sorted(owners[p]) for p in s.patterns] for s in self.searches]

    def hits(self, texts: list[bytes]) -> list[dict]:
        """For each text its words, the runs [start, end) of words inside windows, and the items found."""
        folded = [fold(t) for t in texts]
        begins = np.cumsum([0, *(len(f) for f, _ in folded)])
        data = b"".join(f for f, _ in folded)
        found = defaultdict(list)
        for search, owners in zip(self.searches, self.owners):
            for position, i in search.find(data):
                text = int(np.searchsorted(begins, position, "right")) - 1
                found[text].append((position - int(begins[text]), search.patterns[i], owners[i]))
        out = [{"n_words": n, "runs": [], "items": []} for _, n in folded]
        for text, occurrences in found.items():
            spaces = np.flatnonzero(np.frombuffer(folded[text][0], np.uint8) == 32)
            runs = []
            for position, window, _ in sorted(occurrences, key=lambda o: o[0]):
                start = int(np.searchsorted(spaces, position))
                end = start + window.count(b" ") - 1
                if runs and start <= runs[-1]["end"]:
                    runs[-1]["end"] = max(end, runs[-1]["end"])
                else:
                    runs.append({"start": start, "end": end})
            out[text] |= {"runs": runs, "items": sorted({name for *_, names in occurrences for name in names})}
        return out


def _hits_column(search: WindowSearch, text: Column) -> Column:
    def measure(texts: list[bytes]) -> dict[str, list]:
        hits = search.hits(texts)
        return {name: [hit[name] for hit in hits] for name in ("n_words", "runs", "items")}

    return text_struct(measure, HITS)(text)


def _blocks(items: DataFrame, limit: int) -> Iterator[list[tuple[str | None, bytes]]]:
    """The items in blocks of at most ``limit`` bytes of text, one block on the driver at a time."""
    block, size = [], 0
    for name, text in items.toLocalIterator():
        data = (text or "").encode()
        if block and size + len(data) > limit:
            yield block
            block, size = [], 0
        block.append((name, data))
        size += len(data)
    yield block


def benchmark_hits(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id",
                   item_text: str = "text", out: str = "hits", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a struct column ``out``: number of words, runs of words inside benchmark windows, items found.

    A null text has no words. Items without words match nothing; items without an id
    mark words but are not listed. A benchmark beyond ``block_bytes`` is searched in
    blocks: each block's findings are written once per distinct text, then merged.
    """
    spark = docs.sparkSession
    blocks = _blocks(items.select(F.col(item_id).cast("string"), F.col(item_text)), block_bytes)
    block, following = next(blocks), next(blocks, None)
    if following is None:
        return docs.withColumn(out, _hits_column(WindowSearch(block), F.col(text_col)))
    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)
    found = None
    while block is not None:
        path = scratch_path(spark, "benchmark-hits")
        (docs.select(digest.alias("_digest"), _hits_column(WindowSearch(block), F.col(text_col)).alias("_hit"))
         .filter(F.size("_hit.runs") > 0).write.parquet(path))
        part = spark.read.parquet(path)
        found = part if found is None else found.unionByName(part)
        block, following = following, next(blocks, None)
    words = _hits_column(WindowSearch([]), F.col(text_col))
    merged = found.dropDuplicates().groupBy("_digest").agg(
        F.array_sort(F.flatten(F.collect_list("_hit.runs"))).alias("_runs"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_hit.items")))).alias("_items"))
    joined = docs.withColumn("_digest", digest).withColumn(out, words).join(merged, "_digest", "left")
    return joined.withColumn(out, F.struct(
        F.col(out)["n_words"].alias("n_words"), F.coalesce(_union("_runs"), F.col(out)["runs"]).alias("runs"),
        F.coalesce("_items", F.col(out)["items"]).alias("items"))).select(*dict.fromkeys([*docs.columns, out]))


def _union(runs: str) -> Column:
    """Sorted runs with those that touch or overlap made one."""
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add(done, run):
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], run["end"]).alias("end"))
        return (F.when(F.size(done) == 0, F.array(run))
                .when(run["start"] <= last["end"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)))
                .otherwise(F.concat(done, F.array(run))))

    return F.when(F.col(runs).isNotNull(), F.aggregate(runs, none, add))
