"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from riskgrid.llm import queries, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return TERM.findall(folded)


def ranked_by_hand(docs, items, k=10):
    """(item, rank, document, score) by scoring all pairs; ``docs`` and ``items`` are lists of id and text."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    total = sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, own in counts:
            m = 25 + 75 * sum(own.values()) * len(counts) // total
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holding[t] + 1)))
                        * (1_000_000_000 * own[t] // (1000 * own[t] + 8 * m)) for t in terms(text))
            if score:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_all_items_of_a_folder(spark, small_dir):
    read = {name: [tuple(r)[:2] for r in spark.read.parquet(f"{small_dir}/{name}.parquet").collect()]
            for name in ("documents", "benchmark")}
    found = queries.benchmark_neighbours(spark, small_dir).collect()
    assert sorted(map(tuple, found)) == ranked_by_hand(read["documents"], read["benchmark"])


@pytest.mark.parametrize("shard, block", [(7, 10), (10**6, 10**6)])
def test_ties_repeated_rows_and_odd_texts(spark, table, monkeypatch, shard, block):
    monkeypatch.setattr(ranked_search, "SHARD_POSTINGS", shard)
    rng = random.Random(7)
    texts = [" ".join(rng.choice("ab cd Éa ef-gh x1 ij".split()) for _ in range(rng.randrange(9))) for _ in range(120)]
    texts += [None, "", "-- !", "ab " * 20_000, *texts[:15]]
    ids = [*range(135), *range(135, 139)][:len(texts)]
    items = [(1, "AB cd cd"), (2, None), (3, "éa unknown"), (4, "Éa X1 ij ab"), (4, "Éa X1 ij ab"), (5, "??")]
    found = ranked_search.best_documents(table(texts, ids), spark.createDataFrame(items, "item_id long, text string"),
                                         k=7, block_bytes=block)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    want = ranked_by_hand(list(zip(ids, texts)), sorted(set(items), key=str), 7)
    assert sorted(map(tuple, found.collect())) == want


def test_no_documents_and_no_items(spark, table):
    items = spark.createDataFrame([(1, "ab")], "item_id long, text string")
    assert ranked_search.best_documents(table([]), items).count() == 0
    assert ranked_search.best_documents(table(["ab"]), items.limit(0)).count() == 0


def test_reading_stops_before_the_end_of_long_lists():
    """One document far above the others is certain after the first reads."""
    size = 20_000
    reads = []

    class Counted(np.ndarray):
        def __getitem__(self, key):
            if isinstance(key, slice):
                reads.append(key)
            return super().__getitem__(key)

    impacts = np.ones(2 * size, np.int64)
    impacts[[5, size + 5]] = 1000
    shard = ranked_search.Shard(np.repeat([0, 1], size), np.tile(np.arange(size), 2), impacts, size)
    shard.docs = shard.docs.view(Counted)
    found, scores = shard.best({0: 1, 1: 1}, 1)
    assert (found.tolist(), scores.tolist()) == ([5], [2000])
    assert max(r.stop for r in reads if r.start is not None and r.stop - r.start < size) <= 2 * ranked_search.FIRST_READ
