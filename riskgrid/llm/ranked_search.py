"""Ranked lexical search: the best documents for each query text, with exact scores.

A document's score for a query sums, over the query's terms, the term's weight times an
impact that grows with the term's occurrences and shrinks with the document's length.
Documents are searched shard by shard with the no-random-access method: every term has a
list of its documents, sorted by impact, which is read from the top only. What was read
gives each document a lower bound of its score; the impacts still to come give an upper
bound. Reading goes on until the best documents, their ties and their final scores are
certain. A document lies in one shard whole, so the best of all shards are the result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskgrid.llm.batches import text_struct
from riskgrid.session import scratch_path

# Query text searched in one pass over the documents.
BLOCK_BYTES = 4_000_000
# Postings of one shard, and the most cells of its table of documents and terms read.
SHARD_POSTINGS = 2_000_000
SHARD_CELLS = 50_000_000
# Postings read from each list at first; later reads are longer.
FIRST_READ = 256

_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))

# Stands for a missing document id between the steps.
_NO_ID = -2**63

POSTINGS = "n long, terms array<int>, times array<long>"


def text_terms(text: bytes) -> list[bytes]:
    """Runs of letters and digits, A to Z in lower case; every character beyond ASCII is a letter."""
    return text.translate(_FOLD).split()


def impact(times: np.ndarray, n: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What ``times`` occurrences in a document of ``n`` terms count, before the term's weight."""
    return 1_000_000_000 * times // (1000 * times + 8 * (25 + 75 * n * documents // total))


def weight(documents: int, holding: int) -> int:
    """A term's weight: larger the fewer documents hold it."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Shard:
    """Impact-sorted lists of the documents that hold each term."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, size: int):
        order = np.lexsort((-impacts, terms))
        self.docs, self.impacts, self.size = docs[order], impacts[order], size
        self.terms, first = np.unique(terms[order], return_index=True)
        self.bounds = np.append(first, len(order))

    def _lists(self, query: dict[int, int]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Documents and scores of each of the query's terms that the shard holds."""
        wanted = np.array(sorted(query))
        slot = np.searchsorted(self.terms, wanted)
        out = []
        for term, i in zip(wanted.tolist(), slot.tolist()):
            if i < len(self.terms) and self.terms[i] == term and query[term]:
                own = slice(self.bounds[i], self.bounds[i + 1])
                out.append((self.docs[own], self.impacts[own] * query[term]))
        return out

    def best(self, query: dict[int, int], k: int, floor: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Documents that can be among the ``k`` best, all ties included, with their exact scores.

        ``query`` has the weight of each term. Documents that score below ``floor`` are left out.
        """
        lists = self._lists(query)
        low = np.zeros(self.size, np.int64)
        seen = np.zeros((len(lists), self.size), bool)
        heads = np.array([scores[0] for _, scores in lists], np.int64)
        at, step = 0, FIRST_READ
        while heads.any():
            for i, (docs, scores) in enumerate(lists):
                part = docs[at:at + step]
                low[part] += scores[at:at + step]
                seen[i, part] = True
                heads[i] = scores[at + step] if at + step < len(scores) else 0
            at, step = at + step, step * 2
            least = max(floor, int(np.partition(low, -k)[-k]) if self.size >= k else 0)
            rest = heads.sum()
            if rest >= least:  # a document that was not read yet may still belong to the best
                continue
            possible = np.flatnonzero(low + rest >= least)
            open_score = heads @ ~seen[:, possible]
            if not (open_score[low[possible] + open_score >= least] > 0).any():
                break
        least = max(floor, int(np.partition(low, -k)[-k]) if self.size >= k else 0)
        found = np.flatnonzero(low >= least)
        return found, low[found]


def _blocks(items: DataFrame, limit: int) -> Iterator[dict]:
    """Term numbers by item, in blocks of at most ``limit`` bytes of text; one block is on the driver at a time."""
    block, size = {}, 0
    for item, texts in items.toLocalIterator():
        data = [text.encode() for text in texts]
        if block and size + sum(map(len, data)) > limit:
            yield block
            block, size = {}, 0
        block[item] = Counter(chain.from_iterable(map(text_terms, data)))
        size += sum(map(len, data))
    if block:
        yield block


def _postings(docs: DataFrame, id_col: str, text_col: str, wanted: list[bytes]) -> DataFrame:
    """Each document's number of terms, and how often it holds the wanted ones; written and read again."""
    number = {term: i for i, term in enumerate(wanted)}

    def count(texts: list[bytes]) -> dict:
        sizes, terms, times, ends = [], [], [], [0]
        for text in texts:
            words = text_terms(text)
            own = Counter(filter(None.__ne__, map(number.get, words)))
            sizes.append(len(words))
            terms.append(own.keys())
            times.append(own.values())
            ends.append(ends[-1] + len(own))
        ends = pa.array(ends, pa.int32())
        return {"n": sizes, "terms": pa.ListArray.from_arrays(ends, pa.array(chain.from_iterable(terms), pa.int32())),
                "times": pa.ListArray.from_arrays(ends, pa.array(chain.from_iterable(times), pa.int64()))}

    path = scratch_path(docs.sparkSession, "search-postings")
    (docs.select(F.coalesce(id_col, F.lit(_NO_ID)).alias("doc"), text_struct(count, POSTINGS)(F.col(text_col)).alias("_found"))
     .select("doc", "_found.*").write.parquet(path))
    return docs.sparkSession.read.parquet(path)


def _search(postings: DataFrame, queries: list[dict[int, int]], documents: int, total: int, k: int) -> DataFrame:
    """The ``k`` best documents of each task for each query: ``query``, ``doc``, ``score``."""
    widest = max(1, *map(len, queries))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Documents, their sizes and postings, in parts that a task can hold."""
        kept, size = [], 0
        for batch in batches:
            at = 0
            ends = np.asarray(batch.column("terms").offsets)
            while at < batch.num_rows:
                room = min(int(np.searchsorted(ends, ends[at] + SHARD_POSTINGS - size, "right")) - 1 - at,
                           SHARD_CELLS // widest - sum(b.num_rows for b in kept))
                part = batch.slice(at, max(room, 0 if kept else 1))
                at += part.num_rows
                if part.num_rows:
                    kept.append(part)
                    size += len(part.column("terms").flatten())
                if at < batch.num_rows:
                    yield pa.Table.from_batches(kept).combine_chunks()
                    kept, size = [], 0
        if kept:
            yield pa.Table.from_batches(kept).combine_chunks()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[] for _ in queries]
        for part in shards(batches):
            terms, ids = part.column("terms").combine_chunks(), part.column("doc").to_numpy()
            held = np.diff(terms.offsets)
            docs = np.repeat(np.arange(part.num_rows), held)
            times = part.column("times").combine_chunks().flatten().to_numpy()
            n = part.column("n").to_numpy()[docs]
            shard = Shard(terms.flatten().to_numpy(), docs, impact(times, n, documents, total), part.num_rows)
            for i, query in enumerate(queries):
                found, scores = shard.best(query, k, -best[i][-1][0] if len(best[i]) == k else 1)
                best[i] = sorted([*best[i], *zip((-scores).tolist(), ids[found].tolist())])[:k]
        rows = [(i, doc, -score) for i, own in enumerate(best) for score, doc in own]
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], kind) for c, kind in enumerate(
            (pa.int32(), pa.int64(), pa.int64()))], ["query", "doc", "score"])

    return postings.filter("n > 0").mapInArrow(search, "query int, doc long, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_id: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` documents that score highest for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Document ids are whole numbers; equal scores are ranked by them. Only scores above 0
    count, so an item may have fewer documents, or none if its text is null or has no
    terms. Rows that share an item id are one item with the terms of all their distinct
    texts. Every row of ``docs`` is ranked, repeated ones and those without an id (ranked
    first among equals) too. Items beyond ``block_bytes`` of text take a further pass each.
    """
    spark = docs.sparkSession
    kind = items.schema[item_id].dataType.simpleString()
    result = None
    texts = items.groupBy(item_id).agg(F.collect_set(item_text))
    for block in _blocks(texts, block_bytes):
        wanted = sorted(set(chain.from_iterable(block.values())))
        number = {term: i for i, term in enumerate(wanted)}
        postings = _postings(docs, id_col, text_col, wanted)
        documents, total = postings.filter("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        holding = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        queries = [{number[t]: n * weight(documents, holding.get(number[t], 0)) for t, n in own.items()}
                   for own in block.values()]
        names = spark.createDataFrame([(i, item) for i, item in enumerate(block)], f"query int, {item_id} {kind}")
        found = _search(postings, queries, documents, total, k).join(F.broadcast(names), "query")
        result = found if result is None else result.unionByName(found)
    order = Window.partitionBy(item_id).orderBy(F.desc("score"), "doc")
    if result is None:
        return spark.createDataFrame([], f"{item_id} {kind}, rank int, {id_col} long, score long")
    return (result.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select(item_id, "rank", F.nullif("doc", F.lit(_NO_ID)).alias(id_col), "score"))
