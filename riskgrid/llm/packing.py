"""Pack documents into training sequences of a fixed length with little padding.

Documents are cut into full sequences and a rest. The rests are packed as a
cutting-stock problem over the histogram of their lengths: a linear program chooses
how often to use each pattern of lengths, and a knapsack over its prices finds the
next pattern worth adding. Whole numbers of patterns are then dealt to the pieces,
which are ranked within their length.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskgrid.llm.batches import text_struct
from riskgrid.llm.tokens import Encoder, read_file
from riskgrid.session import scratch_path

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
# Lengths are rounded up to multiples of this for the patterns.
UNIT = 8
# Pieces of one length that are ranked together.
RANK_GROUP = 100_000

PIECES = "doc_tokens long, pieces array<struct<start long, length long, ids_crc32 long>>"


def _best_pattern(value: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits, by dynamic programming over the capacity."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(sizes[0]), capacity + 1):
        fits = int(np.searchsorted(sizes, room, "right"))
        gain = best[room - sizes[:fits]] + value[:fits]
        i = int(np.argmax(gain))
        if gain[i] > best[room - 1]:
            best[room], last[room] = gain[i], i
        else:
            best[room] = best[room - 1]
    pattern, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if last[room] < 0 or best[room] == best[room - 1]:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= int(sizes[last[room]])
    return float(best[capacity]), pattern


def _largest_first(left: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The pattern that takes as many of the largest remaining sizes as fit, then of the next."""
    room, pattern = capacity, np.zeros(len(sizes), np.int64)
    for i in np.flatnonzero(left)[::-1]:
        pattern[i] = min(np.ceil(left[i]), room // sizes[i])
        room -= int(pattern[i] * sizes[i])
    return pattern


def _first_basis(need: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Largest-first patterns, each used until a size is gone: one column per size, and never singular."""
    left, columns = need.copy(), []
    while left.any():
        pattern = _largest_first(left, sizes, capacity)
        some = np.flatnonzero(pattern)
        ratio = left[some] / pattern[some]
        left[some] -= ratio.min() * pattern[some]
        gone = some[ratio <= ratio.min() * (1 + 1e-9)]
        left[gone] = 0
        columns.append(pattern)
        columns += [np.where(np.arange(len(sizes)) == i, capacity // sizes, 0) for i in gone[1:]]
    return np.array(columns, float).T


def _inverse(matrix: np.ndarray) -> np.ndarray:
    """Inverse by elimination, in plain array operations: the matrix is small, and a linear-algebra
    library that starts threads of its own can stall where Spark keeps every core busy."""
    n = len(matrix)
    work = np.hstack([matrix, np.eye(n)])
    for i in range(n):
        pivot = i + int(np.argmax(np.abs(work[i:, i])))
        work[[i, pivot]] = work[[pivot, i]]
        work[i] /= work[i, i]
        rows = np.flatnonzero(work[:, i])
        rows = rows[rows != i]
        work[rows] -= work[rows, i, None] * work[i]
    return work[:, n:]


def cutting_patterns(demand: dict[int, int], capacity: int, rounds: int = 1000,
                     gap: float = 0.001) -> list[tuple[dict[int, int], int]]:
    """Patterns ({size: pieces}, times) that hold exactly ``demand`` pieces of each size.

    The linear program is solved by the revised simplex method with column generation,
    from a largest-first start. Prices are drawn towards each size's share of the
    capacity, which keeps them from swinging. It ends within ``gap`` of the bound that
    the total size gives, or when no pattern helps. Its numbers are rounded down, and
    the pieces left over, fewer than a few per pattern, are packed largest first.
    """
    sizes = np.array(sorted(s for s, n in demand.items() if n), np.int64)
    need = np.array([demand[int(s)] for s in sizes], float)
    if not len(sizes):
        return []
    basis = _first_basis(need, sizes, capacity)
    inverse, centre = _inverse(basis), sizes / capacity
    for step in range(rounds):
        if step % 200 == 199:
            inverse = _inverse(basis)
        price, used = inverse.sum(0), (inverse * need).sum(1)
        if used.sum() <= (1 + gap) * (centre * need).sum():
            break
        for pull in (0.8, 0.4, 0.0):
            _, pattern = _best_pattern(np.maximum(pull * centre + (1 - pull) * price, 0), sizes, capacity)
            if (price * pattern).sum() > 1 + 1e-6:
                break
        else:
            break
        change = (inverse * pattern).sum(1)
        ratio = np.where(change > 1e-9, np.maximum(used, 0) / np.where(change > 1e-9, change, 1), np.inf)
        out = int(np.argmin(ratio))
        basis[:, out] = pattern
        row = inverse[out] / change[out]
        inverse -= change[:, None] * row
        inverse[out] = row
    times = np.floor(np.maximum((_inverse(basis) * need).sum(1), 0) + 1e-6).astype(np.int64)
    left = need.astype(np.int64)
    plan = []
    for column, n in sorted(zip(basis.T.astype(np.int64).tolist(), times.tolist()), key=lambda x: -x[1]):
        column = np.array(column)
        some = column > 0
        n = min(n, int((left[some] // column[some]).min()))
        if n:
            left -= n * column
            plan.append((column, n))
    while left.any():
        column = _largest_first(left, sizes, capacity)
        some = column > 0
        n = int((left[some] // column[some]).min())
        left -= n * column
        plan.append((column, n))
    return [({int(s): int(k) for s, k in zip(sizes, column) if k}, int(n)) for column, n in plan]


def cut_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
               length: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN) -> DataFrame:
    """One row per piece: id, ``start``, ``length``, ``ids_crc32`` and the document's ``doc_tokens``."""
    content = read_file(docs.sparkSession, tokenizer)
    ready: list[Encoder] = []

    def measure(texts: list[bytes]) -> dict[str, list]:
        if not ready:
            ready.append(Encoder(content))
        out = {"doc_tokens": [], "pieces": []}
        for text in texts:
            ids = np.append(ready[0].encode(text) if text else np.empty(0, np.int64), end_token).astype("<u4")
            out["doc_tokens"].append(len(ids))
            out["pieces"].append([{"start": i, "length": len(ids[i:i + length]),
                                   "ids_crc32": zlib.crc32(ids[i:i + length].tobytes())}
                                  for i in range(0, len(ids), length)])
        return out

    cut = docs.select(F.col(id_col), text_struct(measure, PIECES)(F.col(text_col)).alias("_cut"))
    return (cut.select(id_col, "_cut.doc_tokens", F.explode("_cut.pieces").alias("_piece"))
            .select(id_col, "_piece.*", "doc_tokens"))


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
         length: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN, unit: int = UNIT) -> DataFrame:
    """Place every token of every document, and an end token after each, in a sequence.

    Returns one row per piece: id, ``start`` in its document, ``length``, ``ids_crc32``
    (of its ids as little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id`` and
    ``offset``, its place in the sequence. A null or empty text is its end token alone.
    Rows with equal ids are separate documents. An empty table gives no rows.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "pieces")
    size = F.ceil(F.col("length") / unit).cast("int")
    cut_pieces(docs, tokenizer, id_col, text_col, length, end_token).withColumn("_size", size).write.parquet(path)
    pieces = spark.read.parquet(path)
    demand = {r[0]: r[1] for r in pieces.groupBy("_size").count().collect()}
    capacity = length // unit
    full = {s: n for s, n in demand.items() if s >= capacity}
    plan = [({s: 1}, n) for s, n in full.items()]
    plan += cutting_patterns({s: n for s, n in demand.items() if s < capacity}, capacity)

    slots, ranked, sequence = [], dict.fromkeys(demand, 0), 0
    for pattern, times in plan:
        for s, copies in pattern.items():
            slots.append((s, ranked[s], ranked[s] + times * copies, copies, sequence))
            ranked[s] += times * copies
        sequence += times
    # At most one row per pattern and size, so the table is small whatever the corpus.
    table = F.broadcast(spark.createDataFrame(slots, "_slot int, _from long, _to long, _copies long, _base long"))

    groups = max(1, sum(demand.values()) // RANK_GROUP)
    pieces = pieces.withColumn("_group", F.pmod(F.xxhash64(id_col, "start", "ids_crc32"), F.lit(groups)))
    before = Window.partitionBy("_size").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.groupBy("_size", "_group").agg(F.count("*").alias("_n")).select(
        "_size", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    order = Window.partitionBy("_size", "_group").orderBy(id_col, "start", "length", "ids_crc32", "doc_tokens")
    ranks = (pieces.withColumn("_rank", F.row_number().over(order) - 1).join(offsets, ["_size", "_group"])
             .withColumn("_rank", F.col("_rank") + F.col("_before")))
    placed = ranks.join(table, (F.col("_size") == F.col("_slot")) & (F.col("_rank") >= F.col("_from"))
                        & (F.col("_rank") < F.col("_to"))).withColumn(
        "sequence_id", F.col("_base") + F.floor((F.col("_rank") - F.col("_from")) / F.col("_copies")))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("_size"), "_rank").rowsBetween(
        Window.unboundedPreceding, -1)
    return placed.select(id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(inside), F.lit(0)).alias("offset"))
