"""Near duplicates by SimHash, found through one-wildcard segment variants.

Two fingerprints that differ in at most d bits, cut into d // 2 + 1 segments, have a
segment in which they differ by at most one bit. Leaving out that bit makes the
segments equal. Every fingerprint is therefore indexed by each of its segments with
each bit left out once (64 keys in all), an equality join on these keys finds every
candidate, and the number of differing bits decides.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskgrid.llm.batches import text_struct
from riskgrid.operators.components import components
from riskgrid.session import scratch_path

SHINGLE_WORDS = 4
MAX_BITS = 4
_SEED = 42
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def simhash(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """The text's 64-bit fingerprint: a bit is set when over half the shingle hashes have it set.

    Shingles are runs of ``shingle`` lower-cased words, repeats included; a shorter text
    is one shingle, and a text without words has fingerprint zero.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:len(words) - shingle].tolist()] if len(words) > shingle else [0]
    stops = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    hashes = np.array([digest(joined[i:j], _SEED) for i, j in zip(starts, stops)], "<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """The texts' fingerprints as signed 64-bit numbers."""
    schema = T.StructType([T.StructField("fingerprint", T.LongType())])
    return text_struct(lambda texts: {"fingerprint": np.array(
        [simhash(t, shingle) for t in texts], np.uint64).view(np.int64)}, schema)(text)["fingerprint"]


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """First bit and width of each segment."""
    n = max_bits // 2 + 1
    edges = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _mask(first: int, width: int) -> int:
    value = ((1 << width) - 1) << first
    return value - (1 << 64) if value >> 63 else value


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, column: str = "fingerprint") -> DataFrame:
    """Pairs (``a`` < ``b``) of distinct fingerprints that differ in 1 to ``max_bits`` bits, each once.

    A pair that shares several keys is taken at the first: that of the first segment
    with at most one differing bit, and where the segment is equal, its first bit.

    The index has 64 rows per fingerprint, but Spark estimates an exploded table at the
    size of its input and would broadcast it whole, so the join is told to shuffle.
    """
    segments = _segments(max_bits)
    choice = None
    for first, width in reversed(segments):
        mask = F.lit(_mask(first, width))
        choice = F.when(F.col("bit") >= first, mask) if choice is None else choice.when(F.col("bit") >= first, mask)
    wildcard = F.expr("shiftleft(1L, bit)")
    index = (prints.select(F.col(column).alias("a")).filter(F.col(column).isNotNull()).distinct()
             .select("a", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit"))
             .select("a", "bit", F.col("a").bitwiseAND(choice).bitwiseAND(F.bitwise_not(wildcard)).alias("part")))
    other = index.select(F.col("a").alias("b"), F.col("bit").alias("bit_b"), F.col("part").alias("part_b"))
    differ = F.col("a").bitwiseXOR(F.col("b"))
    first_key, earlier = F.lit(False), F.lit(True)
    for first, width in segments:
        part = differ.bitwiseAND(F.lit(_mask(first, width)))
        here = (F.col("bit") >= first) & (F.col("bit") < first + width)
        first_key = first_key | (here & earlier & ((part != 0) | (F.col("bit") == first)))
        earlier = earlier & (F.bit_count(part) > 1)
    return index.join(other.hint("merge"), (F.col("part") == F.col("part_b")) & (F.col("bit") == F.col("bit_b"))
                      & (F.col("a") < F.col("b")) & (F.bit_count(differ) <= max_bits) & first_key).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per input row: id, ``fingerprint`` and ``component``, the smallest id reachable over links.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits.
    Copies share a fingerprint and meet as one node, so a group of copies adds no links.
    Null and empty texts have fingerprint zero and are linked like any other. Rows with
    a null id keep it and take part with their fingerprint.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "fingerprints")
    docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("fingerprint")).write.parquet(path)
    prints = spark.read.parquet(path)
    nodes = prints.groupBy("fingerprint").agg(F.min("id").alias("lowest"))
    groups = components(fingerprint_links(nodes, max_bits))
    # The smallest id of a component, over the fingerprints in it.
    grouped = nodes.join(groups, nodes["fingerprint"] == groups["node"]).select("fingerprint", "component", "lowest")
    smallest = grouped.groupBy("component").agg(F.min("lowest").alias("smallest"))
    linked = grouped.join(smallest, "component").select(F.col("fingerprint").alias("_print"), "smallest")
    found = nodes.join(linked, F.col("fingerprint") == F.col("_print"), "left").select(
        F.col("fingerprint").alias("_node"), F.coalesce("smallest", "lowest").alias("component"))
    return prints.join(found, F.col("fingerprint") == F.col("_node"), "left").select(
        F.col("id").alias(id_col), "fingerprint", "component")
