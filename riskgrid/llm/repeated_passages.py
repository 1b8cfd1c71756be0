"""Remove passages that an earlier document already has, exactly and across the whole corpus.

A passage is any string of at least ``length`` bytes. Equal strings of that length share
their anchor: the smallest hash of the ``_KMER``-byte strings inside. Documents are
dealt out by anchor in two steps. The first finds anchors that occur in several
documents; the second sends only the text around those to one place. There a
Burrows-Wheeler transform of the distinct texts is searched breadth-first: intervals of
suffixes that share a prefix are extended backwards by one character at a time, which
finds where common prefixes end in order of their length, and stops at ``length``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrid.llm.batches import mix, text_slices, text_struct

LENGTH = 50
# Corpus text per group of anchors, and distinct text per transform.
PART_BYTES = 6_000_000
BLOCK_BYTES = 2_000_000
SALTS = 32  # tasks over which the copies of one text are dealt
_KMER = 16


def _eight_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes at each position as one number; ``text`` ends with eight spare bytes."""
    return np.lib.stride_tricks.as_strided(text[:8].view("<u8"), (len(text) - 8,), (1,))


def anchored_runs(texts: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: (anchor, text, start in the text, bytes covered) as arrays."""
    sizes = np.array([len(t) for t in texts], np.int64)
    total = int(sizes.sum())
    if total < length:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64))
    data = np.frombuffer(b"".join(texts) + bytes(_KMER + 8), np.uint8)
    words = _eight_bytes(data)
    hashes = mix(words[:total] * np.uint64(0x9E3779B97F4A7C15) + words[8:total + 8])
    lowest, covered, wanted = hashes, 1, length - _KMER + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        covered += step
    windows = total - length + 1
    lowest = lowest[:windows]
    owner = np.repeat(np.arange(len(texts)), sizes)
    inside = owner[:windows] == owner[length - 1:]
    edge = np.ones(windows + 1, bool)
    edge[1:-1] = (lowest[1:] != lowest[:-1]) | (owner[1:windows] != owner[:windows - 1]) | (inside[1:] != inside[:-1])
    bounds = np.flatnonzero(edge)
    starts, counts = bounds[:-1], np.diff(bounds)
    starts, counts = starts[inside[starts]], counts[inside[starts]]
    text = owner[starts]
    return lowest[starts], text, starts - (np.cumsum(sizes) - sizes)[text], counts + length - 1


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``data``, read in a circle, sorted by ``depth`` or more bytes from there, by prefix doubling."""
    key = _eight_bytes(np.resize(data, len(data) + 16))[:len(data)].byteswap()
    known = 8
    while True:
        order = np.argsort(key)
        if known >= depth:
            return order
        rank = np.empty(len(data), np.uint64)
        ordered = key[order]
        rank[order] = np.cumsum(np.append(True, ordered[1:] != ordered[:-1]))
        key = (rank << np.uint64(32)) | np.roll(rank, -known)
        known *= 2


def common_prefix_groups(data: np.ndarray, length: int, left: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The suffix order, and for each suffix in it the number of its group with ``length`` common bytes.

    Shorter common prefixes than an anchor (``_KMER`` bytes) settle nothing, so these bytes
    are compared at once, as two numbers. From there on, two neighbouring suffixes with the same first byte differ at depth d + 1 exactly if
    the suffixes one byte later lie in different intervals at depth d. The transform's
    stable order leads from each suffix to that one, so every round extends all
    intervals backwards by a byte and settles the common prefixes of the next length.

    ``left`` tells how many bytes stand between each position and a separator that
    occurs nowhere else. A suffix is followed no further than that.
    """
    order = suffix_order(data, length)
    later = np.argsort(data[order - 1], kind="stable")
    words = _eight_bytes(np.resize(data, len(data) + _KMER))
    first, second = words[order], words[order + 8]
    split = np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]))
    undecided = np.flatnonzero(~split)
    one, other = later[undecided], later[undecided - 1]
    room = np.full(len(undecided), length) if left is None else np.minimum(
        left[order[undecided]], left[order[undecided - 1]])
    for depth in range(_KMER, length):
        group = np.cumsum(split, dtype=np.int32)
        found = (group[one] != group[other]) | (room <= depth)
        split[undecided[found]] = True
        same = ~found
        undecided, one, other, room = undecided[same], one[same], other[same], room[same]
    return order, np.cumsum(split) - 1


def _covered_windows(texts: list[bytes], owner: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """(text, start, end) of the runs of bytes in windows that a text with a smaller owner also has."""
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    begins = np.cumsum(sizes) - sizes
    text = np.repeat(np.arange(len(texts)), sizes)
    left = (begins + sizes - 1)[text] - np.arange(len(text))
    # No UTF-8 text holds the separator.
    data = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8)
    order, group = common_prefix_groups(data, length, left)
    whole = left[order] >= length
    order, group = order[whole], group[whole]
    text = text[order]
    lowest = np.full(int(group.max(initial=-1)) + 1, np.iinfo(np.int64).max)
    np.minimum.at(lowest, group, owner[text])
    hit = np.sort(order[lowest[group] < owner[text]])
    if not len(hit):
        return []
    cut = np.flatnonzero(np.diff(hit) > 1)
    first, last = hit[np.append(0, cut + 1)], hit[np.append(cut, len(hit) - 1)]
    own = np.searchsorted(begins, first, "right") - 1
    return list(zip(own.tolist(), (first - begins[own]).tolist(), (last - begins[own] + length).tolist()))


def repeated_in_part(ids: np.ndarray, starts: np.ndarray, anchors: np.ndarray, texts: list[bytes],
                     length: int = LENGTH) -> Iterator[tuple[int, int, int]]:
    """(id, start, end) of the bytes of each run that stand in a passage of a document with a smaller id.

    Copies of a text are settled by their smallest id. Only distinct texts that share an
    anchor with another are searched, in blocks of whole anchors.
    """
    number = {t: i for i, t in enumerate(dict.fromkeys(texts))}
    distinct, which = list(number), np.fromiter((number[t] for t in texts), np.int64, len(texts))
    lowest = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(lowest, which, ids)
    anchor = np.zeros(len(distinct), np.uint64)
    anchor[which] = anchors
    copies = ids > lowest[which]
    sizes = np.array([len(t) for t in distinct], np.int64)
    yield from zip(ids[copies].tolist(), starts[copies].tolist(), (starts + sizes[which])[copies].tolist())

    order = np.argsort(anchor, kind="stable")
    edge = np.flatnonzero(np.append(True, anchor[order[1:]] != anchor[order[:-1]]))
    counts = np.diff(np.append(edge, len(order)))
    if len(order):  # texts of one document alone cannot repeat another's
        own = lowest[order]
        counts[np.minimum.reduceat(own, edge) == np.maximum.reduceat(own, edge)] = 0
    owners = np.flatnonzero(~copies)
    owners = owners[np.argsort(which[owners], kind="stable")]
    owned = which[owners]
    block, size = [], 0
    for begin, count in zip(edge[counts > 1].tolist(), counts[counts > 1].tolist()):
        block += order[begin:begin + count].tolist()
        size += int(sizes[order[begin:begin + count]].sum())
        if size >= BLOCK_BYTES:
            yield from _block(block, distinct, lowest, owners, owned, ids, starts, length)
            block, size = [], 0
    if block:
        yield from _block(block, distinct, lowest, owners, owned, ids, starts, length)


def _block(block, distinct, lowest, owners, owned, ids, starts, length) -> Iterator[tuple[int, int, int]]:
    for text, begin, end in _covered_windows([distinct[i] for i in block], lowest[block], length):
        low, high = np.searchsorted(owned, [block[text], block[text] + 1])
        for i in owners[low:high].tolist():
            yield int(ids[i]), int(starts[i]) + begin, int(starts[i]) + end


def _deal(part: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per part, each column's values packed and compressed."""
    order = np.argsort(part, kind="stable")
    bounds = np.flatnonzero(np.append(True, part[order[1:]] != part[order[:-1]])) if len(part) else order
    press = zstandard.ZstdCompressor(level=3).compress
    names = list(columns)
    packed = [[press(b"".join(c[g].tolist()) if c.dtype == object else c[g].tobytes())
               for g in np.split(order, bounds[1:])] if len(part) else [] for c in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(part[order[bounds]], pa.int64()),
                                       *[pa.array(p, pa.binary()) for p in packed]], ["part", *names])


def _unpack(table: pa.Table, name: str, kind: str | None = None):
    data = b"".join(zstandard.decompress(v) for v in table.column(name).to_pylist())
    return data if kind is None else np.frombuffer(data, kind)


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   length: int = LENGTH) -> DataFrame:
    """(``id``, ``start``, ``end``): bytes inside a string of ``length`` bytes that a smaller id also has.

    Spans of a document may touch or overlap. Rows without an id or text have none and count for none.
    """
    known = docs.filter(F.col(id_col).isNotNull() & (F.octet_length(text_col) >= length)).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    n_parts = int((known.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // PART_BYTES) + 1

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at = batch.column(0).to_numpy(), 0
            for texts in text_slices(batch.column(1)):
                anchor, text, _, _ = anchored_runs(texts, length)
                order = np.lexsort((text, anchor))
                anchor, text = anchor[order], text[order]
                new = np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))[:len(anchor)]
                yield _deal((anchor[new] % np.uint64(n_parts)).astype(np.int64),
                            {"anchors": anchor[new] >> np.uint64(24), "ids": ids[at + text[new]]})
                at += len(texts)

    def shared(table: pa.Table) -> pa.Table:
        anchor, ids = _unpack(table, "anchors", "<u8"), _unpack(table, "ids", "<i8")
        order = np.argsort(anchor, kind="stable")
        anchor, ids = anchor[order], ids[order]
        edge = np.append(True, anchor[1:] != anchor[:-1])
        group, first = np.cumsum(edge) - 1, np.flatnonzero(edge)
        several = (np.minimum.reduceat(ids, first) < np.maximum.reduceat(ids, first))[group]
        return pa.table({"id": ids[several], "anchor": anchor[several].astype(np.int64)})

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, wanted, at = batch.column(0).to_numpy(), batch.column(2).to_pylist(), 0
            for texts in text_slices(pa.array([zstandard.decompress(t) for t in batch.column(1).to_pylist()],
                                              pa.large_binary())):
                anchor, text, start, size = anchored_runs(texts, length)
                short = (anchor >> np.uint64(24)).astype(np.int64)
                bounds = np.searchsorted(text, np.arange(len(texts) + 1))
                keep = np.zeros(len(anchor), bool)
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    keep[a:b] = np.isin(short[a:b], wanted[at + i])
                anchor, text, start, size = anchor[keep], text[keep], start[keep], size[keep]
                own = np.empty(len(anchor), object)
                own[:] = [texts[t][a:a + n] for t, a, n in zip(text.tolist(), start.tolist(), size.tolist())]
                yield _deal((anchor % np.uint64(n_parts)).astype(np.int64),
                            {"anchors": anchor, "ids": ids[at + text], "starts": start, "sizes": size, "texts": own})
                at += len(texts)

    def repeated(table: pa.Table) -> pa.Table:
        anchor, ids, starts, sizes = (_unpack(table, n, k) for n, k in
                                      (("anchors", "<u8"), ("ids", "<i8"), ("starts", "<i8"), ("sizes", "<i8")))
        data, ends = _unpack(table, "texts"), np.cumsum(sizes)
        texts = [data[a:b] for a, b in zip((ends - sizes).tolist(), ends.tolist())]
        found = np.array(list(repeated_in_part(ids, starts, anchor, texts, length)), np.int64).reshape(-1, 3)
        return pa.table({"id": found[:, 0], "start": found[:, 1], "end": found[:, 2]})

    copies = _later_copies(known).persist()  # ids and sizes only
    dealt = known.mapInArrow(anchors, "part long, anchors binary, ids binary")
    wanted = (dealt.groupBy("part").applyInArrow(shared, "id long, anchor long")
              .join(copies.select("id"), "id", "left_anti").groupBy("id").agg(F.collect_list("anchor").alias("wanted")))
    around = _compressed(known).join(wanted, "id").select("id", "text", "wanted")
    return (around.mapInArrow(passages, "part long, anchors binary, ids binary, starts binary, sizes binary, texts binary")
            .groupBy("part").applyInArrow(repeated, "id long, start long, end long")
            .unionByName(copies.select("id", F.lit(0).cast("long").alias("start"), F.col("size").alias("end"))))


def _later_copies(known: DataFrame) -> DataFrame:
    """(id, size) of the texts that a smaller id has whole.

    All their bytes are repeated, and whatever others share with them is in the first
    copy too, so that no passage of theirs has to be moved or searched. The copies of a
    text are dealt over ``SALTS`` tasks.
    """
    digests = known.select("id", F.octet_length("text").cast("long").alias("size"), F.sha2("text", 256).alias("digest"),
                           F.pmod("id", F.lit(SALTS)).cast("int").alias("salt"))
    first = digests.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    first = first.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return digests.join(first, ["digest", "salt"]).filter("id > first").select("id", "size").distinct()


def _compressed(docs: DataFrame) -> DataFrame:
    """The texts (null: empty) compressed, so that shuffling them takes less."""
    press = text_struct(lambda texts: {"data": [zstandard.compress(t) for t in texts]}, "data binary")
    return docs.select("id", press(F.col("text"))["data"].alias("text"))


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    length: int = LENGTH) -> DataFrame:
    """One row per input row: id, ``n_bytes``, removed ``runs`` of bytes, and ``kept``, the rest of the text.

    Every byte inside a ``length``-byte string that also starts in a document with a
    smaller id is removed. An id names one text; rows that repeat it have the same
    result. A null text counts as empty.
    """
    runs = repeated_spans(docs, id_col, text_col, length).groupBy("id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans"))
    texts = _compressed(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, runs, kept = [], [], []
            for packed, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                text, own, rest, at = zstandard.decompress(packed), [], [], 0
                for span in sorted(spans or [], key=lambda s: s["start"]):
                    start, end = span["start"], min(span["end"], len(text))
                    if own and start <= own[-1]["end"]:
                        own[-1]["end"] = max(end, own[-1]["end"])
                    elif start < end:
                        own.append({"start": start, "end": end})
                for run in own:
                    rest.append(text[at:run["start"]])
                    at = run["end"]
                sizes.append(len(text))
                runs.append(own)
                kept.append(b"".join([*rest, text[at:]]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 pa.array(runs, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary())], ["id", "n_bytes", "runs", "kept"])

    return (texts.join(runs, "id", "left").select("id", "text", "spans")
            .mapInArrow(cut, "id long, n_bytes long, runs array<struct<start:long,end:long>>, kept binary")
            .withColumnRenamed("id", id_col))
