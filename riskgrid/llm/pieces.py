"""SentencePiece ids of whole texts, each with the bytes of the text that it stands for.

A model normalises a text before it cuts it: its compiled character map replaces the
longest entry found at each position, and spaces become visible marks. Here that step
notes for every normalised byte where it came from, so that each piece projects back to
a span of the original text. Normalised texts are cut into words at their space marks.
No piece reaches over such a place, so every distinct word is segmented only once.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrid.llm.batches import text_slices
from riskgrid.llm.tokens import read_file

MARK = "▁"
_INNER_SPACE = re.compile("[^▁]▁")
_WORD = re.compile(b" *[^ ]+| +")
# Distinct words whose pieces a task keeps for the texts that follow.
KEPT_WORDS = 250_000
# Text that is encoded at once; its words and pieces take many times its size.
SLICE_BYTES = 1_000_000


class CharacterMap:
    """Longest-prefix replacement through a compiled map: a double-array trie, then its replacement texts."""

    def __init__(self, compiled: bytes, verbatim: list[bytes] = ()):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.texts = compiled[4 + size:]
        self.verbatim = set(verbatim)
        singles, firsts, seconds = [], [], set()
        for byte, node in self._children(0) if self.units else ():
            following = [b for b, _ in self._children(node)]
            if self.units[node] >> 8 & 1:
                singles.append(byte)
            if following:
                firsts.append(byte)
                seconds.update(following)
        options = [re.escape(v) for v in sorted(verbatim, key=len, reverse=True)]
        options += [self._any_of(singles)] if singles else []
        options += [self._any_of(firsts) + b"(?=%s)" % self._any_of(sorted(seconds))] if firsts else []
        # Where an entry may begin; everything between is kept as it is.
        self.places = re.compile(b"|".join(options)) if options else None

    @staticmethod
    def _any_of(values: list[int]) -> bytes:
        return b"[" + b"".join(b"\\x%02x" % v for v in values) + b"]"

    def _step(self, node: int, byte: int) -> int | None:
        """The node below ``node`` for a byte, if the trie has one."""
        unit = self.units[node]
        below = node ^ (unit >> 10 << (unit >> 6 & 8)) ^ byte
        return below if below < len(self.units) and self.units[below] & 0x800000FF == byte else None

    def _children(self, node: int) -> list[tuple[int, int]]:
        found = ((byte, self._step(node, byte)) for byte in range(1, 256))
        return [(byte, below) for byte, below in found if below is not None]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """End and replacement of the longest entry that begins at a position."""
        node, best = 0, None
        for end in range(at, len(text)):
            node = self._step(node, text[end])
            if node is None:
                break
            unit = self.units[node]
            if unit >> 8 & 1:
                best = end + 1, self.units[node ^ (unit >> 10 << (unit >> 6 & 8))] & 0x7FFFFFFF
        if best is None:
            return None
        return best[0], self.texts[best[1]:self.texts.index(b"\0", best[1])]

    def replace(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The text with all entries replaced, and for each of its bytes the position it came from."""
        if self.places is None:
            return text, np.arange(len(text), dtype=np.int32)
        parts, sources, done, at = [], [], 0, 0
        while place := self.places.search(text, at):
            begin = place.start()
            if place[0] in self.verbatim:
                at = place.end()
                continue
            entry = self.longest(text, begin)
            if entry is None:
                at = begin + 1
                continue
            at, new = entry
            parts += [text[done:begin], new]
            sources += [np.arange(done, begin), np.full(len(new), begin)]
            done = at
        return b"".join([*parts, text[done:]]), np.concatenate([*sources, np.arange(done, len(text))])


class PieceEncoder:
    """A SentencePiece model that tells where in the original text each piece lies."""

    def __init__(self, content: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2 as messages

        spec = messages.ModelProto.FromString(content)
        rules = spec.normalizer_spec
        if spec.trainer_spec.treat_whitespace_as_suffix or not rules.escape_whitespaces:
            raise ValueError("only models that mark a space before its word are supported")
        self.begin, self.trim = b" " * rules.add_dummy_prefix, rules.remove_extra_whitespaces
        own = [p.piece.encode() for p in spec.pieces if p.type == p.USER_DEFINED]
        self.map = CharacterMap(rules.precompiled_charsmap, own)
        self.sizes = np.array([1 if p.type == p.BYTE else self._size(p.piece) for p in spec.pieces])
        self.unknown = next(i for i, p in enumerate(spec.pieces) if p.type == p.UNKNOWN)
        self.by_word = not any(_INNER_SPACE.search(p.piece) for p in spec.pieces)
        # The same pieces for texts that are normalised already.
        rules.precompiled_charsmap = b""
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = False
        self.segmenter = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        self._forget()

    def _forget(self) -> None:
        self.number: dict[bytes, int] = {}
        self.count = self.ids = self.lengths = np.empty(0, np.int64)

    @staticmethod
    def _size(piece: str) -> int:
        """Bytes of a piece in a normalised text, where a mark is one space."""
        return len(piece.replace(MARK, " ").encode())

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The text as the model cuts it, with spaces for marks, and where each of its bytes and its end came from."""
        new, source = self.map.replace(text)
        start, end = 0, len(text)
        if self.trim and new:
            space = np.frombuffer(new, np.uint8) == 32
            keep = ~(space & np.append(True, space[:-1]))
            new, source = np.frombuffer(new, np.uint8)[keep].tobytes(), source[keep]
            if len(source) and space[0]:
                start = source[0]
        if not text:
            return b"", np.array([0], np.int32)
        mark = MARK.encode()
        if mark in new:
            first = np.array([m.start() for m in re.finditer(mark, new)])
            new, source = new.replace(mark, b" "), np.delete(source, np.append(first + 1, first + 2))
        while self.trim and new.endswith(b" "):
            new, end = new[:-1], source[len(new) - 1]
        if self.trim and not new:
            return b"", np.array([end], np.int32)
        return self.begin + new, np.concatenate([[start] * len(self.begin), source[:len(new)], [end]]).astype(np.int32)

    def _segment(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of pieces of each word; ids and sizes of all pieces."""
        texts = [w.decode("utf-8", "replace") for w in words]
        found = self.segmenter.encode(texts, num_threads=1)
        count = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.int64, count.sum())
        sizes = self.sizes[ids]
        unknown = np.flatnonzero(ids == self.unknown)
        if len(unknown):
            first = np.cumsum(count) - count
            for i in np.unique(np.searchsorted(first, unknown, "right") - 1):
                surface = self.segmenter.encode(texts[i], out_type=str)
                own = slice(first[i], first[i] + count[i])
                sizes[own] = np.where(ids[own] == self.unknown, [self._size(p) for p in surface], sizes[own])
        return count, ids, sizes

    def _numbers(self, words: list[bytes]) -> np.ndarray:
        """A number for each word; new words are segmented first."""
        if len(self.number) > KEPT_WORDS:
            self._forget()
        new = [w for w in dict.fromkeys(words) if w not in self.number]
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
        count, ids, lengths = self._segment(new)
        self.count = np.append(self.count, count)
        self.ids, self.lengths = np.append(self.ids, ids), np.append(self.lengths, lengths)
        return np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))

    def encode(self, texts: list[bytes]) -> dict[str, pa.Array]:
        """Ids of all texts with the byte at which each piece begins and ends in its text."""
        normal = [self.normalise(text) for text in texts]
        words = [_WORD.findall(new) if self.by_word else [new] * bool(new) for new, _ in normal]
        numbers = self._numbers(list(chain.from_iterable(words)))
        owner = np.repeat(np.arange(len(texts)), [len(w) for w in words])

        # The pieces of all words in reading order: piece k of a word follows piece k - 1.
        times = self.count[numbers]
        first = (np.cumsum(self.count) - self.count)[numbers]
        piece = np.arange(times.sum()) + np.repeat(first - np.cumsum(times) + times, times)
        per_text = np.bincount(owner, times, len(texts)).astype(np.int64)
        offsets = np.append(0, np.cumsum(per_text))
        # Places in the joined source arrays; each text has one place more than bytes, its end.
        length = self.lengths[piece]
        stop = np.cumsum(length) + np.repeat(np.arange(len(texts)), per_text)
        source = np.concatenate([s for _, s in normal] or [np.empty(0, np.int32)])
        lists = pa.array(offsets.astype(np.int32))
        values = self.ids[piece], source[stop - length], source[stop]
        return {name: pa.ListArray.from_arrays(lists, pa.array(v.astype(np.int32)))
                for name, v in zip(PIECES, values)}


PIECES = ("ids", "starts", "ends")


def encode_pieces(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``ids``, and the bytes ``starts`` to ``ends`` that each id stands for.

    ``model`` is the path of a SentencePiece model. Ids are those of the ``sentencepiece``
    library without begin, end or sampling. Ends are exclusive. Where one character becomes
    several pieces, each lies within it. A null or empty text has no pieces.
    """
    content = read_file(docs.sparkSession, model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(content)
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1), SLICE_BYTES):
                found = encoder.encode(texts)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), *found.values()],
                                                 [id_col, *PIECES])
                at += len(texts)

    kind = docs.schema[id_col].dataType.simpleString()
    lists = ", ".join(f"{name} array<int>" for name in PIECES)
    return docs.select(id_col, text_col).mapInArrow(encode, f"`{id_col}` {kind}, {lists}")


def decoded(spark: SparkSession, model: str, ids: Column) -> Column:
    """The text that the model gives for each list of ids; null for null."""
    content = read_file(spark, model)
    loaded = []

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        if not loaded:
            import sentencepiece

            loaded.append(sentencepiece.SentencePieceProcessor(model_proto=content))
        return pa.array((loaded[0].decode(own.values.to_numpy().tolist()) if own.is_valid else None for own in lists),
                        pa.string())

    return decode(ids)
