"""Token ids and token counts of whole texts, huge ones in overlapping chunks.

A huge text is encoded in chunks that overlap. Two neighbouring encodings are
joined at a position that is a token boundary in both and is proven stable: no token
holds white space after another character, and none of a byte-level vocabulary holds
punctuation or a digit after a letter. So where these meet, everything after is encoded
alike whatever stands before. If an overlap has no such position that is also a token
boundary, it is widened until one is found or the text ends.
"""

from __future__ import annotations

import json
import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskgrid.llm.batches import text_struct

CHUNK_BYTES = 262_144
OVERLAP_BYTES = 256

_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Characters whose classes are the same in every Unicode version; runs that a quadratic merge handles well.
_UNUSUAL = re.compile("[^\t\n\r -~¡-ɏ‐-‧€]|\\S{1000}|\\s{1000}")
_BEFORE_SPACE = r"\S(?=[ \t\n\r\f\v])"
# A letter of a common script before a character that is no letter in any Unicode version.
_END_OF_LETTERS = "[A-Za-zÀ-ÖØ-öø-ʯЀ-ҁก-ะぁ-ゖァ-ヺ一-鿯가-힣](?=[!-@[-`{-~、-〟！-＠])"


def read_file(spark: SparkSession, path: str) -> bytes:
    """A small file's bytes, from any store that Spark reads."""
    row = spark.read.format("binaryFile").load(path if "://" in path else f"file://{path}").select("content").first()
    return bytes(row[0])


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable letter; the others are shifted past 255."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoder:
    """Encodes texts with the vocabulary of a ``tokenizers`` JSON file.

    ``tokenizers`` is the reference. Where the file is a plain byte-level BPE whose
    ids follow its merge order, ordinary texts go through ``tiktoken`` with the same
    vocabulary, which gives the same ids several times faster. Texts with unusual
    characters, very long unbroken runs or the file's special strings do not.
    """

    def __init__(self, content: bytes):
        import tokenizers

        self.exact = tokenizers.Tokenizer.from_buffer(content)
        self.exact.no_truncation()
        self.exact.no_padding()
        spec = json.loads(content)
        self.special = [t["content"] for t in spec.get("added_tokens") or []]
        self.fast, self.sizes = None, None
        self.stable = re.compile(_BEFORE_SPACE)
        kind = spec.get("pre_tokenizer") or {}
        if kind.get("type") == "ByteLevel" and not kind.get("add_prefix_space") and not spec.get("normalizer"):
            self.stable = re.compile(f"{_BEFORE_SPACE}|{_END_OF_LETTERS}")
            self._by_rank(spec["model"])

    def _by_rank(self, model: dict) -> None:
        import tiktoken

        byte = _byte_of_letter()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        if any(model["vocab"].get(a + b) != 256 + i for i, (a, b) in enumerate(pairs)):
            return
        ranks = {bytes(byte[c] for c in word): i for word, i in model["vocab"].items() if word not in self.special}
        self.fast = tiktoken.Encoding("own", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(w) for w in ranks]

    def _chunk(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Ids of one chunk and the byte position at which each ends."""
        text = data.decode("utf-8", "replace")
        if self.fast and not _UNUSUAL.search(text) and not any(s in text for s in self.special):
            ids = np.array(self.fast.encode_ordinary(text), np.int64)
            return ids, np.cumsum(self.sizes[ids])
        found = self.exact.encode(text, add_special_tokens=False)
        ends = np.array([end for _, end in found.offsets], np.int64)
        if len(data) != len(text):
            at = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
            ends = np.append(at, len(data))[ends]
        return np.array(found.ids, np.int64), ends

    def encode(self, data: bytes, chunk: int = CHUNK_BYTES, overlap: int = OVERLAP_BYTES) -> np.ndarray:
        """Ids of a whole text, as the library gives them without added special tokens."""
        if len(data) <= chunk + overlap:
            return self._chunk(data)[0]
        parts, begin, wide = [], 0, overlap
        while begin + chunk + wide < len(data):
            end, stop = (self._character(data, i) for i in (begin + chunk, begin + chunk + wide))
            text = data[end:stop].decode("utf-8", "replace")
            stable = [end + len(text[:place.end()].encode()) for place in self.stable.finditer(text)
                      if not any(text[place.start():place.end() + 1] in s for s in self.special)]
            if stable:
                ids, ends = self._chunk(data[begin:stop])
                common = np.intersect1d(stable, begin + ends)
                if len(common):
                    parts.append(ids[:np.searchsorted(begin + ends, common[0], "right")])
                    begin, wide = int(common[0]), overlap
                    continue
            wide *= 2
        return np.concatenate([*parts, self._chunk(data[begin:])[0]])

    @staticmethod
    def _character(data: bytes, at: int) -> int:
        """The first beginning of a character from a position on."""
        while at < len(data) and data[at] & 0xC0 == 0x80:
            at += 1
        return at


COUNTS = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])


def token_counts(docs: DataFrame, tokenizer: str, limit: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``n_bytes``, ``n_tokens`` and whether the tokens exceed ``limit``.

    ``tokenizer`` is the path of a ``.json`` or ``.model`` file, read by the library for
    its kind (``tokenizers`` or ``sentencepiece``). A null text has no bytes and no tokens.
    """
    content = read_file(docs.sparkSession, tokenizer)
    pieces = tokenizer.endswith(".model")

    def load():
        if not pieces:
            return Encoder(content).encode
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda data: model.encode(data.decode("utf-8", "replace"))

    kept = []

    def measure(texts):
        if not kept:
            kept.append(load())
        return {"n_bytes": [len(t) for t in texts], "n_tokens": [len(kept[0](t)) if t else 0 for t in texts]}

    counts = text_struct(measure, COUNTS)
    return (docs.select(F.col(id_col), counts(F.col(text_col)).alias("_counts")).select(id_col, "_counts.*")
            .withColumn("over_limit", F.col("n_tokens") > limit))
