"""SentencePiece ids and spans against the library, on texts with odd characters."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from riskgrid.llm import pieces, queries

MODEL = "piece_bpe_32k.model"
PARTS = ["a", "b", "E", "́", "é", "ﬁ", "½", "  ", " ", "\n", "\t", "　", "▁", "世", "界", "😀", "Ａ", "㍿", "<s>", "<unk>",
         "１", "2", "한", "the ", "token"]


def odd_texts():
    rng = random.Random(4)
    made = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(25))) for _ in range(800)]
    return [*made, "", " ", "   ", "x" * 5000, "世界" * 3000, "a " * 5000]


@pytest.mark.parametrize("rule", [None, "nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("trim", [False, True])
def test_ids_and_spans_are_those_of_the_library(vocabulary, rule, trim):
    import sentencepiece

    with open(vocabulary(MODEL), "rb") as file:
        content = file.read()
    if rule:  # later fields of a serialised model replace earlier ones
        content += sentencepiece.SentencePieceNormalizer(
            rule_name=rule, remove_extra_whitespaces=trim).serialized_model_proto()
    library = sentencepiece.SentencePieceProcessor(model_proto=content)
    texts = odd_texts()
    found = {k: v.to_pylist() for k, v in pieces.PieceEncoder(content).encode([t.encode() for t in texts]).items()}
    assert found["ids"] == library.encode(texts)
    for text, starts, ends in zip(texts, found["starts"], found["ends"]):
        for start, end, want in zip(starts, ends, library.encode(text, return_type="proto").pieces):
            # The library gives all bytes of a character to the last of its byte pieces.
            assert (start, end) == (want.begin, want.end) or want.piece.startswith("<0x")


def test_pieces_of_a_table_decode_to_its_texts(spark, table, vocabulary):
    texts = [None, "", "plain words", "plain words", "tab\tand  spaces ", "世界 😀", "word " * 50_000]
    found = pieces.encode_pieces(table(texts), vocabulary(MODEL))
    rows = {r.doc_id: r for r in found.withColumn(
        "decoded", pieces.decoded(spark, vocabulary(MODEL), F.col("ids"))).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert rows[i].decoded == (text or "")
        data = (text or "").encode()
        spans = list(zip(rows[i].starts, rows[i].ends))
        assert b"".join(data[a:b] for a, b in spans) == data
    assert pieces.encode_pieces(table([]), vocabulary(MODEL)).count() == 0


def test_pieces_of_documents_of_a_folder(spark, small_dir, vocabulary):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary(MODEL))
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    found = queries.piece_round_trip(spark, small_dir).collect()
    assert len(found) == len(docs)
    for row in found:
        ids = library.encode(docs[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
