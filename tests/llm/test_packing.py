"""Sequence packing: exact demand, no overlap, every token once; and the pipeline as a whole."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from riskgrid.llm.packing import cutting_patterns, pack
from riskgrid.llm.tokens import Encoder


@pytest.mark.parametrize("n", [0, 1, 40, 30_000])
def test_patterns_hold_each_size_exactly_as_often_as_asked(n):
    random.seed(n)
    demand = Counter(random.randint(1, 255) for _ in range(n))
    plan, made = cutting_patterns(demand, 256), Counter()
    for pattern, times in plan:
        assert times > 0 and sum(size * k for size, k in pattern.items()) <= 256
        made.update({size: k * times for size, k in pattern.items()})
    assert made == demand
    if n > 1000:  # close to what the total size needs at least
        assert sum(times for _, times in plan) < 1.01 * sum(s * k for s, k in demand.items()) / 256


def test_every_token_has_one_place(table, vocabulary):
    random.seed(11)
    texts = [" ".join(random.choices(["alpha", "be", "gamma delta", "é"], k=random.randint(0, 400))) for _ in range(80)]
    texts += ["", None, texts[0], "word " * 3000]
    rows = pack(table(texts), vocabulary(), length=256).collect()
    encoder = Encoder(open(vocabulary(), "rb").read())
    placed, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        placed[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.append(encoder.encode((text or "").encode()), 1).astype("<u4")
        at = 0
        for r in sorted(placed[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256


def test_packing_of_repeated_and_no_rows(table, vocabulary):
    assert pack(table(["a b c"] * 3, ids=[1, 1, None]), vocabulary()).count() == 3
    assert pack(table(["a"]).limit(0), vocabulary()).count() == 0


def test_pipeline_keeps_clean_documents_once(spark, vocabulary, tmp_path):
    random.seed(12)

    def prose():
        return " ".join("".join(random.choices("abcdefghij", k=5)) for _ in range(120))

    clean, passage = [prose() for _ in range(6)], prose()
    texts = [*clean, clean[0], clean[1] + " more", "short", f"{clean[2]} {passage}", "### " * 80, None, "",
             f'{prose()} token = "abcdef123456"']  # an invented credential
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        left[name] = {r.doc_id: r.text for r in docs.collect()}
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert set(left["quality rules"]) == {0, 1, 2, 3, 4, 5, 6, 7, 9, 13}
    assert set(left["secret scan"]) == {0, 1, 2, 3, 4, 5, 13}
    assert "abcdef123456" not in left["secret scan"][13] and left["secret scan"][0] == clean[0]
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(left["secret scan"])


def test_different_texts_under_one_id_both_stay(spark):
    random.seed(13)
    one, two = (" ".join("".join(random.choices("abcdefghij", k=5)) for _ in range(120)) for _ in range(2))
    rows = [(1, one, "b"), (1, two, "a"), (1, one, "b"), (1, one, "a"), (2, two, "a"), (3, one, "a"), (None, one, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()]
    assert len(kept) == 3 and (None, one, "a") in kept and (1, two, "a") in kept
    assert {r[:2] for r in kept} == {(1, one), (1, two), (None, one)}
