"""The corpus jobs over a folder of tables, row by row against plain Python versions."""

import hashlib
import zlib
from collections import Counter

import pytest

from riskgrid.llm import queries
from tests.llm.test_duplicates import groups_of, removed_by_hand
from tests.llm.test_models_and_spans import credentials_by_pattern, strict_by_pattern


def digest(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in sorted(rows)}


def results(spark, small_dir, job):
    rows = job(spark, small_dir).collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_personal_data_and_credentials(spark, small_dir, texts):
    personal = results(spark, small_dir, queries.personal_data_found)
    secrets = results(spark, small_dir, queries.credentials_found)
    kinds = ("email", "ip", "card", "phone")
    for i, text in texts.items():
        spans = strict_by_pattern(text)
        number = Counter(kinds[k] for _, k, _ in spans)
        assert [personal[i][f"n_{k}"] for k in kinds] == [number[k] for k in kinds]
        assert personal[i].base_sha256 == digest(",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in spans))
        listed = [f"{k}:{a}:{b}" for a, k, b in credentials_by_pattern(text)]
        assert secrets[i].base_sha256 == digest(",".join(listed))
        assert set(listed) <= set(secrets[i].spans.split(","))


def test_what_is_left_without_repeated_passages(spark, small_dir, texts):
    found = results(spark, small_dir, queries.without_repeated_passages)
    data = [t.encode() for t in texts.values()]
    for i, whole, left in zip(texts, data, removed_by_hand(data)):
        assert (found[i].n_bytes, found[i].n_removed) == (len(whole), len(whole) - len(left))
        assert found[i].kept_sha256 == digest(left)


def test_near_duplicate_groups_are_those_of_all_pairs(spark, small_dir, texts):
    found = results(spark, small_dir, queries.simhash_groups)
    prints = {i: int(found[i].fingerprint, 16) for i in texts}
    links = [(a, b) for a in texts for b in texts if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {i: r.component_id for i, r in found.items()} == groups_of(texts, links)


def test_tokens_have_one_size_and_one_place(spark, small_dir, texts, vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary())
    sizes = results(spark, small_dir, queries.token_sizes)
    pieces = {(r.doc_id, r.start): r for r in queries.packed_sequences(spark, small_dir).collect()}
    for i, text in texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        assert (sizes[i].n_tokens, sizes[i].over_limit) == (len(ids), len(ids) > 1024)
        ids.append(1)
        at = 0
        while at < len(ids):
            piece = pieces.pop((i, at))
            part = b"".join(n.to_bytes(4, "little") for n in ids[at:at + piece.length])
            assert piece.ids_crc32 == zlib.crc32(part) and piece.doc_tokens == len(ids)
            at += piece.length
    assert not pieces


def test_models_on_labelled_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    found = results(spark, small_dir, queries.languages)
    held_out = [r for r in docs.collect() if found[r.doc_id].held_out]
    assert {r.doc_id for r in held_out} == {i for i in found if zlib.crc32(str(i).encode()) % 4 == 2}
    assert sum(found[r.doc_id].lang_pred == r.lang for r in held_out) >= 0.9 * len(held_out)
    grades = results(spark, small_dir, queries.expected_quality)
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").collect()
    right = sum(grades[r.doc_id].kept == (r.quality == 1 and r.toxic == 0) for r in labels)
    assert right >= 0.9 * len(labels)


def test_benchmark_and_quality_columns(spark, small_dir, texts):
    found = results(spark, small_dir, queries.contamination)
    assert any(r.contaminated for r in found.values())
    assert all(r.contaminated == (r.n_hit > 0) == (r.n_items > 0) and r.n_hit <= r.n_words for r in found.values())
    quality = results(spark, small_dir, queries.text_quality)
    for i, text in texts.items():
        n = len(text.encode().split())
        assert quality[i].n_words == n and not (quality[i].base_failed and quality[i].kept)
        assert quality[i].base_failed == (n < 50 or 100 * quality[i].n_repeat_words > 50 * n)
