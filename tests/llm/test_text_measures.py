"""Quality rules, token counts and benchmark search against plain Python versions."""

import random
from collections import Counter

import numpy as np
import pytest

from riskgrid.llm import decontamination, quality_rules, tokens
from riskgrid.llm.batches import text_slices

WORDS = "a be the cat sat on mat é über 12 x! ## \t \n".split(" ")


def made_up_texts(n, seed=1):
    random.seed(seed)
    return [" ".join(random.choices(WORDS, k=random.randint(0, 90))) for _ in range(n)]


def test_repeated_windows_match_counting():
    texts = [t.encode() for t in made_up_texts(150)] + [b"", b"one", b"a b c a b c"]
    got = quality_rules.measure_texts(texts)
    for i, text in enumerate(texts):
        words, lines, seen = text.split(), 0, set()
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        for line in text.split(b"\n"):
            lines += bool(line.split()) and line in seen
            seen.add(line)
        assert (got["n_words"][i], got["n_repeat_words"][i], got["n_dup_lines"][i]) == (len(words), len(inside), lines)
        assert got["word_chars"][i] == sum(len(w.decode()) for w in words)


def test_rules_reject_repetition_and_symbols_but_keep_prose(table):
    random.seed(4)
    prose = " ".join("".join(random.choices("abcdefg", k=5)) for _ in range(200))
    block = " ".join(prose.split()[:60])
    docs = table([prose, f"{block}\n{block}\n{block}", prose.replace(" ", "### "), "too short", "", None])
    kept = {r.doc_id: r.kept for r in quality_rules.quality_rules(docs).collect()}
    assert kept == {0: True, 1: False, 2: False, 3: False, 4: False, 5: False}


def test_quality_rules_of_no_rows(table):
    assert quality_rules.quality_rules(table([]).limit(0)).count() == 0


def test_chunked_encoding_equals_whole_encoding(vocabulary):
    encoder = tokens.Encoder(open(vocabulary(), "rb").read())
    random.seed(2)
    parts = [" ", "  ", "\n", "a", "é", "'s", "12", "<|endoftext|>", "!", "the ", "日本", "、", "½", "1", "\x1c", "don't", "　", "🙂", "\t", "x" * 50]
    for _ in range(300):
        text = "".join(random.choices(parts, k=random.randint(0, 200)))
        want = encoder.exact.encode(text, add_special_tokens=False).ids
        for chunk, overlap in ((40, 4), (64, 16), (10_000, 8)):
            assert encoder.encode(text.encode(), chunk, overlap).tolist() == want


def test_huge_text_without_spaces_is_encoded_in_chunks(vocabulary, monkeypatch):
    encoder = tokens.Encoder(open(vocabulary(), "rb").read())
    text = "".join(random.Random(6).choices("世界人民大会的是，。", k=60_000))
    want = encoder.exact.encode(text, add_special_tokens=False).ids
    sizes, whole = [], encoder._chunk
    monkeypatch.setattr(encoder, "_chunk", lambda data: sizes.append(len(data)) or whole(data))
    assert encoder.encode(text.encode(), 20_000, 64).tolist() == want
    assert max(sizes) < 20_200 and len(sizes) == 9


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_token_counts_of_odd_rows(table, vocabulary, name):
    docs = table(["Hello world", "", None, "Hello world", "z" * 300_000], ids=[1, 2, 3, 1, None])
    rows = tokens.token_counts(docs, vocabulary(name), limit=5).collect()
    assert len(rows) == 5 and [r.n_tokens for r in rows if r.doc_id in (2, 3)] == [0, 0]
    assert len({(r.n_bytes, r.n_tokens) for r in rows if r.doc_id == 1}) == 1
    assert [r.over_limit for r in rows if r.doc_id is None] == [True]


def words_of(text):
    return "".join(c if c.isalnum() or ord(c) > 127 else " " for c in text.lower()).split()


def test_benchmark_words_match_a_direct_search(table, spark):
    random.seed(5)
    vocabulary = [f"w{i}" for i in range(12)]
    items = [(i, " ".join(random.choices(vocabulary, k=k))) for i, k in enumerate([3, 12, 15, 30, 1, 11])]
    items += [(6, None), (7, "?!"), (None, "v1 v2")]
    texts = []
    for _ in range(120):
        words = random.choices(vocabulary, k=random.randint(0, 60))
        at = random.randint(0, len(words))
        texts.append(", ".join(words[:at] + random.choice(items[:6])[1].upper().split() + words[at:]))
    texts += ["", None, "v1 v2", "W1" * 3]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1_000_000, 60):  # in one search, and in several whose results are merged
        # The table has a column named "hits" already, which is replaced.
        rows = decontamination.benchmark_hits(table(texts), benchmark, out="hits", block_bytes=block_bytes)
        assert rows.columns == ["doc_id", "text", "hits", "component"]
        found = {r.doc_id: r.hits for r in rows.collect()}
        for i, text in enumerate(texts):
            words, hit, names = words_of(text or ""), set(), set()
            for name, item in items:
                own = words_of(item or "")
                size = min(10, len(own))
                for window in {tuple(own[k:k + size]) for k in range(len(own) - size + 1)} if own else ():
                    for k in range(len(words) - size + 1):
                        if tuple(words[k:k + size]) == window:
                            hit |= set(range(k, k + size))
                            names |= {str(name)} if name is not None else set()
            runs = {w for run in found[i]["runs"] for w in range(run["start"], run["end"])}
            assert (found[i]["n_words"], runs, found[i]["items"]) == (len(words), hit, sorted(names))


def test_slices_hold_every_text_once():
    import pyarrow as pa

    texts = ["a" * n for n in (5, 1, 30, 2, 0)] + [None]
    slices = list(text_slices(pa.array(texts), limit=8))
    assert [t for s in slices for t in s] == [(t or "").encode() for t in texts]
    assert all(len(s) == 1 or sum(map(len, s)) <= 8 for s in slices)


def test_repetition_hashes_do_not_cross_texts():
    ids, text = np.array([1, 2, 3, 1, 2, 3]), np.array([0, 0, 0, 1, 1, 1])
    short, long = quality_rules.repetition(ids, text, (5,))
    assert not short.any() and not long.any()
