"""Near duplicates, components and repeated passages against brute force."""

import random

import numpy as np
import xxhash

from riskgrid.operators.components import components
from riskgrid.llm.near_duplicates import fingerprint_links, near_duplicates, simhash
from riskgrid.llm.repeated_passages import remove_repeated


def groups_of(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    random.seed(3)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (300, 300)]
    links += [(random.randint(400, 440), random.randint(400, 440)) for _ in range(30)]
    rows = [*links, *links[:5], (None, 3), (5, None)]
    got = {r.node: r.component for r in components(spark.createDataFrame(rows, "a long, b long")).collect()}
    assert got == groups_of({n for link in links for n in link}, links)


def test_simhash_counts_bits_of_shingle_hashes():
    text = "The Cat sat on the mat the cat sat on the"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash(text.encode()) == want
    assert simhash(b"Two  words") == xxhash.xxh64_intdigest("two words", 42) and simhash(b" \n") == 0


def test_fingerprint_links_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    prints = {int(x) for x in rng.integers(-2**63, 2**63 - 1, 60)}
    for value in list(prints):
        for n in (1, 2, 3, 4, 5, 6):
            flipped = value
            for bit in rng.choice(64, n, replace=False).tolist():
                flipped ^= (1 << bit) - ((1 << 64) if bit == 63 else 0)
            prints.add(flipped)
    links = fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long")).collect()
    mask = 2**64 - 1
    want = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) & mask).bit_count() <= 4}
    assert len(links) == len(want) and {(r.a, r.b) for r in links} == want


def test_fingerprint_index_is_never_broadcast(spark):
    links = fingerprint_links(spark.createDataFrame([(1,), (2,)], "fingerprint long"))
    assert len(links.collect()) == 1
    assert "Broadcast" not in links._jdf.queryExecution().analyzed().toString()


def test_near_duplicate_groups_of_odd_rows(table):
    random.seed(6)
    words = ["".join(random.choices("abcdefgh", k=6)) for _ in range(400)]
    texts = [" ".join(words), " ".join([*words[:399], "other"]), " ".join(words), "alone here", "", None, " "]
    rows = {r.doc_id: r for r in near_duplicates(table(texts)).collect()}
    assert [rows[i].component for i in range(7)] == [0, 0, 0, 3, 4, 4, 4]
    assert rows[5].fingerprint == 0
    assert near_duplicates(table(texts).limit(0)).count() == 0


def removed_by_hand(texts, length=50):
    first = {}
    for i, text in enumerate(texts):
        for k in range(len(text) - length + 1):
            first.setdefault(text[k:k + length], i)
    for i, text in enumerate(texts):
        out = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if first[text[k:k + length]] < i:
                out[k:k + length] = b"\1" * length
        yield bytes(c for c, gone in zip(text, out) if not gone)


def test_repeated_passages_match_brute_force(table):
    random.seed(7)

    def prose(n):
        return "".join(random.choices("abé \0", k=n))

    shared = [prose(random.randint(45, 160)) for _ in range(8)]
    texts = ["".join(random.choice([prose(random.randint(0, 80)), random.choice(shared)]) for _ in range(6))
             for _ in range(60)]
    texts += [texts[3], "a" * 5000, "a" * 70, "", "a" * 49, texts[5][:100]]
    got = {r.doc_id: bytes(r.kept) for r in remove_repeated(table([*texts, None])).collect()}
    want = list(removed_by_hand([t.encode() for t in texts]))
    assert [got[i] for i in range(len(texts))] == want and got[len(texts)] == b""


def test_repeated_passages_of_repeated_rows_and_no_rows(table):
    text = "".join(random.choices("abcdef", k=200))
    rows = remove_repeated(table([text, text, text], ids=[1, 1, None])).collect()
    assert [bytes(r.kept).decode() for r in rows] == [text] * 3
    assert remove_repeated(table([text]).limit(0)).count() == 0


def test_only_the_first_copy_of_a_text_stays(spark):
    text = "".join(chr(97 + (i * i + i // 7) % 26) for i in range(120))
    rows = [(i, text) for i in range(40, 5, -1)] + [(3, "before " + text[30:90]), (50, text[60:] + " after"), (51, text[:49])]
    found = {r.doc_id: bytes(r.kept).decode() for r in remove_repeated(
        spark.createDataFrame(rows, "doc_id long, text string"), length=50).collect()}
    assert found == {i: "" for i in range(7, 41)} | {
        3: "before " + text[30:90], 6: text[:30] + text[90:], 50: " after", 51: text[:49]}


def test_components_build_no_lookup_tables_in_the_driver(spark, monkeypatch):
    from riskgrid.operators import components as module
    plans, state = [], module._state

    def kept(links):
        plans.append(links._jdf.queryExecution().analyzed().toString())
        return state(links)

    monkeypatch.setattr(module, "_state", kept)
    got = components(spark.createDataFrame([(1, 2), (2, 3), (5, 6)], "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {1: 1, 2: 1, 3: 1, 5: 5, 6: 5}
    # Without the hint Spark turns these joins into broadcasts as soon as it has measured a small side.
    assert all(p.count("strategy=merge") == p.count("Join Inner") > 0 for p in plans[1:])
