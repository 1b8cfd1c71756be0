"""Collocations against counting every phrase in plain Python."""

import random
import re
from collections import Counter, defaultdict

from riskgrid.llm import phrases, queries


def ranked_by_hand(rows, least=30, top=2000):
    """(lang, rank, phrase, a, l, r, n, score) for rows of language and text."""
    counts = defaultdict(Counter)
    for lang, text in rows:
        folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                counts[lang or "und"].update(zip(*(words[i:] for i in range(size))))
    out = []
    for lang, own in counts.items():
        n = sum(a for p, a in own.items() if len(p) == 1)
        found = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in found.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i:i + size]] = max(a, inside[p[i:i + size]])
        scored = []
        for p, a in found.items():
            if 100 * inside[p] < 80 * a:
                score, k = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, rank, phrase.decode(), -a, left, right, n, -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_all_documents_of_a_folder(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").select("lang", "text").collect()
    want = ranked_by_hand(rows)
    assert len({r[0] for r in want}) > 1
    assert sorted(map(tuple, queries.collocations(spark, small_dir).collect())) == want


def test_odd_texts_and_small_stripes(spark, monkeypatch):
    monkeypatch.setattr(phrases, "text_slices", lambda column: ([t or b""] for t in column.cast("binary").to_pylist()))
    rng = random.Random(5)
    words = ["New", "york", "city", "of", "the", "Été", "x,y", "a\tb", "end.\n", "?", "  "]
    rows = [(rng.choice(["en", "fr", None, "und"]), " ".join(rng.choices(words, range(11, 0, -1), k=rng.randrange(40))))
            for _ in range(150)]
    rows += [("en", None), ("fr", ""), (None, "\n\n"), *rows[:9], ("en", "so long " * 30_000)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n long, phrase string")
    found = phrases.collocations(docs, least=3, top=40)
    assert sorted(map(tuple, found.collect())) == ranked_by_hand(rows, 3, 40)


def test_no_documents(table, spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert phrases.collocations(docs).count() == 0
