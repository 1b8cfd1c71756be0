"""Personal data, credentials, language and quality models on small invented rows."""

import math
import random
import re
from fractions import Fraction

import numpy as np
import pytest

from riskgrid.llm import credentials, graded_quality, language, personal_data
from riskgrid.llm.credentials import credential_spans, redact_credentials


def strict_by_pattern(text):
    """The strict forms as plain patterns, without regard for long texts."""

    def digits(value):
        return re.sub("[^0-9]", "", value)

    out = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if max(map(int, m[0].split("."))) <= 255]
    out += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
            if 14 <= len(digits(m[0])) <= 19 and personal_data.luhn(digits(m[0]))]
    out += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
            if 10 <= len(digits(m[0])) <= 15]
    return sorted(out)


def test_strict_spans_match_plain_patterns():
    random.seed(3)
    # Invented fragments, none of them a real address, card or phone number.
    parts = [*"a1.@+- ()9%\n", "é", "🙂", "example.com", "@b.co", "4111 1111 1111 1111", "+49 30 1234567", " at "]
    for _ in range(1500):
        text = "".join(random.choices(parts, k=50))
        assert personal_data.strict_spans(text) == strict_by_pattern(text)


def test_checksum_of_known_numbers():
    assert personal_data.luhn("4111111111111111") and not personal_data.luhn("4111111111111112")


@pytest.mark.parametrize("unit", ["a", "1", "a@", "+1(", "1.", "1 ", "a.b@c.d "])
def test_long_runs_are_read_in_linear_time(unit):
    personal_data.strict_spans(unit * 100_000)
    personal_data.loose_spans(unit * 100_000)


def test_personal_spans_of_odd_rows(table):
    # Invented contact data.
    texts = ["write to ann@example.com or +1 (555) 010-9999", "nothing here", "", None, "ann@example.com"]
    rows = {r.doc_id: r for r in personal_data.personal_spans(table(texts)).collect()}
    assert [(s.kind, s.start, s.end) for s in rows[0].strict] == [("email", 9, 24), ("phone", 28, 45)]
    assert all(set(r.strict) <= set(r.spans) for r in rows.values())
    assert [len(rows[i].spans) for i in (1, 2, 3)] == [0, 0, 0]
    assert personal_data.personal_spans(table(texts).limit(0)).count() == 0


def credentials_by_pattern(text):
    keys = "(?i:password|passwd|secret|token|api_?key)"
    out = [(m.start(), "assign", m.end()) for m in re.finditer(
        keys + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[1]) >= 6]
    out += [(m.start(), "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [(m.start(), "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(out, key=lambda s: (s[0], credentials.STRONG.index(s[1])))


def test_strong_credentials_match_plain_patterns(table):
    random.seed(8)
    # Invented fragments of configuration text; no real credentials.
    parts = ["token", "Api_Key", "password", " = ", ":", '"', "'", "abc123", "AKIA", "ABCDEF1234567890", "deadbeef" * 3,
             " ", "é", "🙂", "x", "secret", "\n"]
    texts = ["".join(random.choices(parts, k=30)) for _ in range(300)] + ["", None]
    for row in credential_spans(table(texts)).collect():
        strong = [(s.start, s.kind, s.end) for s in row.spans if s.kind in credentials.STRONG]
        assert strong == credentials_by_pattern(texts[row.doc_id] or "")


def test_weak_parts_count_only_together(table):
    value = "Ab1" + "q" * 20  # made up
    texts = [f"login: bob, see https://a.example/x and {value}", value, "login: bob",
             f"login: bob {'.' * 500} {value}", f"https://a.example/x {value}"]
    found = {r.doc_id: [s.kind for s in r.spans] for r in credential_spans(table(texts)).collect()}
    assert found == {0: ["account", "random"], 1: [], 2: [], 3: [], 4: ["random"]}


def test_a_part_does_not_complete_itself(table):
    value = "Ab1" + "q" * 20  # made up, as are the links and names
    link = "https://en.example.org/wiki/History_of_Rome_1900"
    texts = [f"See {link} for more.", f"client_id={value}", f"login: bob, see {link}",
             f"See https://en.example.org/wiki/Rome and {link} for more, or {link}?page=2.", f"{link} {value} {link}"]
    found = {r.doc_id: [s.kind for s in r.spans] for r in credential_spans(table(texts)).collect()}
    assert found == {0: [], 1: [], 2: [], 3: [], 4: ["random"]}
    masked = {r.doc_id: r.text for r in redact_credentials(table(texts)).collect()}
    assert masked == dict(enumerate([*texts[:4], f"{link} [SECRET] {link}"]))


def test_distance_to_long_parts_counts_from_their_near_end(table):
    value = "Ab1" + "q" * 20  # made up, as are the other parts
    link = "https://a.example/" + "x" * 280
    texts = [f'token="{"k" * 320}", client_id="bob"', f"{link} {value}", f"{value} {link}",
             f"{link}{' ' * 200}{value}", f"{link}{' ' * 201}{value}",
             f"{value}{' ' * 200}{link}", f"{value}{' ' * 201}{link}", f"login: bob {value * 30} {link}"]
    found = {r.doc_id: [s.kind for s in r.spans] for r in credential_spans(table(texts)).collect()}
    assert found == {0: ["assign", "account"], 1: ["random"], 2: ["random"], 3: ["random"], 4: [], 5: ["random"],
                     6: [], 7: ["account", "random"]}


def test_redaction_keeps_rows_and_columns(table):
    docs = table(['a token="abc123def" b', "clean", None, 'a token="abc123def" b', ""], ids=[1, 2, 3, 1, None])
    out = redact_credentials(docs)
    assert out.columns == docs.columns
    assert sorted(str(r.text) for r in out.collect()) == ["", "None", 'a [SECRET]" b', 'a [SECRET]" b', "clean"]


@pytest.fixture(scope="module")
def two_languages(spark):
    random.seed(9)
    syllables = {"aa": ["the", "ing", "er", "th", "on"], "bb": ["que", "ción", "os", "ado", "la"]}
    rows = [(i, " ".join("".join(random.choices(syllables[lang], k=3)) for _ in range(30)), lang)
            for i, lang in enumerate(["aa", "bb"] * 60)]
    return spark.createDataFrame([*rows, (500, None, "aa"), (501, "the", None)], "doc_id long, text string, lang string")


def test_language_of_texts_that_were_not_learned_from(two_languages, vocabulary):
    from pyspark.sql import functions as F

    model = language.train(two_languages.filter("doc_id % 3 > 0"), vocabulary("piece_bpe_32k.model"))
    rows = (two_languages.filter("doc_id % 3 = 0 and lang is not null and text is not null")
            .withColumn("found", language.predict(F.col("text"), model)).collect())
    assert len(rows) == 40 and all(r.found.language == r.lang and 0.5 < r.found.score <= 1 for r in rows)


def test_language_of_texts_without_letters(table, vocabulary):
    from pyspark.sql import functions as F

    docs = table(["12 !", None, "½ ²", "x" * 5000])
    model = language.PieceModel(["a", "x"], ["aa"])
    found = [r.f.language for r in docs.select(language.predict(F.col("text"), model).alias("f")).collect()]
    assert found == ["und", "und", "und", "aa"]
    assert language.train(docs.withColumn("lang", F.lit(None).cast("string")),
                          vocabulary("piece_bpe_32k.model")).languages == []


def test_word_likelihood_sums_over_all_segmentations():
    """Also for pieces and words of any length, against exact fractions."""
    pieces = ["a", "ab", "b", "ba", "abbaabbaab", "babababababababababa"]
    model = language.PieceModel(pieces, ["aa"])
    chance = dict(zip(pieces, map(Fraction, model.chance[:, 0])))

    def log_total(word):
        total = [Fraction(1)]
        for end in range(1, len(word) + 1):
            total.append(sum(total[end - len(p)] * c for p, c in chance.items() if word[:end].endswith(p)))
        return math.log(total[-1].numerator) - math.log(total[-1].denominator)

    words = ["a", "abba", "babab", "abbaabbaab" * 3, "ba" * 300, "abbab" * 9]
    assert np.allclose(model.log_likelihood(words)[:, 0], [log_total(w) for w in words])


def test_long_words_add_to_expected_pieces_like_short_ones(monkeypatch):
    model = language.PieceModel(["a", "ab", "b", "bab"], ["aa", "bb"])
    words, weights = ["abbab", "ba", "babbax", "a"], np.array([[1, 2], [0, 3], [4, 1], [1, 1]])
    short = model.expected_counts(words, weights)
    monkeypatch.setattr(language, "_SHORT", 1)
    assert np.allclose(model.expected_counts(words, weights), short)


def test_grades_of_held_out_texts(spark):
    from pyspark.sql import functions as F

    random.seed(10)
    filler = ["".join(random.choices("abcdefgh", k=4)) for _ in range(300)]
    marks = {0: ["awful", "horrid"], 1: ["###", "$$$"], 2: []}
    rows = [(i, " ".join(random.choices(filler, k=60) + marks[i % 3] * 2), i % 3) for i in range(360)]
    rated = spark.createDataFrame([*rows, (900, None, 1), (901, "x", None)], "doc_id long, text string, grade int")
    model = graded_quality.train(rated.filter("doc_id < 240 or doc_id >= 900"))
    assert list(model.thresholds) == sorted(model.thresholds)
    held_out = rated.filter("doc_id between 240 and 359").withColumn(
        "found", graded_quality.grade_struct(F.col("text"), model, 2)).collect()
    right = sum((r.found.tail >= 0.5) == (r.grade == 2) and round(r.found.expected_grade) == r.grade for r in held_out)
    assert right >= 0.9 * len(held_out)


def test_grades_without_ratings(table):
    from pyspark.sql import functions as F

    docs = table(["a b", None]).withColumn("grade", F.lit(None).cast("int"))
    model = graded_quality.train(docs)
    assert [r.f.tail for r in docs.select(graded_quality.grade_struct(F.col("text"), model, 2).alias("f")).collect()] == [0.5, 0.5]
