"""Personal data by weak supervision: labelers vote on candidate spans, a classifier decides.

E-mail and IP addresses, card and phone numbers of strict form always count. Looser
candidates (numbers of such length, addresses written out in words) are judged
by simple labelers: format and checksum patterns, gazetteers, and the words around.
Expectation-maximisation over the whole corpus estimates how reliable each labeler is,
and its verdicts train a classifier of span shapes, which decides on the loose ones.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgrid.llm.batches import text_struct
from riskgrid.session import scratch_path

KINDS = ("email", "ip", "card", "phone")
LOOSE = ("number", "written_address")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?<![0-9A-Za-z.+-])[0-9](?:[ ().-]{0,2}[0-9]){8,18}(?![0-9A-Za-z])")
_DOT = re.compile(r" dot |\(dot\)|\[dot\]", re.I)
_WRITTEN = re.compile(r"[\w.+-]{1,64} ?(?:\(at\)|\[at\]|(?<= )at) ?[\w-]{1,63}(?: ?(?:\(dot\)|\[dot\]|(?<= )dot) ?[A-Za-z]{2,24})+",
                      re.I)

# Public suffixes, calling codes and first digits of card networks, the gazetteers of the labelers.
_SUFFIXES = ("ch", "com", "de", "edu", "es", "eu", "fr", "gov", "info", "io", "net", "org", "uk", "us")
_CALLING = ("1", "33", "34", "39", "41", "43", "44", "49", "52", "54")
_NETWORKS = ("2", "3", "4", "5", "6")
_NEAR = re.compile(r"mail|phone|tel|mobil|call|contact|kontakt|card|karte|carte|tarjeta|correo|konto|cuenta|compte", re.I)
_OTHER_USE = re.compile(r"(?:version|isbn|issn|doi|rfc|order|invoice|[=/#_$%&])\s*[\"']?$", re.I)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether the digits pass the checksum of payment cards."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _emails(text: str):
    """Leftmost addresses: grown from each @, so that long runs of characters are read once."""
    end, at = 0, text.find("@")
    while at >= 0:
        start, domain = at, _DOMAIN.match(text, at)
        while domain and start > end and text[start - 1] in _LOCAL:
            start -= 1
        if domain and start < at:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of each span of strict form, sorted."""
    out = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            out.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            out.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            out.append((m.start(), 3, m.end()))
    return sorted(out)


def loose_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of spans that may be personal data."""
    out = [(m.start(), 0, m.end()) for m in _NUMBER.finditer(text)]
    end = 0
    for dot in _DOT.finditer(text):
        if dot.start() >= end and (m := _WRITTEN.search(text, max(end, dot.start() - 140), dot.end() + 80)):
            end = m.end()
            out.append((m.start(), 1, end))
    return out


def _shape(text: str, start: int, end: int, address: bool) -> str:
    """What the classifier sees of a span: its features, from a small fixed set."""
    value = text[start:end]
    digits = _digits(value)
    checksum = "unsummed" if not 14 <= len(digits) <= 19 else "valid" if luhn(digits) else "invalid"
    return " ".join([
        "address" if address else "number", f"digits{min(len(digits), 20)}", checksum, "plus" * value.startswith("+") or "noplus",
        "gaps" * any(c in value for c in " -()") or "solid", "dots" * ("." in value) or "nodots"])


def _votes(text: str, start: int, end: int, address: bool) -> list[int]:
    """One vote per labeler: 1 personal, -1 not, 0 abstains."""
    value, before = text[start:end], text[max(0, start - 30):start]
    digits = _digits(value)
    if address:
        form, known = 1, 1 if re.split(r"\W+", value.lower())[-1] in _SUFFIXES or "@" in value else -1
        checksum = 0
    else:
        form = 1 if len(digits) in (15, 16) or value[0] == "+" else -1 if len(digits) < 10 else 0
        checksum = (1 if luhn(digits) else -1) if 14 <= len(digits) else 0
        known = 1 if value.lstrip("+").startswith(_CALLING if value[0] == "+" else _NETWORKS) else -1
    return [form, checksum, known, 1 if _NEAR.search(before) else 0, -1 if _OTHER_USE.search(before) else 0]


SPANS = "array<struct<start int, kind int, end int>>"
FOUND = (f"strict {SPANS}, loose array<struct<start int, kind int, end int, shape string>>, "
         "votes array<struct<shape string, votes string>>")


def _measure(texts: list[bytes]) -> dict[str, list]:
    out = {"strict": [], "loose": [], "votes": []}
    for data in texts:
        strict, loose, votes = [], [], []
        if data.translate(None, b"0123456789@") != data or b"dot" in data.lower():
            text = data.decode("utf-8", "replace")
            strict = strict_spans(text)
            taken = sorted((a, b) for a, _, b in strict)
            starts = np.array([a for a, _ in taken])
            ends = np.maximum.accumulate([b for _, b in taken]) if taken else starts
            for a, kind, b in loose_spans(text):
                i = int(np.searchsorted(starts, b)) if taken else 0
                if not i or ends[i - 1] <= a:
                    loose.append((a, kind, b, _shape(text, a, b, kind == 1)))
            for a, b, address in [*((a, b, k == 1) for a, k, b, _ in loose),
                                  *((a, b, k == 0) for a, k, b in strict if k != 1)]:
                votes.append((_shape(text, a, b, address), ",".join(map(str, _votes(text, a, b, address)))))
        out["strict"].append([dict(zip(("start", "kind", "end"), s)) for s in strict])
        out["loose"].append([dict(zip(("start", "kind", "end", "shape"), s)) for s in loose])
        out["votes"].append([dict(zip(("shape", "votes"), v)) for v in votes])
    return out


def labeler_reliability(votes: np.ndarray, times: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each row of votes is personal data, by expectation-maximisation.

    Each labeler has a chance of each vote for true and for false spans; these and the
    share of true spans are estimated from how often the rows of votes occur.
    """
    belief = np.clip(0.5 + 0.2 * votes.sum(1), 0.05, 0.95)
    for _ in range(rounds):
        log = np.zeros((len(votes), 2))
        for side, weight in enumerate((times * (1 - belief), times * belief)):
            log[:, side] = np.log(weight.sum() + 1)
            for labeler in votes.T:
                chance = np.array([weight[labeler == v].sum() + 0.5 for v in (-1, 0, 1)])
                log[:, side] += np.log(chance / chance.sum())[labeler + 1]
        belief = 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -50, 50)))
    return belief


def train_shapes(shapes: list[str], belief: np.ndarray, times: np.ndarray, rounds: int = 300) -> dict[str, float]:
    """Logistic regression from the features of a shape to the believed labels; a probability per shape."""
    names = sorted({f for s in shapes for f in s.split()})
    rows = np.array([[n in s.split() for n in names] for s in shapes], float).reshape(len(shapes), len(names))
    weights, share = np.zeros(len(names)), times / max(times.sum(), 1)
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-(rows * weights).sum(1)))
        weights -= 4 * ((rows * (share * (guess - belief))[:, None]).sum(0) + 1e-4 * weights)
    return dict(zip(shapes, (1 / (1 + np.exp(-(rows * weights).sum(1)))).tolist()))


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", accept: float = 0.5) -> DataFrame:
    """One row per input row: id, ``strict`` and ``spans``, arrays of (``start``, ``order``, ``end``, ``kind``).

    ``strict`` has the spans of strict form; ``spans`` also those that the classifier
    gives at least ``accept``. Positions count characters from 0, the end is exclusive.
    Null and empty texts have no spans. The driver sees only the numbers of distinct
    shapes and votes, which their small feature sets bound.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "personal-data")
    (docs.select(F.col(id_col).alias("id"), text_struct(_measure, FOUND)(F.col(text_col)).alias("_found"))
     .select("id", "_found.*").write.parquet(path))
    found = spark.read.parquet(path)
    table = (found.select(F.explode("votes").alias("_vote")).groupBy("_vote.shape", "_vote.votes").count()
             .orderBy("shape", "votes").collect())
    accepted = []
    if table:
        votes = np.array([[int(v) for v in r["votes"].split(",")] for r in table])
        times = np.array([r["count"] for r in table], float)
        chance = train_shapes([r["shape"] for r in table], labeler_reliability(votes, times), times)
        accepted = sorted(s for s, p in chance.items() if p >= accept)
    judged = F.filter("loose", lambda s: s["shape"].isin(accepted) if accepted else F.lit(False))
    strict = _named(F.col("strict"), KINDS, 0)
    return found.select(F.col("id").alias(id_col), strict.alias("strict"),
                        F.array_sort(F.concat(strict, _named(judged, LOOSE, len(KINDS)))).alias("spans"))


def _named(spans: Column, kinds: tuple[str, ...], first: int) -> Column:
    names = F.array(*[F.lit(k) for k in kinds])
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (s["kind"] + first).alias("order"),
                                                 s["end"].alias("end"), F.get(names, s["kind"]).alias("kind")))
