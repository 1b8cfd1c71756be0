"""Find credentials in texts with DataFrame and SQL functions only.

Assigned secrets, access keys and long hexadecimal strings count by themselves.
Account identifiers and random-looking strings are weak evidence: they are reported
only where a complementary part (identifier with secret, secret with endpoint) stands
beside them within the same scope, which an interval join over positions decides. A
part that overlaps the evidence does not complete it, and the path of a link is no evidence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskgrid.session import scratch_path

# Characters between the parts of one credential.
SCOPE = 200

_ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_RANDOM = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])"
           r"[A-Za-z0-9+/_-]{20,}")
_ENDPOINT = r"""(?i:\b[a-z][a-z0-9+.-]{1,9}://[^\s"'<>]+)"""
# Kind, pattern and role of each part, in the order in which spans at one position are listed.
PARTS = (
    ("assign", _ASSIGN, "secret"),
    ("access", r"AKIA[A-Z0-9]{16,}", "identifier"),
    ("hex", r"[0-9a-f]{24,}", "secret"),
    ("account", r"""(?i)(?:access[_-]?key[_-]?id|client[_-]?id|user[_-]?name|login)["']?\x20*[:=]\x20*["']?"""
                r"[A-Za-z0-9@_.+-]+", "identifier"),
    # Links are matched along, so that their paths are not taken for random strings; they do not count here.
    ("random", _ENDPOINT + "|" + _RANDOM, "secret"),
    ("endpoint", _ENDPOINT, "endpoint"),
)
STRONG = ("assign", "access", "hex")
WEAK = ("account", "random")
# What a text must hold to have any part at all; most texts are read once, for this.
_ANY = (r"(?i:password|passwd|secret|token|api_?key|key[_-]?id|client[_-]?id|user[_-]?name|login)|AKIA|://"
        r"|[0-9a-f]{24}|" + _RANDOM)


def _found(text: Column, kind: int, pattern: str) -> Column:
    """Each match of one kind: the characters before it since the last match, its own, and whether it counts.

    SQL functions give matches without positions, but the lengths of the pieces
    between them add up to the positions.
    """
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    kind_name = PARTS[kind][0]

    def part(match, i):
        counts = {"assign": F.length(F.regexp_extract(match, _ASSIGN, 2)) >= 6,
                  "random": ~match.contains("://")}.get(kind_name, F.lit(True))
        return F.struct(F.lit(kind).alias("kind"), i.alias("place"), F.length(F.get(gaps, i)).alias("gap"),
                        F.length(match).alias("size"), counts.alias("counts"))

    return F.transform(value, part)


def _text_spans(docs: DataFrame, columns: list, text_col: str, scope: int) -> tuple[DataFrame, DataFrame]:
    """The rows (``columns`` and ``digest``, null where nothing was found), and the ``spans`` of each digest."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = F.flatten(F.array(*[_found(text, i, pattern) for i, (_, pattern, _) in enumerate(PARTS)]))
    path = scratch_path(docs.sparkSession, "credential-parts")
    (docs.select(*columns, F.when(text.rlike(_ANY), found).alias("parts"),
                 F.when(text.rlike(_ANY), F.sha2(text, 256)).alias("digest"))
     .withColumn("digest", F.when(F.size("parts") > 0, F.col("digest"))).write.parquet(path))
    rows = docs.sparkSession.read.parquet(path)
    spans = _linked(_positions(rows.filter("digest is not null").dropDuplicates(["digest"])), scope)
    return rows.drop("parts"), spans.groupBy("digest").agg(F.array_sort(F.collect_list(
        F.struct("start", "order", "end", "kind"))).alias("spans"))


def credential_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """One row per input row: id and ``spans``, an array of (``start``, ``order``, ``end``, ``kind``).

    Positions count characters from 0, the end is exclusive. Spans are sorted by start,
    then by the order of ``PARTS``. A null or empty text has none. Rows with equal texts,
    whatever their ids, have equal spans, and are searched for partners once.
    """
    rows, listed = _text_spans(docs, [F.col(id_col).alias("id")], text_col, scope)
    none = F.array().cast(listed.schema["spans"].dataType)
    found = rows.filter("digest is not null").join(listed, "digest", "left")
    return (found.select("id", F.coalesce("spans", none).alias("spans"))
            .unionByName(rows.filter("digest is null").select("id", none.alias("spans")))
            .withColumnRenamed("id", id_col))


def redact_credentials(docs: DataFrame, text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """``docs`` with every credential in the texts replaced by a marker; rows and other columns stay."""
    rows, listed = _text_spans(docs, [F.struct(*docs.columns).alias("row")], text_col, scope)
    text = F.col("row")[text_col]
    masked = F.when(F.col("spans").isNull(), text).otherwise(redact(text, F.col("spans")))
    # Only the few texts with any part meet their spans; the others stay where they are.
    found = rows.filter("digest is not null").join(listed, "digest", "left").select(
        *[(masked if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])
    return rows.filter("digest is null").select("row.*").unionByName(found)


def _positions(texts: DataFrame) -> DataFrame:
    """One row per part that counts: text, ``order``, ``kind``, ``role``, ``start`` and ``end``."""
    rows = texts.select("digest", F.explode("parts").alias("_part")).select("digest", "_part.*")
    before = Window.partitionBy("digest", "kind").orderBy("place")
    end = F.sum(F.col("gap") + F.col("size")).over(before)
    kinds, roles = F.array(*[F.lit(k) for k, *_ in PARTS]), F.array(*[F.lit(r) for *_, r in PARTS])
    return (rows.withColumn("end", end).filter("counts")
            .select("digest", F.col("kind").alias("order"), F.get(kinds, F.col("kind")).alias("kind"),
                    F.get(roles, F.col("kind")).alias("role"), (F.col("end") - F.col("size")).alias("start"), "end"))


def _linked(parts: DataFrame, scope: int) -> DataFrame:
    """Strong parts, and weak ones beside a complementary part at most ``scope`` characters away.

    A part before the weak one is nearest at its end, a part after it at its start, so
    these two positions are all that is compared, however long either part is. They are
    cut into cells of ``scope`` characters. A weak part looks into each cell that its
    scope touches on either side, so the join is on text, side and cell, and only asks
    whether there is a partner.
    """
    strong = parts.filter(F.col("kind").isin(*STRONG))

    def side(name, low, high):
        return F.struct(F.lit(name).alias("side"), low.alias("low"), high.alias("high"))

    start, end = F.col("start"), F.col("end")
    weak = (parts.filter(F.col("kind").isin(*WEAK))
            .withColumn("near", F.explode(F.array(side("before", start - scope, start), side("after", end, end + scope))))
            .withColumn("cell", F.explode(F.sequence(F.floor(F.col("near.low") / scope),
                                                     F.floor(F.col("near.high") / scope)))))
    edges = F.array(F.struct(F.lit("before").alias("side"), end.alias("at")),
                    F.struct(F.lit("after").alias("side"), start.alias("at")))
    other = (parts.select(F.col("digest").alias("_digest"), F.col("role").alias("_role"), F.explode(edges).alias("_edge"))
             .withColumn("_cell", F.floor(F.col("_edge.at") / scope)))
    partner = ((F.col("digest") == F.col("_digest")) & (F.col("near.side") == F.col("_edge.side"))
               & (F.col("cell") == F.col("_cell")) & F.col("_edge.at").between(F.col("near.low"), F.col("near.high"))
               & (F.col("role") != F.col("_role")) & ((F.col("role") == "secret") | (F.col("_role") == "secret")))
    return strong.unionByName(weak.join(other, partner, "left_semi").drop("near", "cell").distinct())


def redact(text: Column, spans: Column, marker: str = "[SECRET]") -> Column:
    """The text with each run of spans replaced by ``marker``; null stays null."""
    begin = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))

    def cut(done, span):
        gap = F.greatest(span["start"] - done["at"], F.lit(0))
        out = F.concat(done["out"], F.substr(text, done["at"].cast("int") + 1, gap.cast("int")),
                       F.when((span["start"] > done["at"]) | (done["at"] == 0), F.lit(marker)).otherwise(""))
        return F.when(span["end"] <= done["at"], done).otherwise(
            F.struct(out.alias("out"), span["end"].cast("long").alias("at")))

    return F.aggregate(spans, begin, cut, lambda done: F.concat(
        done["out"], F.substr(text, done["at"].cast("int") + 1)))
