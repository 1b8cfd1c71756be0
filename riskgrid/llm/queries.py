"""Corpus jobs over a folder of tables: each applies one operator to its whole table.

Every function takes the session and the folder that holds ``documents.parquet`` and
the tables beside it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrid.llm import credentials, decontamination, graded_quality, language, near_duplicates, packing, personal_data, phrases, pieces, quality_rules, ranked_search, repeated_passages, tokens

MAX_TOKENS = 1024
VOCABULARY = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary(name: str = VOCABULARY) -> str:
    """Path of a public vocabulary file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, root, "documents"))


def contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many of each document's words stand in benchmark passages, and a digest of the items found."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    hits = decontamination.benchmark_hits(docs, _table(spark, root, "benchmark")).select("doc_id", "hits.*")
    n_hit = F.aggregate("runs", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       (n_hit > 0).alias("contaminated"))


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Words, symbols and repetition of each document, and whether the quality rules keep it."""
    docs = _table(spark, root, "documents")
    return quality_rules.quality_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "repeat_chars", "line_chars")


def _listed(spans) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number(spans: str, kind: str) -> Column:
    """How many spans are of the kind, as column n_<kind>."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def credentials_found(spark: SparkSession, root: str) -> DataFrame:
    """Number and place of the credentials in each document."""
    found = credentials.credential_spans(_table(spark, root, "documents"))
    strong = F.filter("spans", lambda s: s["kind"].isin(*credentials.STRONG))
    return found.select("doc_id", *[_number("spans", k) for k in credentials.STRONG],
                        F.sha2(_listed(strong), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def expected_quality(spark: SparkSession, root: str) -> DataFrame:
    """Expected quality grade of each document, and whether it is likely of the best grade.

    Rated documents are toxic (0), of low quality (1) or good (2).
    """
    docs = _table(spark, root, "documents").select("doc_id", "text")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    rated = docs.join(_table(spark, root, "labels").select("doc_id", grade.alias("grade")), "doc_id")
    model = graded_quality.train(rated)
    found = docs.select("doc_id", graded_quality.grade_struct(F.col("text"), model, 2).alias("_grade"))
    return found.select("doc_id", "_grade.*", (F.col("_grade.tail") >= 0.5).alias("kept"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document's text, learned from three quarters of the labelled documents."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.train(docs.filter(~held_out), vocabulary(PIECES))
    return (docs.select("doc_id", held_out.alias("held_out"), language.predict(F.col("text"), model).alias("_found"))
            .select("doc_id", "held_out", F.col("_found.language").alias("lang_pred"), "_found.score"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 2,048 tokens."""
    return packing.pack(_table(spark, root, "documents"), vocabulary())


def benchmark_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that score highest for the terms of each benchmark item."""
    return ranked_search.best_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def personal_data_found(spark: SparkSession, root: str) -> DataFrame:
    """Number and place of personal data in each document; the numbers count spans of strict form."""
    found = personal_data.personal_spans(_table(spark, root, "documents"))
    return found.select("doc_id", *[_number("strict", k) for k in personal_data.KINDS],
                        F.sha2(_listed(F.col("strict")), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the passages of 50 bytes that an earlier one has."""
    left = repeated_passages.remove_repeated(_table(spark, root, "documents"))
    removed = F.aggregate("runs", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("runs").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of each document's SentencePiece ids, and a digest of the text decoded from them."""
    model = vocabulary(PIECES)
    ids = F.col("ids")
    return pieces.encode_pieces(_table(spark, root, "documents"), model).select("doc_id", F.size(ids).cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2(pieces.decoded(spark, model, ids), 256).alias("decoded_sha256"))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document of its near-duplicate group."""
    found = near_duplicates.near_duplicates(_table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))


def token_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1,024 tokens."""
    return tokens.token_counts(_table(spark, root, "documents"), vocabulary(), MAX_TOKENS)
