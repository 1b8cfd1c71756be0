"""From raw documents to training sequences, in five stages.

Each stage takes the session, the documents that the stage before it left, and the
folder of tables. ``run`` writes every stage's result as Parquet in the shared
checkpoint folder and reads it again for the next, so that a lost executor costs at
most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrid.llm import credentials, decontamination, near_duplicates, packing, quality_rules, queries
from riskgrid.session import scratch_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return docs.filter(quality_rules.quality_struct(F.col("text"))["kept"])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, once if its row is repeated.

    Rows that share an id are told apart by their text, then by their other columns, so
    different texts under one id both stay. Documents without an id cannot be told
    apart and stay.
    """
    others = F.to_json(F.struct(*[c for c in docs.columns if c != "text"]))
    key = F.struct("doc_id", F.coalesce(F.sha2("text", 256), F.lit("")).alias("text"), F.sha2(others, 256).alias("others"))
    keyed = docs.withColumn("_key", F.when(F.col("doc_id").isNotNull(), key))
    groups = near_duplicates.near_duplicates(keyed, id_col="_key")
    first = groups.filter("_key = component").select(F.col("_key").alias("_first")).distinct()
    kept = keyed.join(first, F.col("_key") == F.col("_first"), "left_semi").dropDuplicates(["_key"]).drop("_key")
    return kept.unionByName(docs.filter("doc_id is null"))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    hits = decontamination.benchmark_hits(docs, items, out="_benchmark_hits")
    return hits.filter(F.size("_benchmark_hits.runs") == 0).drop("_benchmark_hits")


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the credentials in the texts by a marker; every document stays."""
    masked = credentials.redact_credentials(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack(docs, queries.vocabulary())


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_texts),
    ("secret scan", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of the documents that all stages keep."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
