"""Continuous ingest of city CA's feed as an upserted incident table.

The feed is read as a file stream. Each micro-batch is resolved exactly as
the batch load does it (parse, classify, place) and appended to a change log
together with ``updated_on``, the rejection ``reason`` and a lateness flag.
Progress is checkpointed by Spark; after a stop, the stream resumes from the
last committed batch, and a batch replayed after a failure only appends rows
identical to ones already logged.

The incident table is the change log resolved per ``incident_id`` to its
latest version (merge on read): a later revision replaces the earlier row,
and a revision that cannot be placed removes it. Because resolution picks
one version per id, replays and restarts neither lose nor double any row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskgrid.functions.timeparse import epoch_seconds
from riskgrid.operators.spatial import AreaIndex
from riskgrid.operators.taxonomy import Taxonomy
from riskgrid.plans import ingest
from riskgrid.sources.tables import RAW_SCHEMAS

MAX_LATENESS_DAYS = 30


def start_typed_feed_stream(spark: SparkSession, source_dir: str, log_dir: str, checkpoint_dir: str,
                            taxonomy: Taxonomy, index: AreaIndex, city_code: str = "CA",
                            files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream from Parquet files in ``source_dir`` into the change log ``log_dir``."""
    stream = (spark.readStream.schema(RAW_SCHEMAS["typed_feed"])
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        candidates = ingest.typed_candidates(batch, city_code, dedupe=False)
        resolved = ingest.resolve_candidates(candidates, taxonomy, index)
        late = (epoch_seconds(F.col("updated_on").cast("timestamp_ntz"))
                - epoch_seconds(F.col("datetime"))) > MAX_LATENESS_DAYS * 86400
        rows = ingest.incident_rows(resolved, with_reason=True).withColumns({
            "late": F.coalesce(late, F.lit(False)), "batch_id": F.lit(batch_id).cast("long")})
        rows.write.mode("append").parquet(log_dir)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _latest(log: DataFrame) -> DataFrame:
    cols = [c for c in log.columns if c != "incident_id"]
    # Most records have one version: shuffling them first saves sorting each input split whole.
    return (log.repartition("incident_id").groupBy("incident_id")
            .agg(F.max_by(F.struct(*cols), F.struct("updated_on", "batch_id")).alias("_v"))
            .select("incident_id", "_v.*"))


def upserted_incidents(spark: SparkSession, log_dir: str) -> DataFrame:
    """The incident table: the latest version of each record, if it is usable."""
    latest = _latest(spark.read.parquet(log_dir))
    return latest.filter(F.col("reason").isNull()).select(*ingest.INCIDENT_COLUMNS)


def quarantined(spark: SparkSession, log_dir: str) -> DataFrame:
    """Records whose latest version was rejected, with the reason."""
    return _latest(spark.read.parquet(log_dir)).filter(F.col("reason").isNotNull())


def _hour_start(ts: Column) -> Column:
    """The full hour of a wall-clock time, in any session time zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.lit(0), F.lit(0))


def hourly_counts(spark: SparkSession, log_dir: str) -> tuple[DataFrame, DataFrame]:
    """(counts, dropped): incidents and summed severity per tract and hour over each
    record's latest accepted version (records more than 30 days late are dropped on
    arrival), and the number of rows dropped for lateness."""
    log = spark.read.parquet(log_dir)
    dropped = log.filter("late").agg(F.count(F.lit(1)).alias("dropped_late"))
    latest = _latest(log.filter(~F.col("late"))).filter(F.col("reason").isNull())
    counts = (latest.withColumn("hour_start", _hour_start(F.col("datetime")))
              .groupBy("tract_geoid", "hour_start")
              .agg(F.count_distinct("incident_id").alias("n"), F.sum("severity").cast("long").alias("severity_sum")))
    return counts, dropped
