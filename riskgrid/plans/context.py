"""Shared inputs of the jobs: raw tables, the area table and the incident rows."""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskgrid.operators.spatial import AreaIndex
from riskgrid.operators.taxonomy import Taxonomy
from riskgrid.plans.ingest import (
    INCIDENT_COLUMNS, load_boundaries, load_text_feed, load_typed_feed, locate_candidates, parse_areas,
    text_candidates, typed_candidates, write_resolved,
)
from riskgrid.session import scratch_path
from riskgrid.sources.tables import Tables


def input_version(spark: SparkSession, root: str) -> str:
    """Changes whenever a file below ``root`` is added, removed or rewritten."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files, found = fs.listFiles(path, True), []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()


class RiskData:
    """Lazily built DataFrames over one folder of raw tables.

    ``areas`` is the area table (shape, box, population per tract) and
    ``incidents`` the union of both feeds' usable incident rows. ``RiskData.of``
    shares one instance per session and folder, so the small cached lookups
    (alias tables, grid index, populated tracts) are built once however many
    jobs run, and the feeds are ingested once per version of the input files: the first job that reads
    ``incidents`` writes them as a Parquet table partitioned by city and year
    below the session's checkpoint folder, and every job reads that table,
    with city and year filters pruning partitions.
    """

    _shared: dict[tuple[str, str, str], "RiskData"] = {}

    @classmethod
    def of(cls, spark: SparkSession, root: str) -> "RiskData":
        key = (spark.sparkContext.applicationId, root, input_version(spark, root))
        if key not in cls._shared:
            cls._shared[key] = cls(spark, root, key[2])
        return cls._shared[key]

    def __init__(self, spark: SparkSession, root: str, version: str = ""):
        self.spark = spark
        self.version = version or input_version(spark, root)
        self.root = root
        self.tables = Tables(spark, root)

    @cached_property
    def areas(self) -> DataFrame:
        """The area table, cached: one row per tract, bounded by geography."""
        return load_boundaries(self.tables.tract_bounds, self.tables.census_pop).cache()

    @cached_property
    def taxonomy(self) -> Taxonomy:
        return Taxonomy(self.tables.offense_aliases, self.tables.premise_aliases)

    @cached_property
    def index(self) -> AreaIndex:
        return AreaIndex(parse_areas(self.tables.tract_bounds))

    @cached_property
    def any_city_index(self) -> AreaIndex:
        """Grid index of all tracts in one group (``_any`` = 0), for points of unknown city."""
        areas = parse_areas(self.tables.tract_bounds).withColumn("_any", F.lit(0))
        return AreaIndex(areas, group="_any")

    @cached_property
    def typed_incidents(self) -> DataFrame:
        return load_typed_feed(self.tables.typed_feed, self.taxonomy, self.index)

    @cached_property
    def text_incidents(self) -> DataFrame:
        return load_text_feed(self.tables.text_feed, self.taxonomy, self.index)

    @cached_property
    def incidents(self) -> DataFrame:
        path = f"{self._ingest_path}/table=incident"
        schema = T.StructType([self.typed_incidents.schema[c] for c in INCIDENT_COLUMNS])
        return self.spark.read.schema(schema).parquet(path).select(*INCIDENT_COLUMNS)

    @property
    def quarantine(self) -> DataFrame:
        """Rows that the ingest left out, with the ``reason``."""
        whole = self.spark.read.parquet(self._ingest_path)
        return whole.filter(F.col("table") == "quarantine").drop("table")

    @cached_property
    def _ingest_path(self) -> str:
        """Folder of both feeds' rows, written in one pass as an incident and a quarantine table."""
        path = scratch_path(self.spark, "ingest")
        candidates = typed_candidates(self.tables.typed_feed).unionByName(text_candidates(self.tables.text_feed))
        write_resolved(locate_candidates(candidates, self.index), self.taxonomy, path)
        return path
