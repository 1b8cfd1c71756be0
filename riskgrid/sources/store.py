"""Versioned storage of frames and fitted models under a shared folder.

Each save writes a new version folder ``<root>/<name>/<version>``; a version
counts only once Spark has committed it (its ``_SUCCESS`` marker, or the
model's metadata, exists), so a reader never sees a half-written object and
saving under an existing name replaces it whole. Old versions are left in
place; nothing is deleted.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from riskgrid.session import checkpoint_root


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _latest(spark: SparkSession, folder: str, marker: str) -> str | None:
    fs, p, jvm = _fs(spark, folder)
    if not fs.exists(p):
        return None
    versions = sorted((s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()), reverse=True)
    for v in versions:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/{v}/{marker}")):
            return f"{folder}/{v}"
    return None


class ObjectStore:
    """Frames (Parquet) and pipeline models saved by name under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    @classmethod
    def of(cls, spark: SparkSession, root: str) -> "ObjectStore":
        """The one store that belongs to a folder of raw tables, below the shared checkpoint folder.

        Later runs, and other jobs over the same folder, find what was saved here.
        """
        label = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
        return cls(spark, f"{checkpoint_root(spark)}/riskgrid/store-{label}")

    def has(self, name: str) -> bool:
        """Whether a frame or model of this name was saved."""
        folder = f"{self.root}/{name}"
        return any(_latest(self.spark, folder, marker) for marker in ("_SUCCESS", "metadata/_SUCCESS"))

    def save_frame(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> str:
        """Save ``df`` as the new version of ``name``. A rebalance on the partition columns packs
        small partitions and splits large ones, so that file sizes follow the data."""
        path = f"{self.root}/{name}/{_new_version()}"
        rows = df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by) if partition_by else df
        rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        return path

    def members(self, name: str) -> list[str]:
        """Names of the frames saved as ``name``/<member>, such as a table's cities."""
        fs, folder, _ = _fs(self.spark, f"{self.root}/{name}")
        if not fs.exists(folder):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()]
        return sorted(n for n in names if self.has(f"{name}/{n}"))

    def load_frame(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.latest_path(name))

    def latest_path(self, name: str) -> str:
        """Folder of the latest complete version of a frame, or of files written to ``new_path``."""
        path = _latest(self.spark, f"{self.root}/{name}", "_SUCCESS")
        if path is None:
            raise FileNotFoundError(f"no saved frame named {name!r}")
        return path

    def new_path(self, name: str) -> str:
        """Folder for a new version of ``name`` that the caller writes itself, in any format."""
        return f"{self.root}/{name}/{_new_version()}"

    def append_frame(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> None:
        """Add rows to the growing table ``name``; rows stored before are neither moved nor read."""
        self.save_frame(f"{name}/{_new_version()}", df, partition_by)

    def load_appended(self, name: str) -> DataFrame | None:
        """All rows that were added to ``name``; None if there are none yet."""
        parts = [self.load_frame(f"{name}/{part}") for part in self.members(name)]
        return reduce(DataFrame.unionByName, parts) if parts else None

    def save_model(self, name: str, model: PipelineModel) -> str:
        path = f"{self.root}/{name}/{_new_version()}"
        model.write().save(path)
        return path

    def load_model(self, name: str) -> PipelineModel:
        path = _latest(self.spark, f"{self.root}/{name}", "metadata/_SUCCESS")
        if path is None:
            raise FileNotFoundError(f"no saved model named {name!r}")
        return PipelineModel.load(path)
