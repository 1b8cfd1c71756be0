"""Files that cities deliver and analysts fetch: CSV with a header line, and GeoJSON boundaries.

CSV text comes through unchanged: commas, quotes, backslashes, line breaks and outer
spaces, and an empty text (quoted) stays apart from a missing one (nothing). A file
with line breaks in its text cannot be split, so large feeds should come as many files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BROKEN = "_broken"
# What a quoted empty text is read as at first, since readers take "" for missing; no text in practice.
_EMPTY = "\u0000empty\u0000"
_TIME = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header line, in parallel (one file per task)."""
    (df.write.mode("errorifexists")
     .options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
              timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with a header line under a declared schema.

    A header that differs from the schema is an error. A row that does not fit it has its
    text in the column ``_broken``, which is null for all others.
    """
    rows = (spark.read.schema(T.StructType([*schema.fields, T.StructField(BROKEN, T.StringType())]))
            .options(header=True, escape='"', multiLine=True, enforceSchema=False, mode="PERMISSIVE",
                     columnNameOfCorruptRecord=BROKEN, emptyValue=_EMPTY, timestampNTZFormat=_TIME).csv(path))

    def text(name: str) -> Column:
        return F.when(F.col(name) == _EMPTY, "").otherwise(F.col(name)).alias(name)

    return rows.select(*[text(f.name) if f.dataType == T.StringType() else F.col(f.name) for f in schema], BROKEN)


def write_geojson(features: DataFrame, path: str, by: str, properties: list[str]) -> None:
    """Write one GeoJSON feature collection for each value of column ``by``, in a folder ``by``=value.

    ``features`` has ``geometry_type`` and ``coordinates`` (JSON text, kept as it is) and the
    ``properties`` columns. A task streams a whole file, one feature to a line, in the order of the properties.
    """
    geometry = F.when(F.col("coordinates").isNotNull(), F.concat(
        F.lit('{"type":"'), "geometry_type", F.lit('","coordinates":'), "coordinates", F.lit("}"))).otherwise("null")
    lines = features.select(by, F.lit(1).alias("_part"), F.struct(*properties).alias("_order"), F.concat(
        F.lit('{"type":"Feature","properties":'),
        F.to_json(F.struct(*properties), {"ignoreNullFields": "false"}), F.lit(',"geometry":'), geometry,
        F.lit("}")).alias("value"))
    first = F.row_number().over(Window.partitionBy(by).orderBy("_order")) == 1
    lines = lines.withColumn("value", F.when(first, F.col("value")).otherwise(F.concat(F.lit(","), "value")))
    order = lines.schema["_order"].dataType
    ends = features.select(by).distinct().select(by, F.explode(F.array(
        F.struct(F.lit(0).alias("_part"), F.lit('{"type":"FeatureCollection","features":[').alias("value")),
        F.struct(F.lit(2).alias("_part"), F.lit("]}").alias("value")))).alias("e")).select(
        by, "e._part", F.lit(None).cast(order).alias("_order"), "e.value")
    (lines.unionByName(ends).repartition(by).sortWithinPartitions(by, "_part", "_order").select(by, "value")
     .write.mode("errorifexists").partitionBy(by).text(path))


class NotAFeatureCollection(ValueError):
    """A boundary file is not a GeoJSON feature collection."""


def read_geojson(spark: SparkSession, path: str) -> DataFrame:
    """The features of GeoJSON collections: ``properties`` (a map), ``geometry_type`` and ``coordinates``.

    Coordinates stay JSON text, because their depth differs between polygons and
    multipolygons. Each file is one document, read by one task.
    """
    feature = "struct<properties:map<string,string>,geometry:struct<type:string,coordinates:string>>"
    files = (spark.read.schema(f"type string, features array<{feature}>")
             .options(multiLine=True, mode="FAILFAST").json(path))
    if files.filter("type is null or type != 'FeatureCollection' or features is null").limit(1).count():
        raise NotAFeatureCollection(path)
    return (files.select(F.explode("features").alias("f"))
            .select("f.properties", F.col("f.geometry.type").alias("geometry_type"), "f.geometry.coordinates"))
