"""Declared schemas of the raw inputs, and a checked reader for them.

Every raw table is read by name from a folder of Parquet files. The declared
schema is checked against the file's schema before any work runs, so a feed
whose layout changed fails fast instead of producing silent nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    # City CA's typed feed: one row per record version.
    "typed_feed": _schema(
        ("record_id", _L), ("case_number", _S), ("date_text", _S), ("block_address", _S),
        ("iucr", _S), ("primary_type", _S), ("description", _S), ("location_description", _S),
        ("arrest", _B), ("domestic", _B), ("ward", _I), ("census_tract", _I),
        ("latitude", _D), ("longitude", _D), ("updated_on", T.TimestampNTZType()),
    ),
    # City CB's free-text feed.
    "text_feed": _schema(
        ("report_no", _L), ("date_reported", _S), ("date_occurred", _S), ("time_occurred", _I),
        ("area_name", _S), ("crime_code_description", _S), ("premise_description", _S),
        ("location_text", _S),
    ),
    "tract_bounds": _schema(
        ("tract_geoid", _L), ("city_code", _S), ("tractce10", _S), ("geometry_type", _S),
        ("coordinates", _S),
    ),
    "census_pop": _schema(("census_block", _S), ("census_block_full", _L), ("total_population", _I)),
    "block_geoms": _schema(
        ("geoid10", _L), ("statefp10", _S), ("countyfp10", _S), ("tractce10", _S),
        ("blockce10", _S), ("name10", _S), ("tract_bloc", _S), ("the_geom", _S),
    ),
    "zip_areas": _schema(
        ("zcta5ce10", _S), ("city_code", _S), ("geometry_type", _S), ("coordinates", _S),
    ),
    "projected_tracts": _schema(("objectid", _L), ("shape_wkt", _S)),
    "projected_pop": _schema(("objectid", _L), ("pop", _I)),
    "city_registry": _schema(
        ("city_code", _S), ("city_name", _S), ("state", _S), ("country", _S),
        ("centre_lat", _D), ("centre_lon", _D),
    ),
    "offense_aliases": _schema(
        ("category", _S), ("severity", _I), ("ppo", _S), ("violence", _S), ("alias", _S),
        ("listed_order", _I),
    ),
    "premise_aliases": _schema(
        ("key1", _S), ("key2", _S), ("key3", _S), ("locgroup", _S), ("alias", _S),
        ("listed_order", _I),
    ),
    "advice_requests": _schema(
        ("request_id", _L), ("kind", _S),
        ("location", T.StructType([T.StructField("x", _D), T.StructField("y", _D)])),
        ("start_date", T.DateType()), ("end_date", T.DateType()),
    ),
}


class SchemaMismatch(ValueError):
    """A raw table lacks a declared column or stores it with another type."""


def check_schema(df: DataFrame, declared: T.StructType, name: str = "table") -> DataFrame:
    """Check ``df`` against ``declared`` and return it projected to the declared columns.

    Extra columns are dropped; a missing column or a different type raises
    ``SchemaMismatch``. The check reads only metadata.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(f"{field.name} is {actual[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[field.name for field in declared.fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``root``/``name``.parquet and check its schema."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    declared = RAW_SCHEMAS.get(name)
    return check_schema(df, declared, name) if declared is not None else df


class Tables:
    """Lazy access to the raw tables under one folder: ``Tables(spark, root).typed_feed``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
