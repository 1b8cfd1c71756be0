"""Hotspots: neighbouring areas whose values are high together beyond chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrid.operators.components import components
from riskgrid.operators.spatial import shape_edges

SIGNIFICANT = 1.96  # one-sided bound on the score of a hot area


def shared_edges(areas: DataFrame, area_id: str = "tract_geoid", group: str = "city_code") -> DataFrame:
    """(``area_id``, other) for every two areas of a group whose boundaries have an edge in common.

    Holes count, and so does an edge drawn the other way. Areas meet in an equi-join
    on the edge, which only the areas around it share.
    """
    edges = areas.select(group, area_id, F.explode(F.flatten(F.flatten(shape_edges(F.col("shape"))))).alias("e"))
    a, b = (F.struct(F.col(f"e.x{i}").alias("x"), F.col(f"e.y{i}").alias("y")) for i in (1, 2))
    ends = edges.filter(a != b).select(group, area_id, F.least(a, b).alias("low"), F.greatest(a, b).alias("high")).distinct()
    others = ends.withColumnRenamed(area_id, "other")
    return (ends.join(others, [group, "low", "high"]).filter(F.col(area_id) != F.col("other"))
            .select(area_id, "other").distinct())


def hotspots(areas: DataFrame, value: str = "risk") -> DataFrame:
    """Areas (tract_geoid, city_code, shape, ``value``) with the score of their surroundings and their hotspot.

    ``z`` compares the sum over an area and its neighbours with what as many areas of
    the city drawn at random would have, in standard deviations. It is null where all
    areas are neighbours or all values equal. Hot areas that touch form one hotspot,
    named after its lowest id.
    """
    pairs = shared_edges(areas).persist()
    values = areas.select("tract_geoid", "city_code", value)
    around = (pairs.join(values.select(F.col("tract_geoid").alias("other"), value), "other")
              .groupBy("tract_geoid").agg(F.count(F.lit(1)).cast("int").alias("neighbours"), F.sum(value).alias("_sum")))
    city = values.groupBy("city_code").agg(
        F.count(F.lit(1)).alias("_n"), F.avg(value).alias("_mean"), F.stddev_pop(value).alias("_s"),
        (F.min(value) < F.max(value)).alias("_varies"))
    n, k = F.col("_n"), F.col("neighbours") + 1
    spread = F.col("_s") * F.sqrt((n * k - k * k) / (n - 1))
    scored = (values.join(around, "tract_geoid", "left").join(city, "city_code")
              .withColumns({"neighbours": F.coalesce("neighbours", F.lit(0)), "_sum": F.coalesce("_sum", F.lit(0.0))})
              .withColumn("z", F.when(F.col("_varies") & (k < n), (F.col("_sum") + F.col(value) - k * F.col("_mean")) / spread))
              .withColumn("hot", F.coalesce(F.col("z") > SIGNIFICANT, F.lit(False))).persist())
    hot = scored.filter("hot").select("tract_geoid")
    links = (pairs.join(hot, "tract_geoid").join(hot.withColumnRenamed("tract_geoid", "other"), "other")
             .select("tract_geoid", "other").unionByName(hot.withColumn("other", F.col("tract_geoid"))))
    named = components(links, "tract_geoid", "other").select(
        F.col("node").alias("tract_geoid"), F.col("component").alias("hotspot_id"))
    return scored.join(named, "tract_geoid", "left").select(
        "city_code", "tract_geoid", value, "neighbours", "z", "hot", "hotspot_id")
