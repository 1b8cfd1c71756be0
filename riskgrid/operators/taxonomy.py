"""Offence and premise taxonomies: alias lists inverted and applied by exact match.

Alias lists are small dimension data; each is reduced to one row per alias
(the later listing wins) and attached with a broadcast hash join, so the fact
side is never shuffled. Matching is exact: case and spaces matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgrid.operators.util import broadcast_if_small

DEFAULT_CATEGORY = "OTHER OFFENSE"
DEFAULT_PREMISE = "OTHER"
PREMISE_KEYS = ("key1", "key2", "key3", "locgroup")
# Class codes used as model features: personal/property/other and violence.
PPO_CODES = {"PERSONAL": 0, "PROPERTY": 1, "OTHER": 2}
VIOLENCE_CODES = {"NON_VIOLENT": 0, "VIOLENT": 1}
PPO_ORDER = ("PERSONAL", "PROPERTY", "OTHER")
VIOLENCE_ORDER = ("NON_VIOLENT", "VIOLENT")


def alias_table(offense_aliases: DataFrame) -> DataFrame:
    """One row per alias: the category of its highest listed_order, whether it is
    listed under more than one category, and the other categories, sorted."""
    per_alias = offense_aliases.groupBy("alias").agg(
        F.max_by("category", "listed_order").alias("category"),
        F.array_sort(F.collect_set("category")).alias("_all"),
    )
    return per_alias.select(
        "alias", "category",
        (F.size("_all") > 1).alias("clash"),
        F.filter("_all", lambda c: c != F.col("category")).alias("overridden"),
    )


def category_dimension(offense_aliases: DataFrame, check: bool = False) -> DataFrame:
    """One row per category with its severity, ppo and violence.

    With ``check``, a category listed with conflicting attributes raises.
    """
    dim = offense_aliases.groupBy("category").agg(
        F.min("severity").alias("severity"), F.min("ppo").alias("ppo"),
        F.min("violence").alias("violence"),
        F.count_distinct("severity", "ppo", "violence").alias("_variants"),
    )
    if check:
        bad = dim.filter(F.col("_variants") > 1).select("category").limit(5).collect()
        if bad:
            raise ValueError("categories with conflicting attributes: "
                             + ", ".join(r["category"] for r in bad))
    return dim.drop("_variants")


def offence_lookup(offense_aliases: DataFrame) -> DataFrame:
    """alias -> category, severity, ppo, violence; the later listing wins."""
    winner = offense_aliases.groupBy("alias").agg(F.max_by("category", "listed_order").alias("category"))
    return winner.join(category_dimension(offense_aliases), "category")


def premise_lookup(premise_aliases: DataFrame) -> DataFrame:
    """alias -> key1, key2, key3, locgroup; the later listing wins."""
    return premise_aliases.groupBy("alias").agg(*[
        F.max_by(k, "listed_order").alias(k) for k in PREMISE_KEYS])


class Taxonomy:
    """Alias lookups built once from the alias lists, cached and size-checked.

    ``classify_offence`` and ``classify_premise`` attach them with one
    broadcast hash join each. Unmatched offences take the default category's
    attributes, read once from the (tiny) category dimension.
    """

    def __init__(self, offense_aliases: DataFrame, premise_aliases: DataFrame):
        self.offences = broadcast_if_small(offence_lookup(offense_aliases).cache())
        self.premises = broadcast_if_small(premise_lookup(premise_aliases).cache())
        row = (category_dimension(offense_aliases)
               .filter(F.col("category") == DEFAULT_CATEGORY).first())
        self.default = {"category": DEFAULT_CATEGORY,
                        "severity": row["severity"] if row else None,
                        "ppo": row["ppo"] if row else None,
                        "violence": row["violence"] if row else None}

    def classify_offence(self, df: DataFrame, raw: str) -> DataFrame:
        """Add category, severity, ppo, violence by exact alias match on ``raw``;
        unmatched values (and nulls) take OTHER OFFENSE and its attributes."""
        lookup = self.offences.select(
            F.col("alias").alias("_oalias"),
            *[F.col(k).alias(f"_o_{k}") for k in ("category", "severity", "ppo", "violence")])
        joined = df.join(lookup, F.col(raw) == F.col("_oalias"), "left")
        types = {"severity": "int"}
        return joined.withColumns({
            k: F.coalesce(F.col(f"_o_{k}"), F.lit(v).cast(types.get(k, "string")))
            for k, v in self.default.items()
        }).drop("_oalias", "_o_category", "_o_severity", "_o_ppo", "_o_violence")

    def classify_premise(self, df: DataFrame, raw: str) -> DataFrame:
        """Add key1, key2, key3, locgroup by exact alias match on ``raw``; null or
        unmatched values get OTHER at all four."""
        lookup = self.premises.select(F.col("alias").alias("_palias"),
                                      *[F.col(k).alias(f"_p_{k}") for k in PREMISE_KEYS])
        joined = df.join(lookup, F.col(raw) == F.col("_palias"), "left")
        return joined.withColumns({
            k: F.coalesce(F.col(f"_p_{k}"), F.lit(DEFAULT_PREMISE)) for k in PREMISE_KEYS
        }).drop("_palias", *[f"_p_{k}" for k in PREMISE_KEYS])


def classify_offence(df: DataFrame, raw: str, offense_aliases: DataFrame) -> DataFrame:
    """One-off form of ``Taxonomy.classify_offence``."""
    return Taxonomy(offense_aliases, offense_aliases.sparkSession.createDataFrame(
        [], "key1 string, key2 string, key3 string, locgroup string, alias string, listed_order int"
    )).classify_offence(df, raw)


def class_codes(ppo: Column, violence: Column) -> dict[str, Column]:
    """Integer codes of the offence class: ppo_code and violence_code."""
    ppo_map = F.create_map(*[x for k, v in PPO_CODES.items() for x in (F.lit(k), F.lit(v))])
    vio_map = F.create_map(*[x for k, v in VIOLENCE_CODES.items() for x in (F.lit(k), F.lit(v))])
    return {"ppo_code": F.try_element_at(ppo_map, ppo).cast("int"),
            "violence_code": F.try_element_at(vio_map, violence).cast("int")}


def dimension_rows(offense_aliases: DataFrame, premise_aliases: DataFrame) -> DataFrame:
    """Offence and premise dimension rows in one table (kind 'offence' or 'premise').

    Raises when a category has conflicting attributes, or when the default
    offence (OTHER OFFENSE) or the all-OTHER premise is missing.
    """
    cats = category_dimension(offense_aliases, check=True)
    offences = cats.select(
        F.lit("offence").alias("kind"), F.col("category").alias("name"), "severity", "ppo", "violence",
        *[F.lit(None).cast("string").alias(k) for k in PREMISE_KEYS])
    premises = premise_aliases.select(*PREMISE_KEYS).distinct().select(
        F.lit("premise").alias("kind"), F.col("key3").alias("name"),
        F.lit(None).cast("int").alias("severity"), F.lit(None).cast("string").alias("ppo"),
        F.lit(None).cast("string").alias("violence"), *PREMISE_KEYS)
    has_default = cats.filter(F.col("category") == DEFAULT_CATEGORY).limit(1).count() == 1
    other = F.lit(DEFAULT_PREMISE)
    has_other = premises.filter((F.col("key1") == other) & (F.col("key2") == other)
                                & (F.col("key3") == other) & (F.col("locgroup") == other)).limit(1).count() == 1
    if not has_default:
        raise ValueError(f"offence aliases lack the default category {DEFAULT_CATEGORY}")
    if not has_other:
        raise ValueError("premise aliases lack the all-OTHER premise")
    return offences.unionByName(premises)
