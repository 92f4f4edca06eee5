"""Catalogue and equipment jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import catalogue as K
from ..operators import equipment as Q
from ..sources.tables import read_table


def archetype_constructions(spark: SparkSession, root: str) -> DataFrame:
    return K.archetype_constructions(read_table(spark, root, "archetypes"))


def match_archetype(spark: SparkSession, root: str) -> DataFrame:
    return K.match_archetype(read_table(spark, root, "archetypes"))


def construction_layers(spark: SparkSession, root: str) -> DataFrame:
    return K.construction_layers(read_table(spark, root, "constructions"), read_table(spark, root, "materials")).select(
        "code", "type", "material_name", "known", "thickness", "density", "embodied_carbon", "embodied_per_m2")


def material_eol_factors(spark: SparkSession, root: str) -> DataFrame:
    return K.material_eol_factors(read_table(spark, root, "materials"))


def envelope_factors(spark: SparkSession, root: str) -> DataFrame:
    return K.envelope_factors(read_table(spark, root, "constructions"), read_table(spark, root, "materials"))


def opening_factors(spark: SparkSession, root: str) -> DataFrame:
    return K.opening_factors(read_table(spark, root, "constructions"), read_table(spark, root, "materials"),
                             read_table(spark, root, "glazing"))


def glazing_keys(spark: SparkSession, root: str) -> DataFrame:
    return K.glazing_keys(read_table(spark, root, "glazing"))


def catalogue_gaps(spark: SparkSession, root: str) -> DataFrame:
    return K.catalogue_gaps(*(read_table(spark, root, t) for t in ("archetypes", "constructions", "materials",
                                                                   "glazing")))


def map_function(spark: SparkSession, root: str) -> DataFrame:
    return K.map_function(read_table(spark, root, "footprints"), read_table(spark, root, "use_mapping"))


def machine_emissions(spark: SparkSession, root: str) -> DataFrame:
    return Q.machine_emissions(read_table(spark, root, "equipment"))


def vehicle_emissions(spark: SparkSession, root: str) -> DataFrame:
    return Q.vehicle_emissions(read_table(spark, root, "equipment"))
