"""Site equipment: emission rates of machines and vehicles.  Units are carried, not converted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def machine_emissions(equipment: DataFrame) -> DataFrame:
    """work_efficiency_rate x energy_consumption_rate x emission_factor per machine; NULL if any is NULL."""
    e = F.col("work_efficiency_rate") * F.col("energy_consumption_rate") * F.col("emission_factor")
    return equipment.where(F.col("kind") == "machine").select("equipment_id", "name", e.alias("emission"))


def vehicle_emissions(equipment: DataFrame) -> DataFrame:
    """fuel_consumption_rate x carbon_emission_factor per vehicle, with no distance term."""
    e = F.col("fuel_consumption_rate") * F.col("carbon_emission_factor")
    return equipment.where(F.col("kind") == "vehicle").select("equipment_id", "name", e.alias("emission"))
