"""Emission formulas as column expressions.

End of life splits a material workload ``m`` into demolition, on-site recycling,
recycling by companies and landfilling.  The factors are emissions per unit of
workload for each route; ratios are used as given and never normalised.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Emission factors per unit of workload: demolition, on-site recycling,
# recycling by companies, landfilling.
DEMOLITION_FACTOR = 4.3577325
ONSITE_RECYCLING_FACTOR = 2.0576313
COMPANY_RECYCLING_FACTOR = 0.6189555
LANDFILLING_FACTOR = 15.7364044

# Density of glass in kg/m3, used for the workload of an opening.
GLASS_DENSITY = 2579.0


@dataclass(frozen=True)
class EndOfLifeFactors:
    demolition: float = DEMOLITION_FACTOR
    onsite_recycling: float = ONSITE_RECYCLING_FACTOR
    company_recycling: float = COMPANY_RECYCLING_FACTOR
    landfilling: float = LANDFILLING_FACTOR


DEFAULT_EOL = EndOfLifeFactors()


def _c(x: Column | str | float) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(float(x))


def eol_terms(
    m: Column | str | float,
    recycling_ratio: Column | str,
    onsite_ratio: Column | str,
    company_ratio: Column | str,
    landfilling_ratio: Column | str,
    factors: EndOfLifeFactors = DEFAULT_EOL,
) -> dict[str, Column]:
    """The four end-of-life terms for workload ``m`` and their sum."""
    m = _c(m)
    demolition = F.lit(factors.demolition) * m
    onsite = _c(recycling_ratio) * (_c(onsite_ratio) * F.lit(factors.onsite_recycling) * m)
    company = _c(recycling_ratio) * (_c(company_ratio) * F.lit(factors.company_recycling) * m)
    landfill = _c(landfilling_ratio) * F.lit(factors.landfilling) * m
    return {
        "demolition": demolition,
        "onsite": onsite,
        "company": company,
        "landfill": landfill,
        "total": demolition + onsite + company + landfill,
    }


def end_of_life(m, recycling_ratio, onsite_ratio, company_ratio, landfilling_ratio,
                factors: EndOfLifeFactors = DEFAULT_EOL) -> Column:
    return eol_terms(m, recycling_ratio, onsite_ratio, company_ratio, landfilling_ratio, factors)["total"]


def envelope_embodied(embodied_carbon, thickness, opaque_area, density) -> Column:
    """Embodied emission of one layer: carbon x thickness x opaque area x density."""
    return _c(embodied_carbon) * _c(thickness) * _c(opaque_area) * _c(density)


def opening_embodied(embodied_carbon, area) -> Column:
    """Embodied emission of one opening: carbon x opening area."""
    return _c(embodied_carbon) * _c(area)


def opening_type(year: Column | str, surface_type: Column | str) -> Column:
    """``Skylight`` for roofs of buildings from 2020 on, else ``Window``."""
    return F.when((_c(year) >= 2020) & (_c(surface_type) == "Roof"), F.lit("Skylight")).otherwise(F.lit("Window"))
