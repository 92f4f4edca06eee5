"""The whole-stock assessment on a small layer and catalogue with every figure worked out by hand."""

from __future__ import annotations

import os

import pytest

from urbancarbon.operators import assessment as A
from urbancarbon.operators import building_stock as B
from urbancarbon.plans import stock

RATIOS = ("recycling_ratio double, onsite_recycling_ratio double, company_recycling_ratio double, "
          "landfilling_ratio double")


def box(x, width, depth, reverse=False):
    ring = [[x, 0.0], [x + width, 0.0], [x + width, depth], [x, depth], [x, 0.0]]
    return [[ring[::-1] if reverse else ring]]


@pytest.fixture(scope="module")
def footprints(spark):
    bow_tie = [[[[300.0, 0.0], [310.0, 10.0], [310.0, 0.0], [300.0, 10.0], [300.0, 0.0]]]]
    rows = [
        (1, box(0.0, 10.0, 10.0), "A1A 1A1", "Home", "3.0", 1950),
        (2, box(0.0, 10.0, 10.0, reverse=True), "B2B 2B2", "Home", "9", 1950),  # the same shape again
        (3, box(20.0, 3.0, 4.0), "A1A 1A1", "Home", "3", 1950),  # 12 m2
        (4, box(30.0, 3.0, 5.0), " a1a1A1", "Home", "n/a", 1950),  # exactly 15 m2, no height
        (5, None, "A1A 1A1", "Home", "3", 1950),
        (6, box(50.0, 10.0, 10.0), None, "Mill", "3", 1950),
        (7, box(100.0, 20.0, 10.0), "A1A 9Z9", "Home", " 6 ", 2021),
        (8, bow_tie, "C3C 3C3", "Home", "0", 1950),  # two triangles of 25 m2
    ]
    return spark.createDataFrame(rows, "fid long, geometry array<array<array<array<double>>>>, CODE_POSTA string, "
                                       "function string, height string, year_of_construction int")


@pytest.fixture(scope="module")
def catalogues(spark):
    codes = {s: {"opaque_surface_name": "C"} for s in (A.WALL, A.ROOF, A.GROUND)}
    return {
        "use_mapping": spark.createDataFrame(
            [("use_to_hub", "Home", "residential"), ("hub_to_catalogue", "residential", "Apt")],
            "mapping string, from_label string, to_label string"),
        "archetypes": spark.createDataFrame(
            [(0, "Apt", "1941_1950", "6", codes), (1, "Apt", "2020_3000", "6", codes)],
            "archetype_pos long, function string, period_of_construction string, climate_zone string, "
            "constructions map<string, struct<opaque_surface_name: string>>"),
        "opening_ratios": spark.createDataFrame(
            [(0, 0.25, None), (1, 0.5, 0.1)], "archetype_pos long, window_ratio double, skylight_ratio double"),
        "constructions": spark.createDataFrame(
            [(0, "C", A.WALL, {"Brick": 0.5}), (1, "C", A.ROOF, {"Brick": 0.25, "Slate": 0.1}),
             (2, "C", A.GROUND, {"Brick": 1.0})],
            "construction_pos long, code string, type string, layers map<string,double>"),
        "materials": spark.createDataFrame(
            [("Brick", False, 2.0, 3.0, 0.0, 0.0, 0.0, 0.0), ("Slate", False, 4.0, 5.0, 0.0, 0.0, 0.0, 0.0)],
            f"material_name string, no_mass boolean, density double, embodied_carbon double, {RATIOS}"),
        "glazing": spark.createDataFrame(
            [("Window_C", "Window", 4.0, 0.0, 0.0, 0.0, 0.0), ("Skylight_C", "Skylight", 6.0, 0.0, 0.0, 0.0, 0.0)],
            f"glazing_key string, type string, embodied_carbon double, {RATIOS}"),
    }


@pytest.fixture(scope="module")
def assessed(footprints, catalogues):
    return B.assess_stock(B.stock_buildings(footprints), **catalogues).cache()


def test_buildings_and_reasons(assessed):
    assert {r.fid: r.reason for r in assessed.collect()} == {1: None, 4: "height", 6: "function", 7: None, 8: "height"}


def test_emissions_by_prefix(assessed):
    rows = {r.code: r for r in B.emissions_by_prefix(assessed).collect()}
    assert {c: (r.n_buildings, r.n_assessed) for c, r in rows.items()} == {
        "A1A": (2, 2), "a1a": (1, 0), None: (1, 0), "C3C": (1, 0)}
    # Building 1: walls 40 x 3 = 120, a quarter glazed. Building 7: walls 60 x 6 = 360, half glazed; roof 200, a tenth.
    assert rows["A1A"].opening_embodied_emissions == pytest.approx(30 * 4 + 180 * 4 + 20 * 6)
    brick = (90 + 180) * 0.5 + (100 + 180) * 0.25 + (100 + 200) * 1.0
    slate = (100 + 180) * 0.1
    assert rows["A1A"].envelope_embodied_emissions == pytest.approx(brick * 2 * 3 + slate * 4 * 5)
    assert all(rows["a1a"][m] == 0.0 for m in A.METRICS)


def test_materials_held(assessed, catalogues):
    found = B.stock_materials(assessed, *(catalogues[c] for c in ("constructions", "materials", "glazing"))).collect()
    rows = {(r.kind, r.item): r for r in found}
    assert len(found) == len(rows) == 4
    assert {k: r.n_buildings for k, r in rows.items()} == {
        ("layer", "Brick"): 2, ("layer", "Slate"): 2, ("opening", "Window_C"): 2, ("opening", "Skylight_C"): 1}
    assert rows["layer", "Slate"].workload == pytest.approx((100 + 180) * 0.1 * 4)
    assert rows["opening", "Window_C"].workload == pytest.approx((30 + 180) * 0.5 * 2579)
    assert rows["opening", "Skylight_C"].workload == pytest.approx(20 * 0.35 * 2579)
    assert rows["opening", "Skylight_C"].embodied == pytest.approx(120)
    assert rows["layer", "Brick"].end_of_life == pytest.approx(rows["layer", "Brick"].workload * 4.3577325)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_materials_add_up_to_the_emissions(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    city = stock.city_emissions(spark, root).collect()
    held = stock.material_stock(spark, root).collect()
    for kind, part in (("layer", "envelope"), ("opening", "opening")):
        for column, figure in (("embodied", "embodied"), ("end_of_life", "end_of_life")):
            assert sum(r[column] for r in held if r.kind == kind) == pytest.approx(
                sum(r[f"{part}_{figure}_emissions"] for r in city))


def test_buildings_are_compared_once_and_repaired_once_in_python(footprints):
    """Each step in Python holds a process of its own per task."""
    plan = B.stock_buildings(footprints)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 2


def test_assessment_adds_no_step_in_python(footprints, catalogues):
    buildings = B.stock_buildings(footprints.where("fid < 8"))  # other rows than those that are cached, whose plan would be shown instead
    plan = B.emissions_by_prefix(B.assess_stock(buildings, **catalogues))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 2
