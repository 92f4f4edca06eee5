"""Layer queries: SQL statements where SQL can say it, plain-Python rules for geometry."""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

import geometry_rules as R
from urbancarbon.operators import layers as L
from urbancarbon.operators import layers_sql as S
from urbancarbon.plans import layers as J

from table_checks import assert_matches_sql, assert_same_rows

SQL_CASES = [
    (J.construction_period, S.CONSTRUCTION_PERIOD_SQL),
    (J.stock_by_period_and_use, S.STOCK_BY_PERIOD_AND_USE_SQL),
    (J.layer_counts, S.LAYER_COUNTS_SQL),
    (J.select_values, S.SELECT_VALUES_SQL),
    (J.split_layer, S.SPLIT_LAYER_SQL),
    (J.merge_layers, S.MERGE_LAYERS_SQL),
    (J.tile_layer, S.TILE_LAYER_SQL),
    (J.with_area, S.WITH_AREA_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_layer_query_matches_sql(spark, data_dir, folder, job, sql):
    root = os.path.join(data_dir, folder)
    assert_matches_sql(job(spark, root), root, sql)


def _footprints(root):
    return pq.read_table(os.path.join(root, "footprints.parquet")).to_pylist()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_invalid_geometry_report(spark, root):
    expected = [(f["fid"], *R.invalid_flags(f["geometry"])) for f in _footprints(root)]
    got = [tuple(r) for r in J.invalid_geometry_report(spark, root).collect()]
    assert_same_rows(got, expected)


def test_dedupe_and_duplicate_groups(spark, root):
    rows = _footprints(root)
    classes = defaultdict(list)
    keep = []
    for f in rows:
        c = R.canonical(f["geometry"])
        if c is None:
            keep.append((f["fid"], 1))
        else:
            classes[c].append(f)
    keep += [(min(m["fid"] for m in ms), len(ms)) for ms in classes.values()]
    assert_same_rows([tuple(r) for r in J.dedupe_geometries(spark, root).collect()], keep)
    attrs = J.DUPLICATE_ATTRIBUTES
    groups = [(min(m["fid"] for m in ms), len(ms), tuple(sorted(m["fid"] for m in ms)),
               len({tuple(m[a] for a in attrs) for m in ms}) == 1) for ms in classes.values() if len(ms) >= 2]
    got = [(r.keep_fid, r.n, tuple(r.fids), r.same_attributes)
           for r in J.duplicate_footprint_groups(spark, root).collect()]
    assert_same_rows(got, groups)
    assert any(len(g[2]) > 1 for g in groups)


def test_extrude_footprints(spark, root):
    from urbancarbon.functions.text import DECIMAL_TEXT
    import re

    expected = []
    for f in _footprints(root):
        h = (f["height"] or "").strip()
        if not re.match(DECIMAL_TEXT, h) or not f["geometry"]:
            continue
        h = float(h)
        if h <= 0:
            continue
        a = R.area(f["geometry"])
        ls = R.edge_lengths(f["geometry"])
        expected.append((f["fid"], h, a, a, len(ls), sum(x * h for x in ls)))
    got = [tuple(r) for r in J.extrude_footprints(spark, root).collect()]
    assert_same_rows(got, expected)


def test_explode_parts_and_small_footprints(spark, root):
    rows = _footprints(root)
    expected = []
    for f in rows:
        g = f["geometry"]
        if not g:
            expected.append((f["fid"], 0, None, f["CODE_POSTA"], f["function"]))
        else:
            for i, part in enumerate(g):
                expected.append((f["fid"], i, [part], f["CODE_POSTA"], f["function"]))
    got = [(r.fid, r.part_index, r.geometry, r.CODE_POSTA, r.function) for r in J.explode_parts(spark, root).collect()]
    assert_same_rows(got, expected)
    small = [(f["fid"], R.area(f["geometry"])) for f in rows
             if R.area(f["geometry"]) is None or R.area(f["geometry"]) >= 15]
    assert_same_rows([tuple(r) for r in J.drop_small_footprints(spark, root).collect()], small)


def test_canonical_form_rules(spark):
    from pyspark.sql import functions as F
    from urbancarbon.functions.geometry import canonical_geometry

    # Made-up squares: the same square started elsewhere, reversed, unclosed, with a
    # repeated point and with an extra point in the middle of an edge.
    sq = [[0.0, 0.0], [2.0, 0.0], [2.0, 2.0], [0.0, 2.0], [0.0, 0.0]]
    variants = [
        sq,
        [[2.0, 2.0], [0.0, 2.0], [0.0, 0.0], [2.0, 0.0], [2.0, 2.0]],
        sq[::-1],
        sq[:-1],
        [[0.0, 0.0], [2.0, 0.0], [2.0, 0.0], [2.0, 2.0], [0.0, 2.0]],
        [[0.0, 0.0], [1.0, 0.0], [2.0, 0.0], [2.0, 2.0], [0.0, 2.0], [0.0, 0.0]],
    ]
    df = spark.createDataFrame([([[v]],) for v in variants], "g array<array<array<array<double>>>>")
    canon = {str(r.c) for r in df.select(canonical_geometry(F.col("g")).alias("c")).collect()}
    assert len(canon) == 1


def test_lookups_and_deletions_by_id_leave_the_layer_in_place(spark):
    """A large layer is not shuffled for a set of ids that fits into every task, whatever the size below which Spark sends a table."""
    layer = spark.range(200_000).select(F.col("id").alias("fid"), F.lit("x").alias("address"))
    ids = spark.range(0, 300_000, 3).select(F.col("id").alias("fid"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    try:
        for edit, count in ((L.lookup_by_id, 66_667), (L.delete_by_id, 133_333)):
            found = edit(layer, ids)
            assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
            assert found.count() == count
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_ids_far_from_every_feature_do_not_move_the_layer(spark, monkeypatch):
    """Of very many ids, only those near features count; NULL and repeated ids behave as in any join."""
    monkeypatch.setattr(L, "FEW_IDS", 1000)
    present = [None, None, -14, -14, -13, 0, 7, 7, 8, 1_999_998, 1_999_999]
    layer = spark.createDataFrame([(fid, "x") for fid in present], "fid bigint, address string")
    ids = spark.range(-700, 3_000_000, 7).select(F.col("id").cast("int").alias("wanted"))
    ids = ids.unionByName(ids.where("wanted < 100")).unionByName(spark.sql("SELECT CAST(NULL AS INT) AS wanted"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for edit, kept in ((L.delete_by_id, lambda fid: fid is None or fid % 7), (L.lookup_by_id, lambda fid: fid is not None and fid % 7 == 0)):
            found = edit(layer, ids, id_col="wanted")
            assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
            assert_same_rows([tuple(r) for r in found.collect()], [(fid, "x") for fid in present if kept(fid)])
            # Neither a layer without ids nor one whose ids are text has such stretches.
            assert edit(layer.where("fid IS NULL"), ids, id_col="wanted").count() == (2 if kept(None) else 0)
            text = edit(layer.withColumn("fid", F.concat(F.lit("n"), "fid")), ids.select(F.concat(F.lit("n"), "wanted").alias("wanted")), id_col="wanted")
            assert text.count() == found.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
