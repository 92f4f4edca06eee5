"""Streaming jobs: several landings, a restart and a replayed batch give the batch results exactly once."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql import Window

from urbancarbon.plans import requests as Q
from urbancarbon.plans import validation as V
from urbancarbon.sources.tables import read_table
from urbancarbon.streaming import comparison as SC
from urbancarbon.streaming import requests as SR


def _land_in_slices(df, order, landing, n):
    """Write ``df`` as ``n`` files in arrival order; return a function landing slice k."""
    ranked = df.withColumn("_slice", F.ntile(n).over(Window.orderBy(*order)))

    def land(k):
        ranked.where(F.col("_slice") == k).drop("_slice").coalesce(1).write.mode("append").parquet(landing)
    return land


def _forget_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_stream_survives_restart_and_replay(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    landing, out, ck = (os.path.join(scratch_dir, x) for x in ("landing", "out", "ck"))
    land = _land_in_slices(read_table(spark, root, "requests"), ["received_at", "request_id"], landing, 3)
    land(1)
    land(2)
    SR.run_ingest_stream(spark, landing, out, ck, files_per_batch=1)
    land(3)
    SR.run_ingest_stream(spark, landing, out, ck, files_per_batch=1)
    _forget_last_commit(ck)
    SR.run_ingest_stream(spark, landing, out, ck, files_per_batch=1)
    _same(SR.read_features(spark, out), Q.ingest_requests(spark, root))
    _same(SR.read_quarantine(spark, out), Q.reject_requests(spark, root))


def test_assess_stream_does_no_double_work(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    landing, out, ck = (os.path.join(scratch_dir, x) for x in ("landing", "out", "ck"))
    store = os.path.join(out, "store")
    land = _land_in_slices(read_table(spark, root, "requests"), ["received_at", "request_id"], landing, 2)
    land(1)
    SR.run_assess_stream(spark, landing, root, out, store, ck)
    land(2)
    SR.run_assess_stream(spark, landing, root, out, store, ck)
    _forget_last_commit(ck)
    SR.run_assess_stream(spark, landing, root, out, store, ck)
    got = SR.read_assessed(spark, out, store)
    full = Q.assess_buildings(spark, root)
    cols = ["request_id", "feature_pos", "opening_embodied_emissions", "component_end_of_life_emissions"]
    _same(got.select(*cols), full.select(*cols))
    manifest = spark.read.parquet(os.path.join(store, "manifest"))
    assert manifest.count() == manifest.select("fingerprint").distinct().count()
    assert manifest.count() == Q.dedupe_requests(spark, root).count()


def test_comparison_stream_equals_batch_table(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    landing, out, ck = (os.path.join(scratch_dir, x) for x in ("landing", "out", "ck"))
    footprints = read_table(spark, root, "footprints")
    land = _land_in_slices(footprints, ["modified_at", "fid"], landing, 3)
    census = read_table(spark, root, "census")
    land(1)
    SC.run_comparison_stream(spark, landing, census, f"{out}/cmp", ck, footprints.schema, files_per_batch=1)
    land(2)
    land(3)
    SC.run_comparison_stream(spark, landing, census, f"{out}/cmp", ck, footprints.schema, files_per_batch=1)
    _same(spark.read.parquet(f"{out}/cmp"), V.comparison_table(spark, root))


def test_tables_of_part_files_give_the_same_rows(spark, sf0001, scratch_dir):
    """The same tables as one file each and as folders of several parts."""
    from urbancarbon.plans.layers import merge_layers
    from urbancarbon.streaming.comparison import comparison_stream
    from urbancarbon.streaming.requests import assess_stream, request_ingest_stream

    tables = ("footprints", "parcels", "land_use", "census", "requests", "use_mapping", "archetypes", "constructions",
              "materials", "glazing")
    for name in tables:
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (merge_layers, request_ingest_stream, comparison_stream, assess_stream):
        one, parts = (job(spark, root).drop("status") for root in (sf0001, scratch_dir))
        assert one.count() > 0
        assert sorted(map(repr, one.collect())) == sorted(map(repr, parts.collect())), job.__name__
