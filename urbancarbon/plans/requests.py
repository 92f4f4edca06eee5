"""Emission request jobs: ingest, reject, de-duplicate, assess, report and record.

Every job reads the landed ``requests`` table of a folder (plus the catalogues
for the assessment) and returns a DataFrame.  Jobs that write take an output or
store folder; by default a new folder below the shared work folder is used.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import assessment as A
from ..operators import report as P
from ..operators import request_errors as E
from ..operators import requests as R
from ..session import run_dir, spread
from ..sources import result_store as S
from ..sources.tables import read_table
from ..sources.writers import write_csv, write_parquet

CATALOGUES = ("use_mapping", "archetypes", "constructions", "materials", "glazing")
RESULT_COLUMNS = ["fingerprint", "feature_pos", "reason", *A.METRICS]


@dataclass(frozen=True)
class Catalogues:
    use_mapping: DataFrame
    archetypes: DataFrame
    constructions: DataFrame
    materials: DataFrame
    glazing: DataFrame

    @staticmethod
    def read(spark: SparkSession, root: str) -> "Catalogues":
        return Catalogues(*(read_table(spark, root, name) for name in CATALOGUES))


def assessment_basis(cat: Catalogues, params: A.AssessmentParameters) -> str:
    """A hash of everything besides the requests that the figures depend on."""
    parts = [repr(params)]
    for table in vars(cat).values():
        rows = F.xxhash64(F.to_json(F.struct(*sorted(table.columns)), {"ignoreNullFields": "false"})).cast("decimal(38,0)")
        parts.append(repr(table.agg(F.count(F.lit(1)), F.sum(rows)).first()[:]))
    return hashlib.sha256("|".join(parts).encode()).hexdigest()


def landed_requests(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "requests"))


CHECKED_COLUMNS = ["request_id", "received_at", "export_format", "stage", "features", "collection_type"]


def parsed_requests(spark: SparkSession, root: str) -> DataFrame:
    """Checked requests, written once below the shared folder and read back.

    Later steps explode the typed features and join on them; reading them from
    the written table parses each payload once and keeps the parse out of the
    lineage of every later stage.
    """
    path = write_parquet(R.parse_requests(landed_requests(spark, root)).select(*CHECKED_COLUMNS),
                         f"{run_dir(spark, 'checked_requests')}/checked")
    return spark.read.parquet(path)


def validate_requests(parsed: DataFrame, output: str) -> tuple[str, str]:
    """Write accepted features and the quarantine of refused requests below ``output``.

    ``parsed`` is the written table of ``parsed_requests``, so each payload is
    parsed once even though two tables come out of it.
    """
    features = write_parquet(R.accepted_features(parsed), f"{output}/features")
    quarantine = write_parquet(R.rejected_requests(parsed), f"{output}/quarantine")
    return features, quarantine


def ingest_requests(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Accepted request features, one row per feature; refusals go to a quarantine table."""
    out = output or run_dir(spark, "ingest_requests")
    features, _ = validate_requests(parsed_requests(spark, root), out)
    return spark.read.parquet(features).select(*R.FEATURE_COLUMNS)


def reject_requests(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Refused requests with the first check each fails, read from the quarantine table."""
    out = output or run_dir(spark, "reject_requests")
    _, quarantine = validate_requests(parsed_requests(spark, root), out)
    return spark.read.parquet(quarantine).select("request_id", "stage", "received_at")


def request_field_errors(spark: SparkSession, root: str) -> DataFrame:
    """Every broken field of the requests whose payload is JSON but breaks the request format."""
    refused = parsed_requests(spark, root).where(F.col("stage") == "schema").select("request_id")
    return E.request_field_errors(read_table(spark, root, "requests").join(refused, "request_id", "left_semi"))


def dedupe_requests(spark: SparkSession, root: str) -> DataFrame:
    return R.dedupe_requests(R.accepted_requests(parsed_requests(spark, root)))


def request_archetypes(spark: SparkSession, root: str) -> DataFrame:
    feats = R.accepted_features(parsed_requests(spark, root))
    out = A.request_archetypes(feats, read_table(spark, root, "use_mapping"), read_table(spark, root, "archetypes"))
    return out.select("request_id", "feature_pos", "catalogue_function", "period", "wall_code", "reason")


def _assess(features: DataFrame, cat: Catalogues, params: A.AssessmentParameters) -> DataFrame:
    return A.assess_buildings(features, cat.use_mapping, cat.archetypes, cat.constructions, cat.materials,
                              cat.glazing, params)


def assess_buildings(spark: SparkSession, root: str,
                     params: A.AssessmentParameters = A.DEFAULT_PARAMETERS) -> DataFrame:
    """Six emission figures for every building of every accepted request."""
    feats = R.accepted_features(parsed_requests(spark, root))
    out = _assess(feats, Catalogues.read(spark, root), params)
    return out.select("request_id", "feature_pos", "feature_id", "catalogue_function", "period", "wall_code",
                      "footprint_area", "wall_area", "roof_area", "reason", *A.METRICS)


def assess_new_contents(accepted: DataFrame, cat: Catalogues, store: str,
                        params: A.AssessmentParameters = A.DEFAULT_PARAMETERS) -> DataFrame:
    """Assess the contents of ``accepted`` that the store has no result for, then record them.

    ``accepted`` is the output of ``accepted_requests``.  Each new content is
    assessed once, from its first arrival; its results are written to the store
    before its manifest row is appended.  Saved results count only if they come from
    the same parameters and catalogues.  Returns, per accepted request, its
    fingerprint, that ``basis`` and ``status``: ``new`` for the first arrival of a content
    assessed in this run, ``reused`` otherwise.
    """
    spark = accepted.sparkSession
    basis = assessment_basis(cat, params)
    known = S.read_manifest(spark, store).where(F.col("basis") == basis).select("fingerprint")
    contents = accepted.groupBy("fingerprint").agg(F.min("request_id").alias("request_id"))
    todo = contents.join(known, "fingerprint", "left_anti")
    firsts = accepted.join(todo, ["fingerprint", "request_id"], "left_semi")
    feats = R.accepted_features(firsts.withColumn("stage", F.lit(None).cast("string")))
    fp = firsts.select("request_id", "fingerprint")
    results = _assess(feats, cat, params).join(fp, "request_id").select(*RESULT_COLUMNS)
    run_id = S.new_run_id()
    S.write_results(results, store, run_id)
    S.append_manifest(R.manifest_rows(accepted.join(todo.select("fingerprint"), "fingerprint", "left_semi")),
                      store, run_id, basis)
    status = F.when(F.col("t.request_id").isNotNull(), F.lit("new")).otherwise(F.lit("reused"))
    return accepted.alias("a").join(todo.alias("t"), F.col("a.request_id") == F.col("t.request_id"), "left").select(
        F.col("a.request_id").alias("request_id"), F.col("a.fingerprint").alias("fingerprint"), F.lit(basis).alias("basis"),
        status.alias("status"))


def _checked_accepted(spark: SparkSession, root: str) -> DataFrame:
    """Accepted requests with fingerprints, from the written checked requests."""
    return R.accepted_requests(parsed_requests(spark, root))


def assess_incremental(spark: SparkSession, root: str, store: str | None = None,
                       params: A.AssessmentParameters = A.DEFAULT_PARAMETERS) -> DataFrame:
    """Per accepted request building: saved figures, reused or newly assessed.

    Contents already in the store are not assessed again; among identical
    requests of this run only the first arrival is assessed.
    """
    store = store or run_dir(spark, "emissions_store")
    accepted = _checked_accepted(spark, root)
    status = assess_new_contents(accepted, Catalogues.read(spark, root), store, params)
    saved = S.read_results(spark, store)
    return status.join(saved, ["fingerprint", "basis"]).select("request_id", "feature_pos", "fingerprint", "status",
                                                   "reason", *A.METRICS)


def run_manifest(spark: SparkSession, root: str, store: str | None = None,
                 params: A.AssessmentParameters = A.DEFAULT_PARAMETERS) -> DataFrame:
    """Assess new contents into ``store`` and return its manifest; a rerun adds no rows."""
    store = store or run_dir(spark, "emissions_store")
    accepted, cat = _checked_accepted(spark, root), Catalogues.read(spark, root)
    assess_new_contents(accepted, cat, store, params)
    return S.read_manifest(spark, store).where(F.col("basis") == assessment_basis(cat, params)).select("first_request_id", "fingerprint", "records", "created_at",
                                                "has_csv_report", "report_name")


def _request_results(spark: SparkSession, root: str, parsed: DataFrame, params: A.AssessmentParameters) -> DataFrame:
    return _assess(R.accepted_features(parsed), Catalogues.read(spark, root), params)


def _accepted_ids(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("stage").isNull()).select("request_id")


def emissions_report(spark: SparkSession, root: str, totals: str = "doubled",
                     params: A.AssessmentParameters = A.DEFAULT_PARAMETERS) -> DataFrame:
    """The 16-column report, building rows and a TOTAL row, for each request asking for CSV."""
    parsed = parsed_requests(spark, root).where(R.wants_csv(F.col("export_format")))
    return P.emissions_report(_request_results(spark, root, parsed, params), totals)


def request_emission_totals(spark: SparkSession, root: str,
                            params: A.AssessmentParameters = A.DEFAULT_PARAMETERS) -> DataFrame:
    """Per accepted request: its buildings, how many failed a catalogue lookup and why, and the summed figures.

    A request without buildings has zeros.
    """
    parsed = parsed_requests(spark, root)
    totals = _accepted_ids(parsed).join(P.request_totals(_request_results(spark, root, parsed, params)), "request_id", "left")
    return totals.fillna(0).withColumn("reasons", F.coalesce("reasons", F.array().cast("array<string>")))


def write_report_csv(report: DataFrame, output: str) -> str:
    """Write the reports of all requests as CSV files with a header, each request's rows together.

    Within a request, building rows come in order and the TOTAL row last.  Requests share files, so their number
    does not make the number of files.
    """
    ordered = report.withColumn("_total", F.col("building_index").isNull()).repartitionByRange("request_id").sortWithinPartitions(
        "request_id", "_total", "building_index").drop("_total")
    return write_csv(ordered, output)


def emissions_report_files(spark: SparkSession, root: str, output: str | None = None, totals: str = "doubled",
                           params: A.AssessmentParameters = A.DEFAULT_PARAMETERS) -> DataFrame:
    """The emission report as CSV files below ``output``, read back as a table."""
    report = emissions_report(spark, root, totals, params)
    path = write_report_csv(report, output or f"{run_dir(spark, 'emissions_report')}/report")
    return spark.read.schema(report.schema).option("header", True).option("escape", '"').option("multiLine", True).csv(path)


def write_emissions_json(spark: SparkSession, root: str, output: str | None = None,
                         params: A.AssessmentParameters = A.DEFAULT_PARAMETERS) -> DataFrame:
    """Write one JSON line per accepted request holding its buildings' six named figures, in order.

    A request without buildings has an empty list.
    """
    out = output or run_dir(spark, "write_emissions_json")
    parsed = parsed_requests(spark, root)
    doc = _accepted_ids(parsed).join(P.emissions_json(_request_results(spark, root, parsed, params)), "request_id", "left")
    doc = doc.withColumn("emissions", F.coalesce("emissions", F.lit("[]")))
    line = F.concat(F.lit('{"request_id":'), F.col("request_id").cast("string"), F.lit(',"emissions":'),
                    F.col("emissions"), F.lit("}"))
    doc.select(line.alias("value")).write.option("compression", "none").text(out)
    back = spark.read.text(out)
    return back.select(F.get_json_object("value", "$.request_id").cast("bigint").alias("request_id"),
                       F.get_json_object("value", "$.emissions").alias("emissions"))
