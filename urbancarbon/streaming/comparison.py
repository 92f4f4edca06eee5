"""The census comparison kept current while edited footprints arrive.

Footprint rows are read as a file stream and folded into one streaming
aggregate per postal prefix (the same summary the batch comparison uses); Spark
keeps the running per-prefix counts and sums in its state store, checkpointed,
so a restart resumes without losing or repeating rows.  After every micro-batch
the whole comparison table, at most one row per prefix, is recomputed from that
state and the fixed census and written over the previous one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import census as C
from ..session import run_dir
from ..sources.tables import read_table, stream_source


def footprint_stream(spark: SparkSession, landing: str, schema, glob: str | None = None,
                     files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def run_comparison_stream(spark: SparkSession, landing: str, census: DataFrame, output: str, checkpoint: str,
                          schema, glob: str | None = None, files_per_batch: int | None = None) -> None:
    """Fold everything landed so far into the per-prefix state and rewrite ``output``; then stop."""
    summary = C.prefix_summary(footprint_stream(spark, landing, schema, glob, files_per_batch))

    def rewrite(state: DataFrame, batch_id: int) -> None:
        C.comparison_from_summary(state, census).write.mode("overwrite").parquet(output)

    query = (summary.writeStream.outputMode("complete").foreachBatch(rewrite)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def comparison_stream(spark: SparkSession, root: str, output: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Stream the ``footprints`` table into the census comparison; return the final table."""
    out = output or run_dir(spark, "comparison_stream")
    schema = read_table(spark, root, "footprints").schema
    landing, glob = stream_source(spark, root, "footprints")
    run_comparison_stream(spark, landing, read_table(spark, root, "census"), f"{out}/comparison",
                          checkpoint or f"{out}/_checkpoint", schema, glob=glob)
    return spark.read.parquet(f"{out}/comparison")
