"""Tables that one run of an operator writes for itself, in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbancarbon.session import run_dir


class Workspace:
    """Holds the intermediate tables of one run; a lost executor costs a read, not a new computation.

    ``result`` writes the last table outside and then deletes the others, which this object alone has made.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = run_dir(spark, job)
        self.tables = 0

    def save(self, table: DataFrame) -> DataFrame:
        self.tables += 1
        path = f"{self.path}/steps/{self.tables}"
        table.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)

    def result(self, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{self.path}/result")
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/steps")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        return self.spark.read.schema(table.schema).parquet(f"{self.path}/result")
