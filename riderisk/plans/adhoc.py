"""Ad hoc Spark SQL queries over the master tables."""

from pyspark.sql import DataFrame, SparkSession

from riderisk.functions.origin import REGIONS
from riderisk.sources.failures import read_failures
from riderisk.sources.warehouse import read_crashes, read_trips


def register_master_views(spark: SparkSession, data_dir: str) -> None:
    """Register the temp views ``NYC_MASTER``, ``JC_MASTER``, ``collisions`` and ``failures``."""
    for region in REGIONS:
        read_trips(spark, data_dir, region).createOrReplaceTempView(f"{region}_MASTER")
    read_crashes(spark, data_dir).createOrReplaceTempView("collisions")
    read_failures(spark, data_dir).createOrReplaceTempView("failures")


def run_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run a SQL statement against the master views and lowercase the result's column names."""
    register_master_views(spark, data_dir)
    result = spark.sql(statement)
    return result.toDF(*(name.lower() for name in result.columns))
