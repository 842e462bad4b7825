"""Reading the input tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.functions.rules import SensorRules


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_rules(spark: SparkSession, data_dir: str, name: str = "sensor_rules") -> SensorRules:
    return SensorRules.from_dataframe(read_table(spark, data_dir, name))


def stream_source_options(spark: SparkSession, path: str) -> tuple[str, dict[str, str]]:
    """Folder and options for a file stream over ``path``, on whatever store it lies.

    A file stream watches a folder; a single Parquet file is streamed by
    watching its folder with a glob filter on its name.
    """
    path = path.rstrip("/")
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile():
        folder, name = path.rsplit("/", 1)
        return folder, {"pathGlobFilter": name}
    return path, {}
