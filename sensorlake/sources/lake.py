"""Reading lake zones back, with one typed error for a zone that does not exist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensorlake.errors import ZoneNotFoundError
from sensorlake.schemas import CONSUMPTION_SCHEMA, CURATED_SCHEMA, QUARANTINE_SCHEMA, RAW_SCHEMA
from sensorlake.sources.merged import MergedFiles
from sensorlake.sources.paths import path_exists


def read_zone(
    spark: SparkSession, path: str, schema: StructType, *, missing_ok: bool = False
) -> DataFrame:
    """A zone read with its partition columns and an explicit schema.

    Folders a stream writes are read through the stream's commit log, so only
    committed files count, and where files were merged the merged ones are read.  A missing zone raises ``ZoneNotFoundError``, or
    gives an empty frame when ``missing_ok``.
    """
    if not path_exists(spark, path):
        if missing_ok:
            return spark.createDataFrame([], schema)
        raise ZoneNotFoundError(f"no lake zone at {path}")
    return MergedFiles(spark, path, schema).read()


def read_raw(spark: SparkSession, path: str, *, missing_ok: bool = False) -> DataFrame:
    return read_zone(spark, path, RAW_SCHEMA, missing_ok=missing_ok)


def read_curated(spark: SparkSession, path: str, *, missing_ok: bool = False) -> DataFrame:
    return read_zone(spark, path, CURATED_SCHEMA, missing_ok=missing_ok)


def read_consumption(spark: SparkSession, path: str, *, missing_ok: bool = False) -> DataFrame:
    return read_zone(spark, path, CONSUMPTION_SCHEMA, missing_ok=missing_ok)


def read_quarantine(spark: SparkSession, path: str, *, missing_ok: bool = False) -> DataFrame:
    return read_zone(spark, path, QUARANTINE_SCHEMA, missing_ok=missing_ok)
