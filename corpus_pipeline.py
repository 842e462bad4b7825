"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it left, and its result is written
before the next one reads it, so a stage can be repeated on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.llm.harmonic_packing import pack_harmonic
from sensorlake.llm.mixing import mixed_documents
from sensorlake.llm.near_duplicates import drop_near_duplicates
from sensorlake.llm.quality import drop_low_quality
from sensorlake.llm.queries import default_tokenizer, table
from sensorlake.llm.secrets import mask_secrets
from sensorlake.session import new_run_folder


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_low_quality(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop near-duplicates but for one document of each group."""
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets in the texts."""
    return mask_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources meet their target weights."""
    return mixed_documents(docs, whole=True)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 2,048."""
    return pack_harmonic(docs, default_tokenizer())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", hide_secrets),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder; returns the last one's result."""
    folder = new_run_folder(spark, "corpus")
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
