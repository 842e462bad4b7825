"""The corpus operators applied to the tables of a data folder.

Each function takes the session and the folder that holds the tables, and returns one
operator's result over a whole table with the parameters used in production.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import (
    alignment,
    harmonic_packing,
    html_text,
    mixing,
    near_duplicates,
    quality,
    repeated_passages,
    secrets,
    token_rows,
    toxicity,
    vector_duplicates,
    vector_search,
    whitening,
)
from sensorlake.llm.tokens import read_tokenizer

TOKENIZER = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def default_pieces() -> bytes:
    """The sentencepiece model in the same folder."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECES), "rb") as file:
        return file.read()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four fifths of them."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")

    def held_out() -> Column:
        return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))

    model = toxicity.fit_toxicity(documents, labels.where(~held_out()))
    return toxicity.score_toxicity(documents, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens."""
    return harmonic_packing.pack_harmonic(table(spark, data_dir, "documents"), default_tokenizer())


def packed_token_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed rows of 2,048 token ids."""
    return token_rows.pack_token_rows(table(spark, data_dir, "documents"), default_tokenizer())


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector with all others."""
    embeddings = table(spark, data_dir, "embeddings")
    return vector_search.top_k(embeddings, embeddings.where("vec_id % 20 = 0"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"), words=3, percent=85)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words to take of each document so that sources weigh 1, 2, 3, repeating."""
    return mixing.mix_sources(table(spark, data_dir, "documents"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors whose cosine is at least 0.95."""
    return vector_duplicates.near_duplicate_vectors(table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return html_text.extract_text(table(spark, data_dir, "pages"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secrets.scan_secrets(table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt without labels."""
    return quality.score_quality(table(spark, data_dir, "documents"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 uncorrelated components of every vector."""
    return whitening.whiten(table(spark, data_dir, "embeddings"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary correspond in every document."""
    return alignment.align_tokens(table(spark, data_dir, "documents"), default_tokenizer(), default_pieces())


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere."""
    kept = repeated_passages.drop_repeated_passages(table(spark, data_dir, "documents"))
    return kept.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
