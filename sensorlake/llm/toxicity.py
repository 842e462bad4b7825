"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

FTRL-proximal keeps a learning rate per feature and drives most weights to zero, so the
model is a short list of features that every task can hold.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.batches import bounded_batches, id_and_text, slices, texts_of
from sensorlake.llm.linear import SparseWeights, fit_ftrl
from sensorlake.session import reliable_checkpoint

WORD = re.compile(r"\w+")
CACHED_WORDS = 1_000_000
# Multipliers that tell word pairs from pairs with one and with two words between them.
PAIRS = ((1, 0x9E3779B1), (2, 0x85EBCA77), (3, 0xC2B2AE3D))


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        value = self[word] = zlib.crc32(word.encode("utf-8", "surrogatepass"))
        return value


def word_features(text: str, hashes: _WordHashes) -> np.ndarray:
    """Hashes of the words of ``text``, its word pairs, and pairs that skip one or two words."""
    words = WORD.findall(text.lower())
    own = np.fromiter(map(hashes.__getitem__, words), np.uint32, len(words))
    pairs = [own[:-gap] * np.uint32(factor) ^ (own[gap:] + np.uint32(gap)) for gap, factor in PAIRS if len(own) > gap]
    return np.concatenate([own, *pairs])


def fit_toxicity(documents: DataFrame, labels: DataFrame, *, sample: int = 12_000) -> SparseWeights:
    """Learn from at most ``sample`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id, toxic`` (0 or 1); null labels are ignored.
    """
    chosen = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("double").alias("toxic"))
    chosen = reliable_checkpoint(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    # The sample's ids are bounded by the parameter, so the texts need no shuffle.
    texts = bounded_batches(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in slices(batches, 1000):
            rows = [np.unique(word_features(text, hashes)).tobytes() for text in texts_of(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), pa.array(rows, pa.binary())], names=["doc_id", "toxic", "features"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(((d, y, x) for b in batches for d, y, x in zip(*(c.to_pylist() for c in b.columns), strict=True)), key=lambda r: r[:2])
        model = fit_ftrl(
            [np.frombuffer(x, np.uint32) for _, _, x in rows], np.array([y for _, y, _ in rows]),
            alpha=10.0, l1=6.0, l2=0.0, passes=12, least_rows=3,
        )
        yield pa.RecordBatch.from_arrays(
            [pa.array([x]) for x in (model.features.tobytes(), model.weights.tobytes(), model.bias)], names=["f", "w", "bias"]
        )

    hashed = texts.mapInArrow(features, "doc_id long, toxic double, features binary").repartition(1)
    model = bounded_batches(hashed).mapInArrow(fit, "f binary, w binary, bias double").first()
    return SparseWeights(np.frombuffer(model.f, np.uint32), np.frombuffer(model.w), model.bias)


def score_toxicity(documents: DataFrame, model: SparseWeights) -> DataFrame:
    """``doc_id, score, predicted`` of every whole text in ``documents`` (``doc_id, text``).

    The score is the probability of toxicity; ``predicted`` is 1 from 0.5 on.  Null and
    empty texts get the score of a text without any telling word.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in slices(batches, 1000):
            scores = pa.array([model.score(word_features(text, hashes)) for text in texts_of(batch)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], names=["doc_id", "score"])

    scored = id_and_text(documents).mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
