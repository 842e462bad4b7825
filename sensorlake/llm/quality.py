"""Document quality from weak labels.

Simple heuristics each vote for keeping or rejecting a document, or abstain.
Expectation-maximisation over the votes of all documents estimates how far to trust each
heuristic, without any labelled data.  The resulting label probabilities then train a
linear scorer over hashed word shapes, which also judges texts on which the heuristics
abstain or disagree.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.batches import bounded_batches, id_and_text, slices, texts_of
from sensorlake.llm.linear import SparseWeights, fit_ftrl
from sensorlake.session import reliable_checkpoint

KEEP, ABSTAIN, REJECT = 1, 0, -1
# Chances of each vote for good and for bad documents before any are seen, worth so many documents.
EXPECTED = {KEEP: (0.979, 0.5), ABSTAIN: (0.02, 0.2), REJECT: (0.001, 0.3)}
PRIOR_ROWS = 30
# By code point, up to the last one below the surrogates; all later ones count as the last.
_CODES = [chr(c) for c in range(0xD800)]
UPPER, LOWER = np.array([c.isupper() for c in _CODES]), np.array([c.islower() for c in _CODES])
SYMBOL = np.isin(np.arange(len(_CODES)), [ord(c) for c in "#$%&*^~|<>{}\\=_@+!"])
MARKS_ALONE = re.compile(r"(?<!\S)[^\w\s]+(?!\S)")
DOUBLED_MARK = re.compile(r"([^\w\s.])\1(?!\S)")
# What a word looks like: letters and digits by class, runs shortened.
SHAPES = (
    str.maketrans({**{chr(c): "a" for c in range(97, 123)}, **{chr(c): "A" for c in range(65, 91)}, **{chr(c): "0" for c in range(48, 58)}})
)
RUNS = re.compile(r"(.)\1+")
CACHED_WORDS = 1_000_000


def vote(share: float, fine: float, bad: float) -> int:
    """Keep up to ``fine``, reject from ``bad`` on, abstain between."""
    return KEEP if share <= fine else REJECT if share >= bad else ABSTAIN


def votes(text: str) -> tuple[int, ...]:
    """The heuristics' votes on one whole text; all abstain when it has no words."""
    words = text.split()
    if not words:
        return (ABSTAIN,) * 7
    n, characters = len(words), sum(map(len, words))
    repeated = sum(a == b for a, b in zip(words, words[1:], strict=False)) / n
    codes = np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), len(_CODES) - 1)
    upper = np.count_nonzero(UPPER[codes])
    letters = upper + np.count_nonzero(LOWER[codes])
    lines = [line for line in text.split("\n") if line]
    return (
        vote(repeated, 0.05, 0.2),
        vote(upper / max(letters, 1), 0.2, 0.5),
        vote(np.count_nonzero(SYMBOL[codes]) / characters, 0.02, 0.08),
        vote(len(DOUBLED_MARK.findall(text)) / n, 0.05, 0.25),
        vote(len(MARKS_ALONE.findall(text)) / n, 0.05, 0.25),
        vote(1 - len(set(words)) / n if n >= 20 else 0.0, 0.75, 0.93),
        vote(1 - len(set(lines)) / len(lines) if len(lines) >= 4 else 0.0, 0.3, 0.7),
    )


def fit_labellers(patterns: list[tuple[tuple[int, ...], int]], *, rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The probability that a document is good, for each pattern of votes.

    ``patterns`` holds every pattern and its number of documents.  Each labeller has a
    chance of each vote for good and for bad documents.  They start from the majority and
    are re-estimated in turn with the probabilities until both agree.
    """
    if not patterns:
        return {}
    seen = np.array([p for p, _ in patterns])
    count = np.array([n for _, n in patterns], float)
    # One rejection tells more than one approval: every labeller looks for a fault of its own.
    good = np.where((seen == REJECT).any(axis=1), 0.1, 0.95)
    for _ in range(rounds):
        prior = np.clip((count * good).sum() / count.sum(), 0.02, 0.98)
        odds = np.full(len(seen), np.log(prior / (1 - prior)))
        for labeller in seen.T:
            for value, (prior_good, prior_bad) in EXPECTED.items():
                cast = labeller == value
                if_good = ((count * good)[cast].sum() + PRIOR_ROWS * prior_good) / ((count * good).sum() + PRIOR_ROWS)
                if_bad = ((count * (1 - good))[cast].sum() + PRIOR_ROWS * prior_bad) / ((count * (1 - good)).sum() + PRIOR_ROWS)
                odds[cast] += np.log(if_good / if_bad)
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return {tuple(map(int, p)): float(g) for p, g in zip(seen, good, strict=True)}


class _Shapes(dict):
    def __missing__(self, word: str) -> str:
        if len(self) > CACHED_WORDS:
            self.clear()
        shape = self[word] = RUNS.sub(r"\1", word.translate(SHAPES))[:12]
        return shape


def shape_features(text: str, shapes: _Shapes) -> np.ndarray:
    """Hashes of the common word shapes of a text, each with its share in steps, and of repetition."""
    words = text.split()
    if not words:
        return np.empty(0, np.uint32)
    common = Counter(map(shapes.__getitem__, words))
    common["<again>"] = sum(a == b for a, b in zip(words, words[1:], strict=False))
    common["<distinct>"] = len(set(words))
    features = {f"{shape} {step}" for shape, n in common.items() for step in range(1, 6) if n * 2**step >= len(words)}
    return np.array(sorted(zlib.crc32(f.encode("utf-8", "surrogatepass")) for f in features), np.uint32)


def score_quality(documents: DataFrame, *, sample: int = 12_000, threshold: float = 0.5) -> DataFrame:
    """``doc_id, quality_score, kept`` for every one of ``documents`` (``doc_id, text``).

    ``quality_score`` is the scorer's probability that the document is good; it is kept
    unless that lies below ``threshold``.  Vote statistics cover all documents; the scorer learns from at most
    ``sample`` of them, chosen by a hash of their id.  Texts without words, null ones too,
    score 0 and are rejected.  Repeated rows are scored alike, and no rows give no rows.
    """

    def cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1000):
            rows = [list(votes(text)) if text.strip() else None for text in texts_of(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.int32()))], names=["doc_id", "votes"])

    voted = reliable_checkpoint(id_and_text(documents).mapInArrow(cast, "doc_id long, votes array<int>"))
    # At most 3 votes to the power of 7 labellers.
    patterns = voted.where("votes is not null").groupBy("votes").count().orderBy("votes").collect()
    good = fit_labellers([(tuple(row.votes), row["count"]) for row in patterns])
    chosen = voted.where("votes is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select("doc_id", "votes")
    texts = bounded_batches(documents.select("doc_id", "text").join(F.broadcast(reliable_checkpoint(chosen)), "doc_id"))

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes = _Shapes()
        for batch in slices(batches, 1000):
            rows = [shape_features(text, shapes).tobytes() for text in texts_of(batch)]
            labels = [good[tuple(v)] for v in batch.column("votes").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(labels, pa.float64()), pa.array(rows, pa.binary())], names=["label", "features"])

    # A few hundred bytes for each document of the bounded sample.
    rows = sorted(texts.mapInArrow(learned, "label double, features binary").collect())
    model = fit_ftrl(
        [np.frombuffer(row.features, np.uint32) for row in rows], np.array([row.label for row in rows]),
        alpha=0.3, l1=0.5, l2=0.1, passes=4, least_rows=3,
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes = _Shapes()
        for batch in slices(batches, 1000):
            texts = texts_of(batch)
            scores = [model.score(shape_features(text, shapes)) if text.strip() else 0.0 for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "quality_score"])

    scored = id_and_text(documents).mapInArrow(score, "doc_id long, quality_score double")
    return scored.withColumn("kept", F.col("quality_score") >= threshold)


def drop_low_quality(documents: DataFrame, **options) -> DataFrame:
    """``documents`` without those that ``score_quality`` rejects."""
    kept = score_quality(documents, **options).where("kept").select(F.col("doc_id").alias("kept_id"))
    return documents.join(kept, documents.doc_id == kept.kept_id, "left_semi")
