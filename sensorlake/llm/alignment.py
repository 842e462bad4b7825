"""Aligning the tokens of two tokenizers, and counting which ids meet.

Both tokenizers cut the same bytes, so tokens correspond where their byte ranges overlap.
How often two ids meet in the whole corpus is counted outside memory:

* each task notes which pairs its documents hold, and spills its own counts as sorted,
  compressed runs, one for every residue of the second tokenizer's ids;
* a heap merges the runs of a residue, adds up each pair, and finds the greatest count of
  each id of the second tokenizer, whose pairs lie next to one another;
* the totals go back to the tasks' pairs, and from there to the documents.

A task sends a pair once, however often its documents hold it.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable, Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.batches import bounded_batches, id_and_text, texts_of
from sensorlake.llm.tokens import byte_characters, worker_tokenizer
from sensorlake.session import new_run_folder

# Text bytes that are aligned at once, and runs that each task spills.
CHUNK_BYTES, RESIDUES = 4 * 1024 * 1024, 64
# Pairs of a run that are merged at once.
BLOCK = 65_536
SPILLED = "task long, residue int, documents binary, pairs binary, counts binary, records binary"
RESULT = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
)


def pack(values: np.ndarray) -> bytes:
    """Whole numbers, compressed; small where neighbours are close."""
    steps = np.diff(values.astype(np.int64), prepend=0)
    return zstandard.ZstdCompressor(level=1).compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes())


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.int64).ravel())


class Vocabulary:
    """The bytes of each token, and its id as text with either separator."""

    def __init__(self, tokens: list[bytes], last: bytes):
        self.tokens = tokens
        self.lengths = np.array([len(token) for token in tokens])
        self.labels = np.array([[b"%d" % i + end for i in range(len(tokens))] for end in (b",", last)], dtype=object)

    def spells(self, ids: Iterable[int], text: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids)) == text


class Aligner:
    """Both tokenizers: a byte-level one as its file's text, and a sentencepiece model as bytes."""

    def __init__(self, tokenizer_json: str, model: bytes):
        import sentencepiece

        self.first, self.second = worker_tokenizer(tokenizer_json), sentencepiece.SentencePieceProcessor(model_proto=model)
        file, characters = json.loads(tokenizer_json), byte_characters()
        ids = file["model"]["vocab"] | {t["content"]: t["id"] for t in file.get("added_tokens") or []}
        tokens = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            tokens[i] = bytes(map(characters.__getitem__, token)) if set(token) <= characters.keys() else token.encode()
        self.a = Vocabulary(tokens, b"|")
        pieces = [self.second.id_to_piece(i) for i in range(self.second.vocab_size())]
        self.b = Vocabulary(
            [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)],
            b";",
        )

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """``n_a, n_b, n_groups, n_links`` of each text, its groups' digest, and the linked pairs with their text.

        A pair is the second tokenizer's id times 2^32 plus the first one's.
        """
        counts, digests = np.zeros((len(texts), 4), np.int64), [""] * len(texts)
        rows, firsts, seconds, sizes = [], [], [], []
        for row, (text, b) in enumerate(zip(texts, self.second.encode(texts, num_threads=1), strict=True)):
            if not text:
                continue
            a, spelled = self.first.encode(" " + text), (" " + text).encode()
            if self.a.spells(a.tolist(), spelled) and self.b.spells(b, spelled):
                rows.append(row), firsts.append(a), seconds.append(np.array(b, dtype=np.int64)), sizes.append(len(spelled))
        if not rows:
            return counts, digests, np.empty(0, np.int64), np.empty(0, np.int64)
        # The texts follow one another as one string of bytes, at whose joints both tokenizers cut.
        text_ends, a, b = np.cumsum(sizes), np.concatenate(firsts).astype(np.int64), np.concatenate(seconds)
        a_ends, b_ends = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        cuts = np.zeros(text_ends[-1] + 1, np.uint8)
        cuts[a_ends] = 1
        cuts[b_ends] |= 2
        common, every = np.flatnonzero(cuts == 3), np.flatnonzero(cuts)
        # Two tokens overlap in one stretch without a cut, so every stretch is a link.
        pairs = (b[np.searchsorted(b_ends, every)] << 32) | a[np.searchsorted(a_ends, every)]
        owner = np.searchsorted(text_ends, every)
        a_closes, b_closes = cuts[a_ends] == 3, cuts[b_ends] == 3
        a_group, b_group = np.cumsum(a_closes) - a_closes, np.cumsum(b_closes) - b_closes
        # Each group's tokens of the first tokenizer are followed by those of the second.
        labels = np.empty(len(a) + len(b), dtype=object)
        b_before = np.r_[0, np.flatnonzero(b_closes) + 1][a_group]
        a_before = (np.flatnonzero(a_closes) + 1)[b_group]
        labels[np.arange(len(a)) + b_before] = self.a.labels[a_closes.astype(np.int8), a]
        labels[np.arange(len(b)) + a_before] = self.b.labels[b_closes.astype(np.int8), b]
        ends = np.stack([np.searchsorted(x, text_ends, side="right") for x in (a_ends, b_ends, common, every)], axis=1)
        counts[rows] = np.diff(ends, axis=0, prepend=0)
        start = 0
        for row, end in zip(rows, ends[:, 0] + ends[:, 1], strict=True):
            digests[row] = sha256(b"".join(labels[start:end])[:-1]).hexdigest()
            start = end
        return counts, digests, pairs, np.array(rows)[owner]


@cache
def worker_aligner(tokenizer_json: str, model: bytes) -> Aligner:
    """This worker's tokenizers, which are built once and outlive a task."""
    return Aligner(tokenizer_json, model)


def summed(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal pairs once, in order, with their counts added up."""
    order = np.argsort(pairs, kind="stable")  # quick where sorted runs follow one another
    pairs, counts = pairs[order], counts[order]
    starts = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]][: len(pairs)])
    return pairs[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def merged_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of sorted runs with their total counts.

    The heap tells which run's next block ends first.  Up to that pair all runs are complete,
    so it is merged and left behind.
    """
    at = [0] * len(runs)
    heap = [(pairs[min(BLOCK, len(pairs)) - 1], i) for i, (pairs, _) in enumerate(runs) if len(pairs)]
    heapq.heapify(heap)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    while heap:
        end, first = heap[0]
        taken = []
        for i, (pairs, counts) in enumerate(runs):
            stop = at[i] + int(np.searchsorted(pairs[at[i] : at[i] + BLOCK], end, side="right"))
            taken.append((pairs[at[i] : stop], counts[at[i] : stop]))
            at[i] = stop
        found.append(summed(*map(np.concatenate, zip(*taken, strict=True))))
        while heap and heap[0][0] <= end:
            i = heap[0][1]
            pairs = runs[i][0]
            if at[i] < len(pairs):
                heapq.heapreplace(heap, (pairs[min(at[i] + BLOCK, len(pairs)) - 1], i))
            else:
                heapq.heappop(heap)
    pairs, counts = map(np.concatenate, zip(*found, strict=True))
    return pairs, counts


def spill(documents: DataFrame, tokenizer_json: str, model: bytes) -> DataFrame:
    """The aligned documents of each task (``residue`` -1), and its counts of pairs by residue."""

    def row(task: int, residue: int, **columns: bytes) -> pa.RecordBatch:
        values = [task, residue, *[columns.get(name) for name in ("documents", "pairs", "counts", "records")]]
        types = [pa.int64(), pa.int32(), *[pa.binary()] * 4]
        names = [field.split()[0] for field in SPILLED.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], names=names)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[str]]]:
        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), texts_of(batch)
            start, size = 0, 0
            for i, text in enumerate(texts):
                size += len(text)
                if size >= CHUNK_BYTES or i == len(texts) - 1:
                    yield ids[start : i + 1], texts[start : i + 1]
                    start, size = i + 1, 0

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, aligner = TaskContext.get().partitionId(), worker_aligner(tokenizer_json, model)
        runs: list[tuple[np.ndarray, np.ndarray]] = []
        for ids, texts in chunks(batches):
            counts, digests, links, owner = aligner.align(texts)
            pairs, place = np.unique(links, return_inverse=True)
            # What a document holds: its row in the chunk, a pair's place, and how many links.
            records, times = summed((owner << 32) | place, np.ones(len(place), np.int64))
            runs.append((pairs, np.bincount(place, minlength=len(pairs))))
            if len(runs) > 1 and len(runs[-2][0]) < 2 * len(runs[-1][0]):
                runs[-2:] = [merged_runs(runs[-2:])]
            about = json.dumps([ids, counts.tolist(), digests]).encode()
            yield row(task, -1, documents=zstandard.compress(about, 1), pairs=pack(pairs), counts=pack(times), records=pack(records))
        pairs, counts = merged_runs(runs)
        residues = (pairs >> 32) % RESIDUES
        for residue in np.unique(residues):
            here = residues == residue
            yield row(task, int(residue), pairs=pack(pairs[here]), counts=pack(counts[here]))

    return id_and_text(documents).mapInArrow(work, SPILLED)


def pair_totals(runs: DataFrame) -> DataFrame:
    """One row per residue: its pairs, and for each its total, doubled, plus one if the greatest of its second id.

    Runs are merged in two steps, so no task reads those of all others.
    """

    def merge(last: bool):
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def merged(residue: int, some: list) -> pa.RecordBatch:
                pairs, counts = merged_runs(some)
                if last:
                    starts = np.flatnonzero(np.r_[True, np.diff(pairs >> 32) != 0][: len(pairs)])
                    greatest = np.repeat(np.maximum.reduceat(counts, starts), np.diff(np.r_[starts, len(pairs)]))
                    counts = 2 * counts + (counts == greatest)
                return pa.RecordBatch.from_pydict({"residue": pa.array([residue], pa.int32()), "pairs": [pack(pairs)], "counts": [pack(counts)]})

            current, some = None, []
            for batch in batches:
                for residue, pairs, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    if residue != current and some:
                        yield merged(current, some)
                        some = []
                    current = residue
                    some.append((unpack(pairs), unpack(counts)))
                    if len(some) == 32:
                        some = [merged_runs(some)]
            if some:
                yield merged(current, some)

        return work

    schema, columns = "residue int, pairs binary, counts binary", ["residue", "pairs", "counts"]
    spread = runs.repartition("residue", (F.col("task") / 256).cast("long")).select(*columns).sortWithinPartitions("residue")
    partly = bounded_batches(spread).mapInArrow(merge(False), schema)
    return partly.repartition("residue").sortWithinPartitions("residue").mapInArrow(merge(True), schema)


def looked_up(pairs: np.ndarray, known: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return totals[np.searchsorted(known, pairs)]


def send_back(runs: DataFrame, totals: DataFrame) -> DataFrame:
    """The totals of the pairs that each task holds, one row per task and residue."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = total = None
        for batch in batches:
            for task, residue, pairs, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if task < 0:
                    known, total = unpack(pairs), unpack(counts)
                    continue
                answer = {"task": [task], "residue": pa.array([residue], pa.int32()), "pairs": [pairs]}
                yield pa.RecordBatch.from_pydict(answer | {"counts": [pack(looked_up(unpack(pairs), known, total))]})

    columns = ["task", "residue", "pairs", "counts"]
    every = totals.withColumn("task", F.lit(-1).cast("long")).select(*columns).union(
        runs.select("task", "residue", "pairs", F.lit(None).cast("binary"))
    )
    in_order = every.repartition("residue").sortWithinPartitions("residue", "task")
    return bounded_batches(in_order).mapInArrow(work, "task long, residue int, pairs binary, counts binary")


def spilled_documents(documents: DataFrame, tokenizer_json: str, model: bytes) -> tuple[DataFrame, DataFrame]:
    """Aligned documents and spilled runs, written so that each is made once."""
    spark = documents.sparkSession
    folder = new_run_folder(spark, "alignment")
    spill(documents, tokenizer_json, model).write.option("compression", "none").parquet(folder)
    written = spark.read.parquet(folder)
    return written.where("residue = -1"), written.where("residue >= 0")


def align_tokens(documents: DataFrame, tokenizer_json: str, model: bytes) -> DataFrame:
    """Align both tokenizers' tokens of each of ``documents`` (``doc_id, text``).

    Both see the text after a space.  Returns one row per document: its tokens by either
    tokenizer; the groups that places where both cut divide it into; ``n_links``, the pairs
    of tokens that overlap; ``n_best``, those whose ids meet as often in the corpus as the
    second id meets any; ``count_sum``, how often the linked ids meet, summed over links; and
    a digest of the groups' ids.  Texts that are null or empty, or that a tokenizer does not
    give back byte for byte, have zeros and an empty digest.  Repeated rows count each time.
    """
    aligned, runs = spilled_documents(documents, tokenizer_json, model)
    answers = send_back(runs, pair_totals(runs))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RESULT.split(", ")]
        current, answered, known, total = None, [], np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            for task, residue, about, pairs, counts, records in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if task != current:
                    current, answered, known, total = task, [], known[:0], total[:0]
                if residue < RESIDUES:
                    answered.append((unpack(pairs), unpack(counts)))
                    continue
                if answered:
                    known, total = map(np.concatenate, zip(*answered, strict=True))
                    order = np.argsort(known)
                    known, total, answered = known[order], total[order], []
                ids, sizes, digests = json.loads(zstandard.decompress(about))
                sizes, sums = np.array(sizes, dtype=np.int64).reshape(-1, 4), np.zeros((len(ids), 2), np.int64)
                records, times = unpack(records), unpack(counts)
                if len(records):
                    of_pair = looked_up(unpack(pairs), known, total)[records & 0xFFFFFFFF]
                    owner = records >> 32
                    starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
                    both = np.stack([times * (of_pair & 1), times * (of_pair >> 1)], axis=1)
                    sums[owner[starts]] = np.add.reduceat(both, starts)
                columns = [ids, *sizes.T, *sums.T, digests]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.string() if name == names[-1] else pa.int64()) for c, name in zip(columns, names, strict=True)], names=names
                )

    columns = ["task", "residue", "documents", "pairs", "counts", "records"]
    # A task's answers come before its documents.
    every = aligned.withColumn("residue", F.lit(RESIDUES)).select(*columns).unionByName(answers, allowMissingColumns=True)
    return bounded_batches(every.repartition("task").sortWithinPartitions("task", "residue")).mapInArrow(work, RESULT)


def linked_ids(documents: DataFrame, tokenizer_json: str, model: bytes) -> DataFrame:
    """``a, b, links, best``: how often each two ids meet in ``documents``, and whether ``b`` meets none more often.

    The best ``a`` of each ``b`` carries embeddings or vocabularies over from one model to another.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs, counts in zip(batch.column("pairs").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                pairs, counts = unpack(pairs), unpack(counts)
                yield pa.RecordBatch.from_pydict({"a": pairs & 0xFFFFFFFF, "b": pairs >> 32, "links": counts >> 1, "best": (counts & 1).astype(bool)})

    _, runs = spilled_documents(documents, tokenizer_json, model)
    return pair_totals(runs).mapInArrow(work, "a long, b long, links long, best boolean")
