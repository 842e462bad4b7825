"""Removing passages that occur more than once, however the texts around them differ.

A passage is any string of a given number of bytes.  Comparing all of them would take a
sorted list of all suffixes, far larger than the texts.  Passages are therefore gathered
around anchors: the byte, among a passage's first ones, where a hash of the next eight bytes
is least.  Equal passages have the same anchor, and neighbouring ones share it, so only the
suffixes that start at anchors are sorted, each followed by what precedes its anchor.

* Anchors whose surroundings occur once in the corpus are set aside first.
* Each task sorts the suffixes of its texts and sends them as runs, cut at common bounds.
  A suffix is stored without the bytes that it shares with the one before it.
* A loser tree merges the runs.  It remembers how many bytes the strings have in common
  with the last one it gave out, and never compares these again.
* Neighbours in the merged order tell which anchors have all their passages repeated, and
  which have none.  Where only some may be, digests of the passages are counted.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.batches import bounded_batches
from sensorlake.session import new_run_folder, reliable_checkpoint

# Bytes hashed to choose an anchor, and texts that are handled at once.
GRAM, CHUNK_BYTES = 8, 4 * 1024 * 1024
# Suffixes per bucket, and strings from which the bounds between buckets are chosen.
BUCKET, SAMPLES = 200_000, 20_000
# One in so many anchors may serve as a bound.
SAMPLE_EVERY = 256
COMMON = 1000
# A document: two hashes of its row, so that repeated ids do no harm.
KEY = ["k1", "k2"]
FAR = 1 << 62
# Suffixes with a common anchor that a task compares by itself.
FAMILY = 4096


def spread(length: int) -> int:
    """How many of a passage's first bytes may be its anchor."""
    return max(1, min(length * 5 // 8, length - GRAM + 1))


def anchors(data: bytes, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each anchor in texts that follow one another, and the first and last passage start it stands for."""
    none = np.empty(0, np.int64)
    starts = np.r_[0, ends[:-1]]
    if len(data) < length:
        return none, none, none
    grams = np.ndarray((len(data) - GRAM + 1,), "<u8", data, strides=(1,))
    mixed = grams * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    # The hash in the upper half, the position in the lower, so that the first of equal ones is least.
    least = (mixed & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width, reach = spread(length), 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if width > reach:
        least = np.minimum(least[: -(width - reach)], least[width - reach :])
    edges = np.zeros(len(data) + 1, np.int32)
    long_enough = ends - starts >= length
    np.add.at(edges, starts[long_enough], 1)
    np.add.at(edges, ends[long_enough] - length + 1, -1)
    begins = np.flatnonzero(np.cumsum(edges[:-1]))
    at = (least[begins] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]][: len(at)])
    last = np.r_[first[1:], len(at)] - 1
    return at[first], begins[first], begins[last]


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, bytes, np.ndarray]]:
    """Rows whose texts make up about a chunk, these texts as one string, and where each ends."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch.column("text")).to_numpy().astype(np.int64)
        cuts = np.r_[0, np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK_BYTES)) + 1, len(sizes)]
        for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
            part = batch.slice(start, stop - start)
            yield part, b"".join(part.column("text").to_pylist()), np.cumsum(sizes[start:stop])


def find_anchors(texts: DataFrame, length: int) -> DataFrame:
    """``core, k1, k2, at, first, last, sample``: every anchor of ``texts``, positions within its text.

    ``core`` is a hash of the bytes that all its passages share.
    """
    shared = length - spread(length) + 1

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, ends in chunks(batches):
            at, first, last = anchors(data, ends, length)
            cores = np.fromiter((xxhash.xxh3_64_intdigest(data[a : a + shared]) for a in at.tolist()), np.uint64, len(at)).view(np.int64)
            rows = np.searchsorted(ends, at, side="right")
            offset = np.r_[0, ends][rows]
            samples = [None] * len(at)
            for i in np.flatnonzero((cores + first) % SAMPLE_EVERY == 0).tolist():
                samples[i] = data[at[i] : last[i] + length]
            keys = [part.column(k).to_numpy()[rows] for k in KEY]
            columns = [cores, *keys, at - offset, first - offset, last - offset]
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, columns), pa.array(samples, pa.binary())], names=["core", *KEY, "at", "first", "last", "sample"]
            )

    return bounded_batches(texts).mapInArrow(work, "core long, k1 long, k2 long, at long, first long, last long, sample binary")


def common(a: bytes, b: bytes, known: int) -> int:
    """How many bytes two strings share from the start; the first ``known`` are not compared."""
    end = min(len(a), len(b))
    while known < end:
        size = min(64, end - known)
        x, y = a[known : known + size], b[known : known + size]
        if x != y:
            return known + size - ((int.from_bytes(x) ^ int.from_bytes(y)).bit_length() + 7) // 8
        known += size
    return end


def pack_run(strings: list[bytes], shared: list[int]) -> bytes:
    """Sorted strings without what each shares with the one before."""
    sizes = np.array([[len(s), h] for s, h in zip(strings, shared, strict=True)], dtype="<u4")
    rest = b"".join([s[h:] for s, h in zip(strings, shared, strict=True)])
    return zstandard.compress(sizes.tobytes() + rest, 1)


def unpack_run(data: bytes, count: int) -> Iterator[tuple[bytes, int]]:
    """The strings again, each with the number of bytes shared with the one before."""
    data = zstandard.decompress(data)
    at, previous = 8 * count, b""
    for size, shared in np.frombuffer(data, "<u4", 2 * count).reshape(-1, 2).tolist():
        previous = previous[:shared] + data[at : at + size - shared]
        at += size - shared
        yield previous, shared


def merge_runs(runs: list[Iterator[tuple[bytes, int]]]) -> Iterator[tuple[int, bytes, int]]:
    """All strings in order: the run each comes from, the string, and what it shares with the one before."""
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    strings: list[bytes] = [b""] * leaves
    shares = [-1] * leaves  # with the last string given out; -1 after the end of a run
    for i, run in enumerate(runs):
        for strings[i], _ in run:
            shares[i] = 0
            break
    losers = [0] * leaves

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser, whose share then is the one with the winner."""
        if shares[a] != shares[b]:
            return (a, b) if shares[a] > shares[b] else (b, a)
        if shares[a] < 0:
            return a, b
        x, y = strings[a], strings[b]
        both = common(x, y, shares[a])
        if both < len(x) and (both == len(y) or x[both] > y[both]):
            a, b = b, a
        shares[b] = both
        return a, b

    def first(node: int) -> int:
        if node >= leaves:
            return node - leaves
        winner, losers[node] = play(first(2 * node), first(2 * node + 1))
        return winner

    winner = first(1)
    while shares[winner] >= 0:
        yield winner, strings[winner], shares[winner]
        strings[winner], shares[winner] = next(runs[winner], (b"", -1))
        node = (winner + leaves) >> 1
        while node:
            other = losers[node]
            if shares[winner] <= shares[other]:
                winner, losers[node] = play(winner, other)
            node >>= 1


def sort_runs(texts: DataFrame, bounds: list[bytes], length: int) -> DataFrame:
    """Sorted runs of the suffixes at the anchors (``around``) of ``texts``, cut at ``bounds``.

    Anchors with equal surroundings in one chunk need no comparison: they give rows without
    a ``bucket``, and only the first goes on, without ``k1``.
    """
    schema = "bucket int, run binary, k1 array<long>, k2 array<long>, start array<long>, before array<long>, size array<long>"

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, ends in chunks(batches):
            around = part.column("around")
            rows = np.repeat(np.arange(part.num_rows), np.diff(around.offsets.to_numpy()))
            offset = np.r_[0, ends][rows]
            at, first, last = (around.flatten().field(name).to_numpy() + offset for name in ("at", "first", "last"))
            strings = [data[a : b + length] + data[s:a] for a, s, b in zip(at.tolist(), first.tolist(), last.tolist(), strict=True)]
            order = sorted(range(len(strings)), key=strings.__getitem__)
            strings = [strings[i] for i in order]
            order = np.array(order, dtype=np.int64)
            shared = [0, *map(common, strings, strings[1:], [0] * len(strings))][: len(strings)]
            before, sizes = (at - first)[order], np.array([len(s) for s in strings], dtype=np.int64)
            again = np.r_[False, (np.array(shared[1:]) == sizes[1:]) & (sizes[1:] == sizes[:-1]) & (before[1:] == before[:-1])][: len(order)]
            several = again | np.r_[again[1:], False][: len(order)]
            k1, k2 = (part.column(k).to_numpy()[rows[order]] for k in KEY)
            start = (first - offset)[order]
            out = [[None, None, k1[several], k2[several], start[several], before[several], sizes[several]]]
            cuts = [0, *(bisect_left(strings, bound) for bound in bounds), len(strings)]
            for bucket, (low, high) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                kept = low + np.flatnonzero(~again[low:high])
                if high > low and again[low]:
                    kept = np.r_[low, kept]  # equal strings that differ before a bound stay with it
                if len(kept):
                    shares = [shared[i] for i in kept]
                    shares[0] = 0
                    run = pack_run([strings[i] for i in kept], shares)
                    alone = np.where(several[kept], None, k1[kept])
                    out.append([bucket, run, alone, k2[kept], start[kept], before[kept], sizes[kept]])
            types = [pa.int32(), pa.binary(), *[pa.list_(pa.int64())] * 5]
            names = ["bucket", "run", *KEY, "start", "before", "size"]
            for row in out:
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names=names)

    return bounded_batches(texts).mapInArrow(work, schema)


@dataclass
class Suffix:
    """A string from an anchor on, with ``left`` bytes from before it at the end, and where it occurs."""

    string: bytes
    left: int
    refs: list[tuple[int, int, int]]
    known: bool  # to occur more than once
    nearest: int  # bytes that another suffix shares with it at most

    def passages(self, length: int) -> list[bytes]:
        """The digests of its passages, without the last ones if they reach beyond what others share."""
        count = min(len(self.string) - length, self.nearest - length + self.left) + 1
        right = len(self.string) - self.left
        whole = self.string[right:] + self.string[:right]
        return [xxhash.xxh3_128_digest(whole[i : i + length]) for i in range(count)]


def judge_family(family: list[Suffix], length: int) -> Iterator[list]:
    """``k1, k2, start, stop`` of repeated bytes, for all suffixes that share an anchor's surroundings."""
    for suffix in family:
        if suffix.known:
            yield from ([k1, k2, start, start + len(suffix.string), None] for k1, k2, start in suffix.refs)
    if all(suffix.known for suffix in family):
        return
    passages = [suffix.passages(length) for suffix in family]
    counts = Counter(chain.from_iterable(passages))
    for suffix, digests in zip(family, passages, strict=True):
        if not suffix.known:
            [(k1, k2, start)] = suffix.refs
            again = np.flatnonzero(np.diff([False, *(counts[digest] > 1 for digest in digests), False]))
            for first, end in again.reshape(-1, 2).tolist():
                yield [k1, k2, start + first, start + end - 1 + length, None]


def undecided(family: list[Suffix], length: int) -> Iterator[list]:
    """The same for part of a family: passages to count by ``digest`` where only the others can tell.

    Digests without ``k1`` only make others count, as their own passages are known to be repeated.
    """
    for suffix in family:
        if suffix.known:
            yield from ([k1, k2, start, start + len(suffix.string), None] for k1, k2, start in suffix.refs)
        k1, k2, start = (None, None, 0) if suffix.known else suffix.refs[0]
        for i, digest in enumerate(suffix.passages(length)):
            yield [k1, k2, start + i, start + i + length, digest]


def judge_runs(runs: DataFrame, length: int) -> DataFrame:
    """Merge each bucket's runs: ``k1, k2, start, stop`` of repeated bytes, or the ``digest`` of a passage to count.

    Suffixes that share what all passages of an anchor have in common form a family.  A task
    settles each family by itself, but for those that may go on in the next bucket and those
    too large for its memory.
    """
    names = [*KEY, "start", "stop", "digest"]
    types = [*[pa.int64()] * 4, pa.binary()]
    shared_by_all = length - spread(length) + 1

    def judge(pieces: list[dict]) -> Iterator[list]:
        merged = merge_runs([unpack_run(p["run"], len(p["size"])) for p in pieces])
        places = [iter(zip(p["k1"], p["k2"], p["start"], p["before"], strict=True)) for p in pieces]
        family: list[Suffix] = []
        whole = False  # the bucket's first family may have begun in the one before
        for run, string, shared in merged:
            k1, k2, start, before = next(places[run])
            last = family[-1] if family else None
            if last and shared == len(string) == len(last.string) and before == last.left:
                last.known = True
            else:
                if last:
                    last.nearest = max(last.nearest, shared)
                if last and shared < shared_by_all:
                    yield from (judge_family if whole else undecided)(family, length)
                    family, whole = [], True
                elif len(family) == FAMILY:
                    yield from undecided(family, length)
                    family, whole = [], False
                family.append(Suffix(string, before, [], k1 is None, shared if last else FAR))
            if k1 is not None:
                family[-1].refs.append((k1, k2, start))
        if family:
            family[-1].nearest = FAR
            yield from undecided(family, length)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(pieces: list[dict]) -> Iterator[pa.RecordBatch]:
            rows: list[list] = []
            for row in judge(pieces):
                rows.append(row)
                if len(rows) == 50_000:
                    yield batch_of(rows)
                    rows = []
            if rows:
                yield batch_of(rows)

        def batch_of(rows: list[list]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

        pieces: list[dict] = []
        for batch in batches:
            for piece in batch.to_pylist():
                if pieces and pieces[0]["bucket"] != piece["bucket"]:
                    yield from found(pieces)
                    pieces = []
                pieces.append(piece)
        if pieces:
            yield from found(pieces)

    by_bucket = runs.repartition("bucket").sortWithinPartitions("bucket")
    return bounded_batches(by_bucket).mapInArrow(work, "k1 long, k2 long, start long, stop long, digest binary")


def drop_repeated_passages(documents: DataFrame, *, length: int = 400) -> DataFrame:
    """Remove from ``documents`` (``doc_id, text``) each byte of a passage that occurs elsewhere too.

    A passage is a string of ``length`` UTF-8 bytes within one text.  All its occurrences go,
    overlapping ones included, as judged before anything was removed.  Returns one row per
    document: ``doc_id``, ``n_bytes`` before, the removed ``spans`` (``start, stop``, in bytes,
    longest runs) and the ``kept`` bytes joined, which may begin or end within a character.
    A null text is empty, and repeated rows repeat each other's passages.
    """
    if length < GRAM:
        raise ValueError(f"passages must have at least {GRAM} bytes, got {length}")
    spark = documents.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = documents.select(
        "doc_id", F.encode(text, "UTF-8").alias("text"), F.xxhash64("doc_id", text).alias("k1"), F.xxhash64(text, F.lit(1)).alias("k2")
    )
    long_enough = keyed.where(F.length("text") >= length)
    folder = new_run_folder(spark, "passages")
    find_anchors(long_enough.select(*KEY, "text"), length).write.parquet(f"{folder}/anchors")
    every = spark.read.parquet(f"{folder}/anchors")
    cores = every.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # At most COMMON cores can make up such a share of all anchors, so these fit into every task.
    frequent = F.broadcast(cores.where(F.col("n") > every.count() / COMMON))
    seldom = every.join(frequent, "core", "left_anti").join(cores, "core", "left_semi")
    repeated = reliable_checkpoint(every.join(frequent, "core", "left_semi").union(seldom).drop("core"))
    samples = [r.sample for r in repeated.where("sample is not null").select("sample").orderBy(F.xxhash64("sample")).limit(SAMPLES).collect()]
    buckets = max(1, min(repeated.count() // BUCKET, len(samples)))
    bounds = sorted(set(sorted(map(bytes, samples))[i * len(samples) // buckets] for i in range(1, buckets)))
    # Rows that are the same in every column have their anchors twice, but need them once.
    around = repeated.groupBy(*KEY).agg(F.collect_set(F.struct("at", "first", "last")).alias("around"))
    sort_runs(long_enough.select(*KEY, "text").join(around, KEY), bounds, length).write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    judge_runs(runs.where("bucket is not null"), length).write.parquet(f"{folder}/judged")
    judged = spark.read.parquet(f"{folder}/judged")
    digests = judged.where("digest is not null")
    again = digests.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    of_chunks = runs.where("bucket is null").select(F.explode(F.arrays_zip(*KEY, "start", "size")).alias("x")).select(
        "x.k1", "x.k2", "x.start", (F.col("x.start") + F.col("x.size")).alias("stop")
    )
    spans = (
        of_chunks.union(judged.where("digest is null").drop("digest"))
        .union(digests.where("k1 is not null").join(again, "digest", "left_semi").drop("digest"))
        .groupBy(*KEY)
        .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for data, found in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                merged: list[dict] = []
                for span in sorted(found or [], key=lambda s: s["start"]):
                    if merged and span["start"] <= merged[-1]["stop"]:
                        merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
                    else:
                        merged.append(span)
                edges = [0, *(edge for span in merged for edge in (span["start"], span["stop"])), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed.append(merged)
            sizes = pa.array([len(data) for data in batch.column("text").to_pylist()], pa.int64())
            span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), sizes, pa.array(removed, span), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "spans", "kept"],
            )

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return bounded_batches(keyed.join(spans, KEY, "left").select("doc_id", "text", "spans")).mapInArrow(
        cut, f"doc_id {doc_id}, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"
    )
