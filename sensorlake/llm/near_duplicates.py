"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification, grouping.

A document is the set of its word shingles.  In a SuperMinHash signature every shingle
ranks all signature slots by a permutation of its own, and a slot keeps the lowest rank
it gets.  Ranks of one shingle are never equal, which makes the estimate of similarity
less noisy than independent hashes, and a document is done as soon as no slot can still
get a lower rank.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.batches import bounded_batches, group_ends, id_and_text, roots, slices, texts_of, whole_groups
from sensorlake.llm.components import connected_components
from sensorlake.session import reliable_checkpoint

SLOTS = 256
# Share of linked pairs that the bands may miss.
MISSED = 1e-4
# Signatures may understate a similarity by so much (five standard deviations).
MARGIN = 0.12
# Rows in a block of a large group, of which a task compares two; ids that may be broadcast.
BLOCK, BROADCAST_ROWS = 1024, 1_000_000
CACHED_WORDS = 1_000_000

MIX = np.uint64(0x9E3779B97F4A7C15)
MIX_2 = np.uint64(0xBF58476D1CE4E5B9)


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * MIX_2
    return (x ^ (x >> np.uint64(29))) * MIX


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        value = self[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return value


def shingles(text: str, size: int, hashes: _WordHashes) -> np.ndarray:
    """The distinct word shingles of ``text`` as sorted 64-bit hashes.

    Words are runs without ASCII white space, with A-Z in lower case.  A text with fewer
    than ``size`` words has its whole sequence as the one shingle, and none without words.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    value = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        value = mixed(value + hashed[i : len(words) - size + 1 + i])
    return np.unique(value)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The SuperMinHash signature of each non-empty set, ``SLOTS`` ranks per row."""
    low = np.full((len(sets), SLOTS), 2**32 - 1, np.uint32)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    element = np.concatenate([*sets, np.empty(0, np.uint64)])
    for step in range(SLOTS):
        if not len(element):
            break
        # The permutation visits slots at a stride that is odd, so it meets each slot once.
        slot = ((element >> np.uint64(8)) + (element >> np.uint64(32) | np.uint64(1)) * np.uint64(step)) % np.uint64(SLOTS)
        fraction = mixed(element + np.uint64(step + 1)) >> np.uint64(40)
        rank = (fraction | np.uint64(step << 24)).astype(np.uint32)
        np.minimum.at(low.reshape(-1), owner * SLOTS + slot.astype(np.int64), rank)
        # Later ranks of a document start at the next step: done when no slot lies above.
        going = (low.max(axis=1) >> np.uint32(24)) > step
        on = going[owner]
        if not on.all():
            owner, element = owner[on], element[on]
    return low


def band_rows(similarity: float) -> int:
    """The most slots per band with which the bands miss at most ``MISSED`` of the links."""
    fits = [r for r in range(1, 17) if (1 - similarity**r) ** (SLOTS // r) <= MISSED]
    return max(fits, default=1)


def sketch(documents: DataFrame, words: int, similarity: float) -> DataFrame:
    """``doc_id, n_shingles, set_key, bands, signature`` of every document.

    Equal sets have equal keys.  Documents without words have null keys and no bands.
    """
    rows = band_rows(similarity)
    bands = SLOTS // rows

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in slices(batches, 500):
            sets = [shingles(text, words, hashes) for text in texts_of(batch)]
            low = signatures(sets)
            band = np.arange(bands, dtype=np.uint64)[None, :] * MIX * np.ones((len(sets), 1), np.uint64)
            for i in range(rows):
                band = mixed(band + low[:, i : bands * rows : rows].astype(np.uint64))
            keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            some = np.array([len(s) > 0 for s in sets])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array([b if ok else [] for b, ok in zip(band.view(np.int64), some, strict=True)], pa.list_(pa.int64())),
                    pa.array([row.astype(np.uint8).tobytes() for row in low], pa.binary()),
                ],
                names=["doc_id", "n_shingles", "set_key", "bands", "signature"],
            )

    return id_and_text(documents).mapInArrow(
        sketched, "doc_id long, n_shingles long, set_key binary, bands array<long>, signature binary"
    )


def full_sets(documents: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """``id, s``: the whole shingle sets of the documents in ``ids`` (``id``) alone."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in slices(batches, 500):
            sets = [shingles(text, words, hashes).view(np.int64) for text in texts_of(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], names=["id", "s"])

    needed = reliable_checkpoint(ids.select(F.col("id").alias("doc_id")).distinct())
    if needed.count() <= BROADCAST_ROWS:
        needed = F.broadcast(needed)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(needed, "doc_id", "left_semi")
    return reliable_checkpoint(id_and_text(texts).mapInArrow(hashed, "id long, s array<long>"))


def verified(documents: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``pairs`` (``a, b``) whose full shingle sets reach ``percent`` similarity."""
    sets = full_sets(documents, pairs.select(F.explode(F.array("a", "b")).alias("id")), words)
    both = pairs.join(sets.toDF("b", "t"), "b").join(sets.toDF("a", "s"), "a")
    shared = F.size(F.array_intersect("s", "t")).cast("long")
    union = F.size("s").cast("long") + F.size("t") - shared
    return both.where(shared * 100 >= union * percent).select("a", "b")


def leader_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Each member with the smallest id in its buckets whose set size allows a link.

    One partner per member connects most groups cheaply; ``remaining_links`` finds the rest.
    """
    leaders = (
        members.groupBy("band")
        .agg(F.min(F.struct("id", "n")).alias("leader"), F.count("*").alias("count"))
        .where("count > 1")
        .select("band", "leader")
    )
    smaller, larger = F.least("n", "leader.n"), F.greatest("n", "leader.n")
    return (
        members.join(leaders, "band")
        .where((F.col("id") != F.col("leader.id")) & (smaller * 100 >= larger * percent))
        .groupBy(F.col("id").alias("b"))
        .agg(F.min("leader.id").alias("a"))
    )


def deal_unconnected(members: DataFrame, component: DataFrame, payload: DataFrame, least_members: int) -> DataFrame:
    """Bring together the members (``grp, id``) of groups that are not one component yet.

    A large group is split into blocks, and every two blocks meet in one task, so a task's
    memory is bounded however many members are unconnected.  Members connected to the
    group's first one need no comparison with each other, so their blocks meet only those
    of the others.  Returns ``grp``, the two blocks ``low`` and ``high``, a member's ``own``
    one, ``id, c`` and the ``payload`` joined by ``id``, sorted.
    """
    labelled = reliable_checkpoint(members.join(component, "id", "left").select("grp", "id", F.coalesce("component_id", "id").alias("c")))
    mains = labelled.groupBy("grp").agg(
        F.count("*").alias("count"), F.min("c").alias("least"), F.max("c").alias("most"), F.min_by("c", "id").alias("main")
    )
    split = mains.where((F.col("count") >= least_members) & (F.col("least") != F.col("most"))).select("grp", "main", "count")
    # Only large groups need to know how many members their first component has.
    large = split.where(F.col("count") > BLOCK)
    connected = labelled.join(large, "grp").where("c = main").groupBy("grp").agg(F.count("*").alias("connected"))
    blocks = split.join(connected, "grp", "left").select(
        "grp",
        "main",
        F.ceil(F.col("connected") / BLOCK).alias("m"),
        F.ceil((F.col("count") - F.col("connected")) / BLOCK).alias("o"),
    )
    hashed, in_main, none = F.xxhash64("id"), F.col("c") == F.col("main"), F.lit(0).cast("long")
    own = F.when(F.col("m").isNull(), none).when(in_main, F.pmod(hashed, "m")).otherwise(F.col("m") + F.pmod(hashed, "o"))
    last = F.col("m") + F.col("o") - 1
    partners = F.when(F.col("m").isNull(), F.array(none)).otherwise(F.sequence(F.when(in_main, F.col("m")).otherwise(none), last))
    return (
        labelled.join(blocks, "grp")
        .withColumn("own", own)
        .withColumn("other", F.explode(partners))
        .select("grp", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "id", "c")
        .join(payload, "id")
        .repartition("grp", "low", "high")
        .sortWithinPartitions("grp", "low", "high", "id")
    )


def connect(dealt: DataFrame, similar: Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]) -> DataFrame:
    """Links ``a, b`` that connect similar members of different components.

    ``similar(group)`` gives a function that picks, for one row, the similar ones among
    others.  A task emits one link per member, to the first row it reaches, not every pair.
    """
    keys = ("grp", "low", "high")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            ends = group_ends(table, keys)
            for start, end in zip([0, *ends[:-1]], ends, strict=True):
                group = table.slice(start, end - start)
                ids, c = group.column("id").to_numpy(), group.column("c").to_numpy()
                if (c == c[0]).all():
                    continue
                pick, rows = similar(group), np.arange(len(ids))
                # Two different blocks are compared with each other; within themselves they are elsewhere.
                own = group.column("own").to_numpy() if group.column("low")[0] != group.column("high")[0] else rows
                found = [
                    (i, pick(i, near))
                    for i in range(len(ids) - 1)
                    if len(near := rows[i + 1 :][(c[i + 1 :] != c[i]) & (own[i + 1 :] != own[i])])
                ]
                a = np.repeat([i for i, _ in found], [len(near) for _, near in found]).astype(np.int64)
                root = roots(len(ids), a, np.concatenate([*(near for _, near in found), rows[:0]]))
                linked = np.flatnonzero(root != rows)
                yield pa.RecordBatch.from_arrays([pa.array(ids[root[linked]]), pa.array(ids[linked])], names=["a", "b"])

    return bounded_batches(dealt).mapInArrow(compare, "a long, b long").distinct()


def by_signature(percent: int) -> Callable:
    """Rows whose set sizes and signatures leave the similarity possible."""

    def similar(group: pa.Table) -> Callable[[int, np.ndarray], np.ndarray]:
        n = group.column("n").to_numpy()
        signature = np.frombuffer(b"".join(group.column("signature").to_pylist()), np.uint8).reshape(-1, SLOTS)

        def pick(i: int, near: np.ndarray) -> np.ndarray:
            near = near[np.minimum(n[near], n[i]) * 100 >= np.maximum(n[near], n[i]) * percent]
            return near[(signature[near] == signature[i]).mean(axis=1) >= percent / 100 - MARGIN]

        return pick

    return similar


def by_full_set(percent: int) -> Callable:
    """Rows whose full sets reach the similarity."""

    def similar(group: pa.Table) -> Callable[[int, np.ndarray], np.ndarray]:
        sets = group.column("s").combine_chunks()
        offsets, n = sets.offsets.to_numpy() - sets.offsets[0].as_py(), np.diff(sets.offsets.to_numpy())
        values, at = np.unique(sets.flatten().to_numpy(), return_inverse=True)

        def pick(i: int, near: np.ndarray) -> np.ndarray:
            own = np.zeros(len(values), np.int64)
            own[at[offsets[i] : offsets[i + 1]]] = 1
            shared = np.add.reduceat(own[at], offsets[:-1])[near]
            return near[shared * 100 >= (n[near] + n[i] - shared) * percent]

        return pick

    return similar


def remaining_links(documents: DataFrame, classes: DataFrame, component: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between similar classes that comparison with the buckets' leaders did not connect.

    Signatures first gather families of classes that may be linked; then each family's full
    sets are compared.
    """
    members = classes.select(F.explode("bands").alias("grp"), "id")
    likely = connect(deal_unconnected(members, component, classes.select("id", "n", "signature"), 2), by_signature(percent))
    families = reliable_checkpoint(connected_components(likely).select("id", F.col("component_id").alias("grp")))
    sets = full_sets(documents, families, words)
    return reliable_checkpoint(connect(deal_unconnected(families, component, sets, 2), by_full_set(percent)))


def near_duplicates(documents: DataFrame, *, words: int = 5, percent: int = 80) -> DataFrame:
    """Group ``documents`` (``doc_id, text``) whose word shingle sets are similar.

    Two documents are linked when their sets share at least ``percent`` hundredths of
    their union.  Returns one row per input row: ``doc_id``, the size of its set, the
    smallest ``doc_id`` its links reach, and whether that is itself.  Documents with equal
    sets form a class and are compared as one.  Null texts and texts without words have no
    shingles and link with nothing.  Other columns are ignored.
    """
    sketches = reliable_checkpoint(sketch(documents, words, percent / 100))
    classes = reliable_checkpoint(
        sketches.where("set_key is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"), F.first("signature").alias("signature"))
    )
    members = classes.select(F.explode("bands").alias("band"), "id", "n")
    links = reliable_checkpoint(verified(documents, reliable_checkpoint(leader_pairs(members, percent)), words, percent))
    component = connected_components(links)
    more = remaining_links(documents, classes, component, words, percent)
    if not more.isEmpty():
        component = connected_components(links.union(more))
    named = classes.join(component, "id", "left").select("set_key", F.coalesce("component_id", "id").alias("component_id"))
    component_id = F.coalesce("component_id", "doc_id")
    return sketches.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", component_id.alias("component_id"), (F.col("doc_id") == component_id).alias("kept")
    )


def drop_near_duplicates(documents: DataFrame, *, words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one document left of each group of near-duplicates, the one with the smallest id."""
    kept = near_duplicates(documents, words=words, percent=percent).where("kept").select(F.col("doc_id").alias("kept_id"))
    return documents.join(kept, documents.doc_id == kept.kept_id, "left_semi")
