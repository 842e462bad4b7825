"""Merging the many small files that a stream leaves in its zone.

A stream's own files are never touched.  Merged files lie beside them in the zone, in
versions, and the newest version says up to which file of the stream they hold its rows.
Readers take the merged files and the stream's later files, so they see every row once
while files are merged, after a merge that failed, and when the stream goes on.

The boundary is a modification time.  A stream commits one micro-batch before it writes
the next one's files, so a file that is committed later is never older.  Where clocks are
coarse, files that share the last instant are listed by name.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from sensorlake.errors import InvalidParameterError
from sensorlake.sources.paths import path_exists
from sensorlake.streaming.versions import Versions

DEFAULT_TARGET_SIZE = 128 * 1024 * 1024
# Bytes of files that one task merges, so that it can sort their rows in memory.
TASK_SIZE = 32 * 1024 * 1024

# One version's merged files of one partition folder.
CHUNK = StructType().add("folder", StringType()).add("version", LongType()).add("files", LongType()).add("bytes", LongType())
# The stream's last merged instant (epoch milliseconds), its files of that instant, and all merged files in use.
STATE = StructType().add("until", LongType()).add("edge", ArrayType(StringType())).add("chunks", ArrayType(CHUNK))
NOTHING = Row(until=-1, edge=[], chunks=[])


@dataclass(frozen=True)
class MergedFiles:
    """The merged files of the zone at ``path``, which a stream writes."""

    spark: SparkSession
    path: str
    schema: StructType

    @property
    def versions(self) -> Versions:
        return Versions(self.spark, f"{self.path}/_merged")

    def state(self) -> Row:
        versions = self.versions
        newest = versions.newest()
        return versions.read("state", STATE, since=newest).first() if newest >= 0 else NOTHING

    def read(self) -> DataFrame:
        """Every row of the zone, once."""
        streamed, state = self.spark.read.schema(self.schema).parquet(self.path), self.state()
        if not state.chunks:
            return streamed
        return streamed.where(_after(state)).unionByName(self._rows_of(state.chunks, whole=self.versions.newest()))

    def _rows_of(self, chunks: list[Row], whole: int | None = None) -> DataFrame:
        """The rows of ``chunks``; those of the version ``whole`` are all that it has, so it is listed at once."""
        rows = f"{self.path}/_merged/rows"
        folders = {f"{rows}/version={c.version}" + ("" if c.version == whole else f"/{c.folder}") for c in chunks}
        return self.spark.read.schema(self.schema).option("basePath", rows).parquet(*sorted(folders)).select(*self.schema.names)

    def _files(self, path: str, partitions: tuple[str, ...]) -> DataFrame:
        """One row per data file below ``path``, with its folder and partition values; no content is read."""
        files = self.spark.read.format("binaryFile").load(path)
        folder = F.regexp_extract("path", f"((?:[^/]+/){{{len(partitions)}}})[^/]+$", 1)
        return files.withColumns({p: F.col(p).cast(self.schema[p].dataType) for p in partitions} | {"folder": folder})

    def merge(self, partitions: tuple[str, ...], target_size: int = DEFAULT_TARGET_SIZE) -> tuple[int, int]:
        """Merge each partition folder's files; the files a reader uses before and after.

        A folder ends with one file, or with several where it holds more than ``target_size``
        bytes.  Only files that came since the last merge are read, and merged ones that
        are still smaller than that.  Nothing is written when no folder has a file too many.
        Only one merge of a zone may run at a time; the stream may go on meanwhile.
        """
        if target_size < 1:
            raise InvalidParameterError(f"target_size must be positive, not {target_size}")
        if not path_exists(self.spark, f"{self.path}/_spark_metadata"):
            raise InvalidParameterError(f"no stream writes the zone at {self.path}")
        state, versions = self.state(), self.versions
        files = self._files(self.path, partitions).where(_after(state)).withColumn("at", _modified())
        # One row per partition folder, as many as Spark's own listing keeps.
        new = files.groupBy("folder", *partitions).agg(
            F.count("*").alias("files"), F.sum("length").alias("bytes"), F.max("at").alias("until")
        ).collect()
        touched = {folder.folder for folder in new}
        small = [c for c in state.chunks if c.folder in touched and c.bytes < target_size]
        kept = [c for c in state.chunks if c not in small]
        before = sum(c.files for c in state.chunks) + sum(f.files for f in new)
        add = {c.folder: c for c in small}
        sizes = [(f, f.files + add[f.folder].files, f.bytes + add[f.folder].bytes) if f.folder in add else (f, f.files, f.bytes) for f in new]
        full = {c.folder for c in kept}
        if all(count <= _needed(size, target_size) and f.folder not in full for f, count, size in sizes):
            return before, before

        until = max(f.until for f in new)
        edge = [r[0] for r in files.where(F.col("at") == until).select("_metadata.file_path").collect()]
        merged = Row(until=until, edge=edge, chunks=[])
        rows = self.spark.read.schema(self.schema).parquet(self.path).where(_after(state) & ~_after(merged))
        if small:
            rows = rows.unionByName(self._rows_of(small))
        version = versions.newest() + 1
        folder = f"{self.path}/_merged/rows/version={version}"
        wide = [(*(f[p] for p in partitions), _needed(size, target_size)) for f, _, size in sizes if size > target_size]
        # Several tasks per core, as folders differ in size.
        total, cores = sum(size for _, _, size in sizes), self.spark.sparkContext.defaultParallelism
        tasks = max(_needed(total, min(target_size, TASK_SIZE)), 3 * cores)
        self._spread(rows, partitions, wide, tasks).write.mode("overwrite").partitionBy(*partitions).parquet(folder)
        written = self._files(folder, partitions).groupBy("folder").agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
        chunks = [*kept, *(Row(folder=c.folder, version=version, files=c.files, bytes=c.bytes) for c in written.collect())]
        versions.write(self.spark.createDataFrame([(until, edge, chunks)], STATE).coalesce(1), "state", version)
        versions.publish(version)
        return before, sum(c.files for c in chunks)

    def _spread(self, rows: DataFrame, partitions: tuple[str, ...], wide: list[tuple], tasks: int) -> DataFrame:
        """Each folder's rows in one task, those of ``wide`` folders in as many as they need files."""
        if not wide:
            return rows.repartition(tasks, *partitions)
        names = [f"_{p}" for p in partitions]
        schema = StructType()
        for name, partition in zip(names, partitions, strict=True):
            schema = schema.add(name, self.schema[partition].dataType)
        parts = self.spark.createDataFrame(wide, schema.add("_parts", LongType()))
        same = reduce(Column.__and__, (F.col(p).eqNullSafe(F.col(n)) for p, n in zip(partitions, names, strict=True)))
        part = F.pmod(F.xxhash64(*self.schema.names), F.coalesce("_parts", F.lit(1)))
        return rows.join(parts, same, "left").withColumn("_part", part).repartition(tasks, *partitions, "_part").select(*self.schema.names)


def _needed(size: int, target_size: int) -> int:
    return max(1, -(-size // target_size))


def _modified() -> Column:
    return F.unix_millis("_metadata.file_modification_time")


def _after(state: Row) -> Column:
    """True in files of the stream that ``state`` doesn't cover; Spark then lists only those."""
    listed = F.col("_metadata.file_path").isin(state.edge)
    return (_modified() > state.until) | ((_modified() == state.until) & ~listed)
