"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickloom.sources.tables import table_exists

VERSION_PREFIX = "v="
# Files written longer than this before the newest one are ignored; the stream
# remembers every younger file.
MAX_FILE_AGE = "90d"


def read_landing(spark: SparkSession, path: str, schema: T.StructType,
                 files_per_batch: int = 1) -> DataFrame:
    """Stream the files landing in ``path`` (oldest first), a few per batch."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("maxFileAge", MAX_FILE_AGE)
            .parquet(path))


def arrival_time() -> Column:
    """When the batch that reads a row was planned, whatever times its file and its records carry.

    A replayed batch keeps its time, and no row is ever older than the watermark.
    """
    return F.current_timestamp()


def once_per_batch(handler):
    """Wrap a ``foreachBatch`` handler so the micro-batch is computed once,
    however many times the handler reads it (probe, quarantine, merge)."""
    def run(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            handler(df, batch_id)
        finally:
            df.unpersist()
    return run


def run_available(writer, checkpoint: str):
    """Process everything landed so far, then stop (resumable from checkpoint)."""
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


class VersionedTable:
    """A table rewritten once per micro-batch, each version in ``v=<batch id>``.

    A batch builds its version from the newest version below its own id (or
    the initial table), so replaying a batch after a failure rewrites the same
    version from the same inputs: idempotent without a transactional sink.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None,
                 initial: DataFrame | None = None):
        self.spark, self.path, self.schema, self.initial = spark, path.rstrip("/"), schema, initial

    def _versions(self) -> list[int]:
        if not table_exists(self.spark, self.path):
            return []
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(VERSION_PREFIX) and table_exists(
                    self.spark, f"{self.path}/{name}/_SUCCESS"):
                out.append(int(name[len(VERSION_PREFIX):]))
        return sorted(out)

    def _read(self, version: int) -> DataFrame:
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(f"{self.path}/{VERSION_PREFIX}{version}")

    def before(self, batch_id: int) -> DataFrame | None:
        """The newest complete version older than ``batch_id``."""
        older = [v for v in self._versions() if v < batch_id]
        return self._read(older[-1]) if older else self.initial

    def latest(self) -> DataFrame | None:
        versions = self._versions()
        return self._read(versions[-1]) if versions else self.initial

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/{VERSION_PREFIX}{batch_id}")


class KeyedDeltaTable:
    """A table with a unique key, kept as per-batch deltas (merge on read).

    Each micro-batch writes only the rows it changed, under
    ``deltas/batch_id=<id>`` (a replayed batch overwrites its own delta).  The
    current table is the newest row of every key across the latest compacted
    base and the deltas after it; ``compact`` folds the deltas into a new base
    so reads stay proportional to the table, not to its history of batches.
    """

    def __init__(self, spark: SparkSession, path: str, keys, schema: T.StructType):
        self.spark, self.path, self.keys, self.schema = spark, path.rstrip("/"), list(keys), schema

    def _subdirs(self, folder: str, prefix: str) -> list[int]:
        root_path = f"{self.path}/{folder}"
        if not table_exists(self.spark, root_path):
            return []
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(root_path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return sorted(int(st.getPath().getName()[len(prefix):]) for st in fs.listStatus(root)
                      if st.isDirectory() and st.getPath().getName().startswith(prefix))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/deltas/batch_id={batch_id}")

    def current(self) -> DataFrame:
        from tickloom.operators.dedupe import greatest_per_key
        bases = [base for base in self._subdirs("base", VERSION_PREFIX)
                 if table_exists(self.spark, f"{self.path}/base/{VERSION_PREFIX}{base}/_SUCCESS")]
        since = bases[-1] if bases else -1
        frames = []
        if bases:
            frames.append(self.spark.read.schema(self.schema)
                          .parquet(f"{self.path}/base/{VERSION_PREFIX}{since}")
                          .withColumn("batch_id", F.lit(since)))
        if self._subdirs("deltas", "batch_id="):
            deltas = (self.spark.read.schema(T.StructType(
                list(self.schema.fields) + [T.StructField("batch_id", T.LongType())]))
                .parquet(f"{self.path}/deltas").filter(F.col("batch_id") > since))
            frames.append(deltas)
        if not frames:
            return self.spark.createDataFrame([], self.schema)
        rows = frames[0]
        for f in frames[1:]:
            rows = rows.unionByName(f)
        return greatest_per_key(rows, self.keys, ["batch_id"]).drop("batch_id")

    def compact(self) -> None:
        """Fold every delta so far into a new base version."""
        deltas = self._subdirs("deltas", "batch_id=")
        if deltas:
            self.current().write.mode("overwrite").parquet(
                f"{self.path}/base/{VERSION_PREFIX}{deltas[-1]}")
