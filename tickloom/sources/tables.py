"""Reading raw tables and publishing rebuilt ones.

Tables live as Parquet under a root folder, one ``<name>.parquet`` each.
Jobs publish their tables by name under a ``location``, a folder that outlives
the run.  Tables are never overwritten in place: each run writes the next
version, ``<location>/<name>/v=<number>``, and readers take the newest complete
one.  A failed write therefore leaves the table as it was.  Old versions stay
until someone removes them.  Without a location a job starts from the raw tables
and publishes to a fresh folder below the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import fresh_dir
from tickloom.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema (columns pruned and filters
    pushed into the Parquet scan by the optimizer)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def read_table_or_empty(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a raw table, or an empty one with its declared schema when the
    table does not exist yet (a first load creates it when it publishes)."""
    if table_exists(spark, table_path(root, name)):
        return read_table(spark, root, name)
    return spark.createDataFrame([], SCHEMAS[name])


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def ensure_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Open a raw table, creating it empty with its declared schema if absent."""
    schema = SCHEMAS[name]
    if not table_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """Each version number of the table at ``path`` and whether it is complete."""
    if not table_exists(spark, path):
        return {}
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return {int(name[2:]): table_exists(spark, f"{path}/{name}/_SUCCESS")
            for name in names if name.startswith("v=")}


def published_path(location: str, name: str) -> str:
    """The folder of table ``name`` at a location."""
    return f"{location.rstrip('/')}/{name}"


def read_published(spark: SparkSession, location: str | None, name: str) -> DataFrame | None:
    """The newest complete version of a published table, or None if there is none.

    A table that jobs append to has no versions; its folder is read as it is.
    """
    if not location:
        return None
    path = published_path(location, name)
    versions = _versions(spark, path)
    complete = [number for number, done in versions.items() if done]
    if complete:
        path = f"{path}/v={max(complete)}"
    elif versions or not table_exists(spark, f"{path}/_SUCCESS"):
        return None
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(path)


def current_table(spark: SparkSession, root: str, name: str, location: str | None = None) -> DataFrame:
    """A table as the last run published it at ``location``, else the raw one under ``root``."""
    found = read_published(spark, location, name)
    return read_table_or_empty(spark, root, name) if found is None else found


def publish(df: DataFrame, spark: SparkSession, name: str, location: str | None = None,
            sort_by=None) -> DataFrame:
    """Write ``df`` as the next version of table ``name`` and return it read
    back from there (this also cuts the lineage of long plans)."""
    path = published_path(location, name) if location else fresh_dir(spark, name)
    path = f"{path}/v={max(_versions(spark, path), default=0) + 1}"
    out = df.sort(*sort_by) if sort_by else df
    out.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
