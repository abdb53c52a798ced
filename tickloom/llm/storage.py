"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.session import fresh_dir


def store(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a new folder below the shared folder and read them back.

    Cuts the lineage: a lost executor costs no more than its running tasks.
    """
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
