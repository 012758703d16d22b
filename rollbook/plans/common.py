"""Shared pieces of the jobs: session settings and the derived inputs several jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.settings import DEFAULT_AS_OF, new_work_dir
from rollbook.sources.sinks import write_table
from rollbook.sources.snapshots import current_documents, snapshot_store
from rollbook.sources.tables import read_table


def use_job_settings(spark: SparkSession) -> None:
    """Settings the jobs' results depend on, applied to the running session.

    Dates and day counts are computed in UTC, and a JSON object that repeats a
    key keeps the last value, as a browser's JSON parser does.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_job_settings(spark)
    return read_table(spark, data_dir, name)


def store_of(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The snapshot store built from all pushes in ``data_dir``."""
    return snapshot_store(table(spark, data_dir, "snapshot_pushes"), as_of)


def documents_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current client documents of every school in ``data_dir``."""
    return current_documents(store_of(spark, data_dir))


def saved(spark: SparkSession, output: str | None, **tables: DataFrame) -> DataFrame:
    """Writes a job's tables as folders under ``output`` and returns the first, read back.

    Without ``output`` they go to a new folder under the shared checkpoint
    folder.  A table that is already there is an error, never overwritten.
    """
    first = next(iter(tables))
    folder = (output or new_work_dir(spark, first)).rstrip("/")
    for name, rows in tables.items():
        write_table(rows, f"{folder}/{name}")
    return spark.read.schema(tables[first].schema).parquet(f"{folder}/{first}")
