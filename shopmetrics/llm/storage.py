"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopmetrics.session import job_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back.

    Later steps then start from files, so a lost executor costs no more than
    the tasks it was running.
    """
    path = job_dir(df.sparkSession, name, run_unique=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
