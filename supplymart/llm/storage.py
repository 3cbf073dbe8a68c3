"""Intermediate tables kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from supplymart.session import job_space


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a frame once and reads it back.

    Later steps then start from files that every executor can reach, and Spark
    plans joins from the table's true size: it broadcasts only what is small.
    """
    path = job_space(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
