"""Streaming scans of arriving source files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplymart import schemas
from supplymart.operators.cleaning import prepare_source


def source_stream(
    spark: SparkSession, incoming: str, source_name: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Rows of files arriving in ``incoming`` under the source's declared schema."""
    reader = spark.readStream.format(fmt).schema(schemas.SOURCE_SCHEMAS[source_name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(incoming)


def cleaned_stream(
    stream: DataFrame, source_name: str, load_date: dt.date | None = None, wanted: Column | None = None
) -> DataFrame:
    """Arriving rows cleaned as their staging table is: dates read, incomplete rows
    dropped, a row equal to any earlier one (in this batch or before) dropped.

    Deduplication keeps the distinct rows seen so far as streaming state, which
    the checkpoint carries across restarts; use the RocksDB state store for
    large inputs.  A job that needs only ``wanted`` rows says so here: equal rows
    are all wanted or all not, so the others need no state.
    """
    complete = prepare_source(stream, source_name).na.drop(how="any")
    distinct = (complete if wanted is None else complete.where(wanted)).dropDuplicates()
    return distinct.withColumn(schemas.LOAD_DATE_COLUMN, F.lit(load_date or dt.date.today()))
