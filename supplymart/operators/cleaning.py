"""Cleaning: drop incomplete rows, keep one copy of equal rows, stamp the load date."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplymart import schemas
from supplymart.functions.dates import parse_day_first


def complete_row(df: DataFrame) -> Column:
    """True where no column is NULL (nor NaN, for floating-point columns).

    Written as plain ``IS NOT NULL`` tests so the Parquet scan receives them
    as pushed filters.
    """
    cond = F.lit(True)
    for f in df.schema.fields:
        c = F.col(f.name)
        ok = c.isNotNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            ok = ok & ~F.isnan(c)
        cond = cond & ok
    return cond


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Drops every row with a NULL (or NaN) in any column."""
    return df.where(complete_row(df))


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keeps one copy of rows equal in every column.

    Rows are dealt out by their values before they are compared.  A task that
    reads a file thus only passes its rows on, however many the file holds.
    Equal rows are then brought together by sorting: that holds each row once
    and packed, where a hash table of distinct rows takes several times the memory.
    """
    # Floating-point columns take no part in the dealing: 0.0 and -0.0 are equal but hash apart.
    dealt = [F.col(f"`{name}`") for name, kind in df.dtypes if "double" not in kind and "float" not in kind]
    # Numbers and dates first: they are compared faster than text, and rows stored in their order take less room.
    by_kind = sorted(df.dtypes, key=lambda column: column[1] == "string")
    equal = [F.col(f"`{name}`") for name, _ in by_kind]
    copy = F.row_number().over(Window.partitionBy(*equal).orderBy(equal[0]))
    return (df.repartition(*dealt) if dealt else df).withColumn("_copy", copy).where("_copy = 1").drop("_copy")


def stamp_load_date(df: DataFrame, load_date: dt.date | None = None) -> DataFrame:
    """Adds, or overwrites, the constant load-date column.

    The date is resolved once per run on the driver and passed as a literal,
    so every table of a run carries the same day.
    """
    day = load_date or dt.date.today()
    return df.withColumn(schemas.LOAD_DATE_COLUMN, F.lit(day).cast("date"))


def clean_table(df: DataFrame, load_date: dt.date | None = None) -> DataFrame:
    """Drop incomplete rows, then repeated rows, then stamp the load date."""
    return df.transform(drop_null_rows).transform(drop_duplicate_rows).transform(
        lambda d: stamp_load_date(d, load_date)
    )


def read_day_first_dates(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Replaces day-first text columns by dates; unreadable text becomes NULL."""
    return df.withColumns({c: parse_day_first(c) for c in columns})


def prepare_source(df: DataFrame, source_name: str) -> DataFrame:
    """A raw source with its day-first text dates read (other sources unchanged)."""
    cols = schemas.DAY_FIRST_COLUMNS.get(source_name, ())
    return read_day_first_dates(df, cols) if cols else df


def clean_source(df: DataFrame, source_name: str, load_date: dt.date | None = None) -> DataFrame:
    """A raw source cleaned into its staging or dimension table."""
    return clean_table(prepare_source(df, source_name), load_date)


def any_null(df: DataFrame) -> Column:
    """True where at least one column of the row is NULL."""
    cond = F.lit(False)
    for c in df.columns:
        cond = cond | F.col(c).isNull()
    return cond


@dataclass(frozen=True)
class CleaningCounts:
    """Rows in, rows removed by each rule, rows out."""

    rows_in: int
    dropped_null: int
    rows_out: int

    @property
    def dropped_duplicate(self) -> int:
        return self.rows_in - self.dropped_null - self.rows_out
