"""Keeping stored tables current across loads: key merges, version history, appends.

Merges are written as a new version of the table and swapped in with one
catalog change (see :class:`Warehouse`), so each load is applied atomically
and a failed load leaves the previous rows in place.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplymart import schemas
from supplymart.plans import facts
from supplymart.sinks.warehouse import Warehouse

VALID_FROM = "valid_from"
VALID_TO = "valid_to"
IS_CURRENT = "is_current"


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def replace_keys(stored: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert by key: every key in ``batch`` ends with exactly its batch rows
    (each distinct row once); other keys keep their stored rows."""
    incoming = batch.dropDuplicates()
    batch_keys = incoming.select(*keys).distinct()
    kept = stored.join(batch_keys, _null_safe_on(stored, batch_keys, keys), "left_anti")
    return kept.unionByName(incoming)


def merge_by_key(warehouse: Warehouse, table: str, batch: DataFrame, keys: list[str]) -> None:
    """Applies :func:`replace_keys` to a stored table in one atomic change."""
    if not warehouse.exists(table):
        warehouse.replace_rows(table, batch.dropDuplicates())
        return
    stored = warehouse.read(table)
    warehouse.replace_rows(table, replace_keys(stored, warehouse.aligned_to(table, batch), keys))


def open_versions(rows: DataFrame, valid_from: dt.date) -> DataFrame:
    """Rows as open versions starting on ``valid_from``."""
    return rows.withColumns(
        {VALID_FROM: F.lit(valid_from), VALID_TO: F.lit(None).cast("date"), IS_CURRENT: F.lit(True)}
    )


def apply_versions(history: DataFrame, batch: DataFrame, key: str, columns: list[str], load_date: dt.date) -> DataFrame:
    """Type-2 history after one load.

    For each key in ``batch``: current versions not found unchanged in the
    batch close on ``load_date``; batch rows not among its current versions
    open on ``load_date``; unchanged versions stay open.  Closed versions and
    keys absent from the batch are untouched, and no version is ever removed.
    """
    incoming = batch.select(*columns).dropDuplicates()
    batch_keys = incoming.select(F.col(key).alias("_bk")).distinct()
    current = history.where(F.col(VALID_TO).isNull())
    untouched = history.join(batch_keys, history[key] == batch_keys["_bk"], "left_anti")
    closed_before = history.where(F.col(VALID_TO).isNotNull()).join(
        batch_keys, F.col(key) == batch_keys["_bk"], "left_semi"
    )
    touched = current.join(batch_keys, current[key] == batch_keys["_bk"], "left_semi")
    still = touched.join(incoming, _null_safe_on(touched, incoming, columns), "left_semi")
    ended = touched.join(incoming, _null_safe_on(touched, incoming, columns), "left_anti").withColumns(
        {VALID_TO: F.lit(load_date), IS_CURRENT: F.lit(False)}
    )
    new = open_versions(incoming.join(touched, _null_safe_on(incoming, touched, columns), "left_anti"), load_date)
    return untouched.unionByName(closed_before).unionByName(still).unionByName(ended).unionByName(new)


def record_versions(warehouse: Warehouse, table: str, batch: DataFrame, key: str, columns: list[str], load_date: dt.date) -> None:
    """Stores the history after one load (the first load opens every row)."""
    if not warehouse.exists(table):
        warehouse.replace_rows(table, open_versions(batch.select(*columns).dropDuplicates(), load_date))
        return
    warehouse.replace_rows(table, apply_versions(warehouse.read(table), batch, key, columns, load_date))


def new_rows(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Distinct batch rows not already stored (all columns compared, NULL-safe)."""
    incoming = batch.dropDuplicates()
    return incoming.join(stored, _null_safe_on(incoming, stored, incoming.columns), "left_anti")


def added_rows_table(table: str) -> str:
    """The stored copy of the rows that the last append added to a table."""
    return f"{table}__added"


def append_new_rows(warehouse: Warehouse, table: str, batch: DataFrame, compare: list[str] | None = None) -> DataFrame:
    """Adds the batch rows not yet stored; stored rows are never rewritten.

    Rows are compared by ``compare``, by default all columns but the load
    date, so the same load adds nothing on a later day either.  Returns the
    rows that were added (read back from their own stored copy).
    """
    cols = compare or [c for c in batch.columns if c != schemas.LOAD_DATE_COLUMN]
    if not warehouse.exists(table):
        warehouse.replace_rows(table, batch.dropDuplicates(cols))
        return warehouse.read(table)
    stored = warehouse.read(table)
    incoming = batch.dropDuplicates(cols)
    added = incoming.join(stored, _null_safe_on(incoming, stored, cols), "left_anti")
    copy = added_rows_table(table)
    warehouse.replace_rows(copy, added)
    warehouse.append_rows(table, warehouse.read(copy))
    return warehouse.read(copy)


def keep_first_loads(warehouse: Warehouse, table: str) -> None:
    """Leaves one of the stored rows that differ in nothing but their load date: the earliest.

    For loads that were appended as they came; a second run changes nothing.
    """
    stored = warehouse.read(table)
    line = [c for c in stored.columns if c != schemas.LOAD_DATE_COLUMN]
    warehouse.replace_rows(table, stored.groupBy(*line).agg(F.min(schemas.LOAD_DATE_COLUMN).alias(schemas.LOAD_DATE_COLUMN)))


PAIR_TOTALS = "movement_pair_totals"


def refresh_movement_fact(warehouse: Warehouse, added_movements: DataFrame | None) -> None:
    """Brings ``fact_mouvement`` up to date after movements were appended.

    The per-(product, warehouse) inbound and outbound totals are kept in their
    own small table: a load adds the totals of its new rows only, instead of
    re-aggregating all history.  The fact rows are then rewritten from stored
    movements and those totals, since every row repeats totals that the load
    may have changed.
    """
    if added_movements is None or not warehouse.exists(PAIR_TOTALS):
        totals = facts.movement_pair_totals(warehouse.read("stg_mouvements"))
    else:
        delta = facts.movement_pair_totals(added_movements)
        totals = (
            warehouse.read(PAIR_TOTALS)
            .unionByName(delta)
            .groupBy("_pid", "_eid")
            .agg(F.sum("_in").cast("bigint").alias("_in"), F.sum("_out").cast("bigint").alias("_out"))
        )
    warehouse.replace_rows(PAIR_TOTALS, totals)
    fact = facts.fact_mouvement(
        warehouse.read("stg_mouvements"),
        warehouse.read("dim_produit"),
        warehouse.read("dim_entrepot"),
        pair_totals=warehouse.read(PAIR_TOTALS),
    )
    warehouse.replace_rows("fact_mouvement", fact)
