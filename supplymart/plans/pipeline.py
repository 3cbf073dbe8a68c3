"""The full refresh: read, clean, store, build facts, publish, audit.

Every step replaces its tables in full (see :class:`Warehouse`), so a run that
stopped anywhere is repaired by running again, and a rerun with the same load
date leaves identical tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from supplymart import schemas
from supplymart.operators.checks import table_presence
from supplymart.operators.cleaning import CleaningCounts, any_null, clean_source, clean_table, prepare_source
from supplymart.plans import facts
from supplymart.plans.history import append_new_rows
from supplymart.sinks.publish import publish_dataset, publish_named_tables, target_path
from supplymart.sinks.warehouse import Warehouse, WrittenRows

STAGED_TABLES = ("dim_produit", "dim_entrepot", "stg_commandes", "stg_livraison", "stg_mouvements")
FACT_TABLES = ("fact_mouvement", "fact_livraison", "fact_commandes")
STORED_TABLES = STAGED_TABLES + FACT_TABLES
# Published in this order: the three facts, then the two dimensions.
PUBLISHED_TABLES = ("fact_mouvement", "fact_livraison", "fact_commandes", "dim_produit", "dim_entrepot")


class TableLoadError(RuntimeError):
    """A table could not be built; it and all tables after it keep their rows."""


class MissingSettingError(ValueError):
    """A required setting of the refresh is missing."""


@dataclass(frozen=True)
class RefreshSettings:
    """What one refresh needs; checked before any table changes."""

    source_dir: str | None
    warehouse: Warehouse | None
    publish_target: str | None
    load_date: dt.date | None = None
    publish_format: str = "parquet"
    source_reader: Callable[[SparkSession, str], Mapping[str, DataFrame]] | None = None

    def check(self) -> None:
        missing = [n for n in ("source_dir", "warehouse", "publish_target") if not getattr(self, n)]
        if not self.publish_format:
            missing.append("publish_format")
        if missing:
            raise MissingSettingError(f"refresh settings missing: {', '.join(missing)}")

    def sources(self, spark: SparkSession) -> Mapping[str, DataFrame]:
        if self.source_reader is not None:
            return self.source_reader(spark, self.source_dir)
        from supplymart.sources.tables import read_sources

        return read_sources(spark, self.source_dir)


def stage_source(
    warehouse: Warehouse, table_name: str, raw: DataFrame, source_name: str, load_date: dt.date
) -> CleaningCounts:
    """Cleans one raw source into its stored table and counts what each rule removed.

    Counts come from observed metrics of the write itself: no second scan.
    """
    written, counts = write_source(warehouse, table_name, raw, source_name, load_date)
    warehouse.publish_rows(written)
    return counts


def write_source(
    warehouse: Warehouse, table_name: str, raw: DataFrame, source_name: str, load_date: dt.date
) -> tuple[WrittenRows, CleaningCounts]:
    """Like :func:`stage_source`, but readers keep the current rows until the written ones are published."""
    prepared = prepare_source(raw, source_name)
    seen = Observation(f"in_{table_name}")
    kept = Observation(f"out_{table_name}")
    observed = prepared.observe(
        seen, F.count(F.lit(1)).alias("rows_in"), F.count_if(any_null(prepared)).alias("dropped_null")
    )
    out = clean_table(observed, load_date).observe(kept, F.count(F.lit(1)).alias("rows_out"))
    written = warehouse.write_rows(table_name, out)
    return written, CleaningCounts(int(seen.get["rows_in"]), int(seen.get["dropped_null"]), int(kept.get["rows_out"]))


def _concurrently(tasks: dict[str, Callable[[], object]], workers: int) -> dict[str, object]:
    """Runs independent Spark jobs from driver threads; the first error is raised."""
    if workers <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def replace_in_order(
    warehouse: Warehouse, writes: dict[str, Callable[[], tuple[WrittenRows, object]]], workers: int
) -> dict[str, object]:
    """Writes tables side by side, then publishes them one by one; returns what each write reports.

    The first table that fails stops the rest: it is named in the error, and no
    table after it is replaced.
    """
    reports = {}
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        futures = {name: pool.submit(write) for name, write in writes.items()}
        for name, future in futures.items():
            try:
                written, reports[name] = future.result()
                warehouse.publish_rows(written)
            except Exception as error:
                for later in futures.values():
                    later.cancel()
                raise TableLoadError(f"{name} could not be loaded; it and the tables after it keep their rows") from error
    return reports


def stage_tables(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    warehouse: Warehouse,
    load_date: dt.date,
    workers: int = 5,
) -> DataFrame:
    """Cleans the five sources into the five stored tables; one report row per table.

    The five loads are independent, so their jobs are submitted together
    (``workers`` at a time) and share the cluster; see :func:`replace_in_order`.
    """
    tasks = {
        table_name: (lambda s=source_name, t=table_name: write_source(warehouse, t, sources[s], s, load_date))
        for source_name, table_name in schemas.CLEANED_NAMES.items()
    }
    results = replace_in_order(warehouse, tasks, workers)
    rows = []
    for table_name, c in results.items():
        rows.append((table_name, c.rows_in, c.dropped_null, c.dropped_duplicate, c.rows_out))
    return spark.createDataFrame(
        rows, "table_name string, rows_in bigint, dropped_null bigint, dropped_duplicate bigint, rows_out bigint"
    )


def fact_plans(warehouse: Warehouse, only: str | None = None) -> dict[str, DataFrame]:
    """The fact plans over the stored staging and dimension tables (all three, or ``only`` one)."""
    return fact_plans_from(warehouse.read, only)


def fact_plans_from(t: Callable[[str], DataFrame], only: str | None = None) -> dict[str, DataFrame]:
    """The fact plans over tables that ``t`` gives by name, whatever stores them."""
    builders = {
        "fact_mouvement": lambda: facts.fact_mouvement(t("stg_mouvements"), t("dim_produit"), t("dim_entrepot")),
        "fact_livraison": lambda: facts.fact_livraison(t("stg_livraison"), t("dim_entrepot"), t("dim_produit")),
        "fact_commandes": lambda: facts.fact_commandes(t("stg_commandes"), t("dim_produit"), t("dim_entrepot")),
    }
    return {name: build() for name, build in builders.items() if only in (None, name)}


def _write_counted(warehouse: Warehouse, name: str, plan: DataFrame) -> tuple[WrittenRows, int]:
    count = Observation(f"rows_{name}")
    written = warehouse.write_rows(name, plan.observe(count, F.count(F.lit(1)).alias("n")))
    return written, int(count.get["n"])


def build_facts(spark: SparkSession, warehouse: Warehouse, workers: int = 3) -> DataFrame:
    """Builds the three facts from stored tables and replaces the stored facts.

    The three builds are independent jobs and are submitted together; see
    :func:`replace_in_order`.
    """
    plans = fact_plans(warehouse)
    counts = replace_in_order(
        warehouse, {name: (lambda n=name, p=plan: _write_counted(warehouse, n, p)) for name, plan in plans.items()}, workers
    )
    rows = [(name, counts[name]) for name in plans]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def publish_marts(
    spark: SparkSession, warehouse: Warehouse, target: str, fmt: str = "parquet"
) -> DataFrame:
    """Overwrites the facts and dimensions in the target, in order; counts read back."""
    tables = {name: warehouse.read(name) for name in PUBLISHED_TABLES}
    publish_dataset(tables, target, fmt)
    return published_counts(spark, target, fmt)


def published_counts(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """Row counts of the published tables, read back from the target."""
    counts = _concurrently(
        {n: (lambda n=n: spark.read.format(fmt).load(target_path(target, n)).count()) for n in PUBLISHED_TABLES}, 5
    )
    rows = [(n, counts[n]) for n in PUBLISHED_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def full_refresh(spark: SparkSession, settings: RefreshSettings) -> DataFrame:
    """Reads, cleans, stores eight tables, publishes five; row counts per table.

    Settings are checked before anything is written.  Rerunning after a stop
    at any point replaces every table in full, so the end state equals one
    uninterrupted run.
    """
    settings.check()
    wh = settings.warehouse
    wh.begin_state()
    stage_tables(spark, settings.sources(spark), wh, settings.load_date or dt.date.today())
    build_facts(spark, wh)
    publish_dataset({n: wh.read(n) for n in PUBLISHED_TABLES}, settings.publish_target, settings.publish_format)
    return refresh_counts(spark, wh, settings.publish_target, settings.publish_format)


def checked_refresh(spark: SparkSession, settings: RefreshSettings, min_share: float = 0.5) -> DataFrame:
    """A full refresh that takes effect only if every table passes its check.

    All eight tables are built beside the current ones, the facts from the new
    staging rows.  A table passes if it has rows, at least ``min_share`` of
    those its stored table holds.  If one fails, readers keep all earlier rows,
    stored and published.  Returns each table's rows before, built and after.
    """
    settings.check()
    wh = settings.warehouse
    wh.begin_state()
    load_date = settings.load_date or dt.date.today()
    before = {name: wh.row_count(name) if wh.exists(name) else 0 for name in STORED_TABLES}
    sources = settings.sources(spark)
    staged = _concurrently(
        {t: (lambda s=s, t=t: write_source(wh, t, sources[s], s, load_date)) for s, t in schemas.CLEANED_NAMES.items()}, 5
    )
    written = {name: rows for name, (rows, _) in staged.items()}
    built = {name: counts.rows_out for name, (_, counts) in staged.items()}
    plans = fact_plans_from(lambda name: wh.read_written(written[name]))
    for name, (rows, count) in _concurrently({n: (lambda n=n, p=p: _write_counted(wh, n, p)) for n, p in plans.items()}, 3).items():
        written[name], built[name] = rows, count
    passed = {name: built[name] > 0 and built[name] >= min_share * before[name] for name in STORED_TABLES}
    if all(passed.values()):
        for name in STORED_TABLES:
            wh.publish_rows(written[name])
        publish_dataset({n: wh.read(n) for n in PUBLISHED_TABLES}, settings.publish_target, settings.publish_format)
    after = built if all(passed.values()) else before
    rows = [(n, before[n], built[n], passed[n], after[n]) for n in STORED_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_built bigint, passed boolean, rows_after bigint")


def roll_back_refresh(spark: SparkSession, warehouse: Warehouse, target: str, fmt: str = "parquet") -> DataFrame:
    """Puts all stored and published tables back to their rows before the last refresh.

    Source files are not read.  See :meth:`Warehouse.restore_earlier_state` for
    when it is refused, as after clients were erased.  Returns each table's
    rows before and after.
    """
    keys = ["table_name", "destination"]
    before = refresh_counts(spark, warehouse, target, fmt).withColumnRenamed("row_count", "rows_before")
    warehouse.restore_earlier_state(STORED_TABLES)
    publish_dataset({n: warehouse.read(n) for n in PUBLISHED_TABLES}, target, fmt)
    return before.join(refresh_counts(spark, warehouse, target, fmt), keys).select(*keys, "rows_before", "row_count")


def incremental_refresh(
    spark: SparkSession, sources: Mapping[str, DataFrame], settings: RefreshSettings
) -> DataFrame:
    """Adds newly arrived source rows, then brings facts and published tables up to date.

    Leaves what :func:`full_refresh` would over everything received so far,
    without reading earlier files again: cleaned rows that are stored already
    are not added twice.  Facts hold totals over all loads, so they are built
    anew from the stored tables.  Running a load again changes nothing.
    """
    settings.check()
    wh = settings.warehouse
    wh.begin_state()
    for source_name, table_name in schemas.CLEANED_NAMES.items():
        append_new_rows(wh, table_name, clean_source(sources[source_name], source_name, settings.load_date))
    build_facts(spark, wh)
    publish_dataset({n: wh.read(n) for n in PUBLISHED_TABLES}, settings.publish_target, settings.publish_format)
    return refresh_counts(spark, wh, settings.publish_target, settings.publish_format)


def refresh_counts(
    spark: SparkSession, warehouse: Warehouse, target: str, fmt: str = "parquet", workers: int = 8
) -> DataFrame:
    """Rows each stored and published table holds, read back (counts run concurrently)."""
    tasks = {(n, "stored"): (lambda n=n: warehouse.row_count(n)) for n in STORED_TABLES}
    tasks.update(
        {(n, "published"): (lambda n=n: spark.read.format(fmt).load(target_path(target, n)).count())
         for n in PUBLISHED_TABLES}
    )
    counts = _concurrently(tasks, workers)
    rows = [(n, destination, counts[(n, destination)]) for n, destination in tasks]
    return spark.createDataFrame(rows, "table_name string, destination string, row_count bigint")


def audit_tables(spark: SparkSession, warehouse: Warehouse, target: str, fmt: str = "parquet") -> DataFrame:
    """Whether each expected stored and published table exists and holds rows."""
    probes = [(n, "stored") for n in STORED_TABLES] + [(n, "published") for n in PUBLISHED_TABLES]
    return table_presence(spark, warehouse, target, probes, fmt)


# -- jobs over a folder of source tables ------------------------------------


def _space(spark: SparkSession, name: str):
    from supplymart.plans.context import new_job_space

    return new_job_space(spark, name)


def _staged_space(spark: SparkSession, source_dir: str, name: str):
    from supplymart.sources.tables import read_sources

    space = _space(spark, name)
    stage_tables(spark, read_sources(spark, source_dir), space.warehouse, space.load_date)
    return space


def run_stage_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleans and stores the five staging and dimension tables; counts per cleaning rule."""
    from supplymart.sources.tables import read_sources

    space = _space(spark, "stage_tables")
    return stage_tables(spark, read_sources(spark, source_dir), space.warehouse, space.load_date)


def run_build_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stages the sources, then builds and stores the three facts from the stored tables."""
    space = _staged_space(spark, source_dir, "build_facts")
    return build_facts(spark, space.warehouse)


def run_publish_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stages, builds, then publishes the facts and dimensions to a target folder."""
    space = _staged_space(spark, source_dir, "publish_marts")
    build_facts(spark, space.warehouse)
    return publish_marts(spark, space.warehouse, space.publish_target)


def run_publish_named_tables(spark: SparkSession, source_dir: str, dataset: str = "marts") -> DataFrame:
    """Stages, builds, then publishes the facts and dimensions as ``dataset.table``; sizes read back by name."""
    space = _staged_space(spark, source_dir, "publish_named_tables")
    build_facts(spark, space.warehouse)
    tables = {name: space.warehouse.read(name) for name in PUBLISHED_TABLES}
    names = publish_named_tables(spark, tables, dataset, space.publish_target)
    rows = [(name, spark.table(name).count(), len(spark.table(name).columns)) for name in names]
    return spark.createDataFrame(rows, "published_name string, row_count bigint, column_count int")


def run_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole refresh into a fresh database and publish folder."""
    space = _space(spark, "full_refresh")
    settings = RefreshSettings(source_dir, space.warehouse, space.publish_target, space.load_date)
    return full_refresh(spark, settings)


def run_audit_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """A full refresh followed by the presence audit of its thirteen tables."""
    space = _space(spark, "audit_tables")
    full_refresh(spark, RefreshSettings(source_dir, space.warehouse, space.publish_target, space.load_date))
    return audit_tables(spark, space.warehouse, space.publish_target)


# -- reference SQL (DuckDB dialect) ------------------------------------------


def _stage_report_sql() -> str:
    from supplymart.plans.staging import CLEANED_TABLES_SQL

    def one(table: str, prepared: str, cols: list[str]) -> str:
        any_null = " OR ".join(f"{c} IS NULL" for c in cols)
        return (
            f"SELECT '{table}' AS table_name, (SELECT COUNT(*) FROM {prepared}) AS rows_in, "
            f"(SELECT COUNT(*) FROM {prepared} WHERE {any_null}) AS dropped_null, "
            f"(SELECT COUNT(*) FROM {prepared}) - (SELECT COUNT(*) FROM {prepared} WHERE {any_null}) "
            f"- (SELECT COUNT(*) FROM {table}) AS dropped_duplicate, (SELECT COUNT(*) FROM {table}) AS rows_out"
        )

    parts = [
        one("dim_produit", "produit", [f.name for f in schemas.PRODUIT.fields]),
        one("dim_entrepot", "entrepot", [f.name for f in schemas.ENTREPOT.fields]),
        one("stg_commandes", "commande", [f.name for f in schemas.COMMANDE.fields]),
        one("stg_livraison", "livraison_dates", [f.name for f in schemas.LIVRAISON.fields]),
        one("stg_mouvements", "mouvement_dates", [f.name for f in schemas.MOUVEMENT.fields]),
    ]
    return f"WITH {CLEANED_TABLES_SQL} " + " UNION ALL ".join(parts)


STAGE_TABLES_SQL = _stage_report_sql()


def _count_sql(name: str) -> str:
    from supplymart.plans import staging

    if name in STAGED_TABLES:
        return f"(SELECT COUNT(*) FROM ({getattr(staging, name.upper() + '_SQL')}))"
    return f"(SELECT COUNT(*) FROM ({getattr(facts, name.upper() + '_SQL')}))"


BUILD_FACTS_SQL = " UNION ALL ".join(f"SELECT '{n}' AS table_name, {_count_sql(n)} AS row_count" for n in FACT_TABLES)
PUBLISH_MARTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, {_count_sql(n)} AS row_count" for n in PUBLISHED_TABLES
)
PUBLISH_NAMED_TABLES_SQL = " UNION ALL ".join(
    f"SELECT 'marts.{n}' AS published_name, {_count_sql(n)} AS row_count, {width} AS column_count"
    for n, width in zip(PUBLISHED_TABLES, (7, 9, 8, 7, 7))
)
FULL_REFRESH_RUN_SQL = " UNION ALL ".join(
    [f"SELECT '{n}' AS table_name, 'stored' AS destination, {_count_sql(n)} AS row_count" for n in STORED_TABLES]
    + [f"SELECT '{n}', 'published', {_count_sql(n)}" for n in PUBLISHED_TABLES]
)
AUDIT_TABLES_SQL = " UNION ALL ".join(
    [f"SELECT '{n}' AS table_name, 'stored' AS destination, true AS is_present, true AS has_rows" for n in STORED_TABLES]
    + [f"SELECT '{n}', 'published', true, true" for n in PUBLISHED_TABLES]
)
