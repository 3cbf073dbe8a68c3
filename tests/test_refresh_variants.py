"""Refreshes that add loads, store into a database, or erase clients."""

import dataclasses
import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from row_checks import assert_same_rows
from supplymart import schemas
from supplymart.functions.dates import parse_day_first
from supplymart.plans import clients, facts, history, pipeline, repairs, staging
from supplymart.plans.context import new_job_space
from supplymart.sinks.warehouse import NoEarlierStateError, Warehouse
from supplymart.sources.tables import read_sources


def test_two_loads_and_a_rerun_equal_one_full_refresh(spark, sf_small):
    space = new_job_space(spark, "two_loads")
    settings = pipeline.RefreshSettings(sf_small, space.warehouse, space.publish_target, space.load_date)
    raw = read_sources(spark, sf_small)
    days = {"commande": F.col("date_commande"), "livraison": parse_day_first("date_commande"),
            "mouvement": parse_day_first("date_mouvement"), "produit": F.col("created_date"), "entrepot": F.col("date_ouverture")}
    early = {n: F.coalesce(day < F.lit(dt.date(2025, 1, 1)), F.lit(False)) for n, day in days.items()}
    pipeline.incremental_refresh(spark, {n: df.where(early[n]) for n, df in raw.items()}, settings)
    rest = {n: df.where(~early[n]) for n, df in raw.items()}
    pipeline.incremental_refresh(spark, rest, settings)
    counts = pipeline.incremental_refresh(spark, rest, settings)
    assert_same_rows(counts, sf_small, pipeline.FULL_REFRESH_RUN_SQL)
    assert_same_rows(space.warehouse.read("fact_commandes"), sf_small, facts.FACT_COMMANDES_SQL)


def test_erased_clients_leave_tables_totals_and_older_versions(spark):
    space = new_job_space(spark, "erasure_test")
    wh = space.warehouse
    # Made-up deliveries of two clients.
    deliveries = [(1, "C1", "P1", "1/2/2024", "2/2/2024", "3/2/2024", 5, "livré", "E1"),
                  (2, "C2", "P1", "1/2/2024", "2/2/2024", "3/2/2024", 7, "livré", "E1")]
    day = dt.date(2024, 1, 1)
    rows = {
        "produit": spark.createDataFrame([("P1", "a", "b", None, True, day)], schemas.PRODUIT).withColumn(
            "prix_unitaire", F.lit(1).cast("decimal(18,2)")),
        "entrepot": spark.createDataFrame([("E1", "a", "b", "c", 10, day)], schemas.ENTREPOT),
        "livraison": spark.createDataFrame(deliveries, schemas.LIVRAISON),
    }
    for source, raw in rows.items():
        pipeline.stage_source(wh, schemas.CLEANED_NAMES[source], raw, source, day)
    fact = pipeline.fact_plans(wh, "fact_livraison")["fact_livraison"]
    wh.replace_rows("fact_livraison", fact)
    pipeline.publish_dataset({"fact_livraison": wh.read("fact_livraison")}, space.publish_target)
    listed = spark.createDataFrame([("C1",), ("C1",), ("C9",)], "id_client string")
    erased = sorted(clients.erase_clients(wh, space.publish_target, listed).collect())
    assert erased == [("fact_livraison", "published", 1, 1), ("fact_livraison", "stored", 1, 1), ("stg_livraison", "stored", 1, 1)]
    assert wh.read("fact_livraison").select("id_client", "nbre_commandes_livre", "quantite_livre").collect() == [("C2", 1, 7)]
    assert spark.read.parquet(f"{wh.location}/stg_livraison/*").count() == 1
    assert all(r.rows_removed == 0 for r in clients.erase_clients(wh, space.publish_target, listed).collect())


def test_lines_sent_again_keep_their_first_load_date(spark):
    wh = new_job_space(spark, "first_loads_test").warehouse
    first, second = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    wh.append_rows("s", spark.createDataFrame([("a", 1, second), ("b", 1, second)], "id string, n long, date_chargement date"))
    wh.append_rows("s", spark.createDataFrame([("a", 1, first), ("a", 2, first)], "id string, n long, date_chargement date"))
    for _ in range(2):
        history.keep_first_loads(wh, "s")
        assert sorted(wh.read("s").collect()) == [("a", 1, first), ("a", 2, first), ("b", 1, second)]


def test_appends_ignore_the_load_date(spark):
    wh = new_job_space(spark, "next_day_test").warehouse
    rows = spark.createDataFrame([("a",), ("b",)], "id string")
    history.append_new_rows(wh, "s", rows.withColumn("date_chargement", F.lit(dt.date(2026, 1, 1))))
    added = history.append_new_rows(wh, "s", rows.withColumn("date_chargement", F.lit(dt.date(2026, 1, 2))))
    assert added.count() == 0 and wh.row_count("s") == 2


def test_repaired_tables_need_no_further_repair(spark, sf_small):
    wh = new_job_space(spark, "repair_test").warehouse
    assert repairs.repair_staging_text(wh, staging.cleaned_all(spark, sf_small)).count() > 0
    stored = {**staging.cleaned_all(spark, sf_small), **{t: wh.read(t) for t in ("stg_commandes", "stg_livraison", "stg_mouvements")}}
    assert repairs.text_repairs(stored).isEmpty()


def test_erasure_reaches_rows_that_other_runs_stored(spark, sf_small):
    """Refresh, appended load and erasure each open the store anew."""
    space = new_job_space(spark, "erasure_runs_test")
    database, location = space.warehouse.database, space.warehouse.location
    settings = lambda: pipeline.RefreshSettings(sf_small, Warehouse(spark, database, location), space.publish_target, space.load_date)
    for run in range(2):
        pipeline.full_refresh(spark, settings())
    late = spark.createDataFrame([(-5, "C000000001", "P1", "1/2/2024", "2/2/2024", "3/2/2024", 5, "livré", "E1")], schemas.LIVRAISON)
    sources = {name: df.limit(0) for name, df in settings().sources(spark).items()} | {"livraison": late}  # a made-up delivery
    pipeline.incremental_refresh(spark, sources, settings())
    client = spark.createDataFrame([("C000000001",)], "id_client string")
    holding = lambda: [
        name for name in ("stg_livraison", "fact_livraison", "stg_livraison__added")
        if not spark.read.parquet(f"{location}/{name}/*").join(client, "id_client").isEmpty()
    ]
    assert len(holding()) == 3
    clients.erase_clients(Warehouse(spark, database, location), space.publish_target, client)
    assert holding() == []
    with pytest.raises(NoEarlierStateError):
        pipeline.roll_back_refresh(spark, Warehouse(spark, database, location), space.publish_target)


def test_roll_back_once_and_refresh_again(spark, sf_small):
    space = new_job_space(spark, "rollback_test")
    wh = space.warehouse
    settings = pipeline.RefreshSettings(sf_small, wh, space.publish_target, space.load_date)
    fewer = {name: df.where("quantite > 3") if "quantite" in df.columns else df for name, df in settings.sources(spark).items()}
    sizes = lambda: {(r.table_name, r.destination): r.row_count for r in pipeline.refresh_counts(spark, wh, space.publish_target).collect()}
    pipeline.full_refresh(spark, dataclasses.replace(settings, source_reader=lambda *_: fewer))
    first, orders = sizes(), sorted(wh.read("fact_commandes").collect(), key=str)
    with pytest.raises(NoEarlierStateError):
        pipeline.roll_back_refresh(spark, wh, space.publish_target)
    pipeline.full_refresh(spark, settings)
    second = sizes()
    assert second != first
    pipeline.roll_back_refresh(spark, wh, space.publish_target)
    assert sizes() == first and sorted(wh.read("fact_commandes").collect(), key=str) == orders
    pipeline.full_refresh(spark, settings)
    assert sizes() == second


def test_truncated_load_changes_nothing(spark, sf_small):
    space = new_job_space(spark, "checked_test")
    settings = pipeline.RefreshSettings(sf_small, space.warehouse, space.publish_target, space.load_date)
    whole = settings.sources(spark)
    assert all(r.passed and r.rows_after == r.rows_built for r in pipeline.checked_refresh(spark, settings).collect())
    before = pipeline.refresh_counts(spark, space.warehouse, space.publish_target).collect()
    cut = dataclasses.replace(settings, source_reader=lambda *_: {**whole, "commande": whole["commande"].limit(5)})
    report = {r.table_name: r for r in pipeline.checked_refresh(spark, cut).collect()}
    assert {n for n, r in report.items() if not r.passed} == {"stg_commandes", "fact_commandes"}
    assert all(r.rows_after == r.rows_before for r in report.values())
    assert pipeline.refresh_counts(spark, space.warehouse, space.publish_target).collect() == before
