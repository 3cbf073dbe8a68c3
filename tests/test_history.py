import datetime as dt

from pyspark.sql import functions as F

from row_checks import assert_same_rows
from supplymart.plans import facts, history
from supplymart.plans.context import new_job_space
from supplymart.plans.pipeline import stage_source
from supplymart.plans.staging import cleaned
from supplymart.sources.tables import read_source

L1, L2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
COLS = ["id", "v"]


def test_merge_replaces_all_rows_of_each_key(spark):
    wh = new_job_space(spark, "merge_test").warehouse
    history.merge_by_key(wh, "d", spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "id string, v long"), ["id"])
    history.merge_by_key(wh, "d", spark.createDataFrame([("a", 9), ("a", 9), ("c", 4)], "id string, v long"), ["id"])
    assert sorted(wh.read("d").collect()) == [("a", 9), ("b", 3), ("c", 4)]


def test_versions_open_close_and_stay(spark):
    wh = new_job_space(spark, "scd_test").warehouse
    load1 = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "id string, v long")
    load2 = spark.createDataFrame([("a", 1), ("b", 5)], "id string, v long")
    history.record_versions(wh, "h", load1, "id", COLS, L1)
    history.record_versions(wh, "h", load2, "id", COLS, L2)
    got = sorted((r.id, r.v, r.valid_from, r.valid_to, r.is_current) for r in wh.read("h").collect())
    assert got == [("a", 1, L1, None, True), ("b", 2, L1, L2, False), ("b", 5, L2, None, True),
                   ("c", 3, L1, None, True)]
    # A third load keeps every earlier version.
    history.record_versions(wh, "h", spark.createDataFrame([("b", 6)], "id string, v long"), "id", COLS, L2)
    assert wh.row_count("h") == 5


def test_append_adds_only_new_rows_and_reruns_add_nothing(spark):
    wh = new_job_space(spark, "append_test").warehouse
    batch1 = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "id string, v long")
    batch2 = spark.createDataFrame([("b", 2), ("c", 3)], "id string, v long")
    history.append_new_rows(wh, "s", batch1)
    added = history.append_new_rows(wh, "s", batch2)
    assert added.collect() == [("c", 3)]
    history.append_new_rows(wh, "s", batch2)
    assert sorted(wh.read("s").collect()) == [("a", 1), ("b", 2), ("c", 3)]


def test_incremental_movement_fact_equals_full_rebuild(spark, sf_small):
    wh = new_job_space(spark, "fact_refresh_test").warehouse
    day = dt.date.today()
    stage_source(wh, "dim_produit", read_source(spark, sf_small, "produit"), "produit", day)
    stage_source(wh, "dim_entrepot", read_source(spark, sf_small, "entrepot"), "entrepot", day)
    stg = cleaned(spark, sf_small, "mouvement", day)
    early = F.col("date_mouvement") < F.lit(dt.date(2025, 1, 1))
    history.append_new_rows(wh, "stg_mouvements", stg.where(early))
    history.refresh_movement_fact(wh, None)
    added = history.append_new_rows(wh, "stg_mouvements", stg.where(~early))
    history.refresh_movement_fact(wh, added)
    assert_same_rows(wh.read("fact_mouvement"), sf_small, facts.FACT_MOUVEMENT_SQL)
