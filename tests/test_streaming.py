import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from supplymart import schemas
from supplymart.plans.context import new_job_space
from supplymart.streaming import jobs
from supplymart.streaming.sources import cleaned_stream, source_stream

LOAD = dt.date(2026, 1, 1)
MOVES = [
    ("P1", "E1", "réception", 10, "01/01/2024"),
    ("P1", "E1", "réception", 10, "01/01/2024"),
    ("P1", "E1", "expédition", 4, "02/01/2024"),
    ("P2", "E1", "expédition", 3, "2024-01-03"),
    ("P2", "E1", "stockage", 8, "3/1/2024"),
]


def drop_file(spark, rows, folder, name):
    spark.createDataFrame(rows, schemas.MOUVEMENT).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_dedup_sink_and_stock_balance_across_restarts(spark):
    space = new_job_space(spark, "stream_test")
    incoming = f"{space.scratch}/incoming"
    sink, sink_ck = f"{space.scratch}/sink", f"{space.scratch}/sink_ck"
    bal_ck = f"{space.scratch}/bal_ck"

    def run_once():
        cleaned = cleaned_stream(source_stream(spark, f"{incoming}/*", "mouvement"), "mouvement", LOAD)
        jobs.start_file_sink(cleaned, sink, sink_ck).awaitTermination()
        cleaned = cleaned_stream(source_stream(spark, f"{incoming}/*", "mouvement"), "mouvement", LOAD)
        jobs.start_keyed_merge(jobs.stock_balance_updates(cleaned), space.warehouse, "balance", jobs.PAIR,
                               bal_ck).awaitTermination()

    drop_file(spark, MOVES[:3], incoming, "b1")
    run_once()
    # The repeated movement arrives again in a later file; it must count once.
    drop_file(spark, MOVES[1:], incoming, "b2")
    run_once()
    run_once()
    staged = sorted(tuple(r)[:5] for r in spark.read.parquet(sink).collect())
    assert staged == sorted([
        ("P1", "E1", "réception", 10, dt.date(2024, 1, 1)),
        ("P1", "E1", "expédition", 4, dt.date(2024, 1, 2)),
        ("P2", "E1", "stockage", 8, dt.date(2024, 1, 3)),
    ])
    balance = {(r.id_produit, r.id_entrepot): (r.movements, r.stock) for r in space.warehouse.read("balance").collect()}
    assert balance == {("P1", "E1"): (2, 6), ("P2", "E1"): (1, 0)}


def test_watermark_finalises_days_and_drops_late_rows(spark):
    space = new_job_space(spark, "watermark_test")
    incoming = f"{space.scratch}/incoming"
    out, ck = f"{space.scratch}/daily", f"{space.scratch}/ck"

    def run_once():
        daily = jobs.daily_units_by_type(source_stream(spark, f"{incoming}/*", "mouvement"), lateness_days=2)
        jobs.start_file_sink(daily, out, ck).awaitTermination()

    drop_file(spark, [("P1", "E1", "réception", 5, "01/01/2024"), ("P1", "E1", "réception", 7, "10/01/2024")],
              incoming, "b1")
    run_once()
    # A row for 1 January arrives after the watermark passed it: it is dropped.
    drop_file(spark, [("P1", "E1", "réception", 100, "01/01/2024"), ("P1", "E1", "réception", 1, "20/01/2024")],
              incoming, "b2")
    run_once()
    rows = {(str(r.move_date), r.units) for r in spark.read.parquet(out).collect()}
    assert ("2024-01-01", 5) in rows
    assert all(units != 105 and units != 100 for _, units in rows)


def test_anomaly_alerts_once(spark):
    space = new_job_space(spark, "alert_test")
    incoming = f"{space.scratch}/incoming"
    row = (7, "C1", "P1", "1/1/2024", "2/1/2024", "3/1/2024", -2, "livré", "E1")
    for name in ("b1", "b2"):
        spark.createDataFrame([row], schemas.LIVRAISON).coalesce(1).write.parquet(f"{incoming}/{name}")
        stream = cleaned_stream(source_stream(spark, f"{incoming}/*", "livraison"), "livraison", LOAD)
        jobs.start_file_sink(jobs.anomaly_alerts(stream), f"{space.scratch}/alerts",
                             f"{space.scratch}/ck").awaitTermination()
    alerts = spark.read.parquet(f"{space.scratch}/alerts")
    assert alerts.count() == 1
    assert alerts.select(F.col("anomaly")).first()[0] == "Anomalies_livraisons"


def test_state_is_kept_on_disk_whatever_the_session_uses(spark):
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting, None)
    space = new_job_space(spark, "state_test")
    drop_file(spark, MOVES, f"{space.scratch}/incoming", "b1")
    cleaned = cleaned_stream(source_stream(spark, f"{space.scratch}/incoming/*", "mouvement"), "mouvement", LOAD)
    running = jobs.start_file_sink(cleaned, f"{space.scratch}/sink", f"{space.scratch}/checkpoint")
    running.awaitTermination()
    state = running.recentProgress[0].stateOperators[0]
    assert any(name.startswith("rocksdb") for name in state.customMetrics)
    assert spark.conf.get(setting, None) == before


def test_state_has_no_more_parts_than_the_cores_can_use(spark):
    parts = "spark.sql.shuffle.partitions"
    before = spark.conf.get(parts)
    space = new_job_space(spark, "parts_test")
    drop_file(spark, MOVES, f"{space.scratch}/incoming", "b1")
    cleaned = cleaned_stream(source_stream(spark, f"{space.scratch}/incoming/*", "mouvement"), "mouvement", LOAD)
    most = jobs.STATE_PARTS_PER_CORE * spark.sparkContext.defaultParallelism
    try:
        spark.conf.set(parts, str(most + 5))
        running = jobs.start_file_sink(cleaned, f"{space.scratch}/sink", f"{space.scratch}/checkpoint")
        assert spark.conf.get(parts) == str(most + 5)
    finally:
        spark.conf.set(parts, before)
    running.awaitTermination()
    assert running.recentProgress[0].stateOperators[0].numShufflePartitions == most


def test_only_wanted_rows_enter_the_state(spark):
    space = new_job_space(spark, "wanted_test")
    rows = [(i, "C1", "P1", "1/1/2024", "2/1/2024", "3/1/2024", q, "livré", "E1") for i, q in enumerate([5, -2, 8, 0])]
    spark.createDataFrame(rows + rows, schemas.LIVRAISON).write.parquet(f"{space.scratch}/incoming")
    stream = cleaned_stream(source_stream(spark, f"{space.scratch}/incoming", "livraison"), "livraison", LOAD, jobs.is_anomaly())
    running = jobs.start_file_sink(jobs.anomaly_alerts(stream), f"{space.scratch}/alerts", f"{space.scratch}/ck")
    running.awaitTermination()
    assert [r.id_commande for r in spark.read.parquet(f"{space.scratch}/alerts").collect()] == [1]
    assert running.recentProgress[0].stateOperators[0].numRowsUpdated == 1


def test_a_merged_batch_is_computed_once(spark, monkeypatch):
    space = new_job_space(spark, "merge_test")
    drop_file(spark, MOVES, f"{space.scratch}/incoming", "b1")
    kept, merge = [], jobs.merge_by_key
    monkeypatch.setattr(jobs, "merge_by_key", lambda *args: (kept.append(args[2].storageLevel.useDisk), merge(*args)))
    cleaned = cleaned_stream(source_stream(spark, f"{space.scratch}/incoming/*", "mouvement"), "mouvement", LOAD)
    jobs.start_keyed_merge(jobs.stock_balance_updates(cleaned), space.warehouse, "balance", jobs.PAIR,
                           f"{space.scratch}/ck").awaitTermination()
    assert kept and all(kept)


def test_a_load_in_one_go_leaves_state_files_that_any_later_run_takes_over(spark):
    space = new_job_space(spark, "handover_test")
    incoming, sink, checkpoint = (f"{space.scratch}/{name}" for name in ("incoming", "sink", "ck"))

    def start(available_now):
        cleaned = cleaned_stream(source_stream(spark, f"{incoming}/*", "mouvement"), "mouvement", LOAD)
        return jobs.start_file_sink(cleaned, sink, checkpoint, available_now, None if available_now else "0 seconds")

    drop_file(spark, MOVES[:3], incoming, "b1")
    start(True).awaitTermination()
    assert list(Path(checkpoint).rglob("*.zip")) and not list(Path(checkpoint).rglob("*.changelog"))
    drop_file(spark, MOVES[1:], incoming, "b2")
    steady = start(False)
    steady.processAllAvailable()
    steady.stop()
    drop_file(spark, MOVES + [("P3", "E1", "stockage", 1, "4/1/2024")], incoming, "b3")
    start(True).awaitTermination()
    assert sorted(r.quantite for r in spark.read.parquet(sink).collect()) == [1, 4, 8, 10]
