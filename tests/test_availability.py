"""Orders without stock, stock-outs by country, and deliveries followed until they arrive."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from row_checks import assert_same_rows
from supplymart.plans import availability, open_deliveries
from supplymart.plans.context import new_job_space
from supplymart.streaming import jobs


@pytest.mark.parametrize("job, sql", [
    (availability.run_orders_without_stock, availability.ORDERS_WITHOUT_STOCK_SQL),
    (availability.run_stockout_periods, availability.STOCKOUT_PERIODS_SQL),
    (open_deliveries.run_delivery_time_survival, open_deliveries.DELIVERY_TIME_SURVIVAL_SQL),
])
def test_reports_match_their_sql(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), sf_small, sql)


def test_orders_without_stock_on_the_large_input_plan(spark, sf_small, large_input_plan):
    assert_same_rows(availability.run_orders_without_stock(spark, sf_small), sf_small, availability.ORDERS_WITHOUT_STOCK_SQL)


def test_stock_of_one_warehouse_serves_its_country(spark):
    day = lambda n: dt.date(2024, 1, n)
    moves = [("P", "A", "réception", 5, day(1)), ("P", "A", "expédition", 5, day(3)), ("P", "B", "stockage", 9, day(2)),
             ("P", "B", "réception", 1, day(6)), ("P", "B", "expédition", 1, day(8)), ("P", "A", "réception", 2, day(9)), ("P", "X", "réception", 2, day(12))]
    movements = spark.createDataFrame(moves, "id_produit string, id_entrepot string, type_mouvement string, quantite long, date_mouvement date")
    warehouses = spark.createDataFrame([("A", "Italie"), ("B", "Italie"), ("B", "Italie"), ("B", "Malte")], "id_entrepot string, pays string")
    found = sorted(availability.stockout_periods(movements, warehouses).collect())
    assert found == [("P", "Italie", day(3), day(5), 3, False), ("P", "Italie", day(8), day(8), 1, False),
                     ("P", "Malte", day(2), day(5), 4, False), ("P", "Malte", day(8), day(12), 5, True)]
    assert availability.stockout_periods(movements.limit(0), warehouses).count() == 0


def test_overdue_alerts_need_no_further_event_and_come_once(spark):
    """Made-up dispatches and arrivals; the stream stops after every file."""
    day = lambda n: dt.date(2024, 3, n)
    files = [
        [(1, "dispatch", 1), (2, "dispatch", 1), (3, "dispatch", 1), (4, "arrival", 1)],
        [(4, "dispatch", 2), (2, "arrival", 3), (3, "arrival", 4), (5, "dispatch", 4)],
        [(5, "arrival", 4), (6, "dispatch", 5), (1, "dispatch", 5)],  # 1 is sent again, 3 arrived a day late
        [(1, "arrival", 6), (7, "dispatch", 8)],
    ]
    space = new_job_space(spark, "overdue_test")
    incoming, sink = f"{space.scratch}/incoming", f"{space.scratch}/alerts"
    schema = "id_commande long, event string, event_date date"
    for rows in files:
        frame = spark.createDataFrame([(i, kind, day(n)) for i, kind, n in rows], schema).withColumn("entrepot_source", F.lit("E1"))
        frame.coalesce(1).write.mode("append").parquet(incoming)
        stream = spark.readStream.schema(frame.schema).parquet(incoming)
        jobs.start_file_sink(jobs.overdue_deliveries(stream, max_days=2), sink, f"{space.scratch}/checkpoint").awaitTermination()
    alerts = sorted((r.id_commande, r.dispatched_on, r.due_date) for r in spark.read.parquet(sink).collect())
    assert alerts == [(1, day(1), day(3)), (3, day(1), day(3)), (6, day(5), day(7))]


def test_overdue_alerts_run_no_python_for_each_delivery(spark, tmp_path):
    incoming = str(tmp_path / "incoming")
    frame = spark.createDataFrame([(1, "E1", "dispatch", dt.date(2024, 3, 1))], "id_commande long, entrepot_source string, event string, event_date date")
    frame.write.parquet(incoming)
    alerts = jobs.overdue_deliveries(spark.readStream.schema(frame.schema).parquet(incoming))
    assert alerts.isStreaming and "Pandas" not in alerts._jdf.queryExecution().analyzed().toString()
