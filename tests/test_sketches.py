"""Approximate reports checked against exact brute-force answers."""

from pyspark.sql import functions as F

from supplymart.plans import sketches
from supplymart.plans.deliveries import completed
from supplymart.plans.staging import cleaned


def test_distinct_client_estimates_within_5_percent(spark, sf_medium):
    stg = cleaned(spark, sf_medium, "livraison")
    exact = {r[0]: r[1] for r in stg.groupBy("entrepot_source").agg(F.count_distinct("id_client")).collect()}
    for r in sketches.approx_distinct_clients_by_warehouse(stg).collect():
        assert abs(r.clients_estimate - exact[r.entrepot_source]) <= 0.05 * exact[r.entrepot_source]


def test_distinct_product_estimates_within_5_percent(spark, sf_medium):
    stg = cleaned(spark, sf_medium, "mouvement")
    exact = {(r[0], r[1]): r[2] for r in stg.groupBy(F.year("date_mouvement"), F.month("date_mouvement")).agg(
        F.count_distinct("id_produit")).collect()}
    for r in sketches.approx_distinct_products_by_month(stg).collect():
        e = exact[(r.move_year, r.move_month)]
        assert abs(r.products_estimate - e) <= 0.05 * e


def test_lead_time_quantiles_rank_within_1_percent(spark, sf_medium):
    stg = cleaned(spark, sf_medium, "livraison")
    leads = {}
    for r in completed(stg).select("entrepot_source", "lead_days").collect():
        leads.setdefault(r.entrepot_source, []).append(r.lead_days)
    for r in sketches.approx_lead_time_quantiles(stg).collect():
        values = sorted(leads[r.entrepot_source])
        n = len(values)
        assert r.deliveries == n and r.p50_days <= r.p90_days <= r.p99_days
        for q, v in ((0.5, r.p50_days), (0.9, r.p90_days), (0.99, r.p99_days)):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)


def test_heavy_hitters_match_exact_shares(spark, sf_medium):
    stg = cleaned(spark, sf_medium, "mouvement")
    n = stg.count()
    exact = {r[0]: r[1] for r in stg.groupBy("id_produit").count().collect()}
    got = {r.id_produit: r.rows_estimate for r in sketches.heavy_hitter_products(stg).collect()}
    for pid, c in exact.items():
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.005 * n:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= 0.001 * n


def test_heavy_hitter_summary_with_tiny_counter_budget(spark):
    # Made-up skewed ids: one key holds a third of the rows.
    rows = [("HOT",)] * 300 + [(f"K{i % 50}",) for i in range(600)]
    df = spark.createDataFrame(rows, "id_produit string").repartition(3)
    got = {r.id_produit for r in sketches.heavy_hitter_products(df, share=0.2, k=10).collect()}
    assert "HOT" in got
