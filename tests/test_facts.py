import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from row_checks import assert_same_rows
from supplymart.operators.cleaning import clean_table
from supplymart.operators.totals import partition_sum_grouped, partition_sum_window
from supplymart.plans import facts, staging
from supplymart.plans.staging import cleaned

LOAD = dt.date(2026, 1, 1)
PRODUCTS = [(f"P00{i}", f"Produit {i}", "Soin", Decimal("10.00"), True, dt.date(2024, 1, 1)) for i in range(1, 6)]
WAREHOUSES = [(f"E0{i}", f"Entrepôt {i}", "Lyon", "France", 1000, dt.date(2020, 1, 1)) for i in range(1, 5)]
PRODUCT_SCHEMA = ("id_produit string, nom_produit string, categorie string, prix_unitaire decimal(18,2), "
                  "disponible boolean, created_date date")
WAREHOUSE_SCHEMA = ("id_entrepot string, nom_entrepot string, ville string, pays string, capacite_max bigint, "
                    "date_ouverture date")
ORDER_SCHEMA = ("id_commande string, id_produit string, id_entrepot string, quantite bigint, "
                "prix_total decimal(18,2), date_commande date")
DELIVERY_SCHEMA = ("id_commande bigint, id_client string, id_produit string, date_commande string, "
                   "date_expedition string, date_livraison string, quantite bigint, statut_livraison string, "
                   "entrepot_source string")
MOVEMENT_SCHEMA = "id_produit string, id_entrepot string, type_mouvement string, quantite bigint, date_mouvement string"


def dims(spark, products=PRODUCTS, warehouses=WAREHOUSES):
    p = clean_table(spark.createDataFrame(products, PRODUCT_SCHEMA), LOAD)
    e = clean_table(spark.createDataFrame(warehouses, WAREHOUSE_SCHEMA), LOAD)
    return p, e


def orders(spark, rows):
    return clean_table(spark.createDataFrame(rows, ORDER_SCHEMA), LOAD)


MARCH = dt.date(2024, 3, 10)
WINTER = dt.date(2023, 11, 30), dt.date(2023, 12, 1)
SAMPLE_ORDERS = [
    ("C9", "P002", "E04", 1, Decimal("20.00"), WINTER[0]),
    ("C9", "P005", "E04", 6, Decimal("33.30"), WINTER[0]),
    ("C4", "P002", "E02", 7, Decimal("140.00"), WINTER[1]),
]


def test_order_fact_on_sample(spark):
    p, e = dims(spark)
    out = facts.fact_commandes(orders(spark, SAMPLE_ORDERS), p, e).collect()
    assert sorted((r.id_commande, r.id_produit, r.month_name, r.quantite_vendu_par_produit) for r in out) == [
        ("C4", "P002", "DECEMBER", 8), ("C9", "P002", "NOVEMBER", 8), ("C9", "P005", "NOVEMBER", 6)
    ]
    assert {(r.year_name, r.nombre_total_commandes, r.ca) for r in out} == {("2023", 3, Decimal("193.30"))}
    french = facts.fact_commandes_french_months(orders(spark, SAMPLE_ORDERS), p, e).collect()
    assert {r.month_name for r in french} == {"NOVEMBRE", "DÉCEMBRE"}


def test_order_fact_unknown_and_repeated_keys(spark):
    products = PRODUCTS + [("P001", "Produit 1 bis", "Soin", Decimal("12.00"), True, dt.date(2024, 2, 1))]
    # A warehouse row with a blank is dropped, so its lines get a NULL warehouse.
    warehouses = WAREHOUSES + [("E09", "Entrepôt 9", None, "France", 10, dt.date(2020, 1, 1))]
    p, e = dims(spark, products, warehouses)
    lines = [
        ("C1", "P001", "E01", 3, Decimal("1.00"), MARCH),
        ("C2", "PX1", "E01", 4, Decimal("2.00"), MARCH),
        ("C3", "PX2", "E09", 5, Decimal("3.00"), MARCH),
        ("C3", "PX2", "E09", 5, Decimal("3.00"), MARCH),
    ]
    out = facts.fact_commandes(orders(spark, lines), p, e).collect()
    # P001 is on two product rows: its line appears twice; the repeated C3 line is cleaned away.
    assert len(out) == 4
    assert {r.nombre_total_commandes for r in out} == {4}
    assert {r.ca for r in out} == {Decimal("7.00")}
    by_order = sorted((r.id_commande, r.id_produit, r.id_entrepot, r.quantite_vendu_par_produit) for r in out)
    assert by_order == [
        ("C1", "P001", "E01", 6),
        ("C1", "P001", "E01", 6),
        ("C2", None, "E01", 4),
        ("C3", None, None, 5),
    ]


def deliveries(spark, rows):
    return staging.stg_livraison(spark.createDataFrame(rows, DELIVERY_SCHEMA), LOAD)


def test_delivery_fact_on_sample(spark):
    rows = [
        (81, "C7", "P003", "28/2/2024", "29/2/2024", "1/3/2024", 12, "en retard", "E04"),
        (82, "C7", "P003", "3/3/2024", "3/3/2024", "3/3/2024", 1, "livré", "E04"),
        (83, "C8", "P005", "31/12/2023", "2/1/2024", "10/1/2024", 7, "en transit", "E02"),
    ]
    p, e = dims(spark)
    out = facts.fact_livraison(deliveries(spark, rows), e, p).collect()
    assert {(r.nbre_commandes_livre, r.nbre_commandes_en_retard, r.nbre_commandes_en_transit, r.quantite_livre,
             r.anomalies_livraisons) for r in out} == {(1, 1, 1, 20, "Pas anomalie")}
    assert sorted((r.id_entrepot, r.id_produit, r.id_client, r.delai_livraison) for r in out) == [
        ("E02", "P005", "C8", 10), ("E04", "P003", "C7", 0), ("E04", "P003", "C7", 2)
    ]


def test_delivery_fact_anomalies_labels_and_equal_rows(spark):
    p, e = dims(spark)
    rows = [
        (1, "C1", "P001", "1/1/2024", "1/1/2024", "2/1/2024", -1, "livré", "E01"),
        (2, "C1", "P001", "1/1/2024", "1/1/2024", "2/1/2024", 0, "LIVRÉ", "E01"),
        (3, "C1", "P001", "1/1/2024", "1/1/2024", "2/1/2024", 1, "livré ", "e01 "),
        # Differs from the first row only in the delivery id: both fact rows stay.
        (4, "C1", "P001", "1/1/2024", "1/1/2024", "2/1/2024", -1, "livré", "E01"),
        (5, "C1", "P001", "1/1/2024", "1/1/2024", "2/1/2024", 1, "livre", "E01"),
    ]
    strict = facts.fact_livraison(deliveries(spark, rows), e, p).collect()
    assert len(strict) == 5
    assert {r.nbre_commandes_livre for r in strict} == {2}
    assert {r.quantite_livre for r in strict} == {0}
    assert sorted(r.anomalies_livraisons for r in strict).count("Anomalies_livraisons") == 2
    assert sorted(str(r.id_entrepot) for r in strict).count("None") == 1
    lenient = facts.fact_livraison_lenient_labels(deliveries(spark, rows), e, p).collect()
    assert {r.nbre_commandes_livre for r in lenient} == {4}
    assert sorted(str(r.id_entrepot) for r in lenient) == ["E01"] * 5


def movements(spark, rows):
    return staging.stg_mouvements(spark.createDataFrame(rows, MOVEMENT_SCHEMA), LOAD)


def test_movement_fact_on_sample(spark):
    rows = [
        ("P004", "E02", "réception", 9, "1/5/2024"),
        ("P004", "E03", "expédition", 4, "2/5/2024"),
        ("P001", "E02", "expédition", 3, "2/5/2024"),
        ("P001", "E02", "stockage", 55, "2/5/2024"),
    ]
    p, e = dims(spark)
    out = facts.fact_mouvement(movements(spark, rows), p, e).collect()
    assert sorted((r.id_produit, r.id_entrepot, r.total_receptionne_par_produit, r.total_expedie_par_produit,
                   r.stock_theorique_par_produit, r.stock_theorique_par_entrepot) for r in out) == [
        ("P001", "E02", 0, 3, -3, 6), ("P001", "E02", 0, 3, -3, 6), ("P004", "E02", 9, 4, 5, 6), ("P004", "E03", 9, 4, 5, -4)
    ]


def test_movement_fact_zero_totals_and_negative_stock(spark):
    p, e = dims(spark)
    rows = [
        ("P001", "E01", "stockage", 5, "1/1/2024"),
        ("P002", "E01", "expédition", 7, "1/1/2024"),
        # The same movement twice counts once.
        ("P002", "E01", "expédition", 7, "1/1/2024"),
    ]
    out = {r.id_produit: r for r in facts.fact_mouvement(movements(spark, rows), p, e).collect()}
    assert out["P001"].total_receptionne_par_produit == 0 and out["P001"].stock_theorique_par_produit == 0
    assert out["P002"].stock_theorique_par_produit == -7
    assert out["P001"].stock_theorique_par_entrepot == -7


def test_grouped_and_window_forms_agree_with_null_keys(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 3), ("b", 4), ("a", 5)], "k string, v long")
    window = sorted(partition_sum_window(df, "k", "v", "t").collect(), key=lambda r: (str(r.k), r.v))
    grouped = sorted(partition_sum_grouped(df, "k", {"t": F.col("v")}).collect(), key=lambda r: (str(r.k), r.v))
    assert [(r.k, r.v, r.t) for r in window] == [(r.k, r.v, r.t) for r in grouped]
    assert [r.t for r in grouped if r.k is None] == [3, 3]


@pytest.mark.parametrize(
    "name, build, sql",
    [
        ("fact_commandes", lambda s, d: facts.fact_commandes(
            cleaned(s, d, "commande"), cleaned(s, d, "produit"), cleaned(s, d, "entrepot")), facts.FACT_COMMANDES_SQL),
        ("fact_livraison", lambda s, d: facts.fact_livraison(
            cleaned(s, d, "livraison"), cleaned(s, d, "entrepot"), cleaned(s, d, "produit")), facts.FACT_LIVRAISON_SQL),
        ("fact_mouvement", lambda s, d: facts.fact_mouvement(
            cleaned(s, d, "mouvement"), cleaned(s, d, "produit"), cleaned(s, d, "entrepot")), facts.FACT_MOUVEMENT_SQL),
        ("fact_commandes_french_months", facts.run_fact_commandes_french_months,
         facts.FACT_COMMANDES_FRENCH_MONTHS_SQL),
        ("fact_livraison_lenient_labels", facts.run_fact_livraison_lenient_labels,
         facts.FACT_LIVRAISON_LENIENT_LABELS_SQL),
    ],
)
def test_facts_match_reference_sql(spark, sf_small, name, build, sql):
    assert_same_rows(build(spark, sf_small), sf_small, sql)


def test_empty_staging_gives_empty_facts_with_full_schema(spark):
    from supplymart.plans.context import new_job_space

    p, e = dims(spark)
    empty_orders = orders(spark, [])
    fact = facts.fact_commandes(empty_orders, p, e)
    assert fact.columns == ["id_commande", "id_produit", "id_entrepot", "month_name", "year_name",
                            "nombre_total_commandes", "ca", "quantite_vendu_par_produit"]
    assert fact.count() == 0
    assert facts.fact_livraison(deliveries(spark, []), e, p).count() == 0
    assert facts.fact_mouvement(movements(spark, []), p, e).count() == 0
    wh = new_job_space(spark, "empty_fact").warehouse
    wh.replace_rows("fact_commandes", facts.fact_commandes(orders(spark, SAMPLE_ORDERS), p, e))
    wh.replace_rows("fact_commandes", fact)
    assert wh.exists("fact_commandes") and wh.row_count("fact_commandes") == 0


LARGE_INPUT_FACTS = [
    ("fact_commandes", lambda s, d: facts.fact_commandes(
        cleaned(s, d, "commande"), cleaned(s, d, "produit"), cleaned(s, d, "entrepot")), facts.FACT_COMMANDES_SQL),
    ("fact_livraison", lambda s, d: facts.fact_livraison(
        cleaned(s, d, "livraison"), cleaned(s, d, "entrepot"), cleaned(s, d, "produit")), facts.FACT_LIVRAISON_SQL),
    ("fact_mouvement", lambda s, d: facts.fact_mouvement(
        cleaned(s, d, "mouvement"), cleaned(s, d, "produit"), cleaned(s, d, "entrepot")), facts.FACT_MOUVEMENT_SQL),
]


@pytest.mark.parametrize("name, build, sql", LARGE_INPUT_FACTS, ids=[n for n, _, _ in LARGE_INPUT_FACTS])
def test_facts_with_the_large_input_plan(spark, sf_small, large_input_plan, name, build, sql):
    """Sort-merge joins with skew splitting, as when no side is small enough to broadcast."""
    fact = build(spark, sf_small)
    assert_same_rows(fact, sf_small, sql)
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    if name == "fact_mouvement":
        # The hot product's movement rows are split across tasks.
        assert "skew=true" in plan
