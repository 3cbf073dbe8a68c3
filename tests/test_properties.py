"""Facts on random small inputs compared with a brute-force evaluation of their definitions."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from supplymart.operators.cleaning import clean_table
from supplymart.plans import facts

LOAD = dt.date(2026, 1, 1)
DAYS = [dt.date(2024, 1, d) for d in (1, 2, 3)]
PRODUCT_SCHEMA = ("id_produit string, nom_produit string, categorie string, prix_unitaire decimal(18,2), "
                  "disponible boolean, created_date date")
WAREHOUSE_SCHEMA = ("id_entrepot string, nom_entrepot string, ville string, pays string, capacite_max bigint, "
                    "date_ouverture date")
MOVE_SCHEMA = "id_produit string, id_entrepot string, type_mouvement string, quantite bigint, date_mouvement date"
ORDER_SCHEMA = ("id_commande string, id_produit string, id_entrepot string, quantite bigint, "
                "prix_total decimal(18,2), date_commande date")

products = st.lists(st.tuples(st.sampled_from(["P1", "P2", "P3"]), st.sampled_from(["a", "b", None])), max_size=5)
warehouses = st.lists(st.tuples(st.sampled_from(["E1", "E2"]), st.sampled_from(["x", "y", None])), max_size=4)
moves = st.lists(
    st.tuples(
        st.sampled_from(["P1", "P2", "P3", "PX", "PY"]),
        st.sampled_from(["E1", "E2", "EX"]),
        st.sampled_from(["réception", "expédition", "stockage", "Réception", None]),
        st.integers(min_value=-5, max_value=50),
        st.sampled_from(DAYS),
    ),
    min_size=1,
    max_size=12,
)


def dims(spark, prods, whs):
    p = [(i, n, "Soin", Decimal("1.00"), True, DAYS[0]) for i, n in prods]
    e = [(i, n, "Lyon", "France", 10, DAYS[0]) for i, n in whs]
    return (clean_table(spark.createDataFrame(p, PRODUCT_SCHEMA), LOAD),
            clean_table(spark.createDataFrame(e, WAREHOUSE_SCHEMA), LOAD))


def clean_rows(rows):
    return sorted({r for r in rows if None not in r}, key=repr)


def matches(dim_rows, key):
    hits = [r[0] for r in clean_rows(dim_rows) if r[0] == key]
    return hits or [None]


def brute_movements(prods, whs, rows):
    out = []
    for pid, eid, kind, qty, day in clean_rows(rows):
        for p in matches(prods, pid):
            for e in matches(whs, eid):
                out.append((pid, eid, kind, qty, day, p, e))

    def total(key_index, key, kind):
        return sum(r[3] for r in out if r[key_index] == key and r[2] == kind)

    return Counter(
        (day, p, e, total(0, pid, "réception"), total(0, pid, "expédition"),
         total(0, pid, "réception") - total(0, pid, "expédition"),
         total(1, eid, "réception") - total(1, eid, "expédition"))
        for pid, eid, kind, qty, day, p, e in out
    )


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(prods=products, whs=warehouses, rows=moves)
def test_movement_fact_equals_brute_force(spark, prods, whs, rows):
    p, e = dims(spark, prods, whs)
    stg = clean_table(spark.createDataFrame(rows, MOVE_SCHEMA), LOAD)
    got = Counter(tuple(r) for r in facts.fact_mouvement(stg, p, e).collect())
    assert got == brute_movements(prods, whs, rows)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(prods=products, whs=warehouses, rows=moves)
def test_order_fact_equals_brute_force(spark, prods, whs, rows):
    p, e = dims(spark, prods, whs)
    # Movement rows reused as made-up order lines: amount = quantity in cents.
    lines = [(f"C{i % 3}", pid, eid, qty, Decimal(qty) / 100, day) for i, (pid, eid, _, qty, day) in enumerate(rows)]
    stg = clean_table(spark.createDataFrame(lines, ORDER_SCHEMA), LOAD)
    got = Counter(tuple(r) for r in facts.fact_commandes(stg, p, e).collect())
    out = []
    for oid, pid, eid, qty, amount, day in clean_rows(lines):
        for pk in matches(prods, pid):
            for ek in matches(whs, eid):
                out.append((oid, pid, qty, amount, day, pk, ek))
    n, ca = len(out), sum((r[3] for r in out), Decimal("0.00"))
    expected = Counter(
        (oid, pk, ek, day.strftime("%B").upper(), str(day.year), n, ca,
         sum(r[2] for r in out if r[1] == pid))
        for oid, pid, qty, amount, day, pk, ek in out
    )
    assert got == expected
