"""Lasting shifts of weekly demand, against a plain search in floating point and on made-up series."""

import datetime as dt
import statistics

import numpy as np
import pytest

from row_checks import duck_rows
from supplymart.plans import demand_shifts
from supplymart.plans.staging import CLEANED_TABLES_SQL

WEEKLY_SQL = f"""WITH {CLEANED_TABLES_SQL}
SELECT id_produit, CAST(date_trunc('week', date_mouvement) AS DATE), CAST(sum(quantite) AS BIGINT),
  (SELECT CAST(date_trunc('week', max(date_mouvement) + INTERVAL 1 DAY) AS DATE) - 7 FROM stg_mouvements)
FROM stg_mouvements WHERE type_mouvement = 'expédition' GROUP BY 1, 2"""


def plain_search(weeks):
    """The final parts of a series, split at the largest distance from an even course."""
    n, mean = len(weeks), statistics.fmean(weeks)
    course = [abs(sum(weeks[:k]) - k * mean) for k in range(1, n)]
    if not course or max(course) <= 1.36 * statistics.pstdev(weeks) * n**0.5:
        return [weeks]
    k = next(k for k, c in enumerate(course, 1) if c >= max(course) - 1e-6)
    return plain_search(weeks[:k]) + plain_search(weeks[k:])


def test_shifts_match_a_plain_search(spark, sf_medium):
    products = {}
    for product, week, units, last in duck_rows(sf_medium, WEEKLY_SQL)[1]:
        if week <= last:
            products.setdefault(product, {})[week] = units
    expected = {}
    for product, weeks in products.items():
        first = min(weeks)
        parts = plain_search([weeks.get(first + dt.timedelta(weeks=i), 0) for i in range((last - first).days // 7 + 1)])
        at = first
        for before, after in zip(parts, parts[1:]):
            at += dt.timedelta(weeks=len(before))
            expected[product, at] = pytest.approx((statistics.fmean(before), statistics.fmean(after)))
    found = {(r.id_produit, r.week_start): (r.mean_before, r.mean_after) for r in demand_shifts.run_demand_change_points(spark, sf_medium).collect()}
    assert expected and found == expected


def test_level_shifts_of_plain_series():
    shifts = lambda *weeks: demand_shifts.level_shifts(np.array(weeks, dtype=np.int64))
    assert shifts() == shifts(5) == shifts(*[7] * 40) == shifts(*[3, 9] * 20) == []
    assert shifts(*[10] * 20, *[100] * 15) == [20]
    assert shifts(*[10] * 20, *[100] * 20, *[10] * 20) == [20, 40]


def test_shift_needs_complete_weeks(spark):
    monday = dt.date(2024, 1, 1)
    rows = [("P", "A", "expédition", 1 if week < 10 else 50, monday + dt.timedelta(weeks=week)) for week in range(20)]
    rows += [("P", "A", "réception", 5, monday + dt.timedelta(weeks=25)), ("Q", "A", "expédition", 5, monday + dt.timedelta(weeks=25))]
    moves = spark.createDataFrame(rows, "id_produit string, id_entrepot string, type_mouvement string, quantite long, date_mouvement date")
    found = demand_shifts.demand_change_points(moves).orderBy("week_start").collect()
    assert [tuple(r) for r in found] == [("P", monday + dt.timedelta(weeks=10), 1.0, 50.0), ("P", monday + dt.timedelta(weeks=20), 50.0, 0.0)]
    assert demand_shifts.demand_change_points(moves.limit(0)).count() == 0
