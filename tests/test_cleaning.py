import datetime as dt

from pyspark.sql import functions as F

from supplymart.functions.dates import parse_day_first
from supplymart.operators.cleaning import clean_table, drop_duplicate_rows, drop_null_rows

LOAD = dt.date(2026, 1, 1)


def test_cleaning_keeps_complete_distinct_rows(spark):
    rows = [("thé", 4), ("riz", None), ("thé", 4), (None, 4), ("riz", 0), ("thé", 5), ("thé", 4)]
    out = clean_table(spark.createDataFrame(rows, "name string, boxes int"), LOAD)
    assert sorted(map(tuple, out.collect())) == [("riz", 0, LOAD), ("thé", 4, LOAD), ("thé", 5, LOAD)]


def test_cleaning_drops_nan_and_defaults_to_today(spark):
    df = spark.createDataFrame([(float("nan"), 1.0), (2.0, 3.0)], "a double, b double")
    out = clean_table(df).collect()
    assert [(r.a, r.b) for r in out] == [(2.0, 3.0)]
    assert out[0].date_chargement == dt.date.today()


def test_cleaning_twice_equals_once(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), (" a", 1)], "k string, v long")
    once = clean_table(df, LOAD)
    twice = clean_table(once, LOAD)
    assert sorted(once.collect()) == sorted(twice.collect())
    # Text keeps its spaces: ' a' and 'a' are different rows.
    assert once.count() == 2


def test_null_and_duplicate_rules_separately(spark):
    df = spark.createDataFrame([("x", 1), ("x", 1), (None, 2)], "k string, v long")
    assert drop_null_rows(df).count() == 2
    assert drop_duplicate_rows(df).count() == 2


def test_day_first_dates(spark):
    texts = ["13/01/2024", "2/1/2024", "02/01/2024", "31/02/2024", "2024-01-05", "12/13/2025", "", "n/d",
             " 5/1/2024", "1/1/12024", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = dict((r.s, r.d) for r in df.select("s", parse_day_first("s").alias("d")).collect())
    assert got["13/01/2024"] == dt.date(2024, 1, 13)
    assert got["2/1/2024"] == dt.date(2024, 1, 2)
    assert got["02/01/2024"] == dt.date(2024, 1, 2)
    for bad in ["31/02/2024", "2024-01-05", "12/13/2025", "", "n/d", " 5/1/2024", "1/1/12024", None]:
        assert got[bad] is None, bad


def test_lead_time_counts_calendar_days(spark):
    from supplymart.functions.dates import days_between

    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 23, 59), dt.datetime(2024, 1, 2, 0, 1))], "a timestamp, b timestamp"
    )
    assert df.select(days_between(F.to_date("a"), F.to_date("b"))).first()[0] == 1


def test_rows_are_dealt_out_before_they_are_compared(spark):
    rows = spark.createDataFrame([("a", 0.0), ("a", -0.0), ("a", 0.0), ("b", 1.0), (None, 1.0), (None, 1.0)], "k string, v double")
    distinct = drop_duplicate_rows(rows)
    assert sorted((r.k or "", abs(r.v)) for r in distinct.collect()) == [("", 1.0), ("a", 0.0), ("b", 1.0)]
    # The task that reads a file holds none of its rows: nothing is aggregated below the shuffle.
    plan = drop_duplicate_rows(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]


def test_equal_rows_are_found_without_a_hash_table_of_all_rows(spark):
    rows = [("é", 1, None), ("é", 1, None), ("e", 1, None), ("é", 1, dt.date(2024, 1, 1)), (None, None, None), (None, None, None)]
    distinct = drop_duplicate_rows(spark.createDataFrame(rows, "k string, v long, day date"))
    assert distinct.columns == ["k", "v", "day"]
    assert sorted(map(str, distinct.collect())) == sorted(map(str, spark.createDataFrame(list(set(rows)), distinct.schema).collect()))
    # A hash table holds a partition's distinct rows at several times their size; sorted rows stay packed.
    assert "HashAggregate" not in distinct._jdf.queryExecution().executedPlan().toString()
