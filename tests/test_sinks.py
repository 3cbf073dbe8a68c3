import uuid

import pytest
from pyspark.sql import functions as F
from supplymart.plans.context import new_job_space
from supplymart.sinks.warehouse import SchemaDriftError


@pytest.fixture
def space(spark):
    return new_job_space(spark, "sink_test")


def test_replace_keeps_definition_and_matches_by_name(spark, space):
    wh = space.warehouse
    first = spark.createDataFrame([("a", 1)], "k string, v long")
    assert wh.create_table_if_absent("T1", first)
    assert not wh.create_table_if_absent("t1", first)
    wh.replace_rows("t1", spark.createDataFrame([(2, "b"), (3, "c")], "v int, k string"))
    assert wh.read("T1").columns == ["k", "v"]
    assert sorted(wh.read("t1").collect()) == [("b", 2), ("c", 3)]
    wh.replace_rows("t1", spark.createDataFrame([("d",)], "k string"))
    assert wh.read("t1").collect() == [("d", None)]


def test_unknown_column_is_refused_before_any_change(spark, space):
    wh = space.warehouse
    wh.replace_rows("t2", spark.createDataFrame([("a", 1)], "k string, v long"))
    with pytest.raises(SchemaDriftError):
        wh.replace_rows("t2", spark.createDataFrame([("b", 2, "x")], "k string, v long, note string"))
    assert wh.read("t2").collect() == [("a", 1)]


def test_table_can_be_rebuilt_from_its_own_rows(spark, space):
    wh = space.warehouse
    wh.replace_rows("t3", spark.range(5).withColumnRenamed("id", "v"))
    wh.replace_rows("t3", wh.read("t3").withColumn("v", F.col("v") * 10))
    assert sorted(r.v for r in wh.read("t3").collect()) == [0, 10, 20, 30, 40]
    wh.append_rows("t3", spark.createDataFrame([(7,)], "v long"))
    assert wh.row_count("t3") == 6


def test_empty_replacement_empties_the_table(spark, space):
    wh = space.warehouse
    wh.replace_rows("t4", spark.createDataFrame([("a",)], "k string"))
    wh.replace_rows("t4", spark.createDataFrame([], "k string"))
    assert wh.exists("t4") and wh.row_count("t4") == 0
