import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from row_checks import duck_rows, spark_rows

from supplymart import schemas
from supplymart.plans import pipeline
from supplymart.plans.context import new_job_space


def counts(df):
    return sorted(tuple(r) for r in df.collect())


def test_full_refresh_twice_gives_identical_tables(spark, sf_small):
    space = new_job_space(spark, "refresh_test", dt.date(2026, 1, 1))
    settings = pipeline.RefreshSettings(sf_small, space.warehouse, space.publish_target, space.load_date)
    first = counts(pipeline.full_refresh(spark, settings))
    snapshot = {n: Counter(spark_rows(space.warehouse.read(n))) for n in pipeline.STORED_TABLES}
    second = counts(pipeline.full_refresh(spark, settings))
    assert first == second
    assert {n: Counter(spark_rows(space.warehouse.read(n))) for n in pipeline.STORED_TABLES} == snapshot
    _, expected = duck_rows(sf_small, pipeline.FULL_REFRESH_RUN_SQL)
    assert first == sorted(expected)
    audit = pipeline.audit_tables(spark, space.warehouse, space.publish_target).collect()
    assert len(audit) == 13 and all(r.is_present and r.has_rows for r in audit)


def test_missing_settings_fail_before_any_write(spark, sf_small):
    space = new_job_space(spark, "settings_test")
    with pytest.raises(pipeline.MissingSettingError):
        pipeline.full_refresh(spark, pipeline.RefreshSettings(sf_small, space.warehouse, None))
    assert space.warehouse.tables() == []


def test_command_line_refresh(spark, sf_small, tmp_path, capsys):
    from supplymart.__main__ import main

    main(["refresh", "--source-dir", sf_small, "--database", "cli_test", "--location", str(tmp_path / "db"),
          "--publish-target", str(tmp_path / "published"), "--load-date", "2026-01-01"])
    printed = capsys.readouterr().out
    assert "fact_commandes" in printed and "published" in printed
    assert spark.table("cli_test.stg_commandes").select("date_chargement").distinct().first()[0] == dt.date(2026, 1, 1)


def test_refresh_stops_at_the_first_failed_table(spark, sf_small):
    from supplymart.sources.tables import read_sources

    space = new_job_space(spark, "failed_load", dt.date(2026, 1, 1))
    sources = read_sources(spark, sf_small)
    pipeline.stage_tables(spark, sources, space.warehouse, space.load_date)
    broken = {**sources, "commande": sources["commande"].withColumn("quantite", F.raise_error(F.lit("unreadable")).cast("long"))}
    later = space.load_date + dt.timedelta(days=1)
    with pytest.raises(pipeline.TableLoadError, match="stg_commandes"):
        pipeline.stage_tables(spark, broken, space.warehouse, later)
    names = list(schemas.CLEANED_NAMES.values())
    stamped = {n: space.warehouse.read(n).select("date_chargement").first()[0] for n in names}
    failed = names.index("stg_commandes")
    assert stamped == {n: later if i < failed else space.load_date for i, n in enumerate(names)}
