"""Comparing the rows of a DataFrame with those of reference SQL."""

import decimal
import math
from collections import Counter

import duckdb

SOURCE_TABLES = ("produit", "entrepot", "commande", "livraison", "mouvement")


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck_rows(sf_dir: str, sql: str):
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, [tuple(norm(x) for x in r) for r in rel.fetchall()]


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def assert_same_rows(df, sf_dir: str, sql: str):
    cols, expected = duck_rows(sf_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = spark_rows(df)
    diff_extra = Counter(got) - Counter(expected)
    diff_missing = Counter(expected) - Counter(got)
    assert not diff_extra and not diff_missing, (list(diff_extra.items())[:3], list(diff_missing.items())[:3])
