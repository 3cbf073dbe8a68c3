import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplymart import schemas
from supplymart.sources import csv

ABC = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType()),
                    T.StructField("c", T.StringType())])


def write(path, text):
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_quotes_short_rows_and_line_breaks(spark, tmp_path):
    p = write(tmp_path / "t.csv", 'a,b,c\n1,"x ""q"", y",NA\n2,,\n3,"two\nlines", z \n4,short\n')
    rows = sorted(csv.read_delimited(spark, p, ABC, csv.FREE_TEXT).collect())
    assert rows[0] == (1, 'x "q", y', "NA")
    assert rows[1] == (2, None, None)
    assert rows[2] == (3, "two\nlines", " z ")
    assert rows[3] == (4, "short", None)


def test_null_tokens_are_configurable(spark, tmp_path):
    p = write(tmp_path / "t.csv", "a,b,c\n1,NA,x\n")
    dialect = csv.CsvDialect(sep=",", null_tokens=("NA", "N/A", "NULL", "null", "NaN"))
    assert csv.read_delimited(spark, p, ABC, dialect).first() == (1, None, "x")


def test_long_row_is_an_error(spark, tmp_path):
    p = write(tmp_path / "t.csv", "a,b,c\n1,x,y\n2,x,y,EXTRA\n")
    for dialect in (csv.COMMA, csv.FREE_TEXT):
        rows = csv.read_delimited(spark, p, ABC, dialect)
        for job in (rows.collect, rows.count, rows.select("a").collect):
            with pytest.raises(Exception, match="more than 3 fields"):
                job()


def test_a_large_file_is_read_by_many_tasks(spark, tmp_path):
    p = write(tmp_path / "t.csv", "a,b,c\n" + "".join(f'{i},"x, {i}",\n' for i in range(5000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        rows = csv.read_delimited(spark, p, ABC).withColumn("task", F.spark_partition_id())
        assert rows.agg(F.count_distinct("task"), F.count("*"), F.sum("a")).first()[1:] == (5000, sum(range(5000)))
        assert rows.select("task").distinct().count() > 3
        assert rows.where("a = 4999").first()["b"] == "x, 4999"
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_semicolon_accents_and_day_first_text(spark, tmp_path):
    # Precomposed and decomposed accents, made up for the test.
    text = "id_produit;id_entrepot;type_mouvement;quantite;date_mouvement\nP1;E1;réception;5;5/1/2024\nP1;E1;réception;;\n"
    p = write(tmp_path / "m.csv", text)
    rows = csv.read_delimited(spark, p, schemas.MOUVEMENT, csv.SEMICOLON).collect()
    assert rows[0] == ("P1", "E1", "réception", 5, "5/1/2024")
    assert rows[1] == ("P1", "E1", "réception", None, None)


def test_declared_types_of_comma_sources(spark, tmp_path):
    text = ("id_produit,nom_produit,categorie,prix_unitaire,disponible,created_date\n"
            "P1,\"Crème, 50 ml\",Soin,12.50,true,2024-03-01\nP2,Gel,Soin,,false,\n")
    p = write(tmp_path / "produit.csv", text)
    rows = csv.read_delimited(spark, p, schemas.PRODUIT, csv.COMMA).collect()
    assert rows[0] == ("P1", "Crème, 50 ml", "Soin", Decimal("12.50"), True, dt.date(2024, 3, 1))
    assert rows[1] == ("P2", "Gel", "Soin", None, False, None)


def test_schema_inference_widens_integers(spark, tmp_path):
    text = "id,n,x,ok,d,t\nA,1,1.5,true,2024-01-01,z\nB,,2,false,,y\n"
    p = write(tmp_path / "u.csv", text)
    types = [r.inferred_type for r in csv.inferred_types(spark, {"u": p}).collect()]
    assert types == ["string", "bigint", "double", "boolean", "date", "string"]


def test_load_folder_reads_each_dialect(spark, tmp_path):
    files = {
        "produit.csv": "id_produit,nom_produit,categorie,prix_unitaire,disponible,created_date\nP1,a,b,1.00,true,2024-01-01\n",
        "entrepots.csv": "id_entrepot,nom_entrepot,ville,pays,capacite_max,date_ouverture\nE1,a,b,c,10,2020-01-01\n",
        "commandes.csv": "id_commande,id_produit,id_entrepot,quantite,prix_total,date_commande\nC1,P1,E1,2,3.00,2024-01-02\n",
        "livrasion.csv": ("id_commande;id_client;id_produit;date_commande;date_expedition;date_livraison;quantite;"
                          "statut_livraison;entrepot_source\n1;C1;P1;1/1/2024;2/1/2024;3/1/2024;2;livré;E1\n"),
        "mouvements.csv": "id_produit;id_entrepot;type_mouvement;quantite;date_mouvement\nP1;E1;stockage;1;1/1/2024\n",
    }
    for name, text in files.items():
        write(tmp_path / name, text)
    counts = {r.source_name: (r.row_count, r.column_count)
              for r in csv.source_row_counts(spark, csv.load_sources(spark, str(tmp_path))).collect()}
    assert counts == {"produit": (1, 6), "entrepot": (1, 6), "commande": (1, 6), "livraison": (1, 9),
                      "mouvement": (1, 5)}


def test_scan_keeps_row_order_and_reads_only_what_is_asked(spark, sf_small):
    from supplymart.sources.tables import read_source

    names = read_source(spark, sf_small, "produit").select("id_produit")
    assert "Exchange" not in names._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id_produit:string>" in names._jdf.queryExecution().executedPlan().toString()


def test_types_follow_the_values_alone(spark, tmp_path):
    columns = {
        "code": ["10D", "20F", "3"], "moment": ["2024-01-01 10:00:00", "2024-01-02 11:30:00", ""], "day": ["2024-02-29", "", "2023-01-31"],
        "no_day": ["2024-02-30", "2024-01-01", ""], "whole": ["-5", "+7", "9000000000"], "mixed": ["1", "2.5", ".5e-3"],
        "flag": ["true", "FALSE", ""], "long_id": ["12345678901234567890", "1", "2"], "name": ["NaN", "Infinity", "1"], "empty": ["", "", ""],
        "spaced": [" 1", "2", "3"],
    }
    path = tmp_path / "unknown.csv"
    path.write_text("\n".join([",".join(columns), *(",".join(row) for row in zip(*columns.values()))]) + "\n")
    found = {r.column_name: r.inferred_type for r in csv.inferred_types(spark, {"u": str(path)}).collect()}
    assert found == {
        "code": "string", "moment": "string", "day": "date", "no_day": "string", "whole": "bigint", "mixed": "double",
        "flag": "boolean", "long_id": "string", "name": "string", "empty": "string", "spaced": "string",
    }
    path.write_text("a,b\n")
    assert [f.dataType.simpleString() for f in csv.infer_schema(spark, str(path)).fields] == ["string", "string"]
