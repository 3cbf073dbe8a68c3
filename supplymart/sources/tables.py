"""Reading the five source tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplymart import schemas


def source_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw source table (``produit``, ``entrepot``, ``commande``,
    ``livraison`` or ``mouvement``), projected to its declared columns.

    The declared schema is given to the reader (no footer-sampling job); the
    Parquet scan prunes columns and pushes filters of later steps down.
    """
    return spark.read.schema(schemas.SOURCE_SCHEMAS[name]).parquet(source_path(folder, name))


def read_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All five raw sources by name."""
    return {name: read_source(spark, folder, name) for name in schemas.SOURCE_SCHEMAS}


def sql_query(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Runs SQL text over the session's tables and the given DataFrames.

    ``{name}`` in the text refers to the DataFrame passed as ``name``.
    """
    return spark.sql(query, **tables)


def table_scan(spark: SparkSession, qualified_name: str) -> DataFrame:
    """A whole stored table by its qualified name."""
    return spark.table(qualified_name)
