"""Projections: qualified columns and named expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_alias(df: DataFrame, columns: Mapping[str, str | Column]) -> DataFrame:
    """Selects columns and expressions under the given output names, in order."""
    return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in columns.items()])
