"""Fact-to-dimension joins.

Facts keep every row: an unmatched key gives NULLs and a key repeated in the
dimension multiplies rows.  Joins are plain equi-joins so that adaptive
execution broadcasts a side only once its measured size is small, and splits
skewed keys of the fact side otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplymart.functions.labels import match_key


def left_join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str | Column,
    dim_key: str,
    keep: dict[str, str] | None = None,
    lenient: bool = False,
    cast_to_text: bool = False,
) -> DataFrame:
    """Left join of a fact to a dimension on one key.

    ``keep`` maps dimension columns to the names they take in the output; the
    dimension's own key is kept, so unmatched rows show NULL there.  With
    ``cast_to_text`` the fact key is compared as text; with ``lenient`` both
    keys compare ignoring case and trailing spaces.
    """
    keep = keep or {dim_key: dim_key}
    fk = F.col(fact_key) if isinstance(fact_key, str) else fact_key
    if cast_to_text:
        fk = fk.cast("string")
    side = dim.select(*[F.col(src).alias(dst) for src, dst in keep.items()], F.col(dim_key).alias("__dim_key"))
    joined = fact.join(side, match_key(fk, lenient) == match_key(side["__dim_key"], lenient), "left")
    return joined.drop("__dim_key")


def star_join(fact: DataFrame, dimensions: list[tuple[DataFrame, str | Column, str, dict[str, str]]], lenient: bool = False) -> DataFrame:
    """Resolves a fact against several dimensions in turn (see left_join_dimension)."""
    out = fact
    for dim, fact_key, dim_key, keep in dimensions:
        out = left_join_dimension(out, dim, fact_key, dim_key, keep, lenient)
    return out


def key_multiplicity(dim: DataFrame, dim_key: str, lenient: bool = False, name: str = "_rows") -> DataFrame:
    """Rows per dimension key: how many times a matching fact row is repeated."""
    return dim.groupBy(match_key(dim_key, lenient).alias("_dim_key")).agg(F.count(F.lit(1)).alias(name))
